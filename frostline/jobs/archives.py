"""Jobs that process the archives incrementally as files land, so each archived row is processed only once."""

from pyspark.sql import DataFrame

from frostline.operators.orders import with_delivery_estimate
from frostline.operators.sensors import flag_violations
from frostline.sources.codec import with_event_timestamp
from frostline.sources.formats import HOSPITAL_ORDER
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job, create_table_flow


def flagged_archive(deployment: Deployment) -> Job:
    """Maintain a table of all archived readings with their ``violation_flag``."""
    readings = deployment.tables.read_stream("vehicle_readings")
    return _build_append_job(
        deployment, "flagged_archive", flag_violations(readings, deployment.limits)
    )


def confirmed_archive(deployment: Deployment) -> Job:
    """Maintain a table of all archived orders with their travel time and estimated delivery."""
    orders = with_event_timestamp(
        deployment.tables.read_stream("hospital_orders"), HOSPITAL_ORDER
    )
    confirmed = with_delivery_estimate(orders, deployment.tables.routes()).drop(
        "ts", "estimated_ts"
    )
    return _build_append_job(deployment, "confirmed_archive", confirmed)


def _build_append_job(deployment: Deployment, name: str, df: DataFrame) -> Job:
    path = f"{deployment.results}/{name}"
    flow = create_table_flow("rows", df, path)
    return deployment.job(
        name, [flow], lambda: deployment.spark.read.schema(df.schema).parquet(path)
    )
