"""The serving tables: the four published topics, written as Parquet and partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.columns import total
from frostline.functions.geo import COORDINATES
from frostline.functions.times import to_date
from frostline.operators.unions import union_all
from frostline.sources.formats import PUBLISHED_FORMATS
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job, create_table_flow


def serving_folder(deployment: Deployment) -> str:
    """Return the base directory of a deployment's serving tables."""
    return f"{deployment.results}/serving"


def serving_tables(deployment: Deployment) -> Job:
    """Write each published topic to a table of the same name. Rows without a valid timestamp get a null date."""
    serving_dir = serving_folder(deployment)
    flows = []
    for name in PUBLISHED_FORMATS:
        deployment.topics[name].create(deployment.spark)
        df = _repartition_by_date(deployment, name).select(*_get_column_types(name))
        flows.append(
            create_table_flow(
                name, df, f"{serving_dir}/{name}", partition_by=["event_date"]
            )
        )

    def read_control_totals() -> DataFrame:
        register_serving_views(deployment.spark, serving_dir)
        return compute_control_totals(deployment.spark)

    return deployment.job("serving_tables", flows, read_control_totals)


def read_serving_table(spark: SparkSession, serving_dir: str, name: str) -> DataFrame:
    """Read the current snapshot of a serving table."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in _get_column_types(name).items()
    )
    return spark.read.schema(schema).parquet(f"{serving_dir}/{name}")


def register_serving_views(spark: SparkSession, serving_dir: str) -> None:
    """Register the current snapshot of each serving table as a temporary view."""
    for name in PUBLISHED_FORMATS:
        read_serving_table(spark, serving_dir, name).createOrReplaceTempView(name)


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Compute the row count, time range, and violation count or total quantity per registered table and date."""

    def aggregate_table(name: str) -> DataFrame:
        table = spark.table(name)
        control_total = (
            F.count_if("violation_flag")
            if "violation_flag" in table.columns
            else total("quantity")
        )
        return table.groupBy(F.lit(name).alias("table_name"), "event_date").agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_time"),
            F.max("ts").alias("last_time"),
            control_total.alias("control_total"),
        )

    return union_all(map(aggregate_table, PUBLISHED_FORMATS))


def _repartition_by_date(deployment: Deployment, topic: str) -> DataFrame:
    """Repartition a topic so that late data yields one file per date and batch, and large dates span many tasks."""
    df = deployment.stream(topic).withColumn("event_date", to_date("ts"))
    if deployment.topics[topic].exactly_once:
        return df.hint("rebalance", "event_date")
    # Deduplicating redeliveries is stateful, and Spark does not split skewed partitions in a stateful stream.
    is_late = F.col("event_date") != to_date("received_at")
    return df.repartition(
        "event_date", F.when(is_late, 0).otherwise(F.col("message_id"))
    )


def _get_column_types(table_name: str) -> dict[str, str]:
    message_format = PUBLISHED_FORMATS[table_name]
    columns = {"message_id": "BIGINT"}
    if "warehouse_id" in message_format.fields:
        columns["slot"] = "INT"
    columns |= {
        column: message_format.fields[name]
        for name, column in message_format.columns.items()
    }
    if "location" in columns:
        columns |= dict.fromkeys(COORDINATES, "DOUBLE")
    return {**columns, "ts": "TIMESTAMP_NTZ", "event_date": "DATE"}
