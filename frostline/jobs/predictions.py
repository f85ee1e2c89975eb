"""Score streaming stock additions with models fitted on archived data."""

from functools import partial

from pyspark.sql import DataFrame

from frostline.models.demand import (
    REGRESSION_MODEL,
    fit_regression,
    forecast_additions,
    load_regression,
)
from frostline.models.inventory import UsualLevels
from frostline.models.weights import read_weights, save_weights
from frostline.operators.demand import build_demand_windows, get_latest_windows
from frostline.operators.ledger import compute_ledger
from frostline.operators.movements import read_archived_movements, is_addition
from frostline.operators.stock import daily_stock
from frostline.sources.storage import (
    SharedPath,
    atomic_folder,
    materialize,
    scratch_scope,
)
from frostline.sources.store import Draft, Table
from frostline.sources.tables import Tables
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job
from frostline.streaming.ledger import StreamingLedger

_SCORED = Table(
    "scored",
    "message_id BIGINT, slot INT, vaccine_id INT, stock BIGINT, anomaly_score DOUBLE, predicted_demand DOUBLE",
)


def fitted_predictions(deployment: Deployment) -> Job:
    """Append each addition with its deviation from the warehouse's baseline stock and its vaccine's demand forecast.

    The models are fitted on the first run only, so a restart never changes how a stock level is scored.
    """
    spark = deployment.spark
    job_dir = f"{deployment.results}/fitted_predictions"
    if not SharedPath(spark, f"{job_dir}/fit").exists():
        with scratch_scope(), atomic_folder(spark, f"{job_dir}/fit") as staging_dir:
            _fit_models(deployment.tables, staging_dir)

    baseline = UsualLevels.load(spark, f"{job_dir}/fit/levels")
    regression = load_regression(read_weights(spark, f"{job_dir}/fit/weights"))
    windows = spark.read.parquet(f"{job_dir}/fit/windows")

    def score_batch(ledger_entries: DataFrame, draft: Draft) -> None:
        additions = baseline.score(ledger_entries.where(is_addition()))
        draft.write(
            _SCORED, forecast_additions(additions, windows, ["vaccine_id"], regression)
        )

    ledger = StreamingLedger(deployment, "fitted_predictions")
    return deployment.job(
        "fitted_predictions",
        [ledger.flow(score_batch)],
        partial(ledger.store.read_all, _SCORED),
    )


def _fit_models(tables: Tables, model_dir: str) -> None:
    ledger = materialize(
        compute_ledger(read_archived_movements(tables)).drop(
            "message_id", "slot", "applied"
        )
    )
    daily_levels = materialize(daily_stock(ledger))
    UsualLevels.fit(ledger.where(is_addition()), f"{model_dir}/levels")
    regression = fit_regression(build_demand_windows(daily_levels))
    save_weights(
        tables.spark, f"{model_dir}/weights", {REGRESSION_MODEL: regression.tensors()}
    )
    get_latest_windows(daily_levels).write.parquet(f"{model_dir}/windows")
