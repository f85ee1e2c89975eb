"""Streaming scoring with periodic retraining. New model versions take effect at fixed arrival-time boundaries."""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.times import to_date
from frostline.jobs.supply_chain import (
    VERSION_FIELD,
    confirm_and_score,
    predict_additions,
)
from frostline.models.delivery import DELIVERY_MODEL
from frostline.models.forecaster import DEMAND_MODEL
from frostline.models.inventory import INVENTORY_MODEL
from frostline.models.registry import ModelRegistry
from frostline.models.retraining import ModelRetrainer
from frostline.models.rollout import LOADERS
from frostline.operators.movements import ORDER_SLOT, is_draw, with_vaccine_id
from frostline.session import run_concurrently
from frostline.sources.store import Draft
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job, get_output_batch_id
from frostline.streaming.ledger import StreamingLedger

# Periods are anchored to a Monday so that seven-day periods align with calendar weeks.
_FIRST_MONDAY = date(1970, 1, 5)


def model_refresh(deployment: Deployment, every_days: int = 1) -> Job:
    """Publish confirmed orders and inventory predictions, each with the ``model_version`` that scored it.

    Version 1 is the deployment's models. The first message of each later ``every_days`` period triggers retraining on
    all data received before that period and blocks until it completes. Each message is scored by the version for its
    own period, so scores are independent of batch size and cluster size. The result has one row per message and
    model.
    """
    registry = ModelRegistry(deployment.store("model_refresh/models"))
    retrainer = ModelRetrainer(registry, deployment.tables)
    retrainer.begin(
        lambda: {name: deployment.rollout(name).stages[0].model for name in LOADERS}
    )
    ledger = StreamingLedger(
        deployment,
        "model_refresh",
        keep=["event_time", "ts", "hospital_id", "expected_delivery"],
    )
    publishers = {
        topic: deployment.publisher(topic, "refreshed", **VERSION_FIELD)
        for topic in ("confirmed_orders", "inventory_predictions")
    }

    def process_batch(movements: DataFrame, draft: Draft, now: datetime) -> None:
        ledger_entries = ledger.book(movements, draft)
        period_starts = _collect_period_starts(movements, every_days)
        for period_start in period_starts:
            if str(period_start) > draft.notes.setdefault(
                "first_period", str(period_start)
            ):
                retrainer.run(
                    period_start, draft.version, partial(ledger.journal_after, draft)
                )
        models = registry.rollouts(min(period_starts, default=now))
        orders = with_vaccine_id(movements.where(is_draw())).drop("slot")
        outputs = {
            "confirmed_orders": confirm_and_score(
                orders, deployment.tables.routes(), models[DELIVERY_MODEL]
            ),
            "inventory_predictions": predict_additions(
                ledger_entries, models[INVENTORY_MODEL], models[DEMAND_MODEL]
            ),
        }
        run_concurrently(
            deployment.spark,
            lambda topic: publishers[topic](outputs[topic], get_output_batch_id(draft)),
            outputs,
        )

    return deployment.job(
        "model_refresh",
        [ledger.flow_with(process_batch)],
        partial(_read_published_scores, deployment),
    )


def _collect_period_starts(movements: DataFrame, period_days: int) -> list[datetime]:
    arrival_date = to_date("received_at")
    period_start = F.date_sub(
        arrival_date,
        F.pmod(F.datediff(arrival_date, F.lit(_FIRST_MONDAY)), period_days),
    )
    return sorted(
        datetime.combine(day, time.min)
        for (day,) in movements.select(period_start).distinct().collect()
    )


def _read_published_scores(deployment: Deployment) -> DataFrame:
    def read_scores(topic: str, model_names_by_column: dict[str, str]) -> DataFrame:
        messages = deployment.read(topic, **VERSION_FIELD).withColumnsRenamed(
            model_names_by_column
        )
        id_cols = [
            "message_id",
            F.coalesce("slot", F.lit(ORDER_SLOT)).alias("slot"),
            "model_version",
        ]
        return messages.unpivot(
            id_cols, list(model_names_by_column.values()), "model_name", "score"
        )

    order_scores = read_scores("confirmed_orders", {"delivery_anomaly": DELIVERY_MODEL})
    inventory_scores = read_scores(
        "inventory_predictions",
        {"anomaly_score": INVENTORY_MODEL, "predicted_demand": DEMAND_MODEL},
    )
    return order_scores.union(inventory_scores)
