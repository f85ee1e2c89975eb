"""The core jobs with validation and deduplication, so rejected messages never affect stock or reach a consumer.

Filtering and processing run in one step and are committed together. There is no intermediate topic, so accepted
messages keep their arrival order.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from frostline.jobs import supply_chain
from frostline.jobs.resends import flag_duplicates, store_payload_digests
from frostline.models.delivery import DELIVERY_MODEL
from frostline.operators.movements import (
    FACTORY_SLOTS,
    ORDER_SLOT,
    build_stock_movements,
)
from frostline.operators.quarantine import with_rejection_reason
from frostline.operators.sensors import flag_violations
from frostline.operators.unions import union_all
from frostline.session import run_concurrently
from frostline.sources.codec import decode_json
from frostline.sources.formats import INCOMING_FORMATS
from frostline.sources.storage import materialize
from frostline.sources.store import Draft, VersionedStore, Table
from frostline.streaming.deployment import Deployment, IntakeFilters
from frostline.streaming.flows import Flow, Job, get_output_batch_id
from frostline.streaming.ledger import StreamingLedger
from frostline.streaming.ordered import OrderedStream

ACCEPTED, RESENT = "accepted", "resent"

_JOB = "screened_intake"
_STOCK_TOPICS = ("factory_messages", "order_messages")
_MESSAGE_METADATA_SCHEMA = "topic STRING, message_id BIGINT, received_at TIMESTAMP_NTZ"
QUARANTINE = Table(
    "quarantine", f"{_MESSAGE_METADATA_SCHEMA}, reason STRING, payload STRING"
)
OUTCOMES = Table("outcomes", f"{_MESSAGE_METADATA_SCHEMA}, outcome STRING")

# Callback that takes the accepted, decoded messages by topic and the draft version being written.
_ValidatedStep = Callable[[Mapping[str, DataFrame], Draft], None]


def screened_intake(deployment: Deployment) -> Job:
    """Quarantine invalid messages and drop duplicates on arrival, then publish all four topics from the rest.

    Either check can be disabled in ``deployment.screens``. The result has each message's outcome and published values.
    """
    return deployment.job(
        _JOB,
        [_build_stock_flow(deployment), _build_readings_flow(deployment)],
        partial(_read_outcomes, deployment),
    )


def read_intake_table(deployment: Deployment, table: Table) -> DataFrame:
    """Read all rows of ``QUARANTINE`` or ``OUTCOMES``; the latter also lists dropped duplicates."""
    return union_all(
        deployment.store(f"{_JOB}/{flow}").read_all(table)
        for flow in ("ledger", "readings")
    )


def _build_readings_flow(deployment: Deployment) -> Flow:
    publish = deployment.publisher("flagged_sensor_data", "flagged_sensor_data")

    def process_batch(accepted: Mapping[str, DataFrame], draft: Draft) -> None:
        publish(
            flag_violations(accepted["sensor_messages"], deployment.limits),
            get_output_batch_id(draft),
        )

    return _build_validated_stream(
        deployment,
        ["sensor_messages"],
        deployment.store(f"{_JOB}/readings"),
        process_batch,
    ).flow("readings")


def _build_stock_flow(deployment: Deployment) -> Flow:
    ledger = StreamingLedger(deployment, _JOB, keep=["event_time"])
    publishers = supply_chain.build_stock_publishers(deployment)
    publish = deployment.publisher(
        "confirmed_orders", "confirmed_orders", **supply_chain.VERSION_FIELD
    )
    model = deployment.rollout(DELIVERY_MODEL)

    def process_batch(accepted: Mapping[str, DataFrame], draft: Draft) -> None:
        orders = accepted["order_messages"]
        ledger.book(
            build_stock_movements(accepted["factory_messages"], orders),
            draft,
            *publishers,
        )
        publish(
            supply_chain.confirm_and_score(orders, deployment.tables.routes(), model),
            get_output_batch_id(draft),
        )

    return _build_validated_stream(
        deployment, _STOCK_TOPICS, ledger.store, process_batch
    ).flow("ledger")


def _build_validated_stream(
    deployment: Deployment,
    topics: Sequence[str],
    store: VersionedStore,
    process_batch: _ValidatedStep,
) -> OrderedStream:
    """Build an arrival-ordered stream of the topics that passes only accepted messages to ``process_batch``."""

    def read_with_rejection_reason(topic: str) -> DataFrame:
        messages = (
            deployment.topics[topic]
            .read_stream(deployment.spark)
            .withColumn("reason", F.lit(None))
        )
        if deployment.screens.bad_messages:
            messages = with_rejection_reason(messages, INCOMING_FORMATS[topic])
        return messages.selectExpr(
            f"'{topic}' AS topic",
            "message_id",
            "received_at",
            "string(reason)",
            "payload",
        )

    def validate_and_process(messages: DataFrame, draft: Draft, now: datetime) -> None:
        process_batch(
            _validate_and_route(messages, topics, deployment.screens, draft, now), draft
        )

    return OrderedStream(
        union_all(map(read_with_rejection_reason, topics)),
        store,
        validate_and_process,
        deployment.patience,
        "topic",
        topics,
    )


def _validate_and_route(
    messages: DataFrame,
    topics: Sequence[str],
    filters: IntakeFilters,
    draft: Draft,
    now: datetime,
) -> dict[str, DataFrame]:
    """Record each message's outcome and return the accepted, decoded messages by topic.

    Topics are processed separately so that each gets its own files, which readers of other topics skip. The ledger and
    order confirmation scan the stock topics several times, so those are decoded before they are materialized.
    """
    if filters.resends:
        store_payload_digests(messages, draft, now, within=["topic"])
    topic_dfs = {
        topic: _with_outcome(messages.where(F.col("topic") == topic), filters, draft)
        for topic in topics
    }
    topic_dfs |= {
        topic: _decode_messages(topic_dfs[topic], topic)
        for topic in topics
        if topic in _STOCK_TOPICS
    }
    observation = Observation()
    is_invalid = ~F.col("outcome").isin(ACCEPTED, RESENT)
    classified = materialize(
        union_all(topic_dfs.values()).observe(
            observation, F.count_if(is_invalid).alias("bad")
        )
    )

    outputs = {OUTCOMES: classified}
    if observation.get.get("bad"):
        outputs[QUARANTINE] = messages.where("reason IS NOT NULL")
    run_concurrently(
        draft.store.spark, lambda table: draft.write(table, outputs[table]), outputs
    )

    def get_accepted_messages(topic: str) -> DataFrame:
        accepted = classified.where(
            (F.col("topic") == topic) & (F.col("outcome") == ACCEPTED)
        ).select(*topic_dfs[topic].columns)
        return (
            accepted if topic in _STOCK_TOPICS else _decode_messages(accepted, topic)
        ).drop("topic", "outcome")

    return {topic: get_accepted_messages(topic) for topic in topics}


def _with_outcome(
    messages: DataFrame, filters: IntakeFilters, draft: Draft
) -> DataFrame:
    """Replace ``reason`` with ``outcome``. A rejection reason takes precedence over the duplicate flag."""
    flagged = messages.withColumn("resent", F.lit(False))
    if filters.resends:
        flagged = flag_duplicates(messages, draft, within=["topic"])
    outcome = F.coalesce("reason", F.when(F.col("resent"), RESENT).otherwise(ACCEPTED))
    return flagged.withColumn("outcome", outcome).drop("reason", "resent")


def _decode_messages(messages: DataFrame, topic: str) -> DataFrame:
    return decode_json(messages, INCOMING_FORMATS[topic])


def _read_outcomes(deployment: Deployment) -> DataFrame:
    """Return one row per message with its outcome and published values. A union and group-by needs only one shuffle."""
    slots_by_suffix = {
        "draw": ORDER_SLOT,
        **{str(slot): slot for slot in FACTORY_SLOTS},
    }
    flagged = deployment.read("flagged_sensor_data", only=["violation_flag"])
    confirmed = deployment.read("confirmed_orders", only=["estimated_delivery"])
    published_dfs = [
        flagged.selectExpr(
            "'sensor_messages' AS topic", "message_id", "violation_flag"
        ),
        confirmed.selectExpr(
            "'order_messages' AS topic", "message_id", "estimated_delivery"
        ),
        deployment.read("inventory_updates", only=["quantity"]).selectExpr(
            f"if(slot = {ORDER_SLOT}, 'order_messages', 'factory_messages') AS topic",
            "message_id",
            *(
                f"if(slot = {slot}, quantity, NULL) AS stock_after_{suffix}"
                for suffix, slot in slots_by_suffix.items()
            ),
        ),
    ]
    combined = union_all(
        [read_intake_table(deployment, OUTCOMES).drop("received_at"), *published_dfs]
    )
    key_cols = ["topic", "message_id"]
    return combined.groupBy(*key_cols).agg(
        *(F.max(name).alias(name) for name in combined.drop(*key_cols).columns)
    )
