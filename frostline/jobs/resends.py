"""Streaming job that deduplicates resent messages on the order topic."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.times import timestamp_ntz_literal
from frostline.operators.timeline import Timeline
from frostline.sources.store import Draft, Table
from frostline.sources.tables import MESSAGE_SCHEMA
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job
from frostline.streaming.ordered import OrderedStream, get_step_row_bound

# A payload received again within this interval of its previous arrival is a duplicate.
DEDUP_WINDOW = timedelta(seconds=600)

_DEDUPLICATED_MESSAGES = Table("kept", MESSAGE_SCHEMA)
_RECENT_DIGESTS = Table("recent_payloads", "digest BINARY, received_at TIMESTAMP_NTZ")
_DIGEST_BYTES = 32


def drop_resent_orders(deployment: Deployment) -> Job:
    """Append non-duplicate order messages unchanged. ``screened_intake`` keeps duplicates out of the ledger.

    Each duplicate extends the deduplication window, so a sender that retries for an hour still produces one order.
    ``dropDuplicatesWithinWatermark`` would emit a duplicate whenever its state expired.
    """
    store = deployment.store("drop_resent_orders")
    messages = (
        deployment.topics["order_messages"].read_stream(deployment.spark).drop("slot")
    )
    flow = OrderedStream(messages, store, _deduplicate_batch, deployment.patience).flow(
        "originals"
    )
    return deployment.job(
        "drop_resent_orders", [flow], partial(store.read_all, _DEDUPLICATED_MESSAGES)
    )


def flag_duplicates(
    messages: DataFrame, draft: Draft, within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``resent`` flag to the messages of an ``OrderedStep``, matching on payload and the ``within`` columns.

    Messages are compared with each other and with those that earlier steps passed to ``store_payload_digests``.
    """
    arrivals = _union_with_recent_digests(messages, draft, within)
    is_duplicate = F.isnotnull("previous_arrival") & (
        F.col("received_at") - F.col("previous_arrival") <= DEDUP_WINDOW
    )
    return (
        Timeline.of(
            arrivals,
            ["digest"],
            ["received_at", "message_id"],
            most_rows=get_step_row_bound(draft),
        )
        .previous(previous_arrival=F.col("received_at"))
        .rows.where(F.isnotnull("message_id") | ~_has_payload())
        .select(*messages.columns, (_has_payload() & is_duplicate).alias("resent"))
    )


def store_payload_digests(
    messages: DataFrame, draft: Draft, now: datetime, within: Sequence[str] = ()
) -> None:
    """Store the SHA-256 digests of all payloads in an ``OrderedStep``, evicting those older than ``DEDUP_WINDOW``."""
    recent = _union_with_recent_digests(messages, draft, within).where(
        timestamp_ntz_literal(now) - F.col("received_at") <= DEDUP_WINDOW
    )
    latest_arrivals = recent.groupBy("digest").agg(
        F.max("received_at").alias("received_at")
    )
    draft.write(_RECENT_DIGESTS, latest_arrivals.where(_has_payload()))


def _union_with_recent_digests(
    messages: DataFrame, draft: Draft, within: Sequence[str]
) -> DataFrame:
    """Add ``digest`` to the messages and union them with the stored digests, which have a null ``message_id``.

    A message with a null payload uses its id instead, which is shorter than any digest and avoids skew on a null key.
    """
    digest = F.when(
        F.isnotnull("payload"),
        F.unhex(F.sha2(F.concat_ws("\n", *within, "payload"), 256)),
    )
    fallback_key = F.coalesce("message_id", F.lit(0)).cast("string").cast("binary")
    arrivals = messages.withColumn("digest", F.coalesce(digest, fallback_key))
    return arrivals.unionByName(
        draft.store.read(_RECENT_DIGESTS), allowMissingColumns=True
    )


def _has_payload() -> Column:
    return F.length("digest") == _DIGEST_BYTES


def _deduplicate_batch(messages: DataFrame, draft: Draft, now: datetime) -> None:
    store_payload_digests(messages, draft, now)
    draft.write(
        _DEDUPLICATED_MESSAGES, flag_duplicates(messages, draft).where("NOT resent")
    )
