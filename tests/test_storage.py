"""Tests for versioned stores, scratch directories, topics and deployment configuration."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from frostline.functions.limits import Limits
from frostline.sources.storage import materialize, create_scratch_dir, scratch_scope
from frostline.sources.store import KeyedTable, VersionedStore, Table
from frostline.sources.topics import (
    BatchId,
    FolderTopic,
    from_kafka_records,
    to_kafka_records,
)
from frostline.streaming.deployment import Deployment
from tests.support import create_isolated_session, to_sorted_tuples

NUMBERS_TABLE = Table("numbers", "id BIGINT")

# The broker address and credentials are dummy values.
CONFIG_TOML = """
tables = "/data/tables"
checkpoints = "/data/checkpoints"
results = "/data/results"

[kafka]
"kafka.bootstrap.servers" = "broker.example:9092"
"kafka.sasl.jaas.config" = "password='${BROKER_PASSWORD}';"

[topics]
order_messages = { kafka = "orders", options = { maxOffsetsPerTrigger = 1000, failOnDataLoss = false } }
confirmed_orders = { folder = "/data/confirmed", format = "json" }

[patience]
disorder = 5

[limits]
min_temperature = -25
"""


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with store.commit() as txn:
        txn.write(NUMBERS_TABLE, spark.range(1))
        txn.notes["author"] = "first"
    with pytest.raises(ZeroDivisionError), store.commit() as txn:
        txn.write(NUMBERS_TABLE, spark.range(5, 9))
        txn.notes["author"] = 1 / 0
    with store.commit() as txn:
        txn.write(NUMBERS_TABLE, spark.range(1, 2))

    reopened_store = VersionedStore(spark, str(tmp_path))
    assert (reopened_store.version, reopened_store.notes()["author"]) == (2, "first")
    assert to_sorted_tuples(reopened_store.read_all(NUMBERS_TABLE)) == [(0,), (1,)]


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), VersionedStore(
        spark, str(tmp_path)
    ).commit() as slow_txn:
        slow_txn.notes["winner"] = "slow"
        with VersionedStore(spark, str(tmp_path)).commit() as fast_txn:
            fast_txn.notes["winner"] = "fast"
    assert VersionedStore(spark, str(tmp_path)).notes() == {"winner": "fast"}


def test_upserts_survive_compaction_and_match_null_keys(spark, tmp_path):
    table = KeyedTable("values", "key INT, value INT", ("key",), rewrite_every=2)
    store = VersionedStore(spark, str(tmp_path))
    expected = {}
    for changes in [{None: 1, 1: 1}, {2: 2}, {None: 3}, {}, {1: 5}]:
        with store.commit() as txn:
            txn.upsert(
                table, spark.createDataFrame(list(changes.items()), table.schema)
            )
        expected |= changes
        assert sorted(to_sorted_tuples(store.current(table)), key=str) == sorted(
            expected.items(), key=str
        )


def test_keyed_table_does_not_need_versions_before_last_compaction(spark, tmp_path):
    table = KeyedTable("numbers", NUMBERS_TABLE.schema, ("id",), rewrite_every=2)
    for i in range(5):
        with VersionedStore(spark, str(tmp_path)).commit() as txn:
            txn.upsert(table, spark.range(i, i + 1))
        for expired_dir in sorted(tmp_path.glob("v*"))[: -table.rewrite_every]:
            shutil.rmtree(expired_dir)
    assert to_sorted_tuples(VersionedStore(spark, str(tmp_path)).current(table)) == [
        (i,) for i in range(5)
    ]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    unscoped_dir = Path(create_scratch_dir(session, "test"))
    with scratch_scope():
        materialized_path = Path(
            urlparse(materialize(session.range(3)).inputFiles()[0]).path
        )
        assert materialized_path.is_relative_to(tmp_path)
    assert list(tmp_path.iterdir()) == [unscoped_dir]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_folder_topic_publish_is_idempotent_per_flow_and_batch(
    spark, tmp_path, file_format
):
    topic = FolderTopic(str(tmp_path), file_format)
    first_id = BatchId("old", 0)
    second_id = BatchId("old", 1)
    new_stream_id = BatchId("new", 0)
    batches = [
        ("a", first_id),
        ("a", first_id),
        ("b", first_id),
        ("a", second_id),
        ("a", new_stream_id),
    ]
    for message_id, (flow, batch_id) in enumerate(batches):
        topic.publish(
            spark.sql(f"SELECT {message_id}L AS message_id, '{{}}' AS payload"),
            flow,
            batch_id,
        )
    assert to_sorted_tuples(topic.read(spark), "message_id", "payload") == [
        (0, "{}"),
        (2, "{}"),
        (3, "{}"),
        (4, "{}"),
    ]


def test_read_since_does_not_list_old_batches(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    today = datetime.now(UTC).date()
    messages_df = spark.range(2).selectExpr("id AS message_id", "'{}' AS payload")
    assert to_sorted_tuples(topic.read_since(spark, today)) == []
    topic.publish(messages_df.where("message_id = 0"), "flow", BatchId("stream", 0))
    old_partition = next(tmp_path.iterdir()).rename(tmp_path / "2024-01-01")
    for i in (0, 1):
        topic.publish(
            messages_df.where(f"message_id = {i}"), "flow", BatchId("stream", i)
        )
    assert to_sorted_tuples(topic.read(spark), "message_id") == [(0,), (1,)]
    recent_df = topic.read_since(spark, today)
    assert to_sorted_tuples(recent_df, "message_id") == [(1,)]
    assert not any(old_partition.name in file for file in recent_df.inputFiles())


def test_reads_skip_versions_without_the_table(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for i in range(4):
        with store.commit() as txn:
            if i % 2 == 0:
                txn.write(NUMBERS_TABLE, spark.range(i, i + 1))
    assert (
        to_sorted_tuples(store.read(NUMBERS_TABLE))
        == to_sorted_tuples(store.read_all(NUMBERS_TABLE, after=1))
        == [(2,)]
    )
    assert to_sorted_tuples(store.read_all(NUMBERS_TABLE)) == [(0,), (2,)]


def test_message_id_uses_kafka_headers_or_falls_back_to_partition_and_offset(spark):
    produced_record = to_kafka_records(
        spark.sql("SELECT 7L AS message_id, 2 AS slot, '{}' AS payload")
    ).first()
    received_at = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    records_df = spark.createDataFrame(
        [
            (
                None,
                produced_record.value.encode(),
                produced_record.headers,
                0,
                0,
                received_at.replace(tzinfo=UTC),
            ),
            (b"12", b"junk", None, 1, 5, received_at.replace(tzinfo=UTC)),
        ],
        """key BINARY, value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>, partition INT, offset BIGINT,
           timestamp TIMESTAMP""",
    )
    assert to_sorted_tuples(from_kafka_records(records_df)) == [
        (7, None, "{}", received_at, 2),
        (2**46 + 5, "12", "junk", received_at, None),
    ]


def test_deployment_loads_connections_and_credentials_from_config(spark, monkeypatch):
    monkeypatch.setenv("BROKER_PASSWORD", "made-up")
    deployment = Deployment.from_toml(spark, CONFIG_TOML)
    assert deployment.topics["order_messages"].read_options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.sasl.jaas.config": "password='made-up';",
        "maxOffsetsPerTrigger": "1000",
        "failOnDataLoss": "False",
        "startingOffsets": "earliest",
        "subscribe": "orders",
        "includeHeaders": "true",
    }
    assert deployment.topics["confirmed_orders"] == FolderTopic(
        "/data/confirmed", "json"
    )
    assert deployment.patience.disorder == timedelta(seconds=5)
    assert deployment.limits == Limits(min_temperature=-25)
    assert "made-up" not in repr(deployment)


def test_deployment_rejects_unknown_topic(spark):
    with pytest.raises(ValueError, match="order_mesages"):
        Deployment.from_toml(
            spark, '[topics]\norder_mesages = { folder = "/data/orders" }'
        )
