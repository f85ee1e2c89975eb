"""Tests that intake validation avoids redundant scans and classifies edge-case messages consistently."""

from collections import defaultdict

import pytest

from frostline.jobs.intake import QUARANTINE, read_intake_table, screened_intake
from frostline.jobs.resends import flag_duplicates, store_payload_digests
from frostline.sources.store import Draft, VersionedStore
from tests.broker import run_until_caught_up
from tests.support import timestamp_at, plan_of, to_sorted_tuples

SCHEMA = "message_id BIGINT, payload STRING, received_at TIMESTAMP_NTZ"


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plans of all writes to each store table."""
    plans = defaultdict(str)
    original_write = Draft.write

    def capture_write(draft, table, rows):
        plans[table.name] += rows._jdf.queryExecution().executedPlan().toString()
        original_write(draft, table, rows)

    monkeypatch.setattr(Draft, "write", capture_write)
    return plans


def test_ledger_skips_payload_parsing_and_valid_batch_skips_quarantine_write(
    broker, written
):
    broker.delivery(0, 100)
    broker.order(1, 5)
    result_df = run_until_caught_up(screened_intake, broker.deployment, final=True)
    assert to_sorted_tuples(
        result_df, "message_id", "stock_after_1", "stock_after_draw"
    ) == [(1, 100, None), (2, None, 95)]
    assert "FileScan" in written["journal"]
    assert "from_json" not in written["journal"]
    assert "quarantine" not in written
    assert to_sorted_tuples(read_intake_table(broker.deployment, QUARANTINE)) == []


def test_result_parses_only_projected_fields(broker):
    broker.delivery(0, 100)
    # Synthetic data: messages with no fields.
    broker.raw("order_messages", 1, "{}")
    broker.raw("sensor_messages", 1, "{}")
    result_df = run_until_caught_up(screened_intake, broker.deployment, final=True)
    ((violation_flag,),) = to_sorted_tuples(
        broker.deployment.read("flagged_sensor_data"), "violation_flag"
    )
    assert to_sorted_tuples(
        result_df,
        "topic",
        "outcome",
        "violation_flag",
        "estimated_delivery",
        "stock_after_1",
    ) == [
        ("factory_messages", "accepted", None, None, 100),
        ("order_messages", "accepted", None, None, None),
        ("sensor_messages", "accepted", violation_flag, None, None),
    ]
    assert [
        name
        for name in ("temperature", "hospital_id", "warehouse_id")
        if name in plan_of(result_df)
    ] == []


def test_invalid_messages_and_their_duplicates_are_quarantined_after_valid_batch(
    broker,
):
    broker.reading(0, "7")
    run_until_caught_up(screened_intake, broker.deployment, final=True)
    # Synthetic data: null, empty and malformed payloads, each sent twice.
    invalid_cases = [(None, "empty"), ("", "empty"), ("{", "malformed")] * 2
    for payload, _ in invalid_cases:
        broker.raw("sensor_messages", 1, payload)
    broker.reading(2, "7", sent=0)
    result_df = run_until_caught_up(screened_intake, broker.deployment, final=True)
    outcomes = [
        outcome for _, outcome in to_sorted_tuples(result_df, "message_id", "outcome")
    ]
    assert outcomes == ["accepted", *(reason for _, reason in invalid_cases), "resent"]
    quarantined = to_sorted_tuples(
        read_intake_table(broker.deployment, QUARANTINE),
        "message_id",
        "payload",
        "reason",
    )
    assert [row[1:] for row in quarantined] == invalid_cases


def test_flag_duplicates_handles_null_payloads_and_duplicate_ids_in_one_scan(
    spark, tmp_path
):
    store = VersionedStore(spark, str(tmp_path))
    with store.commit() as draft:
        store_payload_digests(
            spark.createDataFrame(
                [(1, None, timestamp_at(0)), (2, "a", timestamp_at(0))], SCHEMA
            ),
            draft,
            timestamp_at(1),
        )

    expected = [
        (None, None, False),
        (1, None, False),
        (1, None, False),
        (3, "1", False),
        (4, "a", True),
        (5, "", False),
        (5, "", True),
    ]
    messages_df = spark.createDataFrame(
        [(message_id, payload, timestamp_at(2)) for message_id, payload, _ in expected],
        SCHEMA,
    )
    with store.commit() as draft:
        flagged_df = flag_duplicates(messages_df, draft)
        assert plan_of(flagged_df).count(") Scan ExistingRDD") == 1
        assert (
            to_sorted_tuples(flagged_df, "message_id", "payload", "resent") == expected
        )
