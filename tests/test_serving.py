"""Test the pipeline from published topics to the serving tables and the dashboard."""

from dataclasses import replace
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException

from frostline.jobs import serving, supply_chain
from frostline.jobs.dashboard import Dashboard
from frostline.sources.store import Draft
from frostline.sources.topics import BatchId, FolderTopic
from tests.broker import AppendOnlyTopic, run_until_caught_up
from tests.support import timestamp_at, plan_of, to_sorted_tuples


def with_topic(deployment, name, topic_cls, **kwargs):
    return replace(
        deployment,
        topics={
            **deployment.topics,
            name: topic_cls(deployment.topics[name].path, **kwargs),
        },
    )


def refreshed(deployment, now):
    dashboard = Dashboard(deployment.store("dashboard"))
    dashboard.refresh(serving.serving_folder(deployment), now)
    return dashboard


def test_serving_writes_are_idempotent_and_refresh_replaces_panels(broker):
    deployment = broker.deployment
    broker.reading(0, "late", sent=3)
    broker.reading(1, "early", temperature=9)
    run_until_caught_up(supply_chain.sensor_violations, deployment)
    serving_summary = to_sorted_tuples(
        run_until_caught_up(serving.serving_tables, deployment)
    )
    assert serving_summary == [
        (
            "flagged_sensor_data",
            timestamp_at(0).date(),
            2,
            timestamp_at(1),
            timestamp_at(3),
            1,
        )
    ]
    assert (
        to_sorted_tuples(run_until_caught_up(serving.serving_tables, deployment))
        == serving_summary
    )
    flagged_df = deployment.spark.sql(
        "SELECT vehicle_id FROM flagged_sensor_data WHERE violation_flag"
    )
    assert to_sorted_tuples(flagged_df) == [("early",)]

    for now, expected_ids in [
        (timestamp_at(8), ["early", "late"]),
        (timestamp_at(9), ["late"]),
    ]:
        assert [
            row.vehicle_id
            for row in refreshed(deployment, now).panel("vehicle_status").collect()
        ] == expected_ids


def test_lost_commit_does_not_republish_batch(broker):
    deployment = with_topic(broker.deployment, "confirmed_orders", AppendOnlyTopic)
    broker.order(0, 5)
    run_until_caught_up(supply_chain.confirm_orders, deployment)
    broker.lose_last_commits()
    run_until_caught_up(supply_chain.confirm_orders, deployment)
    assert deployment.topics["confirmed_orders"].read(deployment.spark).count() == 1


def test_redeliveries_are_deduplicated_but_producer_resends_are_not(broker):
    deployment = with_topic(
        broker.deployment,
        "confirmed_orders",
        AppendOnlyTopic,
        faults=[OSError("no answer")],
    )
    broker.order(0, 5)
    broker.order(1, 5, sent=0)
    with pytest.raises(StreamingQueryException, match="no answer"):
        run_until_caught_up(supply_chain.all_streams, deployment)
    serving_summary = to_sorted_tuples(
        run_until_caught_up(serving.serving_tables, deployment)
    )
    assert serving_summary == [
        (
            "confirmed_orders",
            timestamp_at(0).date(),
            2,
            timestamp_at(0),
            timestamp_at(0),
            10,
        )
    ]

    assert ("confirmed_orders", 2, 2, 0) in to_sorted_tuples(
        run_until_caught_up(supply_chain.all_streams, deployment)
    )
    assert deployment.topics["confirmed_orders"].read(deployment.spark).count() == 4
    assert to_sorted_tuples(deployment.read("confirmed_orders"), "message_id") == [
        (1,),
        (2,),
    ]
    assert (
        to_sorted_tuples(run_until_caught_up(serving.serving_tables, deployment))
        == serving_summary
    )
    dashboard = refreshed(deployment, timestamp_at(2))
    assert [
        to_sorted_tuples(dashboard.panel(name))
        for name in ("total_orders", "units_by_vaccine")
    ] == [[(2,)], [(1, 10)]]


@pytest.mark.parametrize("kind", [FolderTopic, AppendOnlyTopic])
def test_batch_of_late_records_writes_one_file_per_date_partition(broker, kind):
    deployment = with_topic(broker.deployment, "confirmed_orders", kind)
    payload_expr = "to_json(named_struct('timestamp', concat('2024-03-0', 1 + id % 3, ' 08:00:00'))) AS payload"
    messages_df = deployment.spark.range(60, numPartitions=6).selectExpr(
        "id AS message_id", payload_expr
    )
    deployment.topics["confirmed_orders"].publish(
        messages_df, "test", BatchId("test", 0)
    )
    run_until_caught_up(serving.serving_tables, deployment)
    assert (
        len(
            list(
                broker.folder.glob(
                    "results/serving/confirmed_orders/event_date=*/*.parquet"
                )
            )
        )
        == 3
    )


def test_refresh_runs_only_one_full_scan_of_orders(broker, monkeypatch):
    broker.order(0, 5)
    run_until_caught_up(supply_chain.confirm_orders, broker.deployment)
    run_until_caught_up(serving.serving_tables, broker.deployment)
    plans = []
    original_write = Draft.write
    explain_lock = Lock()

    def record_plan(draft, table, df):
        with explain_lock:
            plans.append(plan_of(df))
        original_write(draft, table, df)

    monkeypatch.setattr(Draft, "write", record_plan)
    refreshed(broker.deployment, timestamp_at(1))
    has_pushed_filter = sorted(
        "GreaterThan(estimated_delivery" in plan
        for plan in plans
        if "confirmed_orders" in plan
    )
    assert has_pushed_filter == [False, True]
