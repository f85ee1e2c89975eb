"""Tests for streaming job behavior: buffering, late data, failures and crash recovery."""

import json
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from frostline.jobs import fleet, order_totals, resends, silences, supply_chain
from frostline.jobs.catalog import JOBS
from frostline.jobs.intake import QUARANTINE, read_intake_table, screened_intake
from frostline.jobs.stock import event_time_stock
from frostline.streaming.flows import Flow
from frostline.streaming.ledger import EventTimeLedger
from frostline.streaming.ordered import WaitPolicy
from tests.broker import AppendOnlyTopic, run_until_caught_up, running
from tests.support import timestamp_at, to_sorted_tuples


def get_published_stock(deployment, final=False):
    return dict(
        to_sorted_tuples(
            run_until_caught_up(supply_chain.inventory_updates, deployment, final),
            "message_id",
            "quantity",
        )
    )


def test_messages_are_buffered_until_lagging_topic_catches_up(broker):
    broker.order(10, 30)
    broker.order(50, 5)
    assert get_published_stock(broker.deployment) == {}

    broker.delivery(10, 10)
    broker.delivery(20, 1)
    assert get_published_stock(broker.deployment) == {3: 10, 1: -20}
    assert get_published_stock(broker.deployment, final=True) == {
        3: 10,
        1: -20,
        4: -19,
        2: -24,
    }


def test_idle_topic_stops_blocking_after_max_lag_and_late_messages_still_apply(broker):
    deployment = replace(
        broker.deployment, patience=WaitPolicy(max_topic_lag=timedelta(seconds=30))
    )
    broker.delivery(10, 10)
    broker.delivery(100, 1)
    assert get_published_stock(deployment) == {1: 10}

    broker.order(5, 4)
    assert get_published_stock(deployment) == {1: 10, 3: 6}


@pytest.mark.parametrize(
    "name",
    [
        "all_streams",
        "order_tiles",
        "daily_demand",
        "vehicle_states",
        "violation_windows",
        "drop_resent_orders",
        "fitted_predictions",
        "screened_intake",
    ],
)
def test_batch_replay_after_crash_is_idempotent(broker, name):
    for second in (0, 100):
        broker.reading(second, "7", temperature=9)
        broker.delivery(second, 10)
        broker.order(second, 3)
    rows_before_crash = to_sorted_tuples(
        run_until_caught_up(JOBS[name], broker.deployment)
    )
    assert rows_before_crash

    broker.lose_last_commits()
    assert (
        to_sorted_tuples(run_until_caught_up(JOBS[name], broker.deployment))
        == rows_before_crash
    )


def test_event_time_ledger_reorders_events_and_counts_late_movements(broker):
    broker.order(0, 4)
    broker.delivery(1, 1, sent=3600)
    assert (
        to_sorted_tuples(run_until_caught_up(event_time_stock, broker.deployment)) == []
    )

    broker.delivery(599, 10, sent=-1)
    broker.delivery(600, 100, sent=-1)
    broker.delivery(700, 2)
    broker.order(700, 3)
    assert to_sorted_tuples(
        run_until_caught_up(event_time_stock, broker.deployment), "seq", "stock"
    ) == [(1, 10), (2, 6)]

    journal_df = run_until_caught_up(event_time_stock, broker.deployment, final=True)
    assert [stock for _, stock in to_sorted_tuples(journal_df, "seq", "stock")] == [
        10,
        6,
        8,
        5,
        6,
    ]
    ledger = EventTimeLedger(broker.deployment, "event_time_stock")
    assert (
        ledger.late_count(),
        to_sorted_tuples(ledger.late_movements(), "quantity"),
    ) == (1, [(100,)])


def test_silence_is_recorded_while_open_and_closed_when_readings_resume(broker):
    broker.reading(0, "quiet")
    broker.reading(61, "other")
    assert to_sorted_tuples(
        run_until_caught_up(silences.silent_vehicles, broker.deployment)
    ) == [("quiet", timestamp_at(0), None)]

    broker.reading(90, "quiet")
    broker.reading(91, "other")
    assert to_sorted_tuples(
        run_until_caught_up(silences.silent_vehicles, broker.deployment)
    ) == [("quiet", timestamp_at(0), timestamp_at(90))]


def test_late_reading_does_not_open_retroactive_silence(broker):
    for second in (0, 50, 100, 101):
        broker.reading(second, "steady")
    assert (
        to_sorted_tuples(
            run_until_caught_up(silences.silent_vehicles, broker.deployment)
        )
        == []
    )
    broker.reading(5, "steady")
    assert (
        to_sorted_tuples(
            run_until_caught_up(silences.silent_vehicles, broker.deployment)
        )
        == []
    )


def test_sensor_clock_skew_does_not_make_other_readings_late(broker):
    for second, vehicle_id, event_second in [
        (0, "fast", 86_400),
        (1, "fast", 86_401),
        (2, "true", -598),
    ]:
        broker.reading(second, vehicle_id, sent=event_second)
        windows_df = run_until_caught_up(fleet.violation_windows, broker.deployment)
    assert to_sorted_tuples(windows_df, "vehicle_id", "window_start", "readings") == [
        ("fast", timestamp_at(86_370), 2),
        ("fast", timestamp_at(86_400), 2),
        ("true", timestamp_at(-630), 1),
        ("true", timestamp_at(-600), 1),
    ]


def test_each_resend_extends_deduplication_window_across_restarts(broker):
    for second in (0, 600, 1200, 1801):
        broker.order(second, 5, sent=0)
        deduplicated_df = run_until_caught_up(
            resends.drop_resent_orders, broker.deployment, final=second == 1801
        )
    assert to_sorted_tuples(deduplicated_df, "received_at") == [
        (timestamp_at(0),),
        (timestamp_at(1801),),
    ]


def test_running_job_emits_only_messages_older_than_its_clock(broker):
    job = supply_chain.inventory_updates(broker.deployment)
    for second in (0, 10):
        broker.delivery(second, 10)
        broker.order(second, 3)
    broker.delivery(20, 1)
    with running(job, clock=lambda: timestamp_at(15)) as wait_until:
        wait_until(lambda: job.result().count() >= 4)
    assert to_sorted_tuples(job.result(), "message_id", "quantity") == [
        (1, 10),
        (2, 7),
        (3, 17),
        (4, 14),
    ]
    assert get_published_stock(broker.deployment, final=True) == {
        1: 10,
        2: 7,
        3: 17,
        4: 14,
        5: 15,
    }


def test_single_factory_message_produces_forecast_within_five_seconds(broker):
    job = supply_chain.warehouse_inventory(broker.deployment)
    latencies = []
    with running(job) as wait_until:
        for sent_count in (1, 2, 3):
            start_time = time.monotonic()
            broker.delivery(broker.now(), 10)
            wait_until(
                lambda: len(
                    list(broker.folder.glob("inventory_predictions/*/inventory*"))
                )
                == sent_count
            )
            latencies.append(time.monotonic() - start_time)
    assert to_sorted_tuples(
        job.result().where("predicted_demand IS NOT NULL"), "quantity"
    ) == [(10,), (20,), (30,)]
    assert min(latencies) < 5


def test_silences_are_detected_when_all_vehicles_stop_reporting(broker):
    job = silences.silent_vehicles(broker.deployment)
    now = [timestamp_at(30)]
    broker.reading(0, "first")
    broker.reading(5, "last")
    with running(job, clock=lambda: now[0]) as wait_until:
        wait_until(
            lambda: broker.deployment.store("silent_vehicles").notes().get("waiting")
            == 0
        )
        assert to_sorted_tuples(job.result()) == []
        now[0] = timestamp_at(66)
        wait_until(lambda: job.result().count() > 0)
    assert to_sorted_tuples(job.result()) == [
        ("first", timestamp_at(0), None),
        ("last", timestamp_at(5), None),
    ]


def test_failed_clock_triggered_batch_is_replayed_unchanged(broker):
    flaky_topic = AppendOnlyTopic(
        str(broker.folder / "inventory_updates"), faults=[OSError("connection lost")]
    )
    deployment = replace(
        broker.deployment,
        topics={**broker.deployment.topics, "inventory_updates": flaky_topic},
    )
    broker.delivery(0, 10)
    with pytest.raises(OSError, match="connection lost"):
        supply_chain.warehouse_inventory(deployment).run(clock=lambda: timestamp_at(1))
    broker.delivery(0, 5)
    assert to_sorted_tuples(
        run_until_caught_up(supply_chain.warehouse_inventory, deployment), "quantity"
    ) == [(10,), (15,)]
    assert to_sorted_tuples(deployment.read("inventory_updates"), "quantity") == [
        (10,),
        (15,),
    ]


@pytest.mark.parametrize(
    "name, updates",
    [("confirm_orders", [(2, 0, 7)]), ("warehouse_inventory", [(1, 1, 10)])],
)
def test_each_stock_job_publishes_its_own_inventory_updates(broker, name, updates):
    broker.delivery(0, 10)
    broker.order(1, 3)
    run_until_caught_up(JOBS[name], broker.deployment, final=True)
    assert (
        to_sorted_tuples(
            broker.deployment.read("inventory_updates"),
            "message_id",
            "slot",
            "quantity",
        )
        == updates
    )


def test_payload_field_names_match_consumer_schemas(broker):
    broker.reading(0, "7")
    broker.delivery(0, 10)
    broker.order(1, 3)
    run_until_caught_up(supply_chain.all_streams, broker.deployment, final=True)
    stock_fields = ["warehouse_id", "vaccine_id", "quantity", "timestamp"]
    for topic, expected_fields in {
        "flagged_sensor_data": [
            "vehicle_id",
            "temperature",
            "timestamp",
            "violation_flag",
        ],
        "confirmed_orders": [
            "hospital_id",
            *stock_fields[1:],
            "estimated_delivery",
            "delivery_anomaly",
        ],
        "inventory_updates": stock_fields,
        "inventory_predictions": [*stock_fields, "Anomaly_Score", "Predicted_Demand"],
    }.items():
        assert (
            list(json.loads(broker.deployment.messages(topic).first().payload))
            == expected_fields
        )


@pytest.mark.parametrize(
    "setting, outcomes",
    [
        ("", [("accepted", 95), ("resent", None), ("mistyped", None)]),
        (
            "screens.resends = false",
            [("accepted", 95), ("accepted", 90), ("mistyped", None)],
        ),
        (
            "screens.bad_messages = false",
            [("accepted", 95), ("resent", None), ("accepted", 94)],
        ),
    ],
)
def test_intake_filters_exclude_duplicate_and_invalid_messages_from_stock(
    broker, setting, outcomes
):
    # Synthetic order whose hospital_id has the wrong data type.
    invalid_payload = '{"hospital_id": "one", "vaccine_id": 1, "quantity": 1}'
    deployment = broker.configured(setting)
    broker.delivery(0, 100)
    broker.order(1, 5)
    run_until_caught_up(screened_intake, deployment, final=True)
    broker.order(2, 5, sent=1)
    broker.raw("order_messages", 3, invalid_payload)
    orders_df = run_until_caught_up(screened_intake, deployment, final=True).where(
        "topic = 'order_messages'"
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            orders_df, "message_id", "outcome", "stock_after_draw"
        )
    ] == outcomes
    assert (
        to_sorted_tuples(read_intake_table(deployment, QUARANTINE), "payload")
        == [(invalid_payload,)] * deployment.screens.bad_messages
    )


def test_flow_failure_propagates_and_stops_other_flows(broker):
    def raise_sink_error(batch_df, batch_id):
        raise OSError("the sink is gone")

    broker.reading(0, "7")
    job = supply_chain.sensor_violations(broker.deployment)
    failing_flow = Flow(
        "failing",
        broker.deployment.stream("sensor_messages").writeStream.foreachBatch(
            raise_sink_error
        ),
    )
    with pytest.raises(StreamingQueryException, match="the sink is gone"):
        replace(job, flows=[*job.flows, failing_flow]).run()
    assert broker.deployment.spark.streams.active == []


@pytest.mark.parametrize("lost", ["checkpoints", "results"])
def test_restart_fails_when_state_or_checkpoint_is_missing(broker, tmp_path, lost):
    broker.order(0, 5)
    run_until_caught_up(order_totals.order_tiles, broker.deployment)
    broker.order(1, 5)
    with pytest.raises(StreamingQueryException, match="does not match the checkpoint"):
        run_until_caught_up(
            order_totals.order_tiles,
            replace(broker.deployment, **{lost: str(tmp_path / "elsewhere")}),
        )
