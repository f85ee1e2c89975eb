"""Test reports on a small dataset with hand-calculated expected results."""

from datetime import date

import pytest

from frostline.plans import orders, sensors, stock
from tests.support import timestamp_at, to_sorted_tuples, write_tables

DAY = 86_400
KM_PER_DEGREE = 111.19493


def make_archive_rows(separator, *events):
    """Build archive rows from (offset in seconds, fields) pairs."""
    return [
        {
            "message_id": message_id,
            "event_time": timestamp_at(second).isoformat(separator),
            "received_at": timestamp_at(second),
            **fields,
        }
        for message_id, (second, fields) in enumerate(events)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables for one van making two trips along the equator and one warehouse whose stock hits zero, then goes negative."""

    def make_reading(second, temperature, longitude):
        return second, {
            "vehicle_id": "van",
            "temperature": temperature,
            "latitude": 0,
            "longitude": longitude,
        }

    def make_delivery(second, quantity, batch_id):
        return second, {
            "factory_id": 9,
            "vaccine_id_1": 1,
            "quantity_id_1": quantity,
            "batch_id_1": batch_id,
        }

    def make_order(second, quantity, hospital_id):
        return second, {
            "vaccine_id": 1,
            "hospital_id": hospital_id,
            "quantity": quantity,
        }

    readings = [(0, 10, 0), (60, 9, 999), (121, 0, 1), (151, 5, 3), (752, 11, 50)]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        vehicle_readings=make_archive_rows(
            "T", *(make_reading(*row) for row in readings)
        ),
        factory_updates=make_archive_rows(
            " ",
            make_delivery(0, 10, 1000),
            make_delivery(30, 4, 1006),
            make_delivery(2 * DAY, 1, 1001),
        ),
        hospital_orders=make_archive_rows(
            " ", make_order(0, 10, 71), make_order(20, 5, 72), make_order(40, 7, 72)
        ),
        routes=[
            {"warehouse_id": 1, "hospital_id": hospital_id, "travel_hours": 2}
            for hospital_id in (71, 72)
        ],
    )


def test_episode_ends_on_in_range_reading_or_gap_over_one_minute(spark, data_dir):
    episodes = to_sorted_tuples(
        sensors.violation_episodes(spark, data_dir),
        "episode_no",
        "started_at",
        "ended_at",
        "readings",
    )
    assert episodes == [
        (1, timestamp_at(0), timestamp_at(60), 2),
        (2, timestamp_at(121), timestamp_at(121), 1),
        (3, timestamp_at(752), timestamp_at(752), 1),
    ]


def test_exposure_per_reading_is_capped_at_one_minute(spark, data_dir):
    assert to_sorted_tuples(sensors.temperature_exposure(spark, data_dir)) == [
        ("van", 210, 30, 120, 2 + 1 + 1.0)
    ]


def test_distance_skips_invalid_coordinates_and_resets_between_trips(spark, data_dir):
    trips = to_sorted_tuples(
        sensors.vehicle_trips(spark, data_dir),
        "started_at",
        "readings",
        "violations",
        "distance_km",
    )
    assert trips == [
        (timestamp_at(0), 4, 3, pytest.approx(3 * KM_PER_DEGREE)),
        (timestamp_at(752), 1, 1, 0),
    ]


def test_ongoing_interval_includes_order_time_and_excludes_delivery_time(
    spark, data_dir
):
    hourly_totals = to_sorted_tuples(
        orders.ongoing_orders_hourly(spark, data_dir), "at_hour", "order_count", "units"
    )
    assert hourly_totals == [
        (timestamp_at(0), 1, 10),
        (timestamp_at(3600), 3, 22),
        (timestamp_at(7200), 2, 12),
    ]


def test_daily_stock_is_forward_filled_and_skipped_orders_count_as_demand(
    spark, data_dir
):
    daily_rows = to_sorted_tuples(
        stock.daily_stock(spark, data_dir), "event_date", "stock", "demand"
    )
    assert daily_rows == [
        (date(2024, 3, 12), -3, 22),
        (date(2024, 3, 13), -3, 0),
        (date(2024, 3, 14), -2, 0),
    ]


def test_stockout_lasts_until_stock_is_positive(spark, data_dir):
    periods = to_sorted_tuples(stock.stockout_periods(spark, data_dir))
    assert periods == [
        (1, 1, timestamp_at(0), timestamp_at(30), 2, 1, 0),
        (1, 2, timestamp_at(40), None, 1, 0, -3),
    ]


def test_backorder_is_filled_from_later_batches_up_to_available_units(spark, data_dir):
    allocations = to_sorted_tuples(
        stock.batch_trace(spark, data_dir), "hospital_id", "batch_id", "units"
    )
    assert allocations == [(71, 1000, 10), (72, None, 2), (72, 1001, 1), (72, 1006, 4)]


def test_batch_id_gaps_and_restarts_are_reported(spark, data_dir):
    findings = to_sorted_tuples(
        stock.factory_batch_gaps(spark, data_dir),
        "previous_batch_id",
        "batch_id",
        "finding",
    )
    assert findings == [(1000, 1006, "gap"), (1006, 1001, "restart")]


def test_restock_at_order_time_counts_as_previous_not_next(spark, data_dir):
    waits = to_sorted_tuples(
        stock.restock_wait(spark, data_dir),
        "ts",
        "last_restock_at",
        "wait_seconds",
        "next_units",
    )
    assert waits == [
        (timestamp_at(0), timestamp_at(0), 30, 4),
        (timestamp_at(20), timestamp_at(0), 10, 4),
        (timestamp_at(40), timestamp_at(30), 2 * DAY - 40, 1),
    ]


def test_vehicle_and_units_panels_are_sorted(spark, tmp_path):
    shuffled = [3, 6, 1, 7, 5, 2, 4]
    data_dir = write_tables(
        tmp_path,
        vehicle_readings=make_archive_rows(
            "T", *((second, {"vehicle_id": str(9 - second)}) for second in shuffled)
        ),
        hospital_orders=make_archive_rows(
            " ",
            *(
                (0, {"vaccine_id": vaccine_id, "quantity": 1})
                for vaccine_id in [*shuffled, None]
            ),
        ),
    )
    assert [
        row.vehicle_id
        for row in sensors.vehicle_status(spark, data_dir, timestamp_at(7)).collect()
    ] == list("8765432")
    assert [
        row.vaccine_id for row in orders.units_by_vaccine(spark, data_dir).collect()
    ] == [None, *sorted(shuffled)]
