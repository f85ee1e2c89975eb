"""Test message decoding, encoding and validation. The corrupted payloads are synthetic."""

import json
import math
from datetime import datetime

from frostline.functions.times import (
    add_seconds,
    format_time,
    parse_time,
    to_instant,
    to_timestamp_ntz,
)
from frostline.operators.quarantine import Quarantine, validate_messages
from frostline.operators.sensors import flag_violations
from frostline.sources.codec import decode_json, encode_json
from frostline.sources.formats import FLAGGED_READING, HOSPITAL_ORDER, SENSOR_READING
from frostline.sources.tables import Tables
from tests.support import to_sorted_tuples


def messages(spark, payloads, payload_type="STRING"):
    return spark.createDataFrame(
        list(enumerate(payloads)), f"message_id BIGINT, payload {payload_type}"
    )


def to_tuples_by_message_id(df, *columns):
    return [row[1:] for row in to_sorted_tuples(df, "message_id", *columns)]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '{"quantity": 3, "hospital_id": 1}': (3, 1),
        '{"quantity": -2147483648, "hospital_id": 1}': (-(2**31), 1),
        '{"quantity": 3.7, "hospital_id": 1}': (None, 1),
        '{"quantity": "3", "hospital_id": 1}': (None, 1),
        '{"quantity": 99999999999, "hospital_id": 1}': (None, 1),
        '{"quantity": {"hospital_id": 2}, "hospital_id": 1}': (None, 1),
        '{"Quantity": 3, "hospital_id": 1}': (None, 1),
        '{"quantity": 3, "hospital_id": 1': (None, None),
        '[{"quantity": 3, "hospital_id": 1}]': (None, None),
        None: (None, None),
    }
    decoded_df = decode_json(messages(spark, cases), HOSPITAL_ORDER)
    assert to_tuples_by_message_id(decoded_df, "quantity", "hospital_id") == list(
        cases.values()
    )


def test_string_fields_accept_any_value_and_location_requires_numbers(spark):
    cases = {
        b'{"vehicle_id": 3, "temperature": 7, "location": {"latitude": 1}}': (
            "3",
            7.0,
            {"latitude": 1.0},
        ),
        b'{"vehicle_id": true, "temperature": "7.5", "location": {}}': (
            "true",
            None,
            {},
        ),
        b'{"location": {"latitude": 1, "longitude": "east"}, "temperature": 1e1}': (
            None,
            10.0,
            None,
        ),
        b'{"location": [1, 2], "temperature": "NaN", "vehicle_id": "\\u00e4"}': (
            "ä",
            None,
            None,
        ),
    }
    decoded_df = decode_json(messages(spark, cases, "BINARY"), SENSOR_READING)
    assert to_tuples_by_message_id(
        decoded_df, "vehicle_id", "temperature", "location"
    ) == list(cases.values())


def test_published_json_keeps_field_names_and_order_and_omits_nulls(spark):
    input_payload = '{"timestamp": "now", "location": {"height": 3}, "humidity": 60, "speed": null, "extra": 1}'
    flagged_df = flag_violations(
        decode_json(messages(spark, [input_payload, "junk"]), SENSOR_READING)
    )
    published = [
        json.loads(payload)
        for (payload,) in to_tuples_by_message_id(
            encode_json(flagged_df, FLAGGED_READING), "payload"
        )
    ]
    assert [list(message.items()) for message in published] == [
        [
            ("humidity", 60),
            ("location", {"height": 3}),
            ("timestamp", "now"),
            ("violation_flag", True),
        ],
        [("violation_flag", False)],
    ]


def test_violation_flag_at_threshold_boundaries(spark):
    cases = {
        (2.0, 54.99, 1379.99): False,
        (8.0, None, None): False,
        (None, None, None): False,
        (1.99, 30.0, 900.0): True,
        (8.01, 30.0, 900.0): True,
        (None, 55.0, 900.0): True,
        (5.0, None, 1380.0): True,
        (math.nan, 30.0, 900.0): True,
    }
    schema = "message_id INT, temperature DOUBLE, humidity DOUBLE, radiation DOUBLE"
    readings_df = spark.createDataFrame(
        [(message_id, *case) for message_id, case in enumerate(cases)], schema
    )
    assert to_tuples_by_message_id(flag_violations(readings_df), "violation_flag") == [
        (flag,) for flag in cases.values()
    ]


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "0001-01-01 00:00:00", "1582-10-10 00:00:00"]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00",
        "2024-03-01 10:00:00.0",
        "",
        None,
    ]
    times_df = messages(spark, valid + invalid).withColumn(
        "time", format_time(parse_time("payload"))
    )
    assert to_tuples_by_message_id(times_df, "time") == [(text,) for text in valid] + [
        (None,)
    ] * len(invalid)


def test_timestamps_ignore_dst_gap_in_session_time_zone(spark):
    timestamp_col = parse_time("payload")
    result_df = messages(spark, ["2024-03-10 01:30:00"]).select(
        to_timestamp_ntz(to_instant(add_seconds(timestamp_col, 3600)))
    )
    assert to_sorted_tuples(result_df) == [(datetime(2024, 3, 10, 2, 30),)]


def test_each_message_is_accepted_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    received_df = Tables(spark, awkward_dir).read("order_messages")
    quarantine = Quarantine(spark, str(tmp_path))
    for snapshot_df in (
        received_df.where("message_id < 100"),
        received_df,
        received_df,
    ):
        quarantine.write(
            "order_messages", validate_messages(snapshot_df, HOSPITAL_ORDER)
        )

    valid_df = quarantine.good_messages("order_messages")
    quarantined_df = quarantine.bad_messages()
    assert sorted(
        to_sorted_tuples(valid_df, "message_id")
        + to_sorted_tuples(quarantined_df, "message_id")
    ) == to_sorted_tuples(received_df, "message_id")
    expected_df = decode_json(
        received_df.join(quarantined_df, "message_id", "left_anti"), HOSPITAL_ORDER
    )
    assert to_sorted_tuples(valid_df) == to_sorted_tuples(
        expected_df, *valid_df.columns
    )
