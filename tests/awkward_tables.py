"""Small input tables dense with edge cases: ties, duplicates, nulls, extreme values, clock skew and malformed JSON.

All data, including the corrupted payloads, is synthetic.
"""

import json
import math
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import product
from random import Random

ARCHIVE_TIME_RANGE = (datetime(2024, 2, 8), datetime(2024, 3, 11))
TOPIC_TIME_RANGE = (datetime(2024, 3, 11), datetime(2024, 4, 1))

INT_MAX = 2**31 - 1
VEHICLE_IDS = ["1", "1", "1", "2", "3", "01", " 1", "", 'Ä"\\\n', "Ａ", "\U0001f69a"]
VACCINE_IDS = [1, 1, 1, 1, 2, 2, 3, 0, -4, INT_MAX]
EVENT_GAPS_SECONDS = [0, 0, 0, 1, 5, 5, 5, 20, 30, 59, 60, 61, 600, 601]
ARRIVAL_DELAYS_SECONDS = [
    0,
    0,
    0,
    0.25,
    1,
    7,
    7.9,
    8,
    20,
    21,
    600,
    600.5,
    601,
    90_000,
    -0.5,
    -30,
    -3600,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-03-01",
    "2024-02-30{}10:00:00",
    "2024-03-01{}24:00:00",
    "2024-03-01{}10:00:60",
    "2024-3-01{}10:00:00",
    "2024-03-01{}10:00:00Z",
    "2024-03-01{}10:00:0Z",
    "2024-03-01{}10:00:0 ",
    "2024-03-01{}10:0:0.1",
    "2024-03-01{}10:00:00\n",
    " 2024-03-01{}10:00:00",
    "2024-03-01_10:00:00",
]
INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "not json",
    "[]",
    "null",
    "7",
    '"text"',
    '[{"quantity": 5}]',
    "{",
    '{"quantity": }',
]
WRONG_TYPE_VALUES = [
    "3",
    "",
    "NaN",
    3.7,
    99_999_999_999,
    True,
    [1],
    {"latitude": "north"},
]
MODEL_SHAPES = {
    "delivery": {"w1": (4, 3), "b1": (1, 3), "w2": (3, 4), "b2": (1, 4)},
    "inventory": {"w1": (1, 4), "b1": (1, 4), "w2": (4, 1), "b2": (1, 1)},
    "demand": {
        "w1": (4, 32),
        "u": (8, 32),
        "b1": (1, 32),
        "w2": (8, 1),
        "b2": (1, 1),
        "recent": (7, 4),
    },
}
MODEL_RANGES = {
    "delivery": [(1, 10), (4, 4), (0, 30), (0, 23)],
    "inventory": [(-20, 60)],
    "demand": [(0, 80), (-50, 200), (-3, 14), (0, 9)],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    random = Random(seed)
    tables = {
        "vehicle_readings": _generate_archive_rows(random, _generate_reading, "T", 700),
        "hospital_orders": _generate_archive_rows(random, _generate_order, " ", 700),
        "factory_updates": _generate_archive_rows(random, _generate_update, " ", 300),
        "sensor_messages": _generate_topic_messages(
            random, _generate_reading_message, "T", 600
        ),
        "order_messages": _generate_topic_messages(random, _generate_order, " ", 500),
        "factory_messages": _generate_topic_messages(
            random, _generate_update, " ", 220
        ),
        "routes": [
            {
                "warehouse_id": warehouse_id,
                "hospital_id": hospital_id,
                "travel_hours": random.randint(1, 10),
            }
            for warehouse_id, hospital_id in product([1, 2, 3, INT_MAX], range(1, 8))
            if random.random() < 0.85
        ],
        "model_weights": _generate_model_weights(random),
    }
    return tables | {
        "shipments": _generate_shipments(
            random, tables["hospital_orders"], tables["vehicle_readings"]
        )
    }


def _generate_shipments(
    random: Random, orders: list[dict], readings: list[dict]
) -> list[dict]:
    """Generate shipments scanned at or near a vehicle's reading times, or hours after an order, some out of order."""
    rows = []
    for shipment_id in range(900):
        order = random.choice(orders)
        reading = random.choice(readings)
        loaded_at = random.choice([order, reading])["received_at"] - timedelta(
            seconds=random.choice(ARRIVAL_DELAYS_SECONDS)
        )
        fields = {
            "order_message_id": random.choice([order["message_id"]] * 20 + [-99]),
            "vehicle_id": reading.get("vehicle_id"),
            "loaded_at": loaded_at,
            "delivered_at": loaded_at
            + timedelta(
                seconds=random.choice(
                    [*EVENT_GAPS_SECONDS, *ARRIVAL_DELAYS_SECONDS, 48 * 3600]
                )
            ),
        }
        rows.append(
            {"shipment_id": shipment_id}
            | {name: value for name, value in fields.items() if random.random() > 0.05}
        )
    return rows


def _events(
    random: Random,
    generate_fields: Callable,
    separator: str,
    count: int,
    time_range: tuple,
) -> list[tuple[dict, datetime]]:
    """Generate bursts of (fields, arrival time) pairs. The first burst crosses the end of ``time_range``."""
    start, end = time_range
    events, time = [], end - timedelta(seconds=22)
    for index in range(count):
        if index < 30:
            time += timedelta(seconds=1)
        elif index == 30 or random.random() < 0.12:
            time = start + timedelta(
                days=random.randrange((end - start).days),
                hours=random.choice([2, 8, 23.99]),
            )
        else:
            time += timedelta(seconds=random.choice(EVENT_GAPS_SECONDS))
        fields = {
            name: None if random.random() < 0.04 else value
            for name, value in generate_fields(random, time).items()
        }
        fields["timestamp"] = _generate_timestamp_string(random, time, separator)
        events.append(
            (fields, time + timedelta(seconds=random.choice(ARRIVAL_DELAYS_SECONDS)))
        )
        while random.random() < 0.1:
            events.append(
                (
                    fields,
                    events[-1][1]
                    + timedelta(seconds=random.choice([0, 400, 600, 600.5])),
                )
            )
    random.shuffle(events)
    return events


def _generate_archive_rows(
    random: Random, generate_fields: Callable, separator: str, count: int
) -> list[dict]:
    rows = [
        {
            **fields,
            "message_id": message_id,
            "event_time": fields["timestamp"],
            "received_at": received_at,
        }
        for message_id, (fields, received_at) in enumerate(
            _events(random, generate_fields, separator, count, ARCHIVE_TIME_RANGE),
            start=-5,
        )
    ]
    blank_row = {"message_id": 10**15, "received_at": ARCHIVE_TIME_RANGE[0]}
    duplicated_row = next(row for row in rows if None not in row.values())
    return [*rows, *random.sample(rows, 20), *[duplicated_row] * 50, blank_row]


def _generate_topic_messages(
    random: Random, generate_fields: Callable, separator: str, count: int
) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "message_key": random.choice([*VEHICLE_IDS, None, str(message_id)]),
            "payload": _generate_payload(random, fields),
            "received_at": received_at,
        }
        for message_id, (fields, received_at) in enumerate(
            _events(random, generate_fields, separator, count, TOPIC_TIME_RANGE),
            start=-5,
        )
    ]


def _generate_payload(random: Random, fields: dict) -> str | None:
    target_field = random.choice(list(fields))
    other_fields = {key: value for key, value in fields.items() if key != target_field}
    valid_payload = json.dumps(fields)
    edge_case_payloads = [
        random.choice(INVALID_PAYLOADS),
        "{}",
        valid_payload[: random.randrange(len(valid_payload))],
        json.dumps(other_fields),
        json.dumps({**other_fields, target_field.upper(): fields[target_field]}),
        json.dumps(
            {**fields, target_field: random.choice(WRONG_TYPE_VALUES)},
            separators=(",", ":"),
        ),
        json.dumps(
            {**fields, target_field: random.choice(WRONG_TYPE_VALUES)},
            separators=(",", ":"),
        )[:-1],
        json.dumps({"né.e": None, "debug": {"quantity": [1, {"speed": 2}]}, **fields}),
        '{"note": "a raw\tcontrol character", "quantity": 5}',
        json.dumps(dict(reversed(fields.items())), indent=2),
    ]
    return random.choice(edge_case_payloads) if random.random() < 0.3 else valid_payload


def _generate_timestamp_string(
    random: Random, time: datetime, separator: str
) -> str | None:
    if random.random() < 0.94:
        return time.isoformat(separator, "seconds")
    template = random.choice(
        [
            *INVALID_TIMESTAMPS,
            time.isoformat("T" if separator == " " else " ", "seconds"),
        ]
    )
    return template and template.format(separator)


def _generate_reading(random: Random, time: datetime) -> dict:
    return {
        "vehicle_id": random.choice(VEHICLE_IDS),
        "temperature": random.choice(
            [
                2,
                8,
                4.5,
                5.25,
                6.125,
                7,
                1.99,
                8.01,
                -127,
                85,
                math.nan,
                math.inf,
                -math.inf,
            ]
        ),
        "humidity": random.choice([20, 30.5, 41, 47, 50, 54.99, 54.99, 55, math.nan]),
        "radiation": random.choice(
            [0, 900, 1000.5, 1100, 1200, 1379.99, 1379.99, 1380]
        ),
        "speed": random.choice([-1, 0, 33.3, 1e-7, 1e22]),
        "latitude": random.choice([-90, 90, -0.1, 0, 6.25, 6.3, 90.01, 999, math.nan]),
        "longitude": random.choice([-180, 180, -0.25, 4.9, 4.95, 999]),
    }


def _generate_reading_message(random: Random, time: datetime) -> dict:
    """Generate a JSON-compatible reading with finite numbers, a nested location and an often numeric vehicle ID."""
    fields = {
        name: 5.5 if isinstance(value, float) and not math.isfinite(value) else value
        for name, value in _generate_reading(random, time).items()
    }
    location = {name: fields.pop(name) for name in ("latitude", "longitude")}
    fields["location"] = random.choice(
        [location, location, location, {}, {"latitude": 1}, {**location, "height": 3}]
    )
    if fields["vehicle_id"] in ("1", "2") and random.random() < 0.7:
        fields["vehicle_id"] = int(fields["vehicle_id"])
    return fields


def _generate_quantity(random: Random, vaccine_id: int) -> int:
    """Pick a multiple of five so stock often hits exactly zero. Vaccine -4 instead pushes stock far beyond 32 bits."""
    if vaccine_id == -4:
        return random.choice([-INT_MAX - 1, -INT_MAX, 7])
    return random.choice([5, 5, 5, 5, 10, 10, 15, 0, -5])


def _generate_order(random: Random, time: datetime) -> dict:
    vaccine_id = random.choice(VACCINE_IDS)
    expected_delivery = time + timedelta(
        hours=random.choice([3, 5, 47, 48, 48, 72]),
        seconds=random.choice([-1, 0, 0, 1]),
    )
    return {
        "hospital_id": random.randint(1, 8),
        "vaccine_id": vaccine_id,
        "quantity": _generate_quantity(random, vaccine_id),
        "expected_delivery": _generate_timestamp_string(random, expected_delivery, " "),
    }


def _generate_update(random: Random, time: datetime) -> dict:
    fields = {"factory_id": random.choice([1, 1, 1, 2, 3])}
    for slot in (1, 2):
        vaccine_id = fields[f"vaccine_id_{slot}"] = random.choice(VACCINE_IDS)
        fields[f"quantity_id_{slot}"] = _generate_quantity(random, vaccine_id)
        fields[f"batch_id_{slot}"] = 1000 * slot + random.randint(0, 9)
    return fields


def _generate_model_weights(random: Random) -> list[dict]:
    """Generate random model weights, with some matrix entries missing and some out of bounds."""
    entries = [
        (model, tensor, row, column, random.gauss(0, 0.6))
        for model, shapes in MODEL_SHAPES.items()
        for tensor, (num_rows, num_columns) in shapes.items()
        for row, column in product(range(-1, num_rows + 1), range(-1, num_columns + 1))
        if random.random() < 0.9
    ]
    for model, ranges in MODEL_RANGES.items():
        for column, (low, high) in enumerate(ranges):
            entries += [
                (model, "low", 0, column, low),
                (model, "high", 0, column, high),
            ]
    return [
        dict(zip(("model_name", "tensor", "row_no", "col_no", "weight"), entry))
        for entry in entries
    ]
