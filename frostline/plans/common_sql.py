"""Shared SQL expressions and CTEs for the DuckDB reference queries.

They deliberately share no code or constants with the Spark implementation, so that the tests can catch its bugs.
"""

VIOLATION_PREDICATE = "coalesce(temperature < 2 OR temperature > 8 OR humidity >= 55 OR radiation >= 1380, false)"


def parse_timestamp_sql(column: str, separator: str = " ") -> str:
    fmt = f"'%Y-%m-%d{separator}%H:%M:%S'"
    parsed = f"try_strptime({column}, {fmt})"
    return f"CASE WHEN year({parsed}) >= 1 AND strftime({parsed}, {fmt}) = {column} THEN {parsed} END"


def json_int(path: str) -> str:
    return f"CASE WHEN json_type(doc, {path}) IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> ({path}) AS INTEGER) END"


def json_double(path: str) -> str:
    return f"CASE WHEN json_type(doc, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> ({path}))::DOUBLE END"


def json_number_map(path: str) -> str:
    value_types = f"json_type(doc -> ({path}), '$.*')"
    return f"""CASE WHEN json_type(doc, {path}) = 'OBJECT'
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], {value_types}) THEN doc -> ({path}) END"""


def parse_payload_sql(topic: str) -> str:
    """Build a subquery that adds ``doc`` to a topic's messages: the payload if it is a JSON object, else null."""
    return f"""(SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS doc
        FROM {topic})"""


def _extract_fields_sql(extractor, *field_names: str) -> str:
    return ", ".join(
        f"""{extractor(f"'$.{name}'")} AS {name}""" for name in field_names
    )


def build_ledger_cte(name: str, movements: str, order_by: str) -> str:
    """Build the CTE ``name``, which recursively computes ``seq``, ``stock`` and ``applied`` for ``movements``."""
    return f"""
{name}_events AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY {order_by}) AS seq FROM {movements}),
{name}_steps AS (
    SELECT DISTINCT warehouse_id, 0::BIGINT AS seq, 0::BIGINT AS stock, true AS applied FROM {name}_events
    UNION ALL
    SELECT e.warehouse_id, e.seq,
        CASE WHEN e.kind = 0 THEN s.stock + e.quantity WHEN s.stock = 0 THEN 0 ELSE s.stock - e.quantity END,
        e.kind = 0 OR s.stock <> 0
    FROM {name}_steps s JOIN {name}_events e ON e.warehouse_id = s.warehouse_id AND e.seq = s.seq + 1),
{name} AS MATERIALIZED (SELECT * FROM {name}_events JOIN {name}_steps USING (warehouse_id, seq))"""


READINGS = f"""
readings AS (SELECT *, {parse_timestamp_sql("event_time", "T")} AS ts, {VIOLATION_PREDICATE} AS violation_flag FROM vehicle_readings),
histories AS (SELECT * FROM readings WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL)"""


def _build_confirmed_cte(name: str, orders: str) -> str:
    return f"""
{name} AS (
    SELECT o.*, r.travel_hours, o.ts + to_hours(r.travel_hours) AS estimated_ts,
        date_diff('second', estimated_ts, {parse_timestamp_sql("expected_delivery")}) AS slack,
        r.travel_hours AS delivery_time, r.travel_hours AS distance, hour(o.ts)::INTEGER AS order_hour,
        r.travel_hours IS NOT NULL AND o.quantity IS NOT NULL AND o.ts IS NOT NULL AS complete
    FROM {orders} o LEFT JOIN routes r ON r.warehouse_id = o.vaccine_id AND r.hospital_id = o.hospital_id)"""


ARCHIVED_ORDERS = f"archived_orders AS (SELECT *, {parse_timestamp_sql('event_time')} AS ts FROM hospital_orders)"
CONFIRMED = f"{ARCHIVED_ORDERS}, {_build_confirmed_cte('confirmed', 'archived_orders')}"


def _movements(name: str, updates: str, orders: str) -> str:
    slots_sql = " UNION ALL ".join(
        f"""SELECT message_id, {slot} AS slot, factory_id, vaccine_id_{slot} AS vaccine_id,
            quantity_id_{slot} AS quantity, batch_id_{slot} AS batch_id, event_time, ts, received_at FROM {updates}"""
        for slot in (1, 2)
    )
    return f"""
{name}_slots AS ({slots_sql}),
{name} AS (
    SELECT *, vaccine_id AS warehouse_id
    FROM (SELECT *, 0 AS kind FROM {name}_slots
          UNION ALL BY NAME
          SELECT message_id, 0 AS slot, hospital_id, vaccine_id, quantity, event_time, ts, received_at, 1 AS kind
          FROM {orders})
    WHERE vaccine_id IS NOT NULL AND quantity IS NOT NULL)"""


MOVEMENTS = f"""{ARCHIVED_ORDERS},
archived_updates AS (SELECT *, {parse_timestamp_sql("event_time")} AS ts FROM factory_updates),
{_movements("archived", "archived_updates", "archived_orders")},
movements AS (SELECT * FROM archived WHERE ts IS NOT NULL)"""

EVENT_ORDER = "ts, kind, quantity, message_id, slot"
LEDGER = f"{MOVEMENTS}, {build_ledger_cte('ledger', 'movements', EVENT_ORDER)}"

DAILY = f"""{LEDGER},
calendar AS (
    SELECT vaccine_id, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS event_date
    FROM ledger GROUP BY vaccine_id),
active_days AS (
    SELECT vaccine_id, ts::DATE AS event_date, arg_max(stock, seq) AS stock,
        sum(quantity) FILTER (kind = 1) AS demand, count(*) FILTER (kind = 1) AS order_count
    FROM ledger GROUP BY ALL),
daily AS (
    SELECT vaccine_id, event_date,
        last_value(stock IGNORE NULLS) OVER (PARTITION BY vaccine_id ORDER BY event_date) AS stock,
        coalesce(demand, 0)::BIGINT AS demand, coalesce(order_count, 0) AS order_count
    FROM calendar LEFT JOIN active_days USING (vaccine_id, event_date))"""

LIVE_READINGS = f"""
decoded_readings AS (
    SELECT message_id, received_at, doc ->> '$.vehicle_id' AS vehicle_id,
        {_extract_fields_sql(json_double, "temperature", "humidity", "radiation", "speed")},
        {_extract_fields_sql(json_number_map, "location")}, doc ->> '$.timestamp' AS event_time
    FROM {parse_payload_sql("sensor_messages")}),
live_readings AS (
    SELECT *, (location ->> '$.latitude')::DOUBLE AS latitude, (location ->> '$.longitude')::DOUBLE AS longitude,
        {parse_timestamp_sql("event_time", "T")} AS ts, {VIOLATION_PREDICATE} AS violation_flag
    FROM decoded_readings)"""

LIVE_ORDERS = f"""
decoded_orders AS (
    SELECT message_id, received_at, {_extract_fields_sql(json_int, "hospital_id", "vaccine_id", "quantity")},
        doc ->> '$.timestamp' AS event_time, doc ->> '$.expected_delivery' AS expected_delivery
    FROM {parse_payload_sql("order_messages")}),
live_orders AS (SELECT *, {parse_timestamp_sql("event_time")} AS ts FROM decoded_orders),
{_build_confirmed_cte("live_confirmed", "live_orders")}"""

LIVE_UPDATES = f"""
decoded_updates AS (
    SELECT message_id, received_at, {_extract_fields_sql(json_int, "factory_id", "vaccine_id_1", "quantity_id_1", "batch_id_1")},
        {_extract_fields_sql(json_int, "vaccine_id_2", "quantity_id_2", "batch_id_2")}, doc ->> '$.timestamp' AS event_time
    FROM {parse_payload_sql("factory_messages")}),
live_updates AS (SELECT *, {parse_timestamp_sql("event_time")} AS ts FROM decoded_updates)"""

LIVE_MOVEMENTS = f"{LIVE_ORDERS}, {LIVE_UPDATES}, {_movements('live_movements', 'live_updates', 'live_orders')}"
LIVE_LEDGER = f"{LIVE_MOVEMENTS}, {build_ledger_cte('live_ledger', 'live_movements', 'received_at, kind, message_id, slot')}"


def build_model_cte(name: str) -> str:
    """Build the single-row CTE ``<name>_model``, whose ``<name>_cells`` maps ``'tensor row column'`` to weights."""
    return f"""
{name}_model AS MATERIALIZED (
    SELECT map(list(concat_ws(' ', tensor, row_no, col_no)), list(weight)) AS {name}_cells
    FROM model_weights WHERE model_name = '{name}')"""


def tensors(model: str, **shapes: tuple[int, int]) -> str:
    """Build a select list that returns each tensor as a nested list in column-major order."""
    return ", ".join(
        f"""[[coalesce({model}_cells[concat_ws(' ', '{tensor}', r, c)], 0) FOR r IN range({num_rows})]
            FOR c IN range({num_cols})] AS {tensor}"""
        for tensor, (num_rows, num_cols) in shapes.items()
    )


def scale_inputs_sql(values: str, num_features: int) -> str:
    """Build an expression that min-max scales a list of inputs using the ``low`` and ``high`` columns."""
    return f"""[if(high[i] = low[i], 0, (({values})[i] - low[i][1]) / (high[i][1] - low[i][1]))
        FOR i IN range(1, {num_features + 1})]"""


def build_autoencoder_cte(
    name: str, model: str, source: str, features: list[str], hidden_units: int
) -> str:
    """Build the CTE ``name`` with reconstruction ``errors`` and their mean ``score`` per distinct feature vector."""
    num_features = len(features)
    columns_sql = ", ".join(features)
    layers = tensors(
        model,
        w1=(num_features, hidden_units),
        b1=(1, hidden_units),
        w2=(hidden_units, num_features),
        b2=(1, num_features),
    )
    return f"""{build_model_cte(model)},
{name} AS MATERIALIZED (
    SELECT {columns_sql}, errors, list_avg(errors) AS score
    FROM (SELECT *, [abs(list_dot_product(h, w2[i]) + b2[i][1] - s[i]) FOR i IN range(1, {num_features + 1})] AS errors
    FROM (SELECT *, [tanh(list_dot_product(s, w1[j]) + b1[j][1]) FOR j IN range(1, {hidden_units + 1})] AS h
    FROM (SELECT *, {scale_inputs_sql(f"[{columns_sql}]", num_features)} AS s
    FROM (SELECT DISTINCT {columns_sql} FROM {source} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in features)}),
         (SELECT {layers}, {tensors(model, low=(1, num_features), high=(1, num_features))} FROM {model}_model)))))"""


LSTM = f"""{build_model_cte("demand")},
lstm AS MATERIALIZED (
    SELECT {tensors("demand", w1=(4, 32), u=(8, 32), b1=(1, 32), w2=(8, 1), b2=(1, 1))},
        {tensors("demand", low=(1, 4), high=(1, 4), recent=(7, 4))}
    FROM demand_model)"""


def build_forecast_cte(name: str, windows: str) -> str:
    """Build the CTE ``name`` with the ``id`` and LSTM ``forecast`` per row of ``windows``; ``steps`` must be scaled."""

    def build_gate_sql(gate_index: int) -> str:
        return f"(1 / (1 + exp(least(-z[{8 * gate_index} + j], 700))))"

    return f"""
{name}_steps AS (
    SELECT id, steps, 0 AS done, [0.0::DOUBLE FOR j IN range(8)] AS h, [0.0::DOUBLE FOR j IN range(8)] AS c
    FROM {windows}
    UNION ALL
    SELECT id, steps, done + 1, [{build_gate_sql(3)} * tanh(cell[j]) FOR j IN range(1, 9)], cell
    FROM (SELECT *, [{build_gate_sql(1)} * c[j] + {build_gate_sql(0)} * tanh(z[16 + j]) FOR j IN range(1, 9)] AS cell
    FROM (SELECT id, steps, done, c,
            [list_dot_product(steps[done + 1], w1[j]) + list_dot_product(h, u[j]) + b1[j][1] FOR j IN range(1, 33)] AS z
          FROM {name}_steps, lstm WHERE done < 7))),
{name} AS MATERIALIZED (
    SELECT id, (list_dot_product(h, w2[1]) + b2[1][1]) * (high[1][1] - low[1][1]) + low[1][1] AS forecast
    FROM {name}_steps, lstm WHERE done = 7)"""


def build_stock_forecasts_cte(additions: str) -> str:
    """Build the CTE ``stock_forecasts``: the stored model's ``forecast`` per stock level (``id``) in ``additions``."""
    return f"""{LSTM},
stock_windows AS (
    SELECT stock AS id,
        [[if(day = 7 AND i IN (2, 3), last_day[i], recent[i][day]) FOR i IN range(1, 5)]
            FOR day IN range(1, 8)] AS steps
    FROM (SELECT stock, recent, {scale_inputs_sql("[0, stock, stock / 15, 0]", 4)} AS last_day
          FROM (SELECT DISTINCT stock FROM {additions}), lstm)),
{build_forecast_cte("stock_forecasts", "stock_windows")}"""
