"""DuckDB reference queries for the raw topics."""

from frostline.plans.common_sql import (
    LIVE_ORDERS,
    LIVE_READINGS,
    LIVE_UPDATES,
    READINGS,
    json_double,
    json_int,
    json_number_map,
    parse_timestamp_sql,
    parse_payload_sql,
)

_FIELD_VALIDATION_CTES = f"""
topics AS (
    SELECT 'sensor_messages' AS topic, * FROM {parse_payload_sql("sensor_messages")}
    UNION ALL SELECT 'order_messages', * FROM {parse_payload_sql("order_messages")}
    UNION ALL SELECT 'factory_messages', * FROM {parse_payload_sql("factory_messages")}),
schemas AS (
    SELECT topic, kind, unnest(names) AS field_name
    FROM (VALUES
        ('sensor_messages', 'text', ['vehicle_id']),
        ('sensor_messages', 'double', ['temperature', 'humidity', 'radiation', 'speed']),
        ('sensor_messages', 'map', ['location']),
        ('sensor_messages', 'logger time', ['timestamp']),
        ('order_messages', 'int', ['hospital_id', 'vaccine_id', 'quantity']),
        ('order_messages', 'time', ['timestamp', 'expected_delivery']),
        ('factory_messages', 'int', ['factory_id', 'vaccine_id_1', 'quantity_id_1', 'batch_id_1',
                                     'vaccine_id_2', 'quantity_id_2', 'batch_id_2']),
        ('factory_messages', 'time', ['timestamp'])) AS declared(topic, kind, names)),
verdicts AS (
    SELECT topic, message_id, field_name,
        CASE WHEN doc IS NULL THEN 'unreadable'
             WHEN sent IS NULL THEN 'absent'
             WHEN kind = 'int' AND ({json_int("path")}) IS NULL THEN 'mistyped'
             WHEN kind = 'double' AND ({json_double("path")}) IS NULL THEN 'mistyped'
             WHEN kind = 'map' AND ({json_number_map("path")}) IS NULL THEN 'mistyped'
             WHEN kind = 'time' AND ({parse_timestamp_sql("sent")}) IS NULL THEN 'bad_time'
             WHEN kind = 'logger time' AND ({parse_timestamp_sql("sent", "T")}) IS NULL THEN 'bad_time'
             ELSE 'usable' END AS verdict
    FROM (SELECT *, '$.' || field_name AS path, doc ->> path AS sent FROM topics JOIN schemas USING (topic)))"""

SENSOR_DECODE = f"""
WITH {LIVE_READINGS}
SELECT message_id, vehicle_id, temperature, humidity, radiation, speed, latitude, longitude,
    len(json_keys(location))::INTEGER AS location_entries, event_time, ts
FROM live_readings"""

ORDER_DECODE = f"""
WITH {LIVE_ORDERS}
SELECT * EXCLUDE (received_at), {parse_timestamp_sql("expected_delivery")} AS expected_ts FROM live_orders"""

FACTORY_DECODE = f"WITH {LIVE_UPDATES} SELECT * EXCLUDE (received_at) FROM live_updates"

BAD_RECORDS = rf"""
WITH {_FIELD_VALIDATION_CTES}
SELECT topic, message_id,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
         WHEN doc IS NULL THEN 'malformed'
         WHEN (topic, message_id) IN (SELECT (topic, message_id) FROM verdicts WHERE verdict = 'mistyped')
            THEN 'mistyped' END AS reason,
    payload
FROM topics WHERE reason IS NOT NULL"""

JSON_ROUND_TRIP = f"""
WITH {READINGS}
SELECT message_id,
    concat_ws(',', if(vehicle_id IS NULL, NULL, 'vehicle_id'), if(temperature IS NULL, NULL, 'temperature'),
        if(humidity IS NULL, NULL, 'humidity'), if(radiation IS NULL, NULL, 'radiation'),
        if(speed IS NULL, NULL, 'speed'), if(coalesce(latitude, longitude) IS NULL, NULL, 'location'),
        if(event_time IS NULL, NULL, 'timestamp'), 'violation_flag') AS field_names,
    vehicle_id, temperature, humidity, radiation, speed, latitude, longitude, event_time, violation_flag
FROM readings"""

FIELD_VALIDATION_REPORT = f"""
WITH {_FIELD_VALIDATION_CTES}
SELECT topic, field_name,
    count(*) FILTER (verdict = 'unreadable') AS unreadable, count(*) FILTER (verdict = 'absent') AS absent,
    count(*) FILTER (verdict = 'mistyped') AS mistyped, count(*) FILTER (verdict = 'bad_time') AS bad_time,
    count(*) FILTER (verdict = 'usable') AS usable
FROM schemas LEFT JOIN verdicts USING (topic, field_name) GROUP BY ALL"""

UNKNOWN_FIELDS = f"""
WITH {_FIELD_VALIDATION_CTES}
SELECT topic, field_name, count(*) AS messages, count(DISTINCT message_key) AS senders,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM topics)
    ANTI JOIN schemas USING (topic, field_name)
GROUP BY ALL"""

ARRIVAL_LAG_DAILY = f"""
WITH {LIVE_READINGS}, {LIVE_ORDERS}, {LIVE_UPDATES},
lags AS (
    SELECT *, date_diff('second', ts, date_trunc('second', received_at)) AS lag
    FROM (SELECT 'sensor_messages' AS topic, 7 AS allowed, received_at, ts FROM live_readings
          UNION ALL SELECT 'order_messages', 20, received_at, ts FROM live_orders
          UNION ALL SELECT 'factory_messages', 20, received_at, ts FROM live_updates))
SELECT topic, received_at::DATE AS received_date, count(*) AS messages, count(*) - count(lag) AS untimed,
    count(*) FILTER (lag < 0) AS ahead, count(*) FILTER (lag > allowed) AS stale, count(*) FILTER (lag > 600) AS late,
    (list(lag ORDER BY lag NULLS LAST))[(count(lag) + 1) // 2] AS median_lag, max(lag) AS max_lag
FROM lags GROUP BY topic, received_date"""
