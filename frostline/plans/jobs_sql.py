"""DuckDB reference queries for the output of the core streaming jobs after all input has been processed."""

from frostline.plans.common_sql import (
    CONFIRMED,
    LEDGER,
    LIVE_LEDGER,
    LIVE_MOVEMENTS,
    LIVE_ORDERS,
    LIVE_READINGS,
    build_autoencoder_cte,
    build_stock_forecasts_cte,
    parse_timestamp_sql,
)
from frostline.plans.messages_sql import BAD_RECORDS
from frostline.plans.models_sql import FEATURES

_PREDICTIONS = f"""{LIVE_LEDGER},
additions AS (SELECT * FROM live_ledger WHERE kind = 0),
{build_autoencoder_cte("scores", "inventory", "additions", ["stock"], 4)},
{build_stock_forecasts_cte("additions")},
predictions AS (SELECT * FROM additions JOIN scores USING (stock) JOIN stock_forecasts ON id = stock)"""

SENSOR_VIOLATIONS_JOB = f"""
WITH {LIVE_READINGS}
SELECT message_id, vehicle_id, temperature, humidity, radiation, speed, latitude, longitude, event_time, violation_flag
FROM live_readings"""

CONFIRM_ORDERS_JOB = f"""
WITH {LIVE_ORDERS}, {build_autoencoder_cte("scores", "delivery", "live_confirmed", FEATURES, 3)}
SELECT message_id, hospital_id, vaccine_id, quantity, event_time, expected_delivery,
    strftime(estimated_ts, '%Y-%m-%d %H:%M:%S') AS estimated_delivery, score AS delivery_anomaly
FROM live_confirmed LEFT JOIN scores USING ({", ".join(FEATURES)})"""

INVENTORY_UPDATES_JOB = f"""
WITH RECURSIVE {LIVE_LEDGER}
SELECT message_id, slot, warehouse_id, vaccine_id, stock AS quantity, event_time FROM live_ledger"""

WAREHOUSE_INVENTORY_JOB = f"""
WITH RECURSIVE {_PREDICTIONS}
SELECT message_id, slot, warehouse_id, vaccine_id, stock AS quantity, event_time, score AS anomaly_score,
    forecast AS predicted_demand
FROM predictions"""

ALL_STREAMS_JOB = f"""
WITH {LIVE_MOVEMENTS},
flows AS (
    SELECT 'flagged_sensor_data' AS flow, count(*) AS messages_in, count(*) AS rows_out, count(*) AS served
        FROM sensor_messages
    UNION ALL SELECT 'confirmed_orders', count(*), count(*), count(*) FROM order_messages
    UNION ALL SELECT 'inventory_draws', (SELECT count(*) FROM order_messages), count(*), count(DISTINCT message_id)
        FROM live_movements WHERE kind = 1
    UNION ALL SELECT unnest(['inventory_additions', 'inventory_predictions']), (SELECT count(*) FROM factory_messages),
        count(*), count(DISTINCT message_id) FROM live_movements WHERE kind = 0)
SELECT flow, messages_in, rows_out, messages_in - served AS messages_without_output FROM flows"""

SERVING_TABLES_JOB = f"""
WITH RECURSIVE {LIVE_READINGS}, {LIVE_LEDGER}
SELECT table_name, ts::DATE AS event_date, count(*) AS row_count, min(ts) AS first_time, max(ts) AS last_time,
    coalesce(sum(amount), 0)::BIGINT AS control_total
FROM (SELECT 'flagged_sensor_data' AS table_name, ts, violation_flag::BIGINT AS amount FROM live_readings
      UNION ALL SELECT 'confirmed_orders', ts, quantity FROM live_orders
      UNION ALL SELECT 'inventory_updates', ts, stock FROM live_ledger
      UNION ALL SELECT 'inventory_predictions', ts, stock FROM live_ledger WHERE kind = 0)
GROUP BY ALL"""

DASHBOARD_REFRESH_JOB = f"""
WITH RECURSIVE {LIVE_READINGS}, {_PREDICTIONS}
SELECT 'vehicle_status' AS panel, unnest(['RED', 'GREEN']) AS item,
    unnest([count(*) FILTER (violation_flag), count(*) FILTER (NOT violation_flag)])::DOUBLE AS amount
    FROM live_readings WHERE ts >= TIMESTAMP '2024-04-01' - INTERVAL 7 SECOND
UNION ALL SELECT 'inventory_levels', warehouse_id::VARCHAR, max(stock)
    FROM live_ledger WHERE ts >= TIMESTAMP '2024-04-01' - INTERVAL 20 SECOND GROUP BY warehouse_id
UNION ALL SELECT 'predicted_demand', vaccine_id::VARCHAR, max(forecast)
    FROM predictions WHERE ts >= TIMESTAMP '2024-04-01' - INTERVAL 5 SECOND GROUP BY vaccine_id
UNION ALL SELECT 'units_by_vaccine', vaccine_id::VARCHAR, sum(quantity) FROM live_orders GROUP BY vaccine_id
UNION ALL SELECT 'total_orders', 'all', count(*) FROM live_orders
UNION ALL SELECT 'early_orders', 'all', count(*) FROM live_confirmed WHERE slack > 158400
UNION ALL SELECT 'ongoing_orders', 'all', count(*) FROM live_confirmed WHERE estimated_ts > TIMESTAMP '2024-04-01'
UNION ALL SELECT 'inventory_anomalies', 'all', count(*) FROM predictions WHERE score >= 0.5"""

PROMPT_PUBLICATION_JOB = f"""
SELECT levels.*, anomaly_score, predicted_demand
FROM ({INVENTORY_UPDATES_JOB}) levels LEFT JOIN ({WAREHOUSE_INVENTORY_JOB}) USING (message_id, slot)"""

_TOPICS = ("sensor_messages", "order_messages", "factory_messages")

# CTEs shadow the topic tables, so the nested job queries read only accepted messages.
SCREENED_INTAKE_JOB = f"""
WITH arrivals AS ({" UNION ALL ".join(f"SELECT '{topic}' AS topic, * FROM {topic}" for topic in _TOPICS)}),
judged AS MATERIALIZED (
    SELECT a.*, coalesce(reason, if(a.payload IS NOT NULL AND received_at <= INTERVAL 600 SECOND + lag(received_at)
        OVER (PARTITION BY topic, a.payload ORDER BY received_at, message_id), 'resent', 'accepted')) AS outcome
    FROM arrivals a LEFT JOIN ({BAD_RECORDS}) USING (topic, message_id))
SELECT * FROM (
    WITH {", ".join(f"{topic} AS (FROM judged WHERE topic = '{topic}' AND outcome = 'accepted')" for topic in _TOPICS)}
    SELECT topic, j.message_id, outcome, violation_flag, estimated_delivery,
        if(topic = 'order_messages', after_draw, NULL) AS stock_after_draw,
        if(topic = 'factory_messages', after_1, NULL) AS stock_after_1,
        if(topic = 'factory_messages', after_2, NULL) AS stock_after_2
    FROM judged j
    LEFT JOIN ({SENSOR_VIOLATIONS_JOB}) r ON topic = 'sensor_messages' AND r.message_id = j.message_id
    LEFT JOIN ({CONFIRM_ORDERS_JOB}) o ON topic = 'order_messages' AND o.message_id = j.message_id
    LEFT JOIN (
        SELECT message_id, max(quantity) FILTER (slot = 0) AS after_draw, max(quantity) FILTER (slot = 1) AS after_1,
            max(quantity) FILTER (slot = 2) AS after_2
        FROM ({INVENTORY_UPDATES_JOB}) GROUP BY message_id) s ON s.message_id = j.message_id)"""


def _build_versioned_scores_sql(
    version: int, weights_table: str, comparison_op: str
) -> str:
    return f"""(
    WITH model_weights AS (FROM {weights_table})
    SELECT message_id, 0 AS slot, {version} AS model_version, delivery_anomaly AS anomaly_score,
        NULL::BIGINT AS stock, NULL::DOUBLE AS predicted_demand
    FROM ({CONFIRM_ORDERS_JOB}) JOIN order_messages USING (message_id) WHERE received_at {comparison_op} '2024-03-18'
    UNION ALL SELECT message_id, slot, {version}, anomaly_score, quantity, predicted_demand
    FROM ({WAREHOUSE_INVENTORY_JOB}) JOIN factory_messages USING (message_id)
    WHERE received_at {comparison_op} '2024-03-25')"""


MODEL_ROLLOUT_JOB = f"""
WITH stored AS MATERIALIZED (FROM model_weights),
history AS (
    (WITH {CONFIRMED} SELECT 'delivery' AS model_name, unnest(range(4)) AS col_no, unnest([{", ".join(FEATURES)}]) AS x
     FROM confirmed WHERE complete)
    UNION ALL (WITH RECURSIVE {LEDGER} SELECT 'inventory', 0, stock FROM ledger WHERE kind = 0)),
ranges AS (
    SELECT model_name, unnest(['low', 'high']) AS tensor, 0 AS row_no, col_no, unnest([min(x), max(x)]) AS weight
    FROM history GROUP BY model_name, col_no),
rescaled AS MATERIALIZED (FROM ranges UNION ALL FROM stored ANTI JOIN ranges USING (model_name, tensor))
FROM {_build_versioned_scores_sql(1, "stored", "<")} UNION ALL FROM {_build_versioned_scores_sql(2, "rescaled", ">=")}"""

ARCHIVE_COMPACTION_JOB = f"""
WITH landed AS (
    SELECT 'vehicle_readings' AS table_name, message_id, {parse_timestamp_sql("event_time", "T")} AS ts, received_at
        FROM vehicle_readings
    UNION ALL SELECT 'hospital_orders', message_id, {parse_timestamp_sql("event_time")}, received_at FROM hospital_orders
    UNION ALL SELECT 'factory_updates', message_id, {parse_timestamp_sql("event_time")}, received_at FROM factory_updates)
SELECT table_name, ts::DATE AS event_date, count(DISTINCT message_id) AS row_count,
    max(received_at) AS last_received_at, count(*) - count(DISTINCT message_id) AS copies_removed,
    CASE WHEN max(received_at) < '2024-03-04 12:00:00' THEN 'untouched'
         WHEN min(received_at) >= '2024-03-04 12:00:00' THEN 'new' ELSE 'rewritten' END AS status
FROM landed GROUP BY ALL"""
