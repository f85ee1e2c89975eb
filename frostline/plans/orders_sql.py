"""DuckDB reference SQL for the hospital order queries."""

from frostline.plans.common_sql import CONFIRMED, READINGS, parse_timestamp_sql
from frostline.plans.sensors_sql import VIOLATION_EPISODES

CONFIRM_ORDERS = f"""
WITH {CONFIRMED}
SELECT message_id, hospital_id, vaccine_id, quantity, event_time, expected_delivery, travel_hours,
    strftime(estimated_ts, '%Y-%m-%d %H:%M:%S') AS estimated_delivery
FROM confirmed"""

TOTAL_ORDERS = "SELECT count(*) AS n FROM hospital_orders"

EARLY_ORDERS = (
    f"WITH {CONFIRMED} SELECT count(*) AS n FROM confirmed WHERE slack > 158400"
)

LATE_ORDERS = f"WITH {CONFIRMED} SELECT count(*) AS n FROM confirmed WHERE slack < 0"

ONGOING_ORDERS = f"WITH {CONFIRMED} SELECT count(*) AS n FROM confirmed WHERE estimated_ts > TIMESTAMP '2024-03-11'"

UNITS_BY_VACCINE = """
SELECT vaccine_id, sum(quantity)::BIGINT AS total_units
FROM hospital_orders GROUP BY vaccine_id ORDER BY vaccine_id NULLS FIRST"""

ONGOING_ORDERS_HOURLY = f"""
WITH {CONFIRMED}
SELECT vaccine_id AS warehouse_id, at_hour, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT *, unnest(generate_series(date_trunc('hour', ts), estimated_ts, INTERVAL 1 HOUR)) AS at_hour
      FROM confirmed)
WHERE ts <= at_hour AND estimated_ts > at_hour GROUP BY ALL"""

DELIVERY_SERVICE_ROLLUP = f"""
WITH {CONFIRMED}
SELECT CASE grouping(vaccine_id, hospital_id) WHEN 0 THEN 'route' WHEN 1 THEN 'warehouse' ELSE 'all' END AS grain,
    vaccine_id AS warehouse_id, hospital_id, count(*) AS order_count, count(*) FILTER (slack < 0) AS late_count,
    count(*) FILTER (slack > 158400) AS early_count, min(slack) AS min_slack_seconds, avg(slack) AS mean_slack_seconds
FROM confirmed WHERE slack IS NOT NULL GROUP BY ROLLUP (vaccine_id, hospital_id)"""

UNROUTED_ORDERS = f"""
WITH {CONFIRMED}
SELECT vaccine_id, hospital_id,
    CASE WHEN vaccine_id IS NULL OR hospital_id IS NULL THEN 'missing_id'
         WHEN vaccine_id NOT IN (SELECT warehouse_id FROM routes) THEN 'unknown_warehouse'
         WHEN hospital_id NOT IN (SELECT hospital_id FROM routes) THEN 'unknown_hospital'
         ELSE 'no_route' END AS reason,
    count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM confirmed WHERE travel_hours IS NULL GROUP BY vaccine_id, hospital_id"""

TOP_HOSPITALS_BY_VACCINE = """
WITH pairs AS (
    SELECT vaccine_id, hospital_id, sum(quantity)::BIGINT AS units FROM hospital_orders
    WHERE vaccine_id IS NOT NULL AND hospital_id IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL)
SELECT vaccine_id, (row_number() OVER (PARTITION BY vaccine_id ORDER BY units DESC, hospital_id))::INTEGER AS place,
    hospital_id, units, units / nullif(sum(units) OVER (PARTITION BY vaccine_id), 0) AS unit_share
FROM pairs QUALIFY place <= 5"""

CARGO_EXPOSURE = f"""
WITH {READINGS},
rides AS (
    SELECT shipment_id, vehicle_id, date_trunc('second', loaded_at) AS boarded,
        date_trunc('second', coalesce(delivered_at, TIMESTAMP '2024-03-11')) AS alighted
    FROM shipments WHERE boarded <= alighted),
watched AS (
    SELECT shipment_id, count(*) AS readings FROM rides JOIN histories USING (vehicle_id)
    WHERE ts BETWEEN boarded AND alighted GROUP BY ALL),
exposed AS (
    SELECT shipment_id, count(*) AS episodes, min(greatest(started_at, boarded)) AS first_exposed_at,
        sum(date_diff('second', greatest(started_at, boarded), least(ended_at, alighted)))::BIGINT AS seconds
    FROM rides JOIN ({VIOLATION_EPISODES}) USING (vehicle_id)
    WHERE started_at <= alighted AND ended_at >= boarded GROUP BY ALL)
SELECT shipment_id, order_message_id, vehicle_id, hospital_id, vaccine_id, quantity,
    coalesce(w.readings, 0) AS readings, coalesce(e.episodes, 0) AS episodes, coalesce(e.seconds, 0) AS exposed_seconds,
    first_exposed_at, if(e.episodes > 0, 'exposed', if(w.readings > 0, 'clear', 'unmonitored')) AS status
FROM shipments LEFT JOIN (SELECT DISTINCT * FROM hospital_orders) ON message_id = order_message_id
    LEFT JOIN watched w USING (shipment_id) LEFT JOIN exposed e USING (shipment_id)"""

DELIVERY_OUTCOMES = f"""
WITH {CONFIRMED},
outcomes AS (
    SELECT message_id, vaccine_id, ts, estimated_ts, {parse_timestamp_sql("expected_delivery")} AS due,
        count(shipment_id) AS shipped, count(delivered_at) AS arrived,
        if(count(delivered_at) = count(shipment_id), date_trunc('second', max(delivered_at)), NULL) AS delivery
    FROM (SELECT DISTINCT * FROM confirmed WHERE estimated_ts IS NOT NULL)
        LEFT JOIN shipments ON order_message_id = message_id
    GROUP BY ALL)
SELECT vaccine_id AS warehouse_id, date_trunc('week', ts)::DATE AS week_start,
    count(*) FILTER (shipped = 0) AS unshipped, count(*) FILTER (arrived < shipped) AS under_way,
    count(delivery) AS delivered, count(*) FILTER (delivery > due) AS late,
    count(*) FILTER (delivery > due AND estimated_ts <= due) AS late_unforeseen, avg(miss) AS mean_error_seconds,
    (list(miss ORDER BY miss) FILTER (miss IS NOT NULL))[(9 * count(miss) + 9) // 10] AS p90_error_seconds
FROM (SELECT *, date_diff('second', estimated_ts, delivery) AS miss FROM outcomes) GROUP BY ALL"""
