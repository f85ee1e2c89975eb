"""DuckDB SQL for the expected output of the monitoring streams after all input has been processed."""

from frostline.plans.common_sql import (
    ARCHIVED_ORDERS,
    LIVE_LEDGER,
    LIVE_ORDERS,
    LIVE_READINGS,
    MOVEMENTS,
    READINGS,
)
from frostline.plans.orders_sql import CONFIRM_ORDERS
from frostline.plans.sensors_sql import SENSOR_FLAG
from frostline.plans.stock_sql import ON_TIME_LEDGER

SENSOR_FLAG_STREAM = SENSOR_FLAG

CONFIRM_ORDERS_STREAM = CONFIRM_ORDERS

STOCK_STREAM = f"""
WITH RECURSIVE {MOVEMENTS}, {ON_TIME_LEDGER}
SELECT warehouse_id, seq, ts, kind, quantity, message_id, stock, applied FROM timely_ledger"""

INVENTORY_LEVELS_STREAM = f"""
WITH RECURSIVE {LIVE_LEDGER}
SELECT warehouse_id, time_bucket(INTERVAL 20 SECOND, received_at) AS window_start, count(*) AS event_count,
    max(stock) AS peak_stock, arg_max(stock, seq) AS closing_stock
FROM live_ledger GROUP BY ALL"""

ORDER_TILES_STREAM = f"""
WITH {LIVE_ORDERS}
SELECT vaccine_id, count(*) AS total_orders, sum(quantity)::BIGINT AS total_units,
    count(*) FILTER (slack > 158400) AS early_orders, count(*) FILTER (slack < 0) AS late_orders
FROM live_confirmed GROUP BY vaccine_id"""

DAILY_DEMAND_MERGE = f"""
WITH {ARCHIVED_ORDERS}, {LIVE_ORDERS}
SELECT vaccine_id, ts::DATE AS event_date, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    CASE WHEN bool_and(live) THEN 'inserted' WHEN bool_or(live) THEN 'updated' ELSE 'unchanged' END AS status
FROM (SELECT vaccine_id, quantity, ts, false AS live FROM archived_orders
      UNION ALL SELECT vaccine_id, quantity, ts, true FROM live_orders)
WHERE vaccine_id IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

RESENT_ORDERS_DEDUP_STREAM = """
SELECT * FROM order_messages m
WHERE NOT EXISTS (
    SELECT 1 FROM order_messages earlier
    WHERE earlier.payload = m.payload AND earlier.received_at >= m.received_at - INTERVAL 600 SECOND
        AND (earlier.received_at, earlier.message_id) < (m.received_at, m.message_id))"""

VIOLATION_WINDOWS_STREAM = f"""
WITH {LIVE_READINGS}
SELECT vehicle_id, time_bucket(INTERVAL 30 SECOND, ts) - to_seconds(earlier_by) AS window_start, count(*) AS readings,
    count(*) FILTER (violation_flag) AS violations,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM (SELECT *, unnest([0, 30]) AS earlier_by FROM live_readings)
WHERE vehicle_id IS NOT NULL AND received_at <= ts + INTERVAL 600 SECOND GROUP BY ALL"""

VIOLATION_ALERTS_STREAM = f"""
WITH {LIVE_READINGS},
counted AS (
    SELECT * FROM live_readings WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY vehicle_id ORDER BY received_at, message_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT message_id, vehicle_id, ts, if(violation_flag, 'RED', 'GREEN') AS status FROM counted
QUALIFY violation_flag <> lag(violation_flag, 1, false) OVER (PARTITION BY vehicle_id ORDER BY ts)"""

SILENT_VEHICLES_STREAM = f"""
WITH {LIVE_READINGS}
SELECT vehicle_id, received_at AS silent_since,
    lead(received_at) OVER (PARTITION BY vehicle_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT vehicle_id, received_at FROM live_readings WHERE vehicle_id IS NOT NULL)
QUALIFY coalesce(resumed_at, TIMESTAMP '2024-04-01') > silent_since + INTERVAL 60 SECOND"""

VEHICLE_STATE_UPSERT_STREAM = f"""
WITH {READINGS}, {LIVE_READINGS}
SELECT vehicle_id, ts, message_id, temperature, humidity, radiation, if(violation_flag, 'RED', 'GREEN') AS status
FROM (SELECT *, false AS live FROM readings UNION ALL BY NAME SELECT *, true AS live FROM live_readings)
WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, live DESC, message_id DESC) = 1"""
