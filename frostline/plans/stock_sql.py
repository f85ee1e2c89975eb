"""DuckDB reference SQL for the warehouse stock queries."""

from frostline.plans.common_sql import (
    DAILY,
    EVENT_ORDER,
    LEDGER,
    MOVEMENTS,
    build_ledger_cte,
)

ON_TIME_LEDGER = build_ledger_cte(
    "timely_ledger",
    "(SELECT * FROM movements WHERE received_at <= ts + INTERVAL 600 SECOND)",
    EVENT_ORDER,
)

FACTORY_LONG = f"""
WITH {MOVEMENTS}
SELECT message_id, slot, factory_id, vaccine_id AS warehouse_id, vaccine_id, quantity, batch_id, ts
FROM archived_slots"""

STOCK_ADDITIONS = f"""
WITH {MOVEMENTS}
SELECT warehouse_id, count(*) OVER so_far AS seq, ts, quantity, message_id, (sum(quantity) OVER so_far)::BIGINT AS stock
FROM movements WHERE kind = 0
WINDOW so_far AS (PARTITION BY warehouse_id ORDER BY ts, quantity, message_id ROWS UNBOUNDED PRECEDING)"""

STOCK_GUARDED = f"""
WITH RECURSIVE {LEDGER}
SELECT warehouse_id, seq, vaccine_id, ts, kind, quantity, message_id, stock, applied FROM ledger"""

LATEST_STOCK = f"""
WITH RECURSIVE {LEDGER}
SELECT warehouse_id, stock, ts FROM ledger QUALIFY seq = max(seq) OVER (PARTITION BY warehouse_id)"""

DAILY_STOCK = f"WITH RECURSIVE {DAILY} SELECT * FROM daily"

INVENTORY_LEVELS = f"""
WITH RECURSIVE {LEDGER}
SELECT warehouse_id, max(stock) AS quantity
FROM ledger WHERE ts >= TIMESTAMP '2024-03-11' - INTERVAL 20 SECOND GROUP BY warehouse_id"""

INVENTORY_LEVEL_SUMMARY = f"""
SELECT min(quantity) AS min_quantity, max(quantity) AS max_quantity, avg(quantity) AS mean_quantity
FROM ({INVENTORY_LEVELS})"""

STOCKOUT_PERIODS = f"""
WITH RECURSIVE {LEDGER},
runs AS (
    SELECT *, seq - row_number() OVER (PARTITION BY warehouse_id ORDER BY seq) AS run FROM ledger WHERE stock <= 0),
periods AS (
    SELECT warehouse_id, row_number() OVER (PARTITION BY warehouse_id ORDER BY run) AS period_no, min(ts) AS started_at,
        max(seq) + 1 AS seq, count(*) FILTER (kind = 1) AS draws, count(*) FILTER (NOT applied) AS skipped_draws,
        min(stock) AS lowest_stock
    FROM runs GROUP BY warehouse_id, run)
SELECT warehouse_id, period_no, started_at, ts AS ended_at, draws, skipped_draws, lowest_stock
FROM periods LEFT JOIN ledger USING (warehouse_id, seq)"""

ORDER_FULFILMENT = f"""
WITH RECURSIVE {LEDGER}
SELECT hospital_id, count(*) AS order_count, count(*) FILTER (applied AND stock >= 0) AS covered,
    count(*) FILTER (applied AND stock < 0) AS overdrawn, count(*) FILTER (NOT applied) AS skipped,
    sum(quantity)::BIGINT AS ordered_units, sum(if(applied AND stock >= 0, quantity, 0))::BIGINT AS covered_units
FROM ledger WHERE kind = 1 GROUP BY hospital_id"""

SUPPLY_DEMAND_WEEKLY = f"""
WITH {MOVEMENTS},
weeks AS (
    SELECT vaccine_id, date_trunc('week', ts)::DATE AS week_start, sum(if(kind = 0, quantity, 0))::BIGINT AS supplied,
        sum(if(kind = 1, quantity, 0))::BIGINT AS ordered, supplied - ordered AS balance
    FROM movements GROUP BY vaccine_id, week_start)
SELECT *, (sum(balance) OVER (PARTITION BY vaccine_id ORDER BY week_start))::BIGINT AS running_balance FROM weeks"""

DAYS_OF_COVER = f"""
WITH RECURSIVE {DAILY}
SELECT today.vaccine_id, today.event_date, today.stock, avg(past.demand) AS mean_demand,
    CASE WHEN mean_demand > 0 THEN greatest(today.stock, 0) / mean_demand END AS cover_days
FROM daily today JOIN daily past
    ON past.vaccine_id = today.vaccine_id AND past.event_date BETWEEN today.event_date - 6 AND today.event_date
GROUP BY today.vaccine_id, today.event_date, today.stock"""

BATCH_TRACE = f"""
WITH RECURSIVE {LEDGER},
single_units AS (
    SELECT *, row_number() OVER (PARTITION BY warehouse_id, kind ORDER BY seq) AS unit_no
    FROM (SELECT warehouse_id, kind, seq, hospital_id, factory_id, batch_id, unnest(range(quantity))
          FROM ledger WHERE applied))
SELECT d.warehouse_id, d.seq AS draw_seq, a.seq AS addition_seq, d.hospital_id, a.factory_id, a.batch_id,
    count(*) AS units
FROM (SELECT * FROM single_units WHERE kind = 1) d
    LEFT JOIN (SELECT * FROM single_units WHERE kind = 0) a USING (warehouse_id, unit_no)
GROUP BY ALL"""

BATCH_RECALL = f"""
WITH {MOVEMENTS},
supplied AS (
    SELECT factory_id, batch_id, vaccine_id, sum(quantity)::BIGINT AS supplied_units
    FROM movements WHERE kind = 0 AND quantity > 0 GROUP BY ALL)
SELECT s.*, coalesce(sum(units), 0)::BIGINT AS delivered_units, supplied_units - delivered_units AS remaining_units,
    count(DISTINCT hospital_id) AS hospitals
FROM supplied s LEFT JOIN (SELECT * FROM ({BATCH_TRACE}) WHERE addition_seq IS NOT NULL) t
    ON t.warehouse_id = s.vaccine_id AND t.factory_id IS NOT DISTINCT FROM s.factory_id
        AND t.batch_id IS NOT DISTINCT FROM s.batch_id
GROUP BY s.factory_id, s.batch_id, s.vaccine_id, s.supplied_units"""

FACTORY_BATCH_GAPS = f"""
WITH {MOVEMENTS},
pairs AS (
    SELECT DISTINCT factory_id, slot, ts, batch_id FROM archived_slots
    WHERE factory_id IS NOT NULL AND ts IS NOT NULL AND batch_id IS NOT NULL),
steps AS (
    SELECT *, lag(batch_id) OVER (PARTITION BY factory_id, slot ORDER BY ts, batch_id) AS previous_batch_id FROM pairs)
SELECT *,
    CASE sign(batch_id::HUGEINT - previous_batch_id)
        WHEN 1 THEN 'gap' WHEN 0 THEN 'reused' ELSE 'restart' END AS finding
FROM steps WHERE batch_id::HUGEINT - previous_batch_id NOT BETWEEN 1 AND 5"""

RESTOCK_WAIT = f"""
WITH {MOVEMENTS},
restocks AS (
    SELECT vaccine_id, ts, sum(quantity)::BIGINT AS units FROM movements WHERE kind = 0 AND quantity > 0 GROUP BY ALL)
SELECT o.message_id, o.vaccine_id, o.ts, earlier.ts AS last_restock_at, later.ts AS next_restock_at,
    date_diff('second', o.ts, later.ts) AS wait_seconds, later.units AS next_units
FROM (SELECT * FROM archived_orders WHERE vaccine_id IS NOT NULL AND ts IS NOT NULL) o
    ASOF LEFT JOIN restocks earlier ON o.vaccine_id = earlier.vaccine_id AND o.ts >= earlier.ts
    ASOF LEFT JOIN restocks later ON o.vaccine_id = later.vaccine_id AND o.ts < later.ts"""

STOCK_LEDGER_BACKFILL = f"""
WITH RECURSIVE {LEDGER},
known_first AS (SELECT * FROM movements WHERE received_at < TIMESTAMP '2024-03-04 12:00:00'),
{build_ledger_cte("first_ledger", "known_first", EVENT_ORDER)}
SELECT *,
    CASE WHEN old_event_count IS NULL THEN 'new'
         WHEN old_event_count = event_count AND old_stock = stock THEN 'unchanged' ELSE 'revised' END AS status
FROM (SELECT warehouse_id, ts::DATE AS event_date, count(*) AS event_count, arg_max(stock, seq) AS stock
      FROM ledger GROUP BY ALL)
    LEFT JOIN (SELECT warehouse_id, ts::DATE AS event_date, count(*) AS old_event_count,
                   arg_max(stock, seq) AS old_stock
               FROM first_ledger GROUP BY ALL) USING (warehouse_id, event_date)"""

STOCK_LATE_RECONCILIATION = f"""
WITH RECURSIVE {LEDGER}, {ON_TIME_LEDGER}
SELECT warehouse_id, whole.events - coalesce(live.events, 0) AS late_events, whole.stock AS full_stock,
    coalesce(live.stock, 0) AS live_stock, full_stock - live_stock AS difference
FROM (SELECT warehouse_id, count(*) AS events, arg_max(stock, seq) AS stock FROM ledger GROUP BY ALL) whole
    LEFT JOIN (SELECT warehouse_id, count(*) AS events, arg_max(stock, seq) AS stock
               FROM timely_ledger GROUP BY ALL) live
    USING (warehouse_id)"""
