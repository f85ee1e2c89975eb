"""DuckDB reference SQL for the deterministic model queries."""

from frostline.plans.common_sql import (
    CONFIRMED,
    DAILY,
    LEDGER,
    LIVE_ORDERS,
    build_autoencoder_cte,
    build_stock_forecasts_cte,
)

FEATURES = ["delivery_time", "distance", "quantity", "order_hour"]
_FEATURE_LIST = ", ".join(FEATURES)
_SCALED_FEATURES = ", ".join(
    f"""coalesce(({name}::DOUBLE - min({name}) OVER ())
        / nullif((max({name}) OVER ())::DOUBLE - min({name}) OVER (), 0), 0) AS {name}"""
    for name in FEATURES
)
_LAGGED_DAYS = ", ".join(
    f"""lag(demand, {k}) OVER days AS demand_{k}, lag(stock, {k}) OVER days AS inventory_{k},
        lag(stock, {k}) OVER days / 15 AS delivery_time_{k}, lag(order_count, {k}) OVER days AS orders_{k}"""
    for k in range(1, 8)
)

ORDER_FEATURES = f"WITH {CONFIRMED} SELECT message_id, {_FEATURE_LIST} FROM confirmed"

ORDER_FEATURES_SCALED = f"""
WITH {CONFIRMED}
SELECT message_id, {_SCALED_FEATURES}, confirmed.quantity AS quantity_restored FROM confirmed WHERE complete"""

DELIVERY_RESCORE = f"""
WITH {CONFIRMED}, {build_autoencoder_cte("scores", "delivery", "confirmed", FEATURES, 3)}
SELECT message_id, score AS delivery_anomaly, {FEATURES}[list_position(errors, list_max(errors))] AS main_cause
FROM confirmed LEFT JOIN scores USING ({_FEATURE_LIST})"""

ORDER_FEATURE_DRIFT = f"""
WITH {CONFIRMED}, {LIVE_ORDERS},
sides AS (
    SELECT live, unnest({FEATURES}) AS feature, unnest([{_FEATURE_LIST}])::BIGINT AS x
    FROM (SELECT false AS live, {_FEATURE_LIST} FROM confirmed WHERE complete
          UNION ALL SELECT true, {_FEATURE_LIST} FROM live_confirmed WHERE complete)),
ranges AS (SELECT feature, min(x) AS low, max(x) AS high FROM sides WHERE NOT live GROUP BY feature)
SELECT feature,
    CASE WHEN x < low THEN -1 WHEN x > high THEN 10 WHEN x = high THEN 9
         ELSE 10 * (x - low) // (high - low) END::INTEGER AS bin,
    count(*) FILTER (NOT live) AS history_count, count(*) FILTER (live) AS live_count,
    history_count / (SELECT count(*) FROM confirmed WHERE complete) AS history_share,
    live_count / nullif((SELECT count(*) FROM live_confirmed WHERE complete), 0) AS live_share
FROM sides JOIN ranges USING (feature) GROUP BY feature, bin"""

INVENTORY_ANOMALY = f"""
WITH RECURSIVE {LEDGER}
SELECT warehouse_id, seq, stock,
    coalesce(abs(stock - avg(stock) OVER (PARTITION BY warehouse_id))
        / nullif(max(stock) OVER () - min(stock) OVER (), 0), 0) AS anomaly_score
FROM ledger WHERE kind = 0"""

INVENTORY_ANOMALY_COUNT = (
    f"SELECT count(*) AS n FROM ({INVENTORY_ANOMALY}) WHERE anomaly_score >= 0.5"
)

INVENTORY_RESCORE = f"""
WITH RECURSIVE {LEDGER},
additions AS (SELECT * FROM ledger WHERE kind = 0),
{build_autoencoder_cte("scores", "inventory", "additions", ["stock"], 4)},
{build_stock_forecasts_cte("additions")}
SELECT warehouse_id, seq, ts, stock, score AS anomaly_score, forecast AS predicted_demand
FROM additions JOIN scores USING (stock) JOIN stock_forecasts ON id = stock"""

DEMAND_FEATURES = f"""
WITH RECURSIVE {DAILY}
SELECT vaccine_id, event_date, demand, {_LAGGED_DAYS}
FROM daily WINDOW days AS (PARTITION BY vaccine_id ORDER BY event_date) QUALIFY row_number() OVER days > 7"""

PREDICTED_DEMAND_BY_VACCINE = f"""
WITH RECURSIVE {LEDGER},
shown AS (SELECT * FROM ledger WHERE kind = 0 AND ts >= TIMESTAMP '2024-03-11' - INTERVAL 5 SECOND),
{build_stock_forecasts_cte("shown")}
SELECT vaccine_id, max(forecast) AS max_predicted_demand FROM shown JOIN stock_forecasts ON id = stock GROUP BY ALL"""
