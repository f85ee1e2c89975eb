"""DuckDB reference SQL for the vehicle sensor queries."""

from frostline.plans.common_sql import READINGS

_HISTORY_WINDOW_SPEC = "PARTITION BY vehicle_id ORDER BY ts, message_id"
_NUMBERED_READINGS = f"numbered AS MATERIALIZED (SELECT *, row_number() OVER ({_HISTORY_WINDOW_SPEC}) AS place FROM histories)"
_ROW_ORDER_WINDOW_SPEC = "PARTITION BY vehicle_id ORDER BY place"

SENSOR_FLAG = f"""
WITH {READINGS} SELECT message_id, vehicle_id, temperature, humidity, radiation, violation_flag FROM readings"""

VEHICLE_STATUS = f"""
WITH {READINGS}
SELECT vehicle_id, temperature, humidity, radiation, if(violation_flag, 'RED', 'GREEN') AS violation_status
FROM readings WHERE ts >= TIMESTAMP '2024-03-11' - INTERVAL 7 SECOND ORDER BY ts"""

VEHICLE_STATUS_DISPLAY = f"""
SELECT vehicle_id AS Vehicle, temperature AS Temperature, humidity AS Humidity, radiation AS Radiation,
    if(violation_status = 'RED', 'WARNING', 'NORMAL') AS Status
FROM ({VEHICLE_STATUS})"""

VEHICLE_LAST_VALUES = f"""
WITH {READINGS}, {_NUMBERED_READINGS}
SELECT vehicle_id, max(ts) AS last_seen, count(*) AS readings, arg_max(temperature, place) AS temperature,
    arg_max(humidity, place) AS humidity, arg_max(radiation, place) AS radiation, arg_max(speed, place) AS speed
FROM numbered GROUP BY vehicle_id"""

VIOLATION_CAUSES_DAILY = f"""
WITH {READINGS}
SELECT vehicle_id, ts::DATE AS event_date, count(*) AS readings,
    count(*) FILTER (temperature < 2) AS too_cold, count(*) FILTER (temperature > 8) AS too_warm,
    count(*) FILTER (humidity >= 55) AS too_humid, count(*) FILTER (radiation >= 1380) AS irradiated,
    count(*) FILTER (violation_flag) AS violations,
    count(*) FILTER (temperature IS NULL OR humidity IS NULL OR radiation IS NULL) AS incomplete,
    avg(violation_flag::INTEGER) AS violation_rate
FROM histories GROUP BY ALL"""

VIOLATION_EPISODES = f"""
WITH {READINGS}, {_NUMBERED_READINGS},
marked AS (
    SELECT *, coalesce(lag(violation_flag) OVER turn AND ts <= lag(ts) OVER turn + INTERVAL 60 SECOND, false) AS goes_on
    FROM numbered WINDOW turn AS ({_ROW_ORDER_WINDOW_SPEC})),
episodes AS (SELECT *, count(*) FILTER (NOT goes_on) OVER ({_ROW_ORDER_WINDOW_SPEC}) AS episode_no FROM marked WHERE violation_flag)
SELECT vehicle_id, episode_no, min(ts) AS started_at, max(ts) AS ended_at,
    date_diff('second', min(ts), max(ts)) AS duration_seconds, count(*) AS readings
FROM episodes GROUP BY ALL"""

TEMPERATURE_EXPOSURE = f"""
WITH {READINGS},
holds AS (
    SELECT *, least(coalesce(date_diff('second', ts, lead(ts) OVER ({_HISTORY_WINDOW_SPEC})), 0), 60) AS held
    FROM histories WHERE isfinite(temperature))
SELECT vehicle_id, sum(held)::BIGINT AS observed_seconds, sum(if(temperature < 2, held, 0))::BIGINT AS cold_seconds,
    sum(if(temperature > 8, held, 0))::BIGINT AS warm_seconds,
    sum(held / 60 * CASE WHEN temperature < 2 THEN 2 - temperature WHEN temperature > 8 THEN temperature - 8 ELSE 0 END)
        AS degree_minutes
FROM holds GROUP BY vehicle_id"""

VEHICLE_TRIPS = f"""
WITH {READINGS}, {_NUMBERED_READINGS},
gaps AS (SELECT *, ts > lag(ts) OVER ({_ROW_ORDER_WINDOW_SPEC}) + INTERVAL 600 SECOND AS after_gap FROM numbered),
trips AS (SELECT *, count(*) FILTER (after_gap) OVER ({_ROW_ORDER_WINDOW_SPEC}) AS trip FROM gaps),
points AS (
    SELECT *, [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
               sin(radians(latitude))] AS point
    FROM trips WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
chords AS (
    SELECT vehicle_id, trip,
        list_distance(point, lag(point) OVER (PARTITION BY vehicle_id, trip ORDER BY place)) AS chord
    FROM points),
distances AS (
    SELECT vehicle_id, trip, sum(2 * 6371 * asin(least(chord / 2, 1))) AS km FROM chords WHERE chord > 0 GROUP BY ALL)
SELECT vehicle_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings,
    count(*) FILTER (violation_flag) AS violations, coalesce(any_value(km), 0) AS distance_km
FROM trips LEFT JOIN distances USING (vehicle_id, trip) GROUP BY vehicle_id, trip"""

VIOLATION_HOTSPOTS = f"""
WITH {READINGS}
SELECT floor(4 * latitude)::INTEGER AS lat_cell, floor(4 * longitude)::INTEGER AS lon_cell, count(*) AS readings,
    count(*) FILTER (violation_flag) AS violations,
    count(DISTINCT vehicle_id) FILTER (violation_flag) AS violating_vehicles,
    avg(violation_flag::INTEGER) AS violation_rate
FROM readings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL HAVING violations > 0"""

WORST_VEHICLES_WEEKLY = f"""
WITH {READINGS},
weeks AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, vehicle_id, count(*) AS readings,
        count(*) FILTER (violation_flag) AS violations
    FROM histories GROUP BY ALL)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY violations DESC, readings, vehicle_id))::INTEGER AS place,
    vehicle_id, readings, violations
FROM weeks WHERE violations > 0 QUALIFY place <= 10"""
