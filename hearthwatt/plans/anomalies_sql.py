"""Equivalent DuckDB queries for the jobs in :mod:`hearthwatt.plans.anomalies`."""

from hearthwatt.plans.points_sql import IN_CALENDAR, POINTS, utc_day, whole_ms
from hearthwatt.plans.solar_sql import BATTERY_DRAIN_DAYS, LOW_GENERATION_DAYS
from hearthwatt.plans.telemetry_sql import HIGH_POWER, LOW_VOLTAGE, POWER, UNMEASURED

# Omits the surrogate key, whose values are arbitrary.
DETECTED_ANOMALIES = f"""
WITH {POINTS},
found AS (
    SELECT *, 'voltage_drop' AS anomaly_type, ceil((210 - v) / 3) AS steps FROM points WHERE {LOW_VOLTAGE}
    UNION ALL
    SELECT *, 'power_spike', CASE WHEN isnan({POWER}) THEN 5 ELSE ceil((abs({POWER}) - 3000) / 600) END
    FROM points WHERE {HIGH_POWER}
    UNION ALL SELECT *, 'device_failure', 3 FROM points WHERE {UNMEASURED})
SELECT reading_id, hogar AS home_id, id_disp AS device_id, tm, anomaly_type,
       'Detected ' || anomaly_type || ' with severity ' || severity AS description, severity, false AS resolved
FROM (SELECT *, least(greatest(steps, 1), 5)::INTEGER AS severity FROM found)
"""

ANOMALY_LOG_LOAD = """
SELECT anomaly_id, home_id, device_id, detected_at, anomaly_type,
       coalesce(description, 'Detected ' || anomaly_type || ' with severity ' || severity) AS description,
       severity, coalesce(resolved, false) AS resolved
FROM anomaly_log
WHERE home_id IN (SELECT home_id FROM homes) AND detected_at IS NOT NULL AND anomaly_type IS NOT NULL
  AND coalesce(severity, 1) BETWEEN 1 AND 5 AND (device_id IS NULL OR device_id IN (SELECT device_id FROM devices))
QUALIFY row_number() OVER (PARTITION BY home_id, device_id, detected_at, anomaly_type ORDER BY anomaly_id) = 1
"""

ANOMALY_LAST_READING = f"""
WITH {POINTS},
reports AS (
    SELECT DISTINCT anomaly_id, home_id, device_id, {whole_ms("detected_at")} AS detected_ms FROM anomaly_log
    WHERE home_id IS NOT NULL AND device_id IS NOT NULL AND detected_at IS NOT NULL)
SELECT anomaly_id, home_id, device_id, reading_id, detected_ms - tm AS age_ms, v, i
FROM reports
LEFT JOIN points ON hogar = home_id AND id_disp = device_id AND tm BETWEEN detected_ms - 86400000 AND detected_ms
QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY tm DESC, reading_id DESC) = 1
"""

ANOMALY_BACKLOG = """
SELECT home_id, anomaly_type, count(*) AS reports, count(*) FILTER (is_open) AS open_reports,
       max(severity) FILTER (is_open AND severity BETWEEN 1 AND 5) AS worst_severity,
       first(anomaly_id ORDER BY detected_at, anomaly_id) FILTER (is_open) AS oldest_open_id,
       min(detected_at) FILTER (is_open) AS oldest_open_at
FROM (SELECT DISTINCT *, resolved IS NOT TRUE AS is_open FROM anomaly_log)
WHERE home_id IS NOT NULL AND anomaly_type IS NOT NULL AND detected_at IS NOT NULL
GROUP BY ALL HAVING open_reports > 0
"""

SOLAR_ANOMALIES = f"""
WITH bad_days AS (
    SELECT home_id, day, 'low_generation' AS anomaly_type, 0.5 - day_yield / fleet_median AS excess
    FROM ({LOW_GENERATION_DAYS})
    UNION ALL
    SELECT d.home_id, day, 'battery_drain', net_loss_wh / capacity - 0.5
    FROM ({BATTERY_DRAIN_DAYS}) d JOIN batteries USING (battery_id)),
graded AS (
    SELECT home_id, day, anomaly_type, least(greatest(ceil(round(max(excess), 9) / 0.1), 1), 5)::INTEGER AS severity
    FROM bad_days GROUP BY ALL)
SELECT home_id, to_timestamp(epoch(day)) AS detected_at, anomaly_type,
       'Detected ' || anomaly_type || ' with severity ' || severity AS description, severity, false AS resolved
FROM graded
"""

ANOMALY_INCIDENTS = f"""
WITH marked AS (
    SELECT *, tm - lag(tm) OVER (PARTITION BY home_id, device_id, anomaly_type ORDER BY tm) >= 3600000 AS is_new
    FROM ({DETECTED_ANOMALIES}) WHERE {IN_CALENDAR}),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY home_id, device_id, anomaly_type ORDER BY tm) AS number
    FROM marked),
incidents AS (
    SELECT home_id, device_id, anomaly_type, min(tm) AS start_tm, max(tm) AS end_tm, count(*) AS anomalies,
           max(severity) AS worst_severity
    FROM numbered GROUP BY home_id, device_id, anomaly_type, number)
SELECT *, (SELECT count(DISTINCT anomaly_id) FROM anomaly_log r
           WHERE r.home_id = i.home_id AND r.anomaly_type = i.anomaly_type
             AND (r.device_id = i.device_id OR r.device_id IS NULL)
             AND {utc_day(whole_ms("detected_at"))} BETWEEN {utc_day("start_tm")} AND {utc_day("end_tm")} + 1
          ) AS reports
FROM incidents i
"""
