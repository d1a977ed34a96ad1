"""DuckDB statements of what the streams in :mod:`hearthwatt.streaming.alerts` end with."""

from hearthwatt.plans.telemetry_sql import ACCEPTED, HIGH_POWER, LOW_VOLTAGE

STREAM_OVERLOAD_ALERTS = """
SELECT DISTINCT reading_id, home_id, device_id, device_type, tm, abs(v * i) AS abs_power, max_power,
       abs_power / max_power AS overload_ratio
FROM readings JOIN devices ON device_id = id_disp AND home_id = hogar
WHERE tm IS NOT NULL AND isfinite(v) AND isfinite(i) AND isfinite(max_power) AND max_power > 0
  AND abs(v * i) > max_power
"""

STREAM_ALERT_THROTTLE = f"""
WITH RECURSIVE triggers AS MATERIALIZED (
    SELECT reading_id, anomaly_type, hogar, id_disp, received_at, epoch_us(received_at) AS at_us,
           row_number() OVER (PARTITION BY hogar, anomaly_type ORDER BY received_at, reading_id) AS step
    FROM (SELECT *, 'voltage_drop' AS anomaly_type FROM readings WHERE {LOW_VOLTAGE}
          UNION SELECT *, 'power_spike' FROM readings WHERE {HIGH_POWER})
    WHERE {ACCEPTED}),
walk AS (
    SELECT *, true AS alerts, at_us AS last_alert_us FROM triggers WHERE step = 1
    UNION ALL
    SELECT t.*, t.at_us - w.last_alert_us >= 21600000000 AS is_due, if(is_due, t.at_us, w.last_alert_us)
    FROM walk w JOIN triggers t ON t.hogar = w.hogar AND t.anomaly_type = w.anomaly_type AND t.step = w.step + 1)
SELECT reading_id, anomaly_type, hogar, id_disp, received_at FROM walk WHERE alerts
"""

STREAM_ANOMALY_CONFIRMATION = f"""
WITH reports AS (
    SELECT DISTINCT anomaly_id, home_id, anomaly_type, epoch_us(detected_at) AS detected_us FROM anomaly_log
    WHERE home_id IS NOT NULL AND detected_at IS NOT NULL AND anomaly_type IN ('voltage_drop', 'power_spike')),
evidence AS (
    SELECT *, 'voltage_drop' AS shows FROM readings WHERE {ACCEPTED} AND isfinite(v) AND v < 210
    UNION SELECT *, 'power_spike' FROM readings WHERE {ACCEPTED} AND isfinite(v) AND isfinite(i) AND abs(v * i) > 3000)
SELECT anomaly_id, home_id, anomaly_type, count(tm) AS evidence_readings, min(tm) AS first_tm,
       count(tm) > 0 AS confirmed
FROM reports
LEFT JOIN evidence ON hogar = home_id AND shows = anomaly_type AND abs(tm::HUGEINT * 1000 - detected_us) <= 3600000000
GROUP BY ALL
"""
