"""DuckDB statements of what the streams in :mod:`hearthwatt.streaming.homes` end with."""

from hearthwatt.plans.points_sql import POINTS
from hearthwatt.plans.registry_sql import ROLE
from hearthwatt.plans.telemetry_sql import ACCEPTED

STREAM_ENERGY_BY_HOME = f"""
WITH {POINTS}
SELECT hogar, DATE '2024-02-15' + 30 * floor((day - DATE '2024-02-15') / 30)::INTEGER AS period_start,
       count(*) AS points, coalesce(sum(abs(wh) / 1000) FILTER (role = 'consumption'), 0) AS consumption_kwh,
       coalesce(sum(abs(wh) / 1000) FILTER (role = 'generation'), 0) AS generation_kwh
FROM (SELECT *, {ROLE} AS role FROM dated) WHERE role <> 'storage' GROUP BY ALL
"""

STREAM_SLIDING_VOLTAGE = f"""
WITH timely AS MATERIALIZED (
    SELECT DISTINCT * FROM readings
    WHERE {ACCEPTED} AND isfinite(v) AND abs(epoch_us(received_at) - tm::HUGEINT * 1000) <= 7200000000)
SELECT hogar, window_start_ms, count(*) AS readings, count(*) FILTER (v < 210) AS low_readings,
       min(v) AS min_voltage, avg(v) AS mean_voltage
FROM (SELECT *, (tm // 3600000 - unnest([0, 1])) * 3600000 AS window_start_ms FROM timely) GROUP BY ALL
"""
