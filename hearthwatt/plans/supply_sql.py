"""DuckDB SQL equivalents of the jobs in :mod:`hearthwatt.plans.supply`."""

from hearthwatt.plans.points_sql import POINTS, finite
from hearthwatt.plans.telemetry_sql import HIGH_POWER, LOW_VOLTAGE, UNMEASURED

POWER_QUALITY_DAILY = f"""
WITH {POINTS}
SELECT hogar, day, count(*) AS points, count(DISTINCT id_disp) AS devices,
       count(*) FILTER ({LOW_VOLTAGE}) AS low_voltage, count(*) FILTER ({HIGH_POWER}) AS high_power,
       count(*) FILTER ({UNMEASURED}) AS unmeasured, min({finite("v")}) AS min_voltage,
       median({finite("v")}) AS median_voltage, max({finite("v")}) AS max_voltage
FROM dated GROUP BY ALL
"""

VOLTAGE_SAG_EPISODES = f"""
WITH {POINTS},
marked AS (
    SELECT *, NOT coalesce(lag(v) OVER home < 210 AND tm - lag(tm) OVER home <= 3600000, false) AS opens
    FROM dated WHERE isfinite(v) WINDOW home AS (PARTITION BY hogar ORDER BY tm, reading_id)),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY hogar ORDER BY tm, reading_id) AS episode
    FROM marked WHERE v < 210)
SELECT first(reading_id ORDER BY tm, reading_id) AS first_reading_id, hogar, min(tm) AS start_tm, max(tm) AS end_tm,
       count(*) AS points, count(DISTINCT id_disp) AS devices, min(v) AS min_voltage
FROM numbered GROUP BY hogar, episode
"""
