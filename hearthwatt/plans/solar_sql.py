"""DuckDB SQL equivalents of the jobs in :mod:`hearthwatt.plans.solar`."""

from hearthwatt.plans.points_sql import POINTS, rounded

_GENERATOR_DAYS = f"""{POINTS},
generator_days AS (
    SELECT generator_id, day, home_id, month_start, sum(abs(wh)) / any_value(max_power) AS day_yield
    FROM dated JOIN generators ON generator_id = id_disp AND home_id = hogar
    WHERE isfinite(max_power) AND max_power > 0 GROUP BY ALL)"""

GENERATOR_YIELD_BY_SHADES = f"""
WITH {_GENERATOR_DAYS}
SELECT month_start, coalesce(shade_rows, 0)::INTEGER AS shades, count(DISTINCT generator_id) AS generators,
       count(*) AS generator_days, avg(day_yield) AS mean_yield
FROM generator_days
LEFT JOIN (SELECT generator_id, count(*) AS shade_rows FROM generator_shades GROUP BY ALL) USING (generator_id)
GROUP BY ALL
"""

LOW_GENERATION_DAYS = f"""
WITH {_GENERATOR_DAYS}
SELECT generator_id, day, home_id, day_yield, median(day_yield) OVER fleet AS fleet_median
FROM generator_days WINDOW fleet AS (PARTITION BY day) QUALIFY count(*) OVER fleet >= 3 AND day_yield < fleet_median / 2
"""

BATTERY_STATE_OF_CHARGE = f"""
WITH RECURSIVE {POINTS},
steps AS MATERIALIZED (
    SELECT reading_id, battery_id, tm, wh, capacity,
           row_number() OVER (PARTITION BY battery_id ORDER BY tm, reading_id) AS step
    FROM points JOIN batteries ON battery_id = id_disp AND home_id = hogar WHERE isfinite(capacity) AND capacity > 0),
charges AS (
    SELECT *, least(greatest(capacity / 2 + wh, 0), capacity) AS charge FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, least(greatest(c.charge + s.wh, 0), s.capacity)
    FROM charges c JOIN steps s ON s.battery_id = c.battery_id AND s.step = c.step + 1)
SELECT reading_id, battery_id, tm, {rounded("charge", 3)} AS charge_wh FROM charges
"""

BATTERY_DRAIN_DAYS = f"""
WITH {POINTS}
SELECT battery_id, day, home_id, sum(greatest(wh, 0)) AS charged_wh, sum(greatest(-wh, 0)) AS discharged_wh,
       {rounded("discharged_wh - charged_wh", 3)} AS net_loss_wh
FROM dated JOIN batteries ON battery_id = id_disp AND home_id = hogar WHERE isfinite(capacity) AND capacity > 0
GROUP BY battery_id, day, home_id, capacity HAVING net_loss_wh > capacity / 2
"""
