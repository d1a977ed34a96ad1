"""DuckDB SQL equivalents of the jobs in :mod:`hearthwatt.plans.energy`."""

from hearthwatt.plans.points_sql import POINTS, rounded
from hearthwatt.plans.registry_sql import ROLE

_POINTS_WITH_ROLE = f"{POINTS}, roled AS (SELECT *, {ROLE} AS role FROM dated)"

HOME_DAILY_BALANCE = f"""
WITH {_POINTS_WITH_ROLE},
hours AS (
    SELECT hogar, day, coalesce(sum(abs(wh) / 1000) FILTER (role = 'consumption'), 0) AS used,
           coalesce(sum(abs(wh) / 1000) FILTER (role = 'generation'), 0) AS made
    FROM roled WHERE role <> 'storage' GROUP BY hogar, day, tm // 3600000)
SELECT hogar, day, {rounded("sum(used)", 6)} AS consumption_kwh, {rounded("sum(made)", 6)} AS generation_kwh,
       {rounded("sum(least(used, made))", 6)} AS self_used_kwh,
       {rounded("sum(greatest(used - made, 0))", 6)} AS grid_import_kwh,
       {rounded("sum(greatest(made - used, 0))", 6)} AS grid_export_kwh
FROM hours GROUP BY ALL
"""

FLEET_ENERGY_SUBTOTALS = f"""
WITH {POINTS},
labelled AS (
    SELECT hogar, month_start, coalesce(tariff_name, 'unknown') AS tariff_name, tipo_disp, wh
    FROM dated LEFT JOIN homes ON home_id = hogar LEFT JOIN tariffs USING (tariff_id))
SELECT grouping(month_start, tariff_name, tipo_disp)::INTEGER AS grouping_level, month_start, tariff_name, tipo_disp,
       count(*) AS points, count(DISTINCT hogar) AS homes, sum(abs(wh) / 1000) AS energy_abs_kwh
FROM labelled GROUP BY CUBE (month_start, tariff_name, tipo_disp) HAVING count(*) > 0
"""

TOP_CONSUMERS = f"""
WITH {_POINTS_WITH_ROLE},
months AS (
    SELECT tariff_name, month_start, home_id, {rounded("sum(abs(wh) / 1000)", 6)} AS consumption_kwh
    FROM roled JOIN homes ON home_id = hogar JOIN tariffs USING (tariff_id) WHERE role = 'consumption' GROUP BY ALL)
SELECT tariff_name, month_start, (row_number() OVER ranking)::INTEGER AS place, home_id, consumption_kwh
FROM months WINDOW ranking AS (PARTITION BY tariff_name, month_start ORDER BY consumption_kwh DESC, home_id)
QUALIFY place <= 10
"""

HOME_PEAK_DEMAND = f"""
WITH {_POINTS_WITH_ROLE},
consumption AS (SELECT *, tm - tm % 1800000 AS slot_ms FROM roled WHERE role = 'consumption'),
demand AS (SELECT hogar, month_start, slot_ms, {rounded("2 * sum(abs(wh))", 3)} AS watts FROM consumption GROUP BY ALL),
fleet AS (
    SELECT month_start, first(slot_ms ORDER BY watts DESC, slot_ms) AS fleet_peak_ms
    FROM (SELECT month_start, slot_ms, {rounded("2 * sum(abs(wh))", 3)} AS watts FROM consumption GROUP BY ALL)
    GROUP BY ALL)
SELECT hogar, month_start, max(watts) AS peak_w, first(slot_ms ORDER BY watts DESC, slot_ms) AS peak_ms,
       coalesce(max(watts) FILTER (slot_ms = fleet_peak_ms), 0) AS coincident_w
FROM demand JOIN fleet USING (month_start) GROUP BY ALL
"""

POWER_RESAMPLE = f"""
WITH {POINTS}
SELECT hogar, id_disp, grid_ms, v * i AS power_w, v AS voltage, grid_ms - tm AS age_ms
FROM (SELECT *, (tm // 1800000 + unnest([0, 1, 2, 3])) * 1800000 AS grid_ms FROM dated)
WHERE isfinite(v) AND isfinite(i) AND grid_ms - tm BETWEEN 0 AND 3599999
QUALIFY row_number() OVER (PARTITION BY hogar, id_disp, grid_ms ORDER BY tm DESC, reading_id DESC) = 1
"""

CONSUMPTION_OUTLIERS = f"""
WITH {POINTS},
home_days AS (SELECT hogar, day, {rounded("sum(greatest(wh, 0) / 1000)", 6)} AS drawn_kwh FROM dated GROUP BY ALL)
SELECT d.hogar, d.day, d.drawn_kwh, count(*)::INTEGER AS history_days, avg(past.drawn_kwh) AS mean_kwh,
       (d.drawn_kwh - mean_kwh) / stddev_samp(past.drawn_kwh) AS z_score
FROM home_days d JOIN home_days past ON past.hogar = d.hogar AND d.day - past.day BETWEEN 1 AND 28
GROUP BY d.hogar, d.day, d.drawn_kwh
HAVING history_days >= 5 AND stddev_samp(past.drawn_kwh) > 0.000001 AND abs(z_score) > 3
"""
