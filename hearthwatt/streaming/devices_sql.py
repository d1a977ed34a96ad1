"""DuckDB statements of what the streams in :mod:`hearthwatt.streaming.devices` end with."""

from hearthwatt.plans.points_sql import POINTS, finite
from hearthwatt.plans.telemetry_sql import POWER

STREAM_DEDUP = f"""
WITH {POINTS}
SELECT DISTINCT hogar, tipo_disp, id_disp, tm, e, pmax, v, i FROM clean
"""

STREAM_DEVICE_STATE = f"""
WITH {POINTS}
SELECT hogar, id_disp, tipo_disp, reading_id, min(tm) OVER (PARTITION BY hogar, id_disp) AS first_tm, tm AS last_tm,
       coalesce(v, 0) AS voltage, {POWER} AS power_calc
FROM clean QUALIFY row_number() OVER (PARTITION BY hogar, id_disp ORDER BY tm DESC, reading_id DESC) = 1
"""

STREAM_DEVICE_RUNS = f"""
WITH {POINTS},
marked AS (SELECT *, tm - lag(tm) OVER (PARTITION BY hogar, id_disp ORDER BY tm) >= 2700000 AS opens FROM dated),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hogar, id_disp ORDER BY tm) AS run FROM marked)
SELECT hogar, id_disp, min(tm) AS start_tm, max(tm) AS end_tm, count(*) AS points,
       sum(abs(wh) / 1000) AS energy_abs_kwh, max({finite("pmax")}) AS peak_w
FROM numbered GROUP BY hogar, id_disp, run
"""
