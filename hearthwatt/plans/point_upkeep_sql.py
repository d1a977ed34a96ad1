"""DuckDB SQL equivalents of the jobs in :mod:`hearthwatt.plans.point_upkeep`."""

from hearthwatt.plans.points_sql import POINTS, TOPIC_POINTS, finite
from hearthwatt.plans.telemetry_sql import DECODED_RECORDS

_VALUES = """hogar, tipo_disp, id_disp, tm, coalesce(e, 0) AS energy_wh, coalesce(pmax, 0) AS pmax,
       coalesce(v, 0) AS voltage, coalesce(i, 0) AS current"""

POINTS_REPLAY_MERGE = f"""
WITH {POINTS}, {DECODED_RECORDS}, {TOPIC_POINTS}
SELECT {_VALUES}, 'kept' AS outcome FROM points ANTI JOIN topic_points USING (hogar, tipo_disp, id_disp, tm)
UNION ALL
SELECT {_VALUES}, 'inserted' FROM topic_points ANTI JOIN points USING (hogar, tipo_disp, id_disp, tm)
UNION ALL
SELECT {_VALUES}, 'replaced' FROM topic_points SEMI JOIN points USING (hogar, tipo_disp, id_disp, tm)
"""

POINTS_COMPACT_RETAIN = f"""
WITH {POINTS}
SELECT day, CASE WHEN day >= DATE '2023-11-17' THEN 'raw' ELSE 'daily' END AS tier,
       CASE WHEN tier = 'raw' THEN count(*) ELSE count(DISTINCT (hogar, tipo_disp, id_disp)) END AS stored_rows,
       count(*) AS points, sum(abs(wh) / 1000) AS energy_abs_kwh
FROM dated GROUP BY day
"""

DEVICE_HOURLY_ROLLUP = f"""
WITH {POINTS}
SELECT hogar, tipo_disp, id_disp, tm - tm % 3600000 AS hour_ms, count(*) AS points,
       sum(greatest(wh, 0) / 1000) AS drawn_kwh, sum(greatest(-wh, 0) / 1000) AS fed_kwh,
       avg({finite("v")}) AS mean_voltage, max(abs({finite("v")} * {finite("i")})) AS max_abs_power
FROM dated GROUP BY ALL
"""
