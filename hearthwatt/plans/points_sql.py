"""DuckDB SQL equivalents of the queries in :mod:`hearthwatt.plans.points`."""

from hearthwatt.plans.telemetry_sql import ACCEPTED

IN_CALENDAR = "tm BETWEEN 0 AND 253402300799999"


def utc_day(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor(({epoch_ms}) / 86400000)::INTEGER)"


def whole_ms(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding down even before 1970."""
    return (
        f"(epoch_us({timestamp}) // 1000 - (epoch_us({timestamp}) % 1000 < 0)::INTEGER)"
    )


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def rounded(total: str, scale: int) -> str:
    """Return SQL that rounds a sum half up after removing floating-point error."""
    return f"round(({total})::DECIMAL(38, {scale + 6}), {scale})::DECIMAL(18, {scale})::DOUBLE"


# ``wh`` is a point's signed energy, with null and non-finite values treated as 0.
POINTS = f"""
clean AS (SELECT * REPLACE (coalesce(tipo_disp, 'unknown') AS tipo_disp) FROM readings WHERE {ACCEPTED}),
points AS (
    SELECT *, coalesce({finite("e")}, 0) AS wh FROM clean
    QUALIFY row_number() OVER (PARTITION BY hogar, tipo_disp, id_disp, tm ORDER BY reading_id DESC) = 1),
dated AS MATERIALIZED (
    SELECT *, {utc_day("tm")} AS day, date_trunc('month', day)::DATE AS month_start FROM points WHERE {IN_CALENDAR})"""

TOPIC_POINTS = f"""
topic_points AS (
    SELECT hogar, coalesce(tipo_disp, 'unknown') AS tipo_disp, id_disp, tm, e, pmax, v, i,
           coalesce({finite("e")}, 0) AS wh
    FROM decoded WHERE {ACCEPTED}
    QUALIFY row_number() OVER (PARTITION BY hogar, coalesce(tipo_disp, 'unknown'), id_disp, tm
                               ORDER BY arrived_at DESC, topic DESC, partition_no DESC, msg_offset DESC) = 1)"""

POINT_OVERWRITES = f"""
WITH {POINTS},
versions AS (
    SELECT DISTINCT reading_id, [coalesce(e, 0), coalesce(pmax, 0), coalesce(v, 0), coalesce(i, 0)] AS measures
    FROM clean),
rewritten AS (
    SELECT hogar, tipo_disp, id_disp, tm, count(DISTINCT reading_id) AS writes,
           min(reading_id) AS first_id, max(reading_id) AS last_id
    FROM clean GROUP BY ALL HAVING writes > 1)
SELECT r.*, a.measures[1] AS first_energy_wh, b.measures[1] AS last_energy_wh, a.measures <> b.measures AS changed
FROM rewritten r JOIN versions a ON a.reading_id = first_id JOIN versions b ON b.reading_id = last_id
"""
