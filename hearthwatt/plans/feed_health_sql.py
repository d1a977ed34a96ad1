"""DuckDB SQL equivalents of the jobs in :mod:`hearthwatt.plans.feed_health`."""

from hearthwatt.plans.points_sql import IN_CALENDAR, utc_day, whole_ms
from hearthwatt.plans.telemetry_sql import ACCEPTED, DECODED_RECORDS

TOPIC_OFFSET_GAPS = """
SELECT topic, partition_no, msg_offset + 1 AS first_missing, lead(msg_offset) OVER log - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, arrived_at AS before_at, lead(arrived_at) OVER log AS after_at
FROM (SELECT DISTINCT topic, partition_no, msg_offset, arrived_at FROM topic_records)
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing > 0
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {DECODED_RECORDS},
members AS (
    SELECT arrived_at, field_name, json_type(member_values[list_position(member_keys, field_name)]) AS raw_type
    FROM (SELECT *, unnest(list_distinct(member_keys)) AS field_name FROM objects))
SELECT field_name,
       CASE WHEN raw_type = 'VARCHAR' THEN 'string' WHEN raw_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(coalesce(raw_type, 'null')) END AS json_type,
       count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       field_name IN ('hogar', 'tipo_disp', 'id_disp', 'E', 'Pmax', 'V', 'I', 'tm', 'info', 'hogares') AS declared
FROM members GROUP BY ALL
"""

INGEST_LAG_DAILY = f"""
WITH lags AS (
    SELECT {utc_day(whole_ms("received_at"))} AS day, {whole_ms("received_at")} - tm AS lag_ms,
           tm < max(tm) OVER (PARTITION BY hogar, id_disp ORDER BY reading_id) AS overtaken
    FROM (SELECT DISTINCT * FROM readings WHERE {ACCEPTED} AND {IN_CALENDAR}))
SELECT day, count(*) AS readings, count(*) FILTER (lag_ms < 0) AS early, count(*) FILTER (lag_ms > 3600000) AS late,
       count(*) FILTER (overtaken) AS out_of_order,
       list(lag_ms ORDER BY lag_ms)[(count(*) * 50 + 99) // 100] AS p50_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(count(*) * 99 + 99) // 100] AS p99_lag_ms
FROM lags GROUP BY day
"""

REPORTING_GAPS = f"""
SELECT hogar, tm AS last_tm, lead(tm) OVER (PARTITION BY hogar ORDER BY tm) AS next_tm, next_tm - last_tm AS gap_ms,
       (next_tm // 86400000 - last_tm // 86400000 - 1)::INTEGER AS empty_days
FROM (SELECT DISTINCT hogar, tm FROM readings WHERE {ACCEPTED} AND {IN_CALENDAR})
QUALIFY gap_ms > 86400000
"""

CLOCK_FAULTS = f"""
WITH bounded AS (
    SELECT *, {whole_ms("received_at")} - 365 * 86400000::BIGINT AS earliest,
           {whole_ms("received_at")} + 300000 AS latest
    FROM readings WHERE {ACCEPTED})
SELECT hogar, id_disp,
       CASE WHEN tm > latest THEN 'ahead' WHEN tm BETWEEN earliest // 1000 AND latest // 1000 THEN 'in_seconds'
            ELSE 'behind' END AS fault,
       count(DISTINCT reading_id) AS readings, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM bounded WHERE tm NOT BETWEEN earliest AND latest GROUP BY ALL
"""
