"""DuckDB statements of what the streams in :mod:`hearthwatt.streaming.records` end with."""

from hearthwatt.plans.context_sql import loaded_context
from hearthwatt.plans.points_sql import TOPIC_POINTS, utc_day, whole_ms
from hearthwatt.plans.telemetry_sql import (
    ACCEPTED,
    DECODED_RECORDS,
    HIGH_POWER,
    LOW_VOLTAGE,
    POWER,
    UNMEASURED,
)

TELEMETRY_INGEST_STREAM = f"""
WITH {DECODED_RECORDS}, {TOPIC_POINTS}
SELECT 'electricidad' AS measurement, hogar, tipo_disp, id_disp, tm, coalesce(e, 0) AS energy_wh,
       energy_wh / 1000 AS energy_kwh, {POWER} AS power_calc, coalesce(pmax, 0) AS pmax, coalesce(v, 0) AS voltage,
       coalesce(i, 0) AS current, abs(power_calc) AS abs_power, abs(energy_kwh) AS energy_abs_kwh,
       (NOT {UNMEASURED})::INTEGER AS has_measurements, {LOW_VOLTAGE}::INTEGER AS low_voltage_flag,
       {HIGH_POWER}::INTEGER AS high_power_flag
FROM topic_points
"""

TOPIC_FANOUT_STREAM = f"""
WITH {DECODED_RECORDS}
SELECT topic, partition_no, msg_offset,
       CASE WHEN entries IS NOT NULL THEN 'config' WHEN {ACCEPTED} THEN 'telemetry' ELSE 'invalid' END AS route,
       CASE WHEN route = 'telemetry' THEN hogar END AS hogar, len(entries)::INTEGER AS entries
FROM decoded
"""

STREAM_INGEST_METRICS = f"""
WITH {DECODED_RECORDS},
delivered AS (SELECT *, {ACCEPTED} AS is_accepted, unnest(range(deliveries)) FROM decoded)
SELECT topic, {utc_day(whole_ms("arrived_at"))} AS day, count(*) AS records,
       sum(payload_bytes)::BIGINT AS payload_bytes, count(*) FILTER (is_accepted) AS accepted,
       count(*) FILTER (NOT is_accepted) AS dropped, count(*) FILTER (is_accepted AND {LOW_VOLTAGE}) AS low_voltage,
       count(*) FILTER (is_accepted AND {HIGH_POWER}) AS high_power,
       count(*) FILTER (is_accepted AND {UNMEASURED}) AS unmeasured
FROM delivered GROUP BY ALL
"""

CONTEXT_SYNC_STREAM = (
    f"WITH {loaded_context(on_stored=False, first_only=False)} SELECT * FROM inserted"
)
