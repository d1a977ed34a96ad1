"""DuckDB statements of the results in :mod:`hearthwatt.streaming.sites`."""

from hearthwatt.plans.telemetry_sql import ACCEPTED, DECODED_RECORDS

STREAM_SITE_EXTREMES = f"""
WITH {DECODED_RECORDS}
SELECT topic, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, min(v) AS min_voltage,
       first(hogar ORDER BY v, hogar) AS weakest_home, max(v) AS max_voltage,
       max(abs(v * i)) FILTER (isfinite(i)) AS max_abs_power
FROM decoded WHERE {ACCEPTED} AND isfinite(v) AND v > 0 GROUP BY ALL
"""
