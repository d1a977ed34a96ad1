"""Equivalent DuckDB queries for the jobs in :mod:`hearthwatt.plans.catch_up`."""

from hearthwatt.plans.config_review_sql import COMPLETE_LOADS, STORED_UNITS
from hearthwatt.plans.config_sql import ANNOUNCEMENTS

HOME_INSERT_ABSENT = f"""
WITH {ANNOUNCEMENTS}
SELECT home_id, tariff_name, false AS inserted FROM homes LEFT JOIN tariffs USING (tariff_id)
UNION ALL
SELECT home_id, first(tariff_name ORDER BY seq, home_pos), true
FROM listed ANTI JOIN homes USING (home_id) WHERE home_id IS NOT NULL GROUP BY home_id
"""

DEVICE_INSERT_ABSENT = f"""
WITH {ANNOUNCEMENTS}, {COMPLETE_LOADS}
SELECT device_id, home_id, device_type, max_power, false AS inserted FROM devices
UNION ALL
SELECT device_id, home_id, device_type, max_power, true FROM complete_loads ANTI JOIN devices USING (device_id)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY seq, home_pos, item_pos) = 1
"""

GENERATOR_BATTERY_INSERT_ABSENT = f"""
WITH {ANNOUNCEMENTS}, stored_units AS ({STORED_UNITS}),
firsts AS (
    SELECT *, EXISTS (FROM stored_units s WHERE s.kind = u.kind AND s.equipment_id = u.equipment_id) AS id_stored,
           EXISTS (FROM stored_units s WHERE s.kind = u.kind AND s.home_id = u.home_id) AS home_stored
    FROM equipment u
    WHERE kind <> 'device' AND home_id IS NOT NULL AND equipment_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, equipment_id ORDER BY seq, home_pos) = 1)
SELECT kind, equipment_id, home_id, amount,
       CASE WHEN id_stored THEN 'stored'
            WHEN home_stored OR row_number() OVER (PARTITION BY kind, home_id, id_stored ORDER BY seq, home_pos) > 1
            THEN 'home_taken' ELSE 'inserted' END AS outcome
FROM firsts
"""

# New shades can be assigned arbitrary ids, so their ``shade_id`` is null here.
MERGED_SHADES = f"""
WITH {ANNOUNCEMENTS}
SELECT shade_id, generator_id, shade_index, shade_label, false AS inserted FROM generator_shades
UNION ALL
SELECT NULL, generator_id, shade_index, first(shade_label ORDER BY seq, home_pos), true
FROM listed_shades ANTI JOIN generator_shades USING (generator_id, shade_index)
WHERE generator_id IS NOT NULL GROUP BY generator_id, shade_index
"""
