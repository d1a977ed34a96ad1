"""DuckDB SQL equivalents of the jobs in :mod:`hearthwatt.plans.home_groups`."""

from hearthwatt.plans.config_sql import ANNOUNCEMENTS
from hearthwatt.plans.registry_sql import STORED_EQUIPMENT
from hearthwatt.plans.telemetry_sql import ACCEPTED, DECODED_RECORDS

SHARED_EQUIPMENT_GROUPS = f"""
WITH RECURSIVE {ANNOUNCEMENTS}, {STORED_EQUIPMENT},
claims AS (SELECT DISTINCT * FROM (SELECT kind, equipment_id, home_id FROM equipment UNION ALL FROM stored_equipment)),
links AS MATERIALIZED (
    SELECT DISTINCT a.home_id, b.home_id AS other FROM claims a JOIN claims b USING (kind, equipment_id)
    WHERE a.home_id <> b.home_id),
reachable AS (
    SELECT home_id, other FROM links
    UNION SELECT r.home_id, l.other FROM reachable r JOIN links l ON l.home_id = r.other)
SELECT home_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY home_id
"""

VOLTAGE_SAG_GROUPS = f"""
WITH RECURSIVE {DECODED_RECORDS},
sags AS MATERIALIZED (
    SELECT DISTINCT topic, hogar, floor(tm / 1800000) AS slot FROM decoded WHERE {ACCEPTED} AND v > 0 AND v < 210),
links AS MATERIALIZED (
    SELECT topic, a.hogar, b.hogar AS other FROM sags a JOIN sags b USING (topic, slot)
    GROUP BY ALL HAVING count(*) >= 2),
reachable AS (
    SELECT topic, hogar, count(*) AS sag_slots, hogar AS other FROM sags GROUP BY topic, hogar
    UNION
    SELECT r.topic, r.hogar, sag_slots, l.other
    FROM reachable r JOIN links l ON l.topic = r.topic AND l.hogar = r.other)
SELECT topic, hogar, sag_slots, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
"""
