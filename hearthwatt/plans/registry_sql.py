"""DuckDB SQL equivalents of the queries in :mod:`hearthwatt.plans.registry`."""

from hearthwatt.plans.points_sql import POINTS
from hearthwatt.plans.telemetry_sql import ACCEPTED

IS_GENERATION = (
    "EXISTS (FROM generators g WHERE g.generator_id = id_disp AND g.home_id = hogar)"
)
IS_STORAGE = (
    "EXISTS (FROM batteries b WHERE b.battery_id = id_disp AND b.home_id = hogar)"
)
ROLE = f"CASE WHEN {IS_GENERATION} THEN 'generation' WHEN {IS_STORAGE} THEN 'storage' ELSE 'consumption' END"

STORED_EQUIPMENT = """
stored_equipment AS (
    SELECT 'device' AS kind, device_id AS equipment_id, home_id FROM devices
    UNION ALL SELECT 'generator', generator_id, home_id FROM generators
    UNION ALL SELECT 'battery', battery_id, home_id FROM batteries)"""

HOME_INVENTORY = """
SELECT h.home_id, tariff_name, price_per_kwh,
       (SELECT count(*) FROM devices d WHERE d.home_id = h.home_id) AS devices,
       coalesce((SELECT list(device_id ORDER BY device_id) FROM devices d WHERE d.home_id = h.home_id), [])
           AS device_ids,
       g.generator_id IS NOT NULL AS has_generator, g.max_power AS generator_power, b.capacity AS battery_capacity,
       (SELECT count(*) FROM generator_shades s WHERE s.generator_id = g.generator_id) AS shades
FROM homes h LEFT JOIN tariffs USING (tariff_id)
LEFT JOIN (SELECT DISTINCT ON (home_id) * FROM generators ORDER BY generator_id) g USING (home_id)
LEFT JOIN (SELECT DISTINCT ON (home_id) * FROM batteries ORDER BY battery_id) b USING (home_id)
"""

POINTS_ENRICHED = f"""
WITH {POINTS}
SELECT reading_id, hogar, id_disp, tm,
       CASE WHEN generator_id IS NOT NULL THEN 'generator' WHEN battery_id IS NOT NULL THEN 'battery'
            WHEN device_id IS NOT NULL THEN 'load' ELSE 'unregistered' END AS unit_role,
       CASE WHEN unit_role = 'load' THEN d.device_type END AS device_type,
       coalesce(g.max_power, b.capacity, d.max_power) AS rating, tariff_name, abs(wh) / 1000 AS energy_abs_kwh,
       CASE WHEN unit_role IN ('load', 'unregistered') THEN energy_abs_kwh * price_per_kwh END AS gross_cost
FROM points
LEFT JOIN generators g ON generator_id = id_disp AND g.home_id = hogar
LEFT JOIN batteries b ON battery_id = id_disp AND b.home_id = hogar
LEFT JOIN devices d ON device_id = id_disp AND d.home_id = hogar
LEFT JOIN homes h ON h.home_id = hogar LEFT JOIN tariffs USING (tariff_id)
"""

UNREGISTERED_DEVICES = f"""
WITH {STORED_EQUIPMENT},
senders AS (
    SELECT hogar, id_disp,
           CASE WHEN hogar NOT IN (SELECT home_id FROM homes) THEN 'unknown_home'
                WHEN id_disp NOT IN (SELECT equipment_id FROM stored_equipment) THEN 'unknown_device'
                WHEN NOT EXISTS (FROM stored_equipment WHERE equipment_id = id_disp AND home_id = hogar)
                THEN 'other_home' END AS problem,
           count(DISTINCT reading_id) AS readings, min(tm) AS first_tm, max(tm) AS last_tm
    FROM readings WHERE {ACCEPTED} GROUP BY hogar, id_disp)
SELECT * FROM senders WHERE problem IS NOT NULL
"""

SILENT_DEVICES = f"""
WITH {STORED_EQUIPMENT}
SELECT kind, equipment_id, home_id, max(tm) AS last_tm,
       CASE WHEN last_tm IS NULL THEN 'never' ELSE 'silent' END AS status
FROM stored_equipment
LEFT JOIN readings ON id_disp = equipment_id AND hogar = home_id AND tm < epoch_ms(DATE '2024-02-15')
GROUP BY kind, equipment_id, home_id HAVING last_tm IS NULL OR last_tm < epoch_ms(DATE '2024-01-16')
"""

SENDER_ID_REPAIRS = f"""
WITH {STORED_EQUIPMENT}
SELECT hogar, id_disp, readings, kind, home_id, equipment_id
FROM ({UNREGISTERED_DEVICES}) JOIN stored_equipment
  ON lower(trim(hogar, ' ')) = lower(trim(home_id, ' ')) AND lower(trim(id_disp, ' ')) = lower(trim(equipment_id, ' '))
QUALIFY count(*) OVER (PARTITION BY hogar, id_disp) = 1 AND (hogar <> home_id OR id_disp <> equipment_id)
"""
