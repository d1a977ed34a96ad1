"""Equivalent DuckDB queries for the jobs in :mod:`hearthwatt.plans.config_review`."""

from hearthwatt.plans.config_sql import ANNOUNCEMENTS

MISSING_VALUES = """
missing_values AS (
    SELECT seq, home_pos, 0 AS item_pos, 'hogar' AS field_name, home_id FROM listed WHERE home_id IS NULL
    UNION ALL
    SELECT seq, home_pos, item_pos,
           CASE kind WHEN 'device' THEN 'cargas.id' WHEN 'generator' THEN 'generador.id' ELSE 'bateria.id' END, home_id
    FROM equipment WHERE equipment_id IS NULL
    UNION ALL
    SELECT seq, home_pos, item_pos, 'cargas.tipo', home_id FROM equipment WHERE kind = 'device' AND device_type IS NULL
    UNION ALL
    SELECT seq, home_pos, item_pos,
           CASE kind WHEN 'device' THEN 'cargas.pot_max' WHEN 'generator' THEN 'generador.pot_max'
                     ELSE 'bateria.capacidad' END, home_id
    FROM equipment WHERE amount IS NULL)"""

STORED_UNITS = """
    SELECT 'generator' AS kind, generator_id AS equipment_id, home_id FROM generators
    UNION ALL SELECT 'battery', battery_id, home_id FROM batteries"""

# Requires a ``stored_units`` relation to validate against.
VERDICTS = f"""{MISSING_VALUES},
crowded AS (
    SELECT seq, kind
    FROM (SELECT * FROM equipment ANTI JOIN stored_units USING (kind, equipment_id) WHERE kind <> 'device'
          QUALIFY row_number() OVER (PARTITION BY seq, kind, equipment_id ORDER BY home_pos) = 1) n
    LEFT JOIN stored_units s USING (kind, home_id)
    GROUP BY seq, kind, home_id HAVING count(DISTINCT n.equipment_id) + count(s.equipment_id) > 1),
verdicts AS (
    SELECT seq, topic, partition_no, msg_offset, len(entries)::INTEGER AS entries,
           CASE WHEN seq IN (SELECT seq FROM missing_values) THEN 'missing_value'
                WHEN seq IN (SELECT seq FROM crowded WHERE kind = 'generator') THEN 'second_generator'
                WHEN seq IN (SELECT seq FROM crowded WHERE kind = 'battery') THEN 'second_battery'
                ELSE 'ok' END AS verdict
    FROM messages)"""

COMPLETE_LOADS = """
complete_loads AS (
    SELECT seq, home_pos, item_pos, equipment_id AS device_id, home_id, device_type, amount AS max_power FROM equipment
    WHERE home_id IS NOT NULL AND equipment_id IS NOT NULL AND device_type IS NOT NULL AND amount IS NOT NULL)"""

CONFIG_LOAD_VERDICTS = f"""
WITH {ANNOUNCEMENTS}, stored_units AS ({STORED_UNITS}), {VERDICTS}
SELECT * EXCLUDE (seq) FROM verdicts
"""

CONFIG_MISSING_VALUES = f"""
WITH {ANNOUNCEMENTS}, {MISSING_VALUES}
SELECT topic, partition_no, msg_offset, missing_values.* EXCLUDE (seq) FROM messages JOIN missing_values USING (seq)
"""

CONFIG_KEY_CONFLICTS = f"""
WITH {ANNOUNCEMENTS},
pairs AS (
    SELECT kind || '_shared' AS rule, equipment_id AS key_value, home_id AS partner, seq, home_pos, item_pos
    FROM equipment
    UNION ALL
    SELECT CASE kind WHEN 'generator' THEN 'many_generators' ELSE 'many_batteries' END, home_id, equipment_id,
           seq, home_pos, item_pos
    FROM equipment WHERE kind <> 'device')
SELECT rule, key_value, count(DISTINCT partner) AS partners,
       first(partner ORDER BY seq, home_pos, item_pos) AS first_partner
FROM pairs WHERE key_value IS NOT NULL AND partner IS NOT NULL GROUP BY ALL HAVING partners > 1
"""

CONFIG_DRIFT = f"""
WITH {ANNOUNCEMENTS}, {COMPLETE_LOADS},
newest AS (
    SELECT * FROM complete_loads WHERE seq IN (SELECT max(seq) FROM messages GROUP BY topic)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY seq, home_pos, item_pos) = 1)
SELECT device_id,
       CASE WHEN s.home_id IS NULL THEN 'new' WHEN n.home_id IS NULL THEN 'unlisted'
            WHEN s.home_id <> n.home_id THEN 'moved'
            WHEN s.device_type <> n.device_type OR s.max_power <> n.max_power THEN 'changed' END AS drift,
       s.home_id AS stored_home, n.home_id AS listed_home, s.device_type AS stored_type, n.device_type AS listed_type,
       s.max_power AS stored_power, n.max_power AS listed_power
FROM devices s FULL JOIN newest n USING (device_id) WHERE drift IS NOT NULL
"""

DEVICE_CONFIG_HISTORY = f"""
WITH {ANNOUNCEMENTS}, {COMPLETE_LOADS},
appearances AS (
    SELECT *, (home_id, device_type, max_power) AS settings FROM complete_loads
    QUALIFY row_number() OVER (PARTITION BY device_id, seq ORDER BY home_pos, item_pos) = 1),
changes AS (
    SELECT * FROM appearances
    QUALIFY settings IS DISTINCT FROM lag(settings) OVER (PARTITION BY device_id ORDER BY seq))
SELECT device_id, (row_number() OVER history)::INTEGER AS version_no, home_id, device_type, max_power,
       arrived_at AS valid_from, lead(arrived_at) OVER history AS valid_to
FROM changes JOIN messages USING (seq) WINDOW history AS (PARTITION BY device_id ORDER BY seq)
"""
