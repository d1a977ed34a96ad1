"""Equivalent DuckDB queries for the jobs in :mod:`hearthwatt.plans.config`."""

from hearthwatt.plans.telemetry_sql import DECODED_RECORDS, json_number, json_text


def _truthy(value: str) -> str:
    return f"""coalesce(({value})::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{{}}'), false)"""


def _list(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') ELSE [] END"


_SPACED_SHADE = r"""left(regexp_replace(shade || ',', '("(\\.|[^"\\])*"|[^",:])*[,:]', '\0 ', 'g'), -2)"""

# ``seq`` numbers the messages in arrival order.
ANNOUNCEMENTS = f"""{DECODED_RECORDS},
messages AS MATERIALIZED (
    SELECT topic, partition_no, msg_offset, arrived_at, entries,
           row_number() OVER (ORDER BY arrived_at, topic, partition_no, msg_offset) AS seq
    FROM decoded WHERE entries IS NOT NULL),
listed AS MATERIALIZED (
    SELECT * EXCLUDE (entries), {json_text("entry -> '$.hogar'")} AS home_id,
           ['flat_rate', 'off_peak', 'peak'][home_pos % 3 + 1] AS tariff_name,
           {_list("entry -> '$.cargas'")} AS loads,
           {_truthy("entry -> '$.generador.presente'")} AS has_generator,
           has_generator AND {_truthy("entry -> '$.bateria.presente'")} AS has_battery,
           CASE WHEN has_generator THEN {_list("entry -> '$.sombras'")} ELSE [] END AS shades
    FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries)))::INTEGER AS home_pos FROM messages)),
equipment AS MATERIALIZED (
    SELECT seq, home_pos, 'device' AS kind, item_pos, home_id, {json_text("item -> '$.id'")} AS equipment_id,
           {json_text("item -> '$.tipo'")} AS device_type, {json_number("item -> '$.pot_max'")} AS amount
    FROM (SELECT seq, home_pos, home_id, unnest(loads) AS item, unnest(range(len(loads)))::INTEGER AS item_pos
          FROM listed)
    UNION ALL
    SELECT seq, home_pos, 'generator', 0, home_id, {json_text("entry -> '$.generador.id'")}, NULL,
           {json_number("entry -> '$.generador.pot_max'")}
    FROM listed WHERE has_generator
    UNION ALL
    SELECT seq, home_pos, 'battery', 0, home_id, {json_text("entry -> '$.bateria.id'")}, NULL,
           {json_number("entry -> '$.bateria.capacidad'")}
    FROM listed WHERE has_battery),
listed_shades AS MATERIALIZED (
    SELECT seq, home_pos, shade_index, {json_text("entry -> '$.generador.id'")} AS generator_id,
           CASE WHEN {_truthy("shade -> '$.id'")} THEN {json_text("shade -> '$.id'")}
                WHEN {_truthy("shade -> '$.tipo'")} THEN {json_text("shade -> '$.tipo'")}
                WHEN json_type(shade) IN ('OBJECT', 'ARRAY') THEN {_SPACED_SHADE}
                WHEN shade::VARCHAR = 'true' THEN 'True' WHEN shade::VARCHAR = 'false' THEN 'False'
                ELSE coalesce({json_text("shade")}, 'None') END AS shade_label
    FROM (SELECT seq, home_pos, entry, unnest(shades) AS shade, unnest(range(len(shades)))::INTEGER + 1 AS shade_index
          FROM listed))"""

CONFIG_FIRST_VALID = f"""
WITH {DECODED_RECORDS},
numbered AS (
    SELECT topic, partition_no, msg_offset, arrived_at, len(entries)::INTEGER AS entries,
           row_number() OVER (PARTITION BY topic ORDER BY arrived_at, partition_no, msg_offset) - 1 AS skipped
    FROM decoded)
SELECT * FROM numbered WHERE entries IS NOT NULL QUALIFY skipped = min(skipped) OVER (PARTITION BY topic)
"""

CONFIG_HOMES = f"""
WITH {ANNOUNCEMENTS}
SELECT topic, partition_no, msg_offset, home_pos, home_id, tariff_name, len(loads)::INTEGER AS loads,
       has_generator, has_battery, len(shades)::INTEGER AS shades
FROM listed
"""

CONFIG_EQUIPMENT = f"""
WITH {ANNOUNCEMENTS}
SELECT topic, partition_no, msg_offset, equipment.* EXCLUDE (seq) FROM messages JOIN equipment USING (seq)
"""

CONFIG_SHADES = f"""
WITH {ANNOUNCEMENTS}
SELECT topic, partition_no, msg_offset, listed_shades.* EXCLUDE (seq) FROM messages JOIN listed_shades USING (seq)
"""
