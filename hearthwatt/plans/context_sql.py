"""Equivalent DuckDB queries for the jobs in :mod:`hearthwatt.plans.context`."""

from hearthwatt.plans.config_review_sql import STORED_UNITS, VERDICTS
from hearthwatt.plans.config_sql import ANNOUNCEMENTS


def loaded_context(*, on_stored: bool, first_only: bool) -> str:
    """Build a chain of CTEs ending in ``inserted``, which holds the rows that a load adds to the registry."""
    message_filter = (
        "seq IN (SELECT min(seq) FROM messages GROUP BY topic)"
        if first_only
        else "true"
    )
    return f"""{ANNOUNCEMENTS},
stored_units AS (SELECT * FROM ({STORED_UNITS}) WHERE {on_stored}), {VERDICTS},
loaded AS (SELECT seq FROM verdicts WHERE verdict = 'ok' AND {message_filter}),
candidates AS (
    SELECT 'home' AS table_name, home_id AS entity_id, tariff_name AS parent_id, NULL AS label, NULL::DOUBLE AS amount,
           seq, home_pos, 0 AS item_pos
    FROM listed
    UNION ALL SELECT kind, equipment_id, home_id, device_type, amount, seq, home_pos, item_pos FROM equipment
    UNION ALL
    SELECT 'generator_shade', generator_id || '#' || shade_index, generator_id, shade_label, NULL, seq, home_pos, 0
    FROM listed_shades),
taken AS (
    SELECT * FROM (
        SELECT 'tariffs' AS table_name, tariff_name AS entity_id FROM tariffs
        UNION ALL SELECT 'home', home_id FROM homes
        UNION ALL SELECT 'device', device_id FROM devices
        UNION ALL SELECT kind, equipment_id FROM stored_units
        UNION ALL SELECT 'generator_shade', generator_id || '#' || shade_index FROM generator_shades)
    WHERE {on_stored}),
winners AS MATERIALIZED (
    SELECT * FROM candidates SEMI JOIN loaded USING (seq) ANTI JOIN taken USING (table_name, entity_id)
    QUALIFY row_number() OVER (PARTITION BY table_name, entity_id ORDER BY seq, home_pos, item_pos) = 1),
dropped AS (
    SELECT table_name, entity_id FROM winners WHERE table_name IN ('generator', 'battery')
    QUALIFY row_number() OVER (PARTITION BY table_name, parent_id ORDER BY seq, home_pos) > 1),
inserted AS MATERIALIZED (
    SELECT table_name, entity_id, parent_id, label, amount FROM winners ANTI JOIN dropped USING (table_name, entity_id)
    WHERE table_name <> 'generator_shade'
       OR parent_id NOT IN (SELECT entity_id FROM dropped WHERE table_name = 'generator')
    UNION ALL
    SELECT table_name, entity_id, NULL, NULL, price
    FROM (VALUES ('tariffs', 'flat_rate', 0.18), ('tariffs', 'off_peak', 0.12), ('tariffs', 'peak', 0.25))
         standard(table_name, entity_id, price)
    ANTI JOIN taken USING (table_name, entity_id))"""


CONTEXT_BOOTSTRAP = (
    f"WITH {loaded_context(on_stored=False, first_only=True)} SELECT * FROM inserted"
)

CONTEXT_BOOTSTRAP_KEEP = (
    f"WITH {loaded_context(on_stored=True, first_only=True)} SELECT * FROM inserted"
)
