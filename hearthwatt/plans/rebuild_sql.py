"""DuckDB SQL equivalent of the query in :mod:`hearthwatt.plans.rebuild`."""

from hearthwatt.plans.billing_sql import BILLS
from hearthwatt.plans.context_sql import loaded_context
from hearthwatt.plans.points_sql import TOPIC_POINTS
from hearthwatt.plans.telemetry_sql import HIGH_POWER, LOW_VOLTAGE, UNMEASURED

REBUILD_FROM_TOPICS = f"""
WITH {loaded_context(on_stored=False, first_only=True)}, {TOPIC_POINTS},
roled_points AS (
    SELECT *,
           CASE WHEN EXISTS (FROM inserted WHERE table_name = 'generator' AND entity_id = id_disp AND parent_id = hogar)
                THEN 'generation'
                WHEN EXISTS (FROM inserted WHERE table_name = 'battery' AND entity_id = id_disp AND parent_id = hogar)
                THEN 'storage' ELSE 'consumption' END AS role
    FROM topic_points),
priced_homes AS (
    SELECT h.entity_id AS home_id, t.entity_id AS tariff_id, t.amount AS price_per_kwh
    FROM inserted h JOIN inserted t ON t.table_name = 'tariffs' AND t.entity_id = h.parent_id
    WHERE h.table_name = 'home'), {BILLS}
SELECT home_id, tariff_id AS tariff_name,
       (SELECT count(*) FROM inserted WHERE table_name = 'device' AND parent_id = home_id) AS devices,
       EXISTS (FROM inserted WHERE table_name = 'generator' AND parent_id = home_id) AS has_generator,
       (SELECT count(*) FROM topic_points WHERE hogar = home_id) AS points,
       (SELECT coalesce(sum({LOW_VOLTAGE}::INTEGER + {HIGH_POWER}::INTEGER + {UNMEASURED}::INTEGER), 0)::BIGINT
        FROM topic_points WHERE hogar = home_id) AS anomalies,
       sum(consumption)::DOUBLE AS consumption_kwh, sum(generation)::DOUBLE AS generation_kwh,
       sum(cost)::DOUBLE AS total_cost
FROM bills GROUP BY home_id, tariff_id
"""
