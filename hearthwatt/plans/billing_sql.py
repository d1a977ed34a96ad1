"""Equivalent DuckDB queries for the jobs in :mod:`hearthwatt.plans.billing`.

Doubles are cast to DECIMAL via VARCHAR to get their shortest decimal representation.
"""

from hearthwatt.plans.points_sql import POINTS, finite
from hearthwatt.plans.registry_sql import ROLE

# Requires ``roled_points`` (hogar, id_disp, tm, wh, role) and ``priced_homes`` (home_id, tariff_id, price_per_kwh).
BILLS = """
periods AS (
    SELECT DATE '2024-02-15' - 30 * (k::INTEGER + 1) AS billing_period_start,
           billing_period_start + 30 AS billing_period_end
    FROM range(6) counted(k)),
usage AS MATERIALIZED (
    SELECT hogar AS home_id, billing_period_start, id_disp, role,
           sum(round(abs(wh)::VARCHAR::DECIMAL(38, 20), 3)::DECIMAL(24, 3) * 0.001) AS kwh
    FROM roled_points JOIN periods ON tm >= epoch_ms(billing_period_start) AND tm < epoch_ms(billing_period_end)
    GROUP BY ALL),
bills AS (
    SELECT home_id, tariff_id, billing_period_start, billing_period_end,
           round(coalesce(sum(kwh) FILTER (role = 'consumption'), 0), 2) AS consumption,
           round(coalesce(sum(kwh) FILTER (role = 'generation'), 0), 2) AS generation,
           greatest(consumption - generation, 0) AS grid_import, greatest(generation - consumption, 0) AS grid_export,
           round(grid_import::DECIMAL(19, 2) * price_per_kwh::VARCHAR::DECIMAL(19, 15), 2) AS cost
    FROM (FROM priced_homes, periods) LEFT JOIN usage USING (home_id, billing_period_start)
    GROUP BY home_id, tariff_id, price_per_kwh, billing_period_start, billing_period_end)"""

_STORED_BILLS = f"""{POINTS},
roled_points AS (SELECT *, {ROLE} AS role FROM points),
priced_homes AS (SELECT * FROM homes JOIN tariffs USING (tariff_id) WHERE isfinite(price_per_kwh)), {BILLS}"""

ENERGY_BILLS_FROM_READINGS = f"""
WITH {_STORED_BILLS}
SELECT home_id, tariff_id, billing_period_start, billing_period_end, consumption::DOUBLE AS total_consumption_kwh,
       generation::DOUBLE AS generation_kwh, grid_import::DOUBLE AS grid_import_kwh,
       grid_export::DOUBLE AS grid_export_kwh, cost::DOUBLE AS total_cost
FROM bills
"""

DEVICE_COST_SHARES = f"""
WITH {_STORED_BILLS},
shares AS (
    SELECT home_id, billing_period_start, id_disp, kwh, (cost * 100)::HUGEINT AS cents,
           greatest((sum(kwh) OVER (PARTITION BY home_id, billing_period_start) * 1000000)::HUGEINT, 1) AS whole,
           cents * (kwh * 1000000)::HUGEINT AS claim, claim // whole AS rounded_down, claim % whole AS remainder
    FROM usage JOIN bills USING (home_id, billing_period_start) WHERE role = 'consumption')
SELECT home_id, billing_period_start, id_disp, kwh::DOUBLE AS device_kwh,
       (rounded_down + (row_number() OVER queue <= cents - sum(rounded_down) OVER bill)::INTEGER)::BIGINT AS cost_cents
FROM shares
WINDOW bill AS (PARTITION BY home_id, billing_period_start),
       queue AS (PARTITION BY home_id, billing_period_start ORDER BY remainder DESC, id_disp)
"""

BILL_PRICING_LOAD = f"""
WITH accepted AS MATERIALIZED (
    SELECT bill_id, home_id, h.tariff_id, billing_period_start, billing_period_end, total_consumption_kwh,
           CASE WHEN home_id IN (SELECT home_id FROM generators) THEN coalesce({finite("generation_kwh")}, 0)
                ELSE 0 END AS generation_kwh,
           CASE WHEN home_id IN (SELECT home_id FROM generators) THEN coalesce({finite("grid_export_kwh")}, 0)
                ELSE 0 END AS grid_export_kwh,
           price_per_kwh
    FROM bill_drafts JOIN homes h USING (home_id) JOIN tariffs t ON t.tariff_id = h.tariff_id
    WHERE isfinite(price_per_kwh) AND isfinite(total_consumption_kwh) AND billing_period_start < billing_period_end
    QUALIFY row_number() OVER (PARTITION BY home_id, billing_period_start ORDER BY bill_id) = 1),
netted AS (
    SELECT *, round(greatest(total_consumption_kwh::VARCHAR::DECIMAL(36, 20)
                             - generation_kwh::VARCHAR::DECIMAL(36, 20), 0), 2)::DECIMAL(19, 2) AS grid_import
    FROM accepted)
SELECT bill_id, home_id, tariff_id, billing_period_start, billing_period_end, total_consumption_kwh, generation_kwh,
       grid_import::DOUBLE AS grid_import_kwh, grid_export_kwh,
       round(grid_import * price_per_kwh::VARCHAR::DECIMAL(19, 15), 2)::DOUBLE AS total_cost
FROM netted
"""

TARIFF_REVENUE = f"""
WITH {_STORED_BILLS}
SELECT tariff_id, tariff_name, billing_period_start, count(*) AS homes, count(*) FILTER (cost > 0) AS paying_homes,
       sum(consumption)::DOUBLE AS consumption_kwh, sum(grid_import)::DOUBLE AS grid_import_kwh,
       sum(grid_export)::DOUBLE AS unpaid_export_kwh, sum(cost)::DOUBLE AS revenue,
       sum(round(consumption::DECIMAL(19, 2) * price_per_kwh::VARCHAR::DECIMAL(19, 15), 2) - cost)::DOUBLE
           AS solar_savings,
       count(*) FILTER (cost IS NULL) AS unbillable_homes
FROM bills JOIN tariffs USING (tariff_id) GROUP BY ALL
"""

BILL_CORRECTIONS = f"""
WITH final AS (WITH {_STORED_BILLS} FROM bills),
on_time AS (
    SELECT readings.* FROM readings JOIN (SELECT DISTINCT billing_period_start, billing_period_end FROM final)
      ON tm >= epoch_ms(billing_period_start) AND tm < epoch_ms(billing_period_end)
    WHERE epoch_us(received_at) < epoch_us(billing_period_end)),
issued AS (WITH readings AS (FROM on_time), {_STORED_BILLS} FROM bills)
SELECT home_id, billing_period_start, issued.grid_import::DOUBLE AS issued_import_kwh,
       issued.cost::DOUBLE AS issued_cost, final.grid_import::DOUBLE AS final_import_kwh,
       final.cost::DOUBLE AS final_cost, (final.cost - issued.cost)::DOUBLE AS correction
FROM issued JOIN final USING (home_id, billing_period_start) WHERE issued.cost <> final.cost
"""
