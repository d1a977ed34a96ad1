"""Equivalent DuckDB queries for the jobs in :mod:`hearthwatt.plans.bill_review`."""

from hearthwatt.plans.points_sql import POINTS, finite, rounded
from hearthwatt.plans.registry_sql import ROLE

_DRAFTS = f"""
drafts AS (
    SELECT DISTINCT bill_id, home_id, billing_period_start AS opens, billing_period_end AS closes,
           {finite("total_consumption_kwh")} AS drafted_kwh
    FROM bill_drafts WHERE home_id IS NOT NULL AND billing_period_start < billing_period_end)"""

BILL_PERIOD_OVERLAPS = f"""
WITH {_DRAFTS}
SELECT a.bill_id, b.bill_id AS other_bill_id, a.home_id, greatest(a.opens, b.opens) AS overlap_start,
       (least(a.closes, b.closes) - overlap_start)::INTEGER AS overlap_days,
       a.opens = b.opens AND a.closes = b.closes AS same_period
FROM drafts a
JOIN drafts b ON a.home_id = b.home_id AND a.bill_id < b.bill_id AND a.opens < b.closes AND b.opens < a.closes
"""

BILL_RECONCILIATION = f"""
WITH {POINTS}, {_DRAFTS}, consumption AS (SELECT * FROM points WHERE {ROLE} = 'consumption')
SELECT bill_id, home_id, (closes - opens)::INTEGER AS period_days,
       count(DISTINCT floor(tm / 86400000))::INTEGER AS days_with_data, count(tm) AS points,
       {rounded("coalesce(sum(abs(wh) / 1000), 0)", 6)} AS metered_kwh,
       {rounded("drafted_kwh - coalesce(sum(abs(wh) / 1000), 0)", 6)} AS gap_kwh
FROM drafts LEFT JOIN consumption ON hogar = home_id AND tm >= epoch_ms(opens) AND tm < epoch_ms(closes)
GROUP BY bill_id, home_id, opens, closes, drafted_kwh
"""

UNBILLED_PERIODS = """
WITH billed_days AS (
    SELECT DISTINCT home_id,
           billing_period_start + unnest(range(billing_period_end - billing_period_start))::INTEGER AS day
    FROM bill_drafts WHERE home_id IS NOT NULL)
SELECT home_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY home_id ORDER BY day) AS gap_end,
       (gap_end - gap_start)::INTEGER AS gap_days
FROM billed_days QUALIFY gap_days > 0
"""
