"""DuckDB SQL equivalents of the queries in :mod:`hearthwatt.plans.removals`."""

_DELETED_HOMES = """
kept_equipment AS (
    SELECT home_id FROM devices ANTI JOIN removal_requests USING (device_id)
    UNION ALL SELECT home_id FROM generators ANTI JOIN removal_requests USING (generator_id)
    UNION ALL SELECT home_id FROM batteries ANTI JOIN removal_requests USING (battery_id)),
deleted_homes AS (
    SELECT home_id FROM homes SEMI JOIN removal_requests USING (home_id) ANTI JOIN kept_equipment USING (home_id))"""

_REQUESTED = "\n    UNION ALL\n".join(
    f"""    SELECT '{table}' AS table_name, {key}::VARCHAR AS entity_id,
           {key} IN (SELECT {key} FROM {table}) AS is_stored,
           {f"(SELECT count(*) FROM {blocking_table} b WHERE b.{key} = r.{key})" if blocking_table else "0"} AS blockers
    FROM (SELECT DISTINCT {key} FROM removal_requests WHERE {key} IS NOT NULL) r"""
    for table, key, blocking_table in (
        ("devices", "device_id", None),
        ("generators", "generator_id", None),
        ("batteries", "battery_id", None),
        ("homes", "home_id", "kept_equipment"),
        ("tariffs", "tariff_id", "tariff_users"),
    )
)

DELETE_RESTRICT = f"""
WITH {_DELETED_HOMES},
tariff_users AS (
    SELECT tariff_id FROM homes ANTI JOIN deleted_homes USING (home_id)
    UNION ALL SELECT tariff_id FROM (SELECT DISTINCT * FROM bill_drafts) ANTI JOIN deleted_homes USING (home_id)),
requested AS (
{_REQUESTED})
SELECT table_name, entity_id,
       CASE WHEN NOT is_stored THEN 'absent' WHEN blockers > 0 THEN 'refused' ELSE 'deleted' END AS verdict,
       CASE WHEN verdict = 'refused' THEN blockers ELSE 0 END AS blocking_rows
FROM requested
"""

DELETE_CASCADE = f"""
WITH {_DELETED_HOMES}
SELECT 'generator_shades' AS table_name, shade_id AS row_id, generator_id AS parent_id
FROM generator_shades SEMI JOIN generators USING (generator_id) SEMI JOIN removal_requests USING (generator_id)
UNION SELECT 'anomaly_log', anomaly_id, home_id FROM anomaly_log SEMI JOIN deleted_homes USING (home_id)
UNION SELECT 'bill_drafts', bill_id, home_id FROM bill_drafts SEMI JOIN deleted_homes USING (home_id)
"""

DELETE_SET_NULL = """
SELECT DISTINCT anomaly_id, home_id, CASE WHEN gone.device_id IS NULL THEN a.device_id END AS device_id, detected_at,
       anomaly_type, gone.device_id IS NOT NULL AS detached
FROM anomaly_log a
LEFT JOIN (SELECT device_id FROM devices SEMI JOIN removal_requests USING (device_id)) gone
  ON gone.device_id = a.device_id
"""
