"""Equivalent DuckDB queries for the jobs in :mod:`hearthwatt.plans.audits`."""

NOT_NULL_VIOLATIONS = "\nUNION\n".join(
    f"SELECT '{table}' AS table_name, {row_id} AS row_id, '{column}' AS column_name FROM {table} WHERE {column} IS NULL"
    for table, row_id, columns in (
        ("anomaly_log", "anomaly_id", "home_id detected_at anomaly_type"),
        (
            "bill_drafts",
            "bill_id",
            "home_id tariff_id billing_period_start billing_period_end total_consumption_kwh",
        ),
    )
    for column in columns.split()
)

CHECK_VIOLATIONS = """
SELECT 'anomaly_log' AS table_name, anomaly_id AS row_id, 'severity_range' AS rule, severity::VARCHAR AS bad_value
FROM anomaly_log WHERE severity NOT BETWEEN 1 AND 5
UNION
SELECT 'anomaly_log', anomaly_id, 'anomaly_type', anomaly_type FROM anomaly_log
WHERE anomaly_type NOT IN ('power_spike', 'low_generation', 'battery_drain', 'device_failure', 'voltage_drop')
UNION
SELECT 'bill_drafts', bill_id, 'period_order', (billing_period_end - billing_period_start)::VARCHAR
FROM bill_drafts WHERE billing_period_start >= billing_period_end
"""

UNIQUE_VIOLATIONS = """
SELECT 'anomaly_log' AS table_name, 'primary_key' AS rule, anomaly_id AS first_id, anomaly_id AS last_id,
       count(*) AS copies
FROM anomaly_log GROUP BY anomaly_id HAVING count(*) > 1
UNION ALL
SELECT 'bill_drafts', 'primary_key', bill_id, bill_id, count(*) FROM bill_drafts GROUP BY bill_id HAVING count(*) > 1
UNION ALL
SELECT 'anomaly_log', 'natural_key', min(anomaly_id), max(anomaly_id), count(DISTINCT anomaly_id) FROM anomaly_log
WHERE home_id IS NOT NULL AND detected_at IS NOT NULL AND anomaly_type IS NOT NULL
GROUP BY home_id, device_id, detected_at, anomaly_type HAVING count(DISTINCT anomaly_id) > 1
UNION ALL
SELECT 'bill_drafts', 'natural_key', min(bill_id), max(bill_id), count(DISTINCT bill_id) FROM bill_drafts
WHERE home_id IS NOT NULL AND billing_period_start IS NOT NULL
GROUP BY home_id, billing_period_start HAVING count(DISTINCT bill_id) > 1
"""

FK_ORPHANS = "\nUNION\n".join(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name, {row_id}::VARCHAR AS row_id,
       {column}::VARCHAR AS missing_value
FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"""
    for child, row_id, column, parent in (
        ("homes", "home_id", "tariff_id", "tariffs"),
        ("bill_drafts", "bill_id", "tariff_id", "tariffs"),
        ("devices", "device_id", "home_id", "homes"),
        ("generators", "generator_id", "home_id", "homes"),
        ("batteries", "battery_id", "home_id", "homes"),
        ("anomaly_log", "anomaly_id", "home_id", "homes"),
        ("bill_drafts", "bill_id", "home_id", "homes"),
        ("generator_shades", "shade_id", "generator_id", "generators"),
        ("anomaly_log", "anomaly_id", "device_id", "devices"),
    )
)

BATTERY_WITHOUT_GENERATOR = """
SELECT battery_id, home_id, capacity, home_id IN (SELECT home_id FROM homes) AS home_known
FROM batteries ANTI JOIN generators USING (home_id)
"""

ANOMALY_DEVICE_MISMATCH = """
SELECT DISTINCT anomaly_id, a.home_id, a.device_id,
       CASE WHEN d.home_id IS NULL THEN 'unknown_device' ELSE 'other_home' END AS problem, d.home_id AS owner_home_id
FROM anomaly_log a LEFT JOIN devices d ON d.device_id = a.device_id
WHERE a.home_id IS NOT NULL AND a.device_id IS NOT NULL AND a.home_id IS DISTINCT FROM d.home_id
"""

_NULL_COUNTS = [
    f"""SELECT '{table}' AS table_name, 'not_null' AS rule, column_names, checked, checked - filled AS violations
        FROM (UNPIVOT (SELECT count(*) AS checked, count(COLUMNS(*)) FROM {table})
              ON COLUMNS(* EXCLUDE (checked)) INTO NAME column_names VALUE filled)
        WHERE column_names <> 'description'"""
    for table in (
        "tariffs",
        "homes",
        "devices",
        "generators",
        "batteries",
        "generator_shades",
    )
]
_DUPLICATE_COUNTS = [
    f"""SELECT '{table}', '{rule}', '{key}', count(*), count(*) - count(DISTINCT ({key}))
        FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL"""
    for table, rule, key in [
        ("tariffs", "primary_key", "tariff_id"),
        ("tariffs", "natural_key", "tariff_name"),
        ("homes", "primary_key", "home_id"),
        ("devices", "primary_key", "device_id"),
        ("generators", "primary_key", "generator_id"),
        ("generators", "natural_key", "home_id"),
        ("batteries", "primary_key", "battery_id"),
        ("batteries", "natural_key", "home_id"),
        ("generator_shades", "primary_key", "shade_id"),
        ("generator_shades", "natural_key", "generator_id, shade_index"),
    ]
]
REGISTRY_CONSTRAINT_REPORT = "\nUNION ALL\n".join(_NULL_COUNTS + _DUPLICATE_COUNTS)
