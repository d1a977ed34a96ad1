"""DuckDB SQL equivalents of the jobs in :mod:`hearthwatt.plans.telemetry`."""


def json_text(expr: str) -> str:
    """Build SQL that unquotes a JSON string and returns any other value as JSON text."""
    return f"(({expr}) ->> '$')"


def json_number(expr: str) -> str:
    """Build SQL that casts a JSON number to a double and returns null for other types."""
    return f"CASE WHEN json_type({expr}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN ({expr})::VARCHAR::DOUBLE END"


def _last(key: str) -> str:
    return f"member_values[list_position(member_keys, '{key}')]"


ACCEPTED = "hogar IS NOT NULL AND id_disp IS NOT NULL AND tm IS NOT NULL"
LOW_VOLTAGE = "coalesce(v < 210, false)"
POWER = "(coalesce(v, 0) * coalesce(i, 0))"
HIGH_POWER = f"(abs({POWER}) > 3000)"
UNMEASURED = "(v IS NULL OR i IS NULL)"

# DuckDB rejects trailing text after a JSON value, so truncate the payload after its last closing brace.
DECODED_RECORDS = rf"""
bodies AS (
    SELECT topic, partition_no, msg_offset, arrived_at, payload, count(*) AS deliveries,
           regexp_extract(try(decode(payload)), '(?s)^\s*\{{.*\}}') AS body
    FROM topic_records GROUP BY topic, partition_no, msg_offset, arrived_at, payload),
objects AS MATERIALIZED (
    SELECT * EXCLUDE (body, payload, doc), coalesce(octet_length(payload), 0)::INTEGER AS payload_bytes,
           list_reverse(json_keys(doc)) AS member_keys, list_reverse(json_extract(doc, '$.*')) AS member_values
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM bodies)),
decoded AS MATERIALIZED (
    SELECT * EXCLUDE (member_keys, member_values), member_keys IS NOT NULL AS is_object,
           {json_text(_last("hogar"))} AS hogar,
           {json_text(_last("tipo_disp"))} AS tipo_disp,
           {json_text(_last("id_disp"))} AS id_disp,
           {json_number(_last("E"))} AS e,
           {json_number(_last("Pmax"))} AS pmax,
           {json_number(_last("V"))} AS v,
           {json_number(_last("I"))} AS i,
           CASE WHEN json_type({_last("tm")}) IN ('BIGINT', 'UBIGINT')
                THEN try_cast({_last("tm")}::VARCHAR AS BIGINT) END AS tm,
           CASE WHEN {_last("info")}::VARCHAR = 'true' AND json_type({_last("hogares")}) = 'ARRAY'
                THEN json_extract({_last("hogares")}, '$[*]') END AS entries
    FROM objects)"""

TELEMETRY_PARSE = f"""
WITH {DECODED_RECORDS}
SELECT topic, partition_no, msg_offset, hogar, tipo_disp, id_disp, e, pmax, v, i, tm FROM decoded
"""

TELEMETRY_REJECTS = f"""
WITH {DECODED_RECORDS}
SELECT topic, partition_no, msg_offset, arrived_at,
       CASE WHEN payload_bytes = 0 THEN 'empty' WHEN NOT is_object THEN 'malformed'
            WHEN entries IS NOT NULL THEN 'config' WHEN hogar IS NULL THEN 'no_hogar'
            WHEN tm IS NULL THEN 'no_tm' ELSE 'no_id_disp' END AS reason,
       payload_bytes
FROM decoded WHERE NOT ({ACCEPTED})
"""

TELEMETRY_DERIVED = f"""
SELECT reading_id, hogar, tipo_disp, id_disp, e, pmax, v, i, tm,
       coalesce(e, 0) AS e_safe, coalesce(v, 0) AS v_safe, coalesce(i, 0) AS i_safe, coalesce(pmax, 0) AS pmax_safe,
       v_safe * i_safe AS power, e_safe / 1000 AS energy_kwh,
       abs(power) AS abs_power, abs(energy_kwh) AS energy_abs_kwh,
       (NOT {UNMEASURED})::INTEGER AS has_measurements,
       {LOW_VOLTAGE}::INTEGER AS low_voltage_flag, {HIGH_POWER}::INTEGER AS high_power_flag
FROM readings WHERE {ACCEPTED}
"""
