"""Parse raw records into clean readings, reject invalid records and add derived measures.

The DataFrame transformations here operate row by row and support both batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions import first_matching_reason
from hearthwatt.functions.json_values import (
    PARSER_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    as_integer,
    as_number,
    as_text,
    extract_fields,
    tag_json_types,
)
from hearthwatt.functions.measures import (
    WH_PER_KWH,
    is_finite,
    is_high_power,
    is_low_voltage,
    has_voltage_and_current,
    zero_if_null,
    power_w,
)
from hearthwatt.jobs import job
from hearthwatt.model import (
    ARRIVAL_DDL,
    ARRIVAL_ORDER,
    READING_FIELDS,
    READINGS,
    RECORD_KEY,
    SERIES_KEY,
    UNKNOWN,
)
from hearthwatt.plans.config import extract_config_entries
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.table import Table
from hearthwatt.sources.topics import Topics
from hearthwatt.sources.warehouse import Warehouse

# JSON keys of a reading as sent by devices, with their Spark types. Column names are the lowercased keys.
READING_KEYS = {
    "hogar": "string",
    "tipo_disp": "string",
    "id_disp": "string",
    "E": "double",
    "Pmax": "double",
    "V": "double",
    "I": "double",
    "tm": "bigint",
}

# Matches the start of a string field in which the typed parse may have reserialized a number.
_MAYBE_RESERIALIZED_PATTERN = r'\A(?:[{\["]|0\z|-?\d++\.\d)'

REJECTED_RECORDS = Table(
    "rejected_records",
    f"{ARRIVAL_DDL}, reason string, payload binary",
    key=RECORD_KEY,
    time="arrived_at",
    version=("arrived_at",),
)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop the message key and remove duplicate records."""
    return records.select(*ARRIVAL_ORDER, "payload").distinct()


def with_reading_fields(records: DataFrame) -> DataFrame:
    """Add the eight reading fields parsed from ``payload``, plus an ``is_object`` flag.

    A type mismatch nulls only the affected field; a payload that is not a JSON object nulls all fields.
    Most records need only one typed parse. That parse cannot distinguish a type mismatch from malformed
    JSON, keeps a duplicate key's earlier value if the last one is invalid, accepts a quoted "NaN" and turns
    an id of 1.50 into 1.5. The few records that may be affected are reparsed with type tags.
    """
    payload_text = F.col("payload").cast("string")
    measure_keys = [
        key for key, data_type in READING_KEYS.items() if data_type == "double"
    ]
    schema = ", ".join(
        f"{key} {data_type}"
        for key, data_type in {**READING_KEYS, CORRUPT_RECORD_COLUMN: "string"}.items()
    )

    def decode_string_fields(tagged: Column) -> Column:
        string_fields = (as_text(tagged[key]).alias(key) for key in SERIES_KEY)
        return F.struct(
            *string_fields,
            *(
                tagged[key].alias(key)
                for key in (*measure_keys, "tm", CORRUPT_RECORD_COLUMN)
            ),
        )

    def with_fallback_parse(typed: Column) -> Column:
        needs_reparse = typed[CORRUPT_RECORD_COLUMN].isNotNull() | ~is_finite(
            sum(zero_if_null(typed[key]) for key in measure_keys)
        )
        for key in SERIES_KEY:
            needs_reparse |= typed[key].rlike(_MAYBE_RESERIALIZED_PATTERN)
        reparsed = F.array(
            extract_fields(
                tag_json_types(payload_text),
                *measure_keys,
                "tm",
                *SERIES_KEY,
                CORRUPT_RECORD_COLUMN,
            )
        )
        tagged = F.when(needs_reparse, F.transform(reparsed, decode_string_fields)[0])
        return F.struct(typed.alias("_typed"), tagged.alias("_marked"))

    def resolve_field(key: str, decode_tagged: Callable[[str], Column]) -> Column:
        return F.when(F.isnull("_marked"), F.col(f"_typed.{key}")).otherwise(
            decode_tagged(f"_marked.{key}")
        )

    # Exploding a single-element array stops predicate pushdown from duplicating the parsing in downstream filters.
    parse_results = F.inline(
        F.transform(
            F.array(F.from_json(payload_text, schema, PARSER_OPTIONS)),
            with_fallback_parse,
        )
    )
    is_object = F.isnotnull("_typed") & F.isnull(f"_marked.{CORRUPT_RECORD_COLUMN}")
    return records.select("*", parse_results).select(
        *records.columns,
        *(
            F.when(is_object, resolve_field(key, F.col)).alias(key)
            for key in SERIES_KEY
        ),
        *(resolve_field(key, as_number).alias(key.lower()) for key in measure_keys),
        resolve_field("tm", as_integer).alias("tm"),
        is_object.alias("is_object"),
    )


def is_accepted() -> Column:
    """Check that a reading has a non-null home, device id and timestamp. Empty strings are accepted."""
    return (
        F.col("hogar").isNotNull()
        & F.col("id_disp").isNotNull()
        & F.col("tm").isNotNull()
    )


def payload_bytes() -> Column:
    """Return the size of ``payload`` in bytes, or 0 if it is null."""
    return zero_if_null(F.length("payload"))


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` to each decoded record, or null for a valid reading."""
    reason = first_matching_reason(
        empty=payload_bytes() == 0,
        malformed=~F.col("is_object"),
        config=extract_config_entries().isNotNull(),
        no_hogar=F.col("hogar").isNull(),
        no_tm=F.col("tm").isNull(),
        no_id_disp=F.col("id_disp").isNull(),
    )
    return decoded.withColumn("reason", F.when(~is_accepted(), reason))


def clean_readings(readings: DataFrame) -> DataFrame:
    """Filter to accepted readings and default a missing device type to ``unknown``."""
    return readings.filter(is_accepted()).withColumn(
        "tipo_disp", F.coalesce("tipo_disp", F.lit(UNKNOWN))
    )


def with_derived_measures(readings: DataFrame) -> DataFrame:
    """Add zero-filled measures, power, energy in kWh, and three flags computed from the raw values."""
    power = power_w()
    energy_kwh = zero_if_null("e") / WH_PER_KWH
    return readings.withColumns(
        {
            **{f"{name}_safe": zero_if_null(name) for name in ("e", "v", "i", "pmax")},
            "power": power,
            "energy_kwh": energy_kwh,
            "abs_power": F.abs(power),
            "energy_abs_kwh": F.abs(energy_kwh),
            "has_measurements": has_voltage_and_current().cast("int"),
            "low_voltage_flag": is_low_voltage().cast("int"),
            "high_power_flag": is_high_power().cast("int"),
        }
    )


@job
def telemetry_parse(spark: SparkSession, source: str) -> DataFrame:
    """Decode every distinct record into the eight reading fields. Malformed records never fail the job."""
    return with_reading_fields(deduplicate_records(Topics(source).read(spark))).select(
        *RECORD_KEY, *READING_FIELDS
    )


@job
def telemetry_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine each record that is not a valid reading, with its rejection reason and raw payload."""
    rejects = with_reject_reason(
        with_reading_fields(Topics(source).read(spark)).filter(~is_accepted())
    )
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        tx.insert_absent(REJECTED_RECORDS, REJECTED_RECORDS.conform(rejects).distinct())
    stored_rejects = warehouse.read(REJECTED_RECORDS)
    return stored_rejects.select(
        *RECORD_KEY, "arrived_at", "reason", payload_bytes().alias("payload_bytes")
    )


@job
def telemetry_derived(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid archived reading with its raw values, derived measures and flags."""
    readings = read_table(spark, source, READINGS).filter(is_accepted())
    return with_derived_measures(readings.select("reading_id", *READING_FIELDS))
