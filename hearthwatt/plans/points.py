"""Time-series points: one value per home, device type, device and timestamp, with last-write-wins semantics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import DAY_MS, is_valid_epoch_ms
from hearthwatt.functions.line_protocol import format_field_set, series_key
from hearthwatt.functions.measures import is_finite, zero_if_null
from hearthwatt.jobs import job
from hearthwatt.model import (
    ARRIVAL_ORDER,
    FLAG_FIELDS,
    FLOAT_FIELDS,
    MEASUREMENT,
    MEASURES,
    POINT_KEY,
    POINTS,
    READINGS,
    DEVICE_KEY,
    SERIES_KEY,
)
from hearthwatt.operators.keys import last_per_key
from hearthwatt.operators.skew import join_dimension
from hearthwatt.plans.telemetry import clean_readings, with_derived_measures
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.scratch import (
    materialize_bucketed_table,
    get_scratch_dir,
    materialize_table,
)

log = logging.getLogger(__name__)

# Maps derived measures to point fields where the names differ.
_MEASURE_TO_FIELD = {
    "e_safe": "energy_wh",
    "power": "power_calc",
    "pmax_safe": "pmax",
    "v_safe": "voltage",
    "i_safe": "current",
}
# Dashboards expect this field name to be capitalized.
_EXPORTED_NAMES = {"pmax": "Pmax"}
# Exports bucket a sender's history by this time span, so a longer history is spread over several tasks.
_EXPORT_SPAN_MS = 180 * DAY_MS

POINT_COLUMNS = ("measurement", *POINT_KEY, *FLOAT_FIELDS, *FLAG_FIELDS)


def get_latest_points(
    readings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the clean reading with the highest ``reading_id`` for each point, with its raw measures.

    Partial aggregation merges duplicates and revisions before the shuffle. Aggregating each measure
    separately keeps this a hash aggregate and lets Spark prune unused measures. ``extra_columns`` are
    passed through and must be functionally dependent on the point key.
    """
    latest_measures = [
        F.max_by(name, "reading_id").alias(name)
        for name in MEASURES
        if name in readings.columns
    ]
    by_point = clean_readings(readings).groupBy(*POINT_KEY, *extra_columns)
    return by_point.agg(F.max("reading_id").alias("reading_id"), *latest_measures)


def get_points_by_series(readings: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_points`, sorted by series within each partition.

    The aggregation reads a bucketed copy to avoid a shuffle. After sorting, adjacent points share
    their tags, so downstream output compresses well.
    """
    versions = clean_readings(readings).select("reading_id", *POINT_KEY, *MEASURES)
    bucketed = materialize_bucketed_table(
        versions.withColumn("stretch", F.floor(F.col("tm") / _EXPORT_SPAN_MS)),
        [*DEVICE_KEY, "stretch"],
    )
    return (
        get_latest_points(bucketed, ["stretch"])
        .drop("stretch")
        .sortWithinPartitions("tipo_disp", *DEVICE_KEY, "tm")
    )


def get_dated_points(readings: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_points`, excluding out-of-range timestamps."""
    return get_latest_points(readings.filter(is_valid_epoch_ms("tm")))


def with_point_fields(readings: DataFrame) -> DataFrame:
    """Replace the raw measures of clean readings with the measurement name and the eleven point fields."""
    derived = with_derived_measures(readings).drop(*MEASURES)
    return derived.withColumnsRenamed(_MEASURE_TO_FIELD).withColumn(
        "measurement", F.lit(MEASUREMENT)
    )


def build_topic_point_rows(decoded: DataFrame) -> DataFrame:
    """Build point table rows from decoded records, keeping the latest arrival for each point."""
    readings = clean_readings(decoded).select(*POINT_KEY, *ARRIVAL_ORDER, *MEASURES)
    return with_point_fields(
        last_per_key(readings, POINT_KEY, ARRIVAL_ORDER)
    ).withColumn("reading_id", F.lit(None))


def build_archive_point_rows(readings: DataFrame) -> DataFrame:
    """Build point table rows from clean archived readings."""
    return POINTS.conform(
        with_point_fields(readings).withColumns(
            dict.fromkeys(ARRIVAL_ORDER, F.lit(None))
        )
    )


def find_overwritten_points(readings: DataFrame) -> DataFrame:
    """Find points with multiple versions and flag whether the last version differs from the first."""
    first_values = {
        name: zero_if_null(F.min_by(name, "reading_id")) for name in MEASURES
    }
    last_values = {
        name: zero_if_null(F.max_by(name, "reading_id")) for name in MEASURES
    }
    versions = clean_readings(readings)
    # Overwrites are rare, so find their keys first to avoid shuffling the measures of all other points.
    overwrite_flags = versions.groupBy(*POINT_KEY).agg(
        (F.min("reading_id") < F.max("reading_id")).alias("rewritten")
    )
    overwritten_keys = materialize_table(
        overwrite_flags.filter("rewritten").select(*POINT_KEY)
    )
    return (
        join_dimension(
            versions, overwritten_keys, POINT_KEY, "left_semi", spread_by=["reading_id"]
        )
        .groupBy(*POINT_KEY)
        .agg(
            F.count_distinct("reading_id").alias("writes"),
            F.min("reading_id").alias("first_id"),
            F.max("reading_id").alias("last_id"),
            first_values["e"].alias("first_energy_wh"),
            last_values["e"].alias("last_energy_wh"),
            F.greatest(
                *(first_values[name] != last_values[name] for name in MEASURES)
            ).alias("changed"),
        )
    )


def point_lines(points: DataFrame) -> DataFrame:
    """Add ``series_key``, ``field_count`` and the full line protocol ``line`` to rows with point fields."""
    float_fields = {
        _EXPORTED_NAMES.get(name, name): F.col(name) for name in FLOAT_FIELDS
    }
    field_set = format_field_set(
        float_fields, {name: F.col(name) for name in FLAG_FIELDS}
    )
    field_count = sum(
        (is_finite(name).cast("int") for name in FLOAT_FIELDS), F.lit(len(FLAG_FIELDS))
    )
    keyed_points = points.withColumns(
        {"series_key": series_key(MEASUREMENT, SERIES_KEY), "field_count": field_count}
    )
    return keyed_points.withColumn(
        "line", F.concat_ws(" ", "series_key", field_set, F.col("tm").cast("string"))
    )


def export_lines(points: DataFrame, root: str, prefix: str = "point_lines") -> None:
    """Write points in line protocol to a new directory under ``root`` whose name starts with ``prefix``."""
    output_dir = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    point_lines(points).select("line").write.text(output_dir)
    log.info("Wrote point lines to %s", output_dir)


@job
def point_overwrites(spark: SparkSession, source: str) -> DataFrame:
    """List the points that were written more than once, and whether their values changed."""
    return find_overwritten_points(read_table(spark, source, READINGS))


@job
def points_line_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export all points in line protocol for bulk loading into a time-series store at millisecond precision.

    Each run writes a new ``point_lines-*`` directory under ``target``. Loading the lines is idempotent.
    """
    points = with_point_fields(
        get_points_by_series(read_table(spark, source, READINGS))
    )
    export_lines(points, target or get_scratch_dir(spark))
    return point_lines(points).select(
        "reading_id", "series_key", "tm", "field_count", "line"
    )
