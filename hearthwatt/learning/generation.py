"""Expected solar generation based on rated power, shading, time of day and season."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import DAY_MS, MINUTE_MS, epoch_ms, floor_to_multiple
from hearthwatt.functions.measures import finite_or_null, is_finite, zero_if_null
from hearthwatt.jobs import job
from hearthwatt.learning.models import DEFAULT_TEST_FROM, Score, fit, save_model
from hearthwatt.model import GENERATOR_SHADES, GENERATORS, READINGS
from hearthwatt.plans.solar import get_generator_points, count_shades
from hearthwatt.sources.inputs import read_tables
from hearthwatt.sources.scratch import materialize_checkpoint
from hearthwatt.sources.warehouse import Warehouse

MODEL_NAME = "expected_generation"
SOLAR_TERMS = ("sun", "sun_squared", "morning", "winter", "winter_sun")
FEATURES = (*SOLAR_TERMS, "shade", *(f"shaded_{term}" for term in SOLAR_TERMS))

_YEAR_MS = 365.2425 * DAY_MS
_DECEMBER_SOLSTICE = date(2023, 12, 22)
_TRAINING_BUCKET_MS = 10 * MINUTE_MS


def get_generation_points(
    readings_df: DataFrame, generators_df: DataFrame, shades_df: DataFrame
) -> DataFrame:
    """Return generator points with finite energy, including ``actual_wh``, ``max_power`` and the ``shades`` count."""
    enriched_generators_df = generators_df.join(
        count_shades(shades_df), "generator_id", "left"
    ).fillna({"shades": 0})
    points_df = get_generator_points(readings_df, enriched_generators_df).filter(
        is_finite("e")
    )
    return points_df.select(
        "reading_id",
        "generator_id",
        "tm",
        F.abs("e").alias("actual_wh"),
        "max_power",
        "shades",
    )


def _with_solar_features(df: DataFrame) -> DataFrame:
    """Add cyclical time-of-day and seasonal features, plus their interactions with shade.

    Solar elevation is approximated by the sum and product of daily and annual sinusoids. Shade scales its effect.
    """
    day_angle = F.pmod("tm", F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)
    winter = F.cos(
        (F.col("tm") - epoch_ms(_DECEMBER_SOLSTICE)) * (2 * math.pi / _YEAR_MS)
    )
    sun, shade = -F.cos(day_angle), F.log1p("shades")
    solar_terms: dict[str, Column] = dict(
        zip(SOLAR_TERMS, (sun, sun * sun, F.sin(day_angle), winter, winter * sun))
    )
    interaction_terms = {
        f"shaded_{name}": term * shade for name, term in solar_terms.items()
    }
    return df.withColumns({**solar_terms, "shade": shade, **interaction_terms})


def aggregate_yield(points_df: DataFrame) -> DataFrame:
    """Compute mean Wh per rated watt by 10-minute bucket and shade count, with the point count as sample weight.

    Points in a group have nearly identical features, so fitting on the aggregates is as accurate as fitting on
    raw points, and the number of groups does not grow with fleet size.
    """
    specific_yield = finite_or_null(F.col("actual_wh") / F.col("max_power"))
    return (
        points_df.groupBy(
            floor_to_multiple("tm", _TRAINING_BUCKET_MS).alias("slot"), "shades"
        )
        .agg(
            F.avg("tm").alias("tm"),
            F.avg(specific_yield).alias("label"),
            F.count(specific_yield).alias("weight"),
        )
        .filter(is_finite("label"))
    )


def train(yield_df: DataFrame) -> PipelineModel | None:
    """Fit a weighted ridge regression in a single pass."""
    regression = LinearRegression(
        solver="normal", weightCol="weight", regParam=1e-5, standardization=False
    )
    return fit(regression, _with_solar_features(yield_df), FEATURES)


def with_expected_generation(
    points_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add ``expected_wh``, predicted from ``tm``, ``max_power`` and ``shades``, or 0 if ``model`` is None."""
    if model is None:
        return points_df.withColumn("expected_wh", F.lit(0.0))
    expected_wh = F.greatest(
        finite_or_null(F.col("prediction") * F.col("max_power")), F.lit(0.0)
    )
    return model.transform(_with_solar_features(points_df)).select(
        *points_df.columns, expected_wh.alias("expected_wh")
    )


@job
def expected_generation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Predict energy for each generator point from ``test_from`` onward, using a model trained on earlier points."""
    points_df = materialize_checkpoint(
        get_generation_points(
            *read_tables(spark, source, READINGS, GENERATORS, GENERATOR_SHADES)
        )
    )
    is_test = F.col("tm") >= epoch_ms(test_from)
    yield_df = materialize_checkpoint(aggregate_yield(points_df.filter(~is_test)))
    model = train(yield_df)
    (mean_yield,) = yield_df.agg(
        zero_if_null(F.sum(F.col("label") * F.col("weight")) / F.sum("weight"))
    ).first()
    predictions_df = with_expected_generation(
        points_df.filter(is_test).withColumn(
            "baseline_wh", F.col("max_power") * mean_yield
        ),
        model,
    )

    mae_exprs = (
        F.avg(F.abs(F.col(prediction_col) - F.col("actual_wh")))
        for prediction_col in ("expected_wh", "baseline_wh")
    )
    score = Score(
        "mean_absolute_error", *predictions_df.agg(F.count("*"), *mae_exprs).first()
    )
    save_model(Warehouse(spark, target), MODEL_NAME, model, score)
    return predictions_df.drop("max_power", "shades")
