"""Forecasting of each home's daily energy consumption from its history."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthwatt.functions.measures import finite_or_null, zero_if_null
from hearthwatt.jobs import job
from hearthwatt.learning.models import DEFAULT_TEST_FROM, Score, fit, save_model
from hearthwatt.model import READINGS
from hearthwatt.plans.energy import aggregate_daily_draw
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.scratch import materialize_checkpoint
from hearthwatt.sources.warehouse import Warehouse

MODEL_NAME = "home_consumption"
# Points needed for a day to get full weight. Sparse days are less representative and are down-weighted.
FULL_DAY_POINTS = 12
LOOKBACK_WINDOWS = {"last": 1, "week": 7, "season": 90}
FEATURES = (
    *(f"{name}_{suffix}" for name in LOOKBACK_WINDOWS for suffix in ("level", "doubt")),
    "is_weekend",
    "after_gap",
)


def build_forecast_features(daily_df: DataFrame) -> DataFrame:
    """Build features per home and day from prior days only, dropping each home's first day.

    The label is ``ln(1 + kWh)``. Each ``level`` feature is a weighted rolling mean over the home's last N
    observed days, smoothed with one pseudo-observation of 0. The matching ``doubt`` feature is that
    pseudo-observation's weight, which lets the model fall back to the fleet average for homes with little history.
    """
    home_window = Window.partitionBy("hogar").orderBy("day")
    weight = F.pow(F.least(F.col("points") / FULL_DAY_POINTS, F.lit(1.0)), 2)
    feature_cols: dict[str, Column] = {}
    for name, days in LOOKBACK_WINDOWS.items():
        lookback_window = home_window.rowsBetween(-days, -1)
        prior_weight = 1 / (1 + F.sum(weight).over(lookback_window))
        feature_cols |= {
            f"{name}_level": F.sum(weight * F.col("label")).over(lookback_window)
            * prior_weight,
            f"{name}_doubt": prior_weight,
        }
    return (
        daily_df.withColumn("label", F.log1p(zero_if_null(finite_or_null("drawn_kwh"))))
        .withColumns(
            {
                **feature_cols,
                "is_weekend": F.weekday("day") >= 5,
                "after_gap": F.datediff("day", F.lag("day").over(home_window)) > 1,
                "baseline_kwh": F.lag("drawn_kwh").over(home_window),
            }
        )
        .dropna(subset="baseline_kwh")
    )


def train(features_df: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression in a single pass."""
    return fit(LinearRegression(solver="normal", regParam=0.001), features_df, FEATURES)


def with_forecast(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_kwh``, falling back to the previous observed day's consumption if ``model`` is None."""
    if model is None:
        return features_df.withColumn("predicted_kwh", F.col("baseline_kwh"))
    predicted_kwh = F.greatest(finite_or_null(F.expm1("prediction")), F.lit(0.0))
    return model.transform(features_df).select(
        *features_df.columns, predicted_kwh.alias("predicted_kwh")
    )


@job
def home_consumption_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Forecast each home's daily consumption from ``test_from`` onward, using a model trained on earlier days."""
    features_df = materialize_checkpoint(
        build_forecast_features(
            aggregate_daily_draw(read_table(spark, source, READINGS))
        )
    )
    model = train(features_df.filter(F.col("day") < test_from))
    forecasts_df = with_forecast(features_df.filter(F.col("day") >= test_from), model)

    rmse_exprs = (
        F.sqrt(F.avg(F.pow(F.log1p(prediction_col) - F.col("label"), 2)))
        for prediction_col in ("predicted_kwh", "baseline_kwh")
    )
    score = Score("log_rmse", *forecasts_df.agg(F.count("*"), *rmse_exprs).first())
    save_model(Warehouse(spark, target), MODEL_NAME, model, score)
    return forecasts_df.select(
        "hogar",
        "day",
        F.col("drawn_kwh").alias("actual_kwh"),
        "baseline_kwh",
        "predicted_kwh",
    )
