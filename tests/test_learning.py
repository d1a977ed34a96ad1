"""Tests for ML jobs: output against reference SQL, model quality on held-out data, and absence of data leakage."""

from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest

from hearthwatt import model
from hearthwatt.learning import (
    device_types,
    failure_risk,
    forecast,
    generation,
    load_profiles,
    unusual,
)
from hearthwatt.learning.models import MODEL_RUNS, load_model
from hearthwatt.plans.energy import aggregate_daily_draw
from hearthwatt.plans.points_sql import POINTS, utc_day
from hearthwatt.sources.inputs import read_table, read_tables
from hearthwatt.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.tables import to_epoch_ms, readings, write_tables

DEVICE_SPLITS_SQL = f"""
WITH {POINTS}
SELECT id_disp, CASE WHEN device_type IS NULL THEN 'unlabelled' WHEN right(id_disp, 1) IN ('0', '5') THEN 'test'
                     ELSE 'train' END AS split, device_type AS registered_type
FROM points LEFT JOIN devices ON device_id = id_disp
WHERE id_disp NOT IN (SELECT generator_id FROM generators UNION SELECT battery_id FROM batteries)
GROUP BY id_disp, device_type HAVING count(*) >= 5"""

FORECAST_DAYS_SQL = f"""
WITH {POINTS}
SELECT *, lag(actual_kwh) OVER (PARTITION BY hogar ORDER BY day) AS baseline_kwh
FROM (SELECT hogar, day, sum(greatest(wh, 0) / 1000) AS actual_kwh FROM dated GROUP BY ALL)
QUALIFY day >= DATE '2024-01-16' AND baseline_kwh IS NOT NULL"""

FAILURE_DAYS_SQL = f"""
WITH {POINTS}
SELECT id_disp, day, EXISTS (FROM anomaly_log WHERE device_id = id_disp AND anomaly_type = 'device_failure'
                             AND {utc_day("epoch_us(detected_at) // 1000")} - day BETWEEN 1 AND 7) AS failed
FROM (SELECT DISTINCT id_disp, day FROM dated WHERE day >= DATE '2024-01-16')"""

GENERATOR_POINTS_SQL = f"""
WITH {POINTS}
SELECT reading_id, generator_id, tm, abs(e) AS actual_wh,
       max_power * coalesce(avg(abs(e) / max_power) FILTER (day < DATE '2024-01-16') OVER (), 0) AS baseline_wh
FROM dated JOIN generators ON generator_id = id_disp AND home_id = hogar
WHERE isfinite(e) AND isfinite(max_power) AND max_power > 0 QUALIFY day >= DATE '2024-01-16'"""


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_learnable(source, sample):
    """Return True only for the sample tables; the edge-case tables are random and have no learnable signal."""
    return source == sample


def read_logged_scores(spark, target):
    (scores,) = to_sorted_rows(
        Warehouse(spark, target).read(MODEL_RUNS).select("score", "baseline")
    )
    return scores


def test_load_profile_clusters(spark, source, is_learnable, target):
    consumption_sql = (
        f"WITH {POINTS} SELECT hogar, tm, e FROM points WHERE isfinite(e) AND e > 0"
    )
    points_pdf = (
        run_sql(source, consumption_sql)
        .to_pandas()
        .groupby("hogar")
        .filter(lambda group: len(group) >= 24)
    )
    hourly_pdf = points_pdf.assign(hour=points_pdf.tm // 3_600_000 % 24).pivot_table(
        "e", "hogar", "hour", "sum", fill_value=0
    )
    profiles_pdf = hourly_pdf.reindex(columns=range(24), fill_value=0).div(
        hourly_pdf.sum(axis=1), axis=0
    )

    homes_pdf = (
        load_profiles.load_profile_clusters(spark, source, target)
        .toPandas()
        .set_index("hogar")
        .sort_index()
    )
    centroids_pdf = profiles_pdf.groupby(homes_pdf.cluster_no).mean()
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert homes_pdf.points.to_dict() == points_pdf.groupby("hogar").size().to_dict()
    assert list(centroids_pdf.index) == [0, 1, 2, 3]
    assert np.allclose(
        homes_pdf.distance, distances[np.arange(len(homes_pdf)), homes_pdf.cluster_no]
    )
    stored_centroids = to_sorted_rows(
        Warehouse(spark, target).read(load_profiles.MEAN_PROFILES)
    )
    assert np.allclose([centroid for _, _, centroid in stored_centroids], centroids_pdf)
    assert np.mean(distances.argmin(axis=1) == homes_pdf.cluster_no) >= 0.95
    if is_learnable:
        assert (homes_pdf.distance**2).sum() <= 0.75 * (
            (profiles_pdf - profiles_pdf.mean()) ** 2
        ).to_numpy().sum()


def test_device_type_inference(spark, source, is_learnable, target):
    predictions_df = device_types.device_type_inference(spark, source, target)
    assert_results_equal(
        predictions_df.drop("predicted_type"), run_sql(source, DEVICE_SPLITS_SQL)
    )
    pdf = predictions_df.toPandas()
    label_counts = Counter(sorted(pdf[pdf.split == "train"].registered_type))
    test_pdf = pdf[pdf.split == "test"]
    assert set(pdf.predicted_type) <= set(label_counts)
    predictions = (test_pdf.predicted_type, label_counts.most_common()[0][0])
    accuracy, baseline = (
        np.mean(test_pdf.registered_type == predicted) for predicted in predictions
    )
    assert read_logged_scores(spark, target) == pytest.approx((accuracy, baseline))
    assert accuracy >= baseline + 0.4 or not is_learnable

    features_df = device_types.build_device_features(
        read_table(spark, source, model.READINGS)
    )
    rescored_df = device_types.with_predicted_type(
        features_df, load_model(Warehouse(spark, target), device_types.MODEL_NAME)
    )
    assert set(zip(pdf.id_disp, pdf.predicted_type)) <= set(
        to_sorted_rows(rescored_df.select("id_disp", "predicted_type"))
    )


def test_every_type_in_the_training_sample_is_a_label(spark):
    feature_exprs = (f"CAST(id AS double) {name}" for name in device_types.FEATURES)
    metadata_exprs = (
        "string(id) id_disp",
        "string(id) registered_type",
        "'train' split",
    )
    labelled_df = spark.range(1_100).selectExpr(*metadata_exprs, *feature_exprs)
    for max_rows, expected_label_count in ((2_000, 1_100), (50, 50)):
        assert (
            len(device_types.train(labelled_df, max_rows).stages[-1].getLabels())
            == expected_label_count
        )


def test_home_consumption_forecast(spark, source, is_learnable, target):
    predictions_df = forecast.home_consumption_forecast(spark, source, target)
    assert_results_equal(
        predictions_df.drop("predicted_kwh"), run_sql(source, FORECAST_DAYS_SQL)
    )
    pdf = predictions_df.toPandas()
    assert np.isfinite(pdf.predicted_kwh).all() and (pdf.predicted_kwh >= 0).all()
    rmsle, baseline = (
        np.sqrt(np.mean((np.log1p(predicted) - np.log1p(pdf.actual_kwh)) ** 2))
        for predicted in (pdf.predicted_kwh, pdf.baseline_kwh)
    )
    assert read_logged_scores(spark, target) == pytest.approx((rmsle, baseline))
    assert rmsle <= 0.9 * baseline or not is_learnable

    daily_consumption_df = aggregate_daily_draw(
        read_table(spark, source, model.READINGS)
    )
    features_df = forecast.build_forecast_features(daily_consumption_df).where(
        "day >= '2024-01-16'"
    )
    rescored_df = forecast.with_forecast(
        features_df, load_model(Warehouse(spark, target), forecast.MODEL_NAME)
    )
    assert_results_equal(
        *(
            df.select("hogar", "day", "predicted_kwh")
            for df in (rescored_df, predictions_df)
        )
    )


def test_device_failure_risk(spark, source, is_learnable, target):
    predictions_df = failure_risk.device_failure_risk(spark, source, target)
    assert_results_equal(predictions_df.drop("risk"), run_sql(source, FAILURE_DAYS_SQL))
    pdf = predictions_df.toPandas()
    assert pdf.risk.between(0, 1).all()
    margins = (
        pdf.risk[pdf.failed].to_numpy()[:, None] - pdf.risk[~pdf.failed].to_numpy()
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert read_logged_scores(spark, target) == pytest.approx((auc, 0.5), abs=0.005)
    assert auc >= 0.7 or not is_learnable

    features_df = failure_risk.build_symptom_features(
        read_table(spark, source, model.READINGS)
    ).where("day >= '2024-01-16'")
    rescored_df = failure_risk.with_failure_risk(
        features_df, load_model(Warehouse(spark, target), failure_risk.MODEL_NAME)
    )
    assert_results_equal(
        *(df.select("id_disp", "day", "risk") for df in (rescored_df, predictions_df))
    )


def test_expected_generation(spark, source, is_learnable, target):
    predictions_df = generation.expected_generation(spark, source, target)
    assert_results_equal(
        predictions_df.drop("expected_wh"), run_sql(source, GENERATOR_POINTS_SQL)
    )
    pdf = predictions_df.toPandas()
    assert np.isfinite(pdf.expected_wh).all() and (pdf.expected_wh >= 0).all()
    mae, baseline = (
        np.mean(abs(predicted - pdf.actual_wh))
        for predicted in (pdf.expected_wh, pdf.baseline_wh)
    )
    assert read_logged_scores(spark, target) == pytest.approx((mae, baseline))
    assert mae <= 0.6 * baseline or not is_learnable

    input_dfs = read_tables(
        spark, source, model.READINGS, model.GENERATORS, model.GENERATOR_SHADES
    )
    points_df = generation.get_generation_points(*input_dfs)
    saved_model = load_model(Warehouse(spark, target), generation.MODEL_NAME)
    rescored_df = generation.with_expected_generation(
        points_df.where(f"tm >= {to_epoch_ms('2024-01-16')}"), saved_model
    )
    assert_results_equal(
        *(
            df.select("reading_id", "expected_wh")
            for df in (rescored_df, predictions_df)
        )
    )


@pytest.mark.parametrize(
    ("job", "prediction", "unaffected"),
    [
        (
            forecast.home_consumption_forecast,
            ["hogar", "day", "predicted_kwh"],
            "day <= '2024-01-20'",
        ),
        (
            failure_risk.device_failure_risk,
            ["id_disp", "day", "risk"],
            "day < '2024-01-20'",
        ),
        (generation.expected_generation, ["reading_id", "expected_wh"], "true"),
    ],
    ids=["forecast", "failure", "generation"],
)
def test_future_data_does_not_leak_into_predictions(
    spark, tmp_path, awkward, job, prediction, unaffected
):
    tables = generate_edge_case_tables(seed=1)
    tables[model.READINGS] = [
        (
            {**row, "e": row["e"] and row["e"] * 3, "v": None}
            if (row["tm"] or 0) >= to_epoch_ms("2024-01-20")
            else row
        )
        for row in tables[model.READINGS]
    ]
    tables[model.ANOMALY_LOG] = [
        row
        for row in tables[model.ANOMALY_LOG]
        if row["detected_at"] and row["detected_at"].date() < date(2024, 1, 16)
    ]
    sources = (write_tables(tmp_path, tables), awkward)
    altered_df, original_df = (
        job(spark, source).where(unaffected).select(*prediction) for source in sources
    )
    assert not original_df.isEmpty()
    assert_results_equal(altered_df, original_df)


def test_injected_faults_rank_highest_without_triggering_flags(spark, tmp_path):
    random = Random(3)
    faults = {
        (3, 5): {"e": 400.0, "pmax": 880.0, "i": 3.5},
        (8, 2): {"e": -50.0},
        (11, 7): {"pmax": 900.0},
    }
    rows = []
    for device, day, slot in np.ndindex(20, 10, 6):
        watts = random.uniform(90, 110) * (1 if device < 15 else 20)
        normal_values = {"e": watts / 2, "pmax": watts * 1.1, "i": watts / 230}
        time = to_epoch_ms("2024-01-01") + day * 86_400_000 + slot * 1_800_000
        rows.append(
            {
                "id_disp": f"D{device}",
                "tm": time,
                **normal_values,
                **faults.get((device, day), {}),
            }
        )
    devices = [
        {
            "device_id": f"D{n}",
            "home_id": "H",
            "device_type": device_type,
            "max_power": 3000.0,
        }
        for n, device_type in enumerate(["nevera"] * 14 + ["Nevera "] + ["horno"] * 5)
    ]
    source = write_tables(
        tmp_path, {model.READINGS: readings(*rows), model.DEVICES: devices}
    )
    outliers_df = unusual.unusual_device_behaviour(spark, source).where("is_unusual")
    assert to_sorted_rows(
        outliers_df.selectExpr(
            "device_id", "day(day) - 1", "flagged_points", "rank_in_type <= 3"
        )
    ) == [
        ("D11", 7, 0, True),
        ("D3", 5, 0, True),
        ("D8", 2, 0, True),
    ]


def test_outlier_days_are_ranked_and_tend_to_precede_failures(
    spark, source, is_learnable
):
    scores_pdf = (
        unusual.unusual_device_behaviour(spark, source)
        .toPandas()
        .sort_values("rank_in_type")
    )
    assert np.isfinite(scores_pdf.score).all()
    for _, group in scores_pdf.groupby("device_type"):
        assert (
            list(group.rank_in_type) == list(range(1, len(group) + 1))
            and group.score.is_monotonic_decreasing
        )
    if is_learnable:
        outcomes_pdf = (
            run_sql(source, FAILURE_DAYS_SQL)
            .to_pandas()
            .rename(columns={"id_disp": "device_id"})
        )
        failure_rates = (
            pd.merge(scores_pdf, outcomes_pdf).groupby("is_unusual").failed.mean()
        )
        assert failure_rates[True] > 3 * failure_rates[False]
