"""Test the models against brute-force results, and check holdout accuracy and the absence of data leakage."""

import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pithead.models import queries
from pithead.models.forecast import forecast_production
from pithead.models.huber import fit_huber
from pithead.models.maintenance import score_maintenance_risk
from pithead.models.queries import TRAINING_CUTOFF
from pithead.models.rain_effect import fit_company_rain_effect
from pithead.models.usage_profiles import cluster_usage_profiles
from pithead.plain_sql import load_sql, expand_includes
from pithead.plans.daily import valid_readings
from pithead.session import session_settings
from pithead.sources.tables import read_table, read_tables
from tests.builders import make_df, collect_tuples
from tests.comparison import assert_same_table, run_sql

MID_APRIL = datetime.date(2025, 4, 15)


@pytest.fixture(scope="module")
def larger_folder(data_root):
    return str(data_root / "sf0.01")


def huber_gradient(design_matrix, labels, coefficients, threshold):
    return (
        design_matrix.T
        @ np.clip(labels - design_matrix @ coefficients, -threshold, threshold)
        / len(labels)
    )


def test_smoothing_preserves_state_across_arrow_batches(spark, odd_folder):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        smoothed_df = queries.production_trend_smoothing(spark, odd_folder)
        assert_same_table(
            smoothed_df, run_sql(load_sql("production_trend_smoothing"), odd_folder)
        )


@pytest.mark.parametrize("folder", ["sample_folder", "odd_folder"])
def test_rain_effect_minimizes_huber_loss(spark, request, folder):
    folder = request.getfixturevalue(folder)
    training_sql = """
        SELECT 1.0 AS one, w.precipitation_sum AS rain, b.precipitation_sum AS rain_before, share
        FROM (SELECT *, tons / nullif(avg(tons) OVER (PARTITION BY site_id, mine_id), 0) AS share FROM {{mine_days}}) d
        JOIN {{known_weather}} w ON w.site_id = d.site_id AND w.date = d.date
        JOIN {{known_weather}} b ON b.site_id = d.site_id AND b.date = d.date - 1"""
    points = (
        run_sql(expand_includes(training_sql), folder)
        .to_pandas()
        .dropna()
        .to_numpy(dtype=float)
    )
    terms, coefficients, counts = zip(
        *queries.robust_rain_effect(spark, folder).collect(), strict=True
    )
    assert terms == ("intercept", "rain", "rain_before")
    assert set(counts) == {len(points)}
    assert huber_gradient(
        points[:, :3], points[:, 3], coefficients, 0.25
    ) == pytest.approx([0] * 3, abs=1e-9)


@pytest.mark.parametrize("seed", range(4))
def test_huber_fit_converges_when_nearly_all_points_are_outliers(spark, seed):
    rng = np.random.default_rng(seed)
    points = np.c_[
        np.ones(40), rng.exponential(10, (40, 2)), 30 * rng.standard_cauchy(40)
    ]
    df = make_df(
        spark, "one double, a double, b double, y double", points.tolist()
    ).coalesce(1)
    coefficients = fit_huber(df, ["a", "b"], "y", threshold=0.25)
    assert huber_gradient(
        points[:, :3], points[:, 3], coefficients, 0.25
    ) == pytest.approx([0] * 3, abs=1e-9)


@pytest.mark.parametrize(
    "rain_on", [lambda day: 2.0, lambda day: 0.1 * day], ids=["constant", "linear"]
)
def test_collinear_rainfall_yields_null_coefficients(spark, rain_on):
    logs_df = make_df(
        spark,
        "production_logs",
        [(n, 1, f"2025-01-{n:02}", 1, "Day", n * n, None) for n in range(1, 12)],
    )
    weather_df = make_df(
        spark,
        "weather_daily",
        [(1, f"2025-01-{n:02}", None, rain_on(n)) for n in range(1, 12)],
    )
    assert (
        collect_tuples(fit_company_rain_effect(logs_df, weather_df).drop("term"))
        == [(None, 10)] * 3
    )


def test_forecast_beats_previous_day_baseline_without_data_leakage(
    spark, larger_folder
):
    logs_df, weather_df = read_tables(
        spark, larger_folder, "production_logs", "weather_daily"
    )
    forecast = forecast_production(logs_df, weather_df, TRAINING_CUTOFF)
    pdf = forecast.predictions.toPandas()
    assert forecast.error == pytest.approx(
        (pdf.actual_tons - pdf.predicted_tons).abs().mean()
    )
    assert forecast.baseline_error == pytest.approx(
        (pdf.actual_tons - pdf.previous_tons).abs().mean()
    )
    assert forecast.error < 0.8 * forecast.baseline_error

    masked_logs_df = logs_df.withColumn(
        "tons_extracted", when(col("date") < MID_APRIL, col("tons_extracted"))
    )
    results = (
        forecast,
        forecast_production(masked_logs_df, weather_df, TRAINING_CUTOFF),
    )
    assert_same_table(
        *(
            result.predictions.where(col("date") <= MID_APRIL).drop("actual_tons")
            for result in results
        )
    )


def test_forecast_handles_small_training_sets(spark):
    def predict_tons(training_days):
        days = [
            TRAINING_CUTOFF - datetime.timedelta(offset)
            for offset in range(training_days + 2)
        ]
        logs = [
            (offset, 1, day, 1, "Day", 100 if offset % 3 else 40, None)
            for offset, day in enumerate(days)
        ]
        weather = [
            (1, day, 25.0, 0.0 if offset % 3 else 30.0)
            for offset, day in enumerate(days)
        ]
        inputs = make_df(spark, "production_logs", logs), make_df(
            spark, "weather_daily", weather
        )
        return (
            forecast_production(*inputs, TRAINING_CUTOFF)
            .predictions.first()
            .predicted_tons
        )

    assert [predict_tons(49), predict_tons(50)] == pytest.approx([40, 40], abs=3)
    assert predict_tons(1) == pytest.approx(100)
    assert predict_tons(0) == 100


def test_maintenance_risk_scores_every_holdout_example(spark, any_folder):
    scores_df = queries.maintenance_risk(spark, any_folder)
    reference_sql = """
        WITH days AS (
            SELECT site_id, equipment_id, date, count(*) FILTER (status = 'maintenance') > 0 AS down
            FROM {{valid_readings}} GROUP BY ALL
        )
        SELECT site_id, equipment_id, d.date, CAST(n.down AS INTEGER) AS label
        FROM days d JOIN days n USING (site_id, equipment_id)
        WHERE n.date = d.date + 1 AND NOT d.down AND d.date >= DATE '2025-04-01'"""
    assert_same_table(
        scores_df.drop("risk"), run_sql(expand_includes(reference_sql), any_folder)
    )
    assert all(0 <= row.risk <= 1 for row in scores_df.collect())


def test_maintenance_risk_has_high_holdout_auc_without_data_leakage(
    spark, larger_folder
):
    readings_df = valid_readings(read_table(spark, larger_folder, "equipment_sensors"))
    result = score_maintenance_risk(readings_df, TRAINING_CUTOFF)
    pdf = result.scores.toPandas()
    positive_scores, negative_scores = (
        pdf.risk[pdf.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.85
    assert result.area_under_roc == pytest.approx(auc, abs=0.005)

    truncated_result = score_maintenance_risk(
        readings_df.where(col("date") <= MID_APRIL), TRAINING_CUTOFF
    )
    assert_same_table(
        truncated_result.scores, result.scores.where(col("date") < MID_APRIL)
    )


@pytest.mark.parametrize("folder", ["sample_folder", "odd_folder", "larger_folder"])
def test_usage_clusters_are_compact_and_converged(spark, request, folder):
    folder = request.getfixturevalue(folder)
    profiles_df = queries.machine_usage_clusters(spark, folder)
    reference_sql = """
        SELECT site_id, equipment_id, 100 * count(*) FILTER (status = 'active') / count(*) AS utilization,
               avg(fuel_consumption) AS mean_fuel
        FROM {{valid_readings}} GROUP BY ALL HAVING mean_fuel IS NOT NULL"""
    assert_same_table(
        profiles_df.drop("cluster_id"), run_sql(expand_includes(reference_sql), folder)
    )

    pdf = profiles_df.toPandas()
    points, labels = (
        pdf[["utilization", "mean_fuel"]].to_numpy(),
        pdf.cluster_id.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_mostly_duplicate_points_yield_maximum_possible_cluster_count(spark, distinct):
    fuel_values = [1.0] * 200 + [float(n * n) for n in range(1, distinct + 1)]
    schema = (
        "site_id bigint, equipment_id string, status string, fuel_consumption double"
    )
    readings_df = make_df(
        spark,
        schema,
        [(1, str(n), "active", fuel) for n, fuel in enumerate(fuel_values)],
    )
    assert {
        row.cluster_id for row in cluster_usage_profiles(readings_df).collect()
    } == set(range(min(distinct, 5)))


def test_infinite_fuel_value_is_assigned_separate_cluster(spark):
    schema = (
        "site_id bigint, equipment_id string, status string, fuel_consumption double"
    )
    readings_df = make_df(
        spark, schema, [(1, "A", "active", 1.0), (1, "B", "active", float("inf"))]
    )
    assert {
        row.cluster_id for row in cluster_usage_profiles(readings_df).collect()
    } == {0, 1}
