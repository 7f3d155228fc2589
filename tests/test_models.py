"""Test that models beat their baselines on holdout data, report accurate metrics, and have no data leakage."""

import datetime as dt
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from floatframe.plans import learning, lookups_sql, profiles_sql
from floatframe.plans.common_sql import LOCATED, READINGS, REPORTS
from floatframe.schemas import INPUT_TABLES, LEVEL_KEY, STORED_TABLES
from floatframe.sources.editions import read_published
from tests.building import day, reading, report, collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

HOLDOUT_FILTER = "measurement_date >= TIMESTAMP '2023-02-01'"
GOOD_LEVELS_SQL = f"""FROM ({profiles_sql.aligned_levels_sql("quality_flag = 1")})
WHERE temperature_celsius IS NOT NULL AND salinity_psu IS NOT NULL"""


def copy_with_overrides(data_dir, target_dir, **overrides):
    """Copy the tables to `target_dir`, replacing each table in `overrides` with the result of its SQL query."""
    target_dir.mkdir()
    for name in STORED_TABLES | INPUT_TABLES:
        pq.write_table(
            run_sql(overrides.get(name, f"FROM {name}"), data_dir),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def replace_holdout_values_sql(table, column, value):
    return f"SELECT * REPLACE (CASE WHEN {HOLDOUT_FILTER} THEN {value} ELSE {column} END AS {column}) FROM {table}"


def read_evaluation(spark, output_dir):
    return read_published(spark, f"{output_dir}/evaluation").toPandas()


def rmse(residuals):
    return np.sqrt(np.mean(residuals**2))


def test_seasonal_forecast(spark, sample_dir, tmp_path):
    result = learning.seasonal_forecast(spark, sample_dir, str(tmp_path))
    surface_sql = f"""FROM (WITH {LOCATED} FROM located)
        WHERE quality_flag = 1 AND depth_meters <= 10 AND latitude IS NOT NULL"""
    assert_matches_sql(
        result,
        f"SELECT parameter, id, value AS actual {surface_sql} AND {HOLDOUT_FILTER}",
        sample_dir,
    )
    train_means = (
        run_sql(f"{surface_sql} AND NOT {HOLDOUT_FILTER}", sample_dir)
        .to_pandas()
        .groupby("parameter")
        .value.mean()
    )
    metrics = read_evaluation(spark, tmp_path).set_index("parameter")
    for parameter, pdf in result.toPandas().groupby("parameter"):
        model_rmse = rmse(pdf.predicted - pdf.actual)
        coverage = pdf.actual.between(pdf.lower, pdf.upper).mean()
        assert model_rmse <= 0.7 * rmse(train_means[parameter] - pdf.actual)
        assert 0.7 <= coverage <= 0.99
        assert pdf.predicted.between(pdf.lower, pdf.upper).all()
        assert (
            metrics.rmse[parameter],
            metrics.band_coverage[parameter],
        ) == pytest.approx((model_rmse, coverage))

    perturbed_dir = copy_with_overrides(
        sample_dir,
        tmp_path / "future",
        salinity_data=replace_holdout_values_sql("salinity_data", "salinity_psu", 0),
    )
    assert_same_rows(
        learning.seasonal_forecast(spark, perturbed_dir),
        result.drop("actual").toArrow(),
    )


def test_estimate_oxygen(spark, sample_dir, tmp_path):
    result = learning.estimate_oxygen(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        result,
        f"SELECT {', '.join(LEVEL_KEY)}, oxygen_mg_per_l AS measured_oxygen {GOOD_LEVELS_SQL}",
        sample_dir,
    )
    pdf = result.toPandas()
    assert (pdf.predicted_oxygen >= 0).all()
    is_holdout = pdf.measurement_date >= dt.datetime(2023, 2, 1)
    holdout_pdf = pdf[is_holdout].dropna()
    model_rmse = rmse(holdout_pdf.predicted_oxygen - holdout_pdf.measured_oxygen)
    assert model_rmse <= 0.5 * rmse(
        pdf.measured_oxygen[~is_holdout].mean() - holdout_pdf.measured_oxygen
    )
    assert read_evaluation(spark, tmp_path).rmse.item() == pytest.approx(model_rmse)

    perturbed_dir = copy_with_overrides(
        sample_dir,
        tmp_path / "future",
        oxygen_data=replace_holdout_values_sql("oxygen_data", "oxygen_mg_per_l", 0),
    )
    assert_same_rows(
        learning.estimate_oxygen(spark, perturbed_dir),
        result.drop("measured_oxygen").toArrow(),
    )


def _haversine_km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371.0088 * np.arcsin(np.sqrt(haversine))


def test_learned_drift(spark, sample_dir, tmp_path):
    result = learning.learned_drift(spark, sample_dir, str(tmp_path))
    previous_position_sql = f"""WITH {REPORTS}
        SELECT id, lag(latitude) OVER track AS lat, lag(longitude) OVER track AS lon FROM reports
        WINDOW track AS (PARTITION BY float_id ORDER BY measurement_date) QUALIFY {HOLDOUT_FILTER} AND lat IS NOT NULL"""
    pdf = result.toPandas().merge(
        run_sql(previous_position_sql, sample_dir).to_pandas(),
        how="outer",
        validate="1:1",
    )
    assert pdf.notna().all(axis=None)
    model_error_km = _haversine_km(
        pdf.latitude, pdf.longitude, pdf.predicted_latitude, pdf.predicted_longitude
    ).median()
    baseline_error_km = _haversine_km(
        pdf.latitude, pdf.longitude, pdf.lat, pdf.lon
    ).median()
    assert model_error_km <= 0.8 * baseline_error_km
    assert read_evaluation(spark, tmp_path).iloc[0].tolist() == pytest.approx(
        [len(pdf), model_error_km, baseline_error_km], rel=0.01
    )

    is_last = f"{HOLDOUT_FILTER} AND measurement_date = max(measurement_date) OVER (PARTITION BY float_id)"
    perturb_last_sql = f"SELECT * REPLACE (CASE WHEN {is_last} THEN 0 ELSE latitude END AS latitude) FROM argo_floats"
    perturbed_dir = copy_with_overrides(
        sample_dir, tmp_path / "future", argo_floats=perturb_last_sql
    )
    assert_same_rows(
        learning.learned_drift(spark, perturbed_dir), result.drop("latitude").toArrow()
    )


def test_score_bad_readings(spark, sample_dir, tmp_path):
    result = learning.score_bad_readings(spark, sample_dir, str(tmp_path))
    labels_sql = "SELECT parameter, id, CASE WHEN quality_flag BETWEEN 1 AND 4 THEN quality_flag > 2 END AS is_bad"
    assert_matches_sql(
        result,
        f"WITH {READINGS} {labels_sql} FROM readings WHERE {HOLDOUT_FILTER}",
        sample_dir,
    )
    pdf = result.toPandas()
    assert pdf.score.between(0, 1).all()
    ranks = pdf.dropna().score.rank()
    is_bad = pdf.dropna().is_bad.astype(bool)
    auc = (ranks[is_bad].mean() - (is_bad.sum() + 1) / 2) / (~is_bad).sum()
    assert auc >= 0.9
    overall_metrics = read_evaluation(spark, tmp_path).query("parameter.isna()")
    assert overall_metrics.area_under_curve.item() == pytest.approx(auc, abs=0.005)

    perturbed_dir = copy_with_overrides(
        sample_dir,
        tmp_path / "future",
        salinity_data=replace_holdout_values_sql("salinity_data", "quality_flag", 4),
    )
    assert_same_rows(
        learning.score_bad_readings(spark, perturbed_dir),
        result.drop("is_bad").toArrow(),
    )


def test_water_masses(spark, sample_dir):
    result = learning.water_masses(spark, sample_dir)
    assert_matches_sql(
        result,
        f"SELECT {', '.join(LEVEL_KEY)}, temperature_celsius, salinity_psu {GOOD_LEVELS_SQL}",
        sample_dir,
    )
    pdf = result.toPandas()
    features = pdf[["temperature_celsius", "salinity_psu"]].to_numpy()
    points, assigned_centroids = (
        (x - features.mean(0)) / features.std(0, ddof=1)
        for x in (features, pdf.iloc[:, -2:].to_numpy())
    )

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert sorted(pdf.cluster.unique()) == list(range(6))
    assert np.allclose(
        ((points - assigned_centroids) ** 2).sum(1),
        squared_distances(np.unique(assigned_centroids, axis=0)).min(1),
    )
    assert (
        np.linalg.norm(
            pd.DataFrame(points - assigned_centroids).groupby(pdf.cluster).mean(),
            axis=1,
        ).max()
        <= 0.05
    )
    for seed in range(8):
        baseline_centroids = np.random.default_rng(seed).choice(points, 6)
        for _ in range(25):
            baseline_centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances(baseline_centroids).argmin(1))
                .mean()
                .to_numpy()
            )
        assert ((points - assigned_centroids) ** 2).sum() <= 1.05 * squared_distances(
            baseline_centroids
        ).min(1).sum()


def test_route_questions(spark, sample_dir, tmp_path):
    result = learning.route_questions(spark, sample_dir, str(tmp_path))
    is_training = "data_type IN ('temperature', 'salinity', 'oxygen') AND asked_at < TIMESTAMP '2023-05-22'"
    inference_sql = f"FROM search_requests WHERE question IS NOT NULL AND NOT coalesce({is_training}, false)"
    assert_matches_sql(
        result, f"SELECT search_id, data_type {inference_sql}", sample_dir
    )
    pdf = result.toPandas().query("data_type in ('temperature', 'salinity', 'oxygen')")
    accuracy = (pdf.data_type == pdf.predicted_type).mean()
    assert accuracy >= 0.85
    assert read_evaluation(spark, tmp_path).share_right.item() == pytest.approx(
        accuracy
    )

    reformat_sql = "SELECT * REPLACE (' ' || upper(replace(question, ' ', chr(9) || '  ')) AS question) FROM search_requests"
    reformatted_dir = copy_with_overrides(
        sample_dir, tmp_path / "recased", search_requests=reformat_sql
    )
    assert_same_rows(learning.route_questions(spark, reformatted_dir), result.toArrow())


def test_router_reaches_90_percent_accuracy_with_1000_examples(
    spark, sample_dir, tmp_path
):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    assert (
        run_sql(
            "FROM search_requests WHERE asked_at < TIMESTAMP '2023-05-22'",
            large_sample_dir,
        ).num_rows
        >= 1000
    )
    learning.route_questions(spark, large_sample_dir, str(tmp_path))
    assert read_evaluation(spark, tmp_path).share_right.item() >= 0.9


def test_answer_questions(spark, sample_dir, tmp_path):
    # Add three synthetic questions with wording not seen in any earlier search.
    requests_sql = """FROM search_requests UNION ALL BY NAME FROM (VALUES
        (-1, 'Show salinity profiles near the equator in March 2023'),
        (-2, 'oxygen from float m0000001 below 1000 m since 2023-02'),
        (-3, 'Where is float m0000001?')) t(search_id, question)"""
    data_dir = copy_with_overrides(
        sample_dir, tmp_path / "asked", search_requests=requests_sql
    )
    answers = learning.answer_questions(spark, data_dir, str(tmp_path)).toArrow()
    assert (
        answers.num_rows
        == run_sql("FROM search_requests WHERE question IS NOT NULL", data_dir).num_rows
    )
    assert (read_evaluation(spark, tmp_path).drop(columns="questions") >= 0.8).all(
        axis=None
    )

    location_answer, oxygen_answer, salinity_answer = (
        answers.sort_by("search_id").slice(0, 3).to_pylist()
    )
    assert (location_answer["source_floats"], location_answer["data_type"]) == (
        ["M0000001"],
        None,
    )
    assert (
        "latitude from -5.0 up to 5.0, longitude unlimited, time from 2023-03-01"
        in salinity_answer["reply"]
    )
    assert [
        salinity_answer[name] for name in ("data_type", "lat_min", "lat_max", "lon_min")
    ] == ["salinity", -5, 5, None]
    assert (
        salinity_answer["readings"]
        == run_sql(lookups_sql.SEARCH_PROFILES, data_dir).num_rows
    )
    assert (
        f"Found {salinity_answer['readings']} salinity readings"
        in salinity_answer["reply"]
    )
    assert [
        oxygen_answer[name]
        for name in ("float_id", "depth_min", "start_date", "end_date")
    ] == [
        "M0000001",
        1000,
        day(31),
        None,
    ]
    assert oxygen_answer["source_floats"] == ["M0000001"]

    pq.write_table(answers, Path(data_dir, "search_requests.parquet"))
    assert_same_rows(
        answers.sort_by("search_id")[1:], run_sql(lookups_sql.SEARCH_BATCH, data_dir)
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    holdout_readings = [reading("A", day(50), 10.0), reading("A", day(60), 10.0)]
    data_dir = write_tables(
        tmp_path,
        argo_floats=[report("A", day(50), 1.0, 180.0), report("A", day(60), 2.0, 3.0)],
        temperature_data=holdout_readings,
        salinity_data=[*holdout_readings, reading("A", day(0), 5.0)],
        search_requests=[{"question": "Salinity?"}],
    )
    assert set(
        collect_sorted_rows(
            learning.seasonal_forecast(spark, data_dir), "predicted", "lower", "upper"
        )
    ) == {(None,) * 3}
    assert (
        collect_sorted_rows(
            learning.estimate_oxygen(spark, data_dir), "predicted_oxygen"
        )
        == [(None,)] * 2
    )
    drift_df = learning.learned_drift(spark, data_dir)
    assert collect_sorted_rows(
        drift_df, "predicted_latitude", "predicted_longitude"
    ) == [(1.0, -180.0)]
    assert (
        collect_sorted_rows(learning.score_bad_readings(spark, data_dir), "score")
        == [(0.5,)] * 4
    )
    assert (
        collect_sorted_rows(
            learning.water_masses(spark, data_dir), "cluster", "centre_salinity"
        )
        == [(0, 10.0)] * 2
    )
    assert collect_sorted_rows(
        learning.route_questions(spark, data_dir), "predicted_type"
    ) == [("salinity",)]


def test_models_handle_single_training_example(spark, tmp_path):
    readings = [reading("A", day(0), 7.0), reading("A", day(60), 8.0)]
    tables = dict.fromkeys(
        ("temperature_data", "salinity_data", "oxygen_data"), readings
    )
    data_dir = write_tables(
        tmp_path, argo_floats=[report("A", day(n)) for n in (0, 1, 2, 60)], **tables
    )
    assert set(
        collect_sorted_rows(
            learning.seasonal_forecast(spark, data_dir), "lower", "predicted", "upper"
        )
    ) == {(7.0,) * 3}
    assert (
        collect_sorted_rows(
            learning.estimate_oxygen(spark, data_dir), "predicted_oxygen"
        )
        == [(7.0,)] * 2
    )
    assert collect_sorted_rows(
        learning.learned_drift(spark, data_dir),
        "predicted_latitude",
        "predicted_longitude",
    ) == [(0.0, 0.0)]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (learning.seasonal_forecast, "predicted"),
        (learning.learned_drift, "predicted_longitude"),
        (learning.estimate_oxygen, "predicted_oxygen"),
        (learning.score_bad_readings, "score"),
        (learning.water_masses, "centre_salinity"),
    ],
)
def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir, job, column):
    values = job(spark, awkward_dir).toPandas()[column]
    assert len(values) > 0
    assert np.isfinite(values).all()
