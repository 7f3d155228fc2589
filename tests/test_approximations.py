"""Tests that jobs with approximate or non-unique results stay within their stated error bounds."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from floatframe.operators import neighbours
from floatframe.operators.similarity import PROBED_CELLS
from floatframe.operators.sketches import estimate_counts_between
from floatframe.operators.thinning import thin_tracks
from floatframe.plans import (
    dashboards,
    dashboards_sql,
    similarity,
    similarity_sql,
    tracks,
)
from floatframe.schemas import POSITIONS
from floatframe.sources.editions import read_published
from tests.building import (
    day,
    make_dataframe,
    reading,
    report,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import run_sql


def test_approx_distinct_counts_are_within_tolerance_and_support_date_ranges(
    spark, sample_dir, tmp_path
):
    estimates = dashboards.approx_float_counts(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    exact = run_sql(dashboards_sql.EXACT_FLOAT_COUNTS, sample_dir).to_pandas()
    joined = estimates.merge(
        exact, on=["parameter", "level", "period_start", "readings"], validate="1:1"
    )
    assert len(joined) == len(estimates) == len(exact)
    for name in ("floats", "profiles"):
        assert (
            (joined[f"approx_{name}"] - joined[name]).abs()
            <= np.maximum(0.05 * joined[name], 2)
        ).all()

    range_counts_df = estimate_counts_between(
        read_published(spark, str(tmp_path)), day(10).date(), day(50).date()
    )
    query = "SELECT DISTINCT float_id, measurement_date FROM salinity_data"
    expected = run_sql(
        f"{query} WHERE measurement_date >= '{day(10)}' AND measurement_date < '{day(51)}'",
        sample_dir,
    )
    assert range_counts_df.where(
        "parameter = 'salinity'"
    ).first().approx_profiles == pytest.approx(expected.num_rows, rel=0.05)


def test_approx_quantiles_are_within_rank_error(spark, sample_dir):
    estimates = dashboards.approx_depth_quantiles(spark, sample_dir).toPandas()
    exact = run_sql(dashboards_sql.SORTED_VALUES_BY_DEPTH, sample_dir).to_pandas()
    joined = estimates.merge(exact, validate="1:1")
    assert len(joined) == len(estimates) == len(exact)
    for group in joined.itertuples():
        size = len(group.sorted_values)
        assert group.readings == size
        for quantile, value in {
            0.05: group.p05,
            0.5: group.p50,
            0.95: group.p95,
        }.items():
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = math.ceil((quantile + 0.01) * size) + 1
            assert value in group.sorted_values[min_rank - 1 : max_rank]


def test_approx_neighbours_have_high_recall(spark, tmp_path):
    rng = random.Random(0)
    float_ids = [f"F{i}" for i in range(1500)]
    tables = {
        name: [
            reading(float_id, day(0), rng.gauss(0, 1), depth)
            for float_id in float_ids[:-20]
            for depth in (0.0, 150.0)
        ]
        for name in ("temperature_data", "salinity_data")
    }
    data_dir = write_tables(
        tmp_path,
        argo_floats=[report(float_id, day(0)) for float_id in float_ids],
        **tables,
    )
    actual = (
        similarity.approx_similar_floats(spark, data_dir)
        .toPandas()
        .sort_values(["float_id", "rank"])
    )
    exact = run_sql(similarity_sql.EXACT_FLEET_NEIGHBOURS, data_dir).to_pandas()
    assert actual.groupby(
        "float_id"
    ).similar_float_id.nunique().to_dict() == dict.fromkeys(float_ids, 5)
    assert (actual.float_id != actual.similar_float_id).all()
    assert (actual.groupby("float_id").distance.diff().dropna() >= -1e-9).all()
    matched = actual.merge(exact, on=["float_id", "similar_float_id"])
    assert len(matched) >= 0.95 * len(exact)
    assert np.allclose(matched.distance_x, matched.distance_y)


def _is_within_tolerance(track, start, end):
    """Return whether the segment from start to end is within 25 km of every intermediate (seconds, lat, lon) point."""
    (t0, lat0, lon0), (t1, lat1, lon1) = track[start], track[end]
    for time, lat, lon in track[start + 1 : end]:
        fraction = (time - t0) / (t1 - t0) if t1 > t0 else 0
        interp_lat = math.radians(lat0 + fraction * (lat1 - lat0))
        delta_lon = math.radians(
            lon0 + fraction * ((lon1 - lon0 + 180) % 360 - 180) - lon
        )
        actual_lat = math.radians(lat)
        cosine = math.sin(interp_lat) * math.sin(actual_lat) + math.cos(
            interp_lat
        ) * math.cos(actual_lat) * math.cos(delta_lon)
        if math.acos(max(-1, min(1, cosine))) * 6371.0088 > 25:
            return False
    return True


def _count_retained_and_optimal(simplified_df):
    """Assert that the tolerance holds, and return the retained report count and the brute-force minimum."""
    retained_count = optimal_count = 0
    for _, rows in (
        simplified_df.toPandas()
        .sort_values(["measurement_date", "id"])
        .groupby("float_id")
    ):
        seconds = (rows.measurement_date - day(0)).dt.total_seconds()
        track, retained = list(
            zip(seconds, rows.latitude, rows.longitude)
        ), np.flatnonzero(rows.kept)
        assert (retained[0], retained[-1]) == (0, len(track) - 1)
        assert all(
            _is_within_tolerance(track, start, end)
            for start, end in zip(retained, retained[1:])
        )
        min_points = [1]
        for end in range(1, len(track)):
            starts_by_cost = sorted(range(end), key=min_points.__getitem__)
            min_points.append(
                1
                + next(
                    min_points[start]
                    for start in starts_by_cost
                    if _is_within_tolerance(track, start, end)
                )
            )
        retained_count = retained_count + len(retained)
        optimal_count = optimal_count + min_points[-1]
    return retained_count, optimal_count


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_simplification_minimizes_retained_reports(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    simplified_df = tracks.simplify_tracks(spark, data_dir)
    retained_count, optimal_count = _count_retained_and_optimal(simplified_df)
    assert (
        retained_count
        == optimal_count
        < simplified_df.count()
        == run_sql("FROM argo_floats", data_dir).num_rows
    )


def test_chunked_simplification_retains_at_most_twice_the_optimal_count(strained):
    rng = random.Random(0)
    rows = [
        report("straight", day(n), 0.01 * n, (179 + 0.02 * n + 180) % 360 - 180)
        for n in range(200)
    ]
    rows += [report("bent", day(n), 0.05 * abs(n - 75), 0.05 * n) for n in range(200)]
    rows += [
        report("moored", day(n), 0.0 if n == 130 else 5 + rng.random() / 50, 80.0)
        for n in range(200)
    ]
    simplified_df = thin_tracks(
        make_dataframe(strained, POSITIONS, rows), piece_reports=20
    )
    retained_count, optimal_count = _count_retained_and_optimal(simplified_df)
    assert retained_count <= 2 * optimal_count
    assert collect_sorted_rows(simplified_df, "id") == [(i,) for i in range(1, 601)]


def test_chunked_simplification_meets_tolerance_on_noisy_curves_at_any_latitude(spark):
    rng, rows = random.Random(1), []
    for i, centre_lat in enumerate([0, 45, -70, 85, 89, -89] * 3):
        noise = rng.choice([0.001, 0.03, 0.1])
        speed = rng.choice([0.02, 0.3, 3])
        curve_scale = rng.uniform(20, 200)
        for step in range(120):
            latitude = (
                centre_lat
                + 0.85 * math.sin(step / curve_scale)
                + rng.uniform(-noise, noise)
            )
            longitude = (
                170 + speed * step + rng.uniform(-noise, noise) + 180
            ) % 360 - 180
            rows.append(
                report(
                    str(i),
                    day(step - step % rng.choice([1, 1, 1, 2])),
                    latitude,
                    longitude,
                )
            )
    retained_count, optimal_count = _count_retained_and_optimal(
        thin_tracks(make_dataframe(spark, POSITIONS, rows), piece_reports=40)
    )
    assert optimal_count <= retained_count <= 2 * optimal_count


def test_long_moored_track_retains_no_chunk_boundary_points(spark):
    radius = math.degrees(12 / 6371.0088)
    rows = [
        report("M", day(n / 100), radius * math.sin(n / 7), radius * math.cos(n / 7))
        for n in range(40_000)
    ]
    assert collect_sorted_rows(
        thin_tracks(make_dataframe(spark, POSITIONS, rows)).where("kept"), "id"
    ) == [(1,), (40_000,)]


def test_cell_probing_reaches_90_percent_recall_with_under_5_percent_of_comparisons(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(100_000, 12))
    ids = np.arange(100_000)
    original_search = neighbours._search
    comparison_counts = []

    def search_spy(queries_df, candidates_df, *args):
        comparison_counts.append(
            queries_df.select("cell").join(candidates_df.select("cell"), "cell").count()
        )
        return original_search(queries_df, candidates_df, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    vectors_df = spark.createDataFrame(
        pa.table({"id": ids, "vector": list(vectors), "asked": ids < 200})
    )
    actual = neighbours.find_nearest_neighbours(
        vectors_df, 5, "euclidean", PROBED_CELLS, exact=False
    ).toPandas()
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
            for vector in vectors[:200]
        ]
    )
    assert (
        len(actual) == 1000
        and (actual.cost <= kth_distances[actual.id] + 1e-9).mean() >= 0.9
    )
    assert sum(comparison_counts) < 200 * 100_000 / 20
