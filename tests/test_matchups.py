"""Tests that tile-based matching returns exact results for dense fleets."""

import numpy as np
import pytest

from floatframe.operators import matchups
from floatframe.plans import tracks, tracks_sql
from tests.building import day, report, write_tables
from tests.comparing import assert_matches_sql


@pytest.fixture
def dense_fleet(tmp_path):
    """Write position clusters at a tile corner, the antimeridian and the pole. Rounded coordinates cause many ties."""
    rng, rows = np.random.default_rng(0), []
    for latitude, longitude, stddev_degrees in [
        (0, 0, 0.05),
        (0, 0, 4),
        (30, 180, 1),
        (89, 0, 30),
    ]:
        for lat_offset, lon_offset in (
            rng.normal(0, stddev_degrees, (400, 2)).round(2).tolist()
        ):
            position = (
                min(max(latitude + lat_offset, -90.0), 90.0),
                (longitude + lon_offset + 180) % 360 - 180,
            )
            rows.append(
                report(f"F{rng.integers(300)}", day(int(rng.integers(30))), *position)
            )
    return write_tables(tmp_path, argo_floats=rows)


def test_scattered_floats_are_matched_without_a_self_join(
    spark, dense_fleet, monkeypatch
):
    original_candidates = matchups._candidates

    def candidates_spy(queries_df, positions_df, *args):
        assert positions_df.filter("piled IS NULL").isEmpty()
        return original_candidates(queries_df, positions_df, *args)

    monkeypatch.setattr(matchups, "_candidates", candidates_spy)
    assert_matches_sql(
        tracks.float_matchups(spark, dense_fleet),
        tracks_sql.FLOAT_MATCHUPS,
        dense_fleet,
    )


def test_oversized_tiles_do_not_drop_matches(spark, dense_fleet, monkeypatch):
    monkeypatch.setattr(matchups, "TILE_FIXES", 100)
    assert_matches_sql(
        tracks.float_matchups(spark, dense_fleet),
        tracks_sql.FLOAT_MATCHUPS,
        dense_fleet,
    )
