"""Test that batch search aggregates across shards and emits few rows per filter, however many floats match."""

from floatframe.operators import search
from floatframe.plans import lookups, lookups_sql
from floatframe.sources.store import Store
from tests.building import day, reading, report, collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql


def write_fleet(data_dir, searches):
    """Write a synthetic fleet and the given search requests.

    The fleet has 400 floats with 1 to 5 readings each, split across the date line, a moored float with 1,000
    readings, and a float with no position report.
    """
    reports = [
        report(f"F{n:03}", day(0), n % 40 - 20.0, (170.0, -170.0)[n % 2])
        for n in range(400)
    ]
    drifting_readings = [
        reading(f"F{n:03}", day(k), n + k / 8, 10.0 * k)
        for n in range(400)
        for k in range(n % 5 + 1)
    ]
    moored_readings = [reading("M", day(k / 100), -k / 4) for k in range(1000)]
    return write_tables(
        data_dir,
        argo_floats=[*reports, report("M", day(0), 0.0, 175.0)],
        temperature_data=[
            *drifting_readings,
            *moored_readings,
            reading("lost", day(1), 99.0),
        ],
        search_requests=[{"data_type": "temperature", **bounds} for bounds in searches],
    )


def find_matches(spark, data_dir, leading):
    store = Store(spark, data_dir)
    _, filters = search.deduplicate_filters(store.table("search_requests"))
    return search.compute_matches_by_float(
        filters, store.readings(), store.positions(), leading
    )


def test_filter_matching_all_floats_returns_few_aggregated_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "SHARD_READINGS", 200)
    assert collect_sorted_rows(
        find_matches(spark, write_fleet(tmp_path, [{}]), leading=0),
        "float_id",
        "floats",
        "count",
    ) == [
        (None, 401, 1201),
        ("M", 1, 1000),
    ]


def test_top_k_floats_are_found_across_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "SHARD_READINGS", 200)
    matches = collect_sorted_rows(
        find_matches(spark, write_fleet(tmp_path, [{}]), leading=3).dropna(),
        "float_id",
        "count",
    )
    assert sorted(matches, key=lambda row: -row[1])[:3] == [
        ("M", 1000),
        ("F004", 5),
        ("F009", 5),
    ]
    assert len(matches) < 40


def test_shards_and_filters_may_span_arrow_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "SHARD_READINGS", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    searches = [
        {},
        {"lat_max": 90.0},
        {"lon_min": 172.0, "lon_max": -170.0},
        {"lat_min": 5.0, "lat_max": -5.0},
        {"depth_min": float("nan")},
        {"data_type": "oxygen"},
        *(
            {"float_id": float_id, "end_date": day(2)}
            for float_id in ("M", "F004", "lost", "unknown", "")
        ),
        *(
            {"start_date": day(k), "end_date": day(3), "depth_max": 20.0}
            for k in range(6)
        ),
    ]
    data_dir = write_fleet(tmp_path, searches)
    assert_matches_sql(
        lookups.search_batch(session, data_dir), lookups_sql.SEARCH_BATCH, data_dir
    )


def test_search_handles_timestamps_in_session_timezone_dst_gap(spark, tmp_path):
    in_dst_gap = day(70 + 2.5 / 24)
    after_dst_gap = day(70 + 3.5 / 24)
    data_dir = write_tables(
        tmp_path,
        temperature_data=[
            reading("A", in_dst_gap, 1.0),
            reading("A", after_dst_gap, 2.0),
        ],
        search_requests=[{"data_type": "temperature", "end_date": in_dst_gap}],
    )
    assert collect_sorted_rows(
        lookups.search_batch(spark, data_dir), "readings", "max_value"
    ) == [(1, 1.0)]
