"""Test that skewed keys are distributed, task retries are idempotent, and plans avoid extra scans and shuffles."""

import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lag,
    lit,
    nullif,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from floatframe.archive import Archive
from floatframe.operators import matchups, skew
from floatframe.operators.locate import locate_readings
from floatframe.operators.lookups import page
from floatframe.operators.sequences import Sequences, with_sequential_ids
from floatframe.operators.tagging import tag_with_boxes
from floatframe.plans import dashboards, fleet, lookups, tracks, tracks_sql
from floatframe.schemas import POSITIONS
from floatframe.sources.blobs import write_blobs
from floatframe.sources.store import Store
from tests.building import (
    day,
    make_dataframe,
    reading,
    report,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(strained):
    """Return a skewed DataFrame in which 90% of the rows share one key."""
    return strained.range(4000).withColumn(
        "key", when(col("id") % 10 == 0, col("id") % 70).otherwise(33)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(strained, lopsided, how):
    df = lopsided.withColumn("key", nullif("key", lit(33)))
    lookup_df = strained.createDataFrame(
        [(None, "a"), (None, "b"), (10, "c"), (99, "d")], "key long, label string"
    )
    assert collect_sorted_rows(
        skew.LookupTable(lookup_df, ["key"]).join(df, how)
    ) == collect_sorted_rows(skew.join_null_safe(df, lookup_df, ["key"], how))


def test_salted_lookup_distributes_hot_key(lopsided):
    counts_df = lopsided.groupBy("key").count()
    assert max_partition_fraction(lopsided.join(counts_df, "key")) > 0.9
    assert (
        max_partition_fraction(
            skew.LookupTable(counts_df, ["key"], counted_in="count").join(lopsided)
        )
        < 0.6
    )


def _is_broadcast(lookup):
    return (
        "_salt"
        not in lookup.join(lookup.table.select("id"))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_lookup_is_broadcast_only_within_max_bytes(spark):
    def make_lookup(label_length):
        label = array(struct(repeat(lit("x"), label_length).alias("text")))
        return skew.LookupTable(
            spark.range(10).withColumn("label", label), ["id"], max_bytes=5000
        )

    assert (_is_broadcast(make_lookup(10)), _is_broadcast(make_lookup(1000))) == (
        True,
        False,
    )
    assert make_lookup(10).n_rows == 10


def test_lookup_respects_configured_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert [
        _is_broadcast(skew.LookupTable(session.range(num_rows), ["id"]))
        for num_rows in (5, 500)
    ] == [True, False]


def test_locate_readings_distributes_duplicates_across_partitions(strained):
    duplicates_df = make_dataframe(
        strained, "oxygen_data", [reading("A", day(1), 7.0)] * 500
    )
    located_df = locate_readings(
        duplicates_df,
        make_dataframe(strained, POSITIONS, [report("A", day(0), 3.0)] * 500),
    )
    assert collect_sorted_rows(located_df.groupBy("report_id").count()) == [(500, 500)]
    assert max_partition_fraction(located_df) < 0.7


def test_sequences_split_hot_key_and_match_window_functions(lopsided):
    nullable_id = when(col("id") % 7 > 0, col("id"))
    sequences = Sequences.of(lopsided, ["key"], [desc("id")])
    assert max_partition_fraction(sequences.sliced) < 0.5
    with_totals = sequences.with_previous(before=nullable_id).with_running_sum(
        total=col("before")
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = lopsided.withColumn(
        "before", lag(nullable_id).over(window)
    ).withColumns(
        {
            "total": zeroifnull(F.sum("before").over(window)),
            "n": row_number().over(window) - 1,
        }
    )
    assert collect_sorted_rows(
        with_totals.with_sum_before(n=lit(1)).rows()
    ) == collect_sorted_rows(expected_df)


def test_new_ids_are_consecutive_across_slices(lopsided):
    numbered_df = with_sequential_ids(
        lopsided.withColumnRenamed("id", "old"), ["old"], after=100
    )
    assert collect_sorted_rows(numbered_df, "old", "id") == [
        (n, n + 101) for n in range(4000)
    ]


def test_long_range_is_exploded_across_partitions(strained):
    ranges_df = strained.createDataFrame([(1, 1000), (5, 4)], "first long, last long")
    exploded_df = skew.explode_range(
        ranges_df, col("first"), col("last"), "n", block=30
    )
    assert collect_sorted_rows(exploded_df, "n") == [(n,) for n in range(1, 1001)]
    assert max_partition_fraction(exploded_df) < 0.6


@pytest.mark.parametrize(
    ("limit", "offset"), [(1, 0), (7, 3), (10, 0), (60, 0), (0, 0)]
)
def test_large_table_pagination_returns_latest_rows_first(strained, limit, offset):
    reports_df = make_dataframe(
        strained, POSITIONS, [report("A", day(n / 5)) for n in range(50)]
    )
    expected = [(row_no, 51 - row_no) for row_no in range(1, 51)][
        offset : offset + limit
    ]
    assert (
        collect_sorted_rows(page(reports_df, limit, offset), "row_no", "id") == expected
    )


def fail_first_attempt(df):
    """Return the same rows, but make each task fail on its first attempt after emitting all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_tasks_assign_ids_and_write_rows_exactly_once(strained, tmp_path):
    numbered_df = with_sequential_ids(
        fail_first_attempt(strained.range(500).toDF("old")), ["old"], after=0
    )
    with Store.create(strained, str(tmp_path)).transaction() as txn:
        stored_df = txn.append("numbers", fail_first_attempt(numbered_df))
    assert collect_sorted_rows(stored_df) == [(n, n + 1) for n in range(500)]


def test_retried_tasks_write_complete_files(spark, tmp_path):
    write_blobs(
        fail_first_attempt(
            spark.range(20).selectExpr("string(id) name", "binary('text') content")
        ),
        str(tmp_path),
    )
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        str(n): "text" for n in range(20)
    }


def test_tagging_with_few_boxes_does_not_shuffle_positions(spark, sample_dir):
    store = Store(spark, sample_dir)
    assert "ShuffleQueryStage" not in get_final_plan(
        tag_with_boxes(store.positions(), store.table("region_boxes"))
    )


def test_pagination_uses_top_k_and_predicate_pushdown(spark, sample_dir):
    plan = get_final_plan(
        lookups.recent_measurements(spark, sample_dir, parameters=["oxygen"])
    )
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(measurement_date", plan)


def test_float_statistics_prunes_unused_columns(spark, sample_dir):
    plan = get_final_plan(fleet.float_statistics(spark, sample_dir))
    assert "ReadSchema: struct<ocean_region:string,status:string>" in plan


def test_locate_measurements_scans_positions_once_without_single_partition_stage(
    strained, sample_dir
):
    plan = get_final_plan(lookups.locate_measurements(strained, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*latitude", plan)) == 1
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


def test_latest_reports_use_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 6, Partial",
        get_final_plan(tracks.forecast_trajectory(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "job", ["measurement_statistics", "compare_profiles", "grid_summary"]
)
def test_summaries_of_located_readings_scan_each_table_once(spark, sample_dir, job):
    assert (
        get_final_plan(getattr(dashboards, job)(spark, sample_dir)).count("FileScan")
        == 4
    )


def test_single_report_join_fanout_is_distributed_across_partitions(strained, tmp_path):
    profile = [reading("A", day(0), float(depth), float(depth)) for depth in range(60)]
    tables = dict.fromkeys(
        ("temperature_data", "salinity_data", "oxygen_data"), profile
    )
    data_dir = write_tables(tmp_path, argo_floats=[report("A", day(0))], **tables)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MAX_SALTS", 200)
        for df in (
            fleet.recent_data(strained, data_dir),
            Archive(Store(strained, data_dir)).views()["recent_data"],
        ):
            assert df.count() == 60**3 and max_partition_fraction(df) < 0.5


@pytest.mark.parametrize("temperatures", [0, 1])
def test_report_is_distributed_by_its_longest_profile(strained, tmp_path, temperatures):
    profile = [reading("A", day(0), float(depth), float(depth)) for depth in range(60)]
    tables = {
        "temperature_data": profile[:temperatures],
        "salinity_data": profile[:3],
        "oxygen_data": profile,
    }
    df = fleet.recent_data(
        strained, write_tables(tmp_path, argo_floats=[report("A", day(0))], **tables)
    )
    assert (
        df.count() == df.distinct().count() == 180 and max_partition_fraction(df) < 0.7
    )


def _make_neighbouring_floats(num_reports, days):
    """Build reports for two floats about 1 km apart, one stationary and one with random position jitter."""
    jitter = np.random.default_rng(0).normal(0, 0.0005, (num_reports, 2)).tolist()
    fixed_reports = [
        report("fixed", day(days * n / num_reports), 10.0, 80.0)
        for n in range(num_reports)
    ]
    return fixed_reports + [
        report("loose", day(days * n / num_reports), 10.009 + dlat, 80 + dlon)
        for n, (dlat, dlon) in enumerate(jitter)
    ]


def test_dense_matchups_are_exact_with_few_candidates_per_report(
    spark, tmp_path, monkeypatch
):
    original_candidates = matchups._candidates
    candidate_counts = []

    def candidates_spy(*args):
        pairs_df = original_candidates(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    for name, value in {
        "_candidates": candidates_spy,
        "CUBE_PARTIES": 6,
        "LEAF_FIXES": 32,
    }.items():
        monkeypatch.setattr(matchups, name, value)
    data_dir = write_tables(
        tmp_path, argo_floats=_make_neighbouring_floats(500, days=20)
    )
    assert_matches_sql(
        tracks.float_matchups(spark, data_dir), tracks_sql.FLOAT_MATCHUPS, data_dir
    )
    assert (
        matchups.find_closest_matches(
            make_dataframe(spark, POSITIONS, _make_neighbouring_floats(50_000, days=4))
        ).count()
        == 100_000
    )
    assert candidate_counts[0] < 40 * 1000 and candidate_counts[1] < 40 * 100_000
