"""Tests that merges sort stored data only when necessary, and only in tasks of bounded size."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from floatframe.operators.skew import LookupTable
from floatframe.schemas import DIVE_KEY
from floatframe.sources.store import Store
from tests.building import day, make_dataframe, reading

TABLE = "temperature_data"


def make_merged_store(spark, store_dir):
    """Create a store of unpartitioned readings, where every file spans all months, then upsert one profile."""
    store = Store.create(spark, str(store_dir))
    rows = [reading(f"F{i % 7}", day(i // 4), 1.0) for i in range(360)]
    with store.transaction() as txn:
        txn.append(TABLE, make_dataframe(spark, TABLE, rows).repartition(6))
        txn.merge(
            TABLE,
            make_dataframe(spark, TABLE, [reading("F0", day(0), 2.0, id=361)]),
            DIVE_KEY,
        )
    return store


def read_dives_by_file(store):
    """Return the profile keys of each Parquet file in storage order."""
    tables = [
        pq.ParquetFile(urlparse(uri).path).read(DIVE_KEY)
        for uri in store.table(TABLE).inputFiles()
    ]
    return [list(zip(*table.to_pydict().values())) for table in tables]


def test_initial_merge_sorts_per_month_rather_than_per_input_file(spark, tmp_path):
    keys_by_file = read_dives_by_file(make_merged_store(spark, tmp_path))
    assert sorted(map(len, keys_by_file)) == [4 * 28, 4 * 31, 4 * 31]
    assert all(keys == sorted(keys) for keys in keys_by_file)


def test_large_lookup_table_with_unique_keys_uses_shuffled_hash_join(spark):
    lookup = LookupTable(spark.range(50).toDF("key"), ["key"], max_bytes=1, unique=True)
    joined_df = lookup.join(
        spark.range(1000).withColumn("key", col("id") % 100), "left_anti"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert joined_df.count() == 500


def test_subsequent_merge_does_not_shuffle_or_sort_existing_rows(
    spark, tmp_path, monkeypatch
):
    store = make_merged_store(spark, tmp_path)
    plans = []
    with store.transaction() as txn:
        original_write = txn._write_months

        def write_spy(name, df):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return original_write(name, df)

        monkeypatch.setattr(txn, "_write_months", write_spy)
        txn.merge(
            TABLE,
            make_dataframe(spark, TABLE, [reading("F1", day(0), 3.0, id=362)]),
            DIVE_KEY,
        )
    (rewrite_plan,) = [plan for plan in plans if "parquet" in plan]
    assert "Sort" not in rewrite_plan and "Rebalance" not in rewrite_plan
    assert tuple(
        store.table(TABLE).agg(count("*"), F.sum("temperature_celsius")).first()
    ) == (360, 363.0)
    assert all(keys == sorted(keys) for keys in read_dives_by_file(store))
