from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from floatframe.schemas import DIVE_KEY, POSITIONS, TABLES
from floatframe.sources import editions, revisions
from floatframe.sources.store import Store
from floatframe.workspace import (
    new_temp_path,
    get_checkpoint_dir,
    with_default_settings,
)
from tests.building import (
    day,
    make_dataframe,
    report,
    collect_sorted_rows,
    write_tables,
)


def reports(spark, *float_ids, first_id=1, latitude=0.0):
    rows = [
        report(float_id, day(0), latitude, id=row_id)
        for row_id, float_id in enumerate(float_ids, first_id)
    ]
    return make_dataframe(spark, POSITIONS, rows)


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "a store, 100% new"))


def test_unloaded_table_is_empty_but_unknown_table_or_path_raises(
    spark, store, tmp_path
):
    assert store.positions().schema == TABLES[POSITIONS]
    assert store.positions().isEmpty()
    with pytest.raises(KeyError):
        store.table("nitrate_data")
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "mistyped"))


def test_changes_are_invisible_until_committed(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append(POSITIONS, reports(spark, "lost"))
        assert txn.positions().count() == 1
        raise ZeroDivisionError
    with store.transaction() as txn:
        txn.append(POSITIONS, reports(spark, "kept"))
        assert Store(spark, store.root).positions().isEmpty()
    assert collect_sorted_rows(Store(spark, store.root).positions(), "float_id") == [
        ("kept",)
    ]


def test_commit_from_stale_snapshot_is_rejected(spark, store):
    stale_txn = Store(spark, store.root).begin()
    with store.transaction() as txn:
        txn.set_mark("winner", 1)
    with pytest.raises(FileExistsError):
        stale_txn.commit()
    assert Store(spark, store.root).mark("winner") == 1


def test_modifying_clone_leaves_source_unchanged(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source", argo_floats=[report("A", day(0)), report("B", day(0))]
    )
    contents_before = {path: path.read_bytes() for path in Path(source_dir).rglob("*")}
    clone = Store(spark, source_dir).clone(str(tmp_path / "clone"))
    with clone.transaction() as txn:
        txn.merge(POSITIONS, reports(spark, "A", latitude=9.0), ["float_id"])
    assert collect_sorted_rows(
        Store(spark, source_dir).clone(clone.root).positions(), "float_id", "latitude"
    ) == [
        ("A", 9.0),
        ("B", 0.0),
    ]
    assert {
        path: path.read_bytes() for path in Path(source_dir).rglob("*")
    } == contents_before


def test_merge_rewrites_only_directories_with_matching_keys(spark, store):
    with store.transaction() as txn:
        unaffected_files = set(
            txn.append(POSITIONS, reports(spark, "A", "B")).inputFiles()
        )
        affected_files = set(
            txn.append(
                POSITIONS, reports(spark, "C", "C", "D", first_id=3)
            ).inputFiles()
        )
        txn.merge(POSITIONS, reports(spark, "C", "E", first_id=6), ["float_id"])
    assert collect_sorted_rows(store.positions(), "id", "float_id") == [
        (1, "A"),
        (2, "B"),
        (5, "D"),
        (6, "C"),
        (7, "E"),
    ]
    current_files = set(store.positions().inputFiles())
    assert unaffected_files <= current_files
    assert not affected_files & current_files
    assert {Path(directory).name for directory in store.unused_folders()} == {
        Path(file).parent.name for file in affected_files
    }


def test_merging_one_dive_rewrites_one_month_and_preserves_partition_pruning(
    spark, store
):
    with store.transaction() as txn:
        txn.rearrange(
            POSITIONS,
            make_dataframe(
                spark, POSITIONS, [report("A", day(10 * n)) for n in range(9)]
            ),
        )
        files_before = set(txn.positions().inputFiles())
        txn.merge(
            POSITIONS,
            make_dataframe(spark, POSITIONS, [report("A", day(40), 9.0, id=50)]),
            DIVE_KEY,
        )
    february_df = store.table(POSITIONS, "2023-02-01", "2023-02-28")
    assert collect_sorted_rows(february_df, "id", "latitude") == [(6, 0.0), (50, 9.0)]
    assert all(
        "month=2023-02-01" in file
        for file in files_before ^ set(store.positions().inputFiles())
    )


def test_revision_appends_only_upserted_rows_and_compaction_preserves_data(
    spark, store, monkeypatch
):
    monkeypatch.setattr(revisions, "COMPACT_EVERY", 2)
    table = revisions.MergeOnReadTable("numbers", ("id",))
    with store.transaction() as txn:
        for value, num_rows in enumerate([50, 4, 3, 2, 1]):
            table.revise(txn, spark.range(num_rows).withColumn("value", lit(value)))
    assert collect_sorted_rows(table.read(store)) == [
        (key, max(4 - key, 0)) for key in range(50)
    ]
    assert collect_sorted_rows(table.read(store, wanted=spark.range(2, 3))) == [(2, 2)]
    assert store.table("numbers").count() == 4


def test_default_settings_do_not_modify_original_session(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    df = with_default_settings(spark.range(3), {key: "1"})
    assert (
        df._jdf.sparkSession().conf().get(key),
        spark.conf.get(key, None),
        df.count(),
    ) == ("1", None, 3)


def test_recorded_last_id_persists_after_row_is_deleted(spark, store):
    with store.transaction() as txn:
        txn.append(POSITIONS, reports(spark, "A", "B", first_id=40))
        assert txn.last_id(POSITIONS) == 41
        txn.replace(POSITIONS, reports(spark, "A"))
    assert Store(spark, store.root).last_id(POSITIONS) == 41


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    editions.publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        editions.publish_table(
            spark.range(5).filter(raise_error("stopped").isNull()), str(tmp_path)
        )
    assert editions.read_published(spark, str(tmp_path)).count() == 2
    assert editions.publish_table(spark.range(3), str(tmp_path)).count() == 3


def test_temp_path_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_temp_path(spark, "trial").startswith(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
