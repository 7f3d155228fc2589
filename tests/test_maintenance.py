"""Tests that jobs which modify the store are idempotent, resumable and leave tables in the expected state."""

import datetime as dt
import json
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from floatframe.operators.cache import with_payload
from floatframe.operators.cleaning import ImportBatch
from floatframe.operators.requests import REQUEST_FIELDS
from floatframe.operators.skew import join_null_safe
from floatframe.plans import cache, fleet, imports, maintenance, predictions_sql
from floatframe.schemas import (
    IMPORT_LOG,
    LEVEL_KEY,
    PARAMETERS,
    PREDICTION_CACHE,
    PREDICTION_RECORD,
    TABLE_BY_DATA_TYPE,
    TABLES,
)
from floatframe.sources.editions import read_published
from floatframe.sources.loading import load_delivery
from floatframe.sources.store import Store, Transaction
from tests.building import day, report, collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows


def test_load_resumes_after_failed_commit_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = Store(spark, awkward_dir)
    batch = ImportBatch(source.table("import_files"), source.table("import_lines"))
    original_commit = Transaction.commit
    should_succeed = iter([True, False])

    def fail_on_second_commit(txn):
        if not next(should_succeed):
            raise ConnectionError
        original_commit(txn)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "commit", fail_on_second_commit)
        load_delivery(source.clone(str(tmp_path)), batch, commits=3)
    store = Store(spark, str(tmp_path))
    assert store.positions().count() > source.positions().count()
    assert store.readings().count() == source.readings().count()

    assert load_delivery(store, batch) == 1
    assert load_delivery(store, batch, commits=3) == 0
    log = store.table(IMPORT_LOG).toPandas()
    assert sorted(log.file_id) == [
        file_id for (file_id,) in collect_sorted_rows(batch.files, "file_id")
    ]
    for data_type, table in TABLE_BY_DATA_TYPE.items():
        ids_before, ids_after = (
            collect_sorted_rows(s.table(table), "id") for s in (source, store)
        )
        assert ids_after[: len(ids_before)] == ids_before
        assert (
            len(set(ids_after))
            == len(ids_after)
            == len(ids_before) + log.rows_imported[log.data_type == data_type].sum()
        )


def test_import_and_report_publishes_latest_temperatures(spark, awkward_dir, tmp_path):
    imports.import_and_report(spark, awkward_dir, str(tmp_path))
    latest_rows = collect_sorted_rows(
        Store(spark, str(tmp_path)).table("temperature_data"), "measurement_date", "id"
    )[-10:]
    assert (
        collect_sorted_rows(
            read_published(spark, f"{tmp_path}/reports/newest_temperatures"),
            "measurement_date",
            "id",
        )
        == latest_rows
    )


def test_upsert_preserves_ids_and_is_idempotent(spark, awkward_dir, tmp_path):
    actions = (
        maintenance.upsert_float_reports(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .action
    )
    after_first_run = Store(spark, str(tmp_path)).positions().toArrow()
    existing_ids = {
        (row.float_id, row.measurement_date): row.id
        for row in sorted(Store(spark, awkward_dir).positions().collect())
    }
    ids = {
        (row["float_id"], row["measurement_date"]): row["id"]
        for row in after_first_run.to_pylist()
    }
    new_ids = {ids[key] for key in ids.keys() - existing_ids.keys()}
    assert existing_ids.items() <= ids.items()
    assert len(new_ids) == (actions == "inserted").sum() > 0
    assert min(new_ids) > max(existing_ids.values())

    maintenance.upsert_float_reports(spark, awkward_dir, str(tmp_path))
    assert_same_rows(Store(spark, str(tmp_path)).positions(), after_first_run)


def test_merge_profile_records_is_idempotent(spark, awkward_dir, tmp_path):
    maintenance.merge_profile_records(spark, awkward_dir, str(tmp_path))
    source = Store(spark, awkward_dir)
    after_first_run = Store(spark, str(tmp_path))
    for parameter in PARAMETERS.values():
        table = after_first_run.table(parameter.table).toPandas()
        assert table.id.is_unique
        assert set(table.quality_flag[table.id > source.last_id(parameter.table)]) == {
            1
        }

    maintenance.merge_profile_records(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        Store(spark, str(tmp_path)).readings(), after_first_run.readings().toArrow()
    )


def test_deduplication_preserves_all_columns(spark, awkward_dir, tmp_path):
    maintenance.deduplicate_readings(spark, awkward_dir, str(tmp_path))
    for parameter in PARAMETERS.values():
        dedup_sql = f"FROM {parameter.table} QUALIFY id = max(id) OVER (PARTITION BY {', '.join(LEVEL_KEY)})"
        assert_matches_sql(
            Store(spark, str(tmp_path)).table(parameter.table), dedup_sql, awkward_dir
        )
    assert collect_sorted_rows(
        maintenance.deduplicate_readings(spark, awkward_dir, str(tmp_path)).agg(
            F.max("copies")
        )
    ) == [(1,)]


def test_clustered_files_are_sorted_and_date_filters_prune_partitions(
    spark, awkward_dir, tmp_path
):
    maintenance.write_clustered(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    for name, sort_keys in {
        "argo_floats": ["ocean_region", "latitude", "longitude"],
        "salinity_data": LEVEL_KEY,
    }.items():
        assert_matches_sql(store.table(name), f"FROM {name}", awkward_dir)
        march_files = store.table(
            name, "2023-03-05", "2023-03-31 23:00:00"
        ).inputFiles()
        assert march_files
        for uri in march_files:
            assert "/month=2023-03-01/" in uri
            table = pq.ParquetFile(urlparse(uri).path).read()
            assert table.column_names == TABLES[name].names
            assert table == table.sort_by(
                [(column, "ascending") for column in sort_keys],
                null_placement="at_start",
            )


def test_retag_regions_persists_new_labels(spark, awkward_dir, tmp_path):
    labels = collect_sorted_rows(
        fleet.retag_regions(spark, awkward_dir, str(tmp_path)), "id", "new_region"
    )
    assert (
        collect_sorted_rows(
            Store(spark, str(tmp_path)).positions(), "id", "ocean_region"
        )
        == labels
    )


def test_stored_predictions_match_reference_sql_and_leave_no_cache_misses(
    spark, awkward_dir, tmp_path
):
    as_of = dt.datetime(2023, 4, 30, 13)
    source = Store(spark, awkward_dir)
    with source.clone(str(tmp_path)).transaction() as txn:
        txn.replace(
            PREDICTION_CACHE, source.table(PREDICTION_CACHE).dropna(subset="expires_at")
        )
    entries_df = cache.store_predictions(spark, awkward_dir, str(tmp_path), as_of)
    assert all(
        list(json.loads(text)) == PREDICTION_RECORD.names
        for (text,) in collect_sorted_rows(entries_df, "prediction_data")
    )
    joined_df = join_null_safe(
        source.table("prediction_requests"), with_payload(entries_df), REQUEST_FIELDS
    )
    assert_matches_sql(
        joined_df.select("request_id", "payload.*"),
        predictions_sql.RUN_PREDICTIONS,
        awkward_dir,
    )

    assert (
        cache.lookup_predictions(spark, str(tmp_path), as_of).where("NOT hit").isEmpty()
    )
    assert cache.store_predictions(spark, awkward_dir, str(tmp_path), as_of).isEmpty()
    assert Store(spark, str(tmp_path)).table(PREDICTION_CACHE).toPandas().id.is_unique


def test_cache_purge_does_not_change_lookup_results(spark, awkward_dir, tmp_path):
    cache.purge_predictions(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        cache.lookup_predictions(spark, str(tmp_path)),
        cache.lookup_predictions(spark, awkward_dir).toArrow(),
    )


def test_job_updates_store_in_place_when_output_equals_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, argo_floats=[report("A", day(0))] * 2)
    maintenance.upsert_float_reports(spark, data_dir, output=data_dir)
    assert collect_sorted_rows(Store(spark, data_dir).positions(), "id") == [(2,)]


def test_payload_is_null_unless_input_is_a_single_json_object(spark):
    # Synthetic test data: one valid JSON object, then objects with trailing content and non-object inputs.
    payloads = [
        '{"type":"x"}',
        '{"type":"x"}],"z":[1',
        '{"type":"x"},{"type":"y"}]',
        '{"type":"x"}]',
        "{},{}",
        "null",
        "",
    ]
    parsed_df = with_payload(
        spark.createDataFrame([(text,) for text in payloads], "prediction_data string")
    )
    assert collect_sorted_rows(
        parsed_df.dropna(subset="payload"), "prediction_data"
    ) == [(payloads[0],)]
