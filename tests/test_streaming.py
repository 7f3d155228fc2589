"""Tests for streaming jobs with late data, duplicate rows and failure recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from floatframe.plans import streams, streams_sql
from floatframe.schemas import IMPORT_LOG, POSITIONS, PREDICTION_CACHE
from floatframe.sources import files
from floatframe.sources.store import Store, Transaction
from floatframe.streaming import fleet, intake, readings
from floatframe.streaming.runner import Inbox
from tests.building import (
    day,
    make_dataframe,
    reading,
    report,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql


class StreamingJobHarness:
    """Runs a job until the inbox is drained, reopening the store each time to simulate a process restart."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.inbox = Inbox(spark, f"{folder}/inbox")
        self.deliveries = 0

    def store(self):
        return Store.create(self.spark, f"{self.folder}/store")

    def run(self, job, *args, **tables):
        self.deliveries += 1
        for table, rows in tables.items():
            self.inbox.deliver(
                table, make_dataframe(self.spark, table, rows), str(self.deliveries)
            )
        job(self.inbox, self.store(), *args).awaitTermination()


@pytest.fixture
def harness(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.mark.parametrize("committed", [False, True])
def test_batch_failing_before_or_after_commit_is_applied_exactly_once(
    spark, harness, monkeypatch, committed
):
    job_with_args = (
        readings.keep_daily_surface,
        make_dataframe(spark, POSITIONS, [report("A", day(0), ocean_region="Sea")]),
    )
    first = reading("A", day(1), 10.0)
    second = reading("A", day(1), 20.0)
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if committed:
            original_commit(transaction)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", failing_commit)
        harness.run(*job_with_args, oxygen_data=[first, first])
    harness.run(*job_with_args, oxygen_data=[first, second])
    assert collect_sorted_rows(
        harness.store().table(readings.DAILY_SURFACE), "readings", "mean_value"
    ) == [(2, 15.0)]


def test_latest_activity_waits_for_first_report_and_is_not_overwritten_by_late_reports(
    harness,
):
    harness.run(fleet.keep_latest_activity, salinity_data=[reading("A", day(9), 35.0)])
    assert fleet.LATEST_ACTIVITY.read(harness.store()).isEmpty()
    harness.run(fleet.keep_latest_activity, argo_floats=[report("A", day(5), 5.0)])
    harness.run(
        fleet.keep_latest_activity,
        argo_floats=[report("A", day(1), 1.0, id=99, status="old")],
    )
    latest_df = fleet.LATEST_ACTIVITY.read(harness.store())
    assert collect_sorted_rows(
        latest_df, "latitude", "status", "latest_salinity_date"
    ) == [(5.0, None, day(9))]


def test_late_report_merges_two_sessions(harness):
    def collect_sessions():
        return collect_sorted_rows(fleet.REPORTING_SESSIONS.read(harness.store()))

    harness.run(
        fleet.keep_reporting_sessions,
        argo_floats=[report("A", day(0)), report("A", day(30)), report("B", day(0))],
    )
    assert len(collect_sessions()) == 3
    harness.run(fleet.keep_reporting_sessions, argo_floats=[report("A", day(15))])
    assert collect_sessions() == [("A", day(0), day(30), 3), ("B", day(0), day(0), 1)]


def test_polling_job_picks_up_new_files(spark, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox", every="1 second")
    store = Store.create(spark, f"{tmp_path}/store")
    query = fleet.keep_regional_activity(inbox, store, window_days=1)
    try:
        for name in ("first", "second"):
            inbox.deliver(
                POSITIONS,
                make_dataframe(spark, POSITIONS, [report("A", day(0.5))]),
                name,
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        store.table(fleet.REGIONAL_ACTIVITY), "window_start", "reports", "floats"
    ) == [(day(0).date(), 2, 1)]


def test_import_deduplicates_files_and_treats_new_floats_as_unknown(spark, harness):
    def make_file_event(file_id, data_type, header):
        return {
            "file_id": file_id,
            "file_name": "x",
            "data_type": data_type,
            "header_line": header,
            "received_at": day(0),
        }

    positions_event = make_file_event(
        1, "floats", "float_id,measurement_date,latitude,longitude"
    )
    oxygen_event = make_file_event(
        2, "oxygen", "float_id,measurement_date,oxygen_mg_per_l,depth_meters"
    )
    lines_df = make_dataframe(
        spark, "import_lines", [{"line_no": 1, "line_text": "A,2023-01-01,1,2"}] * 2
    )
    harness.run(
        intake.keep_importing,
        lambda: lines_df,
        import_files=[positions_event, positions_event],
    )
    harness.run(
        intake.keep_importing,
        lambda: lines_df,
        import_files=[positions_event, oxygen_event],
    )
    assert collect_sorted_rows(
        harness.store().table(IMPORT_LOG), "file_id", "outcome"
    ) == [(1, "imported"), (2, "unknown_float")]
    assert (
        harness.store().positions().count(),
        harness.store().readings().count(),
    ) == (1, 0)


def test_identical_requests_across_batches_are_computed_once(spark, tmp_path):
    request = {
        "prediction_type": "oxygen",
        "time_range": "7days",
        "ocean_region": "arctic",
    }
    folder = write_tables(
        tmp_path / "tables",
        prediction_requests=[request, request | {"time_range": "soon"}, request],
    )
    predictions_df = streams.stream_predictions(spark, folder, f"{tmp_path}/store")
    store = Store(spark, f"{tmp_path}/store")
    assert collect_sorted_rows(predictions_df, "request_id", "source") == [
        (1, "computed"),
        (3, "computed"),
    ]
    assert collect_sorted_rows(
        store.table(intake.REJECTED_REQUESTS), "request_id", "reject_reason"
    ) == [(2, "range")]
    assert store.table(PREDICTION_CACHE).count() == 1


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        sessions_df = streams.stream_reporting_sessions(
            spark, awkward_dir, str(tmp_path)
        )
        assert Store(spark, str(tmp_path)).mark(fleet.REPORTING_SESSIONS.name) == 2
        assert_matches_sql(
            sessions_df, streams_sql.STREAM_REPORTING_SESSIONS, awkward_dir
        )


def test_interrupted_delivery_is_not_visible_and_retries_are_idempotent(
    spark, harness, monkeypatch
):
    positions_df = make_dataframe(spark, POSITIONS, [report("A", day(0))])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *args: 1 / 0)
        harness.inbox.deliver(POSITIONS, positions_df, "only")
    for _ in range(2):
        harness.inbox.deliver(POSITIONS, positions_df, "only")
    assert (
        spark.read.parquet(
            f"{harness.inbox.folder}/{POSITIONS}", recursiveFileLookup=True
        ).count()
        == 1
    )


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/inbox", batch_bytes=1)
    store = Store.create(spark, f"{tmp_path}/store")
    for delivery_id in range(2):
        inbox.deliver(
            POSITIONS,
            make_dataframe(spark, POSITIONS, [report("A", day(0.5))]),
            str(delivery_id),
        )
    fleet.keep_regional_activity(inbox, store, window_days=1).awaitTermination()
    assert store.mark(fleet.REGIONAL_ACTIVITY) == 1
    assert collect_sorted_rows(
        store.table(fleet.REGIONAL_ACTIVITY), "reports", "floats"
    ) == [(2, 1)]
