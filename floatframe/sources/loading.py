"""Load CSV deliveries into a store. Loads are idempotent and atomic per file."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from floatframe.functions.regions import OCEAN_BOXES, RegionBox
from floatframe.functions.times import timestamp_literal, utc_now
from floatframe.operators.cleaning import (
    ImportBatch,
    validate_files,
    parse_lines,
    with_tagged_regions,
)
from floatframe.operators.sequences import Sequences
from floatframe.operators.skew import LookupTable
from floatframe.schemas import FLOATS, IMPORT_LOG, TABLE_BY_DATA_TYPE
from floatframe.session import CODEGEN_SETTINGS
from floatframe.sources.store import Snapshot, Store, Transaction
from floatframe.workspace import run_concurrently, materialize, with_default_settings


class LoadResult(NamedTuple):
    """The load report and the appended rows, keyed by data type."""

    report: DataFrame
    appended: dict[str, DataFrame]


def stage_delivery(
    txn: Transaction,
    delivery: ImportBatch,
    data_types: Sequence[str] | None = None,
    fixed_floats: DataFrame | None = None,
    boxes: Sequence[RegionBox] = OCEAN_BOXES,
    loaded_at: dt.datetime | None = None,
) -> LoadResult:
    """Validate the files (filtered to ``data_types``, if given), then append the accepted rows and the load report.

    Position files are considered first: a reading may reference a stored float or one added by this delivery. With
    ``fixed_floats``, it must reference one of those instead. IDs increase with arrival time and line number.
    """
    if data_types is not None:
        delivery = delivery.only(col("data_type").isin(list(data_types)))
    parsed_df = materialize(
        with_default_settings(
            parse_lines(delivery).drop("line_text", "identifiable"), CODEGEN_SETTINGS
        )
    )
    known_floats_df = txn.positions() if fixed_floats is None else fixed_floats
    validation_df = validate_files(
        delivery.files,
        parsed_df,
        known_floats_df,
        admit_new_floats=fixed_floats is None,
    )

    # Each accepted file reserves an ID range covering its line span, so IDs are assigned without sorting the lines.
    line_span = col("last_line") - col("first_line") + 1
    files_by_arrival = Sequences.of(
        validation_df, ["data_type"], ["received_at", "file_id"]
    )
    id_ranges_df = (
        files_by_arrival.with_running_sum(ids_so_far=line_span)
        .rows()
        .filter(col("rows_imported") > 0)
    )
    id_offsets_df = id_ranges_df.select(
        "file_id", (col("ids_so_far") - col("last_line")).alias("id_shift")
    )
    accepted_df = LookupTable(id_offsets_df, ["file_id"]).join(
        parsed_df.filter(col("drop_reason").isNull()), row_id=["line_no"]
    )
    tagged_df = with_tagged_regions(accepted_df, boxes)
    now = timestamp_literal(loaded_at or utc_now())

    def append_rows(name: str) -> DataFrame:
        if name == IMPORT_LOG:
            return txn.append(
                name, files_by_arrival.rows().withColumn("loaded_at", now)
            )
        table = TABLE_BY_DATA_TYPE[name]
        new_id = col("line_no") + col("id_shift") + txn.last_id(table)
        new_rows_df = tagged_df.filter(col("data_type") == name)
        return txn.append(
            table,
            new_rows_df.withColumns(
                {"id": new_id, "created_at": now, "updated_at": now}
            ),
        )

    types_to_load = list(data_types or TABLE_BY_DATA_TYPE)
    report_df, *appended_dfs = run_concurrently(
        txn.spark, append_rows, [IMPORT_LOG, *types_to_load]
    )
    return LoadResult(report_df, dict(zip(types_to_load, appended_dfs)))


def filter_pending_files(store: Snapshot, delivery: ImportBatch) -> ImportBatch:
    """Filter the delivery to files that are not yet in the import log."""
    if not store.has(IMPORT_LOG):
        return delivery
    return replace(
        delivery,
        files=materialize(
            delivery.files.join(store.table(IMPORT_LOG), "file_id", "left_anti")
        ),
    )


def split_delivery(delivery: ImportBatch, num_batches: int) -> list[ImportBatch]:
    """Split a delivery into batches. Positions come first, so loading them in order is equivalent to a single load."""
    if num_batches == 1:
        return [delivery]
    is_position = col("data_type") == FLOATS
    bucket = pmod(xxhash64("file_id"), num_batches - 1)
    return [
        delivery.only(is_position),
        *(delivery.only(~is_position & (bucket == i)) for i in range(num_batches - 1)),
    ]


def load_delivery(
    store: Store,
    delivery: ImportBatch,
    commits: int = 1,
    boxes: Sequence[RegionBox] = OCEAN_BOXES,
) -> int:
    """Load the files that have not been processed yet, and return the number of commits made.

    With more ``commits``, less work is lost on interruption. Call this again to resume from the last commit.
    """
    commit_count = 0
    for batch in split_delivery(delivery, commits):
        pending_batch = filter_pending_files(store, batch)
        if not pending_batch.files.isEmpty():
            with store.transaction() as txn:
                stage_delivery(txn, pending_batch, boxes=boxes)
            commit_count += 1
    return commit_count
