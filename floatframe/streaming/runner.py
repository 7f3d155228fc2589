"""Shared streaming utilities: file sources, exactly-once commits to a store, and backfills from stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.streaming import StreamingQuery

from floatframe.operators.readings import stack_readings
from floatframe.schemas import PARAMETERS, TABLES
from floatframe.sources import files
from floatframe.sources.store import Snapshot, Store, Transaction
from floatframe.workspace import (
    run_concurrently,
    get_fixed_partition_count,
    with_default_settings,
)

# No job drops late rows, so state grows with the data and must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory for incoming Parquet files, with one subdirectory per table.

    Jobs process the available files and stop, unless ``every`` sets a trigger interval such as ``"1 minute"``. A
    backlog is processed in micro-batches of about ``batch_bytes`` per table.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    batch_bytes: int | None = 64 * 2**30

    def stream(self, table: str) -> DataFrame:
        files.make_folder(self.spark, f"{self.folder}/{table}")
        rate_limit = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        reader = self.spark.readStream.schema(TABLES[table]).options(
            recursiveFileLookup=True, **rate_limit
        )
        return reader.parquet(f"{self.folder}/{table}")

    def readings(self) -> DataFrame:
        return stack_readings(
            {
                name: self.stream(parameter.table)
                for name, parameter in PARAMETERS.items()
            }
        )

    def deliver(self, table: str, df: DataFrame, name: str) -> None:
        """Publish ``df`` atomically via a staging directory, unless a delivery called ``name`` already exists."""
        path = f"{self.folder}/{table}/{name}"
        staging_path = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        if not files.exists(self.spark, path):
            df.write.parquet(staging_path)
            files.make_folder(self.spark, f"{self.folder}/{table}")
            files.rename(self.spark, staging_path, path)


def start(
    name: str,
    stream: DataFrame,
    inbox: Inbox,
    store: Store,
    apply_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the job ``name``, applying each micro-batch of ``stream`` to the store in one transaction.

    The batch ID is committed with the batch's changes. If Spark replays a committed batch after a restart, its
    writes are skipped, which gives exactly-once semantics.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.mark(name)
        if last_committed_id is not None and batch_id <= last_committed_id:
            # The batch must still be computed, or Spark's state store would miss its updates.
            batch.write.format("noop").mode("append").save()
            return
        with store.transaction() as txn:
            apply_batch(txn, batch)
            txn.set_mark(name, batch_id)

    trigger = {"processingTime": inbox.every} if inbox.every else {"availableNow": True}
    state_partitions = {
        "spark.sql.shuffle.partitions": str(get_fixed_partition_count(store.spark))
    }
    writer = with_default_settings(
        stream, STATE_SETTINGS | state_partitions
    ).writeStream.foreachBatch(commit_batch)
    return (
        writer.outputMode(output_mode)
        .trigger(**trigger)
        .start(checkpointLocation=f"{store.root}/_streams/{name}")
    )


def aggregate_with_is_new(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys`` for update mode, setting ``is_new`` in the batch where a key first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicate keys map-side before the shuffle. The state holds
    each key's first and last batch ID, so a replayed batch produces the same result.
    """

    def get_batch_id(rows: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
        )

    with_batch_id = stream.withColumn(
        "_batch", arrow_udf(get_batch_id, "long")(lit(True))
    )
    return with_batch_id.groupBy(*keys).agg(
        (F.min("_batch") == F.max("_batch")).alias("is_new"), *aggregates
    )


def replay(
    source: Snapshot,
    tables: Sequence[str],
    inbox: Inbox,
    start_query: Callable[[], StreamingQuery],
    batches: int = 3,
) -> None:
    """Backfill a streaming job from stored tables, split into ``batches`` ascending ID ranges.

    The job stops after each range and resumes from its checkpoint for the next. Rerunning a backfill
    delivers only the missing ranges.
    """
    id_cols = {table: col(TABLES[table].names[0]) for table in tables}

    def get_id_range(table: str) -> tuple[int, int]:
        min_id, max_id = (
            source.table(table)
            .agg(F.min(id_cols[table]), F.max(id_cols[table]))
            .first()
        )
        return min_id or 0, max_id or 0

    id_ranges = dict(zip(tables, run_concurrently(source.spark, get_id_range, tables)))

    def deliver_batch(table: str, batch_index: int) -> None:
        min_id, max_id = id_ranges[table]
        start_id, stop_id = (
            min_id + (max_id + 1 - min_id) * i // batches
            for i in (batch_index, batch_index + 1)
        )
        batch = source.table(table).filter(
            id_cols[table].between(start_id, stop_id - 1)
        )
        inbox.deliver(table, batch, f"backfill-{batch_index + 1}-of-{batches}")

    for batch_index in range(batches):
        run_concurrently(
            source.spark, partial(deliver_batch, batch_index=batch_index), tables
        )
        start_query().awaitTermination()
