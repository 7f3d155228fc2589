"""Streaming jobs that ingest uploaded CSV and NetCDF files and serve prediction requests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from floatframe.functions.times import utc_now
from floatframe.operators.cache import look_up_requests
from floatframe.operators.cleaning import ImportBatch
from floatframe.operators.fleet import build_float_summaries
from floatframe.operators.requests import rejected_requests
from floatframe.operators.skew import MAX_BROADCAST_BYTES, LookupTable
from floatframe.schemas import PREDICTION_CACHE
from floatframe.sources.loading import filter_pending_files, stage_delivery
from floatframe.sources.maintenance import fill_cache
from floatframe.sources.netcdf import decode_files
from floatframe.sources.netcdf_loading import LOADED_EDITIONS, stage_records
from floatframe.sources.revisions import MergeOnReadTable
from floatframe.sources.store import Store, Transaction
from floatframe.streaming.runner import Inbox, start

FLOAT_INDEX = MergeOnReadTable("float_index", ("float_id",))
ANSWERS = "prediction_answers"
REJECTED_REQUESTS = "rejected_requests"
_INITIAL_FLOATS = "csv_import_known_floats"
_LAST_INHERITED_CACHE_ID = "prediction_answers_inherited_id"


def keep_importing(
    inbox: Inbox, store: Store, lines: Callable[[], DataFrame]
) -> StreamingQuery:
    """Load each file listed in the inbox's ``import_files`` exactly once and record it in the store's import log.

    ``lines`` returns the current table of CSV lines, which must contain all of a file's lines before the file is
    listed. Readings must reference floats that were in the store when this job first ran, so the result is
    independent of arrival order.
    """

    def import_batch(txn: Transaction, files: DataFrame) -> None:
        if not txn.has(_INITIAL_FLOATS):
            txn.replace(_INITIAL_FLOATS, txn.positions().select("float_id").distinct())
        # The range predicate is pushed down to the scan, so a batch does not read the lines of all earlier files.
        min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
        batch = ImportBatch(
            files.dropDuplicates(["file_id"]),
            lines().filter(col("file_id").between(min_id, max_id)),
        )
        stage_delivery(
            txn,
            filter_pending_files(txn, batch),
            fixed_floats=txn.table(_INITIAL_FLOATS),
        )

    return start("csv_import", inbox.stream("import_files"), inbox, store, import_batch)


def keep_ingesting(inbox: Inbox, store: Store) -> StreamingQuery:
    """Ingest the inbox's ``netcdf_files`` and maintain each float's summary and ``loaded_readings`` in FLOAT_INDEX.

    The first batch indexes the whole fleet; later batches reindex only the floats in their files. Summaries are
    recomputed from the tables, so they exclude readings that have been replaced.
    """

    def ingest_batch(txn: Transaction, files: DataFrame) -> None:
        records = decode_files(files)
        stage_records(txn, records)
        tables = [txn.positions(), txn.readings(), LOADED_EDITIONS.read(txn)]
        if FLOAT_INDEX.exists(txn):
            float_ids = records.select("float_id").distinct()
            affected_floats = LookupTable(
                float_ids, ["float_id"], max_bytes=MAX_BROADCAST_BYTES, unique=True
            )
            tables = [
                affected_floats.join(table, "left_semi", ["measurement_date"])
                for table in tables
            ]
        positions, readings, editions = tables
        loaded_counts = editions.groupBy("float_id").agg(
            F.sum("readings").alias("loaded_readings")
        )
        summaries = build_float_summaries(positions, readings).join(
            loaded_counts, "float_id", "left"
        )
        FLOAT_INDEX.revise(txn, summaries.fillna({"loaded_readings": 0}))

    return start(
        FLOAT_INDEX.name, inbox.stream("netcdf_files"), inbox, store, ingest_batch
    )


def keep_answering(
    inbox: Inbox,
    store: Store,
    spots_on: Callable[[dt.date], DataFrame],
    clock: Callable[[], dt.datetime] = utc_now,
) -> StreamingQuery:
    """Serve prediction requests from the cache into ANSWERS, computing and caching any misses first.

    ``spots_on`` returns the ``aggregate_recent_surface_readings`` result for a date and is called once per day. A
    response's ``source`` is ``computed`` whenever this job created its cache entry, so it does not depend on the
    arrival order of identical requests.
    """
    get_surface_aggregates = lru_cache(maxsize=1)(spots_on)

    def serve_requests(txn: Transaction, requests: DataFrame) -> None:
        now = clock()
        if txn.mark(_LAST_INHERITED_CACHE_ID) is None:
            txn.set_mark(_LAST_INHERITED_CACHE_ID, txn.last_id(PREDICTION_CACHE))
        is_preexisting = col("cache_id") <= txn.mark(_LAST_INHERITED_CACHE_ID)
        txn.append(REJECTED_REQUESTS, rejected_requests(requests))
        fill_cache(txn, requests, get_surface_aggregates(now.date()), now)
        cache_hits = look_up_requests(
            requests, txn.table(PREDICTION_CACHE).drop("prediction_data"), now
        )
        responses = cache_hits.select(
            "request_id",
            when(is_preexisting, "cache").otherwise("computed").alias("source"),
            when(is_preexisting, col("cache_id")).alias("cache_id"),
            col("confidence_percentage").alias("confidence"),
            col("model_accuracy").alias("accuracy"),
        )
        txn.append(ANSWERS, responses)

    return start(
        ANSWERS, inbox.stream("prediction_requests"), inbox, store, serve_requests
    )
