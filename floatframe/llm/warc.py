"""Write WARC files with revisit records for duplicate payloads, and read intact records even from corrupt files."""

from __future__ import annotations

import itertools
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    sha2,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floatframe.llm import warc_format
from floatframe.llm.arrays import SLICE_BYTES
from floatframe.llm.columns import BESIDE_TEXT_BYTES, text_or_empty
from floatframe.llm.warc_format import CorruptRange, WarcRecord
from floatframe.operators.skew import LookupTable
from floatframe.sources.blobs import resolve_arrow_file_system, write_blobs
from floatframe.workspace import materialize

PAGE_ID_HEADER = "WARC-Page-ID"
# The WARC 1.1 profile URI for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
# Approximate size of an entry, excluding its payload.
ENTRY_BYTES = 1024


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _target_uri(url: str, page_id: int | None) -> str:
    quoted = quote(url, safe=string.punctuation)
    return (
        quoted
        if 0 < len(quoted) <= warc_format.MAX_HEADER_BYTES // 2
        else f"urn:page:{page_id}"
    )


def _build_page_record(page: dict, date: str, compression_level: int) -> bytes:
    page_id = page["page_id"]
    digest = page["digest"]
    original_id = page["original"]
    is_revisit = original_id is not None and original_id != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"], page_id),
        PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = HTTP_HEADER.format(len(page["payload"])).encode()
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
    return warc_format.build_gzip_record(
        headers, block if is_revisit else block + page["payload"], compression_level
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    target_file_bytes: int = 32 * 2**20,
    compression_level: int = 1,
) -> int:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to ``output_dir``, and return the number of files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as the
    response and the others as revisit records. Each record is a separate gzip member. Files are named by partition and
    written atomically, so a retried task overwrites its own output. Use a new directory for each call.

    Null html is treated as empty. A url that is null, empty or too long for a header becomes ``urn:page:<id>``, and
    characters not allowed in a header are percent-encoded. Duplicate rows produce duplicate records, and empty input
    writes no files.
    """
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages_df.select(
        "page_id", text_or_empty("url").alias("url"), payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", sha2("payload", 256))
    original_id = F.min(when(length("payload") >= min_revisit_bytes, col("page_id")))
    duplicates_df = (
        payloads_df.groupBy("digest")
        .agg(original_id.alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    joined_df = LookupTable(
        duplicates_df, ["digest"], "copies", BESIDE_TEXT_BYTES
    ).join(payloads_df, "left", ["page_id"])

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for file_index, first_page in enumerate(pages):
            content = bytearray()
            for page in itertools.chain([first_page], pages):
                content += _build_page_record(page, date, compression_level)
                if len(content) >= target_file_bytes:
                    break
            yield pa.record_batch(
                {
                    "name": [f"part-{first_page['part']:05}-{file_index:05}.warc.gz"],
                    "content": [content],
                }
            )

    sorted_df = joined_df.sortWithinPartitions("page_id", "digest", "url").withColumn(
        "part", spark_partition_id()
    )
    return write_blobs(
        sorted_df.mapInArrow(build_files, "name string, content binary"), output_dir
    )


def _to_entry(path: str, result: WarcRecord | CorruptRange) -> dict:
    location = {"path": path, "offset": result.offset, "length": result.length}
    if isinstance(result, CorruptRange):
        return location | {"problem": result.problem}
    return location | {
        "record_type": result.headers["warc-type"],
        "record_id": result.headers["warc-record-id"],
        "refers_to_id": result.headers.get("warc-refers-to"),
        "url": result.headers.get("warc-target-uri"),
        "headers": list(result.headers.items()),
        "payload": result.payload,
    }


def _batch_entries(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += ENTRY_BYTES + len(entry.get("payload", b""))
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, ENTRY_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, ENTRY_SCHEMA)


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 256 * 2**20
) -> DataFrame:
    """Read plain or gzipped WARC files from a directory or glob, with a row per intact record or corrupt byte range.

    Every row has the ``path``, ``offset`` and ``length`` of its bytes. A corrupt range adds only the failed check in
    ``problem``, so ``where("problem IS NOT NULL")`` selects the quarantine log. A record has ``record_type``,
    ``record_id``, ``refers_to_id``, ``url``, all ``headers`` keyed by lowercase name, and its ``payload``.

    Validation covers the gzip checksum, version line, required headers, length and block digest. A record or gzip
    member larger than ``max_record_bytes`` is also quarantined. Each file is streamed by a single task. An empty file
    or directory produces no rows.
    """

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                file_system, file_path = resolve_arrow_file_system(uri)
                with file_system.open_input_file(file_path) as file:
                    results = warc_format.scan_file(file, file.size(), max_record_bytes)
                    yield from _batch_entries(
                        _to_entry(uri, result) for result in results
                    )

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select("path").mapInArrow(
        scan_files, from_arrow_schema(ENTRY_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record that each revisit refers to.

    The struct is null for non-revisit rows and when the referenced record is missing. The input is materialized so that
    the archives are scanned only once; select just the columns you need before calling this.
    """
    records_df = materialize(records_df.drop("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit)
    non_revisits_df = records_df.where(~is_revisit)
    targets_df = non_revisits_df.select(
        col("record_id").alias("refers_to_id"), struct(*columns).alias("original")
    )
    referenced_df = targets_df.join(
        revisits_df.select("refers_to_id").distinct(), "refers_to_id", "left_semi"
    )
    originals = LookupTable(
        referenced_df.groupBy("refers_to_id").agg(F.min("original").alias("original")),
        ["refers_to_id"],
    )
    return non_revisits_df.unionByName(
        originals.join(revisits_df, "left", ["record_id"]), allowMissingColumns=True
    )
