"""64-bit word shingle hashes, and per-document counts of shingles shared with other documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from floatframe.llm import arrays
from floatframe.workspace import get_fixed_partition_count

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_BUCKET = 2**21
# Sentinels in serialized buckets: the hash of a shingle known to be shared, and the doc id for "multiple documents".
KNOWN_SHARED, SEVERAL = 0, np.iinfo(np.int64).min


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingle hashes. A text under ``shingle_size`` words is hashed whole."""
    words = arrays.split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(
        arrays.hash_texts(words.distinct)[words.codes],
        np.repeat(words.offsets[1:], shingle_size),
        0,
    )
    hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for i in range(shingle_size):
        hashes += padded[i : i + len(hashes)]
        hashes ^= hashes >> np.uint64(29)
        hashes *= HASH_MULTIPLIER
    starts = words.offsets[:-1] + shingle_size * np.arange(len(lengths))
    stops = starts + np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    return [
        arrays.sorted_distinct(hashes[start:stop].view(np.int64))
        for start, stop in zip(starts, stops)
    ]


def fingerprint_shingle_sets(
    texts_df: DataFrame, shingle_size: int, with_shingles: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set and, optionally, ``shingles``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], shingle_size)
            sizes = list(map(len, sets))
            fingerprints = list(map(xxhash.xxh3_128_digest, sets))
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
            }
            if with_shingles:
                columns["shingles"] = arrays.to_lists(
                    np.concatenate(sets), arrays.lengths_to_offsets(sizes)
                )
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_shingles long, fingerprint binary"
        + ", shingles array<long>" * with_shingles
    )
    return texts_df.mapInArrow(fingerprint_batches, schema)


def _serialize_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column's values into bytes, with one row per bucket. A row per entry would be several times larger."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_offsets = arrays.run_offsets(bucket_ids[order])
    serialized = {
        "bucket": pa.array(bucket_ids[order[bucket_offsets[:-1]]], pa.int64())
    }
    for name, values in columns.items():
        packed = arrays.from_bytes(
            values[order].view(np.uint8), bucket_offsets * values.itemsize
        )
        serialized[name] = packed.cast(pa.binary())
    return pa.record_batch(serialized)


def _deserialize_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([arrays.to_bytes(chunk)[0] for chunk in column.chunks]).view(
        dtype
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pc.is_in(values, pa.array(duplicates)).to_numpy(zero_copy_only=False)


def count_shared_shingles(
    texts_df: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return ``n_shared``, an upper bound on the number of shingles each ``doc_id`` shares with other rows.

    Zero counts are omitted. This is the only step that shuffles every shingle, so each is reduced to a bucket id and
    a 32-bit hash; collisions can only increase a count. A shingle duplicated within a batch is sent once, so even one
    that appears in every document does not skew its bucket.
    """
    num_buckets = max(
        get_fixed_partition_count(texts_df.sparkSession),
        math.ceil(total_shingles / SHINGLES_PER_BUCKET),
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            sets = shingle_sets(batch["text"], shingle_size)
            shingles = np.concatenate(sets)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))
            shared_indices = np.flatnonzero(_duplicate_mask(shingles))
            shared_shingles = arrays.sorted_distinct(shingles[shared_indices])
            shingles = np.append(shingles, shared_shingles)
            doc_ids = np.append(doc_ids, np.full(len(shared_shingles), SEVERAL))
            hashes = shingles.astype(np.uint32)
            bucket_keys = shingles.view(np.uint64) >> np.uint64(32)
            hashes[shared_indices], bucket_keys[shared_indices] = (
                KNOWN_SHARED,
                arrays.splitmix64(doc_ids[shared_indices].view(np.uint64)),
            )
            yield _serialize_buckets(
                bucket_keys.astype(np.uint32) % np.uint32(num_buckets),
                marks=hashes,
                holders=doc_ids,
            )

    def count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        hashes = _deserialize_column(bucket["marks"], np.uint32)
        doc_ids = _deserialize_column(bucket["holders"], np.int64)
        doc_ids, counts = np.unique(
            doc_ids[(hashes == KNOWN_SHARED) | _duplicate_mask(hashes)],
            return_counts=True,
        )
        bucket_ids = arrays.splitmix64(doc_ids.view(np.uint64)) % np.uint64(num_buckets)
        return pa.table(_serialize_buckets(bucket_ids, holders=doc_ids, counts=counts))

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        doc_ids, codes = np.unique(
            _deserialize_column(bucket["holders"], np.int64), return_inverse=True
        )
        counts = np.bincount(codes, _deserialize_column(bucket["counts"], np.int64))
        return pa.table({"doc_id": doc_ids, "n_shared": counts.astype(np.int64)})

    bucketed_df = texts_df.mapInArrow(
        bucket_shingles, "bucket long, marks binary, holders binary"
    )
    partial_counts_df = bucketed_df.groupBy("bucket").applyInArrow(
        count_shared_in_bucket, "bucket long, holders binary, counts binary"
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        sum_partial_counts, "doc_id long, n_shared long"
    )
