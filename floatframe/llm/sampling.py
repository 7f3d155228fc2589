"""Training samples with a hard bound on their size."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

MAX_LABELS = 500
HASH_BITS = 53
BUCKETS_PER_HALVING = 32
# Fixed per-row overhead, so that a byte budget also bounds the number of rows.
ROW_BYTES = 64


def balanced_sample(df: DataFrame, key: str, weight: Column, budget: int) -> DataFrame:
    """Return a stratified sample with a total weight of at most ``budget``, split equally across ``label`` values.

    Rows are hashed on ``key`` into buckets of geometrically decreasing size. Only the bucket totals are collected, and
    each label takes the buckets that fit, smallest first. The sample is therefore independent of partitioning, no input
    rows are shuffled, and a heavily duplicated key only inflates its own bucket.
    """
    uniform = (shiftrightunsigned(xxhash64(key), 64 - HASH_BITS) + 1) / 2**HASH_BITS
    bucketed_df = df.filter(col("label").isNotNull()).withColumn(
        "lot", floor(-BUCKETS_PER_HALVING * log2(uniform))
    )
    max_buckets = MAX_LABELS * (HASH_BITS * BUCKETS_PER_HALVING + 1)
    bucket_totals = (
        bucketed_df.groupBy("label", "lot")
        .agg(F.sum(weight).alias("weight"))
        .limit(max_buckets + 1)
        .toArrow()
    )
    num_labels = len(bucket_totals["label"].unique())
    if num_labels > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    weight_by_label, selected_buckets = Counter(), []
    for bucket in bucket_totals.sort_by([("lot", "descending")]).to_pylist():
        if (weight_by_label[bucket["label"]] + bucket["weight"]) * num_labels <= budget:
            weight_by_label[bucket["label"]] += bucket["weight"]
            selected_buckets.append(bucket)
    if not selected_buckets:
        return df.limit(0)
    selected_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_buckets, bucket_totals.schema)
    )
    return bucketed_df.join(
        broadcast(selected_df), ["label", "lot"], "left_semi"
    ).select(*df.columns)


def collect_texts(labelled_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a sorted sample of up to ``max_bytes`` of distinct ``label`` and untruncated ``text`` pairs."""
    sample_df = balanced_sample(
        labelled_df.select("label", "text"),
        "text",
        octet_length("text") + ROW_BYTES,
        max_bytes,
    )
    deduplicated = (
        sample_df.toArrow().group_by(["label", "text"], use_threads=False).aggregate([])
    )
    return deduplicated.sort_by([("label", "ascending"), ("text", "ascending")])
