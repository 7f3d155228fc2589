"""Per-document token counts, computed by tokenizing each distinct pre-token in the corpus once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from floatframe.llm import arrays
from floatframe.llm.byte_bpe import ByteBpe
from floatframe.llm.columns import select_id_and_text, map_text_batches
from floatframe.workspace import materialize

# Overhead per broadcast pre-token, in addition to its own bytes.
ENTRY_BYTES = 16


def count_pre_token_pieces(texts_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return each distinct ``pre_token`` with its occurrence count (``uses``) and token count (``pieces``)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            pre_tokens = tokenizer.pre_tokens(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct.cast(pa.string()),
                    "uses": np.bincount(pre_tokens.codes),
                }
            )

    def count_pieces(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pc.list_value_length(tokenizer.ids(pre_tokens)) for pre_tokens in slices
        )

    batch_counts_df = texts_df.select("text").mapInArrow(
        count_occurrences, "pre_token string, uses long"
    )
    vocab_df = batch_counts_df.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return vocab_df.withColumn(
        "pieces", map_text_batches(count_pieces, "pre_token", "int")
    )


def _collect_frequent_pre_tokens(vocab_df: DataFrame, max_bytes: int) -> pa.Table:
    """Bucket pre-tokens by log2 of occurrences per byte, and collect the top buckets that fit in ``max_bytes``."""
    entry_size = octet_length("pre_token") + ENTRY_BYTES
    bucket = floor(log2(col("uses") / entry_size))
    bucket_sizes = sorted(
        vocab_df.groupBy(bucket).agg(F.sum(entry_size)).collect(), reverse=True
    )
    cumulative_sizes = np.cumsum([size for _, size in bucket_sizes])
    selected_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(bucket_sizes, cumulative_sizes)
        if total <= max_bytes
    ]
    return (
        vocab_df.filter(bucket.isin(selected_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _join_frequent_pre_tokens(
    texts_df: DataFrame, tokenizer: ByteBpe, frequent_pre_tokens: pa.Table
) -> DataFrame:
    """Return each document's token count from ``frequent_pre_tokens``, and the frequencies of its other pre-tokens."""
    lookup_keys = (
        frequent_pre_tokens["pre_token"].combine_chunks().cast(pa.large_string())
    )
    piece_counts = np.append(frequent_pre_tokens["pieces"].to_numpy(), np.int32(0))

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches):
            pre_tokens, frequencies = tokenizer.pre_tokens(batch["text"]).frequencies()
            lookup_indices = (
                pc.index_in(pre_tokens.distinct, lookup_keys)
                .fill_null(len(lookup_keys))
                .to_numpy()[pre_tokens.codes]
            )
            rare_indices = np.flatnonzero(lookup_indices == len(lookup_keys))
            entries = [
                pre_tokens.distinct.take(pre_tokens.codes[rare_indices]).cast(
                    pa.string()
                ),
                frequencies[rare_indices],
            ]
            entries = pa.StructArray.from_arrays(entries, ["pre_token", "frequency"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "tokens": arrays.row_sums(
                        frequencies * piece_counts[lookup_indices], pre_tokens.offsets
                    ),
                    "rare": arrays.to_lists(
                        entries, np.searchsorted(rare_indices, pre_tokens.offsets)
                    ),
                }
            )

    schema = "doc_id long, n_bytes long, tokens long, rare array<struct<pre_token: string, frequency: long>>"
    return texts_df.mapInArrow(join_batches, schema)


def count_tokens(
    documents_df: DataFrame, tokenizer: ByteBpe, broadcast_bytes: int = 8 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without building per-document token ids.

    BPE merges run once per distinct pre-token in the corpus, and the piece counts are joined to each document's
    pre-token frequencies. The most frequent pre-tokens, which would be hot keys, are broadcast up to
    ``broadcast_bytes`` and joined map-side. Only the rare ones are shuffled. This limit does not affect the result.

    Null or empty text has zero bytes and tokens, and long text is not truncated. Duplicate rows and rows with null ids
    each get their own output row. Empty input returns no rows.
    """
    texts_df = select_id_and_text(documents_df)
    vocab_df = materialize(count_pre_token_pieces(texts_df, tokenizer))
    partial_counts_df = _join_frequent_pre_tokens(
        texts_df, tokenizer, _collect_frequent_pre_tokens(vocab_df, broadcast_bytes)
    )
    partial_counts_df = materialize(
        partial_counts_df.withColumn("row", monotonically_increasing_id())
    )
    rare_df = partial_counts_df.select("row", inline("rare")).join(
        vocab_df, "pre_token"
    )
    rare_counts_df = rare_df.groupBy("row").agg(
        F.sum(col("frequency") * col("pieces")).alias("rest")
    )
    n_tokens = col("tokens") + coalesce("rest", lit(0))
    return partial_counts_df.join(rare_counts_df, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
