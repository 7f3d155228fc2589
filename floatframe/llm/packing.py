"""Pack tokenized documents into fixed-length training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from floatframe.llm import arrays
from floatframe.llm.byte_bpe import ByteBpe
from floatframe.llm.columns import select_id_and_text

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Number of low bits in a sequence id used for the per-partition counter. The high bits hold the partition id.
SEQUENCE_BITS = 32


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer for one stream. ``counts[level]`` is the number of open windows with exactly ``level`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the fill level where adding a piece minimizes the sum of squared counts, or 0 for a new window.

        Ties go to the highest level. Empty and full windows are excluded from the sum.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        cost_delta = np.where(source_counts > 0, 1.0 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Window]:
        """Add a piece of any length and return the windows it completes."""
        completed = []
        while len(piece.ids) > self.capacity:
            head, piece = piece.split(self.capacity)
            completed.append([head])
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.counts[level] -= 1
        # Copy the slice so a buffered piece does not keep its whole batch in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.capacity:
            return [*completed, window]
        self._windows[level].append(window)
        self.counts[level] += 1
        return completed

    def close(self, max_padding: int) -> list[Window]:
        """Flush all open windows, splitting the least full ones to fill gaps larger than ``max_padding`` in the others."""
        pending = deque(window for windows in self._windows for window in windows)
        self.counts[:] = 0
        self._windows = [[] for _ in range(self.capacity)]
        closed = []
        while pending:
            window = pending.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > max_padding and pending:
                head, remainder = pending[0].pop().split(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            closed.append(window)
        return closed


def _build_piece_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for doc_id, start, doc_tokens, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    if rows:
        *int_columns, ids = zip(*rows)
        column_names = [column.split()[0] for column in PIECE_SCHEMA.split(",")]
        yield pa.record_batch(
            [*(pa.array(column, pa.int64()) for column in int_columns), pa.array(ids)],
            column_names,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    capacity: int = 2048,
    max_padding: int = 16,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and pack each token into exactly one sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian uint32 values. Sequence ids are unique but not consecutive.

    Each partition is packed as a stream in ``doc_id`` order, so there is no shuffle and task retries are deterministic.
    Long documents are first split into full sequences. The remainder goes to the fill level that best balances the
    open window counts. At the end of the partition, or once ``max_open`` windows are open, the least full are split to
    fill gaps larger than ``max_padding``. Set it to ``capacity`` to keep short documents intact at the cost of padding.

    Null or empty text produces only ``end_id``. Duplicate rows are packed separately, a null ``doc_id`` is
    preserved, and empty input produces no pieces.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        encode_cached = arrays.BoundedCache(tokenizer.ids)
        sequence_ids = None
        for batch in arrays.rebatch_by_text_size(batches, arrays.SMALL_SLICE_BYTES):
            sequence_ids = sequence_ids or itertools.count(
                batch["stream"][0].as_py() << SEQUENCE_BITS
            )
            pre_tokens = tokenizer.pre_tokens(batch["text"])
            ids, offsets = arrays.from_lists(
                pre_tokens.concatenated(encode_cached(pre_tokens.distinct))
            )
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE)
            bounds = itertools.pairwise((offsets + np.arange(len(offsets))).tolist())
            completed = []
            for doc_id, (start, stop) in zip(batch["doc_id"].to_pylist(), bounds):
                completed += packer.place(
                    Piece(doc_id, 0, stop - start, ids_with_eos[start:stop])
                )
                if packer.counts.sum() >= max_open:
                    completed += packer.close(max_padding)
            yield from _build_piece_batches(completed, sequence_ids)
        if sequence_ids:
            yield from _build_piece_batches(packer.close(max_padding), sequence_ids)

    sorted_documents = select_id_and_text(documents).sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_documents.withColumn("stream", spark_partition_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Combine pieces into one row per sequence with ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
