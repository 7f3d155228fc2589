"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    struct,
)

from floatframe.llm.arrays import SLICE_BYTES, bounded_slices
from floatframe.llm.memory import iter_with_memory_release

UNDETERMINED_LANGUAGE = "und"
# Maximum measured size of a table that is broadcast to avoid shuffling full document text.
BESIDE_TEXT_BYTES = 64 * 2**20


def text_or_empty(text: str | Column = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def is_held_out(doc_id: str = "doc_id", n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which must be excluded from training. False for a null id."""
    return (crc32(col(doc_id).cast("string")) % n_folds).eqNullSafe(0)


def select_with_barrier(rows: DataFrame, *kept: str, **columns: Column) -> DataFrame:
    """Select ``kept`` plus the new ``columns``, evaluating each new column only once per row.

    After a plain ``select``, Spark may inline an expression into downstream filters, or into a lambda body, where it
    is evaluated for every array element. A generator acts as an optimization barrier that prevents this.
    """
    return rows.select(
        *kept,
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def map_text_batches(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    text: str | Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded batches of each task's texts, producing one result per text."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[row_slice]
            for texts in iter_with_memory_release(batches)
            for row_slice in bounded_slices(
                pc.binary_length(texts).to_numpy(), slice_bytes
            )
        )

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it in downstream filters.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        text_or_empty(text)
    )
