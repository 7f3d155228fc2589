"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "words",
    "label",
    "count",
    "digest",
    "start",
    "score",
    "n_shingles",
    "cell",
    "_salt",
    "a.b",
)
EDGE_CASE_FRAGMENTS = (
    *(" ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\0", "▁"),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "l",
        "d",
        "a",
        "The",
        "1",
        "٣",
        "!",
        "#",
        "é",
        "É",
        "\u0301",
        "漢",
        "😀",
        "\U0001fae0",
    ),
    *("<|endoftext|>", "<|end", "oftext|>", "<s>"),
)
edge_case_texts = strategies.lists(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS) | strategies.text(max_size=2)
).map("".join)


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re mi so lu ka no pe"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Covers null, empty, blank and very long texts, a very long word, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(4, 60_000)),
    (5, "ab" * 3000 + " " * 3000),
    (6, "It's twice <|endoftext|>  here: naïve 漢字\n"),
    (6, "It's twice <|endoftext|>  here: naïve 漢字\n"),
    (None, "without an id"),
    (-8, "12345 !?"),
]


def table(rows: Iterable[Sequence], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def with_conflicting_columns(spark: SparkSession, arrow_table: pa.Table) -> DataFrame:
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows of ``doc_id``, ``text`` and optionally ``lang``."""
    return table(rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(spark, make_document_table(rows))


def write_data_folder(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
    )
    return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
