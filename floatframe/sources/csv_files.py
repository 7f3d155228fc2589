"""Read CSV files into an import batch."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from floatframe.functions.csv_cells import has_unclosed_quote
from floatframe.functions.times import timestamp_literal, utc_now, to_utc_ntz
from floatframe.operators.cleaning import ImportBatch
from floatframe.operators.sequences import Sequences
from floatframe.operators.skew import LookupTable
from floatframe.operators.unions import union_all
from floatframe.schemas import INPUT_TABLES, TABLE_BY_DATA_TYPE
from floatframe.sources import files
from floatframe.workspace import materialize

MAX_RECORD_LINES = 100_000
_BYTE_ORDER_MARK = "\ufeff"


def read_csv_delivery(
    spark: SparkSession, paths: Mapping[str, str], tag_regions: bool = False
) -> ImportBatch:
    """Build an import batch from one file, folder or glob per data type. Each file keeps its own header.

    A file is identified by its type, path, size and modification time. A path that yields no lines is recorded
    as a missing file. Large files are read in parallel splits. A quoted field may span lines and splits; a quote that
    is not closed within MAX_RECORD_LINES makes its file malformed.
    """
    if unknown_types := sorted(set(paths) - set(TABLE_BY_DATA_TYPE)):
        raise ValueError(
            f"unknown data type {unknown_types[0]!r}; choose from {', '.join(TABLE_BY_DATA_TYPE)}"
        )
    paths_df = spark.createDataFrame(
        pa.table({"data_type": list(paths), "file_name": list(paths.values())})
    )
    manifest_df = paths_df.withColumns(
        {
            "file_id": xxhash64("data_type", "file_name"),
            "header_line": lit(None).cast("string"),
            "received_at": timestamp_literal(utc_now()),
        }
    )
    lines_df = spark.createDataFrame([], INPUT_TABLES["import_lines"])
    if text_dfs := [
        _read_text(spark, data_type, path)
        for data_type, path in paths.items()
        if files.has_glob_matches(spark, path)
    ]:
        headers_df, lines_df = _split_headers_and_records(
            materialize(union_all(text_dfs))
        )
        manifest_df = headers_df.unionByName(
            manifest_df.join(
                headers_df.select("data_type").distinct(), "data_type", "left_anti"
            )
        )
    return ImportBatch(
        materialize(manifest_df.withColumn("tag_regions", lit(tag_regions))),
        lines_df,
        loose_times=True,
    )


def _read_text(spark: SparkSession, data_type: str, path: str) -> DataFrame:
    """Read one row per line, preserving line endings because they are part of the value in quoted fields."""
    metadata = col("_metadata")
    file_id_cols = (
        lit(data_type),
        metadata["file_path"],
        metadata["file_size"],
        metadata["file_modification_time"],
    )
    terminated_line = concat("value", lit("\n"))
    lines = when(
        col("value").contains("\r"), split(terminated_line, r"(?<=\r)(?!\n)")
    ).otherwise(array(terminated_line))
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        xxhash64(*file_id_cols).alias("file_id"),
        metadata["file_path"].alias("file_name"),
        lit(data_type).alias("data_type"),
        to_utc_ntz(metadata["file_modification_time"]).alias("received_at"),
        metadata["file_block_start"].alias("split"),
        explode(lines).alias("line_text"),
    )
    return text_df.withColumn("place", monotonically_increasing_id())


def _strip_line_ending() -> Column:
    return rtrim("line_text", lit("\r\n"))


def _split_headers_and_records(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return file headers and line-numbered records. ``place`` is consecutive within a split, so lines need no sort."""
    file_cols = ["file_id", "file_name", "data_type", "received_at"]
    splits_df = text_df.groupBy(*file_cols, "split").agg(
        count("*").alias("lines"),
        F.min("place").alias("first_place"),
        F.min(when(_strip_line_ending() != "", col("place"))).alias("first_filled"),
        bool_or(has_unclosed_quote(col("line_text"))).alias("spans_lines"),
    )
    file_window = Window.partitionBy("file_id")
    offset = (
        F.sum("lines").over(file_window.orderBy("split"))
        - col("lines")
        - col("first_place")
    )
    file_adjustments = {
        "shift": col("shift")
        - F.min(col("first_filled") + col("shift")).over(file_window),
        "spans_lines": bool_or("spans_lines").over(file_window),
    }
    offset_lookup = LookupTable(
        splits_df.withColumn("shift", offset).withColumns(file_adjustments),
        ["file_id", "split"],
        "lines",
    )

    joined_df = offset_lookup.join(
        text_df.select("file_id", "split", "place", "line_text"), row_id=["place"]
    )
    lines_df = joined_df.select(
        "file_id",
        (col("place") + col("shift")).alias("line_no"),
        "line_text",
        "spans_lines",
    )
    if not offset_lookup.table.filter("spans_lines").isEmpty():
        lines_df = union_all(
            [
                lines_df.filter("NOT spans_lines"),
                materialize(_merge_multiline_records(lines_df.filter("spans_lines"))),
            ]
        )
    is_unclosed = has_unclosed_quote(col("line_text")).alias("unclosed")
    records_df = lines_df.select(
        "file_id", "line_no", _strip_line_ending().alias("line_text"), is_unclosed
    )

    header = regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "").alias(
        "header_line"
    )
    headers_df = (
        offset_lookup.table.select(*file_cols)
        .distinct()
        .join(records_df.filter("line_no = 0"), "file_id")
    )
    return headers_df.select(*file_cols, header), records_df.filter(
        "line_no > 0 OR unclosed"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Append each line that starts inside a quoted field to the previous line.

    Each line sets, preserves or toggles the quote state. The state can therefore be derived from the last line that
    set it and the number of toggles since, both of which can be carried across partitions.
    """
    opens_quote = col("opens")
    stays_open = col("stays_open")
    flagged_df = lines_df.withColumns(
        {
            "opens": has_unclosed_quote(col("line_text")).cast("long"),
            "stays_open": has_unclosed_quote(concat(lit('"'), "line_text")).cast(
                "long"
            ),
        }
    )
    record_lines_df = (
        Sequences.of(flagged_df, ["file_id"], ["line_no"])
        .with_running_sum(flips=(opens_quote > stays_open).cast("long"))
        .with_last_known(
            fixed=when(opens_quote == stays_open, opens_quote + col("flips"))
        )
        .with_previous(continues=(zeroifnull("fixed") + col("flips")) % 2 == 1)
        .with_last_known(
            record=when(~col("continues").eqNullSafe(True), col("line_no"))
        )
        .rows()
    )
    # A record truncated here ends with an unclosed quote, so its file is rejected.
    truncated_df = record_lines_df.filter(
        col("line_no") - col("record") < MAX_RECORD_LINES
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], ""
    )
    return (
        truncated_df.groupBy("file_id", "record")
        .agg(record_text.alias("line_text"))
        .withColumnRenamed("record", "line_no")
    )
