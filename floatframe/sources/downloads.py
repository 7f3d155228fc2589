"""Export each request's history and forecast as a CSV download."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    decode,
    encode,
    from_csv,
    left,
    lit,
    md5,
    posexplode,
    size,
    split,
    struct,
    to_json,
    transform,
)

from floatframe.functions.text import format_fixed_point
from floatframe.operators.forecasts import (
    VALUE_DECIMALS,
    forecast_points,
    history_points,
)
from floatframe.operators.history import SERIES_KEYS
from floatframe.operators.skew import LookupTable, repartition_across_cores
from floatframe.schemas import DATE, DOUBLE, TEXT, record
from floatframe.sources import editions
from floatframe.sources.blobs import read_blobs, write_blobs
from floatframe.workspace import materialize

DOWNLOAD_SCHEMA = record(Date=DATE, Value=DOUBLE, Type=TEXT)


def write_downloads(fitted_df: DataFrame, run_date: dt.date, folder: str) -> str:
    """Publish one ``Date,Value,Type`` file per distinct series and horizon under ``files``; return the edition path.

    Identical requests share a file, named by a hash of the series keys and horizon; the ``index`` table maps each
    request to its file ``name``. Spark's ``partitionBy`` would need a folder per download and commit them
    sequentially, so the CSV content is built as a column and written from the executors.
    """
    digest = md5(to_json(struct(*SERIES_KEYS, "horizon_days")))
    file_name = concat(left(digest, lit(1)), lit("/"), digest, lit(".csv")).alias(
        "name"
    )
    with_history_df = fitted_df.filter(size("history") > 0)
    export_df = materialize(
        with_history_df.select(
            "request_id", file_name, "history", "slope", "horizon_days"
        )
    )

    header = lit(",".join(DOWNLOAD_SCHEMA.names) + "\n")
    lines = [
        _format_csv_lines(history_points(), "Historical"),
        _format_csv_lines(forecast_points(run_date), "Forecast"),
    ]
    content = encode(concat_ws("", header, *lines), "UTF-8")
    index_df = export_df.select("request_id", "name")

    def write_edition(path: str) -> None:
        write_blobs(
            repartition_across_cores(
                export_df.dropDuplicates(["name"]), "name"
            ).withColumn("content", content),
            f"{path}/files",
        )
        index_df.write.parquet(f"{path}/index")

    return editions.publish(
        fitted_df.sparkSession,
        folder,
        write_edition,
        schema=index_df.schema.jsonValue(),
    ).path


def _format_csv_lines(points: Column, point_type: str) -> Column:
    def format_line(point: Column) -> Column:
        value = format_fixed_point(point["value"], VALUE_DECIMALS)
        return concat_ws(
            ",", point["date"].cast("string"), value, lit(f"{point_type}\n")
        )

    return transform(points, format_line)


def get_download_path(spark: SparkSession, folder: str, request_id: int) -> str | None:
    """Return the path of a request's download, or None if nothing was exported for it."""
    edition = editions.get_current_edition(spark, folder)
    entry = _read_index(spark, edition).filter(col("request_id") == request_id).first()
    return f"{edition.path}/files/{entry.name}" if entry else None


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of every request's download."""
    edition = editions.get_current_edition(spark, folder)
    index_df = _read_index(spark, edition)
    blobs_df = read_blobs(
        repartition_across_cores(index_df.select("name").distinct(), "name"),
        f"{edition.path}/files",
    )
    lines_df = blobs_df.select(
        "name",
        posexplode(split(decode("content", "UTF-8"), "\n")).alias("number", "line"),
    )
    parsed_row = from_csv(
        "line", DOWNLOAD_SCHEMA.simpleString(), {"mode": "FAILFAST"}
    ).alias("row")
    parsed_df = (
        lines_df.filter("number > 0 AND line != ''")
        .select("name", parsed_row)
        .select("name", "row.*")
    )
    return (
        LookupTable(parsed_df, ["name"])
        .join(index_df, row_id=["request_id"], weight=100)
        .drop("name")
    )


def _read_index(spark: SparkSession, edition: editions.Edition) -> DataFrame:
    return spark.read.schema(edition.schema).parquet(f"{edition.path}/index")
