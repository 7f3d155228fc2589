"""Filter and paginate reports and readings, ordered newest first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit, max_by, min_by, when

from floatframe.functions.times import DateTimeLike, truncate_to_day, timestamp_literal
from floatframe.operators.readings import filter_by_float_region
from floatframe.operators.sequences import Sequences
from floatframe.operators.skew import LookupTable, explode_range, is_small_input
from floatframe.operators.unions import union_all
from floatframe.schemas import LEVEL_KEY, PARAMETERS

DEFAULT_LIMIT = 1000
# Pages that end within this many rows use a top-k query; deeper pages use a distributed sort.
MAX_TOP_ROWS = 100_000


def _newest_first() -> list[Column]:
    return [desc("measurement_date"), desc("id")]


def filter_reports(
    positions: DataFrame, region: str | None = None, status: str | None = None
) -> DataFrame:
    """Filter reports by exact region and status. Filters that are None or empty are ignored."""
    for column, value in {"ocean_region": region, "status": status}.items():
        if value:
            positions = positions.filter(col(column) == value)
    return positions


def filter_readings(
    readings: DataFrame,
    float_id: str | None = None,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
) -> DataFrame:
    """Filter readings by float and inclusive time range.

    A date without a time is treated as midnight. Filters that are None or empty are ignored.
    """
    timestamp = col("measurement_date")
    always_true = lit(True)
    return readings.filter(
        (col("float_id") == float_id if float_id else always_true)
        & (timestamp >= timestamp_literal(start) if start else always_true)
        & (timestamp <= timestamp_literal(end) if end else always_true)
    )


def _with_running_count(df: DataFrame, weight: Column, min_rows: int) -> DataFrame:
    """Return at least the newest ``min_rows`` rows (all if negative) with ``row_no``, the running sum of ``weight``."""
    if not 0 <= min_rows <= MAX_TOP_ROWS:
        return (
            Sequences.of(df, [], _newest_first()).with_running_sum(row_no=weight).rows()
        )
    if not is_small_input(df):
        df = _prune_to_latest_days(df, min_rows)
    # An unpartitioned window is safe here because the limit bounds its input.
    running_window = Window.orderBy(*_newest_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        df.orderBy(*_newest_first())
        .limit(min_rows)
        .withColumn("row_no", F.sum(weight).over(running_window))
    )


def _prune_to_latest_days(df: DataFrame, min_rows: int) -> DataFrame:
    """Filter to the most recent days that together contain at least ``min_rows`` rows.

    A top-k query reads every column and sends k rows from every split to a single task. Counting by day reads
    only one column and yields a pushdown predicate that lets the scan skip nearly all splits.
    """
    for day, count in (
        df.groupBy(truncate_to_day().alias("day"))
        .count()
        .orderBy(desc("day"))
        .take(min_rows)
    ):
        min_rows -= count
        if min_rows <= 0:
            return df.filter(col("measurement_date") >= timestamp_literal(day))
    return df


def page(df: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Skip the newest ``offset`` rows and return the next ``limit`` (all if negative).

    ``row_no`` is the row number across all pages.
    """
    offset = max(offset, 0)
    end = offset + limit if limit >= 0 else -1
    numbered = _with_running_count(df, lit(1), end).filter(col("row_no") > offset)
    return (numbered.filter(col("row_no") <= end) if limit >= 0 else numbered).select(
        "row_no", *df.columns
    )


def get_region_page(
    readings: DataFrame, positions: DataFrame, region: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the newest readings of floats that reported from ``region``, repeated once per matching report.

    Ranking weights each reading by its repeat count, so only the reading-report pairs on the page are generated.
    """
    repeat_count = col("matching_reports")
    numbered = _with_running_count(
        filter_by_float_region(readings, positions, region), repeat_count, limit
    )
    last_row_no = col("last_copy")
    exploded = explode_range(
        numbered.withColumnRenamed("row_no", "last_copy"),
        first=last_row_no - repeat_count + 1,
        last=least(last_row_no, lit(limit)) if limit >= 0 else last_row_no,
        name="row_no",
    )
    return exploded.select("row_no", *readings.columns, "ocean_region")


def run_batch_lookups(searches: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the newest ``row_limit`` readings within the time range of each single-float search.

    Readings of the requested floats are ranked once. Each search's start and end are sorted with them as boundary
    rows, which converts its time range to a rank range. Cost therefore scales with the output size, even when
    thousands of searches target the float with the most readings.
    """
    series_keys = ["parameter", "float_id"]
    lookups = searches.filter(
        col("data_type").isin(*PARAMETERS) & (col("float_id") != "")
    ).withColumns(
        {
            "parameter": col("data_type"),
            "row_limit": coalesce("row_limit", lit(DEFAULT_LIMIT)),
        }
    )
    requested = LookupTable(lookups.select(*series_keys).distinct(), series_keys).join(
        readings, "left_semi"
    )
    output_cols = ["parameter", "id", *LEVEL_KEY, "value", "quality_flag"]

    def build_bounds(column: str, side: int) -> DataFrame:
        """Build one boundary row per search.

        Side -1 sorts just before readings with the same timestamp and +1 just after. A null (unbounded) boundary
        sorts before or after all readings, respectively.
        """
        return lookups.select(
            *series_keys,
            "row_limit",
            col("search_id").alias("id"),
            col(column).alias("measurement_date"),
            lit(side).alias("side"),
        )

    side = col("side")
    readings_with_bounds = union_all(
        [
            requested.select(*output_cols, lit(0).alias("side")),
            build_bounds("end_date", -1),
            build_bounds("start_date", 1),
        ]
    )
    unbounded_order = when(col("measurement_date").isNull(), side).otherwise(0)
    sort_order = [unbounded_order, desc("measurement_date"), side, desc("id")]
    ranked = (
        Sequences.of(readings_with_bounds, series_keys, sort_order)
        .with_running_sum(rank=(side == 0).cast("long"))
        .rows()
    )

    rank_ranges = (
        ranked.filter(side != 0)
        .groupBy(col("id").alias("search_id"), *series_keys, "row_limit")
        .agg(
            min_by("rank", "side").alias("skipped"),
            max_by("rank", "side").alias("reached"),
        )
    )
    limit_rank = when(col("row_limit") >= 0, col("skipped") + col("row_limit"))
    target_ranks = explode_range(
        rank_ranges, col("skipped") + 1, least("reached", limit_rank), "rank"
    )
    results = target_ranks.join(
        ranked.filter(side == 0).select("rank", *output_cols), [*series_keys, "rank"]
    )
    return results.select(
        "search_id", (col("rank") - col("skipped")).alias("row_no"), *output_cols
    )
