"""Approximate distinct counts of floats and profiles over any date range, from daily HyperLogLog sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    xxhash64,
)

from floatframe.functions.times import truncate_to_day
from floatframe.schemas import DIVE_KEY, PROFILE_KEY

# 2**14 registers: a standard error of 0.8%, in at most 16 kB per sketch.
SKETCH_BITS = 14


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Return the exact reading count and HLL sketches of floats and profiles for each parameter and day."""
    profile_counts = readings.groupBy(*PROFILE_KEY).count()
    return profile_counts.groupBy("parameter", truncate_to_day().alias("day")).agg(
        F.sum("count").alias("readings"),
        # Hash first, because the sketch would ignore an empty id.
        hll_sketch_agg(xxhash64("float_id"), SKETCH_BITS).alias("floats"),
        hll_sketch_agg(xxhash64(*DIVE_KEY), SKETCH_BITS).alias("profiles"),
    )


def _estimate_aggregates() -> list[Column]:
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("floats", "profiles")
    ]
    return [F.sum("readings").alias("readings"), *estimates]


def estimate_counts_between(
    sketches: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Estimate distinct counts per parameter over an inclusive date range."""
    return (
        sketches.filter(col("day").between(start_date, end_date))
        .groupBy("parameter")
        .agg(*_estimate_aggregates())
    )


def estimate_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per parameter by day, by month and overall."""
    starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("parameter", "level", "period_start")
        .agg(*_estimate_aggregates())
    )
