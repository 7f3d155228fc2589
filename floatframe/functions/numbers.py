"""Rounding, array sums and mergeable statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    covar_pop,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up in floating point, which is several times faster than ``round``'s conversion to decimal."""
    scale = float(10**decimals)
    # Doubles above 2**52 have no fractional part, and larger values would overflow floor's 64-bit result.
    return when(
        F.abs(value) < 2**52 / scale, floor(value * scale + 0.5) / scale
    ).otherwise(value)


def array_sum(
    array: Column, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    return aggregate(array, lit(0.0), lambda acc, x: acc + transform(x))


def pooled_stddev(count: Column, total: Column, variance: Column) -> Column:
    """Combine per-group counts, sums and population variances into the overall sample standard deviation.

    The between-group term is computed from covariances, which Spark accumulates around running means. This
    avoids the catastrophic cancellation of the naive sum-of-squares formula.
    """
    mean = total / count
    grand_mean = F.sum(total) / F.sum(count)
    ss_between = F.count(count) * (
        covar_pop(total, mean) - grand_mean * covar_pop(count, mean)
    )
    return sqrt(
        try_divide(
            F.sum(count * variance) + greatest(ss_between, lit(0.0)), F.sum(count) - 1
        )
    )
