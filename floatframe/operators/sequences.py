"""Window calculations over ordered groups of any size.

A standard window sends a whole group to one task. Here the rows are range-partitioned by key and order, which splits
a large group into consecutive partitions (slices), and windows run within each slice. State carried over from
preceding slices (their last value or sums) comes from a summary with one row per key and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from floatframe.operators.skew import join_null_safe
from floatframe.workspace import materialize


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Chain the window calculations, then call ``rows()`` for the result."""

    sliced: DataFrame
    keys: tuple[str, ...]
    slices: int
    in_place: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
    ) -> Sequences:
        """Range-partition and sort ``df``. ``order_by`` should be unique per key so duplicates can span slices too.

        Range bounds are sampled, so the slices are materialized to give every consumer the same partitioning.
        """
        ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        indexed = ordered.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        sliced = materialize(indexed)
        return cls(sliced, tuple(keys), sliced.rdd.getNumPartitions())

    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice", "_place")

    def with_columns(self, **columns: Column) -> Sequences:
        return replace(self, sliced=self.sliced.withColumns(columns))

    def with_previous(self, **values: Column) -> Sequences:
        """Add the previous row's values (lag), or null for the first row of each key."""
        window = self._within_slice()
        return self._across_slices(
            values,
            summarise=lambda value: max_by(value, "_place"),
            carry=last,
            combine=lambda value, carried: when(
                row_number().over(window) == 1, carried
            ).otherwise(lag(value).over(window)),
        )

    def with_last_known(self, **values: Column) -> Sequences:
        """Add the last non-null values up to and including the current row (forward fill)."""
        window = self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        return self._across_slices(
            values,
            summarise=lambda value: max_by(
                value, when(value.isNotNull(), col("_place"))
            ),
            carry=lambda name: last(name, ignorenulls=True),
            combine=lambda value, carried: coalesce(
                last(value, ignorenulls=True).over(window), carried
            ),
        )

    def with_running_sum(self, **terms: Column) -> Sequences:
        """Add cumulative sums that include the current row. Null terms count as 0."""
        return self._with_sums(terms, last_row=0)

    def with_sum_before(self, **terms: Column) -> Sequences:
        """Add cumulative sums that exclude the current row."""
        return self._with_sums(terms, last_row=-1)

    def _with_sums(self, terms: dict[str, Column], last_row: int) -> Sequences:
        window = self._within_slice().rowsBetween(Window.unboundedPreceding, last_row)
        return self._across_slices(
            terms,
            summarise=F.sum,
            carry=F.sum,
            combine=lambda term, carried: zeroifnull(carried)
            + zeroifnull(F.sum(term).over(window)),
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy("_place")

    def _across_slices(
        self,
        values: dict[str, Column],
        summarise: Callable[[Column], Column],
        carry: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Sequences:
        if self.slices <= 1:
            return self.with_columns(
                **{name: combine(value, lit(None)) for name, value in values.items()}
            )
        slice_keys = [*self.keys, "_slice"]
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_aliases = {name: f"_carried_{name}" for name in values}
        summaries = self.sliced.groupBy(*slice_keys).agg(
            *[summarise(values[name]).alias(name) for name in values]
        )
        carry_state = summaries.select(
            *slice_keys,
            count("*").over(preceding).alias("_slices_before"),
            *[
                carry(name).over(preceding).alias(alias)
                for name, alias in carry_aliases.items()
            ],
        ).filter(col("_slices_before") > 0)
        # Use one task per slice; hash partitioning would assign several slices to some tasks and leave others idle.
        df = (
            self.sliced
            if self.in_place
            else self.sliced.repartitionById(self.slices, "_slice")
        )
        # Only a slice's first key can continue from an earlier slice, so the broadcast has at most one row per slice.
        joined = join_null_safe(df, broadcast(carry_state), slice_keys, "left")
        results = {
            name: combine(values[name], col(alias))
            for name, alias in carry_aliases.items()
        }
        combined = joined.withColumns(results).drop(
            "_slices_before", *carry_aliases.values()
        )
        return replace(self, sliced=combined, in_place=True)


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str | Column], after: int
) -> DataFrame:
    """Add a sequential ``id`` in the given order, starting at ``after + 1``."""
    numbered = Sequences.of(df, [], order_by).with_running_sum(id=lit(1)).rows()
    return numbered.withColumn("id", col("id") + after)
