"""Joins and per-key selections that keep partitions balanced when keys are skewed."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_keys,
    map_values,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from floatframe.workspace import get_fixed_partition_count, materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row overhead in a hash table, excluding the row's values.
ROW_BYTES = 32
# Caps the broadcast list of hot keys. Any key cut from the list has under 1/4096 of the rows.
MAX_HOT_KEYS = 4096
MAX_SALTS = 16_384
ROWS_PER_SALT = 20_000
SPLIT_BYTES = 128 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided equi-join. The join keys appear once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()],
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class KeySalter:
    """Salts the hot keys of a large table to spread them over many join partitions.

    ``key_counts`` has the key columns and a ``count``. Rows of a hot key are distributed over several salts, and
    matching rows on the other side of the join are replicated once per salt. All other keys get a single salt and are
    not replicated. Salted rows also get the ``carried`` columns of ``key_counts``, which are null unless the key is hot.
    """

    def __init__(
        self,
        key_counts: DataFrame,
        keys: Sequence[str],
        salt: str = "_salt",
        carried: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self.salt = salt
        self._carried = list(carried)
        self.join_keys = [*keys, salt]
        hot_keys = (
            key_counts.filter(col("count") > ROWS_PER_SALT)
            .orderBy(desc("count"), *keys)
            .limit(MAX_HOT_KEYS)
        )
        self._hot = broadcast(
            hot_keys.select(*keys, *carried, self._salts_for_count().alias("_salts"))
        )

    @classmethod
    def on_two_axes(
        cls,
        key_counts: DataFrame,
        keys: Sequence[str],
        fanout_column: str,
        carried: Sequence[str] = (),
    ) -> tuple[KeySalter, KeySalter]:
        """Return one salter for the input rows and one for their matches, given ``fanout_column`` results per row."""
        fanout_counts = key_counts.withColumn("total", col("count")).withColumn(
            "count", col(fanout_column)
        )
        counts_per_salt = fanout_counts.withColumn(
            "count", col("total") / cls._salts_for_count()
        )
        return cls(counts_per_salt, keys), cls(
            fanout_counts, keys, "_second_salt", carried
        )

    def deal(self, rows: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Assign each row a salt by hashing ``row_id``, so the assignment is deterministic across task retries."""
        return self._with_salt(
            rows, pmod(xxhash64(*row_id), coalesce("_salts", lit(1)))
        )

    def repeat(self, rows: DataFrame) -> DataFrame:
        return self._with_salt(rows, self._each_of(coalesce("_salts", lit(1))))

    def repeat_counted(self, rows: DataFrame) -> DataFrame:
        """Replicate rows once per salt like ``repeat``, using their own per-key ``count`` column to avoid a join."""
        return rows.withColumn(self.salt, self._each_of(self._salts_for_count()))

    def deal_or_repeat(
        self, rows: DataFrame, row_id: Sequence[str], condition: Column
    ) -> DataFrame:
        """Assign one salt to each row matching ``condition``, and replicate the other rows once per salt."""
        n_salts = coalesce("_salts", lit(1))
        assigned_salt = when(condition, array(pmod(xxhash64(*row_id), n_salts)))
        return self._with_salt(
            rows, explode(assigned_salt.otherwise(sequence(lit(0), n_salts - 1)))
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(rows, self._hot, self._keys, "left")
        return joined.select(*rows.columns, *self._carried, salt.alias(self.salt))

    @staticmethod
    def _salts_for_count() -> Column:
        return least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))

    @staticmethod
    def _each_of(n_salts: Column) -> Column:
        return explode(sequence(lit(0), n_salts - 1))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(kind, StringType | BinaryType):
        return (coalesce(octet_length(value), lit(0)) + 12).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(8).cast("long"),
        )
    if isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        return _estimate_bytes(map_keys(value), keys_type) + _estimate_bytes(
            map_values(value), values_type
        )
    if isinstance(kind, ArrayType):
        total = aggregate(
            value,
            lit(16).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
        return coalesce(total, lit(0)) + 8
    return lit(8).cast("long")


def _get_broadcast_threshold(spark: SparkSession, max_bytes: int | None) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return max_bytes or MAX_BROADCAST_BYTES
    session_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return (
        session_threshold if session_threshold < 0 else max_bytes or session_threshold
    )


class LookupTable:
    """A lookup table for null-safe joins to rows whose keys may be skewed.

    The table is materialized and its size checked. A small table is broadcast, which avoids shuffling the input
    rows; a large one is joined with the hot keys salted. Adaptive query execution (AQE) is not enough: it decides
    only after shuffling the rows, and cannot split a skewed join whose other side is an aggregate by the same key.

    The size in bytes and ``n_rows`` are measured while the table is written. The broadcast limit is ``max_bytes``,
    else the session's broadcast threshold if explicitly set, else ``MAX_BROADCAST_BYTES``. The table is never
    broadcast if the session disables automatic broadcasts. ``counted_in`` names a column of precomputed row counts
    per key, which avoids an aggregation. A large table with ``unique`` keys uses a shuffled hash join if its size
    per partition is small, so the input rows are streamed instead of sorted.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        counted_in: str | None = None,
        max_bytes: int | None = None,
        unique: bool = False,
    ):
        size_bytes = F.sum(ROW_BYTES + _estimate_bytes(struct("*"), table.schema))
        self.table, metrics = materialize_with_metrics(
            table, rows=count("*"), size=size_bytes
        )
        self.n_rows = metrics["rows"]
        self._keys = list(keys)
        self._counted_in = counted_in
        self.is_small = (metrics["size"] or 0) <= _get_broadcast_threshold(
            table.sparkSession, max_bytes
        )
        n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._is_hashed = (
            unique and (metrics["size"] or 0) <= n_partitions * MAX_BROADCAST_BYTES
        )

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        row_id: Sequence[str] = ("id",),
        weight: int = 1,
    ) -> DataFrame:
        """Join to ``rows``. ``row_id`` identifies rows within a key; ``weight`` is a row's relative downstream cost."""
        if self.is_small:
            distributed = (
                repartition_across_cores(rows, *row_id)
                if weight > 1 and is_small_input(rows)
                else rows
            )
            return join_null_safe(distributed, broadcast(self.table), self._keys, how)
        if self._counted_in:
            key_counts = self.table.select(
                *self._keys, col(self._counted_in).alias("count")
            )
        else:
            key_counts = rows.groupBy(*self._keys).count()
        salter = KeySalter(
            key_counts.withColumn("count", col("count") * weight), self._keys
        )
        salted = salter.deal(rows, row_id)
        replicated = salter.repeat(self.table)
        if self._is_hashed:
            replicated = replicated.hint("shuffle_hash")
        return join_null_safe(salted, replicated, salter.join_keys, how).drop("_salt")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key by ascending ``order_by`` (nulls first), using map-side aggregation."""
    value_columns = [name for name in rows.columns if name not in keys]
    max_row = max_by(struct(*value_columns), struct(*order_by)).alias("_best")
    return (
        rows.groupBy(*keys).agg(max_row).select(*keys, "_best.*").select(*rows.columns)
    )


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key with their ``rank``.

    Spark plans this as a window group limit: every task keeps at most ``k`` rows per key before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def repartition_across_cores(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition to use every core before a step that expands its input, which AQE would size by the input alone."""
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *columns)


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is less than one full input split per core."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        < rows.sparkSession.sparkContext.defaultParallelism * SPLIT_BYTES
    )


def explode_range(
    rows: DataFrame, first: Column, last: Column, name: str, block: int = 4096
) -> DataFrame:
    """Explode the inclusive range ``first`` to ``last`` into column ``name``, distributing long ranges in blocks."""
    blocks = rows.filter(first <= last).withColumn(
        "_from", explode(sequence(first, last, lit(block)))
    )
    block_values = sequence("_from", least(col("_from") + (block - 1), last))
    return (
        repartition_across_cores(blocks, *blocks.columns)
        .withColumn(name, explode(block_values))
        .drop("_from")
    )
