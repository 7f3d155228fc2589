"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, when


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def map_lookup(lookup_key: Column, mapping: Mapping[str, object]) -> Column:
    """Return the mapped value (a literal or a column) for ``lookup_key``, or null if the key is missing."""
    return coalesce(*[when(lookup_key == key, value) for key, value in mapping.items()])


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into later filters or loops."""
    return explode(array(expr))
