"""Merge-on-read tables for streaming upserts, with write cost proportional to the changed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank

from floatframe.operators.skew import LookupTable
from floatframe.sources.store import Snapshot, Transaction

COMPACT_EVERY = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that resolves each key to the rows of the latest revision containing it.

    Revisions are appended to a log. Every COMPACT_EVERY revisions the log is compacted to drop superseded rows, or
    merged into the base table once it is at least as large. Each key should have only a few rows.
    """

    name: str
    keys: tuple[str, ...]

    @property
    def _settled(self) -> str:
        return f"{self.name}_settled"

    def exists(self, store: Snapshot) -> bool:
        return store.has(self.name)

    def read(self, store: Snapshot, wanted: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``wanted``."""
        rows = self._stored(store)
        if wanted is not None:
            rows = LookupTable(wanted.select(*self.keys).distinct(), self.keys).join(
                rows, "left_semi", rows.columns
            )
        return self._newest(rows).drop("revision")

    def revise(self, transaction: Transaction, rows: DataFrame) -> None:
        """Upsert ``rows``, replacing all existing rows with the same keys."""
        revision = (transaction.mark(f"{self.name}_revision") or 0) + 1
        transaction.set_mark(f"{self.name}_revision", revision)
        transaction.append(
            self.name, rows.withColumn("revision", lit(revision).cast("long"))
        )
        if revision % COMPACT_EVERY:
            return
        log = transaction.table(self.name)
        if (
            transaction.has(self._settled)
            and log.count() < transaction.table(self._settled).count()
        ):
            transaction.replace(self.name, self._newest(log))
        else:
            transaction.replace(self._settled, self._newest(self._stored(transaction)))
            transaction.replace(self.name, log.limit(0))

    def _stored(self, store: Snapshot) -> DataFrame:
        log = store.table(self.name)
        return (
            log.unionByName(store.table(self._settled))
            if store.has(self._settled)
            else log
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        revision_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("revision"))
        )
        return rows.withColumn("_age", revision_rank).filter("_age = 1").drop("_age")
