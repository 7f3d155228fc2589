"""Named Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A numbered JSON manifest in ``_commits`` then lists the folders that make
up each table, so rows are not visible until the manifest exists and a failure at any point leaves either the old or
the new state. Nothing is overwritten or deleted. A table that is not in any commit is read from ``<table>.parquet``,
so a plain folder of such files is also a valid store. A store supports one writer at a time; a commit based on a
stale snapshot is rejected.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructType

from floatframe.functions.times import (
    DateTimeLike,
    as_utc,
    truncate_to_day,
    truncate_to_month,
)
from floatframe.operators.readings import stack_readings
from floatframe.operators.skew import LookupTable, join_null_safe
from floatframe.schemas import CLUSTER_ORDER, PARAMETERS, POSITIONS, TABLES
from floatframe.sources import files
from floatframe.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    with_default_settings,
)

# Broadcast the replaced keys up to this measured size, to avoid shuffling the whole table.
REPLACED_KEY_BYTES = 64 * 2**20
# Each task keeps a file open for up to this many month partitions, which avoids sorting its rows by month.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass
class Manifest:
    """Metadata recorded by a commit. All fields except ``marks`` are keyed by table name."""

    folders: dict[str, list[str]] = field(default_factory=dict)
    # Only for tables without a declared schema.
    schemas: dict[str, dict[str, Any]] = field(default_factory=dict)
    # The maximum id found so far, and the folders already scanned for it.
    last_ids: dict[str, tuple[int, list[str]]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


class Snapshot:
    """A view of a store's tables at one version."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def has(self, name: str) -> bool:
        return name in self._manifest.folders

    def table(
        self,
        name: str,
        start: DateTimeLike | None = None,
        end: DateTimeLike | None = None,
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never loaded.

        ``start`` and ``end`` prune month partitions outside the date range before file listing. They do not filter
        rows.
        """
        return self._read(name, self._folders(name, start, end))

    def positions(self) -> DataFrame:
        return self.table(POSITIONS)

    def readings(
        self, start: DateTimeLike | None = None, end: DateTimeLike | None = None
    ) -> DataFrame:
        """Return the three reading tables in long format. A filter on ``parameter`` prunes the other tables."""
        return stack_readings(
            {
                name: self.table(parameter.table, start, end)
                for name, parameter in PARAMETERS.items()
            }
        )

    def last_id(self, name: str) -> int:
        """Return the table's maximum id. The result is cached in the manifest, so each folder is scanned only once."""
        max_id, scanned_folders = self._manifest.last_ids.get(name, (0, []))
        if unscanned_folders := sorted(set(self._folders(name)) - set(scanned_folders)):
            (new_max_id,) = self._read(name, unscanned_folders).agg(F.max("id")).first()
            max_id = max(max_id, new_max_id or 0)
        self._manifest.last_ids[name] = (max_id, self._folders(name))
        return max_id

    def mark(self, name: str) -> Any:
        """Return a small metadata value committed with the tables, such as a stream's last batch, or None if unset."""
        return self._manifest.marks.get(name)

    def _folders(
        self,
        name: str,
        start: DateTimeLike | None = None,
        end: DateTimeLike | None = None,
    ) -> list[str]:
        start_month, end_month = (
            as_utc(bound).date().replace(day=1).isoformat() if bound else None
            for bound in (start, end)
        )
        month_by_folder = {
            folder: folder.partition("/month=")[2]
            for folder in self._manifest.folders.get(name, [])
        }
        return [
            folder
            for folder, month in month_by_folder.items()
            if not month or (start_month or month) <= month <= (end_month or month)
        ]

    def _schema(self, name: str) -> StructType:
        if name in TABLES:
            return TABLES[name]
        if name not in self._manifest.schemas:
            raise KeyError(f"no table {name!r} in {self.root}")
        return StructType.fromJson(self._manifest.schemas[name])

    def _path(self, folder: str) -> str:
        """Resolve a folder path. A store's own folders are relative so it can be moved; inherited ones are absolute."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = self._schema(name)
        if not folders:
            # limit(0) lets the optimizer treat this as an empty relation.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self._path, folders))


class Store(Snapshot):
    """The latest committed snapshot of a folder of tables."""

    def __init__(self, spark: SparkSession, root: str):
        if not files.exists(spark, root):
            raise FileNotFoundError(f"no store at {root}")
        root = files.qualify_path(spark, root)
        commits = [
            name
            for name in files.list_names(spark, f"{root}/_commits")
            if name.endswith(".json")
        ]
        manifest = (
            Manifest(**files.read_json(spark, f"{root}/_commits/{commits[-1]}"))
            if commits
            else Manifest()
        )
        entries = files.list_names(spark, root)
        for name in TABLES:
            if f"{name}.parquet" in entries:
                manifest.folders.setdefault(name, [f"{name}.parquet"])
        super().__init__(spark, root, manifest)
        self.version = int(commits[-1].removesuffix(".json")) if commits else 0

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Store:
        """Open the store, creating an empty one if it does not exist."""
        files.make_folder(spark, root)
        return cls(spark, root)

    def clone(self, root: str) -> Store:
        """Create a shallow clone of the declared tables, which shares their files but can be modified independently.

        If ``root`` already contains tables, that store is opened unchanged.
        """
        target = Store.create(self.spark, root)
        if target.version == 0 and not target._manifest.folders:
            shared_folders = {
                name: [self._path(folder) for folder in self._folders(name)]
                for name in TABLES
                if self.has(name)
            }
            target._publish(Manifest(folders=shared_folders), version=1)
        return target

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted folders that this snapshot does not reference. Clones may still use some."""
        written_folders = [
            f"{name}/{entry}"
            for name in self._manifest.folders
            for entry in files.list_names(self.spark, self._path(name))
        ]
        referenced_folders = {
            folder.partition("/month=")[0]
            for folders in self._manifest.folders.values()
            for folder in folders
        }
        return [
            self._path(folder)
            for folder in written_folders
            if folder not in referenced_folders
        ]

    def begin(self) -> Transaction:
        return Transaction(self)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the changes made inside the block, unless it raises."""
        transaction = self.begin()
        yield transaction
        transaction.commit()

    def _publish(self, manifest: Manifest, version: int) -> None:
        files.create_json(
            self.spark, f"{self.root}/_commits/{version:010d}.json", asdict(manifest)
        )
        self._manifest, self.version = manifest, version


class Transaction(Snapshot):
    """Staged changes, visible only to this object until ``commit``. Threads may write different tables concurrently."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root, copy.deepcopy(store._manifest))
        self._store = store
        self._version = store.version + 1

    def commit(self) -> None:
        self._store._publish(self._manifest, self._version)

    def set_mark(self, name: str, value: Any) -> None:
        self._manifest.marks[name] = value

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        folder = self._write(name, df)
        self._manifest.folders[name] = [*self._folders(name), folder]
        return self._read(name, [folder])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        self._manifest.folders[name] = [self._write(name, df)]
        return self.table(name)

    def rearrange(self, name: str, df: DataFrame) -> None:
        """Rewrite a position or reading table partitioned by month. ``df`` must hold the table's existing rows."""
        sorted_df = df.withColumn("month", truncate_to_month()).sortWithinPartitions(
            "month", *CLUSTER_ORDER[name], "id"
        )
        self._manifest.folders[name] = self._write_months(name, sorted_df)

    def merge(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` into a position or reading table, replacing all existing rows with the same keys.

        Only folders with a matching key are rewritten. The output is partitioned by month, so later merges touch only
        the affected months. Month partitions are already sorted, so their rows are copied without re-sorting unless
        the key join requires a shuffle.
        """
        day = truncate_to_day().cast("string")
        df, date_range = materialize_with_metrics(
            self._conformed(name, df), start=F.min(day), end=F.max(day)
        )
        if date_range["start"] is None:
            return
        candidate_folders = (
            self._folders(name, **date_range)
            if "measurement_date" in keys
            else self._folders(name)
        )
        affected_folders, sorted_dfs = [], []
        if candidate_folders:
            stored_keys = self._stored_keys(
                name, candidate_folders, df.select(*keys).distinct()
            )
            affected_folders = self._folders_with(
                stored_keys.select("file_path"), candidate_folders
            )
        if affected_folders:
            replaced_keys = LookupTable(
                stored_keys.select(*keys).distinct(),
                keys,
                max_bytes=REPLACED_KEY_BYTES,
                unique=True,
            )
            presorted_folders = [
                folder
                for folder in affected_folders
                if "/month=" in folder and replaced_keys.is_small
            ]
            if presorted_folders:
                sorted_dfs.append(
                    replaced_keys.join(
                        self._read(name, presorted_folders), "left_anti"
                    ).withColumn("month", truncate_to_month())
                )
            if folders_to_sort := [
                folder for folder in affected_folders if folder not in presorted_folders
            ]:
                df = replaced_keys.join(
                    self._read(name, folders_to_sort), "left_anti"
                ).unionByName(df)
        # Rebalancing splits large months, so the per-task sort size does not grow with the table or its files.
        rebalanced_df = df.withColumn("month", truncate_to_month()).hint(
            "rebalance", "month"
        )
        sorted_dfs.append(
            rebalanced_df.sortWithinPartitions(*CLUSTER_ORDER[name], "id")
        )

        def write_partitions(sorted_df: DataFrame) -> list[str]:
            return self._write_months(
                name, with_default_settings(sorted_df, CONCURRENT_WRITER_SETTINGS)
            )

        written_folders = [
            folder
            for folders in run_concurrently(self.spark, write_partitions, sorted_dfs)
            for folder in folders
        ]
        self._manifest.folders[name] = [
            *sorted(set(self._folders(name)) - set(affected_folders)),
            *written_folders,
        ]

    def _stored_keys(self, name: str, folders: list[str], keys: DataFrame) -> DataFrame:
        """Return the distinct ``keys`` that exist in ``folders``, with one row per key and ``file_path``."""
        key_lookup = LookupTable(keys, keys.columns, max_bytes=REPLACED_KEY_BYTES)
        stored_keys = self._read(name, folders).select(
            *keys.columns, "_metadata.file_path"
        )
        if key_lookup.is_small:
            return materialize(key_lookup.join(stored_keys, "left_semi").distinct())
        return materialize(
            join_null_safe(
                stored_keys.distinct(), key_lookup.table, keys.columns, "left_semi"
            )
        )

    def _folders_with(self, file_paths: DataFrame, folders: list[str]) -> list[str]:
        parent_rows = (
            file_paths.distinct()
            .select(regexp_replace("file_path", "/part-[^/]*$", ""))
            .distinct()
            .collect()
        )
        parent_paths = [
            PurePosixPath(files.qualify_path(self.spark, unquote(uri)))
            for (uri,) in parent_rows
        ]
        ancestors = {
            ancestor for path in parent_paths for ancestor in (path, *path.parents)
        }
        return [
            folder
            for folder in folders
            if PurePosixPath(self._path(folder)) in ancestors
        ]

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(
            *[col(column.name).cast(column.dataType) for column in self._schema(name)]
        )

    def _write_months(self, name: str, df: DataFrame) -> list[str]:
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.partitionBy("month").parquet(self._path(folder))
        return [
            f"{folder}/{entry}"
            for entry in files.list_names(self.spark, self._path(folder))
            if "month=" in entry
        ]

    def _write(self, name: str, df: DataFrame) -> str:
        if name not in TABLES:
            self._manifest.schemas.setdefault(name, df.schema.toNullable().jsonValue())
        folder = f"{name}/{uuid.uuid4().hex}"
        self._conformed(name, df).write.parquet(self._path(folder))
        return folder
