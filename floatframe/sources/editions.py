"""Versioned job outputs (editions).

Each run writes a new ``edition-NNNNNN`` folder and commits it by writing the metadata file last. Readers use the
latest committed edition, so a failed rerun leaves the previous one in place. Editions are never deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floatframe.sources import files

_METADATA_FILE = "_edition.json"


class Edition(NamedTuple):
    path: str
    details: dict[str, Any]

    @property
    def schema(self) -> StructType:
        """The table schema. Only available if the edition was published with ``schema`` metadata."""
        return StructType.fromJson(self.details["schema"])


def _list_editions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, folder)
        if re.fullmatch(r"edition-\d{6}", name)
    ]


def publish(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object], **metadata: Any
) -> Edition:
    """Call ``write_fn`` with a new edition's path, then commit the edition by writing ``metadata`` to its folder."""
    version = (
        max(
            (
                int(name.removeprefix("edition-"))
                for name in _list_editions(spark, folder)
            ),
            default=0,
        )
        + 1
    )
    path = f"{folder}/edition-{version:06d}"
    write_fn(path)
    files.create_json(spark, f"{path}/{_METADATA_FILE}", metadata)
    return Edition(path, metadata)


def get_current_edition(spark: SparkSession, folder: str) -> Edition:
    for name in reversed(_list_editions(spark, folder)):
        if files.exists(spark, f"{folder}/{name}/{_METADATA_FILE}"):
            return Edition(
                f"{folder}/{name}",
                files.read_json(spark, f"{folder}/{name}/{_METADATA_FILE}"),
            )
    raise FileNotFoundError(f"nothing has been published in {folder}")


def publish_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``rows`` as Parquet and return the published table."""
    publish(
        rows.sparkSession,
        folder,
        rows.write.partitionBy(*partition_by).parquet,
        schema=rows.schema.jsonValue(),
    )
    return read_published(rows.sparkSession, folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    edition = get_current_edition(spark, folder)
    return (
        spark.read.schema(edition.schema)
        .parquet(edition.path)
        .select(*edition.schema.names)
    )
