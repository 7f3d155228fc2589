"""Read and write one file per row on the executors, avoiding a full file listing."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from floatframe.sources import files


def resolve_arrow_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it. For use on executors."""
    # Arrow uses the "s3" scheme for Hadoop's "s3a" connector.
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def write_atomically(
    fs: FileSystem, path: str, chunks: Iterable[bytes | pa.Buffer]
) -> None:
    """Write a temporary file, then rename it to ``path``. The parent folder must exist. For use on executors."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, path)


def write_blobs(df: DataFrame, folder: str) -> int:
    """Write each row's binary ``content`` under its unique relative ``name``, and return the number of files.

    Each write is atomic and task retries are idempotent, so a lost executor leaves no missing or partially
    written files.
    """
    files.make_folder(df.sparkSession, folder)
    target_uri = files.qualify_path(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_file_system(target_uri)
        for batch in batches:
            paths = [posixpath.join(root, name) for name in batch["name"].to_pylist()]
            for parent in {posixpath.dirname(path) for path in paths}:
                fs.create_dir(parent)
            for path, content in zip(paths, batch["content"]):
                write_atomically(fs, path, [content.as_buffer()])
            yield batch.select(["name"])

    return (
        df.select("name", "content").mapInArrow(write_partition, "name string").count()
    )


def read_blobs(names_df: DataFrame, folder: str) -> DataFrame:
    """Read the file at each row's relative ``name``, and return the name with its binary ``content``."""
    source_uri = files.qualify_path(names_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_file_system(source_uri)

        def read_file(name: str) -> bytes:
            with fs.open_input_stream(
                posixpath.join(root, name), compression=None
            ) as stream:
                return stream.read()

        for batch in batches:
            yield batch.append_column(
                "content",
                pa.array(map(read_file, batch["name"].to_pylist()), pa.binary()),
            )

    return names_df.select("name").mapInArrow(
        read_partition, "name string, content binary"
    )
