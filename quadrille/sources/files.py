"""File I/O utilities for formats that are read or written directly by Spark tasks."""

import datetime
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSource

from quadrille.plans.stages import Batches, coalesce_batches, local_table

FileEntry = tuple[str, datetime.datetime | None, int | None]
"""A file's URI, modification time and size in bytes. The size is None for directories."""

# Maps Hadoop object store URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BATCH_BYTES = 1 << 20
_ENTRIES_PER_BATCH = 10_000
_ENTRY_COLUMNS = "file_path string, modified_at timestamp, byte_count long"
_PARALLEL_LISTING_DEPTH = 2


class FolderSource(DataSource):
    """A data source that resolves ``path`` the same way as Spark's built-in sources."""

    working_folder = "file:/"

    def location(self) -> str:
        """Resolve the ``path`` option like :func:`qualify_path`, without requiring a JVM."""
        if not (path := self.options.get("path")):
            raise ValueError(f"the format {self.name()} needs one path")
        if re.match("[A-Za-z][A-Za-z0-9+.-]*:/", path):
            return path.rstrip("/")
        fs_uri, base_dir = re.fullmatch(
            "([^:]+:(?://[^/]*)?)(.*)", self.working_folder
        ).groups()
        return fs_uri + posixpath.normpath(posixpath.join(base_dir, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark does, to a fully qualified URI that is valid on every node."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a fully qualified URI."""
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(source: bytes | str) -> pa.NativeFile:
    """Open in-memory bytes or a fully qualified URI for random-access reads."""
    if isinstance(source, bytes):
        return pa.BufferReader(source)
    filesystem, path = locate(source)
    return filesystem.open_input_file(path)


def read_bytes_if_exists(source: bytes | str | None) -> bytes | None:
    """Read a small file into memory, or return None if ``source`` is None."""
    if source is None:
        return None
    with open_file(source) as file:
        return file.read()


def read_text(location: str | None) -> str | None:
    """Read a file with :func:`read_bytes_if_exists` and decode it as Latin-1."""
    return location and read_bytes_if_exists(location).decode("latin-1")


@contextmanager
def replacing(location: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that atomically replaces the target file on success."""
    filesystem, path = locate(location)
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def replace_file(location: str, content: bytes) -> None:
    """Write ``content`` to a file atomically using :func:`replacing`."""
    with replacing(location) as stream:
        stream.write(content)


def list_entries(location: str) -> Iterator[FileEntry]:
    """List a directory non-recursively, skipping hidden entries (prefixed with '.' or '_')."""
    filesystem, folder = locate(location)
    for entry in filesystem.get_file_info(fs.FileSelector(folder)):
        if entry.type != fs.FileType.NotFound and not entry.base_name.startswith(
            (".", "_")
        ):
            yield f"{location}/{entry.base_name}", entry.mtime, entry.size


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lazily list files under ``folder`` as ``file_path``, ``modified_at`` and ``byte_count``.

    Tasks list one directory at a time, so the full tree is never collected. Directories in the
    first two levels are distributed across tasks, which then traverse their subtrees recursively.
    Empty files are included and hidden files are skipped.
    """
    location = qualify_path(spark, folder)
    if (root := _describe(location)).type == fs.FileType.NotFound:
        raise FileNotFoundError(location)
    entries_df = local_table(spark, [(location, root.mtime, root.size)], _ENTRY_COLUMNS)
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        expand = partial(
            _expand_folders, to_the_bottom=depth == _PARALLEL_LISTING_DEPTH
        )
        entries_df = repartition_work(
            entries_df.mapInArrow(expand, _ENTRY_COLUMNS), "file_path"
        )
    return entries_df


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as ``file_path``, ``modified_at`` and ``file_bytes``.

    File contents are only fetched if a downstream step uses them.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    column_names = "file_path", "modified_at", "file_bytes"
    nonempty_files_df = files_df.select("path", "modificationTime", "content").toDF(
        *column_names
    )
    if _describe(qualify_path(spark, folder)).type != fs.FileType.Directory:
        return nonempty_files_df
    # Spark's binaryFile reader skips zero-length files.
    empty_files_df = list_files(spark, folder).where("byte_count = 0")
    return nonempty_files_df.union(
        empty_files_df.selectExpr("file_path", "modified_at", "X''")
    )


def repartition_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but I/O-heavy rows that Spark would otherwise pack into one task."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def decode_files(
    files: DataFrame,
    decode: Callable[[dict], Iterator[list[pa.Array]]],
    passthrough_cols: list[str],
    ddl: str,
) -> DataFrame:
    """Decode each row of ``files`` into zero or more rows, one file at a time.

    ``decode`` takes a row and yields the columns declared in ``ddl``, in chunks of bounded size.
    The file's ``passthrough_cols`` are prepended to every output row.
    """
    schema = StructType(
        [*files.select(passthrough_cols).schema, *StructType.fromDDL(ddl)]
    )

    def expand(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(len(batch)):
                for decoded in decode(batch.slice(i, 1).to_pylist()[0]):
                    passthrough = batch.select(passthrough_cols).take(
                        np.full(len(decoded[0]), i)
                    )
                    yield pa.record_batch(
                        passthrough.columns + decoded, names=schema.names
                    )

    # Coalesce small batches: sending a batch to Spark costs more than decoding a small file.
    return files.mapInArrow(
        lambda batches: coalesce_batches(expand(batches), _BATCH_BYTES), schema
    )


def _describe(location: str) -> fs.FileInfo:
    filesystem, path = locate(location)
    return filesystem.get_file_info(path)


def _expand_folders(batches: Batches, to_the_bottom: bool) -> Batches:
    """Replace each directory entry with its children, recursively if ``to_the_bottom`` is set."""

    def expand(entries: Iterable[FileEntry]) -> Iterator[FileEntry]:
        for path, modified_at, size in entries:
            if size is not None:
                yield path, modified_at, size
            else:
                yield from (
                    expand(list_entries(path)) if to_the_bottom else list_entries(path)
                )

    for batch in batches:
        for chunk in batched(
            expand(zip(*batch.to_pydict().values())), _ENTRIES_PER_BATCH
        ):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=batch.schema)
