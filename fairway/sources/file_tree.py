"""List the files under a directory as a DataFrame, regardless of name, and read their contents in a separate step.

Spark's built-in readers skip empty files and names starting with "_" or ".", hold the full listing on the driver, and
open files before a join can filter them out. Here, tasks traverse the subdirectories and listing opens no files, so a
job can exclude already processed files and read only the rest.
"""

import io
import math
import os
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fairway.sources.storage import (
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    resolve_executor_uri,
    task_file,
    work_table,
)

LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)

NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH, BYTES_PER_TASK = 2**24, 2**27
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 2**16
# Each file's content is a single value in a row, and several copies of it must fit in memory.
MAX_FILE_BYTES = 2**29


def list_files(spark: SparkSession, folder: str, suffixes: Sequence[str]) -> DataFrame:
    """Return a snapshot of the files under ``folder``, recursively, that match ``suffixes`` (case-insensitive).

    Each row has ``name`` (the relative path), ``n_bytes`` and ``modified_at``. The last two are null for broken
    symlinks and for subdirectories that cannot be listed. Symlinks to directories are not followed.
    """
    fs, root = resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(root):
        raise NotADirectoryError(folder)
    spark.dataSource.register(FileTreeDataSource)
    reader = spark.read.format(FileTreeDataSource.name()).schema(
        from_arrow_schema(LISTING_SCHEMA)
    )
    options = {
        "suffixes": "/".join(suffixes),
        "tasks": spark.sparkContext.defaultParallelism,
    }
    listing_df = reader.load(resolve_executor_uri(spark, folder), **options)
    return work_table(listing_df, f"{ensure_checkpoint_dir(spark)}/listing-{uuid4()}")


def read_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's ``content``, or set ``problem`` to ``empty``, ``too_large`` or ``unreadable``.

    The listing is repartitioned before reading, with a task count based on file sizes, so no content is shuffled.
    """
    fs, root = task_file(listing_df.sparkSession, folder)
    n_tasks = estimate_task_count(listing_df, col("n_bytes"))
    schema = LISTING_SCHEMA.append(pa.field("content", pa.binary())).append(
        pa.field("problem", pa.string())
    )

    def read_file(record: dict) -> dict:
        if (record["n_bytes"] or 0) > MAX_FILE_BYTES:
            return record | {"problem": "too_large"}
        try:
            with open_file(fs, f"{root}/{record['name']}") as stream:
                content = stream.read()
        except OSError:
            return record | {"problem": "unreadable"}
        return (
            record
            | {"n_bytes": len(content)}
            | ({"content": content} if content else {"problem": "empty"})
        )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for record in map(read_file, batch.to_pylist()):
                buffer.append(record)
                buffered_bytes += len(record.get("content", b""))
                if buffered_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return (
        listing_df.select(LISTING_SCHEMA.names)
        .repartition(n_tasks, "name")
        .mapInArrow(read_batches, from_arrow_schema(schema))
    )


def estimate_task_count(reads_df: DataFrame, n_bytes: Column) -> int:
    """Estimate the task count for ``reads_df``, where each row opens a file and reads ``n_bytes`` from it."""
    cost_bytes = reads_df.agg(F.sum(n_bytes + FILE_OPEN_COST_BYTES)).first()[0] or 0
    parallelism = reads_df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(cost_bytes / BYTES_PER_TASK),
        min(cost_bytes // 2**22 + 1, parallelism),
    )


def open_file(fs: FileSystem, path: str) -> BinaryIO:
    """Open a file for binary reading, restoring any non-UTF-8 bytes that the listing escaped in a local path."""
    if isinstance(fs, LocalFileSystem):
        return open(
            re.sub(
                r"\\u(dc[89a-f][0-9a-f])", lambda match: chr(int(match[1], 16)), path
            ),
            "rb",
        )
    return io.BufferedReader(fs.open_input_file(path))


class FileTreeDataSource(DataSource):
    """The ``file_tree`` data source. Takes a directory URI, "/"-separated ``suffixes`` and the number of ``tasks``."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> StructType:
        return from_arrow_schema(LISTING_SCHEMA)

    def reader(self, schema: StructType) -> DataSourceReader:
        suffixes = tuple(self.options.get("suffixes", "").lower().split("/"))
        return FileTreeReader(
            self.options["path"], suffixes, int(self.options.get("tasks", 1))
        )


class FileTreeReader(DataSourceReader):
    """List files in parallel. Each input partition is a list of ``(folder, recursive)`` pairs."""

    def __init__(self, address: str, suffixes: tuple[str, ...], n_tasks: int):
        self.files, self.root = FileSystem.from_uri(address)
        self.suffixes, self.n_tasks = suffixes, n_tasks

    def partitions(self) -> list[InputPartition]:
        """Expand the tree breadth-first until every task has a subtree, keeping only directory names in memory."""
        expanded, subtrees = [], [""]
        while 0 < len(subtrees) < self.n_tasks:
            expanded += subtrees
            children = (
                name
                for folder in subtrees
                for name, _, _ in self._entries(folder, ())
                if name != folder
            )
            subtrees = sorted(children)
        splits = [(folder, True) for folder in subtrees] + [
            (folder, False) for folder in expanded
        ]
        return [
            InputPartition(splits[i :: self.n_tasks])
            for i in range(min(len(splits), self.n_tasks))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        records = (record for split in partition.value for record in self._walk(*split))
        while batch := list(islice(records, NAMES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch))), schema=LISTING_SCHEMA)

    def _walk(self, top: str, recursive: bool) -> Iterator[tuple]:
        stack = [top]
        while stack:
            folder = stack.pop()
            for name, n_bytes, modified_at in self._entries(folder, self.suffixes):
                if name == folder or not name.endswith("/"):
                    yield name.encode(errors="backslashreplace"), n_bytes, modified_at
                elif recursive:
                    stack.append(name)

    def _entries(self, folder: str, suffixes: tuple[str, ...]) -> Iterator[tuple]:
        """Yield matching files and subdirectories (with a trailing "/"), or ``folder`` itself if listing fails."""
        path = f"{self.root}/{folder}"
        try:
            if isinstance(self.files, LocalFileSystem):
                # scandir streams entries, lets us stat only the matches, and distinguishes symlinks from directories.
                for entry in os.scandir(path):
                    if entry.is_dir(follow_symlinks=False):
                        yield f"{folder}{entry.name}/", None, None
                    elif entry.name.lower().endswith(suffixes) and os.path.isfile(
                        entry
                    ):
                        yield folder + entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
                    elif entry.name.lower().endswith(suffixes) and not os.path.exists(
                        entry
                    ):
                        yield folder + entry.name, None, None
            else:
                for entry in self.files.get_file_info(FileSelector(path)):
                    if not entry.is_file:
                        yield f"{folder}{entry.base_name}/", None, None
                    elif entry.base_name.lower().endswith(suffixes):
                        yield folder + entry.base_name, entry.size, entry.mtime_ns // 1000
        except (PermissionError, FileNotFoundError):
            yield folder, None, None
