"""Write distributed output as a single file, for consumers that cannot read a directory of part files.

Spark's writer first stages each partition as a hidden part file, so failed or retried tasks leave no partial output.
The part sizes then determine their offsets in the output, and the parts are concatenated without being parsed again.
The finished file replaces any existing one.
"""

import os
from bisect import bisect_left, bisect_right
from contextlib import closing
from itertools import accumulate
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    count,
    from_json,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    rtrim,
    substr,
    to_json,
    transform,
)

from fairway.sources.storage import (
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    replacing,
    work_table,
    write_small_file,
)

STRETCH_BYTES = 2**24

# JSON strings cannot contain raw newlines, so OBJECT_START only matches the start of an object in the array.
INDENT = "    "
OBJECT_START = f"\n{INDENT}{{"

# A part file's Hadoop path and the number of its bytes to include in the output.
FilePart = tuple[JavaObject, int]


def write_single_file(
    df: DataFrame,
    path: str,
    header: str,
    separator: str,
    footer: str,
    if_empty: str | None = None,
) -> int:
    """Write ``header``, the rows of the single-column ``df`` in order and joined by ``separator``, then ``footer``.

    Returns the row count. If ``df`` is empty, writes ``if_empty``, or no file if that is None. An existing file at
    ``path`` is fully replaced and kept alongside as a backup; a failed run leaves it unchanged.

    On a shared disk, tasks copy the parts into the file in parallel, and HDFS concatenates their blocks natively. On
    storage that supports neither, such as object stores, the parts are streamed through the driver JVM.
    """
    spark = df.sparkSession
    fs, target = resolve_hadoop_path(spark, path)
    if fs.isDirectory(target):
        raise IsADirectoryError(path)

    observation = Observation()
    with replacing(spark, path) as staging_path:
        _, staging_file = resolve_hadoop_path(spark, staging_path)
        parts_dir = staging_file.suffix("-parts")

        def write_part(name: str, text: str) -> FilePart:
            write_small_file(fs, parts_dir.suffix(f"/{name}"), text)
            return parts_dir.suffix(f"/{name}"), len(text.encode())

        observed_df = df.observe(observation, count("*").alias("n"))
        observed_df.write.option("maxRecordsPerFile", 0).text(
            parts_dir.toString(), "none", separator
        )
        statuses = [
            status
            for status in fs.listStatus(parts_dir)
            if status.getPath().getName().startswith("part-")
        ]
        statuses.sort(key=lambda status: int(status.getPath().getName().split("-")[1]))
        if parts := [
            (status.getPath(), status.getLen())
            for status in statuses
            if status.getLen()
        ]:
            # Spark writes the separator after every row, so trim it from the end of the last part.
            last_path, n_bytes = parts.pop()
            parts += [
                (last_path, n_bytes - len(separator.encode())),
                write_part("ending", footer),
            ]
            _concat_parts(
                spark, fs, [write_part("opening", header), *parts], staging_file
            )
        elif if_empty is not None:
            _concat_parts(spark, fs, [write_part("only", if_empty)], staging_file)
    return observation.get["n"]


def write_json_array(objects: DataFrame, path: str) -> int:
    """Write a JSON array with four-space indentation and return the object count. Empty input writes no file.

    The only column of ``objects`` is an ordered array of each object's members, as ``key`` and ``value`` strings.
    """

    def to_json_string(text: Column) -> Column:
        json_array = to_json(array(text))
        return substr(json_array, lit(2), length(json_array) - 2)

    def format_member(member: Column) -> Column:
        return concat(
            lit("\n" + 2 * INDENT),
            to_json_string(member["key"]),
            lit(": "),
            to_json_string(member["value"]),
        )

    members = array_join(transform(objects[0], format_member), ",")
    serialized = objects.select(
        concat(lit(OBJECT_START), members, lit(f"\n{INDENT}}}"))
    )
    return write_single_file(serialized, path, "[", ",", "\n]")


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``write_json_array`` file as one row per object, with a zero-based ``position`` and a ``members`` map.

    Spark's JSON reader parses an entire array in one task. This reader splits the file at object boundaries, identified
    by their indentation, and derives positions from per-split row counts.
    """
    fragments = spark.read.text(path, lineSep=OBJECT_START).filter(col("value") != "[")
    members = from_json(
        concat(lit("{"), rtrim("value", lit(",\n]"))), "map<string, string>"
    )
    objects = fragments.select(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        members.alias("members"),
    )
    objects = work_table(
        objects, f"{ensure_checkpoint_dir(spark)}/json-objects-{uuid4()}"
    )

    running_count = F.sum(count("*")).over(
        Window.partitionBy(isnull("split")).orderBy("split")
    )
    split_offsets = objects.groupBy("split").agg(
        (running_count - count("*") - F.min("place")).alias("shift")
    )
    position = (col("place") + col("shift")).alias("position")
    return objects.join(broadcast(split_offsets), "split").select(position, "members")


def _concat_parts(
    spark: SparkSession, fs: JavaObject, parts: list[FilePart], target: JavaObject
) -> None:
    parts = [part for part in parts if part[1]]
    if target.toUri().getScheme() == "file":
        _copy_parts_in_parallel(spark, parts, target)
    elif fs.hasPathCapability(target, "fs.capability.paths.concat"):
        _concat_parts_natively(spark, fs, parts, target)
    else:
        _copy_parts_sequentially(spark, fs, parts, target)


def _copy_parts_in_parallel(
    spark: SparkSession, parts: list[FilePart], target: JavaObject
) -> None:
    """Copy the parts in aligned chunks, so no two machines write to the same disk page and retries are idempotent."""
    target_path = target.toUri().getPath()
    paths = [path.toUri().getPath() for path, _ in parts]
    offsets = list(accumulate((n_bytes for _, n_bytes in parts), initial=0))
    with open(target_path, "xb") as file:
        file.truncate(offsets[-1])

    def copy_chunk(chunk: Row) -> None:
        start, stop = chunk.id, chunk.id + STRETCH_BYTES
        with open(target_path, "r+b") as file:
            file.seek(start)
            for i in range(
                bisect_right(offsets, start) - 1,
                bisect_left(offsets, stop, hi=len(paths)),
            ):
                n_bytes = min(stop, offsets[i + 1]) - file.tell()
                with open(paths[i], "rb") as source:
                    source.seek(file.tell() - offsets[i])
                    if file.write(source.read(n_bytes)) < n_bytes:
                        raise OSError(f"{paths[i]} is shorter than when it was written")
            file.flush()
            os.fsync(file)

    n_tasks = min(
        offsets[-1] // STRETCH_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    spark.range(0, offsets[-1], STRETCH_BYTES, n_tasks).foreach(copy_chunk)


def _concat_parts_natively(
    spark: SparkSession, fs: JavaObject, parts: list[FilePart], target: JavaObject
) -> None:
    """Merge parts with Hadoop's concat. It needs whole files in one directory, so trimmed parts are copied first."""
    sources = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(parts)
    )
    for i, (path, n_bytes) in enumerate(parts):
        sources[i] = path
        if n_bytes < fs.getFileStatus(path).getLen():
            sources[i] = path.suffix("-cut")
            _copy_parts_sequentially(spark, fs, [(path, n_bytes)], sources[i])
    concat_path = sources[0].suffix("-linked")
    fs.createNewFile(concat_path)
    fs.concat(concat_path, sources)
    if not fs.rename(concat_path, target):
        raise OSError(f"Could not move {concat_path.toString()} to {target.toString()}")


def _copy_parts_sequentially(
    spark: SparkSession, fs: JavaObject, parts: list[FilePart], target: JavaObject
) -> None:
    with closing(fs.create(target)) as file:
        for path, n_bytes in parts:
            with closing(fs.open(path)) as source:
                spark._jvm.org.apache.commons.io.IOUtils.copyLarge(
                    source, file, 0, n_bytes
                )
