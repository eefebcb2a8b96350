"""Fault-tolerant storage helpers: a shared directory for intermediate results, safe file replacement, and upserts.

Parquet files are immutable, so a keyed table is a directory of versions that are merged on read. Each upsert writes its
changed rows to a new directory, which becomes visible once Spark commits the write, and reads select the latest row per
key. Output from failed upserts is never read, and nothing is overwritten. Each table supports only a single writer.
"""

import logging
import os
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

log = logging.getLogger(__name__)

# Number of versions at one level that are compacted into a single version at the next. This keeps the version count low
# for readers, and a row is rewritten only once each time its table grows by this factor.
VERSIONS_PER_LEVEL = 8

# Name prefixes for staging files and backups of replaced files. Spark's readers ignore both.
DRAFT, PREVIOUS = "_draft-", "_previous-"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Send checkpoints to the shared folder that the cluster names in ``spark.checkpoint.dir``, and return it.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fairway-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_table(rows: DataFrame, path: str) -> DataFrame:
    """Materialize an intermediate result as Parquet in the new directory ``path``, and read it back.

    This truncates the lineage like a checkpoint, but uses far less space and gives Spark accurate size statistics. The
    upstream shuffle files are no longer needed, so they are cleaned up without waiting for garbage collection.
    """
    spark = rows.sparkSession
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(rows.schema).parquet(path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system that Spark uses for ``path``, and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def resolve_executor_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a PyArrow URI with an explicit scheme, so it resolves identically on every executor."""
    return (
        resolve_hadoop_path(spark, path)[1]
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://")
    )


def task_file(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return a PyArrow file system for use in executor tasks, and the location of ``path`` within it."""
    return FileSystem.from_uri(resolve_executor_uri(spark, path))


def write_small_file(fs: JavaObject, path: JavaObject, text: str) -> None:
    with closing(fs.create(path)) as file:
        file.write(text.encode())


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path for a file or directory that replaces ``path`` only if the block succeeds.

    Existing data is kept alongside as a ``_previous-*`` backup. If the block writes nothing, ``path`` is unchanged.
    Anything written next to the staging path is temporary and is deleted on exit.
    """
    fs, target = resolve_hadoop_path(spark, path)
    staging_dir = target.getParent().suffix(f"/{DRAFT}{uuid4()}")
    backup = target.getParent().suffix(f"/{PREVIOUS}{uuid4()}-{target.getName()}")
    staging_path = staging_dir.suffix("/new")
    try:
        yield staging_path.toString()
        if not fs.exists(staging_path):
            return
        # Back up a local file with a hard link, so it can be replaced atomically and readers never find it missing.
        if fs.isFile(staging_path) and _try_hard_link(target, backup):
            # A stale Hadoop checksum from the old file would make Spark reject the new one.
            checksum, backup_checksum = (
                file.getParent().suffix(f"/.{file.getName()}.crc")
                for file in (target, backup)
            )
            if fs.exists(checksum):
                fs.rename(checksum, backup_checksum)
            shutil.copymode(target.toUri().getPath(), staging_path.toUri().getPath())
            os.replace(staging_path.toUri().getPath(), target.toUri().getPath())
        elif (fs.exists(target) and not fs.rename(target, backup)) or not fs.rename(
            staging_path, target
        ):
            raise OSError(f"Could not replace {path}")
    finally:
        if not fs.exists(target) and fs.exists(backup):
            fs.rename(backup, target)
        fs.delete(staging_dir, True)
    if fs.exists(backup):
        log.info("Replaced %s; what was there is kept at %s", path, backup.toString())


def _try_hard_link(path: JavaObject, link_path: JavaObject) -> bool:
    """Hard-link ``path`` at ``link_path``. Return False if the file is not local, is missing or cannot be linked."""
    if path.toUri().getScheme() != "file":
        return False
    try:
        os.link(path.toUri().getPath(), link_path.toUri().getPath())
    except OSError:
        return False
    return True


def write_as_files(df: DataFrame, output_dir: str) -> None:
    """Write each row's ``text`` to the relative path ``name`` in a new ``output_dir``, then add a ``_SUCCESS`` marker.

    Spark's writer would need a directory and a commit per file, which costs far more than writing a few records. Tasks
    therefore write the files directly, through unique staging files so that two attempts of a task never collide.
    """
    spark = df.sparkSession
    hadoop_fs, target = resolve_hadoop_path(spark, output_dir)
    if hadoop_fs.exists(target):
        raise FileExistsError(f"{output_dir} already exists")
    arrow_fs, base_dir = task_file(spark, output_dir)

    def write_file(row: Row) -> None:
        parent = f"{base_dir}/{row.name}".rpartition("/")[0]
        staging_path = f"{parent}/{DRAFT}{uuid4()}"
        arrow_fs.create_dir(parent)
        with arrow_fs.open_output_stream(staging_path) as file:
            file.write(row.content)
        arrow_fs.move(staging_path, f"{base_dir}/{row.name}")

    hadoop_fs.mkdirs(target)
    df.select("name", col("text").cast("binary").alias("content")).foreach(write_file)
    hadoop_fs.createNewFile(target.suffix("/_SUCCESS"))


class Version(NamedTuple):
    number: int
    level: int
    path: str


def list_active_versions(
    spark: SparkSession, table_dir: str, before: int | None = None
) -> list[Version]:
    """List a keyed table's active committed versions, oldest first. Each supersedes earlier ones of lower levels."""
    marker_glob = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/*/_SUCCESS")
    success_markers = (
        marker_glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
            marker_glob
        )
        or []
    )
    versions = []
    for path in sorted(
        marker.getPath().getParent().toString() for marker in success_markers
    ):
        number, level, _ = path.rpartition("/")[2].split("-")
        version = Version(int(number), int(level.removeprefix("level")), path)
        if before is None or version.number < before:
            versions = [
                *(older for older in versions if older.level >= version.level),
                version,
            ]
    return versions


def read_keyed_table(
    spark: SparkSession,
    table_dir: str,
    schema: str,
    keys: Sequence[str],
    before: int | None = None,
    within: Column | None = None,
    matching: DataFrame | None = None,
) -> DataFrame:
    """Read the latest row per key, from the current snapshot or the one preceding version number ``before``.

    ``within`` is a predicate pushed down to the scan, which skips data based on the table's sort order. Once true for a
    key, it must stay true for that key's later rows. ``matching`` filters the table with a semi join before versions
    are merged, so its columns must be immutable per key. Together they spare small lookups a full scan and shuffle.
    """
    paths = [version.path for version in list_active_versions(spark, table_dir, before)]
    rows = spark.read.schema(f"{schema}, version bigint, removed boolean").parquet(
        *paths
    )
    if within is not None:
        rows = rows.filter(within)
    if matching is not None:
        # AQE splits a skewed join key only if the other side is not already partitioned by that key.
        rows = rows.join(
            matching.distinct().hint("rebalance"), matching.columns, "left_semi"
        ).select(rows.columns)
    if len(paths) > 1:
        latest_first = Window.partitionBy(*keys).orderBy(desc("version"))
        rows = rows.withColumn("age", row_number().over(latest_first)).filter(
            col("age") == 1
        )
    return rows.filter(~col("removed")).drop("version", "removed", "age")


def upsert(
    changes: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    version_number: int,
    order: str | None = None,
) -> None:
    """Upsert ``changes`` (one row per key) as version ``version_number``. Rows with ``removed`` set delete their key.

    Files are sorted by the ``order`` column, which readers filter on. Writing an already committed version is a no-op,
    so replaying a streaming micro-batch is idempotent.
    """
    spark = changes.sparkSession
    active_versions = list_active_versions(spark, table_dir)
    if active_versions and version_number <= active_versions[-1].number:
        return
    if "removed" not in changes.columns:
        changes = changes.withColumn("removed", lit(False))
    rows = changes.withColumn("version", lit(version_number).cast("bigint"))

    level = 0
    while (
        sum(version.level == level for version in active_versions)
        >= VERSIONS_PER_LEVEL - 1
    ):
        level += 1
    if paths_to_compact := [
        version.path for version in active_versions if version.level < level
    ]:
        rows = (
            rows.unionByName(spark.read.schema(rows.schema).parquet(*paths_to_compact))
            .withColumn(
                "age",
                row_number().over(Window.partitionBy(*keys).orderBy(desc("version"))),
            )
            .filter(
                (col("age") == 1)
                & ~(col("removed") & lit(len(paths_to_compact) == len(active_versions)))
            )
            .drop("age")
        )
    (
        (rows.sortWithinPartitions(order) if order else rows)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(f"{table_dir}/{version_number:012d}-level{level}-{uuid4().hex}")
    )
