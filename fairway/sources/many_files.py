"""Write any number of named plain files, of any size, in parallel.

Each task first writes its text to its own spool file and reports which byte range belongs to which output file. Only
this metadata is shuffled. It determines each part's output offset, and a second job copies the parts into place. Even
a skewed file with a third of all rows is therefore written by many tasks, and no file list is collected to the driver.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fairway.sources.file_tree import estimate_task_count
from fairway.sources.single_file import STRETCH_BYTES
from fairway.sources.storage import (
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    replacing,
    task_file,
    work_table,
)

BYTES_AT_ONCE = 2**22


@contextmanager
def new_folder(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, commit it as the new ``output`` with a ``_SUCCESS`` marker."""
    fs, target = resolve_hadoop_path(spark, output)
    if fs.exists(target):
        raise FileExistsError(f"{output} already exists")
    with replacing(spark, output) as staging_dir:
        yield staging_dir
        fs.createNewFile(resolve_hadoop_path(spark, f"{staging_dir}/_SUCCESS")[1])


def write_part_files(text_df: DataFrame, staging_dir: str) -> DataFrame:
    """Spool each ``text`` for the file ``name`` in a ``new_folder``, and return one row per part with its ``n_bytes``.

    Rows with the same ``name`` and ``part`` must be contiguous within one partition and already in output order.
    Null text is skipped. All other columns must be counts or booleans and are returned summed per part, so a job can
    decide which files to keep without a second pass.
    """
    spark = text_df.sparkSession
    fs, spool_dir = task_file(spark, f"{staging_dir}-parts")
    fs.create_dir(spool_dir)
    count_cols = [
        name for name in text_df.columns if name not in ("name", "part", "text")
    ]
    int_fields = dict.fromkeys(
        ["part", "spool_offset", "n_bytes", *count_cols], pa.int64()
    )
    schema = pa.schema({"name": pa.string(), "spool": pa.string()} | int_fields)

    def spool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task attempt gets its own spool file, and only the successful attempt's rows are kept.
        path, parts = f"{spool_dir}/{uuid4()}", []
        with fs.open_output_stream(path, compression=None) as file:
            for (name, part_number), chunks in groupby(
                _split_batches_by_part(batches),
                lambda chunk: (chunk["name"][0], chunk["part"][0]),
            ):
                if {"", ".", ".."} & set((name.as_py() or "").split("/")):
                    raise ValueError(
                        f"{name.as_py()!r} does not name a file below the folder"
                    )
                part = {
                    "name": name.as_py(),
                    "part": part_number.as_py(),
                    "spool": path,
                    "spool_offset": file.tell(),
                }
                for chunk in chunks:
                    texts = chunk["text"].drop_null().cast(pa.string())
                    file.write(
                        pc.binary_join(
                            pa.ListArray.from_arrays([0, len(texts)], texts), ""
                        )[0].as_buffer()
                    )
                    part |= {
                        col: part.get(col, 0) + pc.sum(chunk[col], min_count=0).as_py()
                        for col in count_cols
                    }
                parts.append(part | {"n_bytes": file.tell() - part["spool_offset"]})
        yield pa.RecordBatch.from_pylist(parts, schema)

    parts_df = text_df.mapInArrow(spool_partition, from_arrow_schema(schema))
    return work_table(parts_df, f"{ensure_checkpoint_dir(spark)}/file-parts-{uuid4()}")


def join_parts(parts: DataFrame, staging_dir: str, opening: str = "") -> None:
    """Assemble each file in ``staging_dir`` from the ``opening`` header and the given spooled ``parts``, in part order.

    On a shared filesystem, tasks write aligned blocks of a file in parallel. Other stores cannot write at an offset, so
    one task streams all parts of a file while other tasks handle other files. Files with no data are not created.
    """
    fs, folder = task_file(parts.sparkSession, staging_dir)
    header = opening.encode()
    block_size = STRETCH_BYTES if isinstance(fs, LocalFileSystem) else 2**62

    def get_block_index(offset: Column) -> Column:
        return call_function("div", offset, lit(block_size))

    def write_block(name: str, number: int, pieces: list[dict]) -> None:
        start = number * block_size
        stop = (number + 1) * block_size
        with _writing_from(fs, folder, name, start) as file:
            file.write(header[start:stop])
            for offset, n_bytes, spool_path, spool_offset in map(dict.values, pieces):
                end = min(stop, offset + n_bytes)
                with fs.open_input_file(spool_path) as source:
                    for pos in range(max(start, offset), end, BYTES_AT_ONCE):
                        read_size = min(BYTES_AT_ONCE, end - pos)
                        if (
                            file.write(
                                source.read_at(read_size, spool_offset + pos - offset)
                            )
                            < read_size
                        ):
                            raise OSError(
                                f"{spool_path} is shorter than when it was written"
                            )

    # Unlike ``foreach``, ``mapInArrow`` reuses the other steps' Python workers instead of starting a second pool.
    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                write_block(**block.as_py())
            yield batch.select(["number"])

    # A file has one part per task or split that wrote to it, so even the largest window partition is small.
    preceding_bytes = F.sum("n_bytes").over(
        Window.partitionBy("name").orderBy("part")
    ) - F.col("n_bytes")
    offset = F.col("offset")
    first_block = when(offset == len(header), 0).otherwise(get_block_index(offset))
    (
        parts.where(F.col("n_bytes") > 0)
        .withColumn("offset", preceding_bytes + len(header))
        .withColumn(
            "number",
            explode(
                sequence(first_block, get_block_index(offset + F.col("n_bytes") - 1))
            ),
        )
        .repartition(estimate_task_count(parts, F.col("n_bytes")), "name", "number")
        .groupBy("name", "number")
        .agg(
            sort_array(
                collect_list(struct("offset", "n_bytes", "spool", "spool_offset"))
            ).alias("pieces")
        )
        .mapInArrow(write_blocks, "number long")
        .write.save(format="noop", mode="append")
    )


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever ``name`` or ``part`` changes."""
    for batch in filter(len, batches):
        changes = (
            pc.not_equal(batch[key][1:], batch[key][:-1]).fill_null(True)
            for key in ("name", "part")
        )
        boundaries = [i + 1 for i in pc.indices_nonzero(pc.or_(*changes)).to_pylist()]
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise([0, *boundaries, len(batch)])
        )


@contextmanager
def _writing_from(
    files: FileSystem, folder: str, name: str, offset: int
) -> Iterator[BinaryIO]:
    """Open a file for an idempotent write, so retried or concurrent task attempts produce the same bytes."""
    path = f"{folder}/{name}"
    files.create_dir(path.rpartition("/")[0])
    if isinstance(files, LocalFileSystem):
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.seek(offset)
            yield file
            file.flush()
            os.fsync(file)
    else:
        with files.open_output_stream(
            temp_path := f"{folder}-parts/{uuid4()}", compression=None
        ) as file:
            yield file
        files.move(temp_path, path)
