"""Split CSV files of any size into records, in parallel and without a shuffle.

A line break only ends a record outside quotes, and a split in the middle of a file does not know its initial quote
state. The first pass therefore parses each split under both states and validates its UTF-8. The small per-split
summaries then determine each split's first record boundary, and the second pass reads from one boundary to the next.
"""

import math
import os
import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairway.sources.file_tree import open_file, estimate_task_count
from fairway.sources.storage import (
    DRAFT,
    PREVIOUS,
    ensure_checkpoint_dir,
    task_file,
    work_table,
)

# A parsed block takes many times its raw size in memory, so blocks are much smaller than splits.
BYTES_AT_ONCE, MIN_SPLIT_BYTES = 2**18, 2**22

# Quoting can only begin at the start of a field. The last group captures a record with an unclosed quote.
RECORD_OR_REMAINDER_PATTERN = re.compile(
    rb'((?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+)\n|(.+)', re.DOTALL
)
EMPTY_LINES = (b"", b"\r")

# Non-data files in a directory of part files: markers, checksums, temporary files and previous versions.
IGNORED_PATH_PATTERN = re.compile(
    rf"/(?:{DRAFT}|{PREVIOUS}|_temporary/)|/[_.][^/]*\Z(?<!\.[cC][sS][vV])"
)

SPLIT_SUMMARY_SCHEMA = "start long, bad_offset long, first_start array<long>, n_ended array<long>, ends_inside array<boolean>"
SPANS_SCHEMA = "name string, size long, problem string, header string, start long, stop long, n_before long"


class MalformedCsvError(ValueError):
    """Raised when a file is not valid UTF-8 or has an unclosed quote."""


class NotUtf8Error(MalformedCsvError):
    """Raised when a file is not valid UTF-8."""


class Span(NamedTuple):
    """The lines starting in byte range ``[start, stop)`` of a ``size``-byte file, preceded by ``n_before`` records."""

    path: str
    size: int
    start: int
    stop: int
    n_before: int = 0


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, str | None]:
    """Return the ordered records of a file or directory (sorted by file name), and the first record, if any.

    Each record has its ``file``, its 1-based ``number`` within that file, and its ``text`` without the line terminator.
    A BOM and empty lines are dropped. All files are validated eagerly, and a malformed file raises.
    """
    files, root = task_file(spark, path)
    if (root_info := files.get_file_info(root)).is_file:
        sizes = {root: root_info.size}
    else:
        entries = (
            entry
            for entry in files.get_file_info(FileSelector(root, recursive=True))
            if entry.is_file
        )
        sizes = {
            entry.path: entry.size
            for entry in entries
            if not IGNORED_PATH_PATTERN.search(entry.path, len(root))
        }

    split_size = _compute_split_size(spark, sum(sizes.values()))
    splits = [
        Span(name, size, pos, pos + split_size)
        for name, size in sorted(sizes.items())
        for pos in range(0, size, split_size)
    ]
    n_tasks = max(
        math.ceil(sum(sizes.values()) / split_size),
        min(len(splits), spark.sparkContext.defaultParallelism),
        1,
    )

    def map_spans(
        spans: list[Span],
        read_fn: Callable[[FileSystem, Span], Iterator[dict]],
        ddl: str,
    ) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        broadcast_spans = spark.sparkContext.broadcast(list(map(tuple, spans)))

        def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for i in (i for batch in batches for i in batch["id"].to_pylist()):
                for values in read_fn(files, Span(*broadcast_spans.value[i])):
                    yield pa.record_batch(values, schema=to_arrow_schema(schema))

        return spark.range(len(spans), numPartitions=n_tasks).mapInArrow(
            read_spans, schema
        )

    summaries, spans = (
        map_spans(splits, _summarise_split, SPLIT_SUMMARY_SCHEMA).collect(),
        [],
    )
    for name, file_summaries in groupby(
        zip(splits, summaries), lambda pair: pair[0].path
    ):
        spans += _resolve_spans(
            name, sizes[name], (summary.asDict() for _, summary in file_summaries)
        )
    return map_spans(
        spans, _iter_records, "file string, number long, text string"
    ), _read_first_record(files, spans)


def split_into_spans(files_df: DataFrame, input_dir: str) -> DataFrame:
    """Validate each file that ``list_files`` found under ``input_dir``, and split it into record-aligned spans.

    Files are treated independently: each has its own ``header`` (its first record), and an invalid file does not affect
    the others. An invalid file yields a single row with its ``problem``: ``unreadable``, ``not_utf8``, ``malformed``
    (unclosed quote) or ``empty`` (no records). All work runs on executors, so file count and size are unrestricted.
    """
    spark = files_df.sparkSession
    files, root = task_file(spark, input_dir)
    split_size = _compute_split_size(
        spark, files_df.agg(F.sum("n_bytes")).first()[0] or 0
    )
    n_tasks = estimate_task_count(files_df, col("n_bytes"))

    def summarise(split: dict) -> list[dict]:
        span = Span(
            f"{root}/{split['name']}",
            split["size"],
            split["start"],
            split["start"] + split_size,
        )
        try:
            return [
                split
                | {
                    name: value
                    for name, (value,) in next(_summarise_split(files, span)).items()
                }
            ]
        except OSError:
            return [split]

    def resolve_file(file: dict) -> list[dict]:
        summaries = sorted(file.pop("summaries"), key=lambda summary: summary["start"])
        if not all(summary["n_ended"] for summary in summaries):
            return [file | {"problem": "unreadable"}]
        try:
            spans = _resolve_spans(f"{root}/{file['name']}", file["size"], summaries)
        except MalformedCsvError as error:
            return [
                file
                | {
                    "problem": (
                        "not_utf8" if isinstance(error, NotUtf8Error) else "malformed"
                    )
                }
            ]
        header = _read_first_record(files, spans)
        return [file | span._asdict() | {"header": header} for span in spans] or [
            file | {"problem": "empty"}
        ]

    def flat_map(
        df: DataFrame, map_fn: Callable[[dict], list[dict]], ddl: str
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    [result for row in batch.to_pylist() for result in map_fn(row)],
                    schema,
                )

        return df.mapInArrow(map_batches, ddl)

    start_offsets = sequence(
        lit(0), greatest(col("n_bytes") - 1, lit(0)), lit(split_size)
    )
    splits = files_df.select(
        "name", col("n_bytes").alias("size"), explode(start_offsets).alias("start")
    )
    summaries = flat_map(
        splits.repartition(n_tasks),
        summarise,
        f"name string, size long, {SPLIT_SUMMARY_SCHEMA}",
    )
    # Collecting per file is safe: a terabyte has about 8,000 splits, and each summary is only a few numbers.
    summary_list = collect_list(struct(summaries.columns[2:])).alias("summaries")
    spans = flat_map(
        summaries.repartition(n_tasks, "name")
        .groupBy("name", "size")
        .agg(summary_list),
        resolve_file,
        SPANS_SCHEMA,
    )
    return work_table(spans, f"{ensure_checkpoint_dir(spark)}/spans-{uuid4()}")


def read_span_records(spans: DataFrame, input_dir: str) -> DataFrame:
    """Read the spans from ``split_into_spans`` as records, each with its ``number`` within its file and its ``text``.

    A span's records are contiguous and ordered within one partition. They inherit the span's ``name``, ``start`` and
    any added columns. Record text is never shuffled. The job fails if a file's size has changed since it was split.
    """
    files, root = task_file(spans.sparkSession, input_dir)
    valid_df = spans.where(col("problem").isNull()).drop("problem", "header")
    passthrough_schema = valid_df.drop("size", "stop", "n_before").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL("number long, text string")]
    )

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                span = Span(
                    f"{root}/{row['name']}",
                    row["size"],
                    row["start"],
                    row["stop"],
                    row["n_before"],
                )
                for chunk in _iter_records(files, span):
                    passthrough = batch.select(passthrough_schema.names).take(
                        np.full(len(chunk["text"]), i)
                    )
                    yield pa.record_batch(
                        [*passthrough.columns, chunk["number"], chunk["text"]],
                        schema=arrow_schema,
                    )

    return valid_df.repartition(
        estimate_task_count(valid_df, col("stop") - col("start"))
    ).mapInArrow(read_spans, schema)


def _compute_split_size(spark: SparkSession, n_bytes: int) -> int:
    """Size splits like Spark's file readers: one per core given enough data, capped at ``maxPartitionBytes``."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(
        max_partition_bytes,
        max(
            math.ceil(n_bytes / spark.sparkContext.defaultParallelism), MIN_SPLIT_BYTES
        ),
    )


def _resolve_spans(path: str, size: int, summaries: Iterable[dict]) -> list[Span]:
    """Propagate the quote state through a file's ordered split summaries, and return record-aligned spans."""
    starts, n_records, in_quotes = [], 0, False
    for summary in summaries:
        if summary["bad_offset"] is not None:
            raise NotUtf8Error(
                f"{path} is not UTF-8 from byte {summary['bad_offset']} on"
            )
        if summary["first_start"][in_quotes] is not None:
            starts.append((summary["first_start"][in_quotes], n_records + in_quotes))
        n_records = n_records + summary["n_ended"][in_quotes]
        in_quotes = summary["ends_inside"][in_quotes]
    if in_quotes:
        raise MalformedCsvError(
            f"Record {n_records + 1} of {path} has a quote that is never closed"
        )
    bounds = zip(starts, [*starts[1:], (size, n_records)])
    return [
        Span(path, size, start, stop, n_before)
        for (start, n_before), (stop, n_at_stop) in bounds
        if n_at_stop > n_before
    ]


def _read_first_record(files: FileSystem, spans: list[Span]) -> str | None:
    return next(
        (
            text.decode()
            for span in spans[:1]
            for chunk in _iter_records(files, span)
            for text in chunk["text"]
        ),
        None,
    )


def _iter_blocks(files: FileSystem, span: Span) -> Iterator[tuple[int, bytes]]:
    """Yield a span's lines in small newline-terminated blocks, each with its starting file offset."""
    with open_file(files, span.path) as file:
        if file.seek(0, os.SEEK_END) != span.size:
            raise OSError(f"{span.path} changed while it was read")
        file.seek(max(span.start - 1, 0))
        if span.start:
            file.readline(span.stop - span.start + 1)
        while (offset := file.tell()) < min(span.stop, span.size):
            block = (
                file.read(min(BYTES_AT_ONCE, span.stop - offset) - 1) + file.readline()
            )
            if offset == 0 and block.startswith(BOM_UTF8):
                offset, block = len(BOM_UTF8), block.removeprefix(BOM_UTF8)
            yield offset, block if block.endswith(b"\n") else block + b"\r\n"


def _cut(lines: bytes) -> tuple[list[bytes], bytes]:
    """Split ``lines`` into complete records without the trailing line feed, and any remainder with an unclosed quote."""
    if b'"' not in lines:
        return lines.split(b"\n")[:-1], b""
    matches = RECORD_OR_REMAINDER_PATTERN.findall(lines)
    return [record for record, remainder in matches if not remainder], matches[-1][1]


def _summarise_split(files: FileSystem, split: Span) -> Iterator[dict]:
    """Summarise a split for both initial states (outside and inside quotes), holding one block in memory at a time."""
    first_start = [split.start, None]
    n_ended = [0, 0]
    in_quotes = [False, True]
    bad_offset = None
    for offset, block in _iter_blocks(files, split):
        try:
            block.decode()
        except UnicodeDecodeError as error:
            bad_offset = offset + error.start
            break
        # Prepend a quote to start the block inside quotes. The two states usually converge after the first quoted field.
        initial_states = [False, True] if split.start else [False]
        parsed = {
            state: _cut(b'"' * state + block)
            for state in {in_quotes[initial_state] for initial_state in initial_states}
        }
        for initial_state in initial_states:
            records, remainder = parsed[in_quotes[initial_state]]
            if records and first_start[initial_state] is None:
                first_start[initial_state] = offset + len(records[0])
            n_ended[initial_state] += len(records) - sum(
                map(records.count, EMPTY_LINES)
            )
            in_quotes[initial_state] = bool(remainder)
    state_summary = {
        "first_start": [first_start],
        "n_ended": [n_ended],
        "ends_inside": [in_quotes],
    }
    yield {"start": [split.start], "bad_offset": [bad_offset]} | state_summary


def _iter_records(files: FileSystem, span: Span) -> Iterator[dict]:
    n_before, record_buffer = span.n_before, []
    for _, block in _iter_blocks(files, span):
        # Prepend a quote instead of the buffered partial record, so a record spanning many blocks is parsed only once.
        records, remainder = _cut(b'"' * bool(record_buffer) + block)
        if not records:
            record_buffer.append(block)
            continue
        if record_buffer:
            records[0] = b"".join([*record_buffer, records[0][1:]])
        record_buffer = [remainder] if remainder else []
        texts = [
            record.removesuffix(b"\r")
            for record in records
            if record not in EMPTY_LINES
        ]
        yield {
            "file": pa.repeat(span.path, len(texts)),
            "number": np.arange(len(texts)) + n_before + 1,
            "text": texts,
        }
        n_before += len(texts)
