"""Test helpers for writing, reading and comparing small tables."""

import csv
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, timestamp_seconds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairway import schema
from fairway.statements import statement

SCHEMAS = {
    "ports": schema.PORTS_SCHEMA,
    "verifier_lists": schema.VERIFIER_LISTS_SCHEMA,
    "crawl_runs": schema.CRAWL_RUNS_SCHEMA,
    "portal_crawls": schema.PORTAL_CRAWLS_SCHEMA,
    "portal_answers": schema.PORTAL_ANSWERS_SCHEMA,
    "listing_fetches": schema.LISTING_FETCHES_SCHEMA,
    "detail_pages": schema.DETAIL_PAGES_SCHEMA,
    "table_pages": schema.TABLE_PAGES_SCHEMA,
    "report_rows": schema.REPORT_ROWS_SCHEMA,
    "csv_files": schema.CSV_FILES_SCHEMA,
    "ship_exports": schema.SHIP_EXPORTS,
}


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are empty; missing dict fields are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
        input_rows = tables.get(name, [])
        rows = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(arrow_schema.names, row, strict=True))
            )
            for row in input_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_archive(data_dir: Path, df: DataFrame) -> str:
    """Write an archive with one pilotage call per ``id`` in ``df``, keeping its columns, and return the directory."""
    defaults = {
        "row_id": col("id"),
        "exported_at": timestamp_seconds(lit(0)),
        "no_pkk": format_string("PKK.DN.QXAAA.%07d", "id"),
        "layanan": lit("SPK PANDU"),
    }
    archive_df = df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
    archive_df.write.parquet(f"{data_dir}/report_rows.parquet")
    pq.write_table(
        pa.table({"verifier": ["PT LISTED"], "list_name": ["relabel"]}),
        data_dir / "verifier_lists.parquet",
    )
    return str(data_dir)


@cache
def load_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the DuckDB statement ``name`` against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(statement(name)))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_files(directory: Path, pattern: str = "*.csv") -> list[list[list[str]]]:
    """Read the records of each CSV file under ``directory``. A byte-order mark is preserved in the first field."""
    records_per_file = []
    for path in sorted(directory.rglob(pattern)):
        with path.open(newline="", encoding="utf-8") as file:
            records_per_file.append(list(csv.reader(file)))
    return records_per_file


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, including duplicate counts, ignoring order and comparing floats approximately."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    normalised_rows = [
        tuple(map(_normalise_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    ]
    return sorted(
        normalised_rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _normalise_value(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value
