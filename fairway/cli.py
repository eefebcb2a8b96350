"""Command-line interface. Each job is exposed as a subcommand, with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fairway.plans import (
    archive,
    boards,
    estimates,
    extraction,
    identity,
    intake,
    listings,
    lookups,
    market,
    models,
    pages,
    parsed_pages,
    publishing,
    report_files,
    services,
    ships,
    traffic,
    upkeep,
)
from fairway.sources import portal
from fairway.streaming import live

JOB_MODULES = [
    portal,
    intake,
    extraction,
    report_files,
    publishing,
    ships,
    listings,
    pages,
    parsed_pages,
    lookups,
    boards,
    services,
    archive,
    upkeep,
    market,
    traffic,
    identity,
    estimates,
    models,
    live,
]

# These settings are tuned for the jobs' performance and data volume; they do not affect results.
SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Pages and orders compress well but are expensive to process per row, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming queries keep state for every port call seen. Use RocksDB so the state need not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def discover_commands() -> dict[str, Callable]:
    """Map command names to jobs: the public functions defined in ``JOB_MODULES`` that take a ``spark`` parameter."""
    return {
        name.replace("_", "-"): function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters without a default become positional arguments."""
    parser = argparse.ArgumentParser(
        prog="fairway", description="Run one job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit was given"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="store the job's result as Parquet instead of previewing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in (jobs or discover_commands()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to the library's built-in commands."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, save_path = (options.pop(name) for name in ("job", "master", "save"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fairway").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = SparkSession.builder.appName("fairway").config(map=SPARK_SETTINGS)
        spark = (builder.master(master) if master else builder).getOrCreate()
    # The default of 200 shuffle partitions is too high in local mode, and streaming state is never coalesced.
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )

    result = job(spark, **options)
    if isinstance(result, DataFrame):
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show()


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    argument_kwargs = {
        "type": {datetime: _utc_time, date: date.fromisoformat}.get(
            value_type, value_type
        ),
        "nargs": "*" if get_origin(parameter.annotation) is Sequence else None,
    }
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **argument_kwargs)
    elif value_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            default=parameter.default,
            help="default: %(default)s",
            **argument_kwargs
        )


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
