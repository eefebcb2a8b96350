"""Tests that every job handles empty input tables."""

import inspect

import pytest
from pyspark.sql import DataFrame

from fairway.cli import discover_commands


def requires_only_data_dir(job) -> bool:
    signature = inspect.signature(job)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


@pytest.mark.parametrize(
    "name",
    [name for name, job in discover_commands().items() if requires_only_data_dir(job)],
)
def test_job_succeeds_on_empty_input(spark, empty_dir, name):
    # Each job must set the shared checkpoint directory itself, regardless of which job ran before it.
    spark.sparkContext.setCheckpointDir(None)

    n_rows = len(discover_commands()[name](spark, empty_dir).collect())

    assert n_rows == {"report-column-profile": 16, "approx-distinct-ships": 1}.get(
        name, 0
    )
