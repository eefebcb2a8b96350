import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fairway.cli import SPARK_SETTINGS
from tests.odd_tables import generate_fuzz_tables
from tests.support import configured, write_tables

# Disable partition coalescing so that groups span partitions in small test data, as they do at scale.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    # Retry each failed task once to mimic task retries on a cluster.
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config(map=SPARK_SETTINGS | settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_fuzz_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    with configured(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Parametrize over the sample and fuzz tables, disabling partition coalescing for the latter."""
    if request.param == "odd":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")
