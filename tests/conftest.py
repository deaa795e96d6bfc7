import os
from collections.abc import Callable, Iterator

import numpy as np
import pytest
from pyspark.sql import SparkSession

from reeltone.session import start_session
from tests.support import odd_rows
from tests.support.plain_models import DenseTables
from tests.support.tables import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Keep even tiny tables in multiple partitions and Arrow batches to mimic large inputs.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = start_session("reeltone tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_source() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **odd_rows.all_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request) -> str:
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture(scope="session")
def odd_dense(odd_source) -> DenseTables:
    return DenseTables.read(odd_source)


@pytest.fixture(scope="session")
def sparse_rows():
    """Return a sparse feature matrix, including duplicate and all-zero rows, and random binary labels."""
    rng = np.random.default_rng(3)
    features = rng.integers(1, 5, (300, 2500)) * (
        rng.random((300, 2500)) < 1 / np.arange(2, 2502) ** 0.9
    )
    return np.vstack([features, features[:20], np.zeros((5, 2500))]), rng.integers(
        2, size=325
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))
