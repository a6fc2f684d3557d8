"""Shared fixtures: a Spark session and an empty store."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from daybook.session import build_session
from daybook.store import Store


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which are faster without the optimizing (C2) JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("daybook tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
