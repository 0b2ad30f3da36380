"""Shared fixtures: a single Spark application for all tests, and the test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.session import build_session
from tallystar.sources.literals import create_inline_table
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "OFF",
        # Use a time zone whose DST transition skips midnight, to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread(spark: SparkSession) -> SparkSession:
    """Create a session that plans small tables like large ones, with auto-broadcast and partition coalescing off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture
def table(spread: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame in the ``spread`` session from a DDL schema and rows.

    Single-column rows may be passed as scalars.
    """

    def create_df(schema: str, *rows: object) -> DataFrame:
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        return create_inline_table(
            spread, [row if isinstance(row, tuple) else (row,) for row in rows], types
        )

    return create_df


@pytest.fixture(scope="session")
def ordinary() -> str:
    """Return the directory of the standard raw tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small raw tables containing edge cases."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty raw tables."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0)
