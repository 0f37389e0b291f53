"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from claimflow.operators.ordered import SMALL_GROUP_SETTING
from claimflow.session import get_session
from claimflow.sources.parquet import write_observed
from tests.awkward import generate_edge_case_tables
from tests.compare import get_executed_plan
from tests.rows import write_data_dir
from tests.site import Site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks, as a cluster would.

    Test data is tiny, so JIT compilation is limited, and Spark's plan descriptions and UI history
    are reduced to cut overhead across thousands of jobs.
    """
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
        ),
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session("claimflow-tests", spark_conf)


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that simulates large data: auto-broadcast is off and small groups count as skewed.

    Its time zone has a daylight saving gap in spring, which must not shift any timestamp.
    """
    session = spark.newSession()
    session.conf.set(SMALL_GROUP_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def spread_spark(spark):
    """A session that uses shuffle joins and writes one file per shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """The initial plan of each DataFrame materialized with observed metrics, e.g. in a merge."""
    plans = []

    def capture_plan_and_write(df, *args, **metrics):
        plans.append(get_executed_plan(df).partition("Initial Plan")[2])
        return write_observed(df, *args, **metrics)

    monkeypatch.setattr(
        "claimflow.sources.scratch.write_observed", capture_plan_and_write
    )
    return plans


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample data directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data directory with about 18,000 claim rows."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """A data directory ten times the size of ``sample_dir``, for measuring forecast accuracy."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small data directory with many nulls, ties, duplicates, hot keys and boundary values."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory of empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def site(spark, tmp_path) -> Site:
    """An isolated environment with new storage zones, a new warehouse and no temporary views."""
    return Site(spark.newSession(), tmp_path)
