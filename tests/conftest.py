"""Shared fixtures for Spark sessions, datasets and job results.

The TEST_DATA_DIR environment variable points to the directory containing the sample datasets.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from matchprint.session import (
    MAX_BROADCAST_ROWS,
    MAX_DIRECT_SCOPE,
    MAX_GROUP_ROWS,
    MAX_PAIR_BLOCK,
    build_session,
)
from tests.awkward_tables import write_edge_case_tables, write_tables

# Use low limits so that small tables exercise the large-scale code paths, in a non-UTC time zone.
LOW_LIMIT_SETTINGS = {
    MAX_GROUP_ROWS: "25",
    MAX_PAIR_BLOCK: "12",
    MAX_DIRECT_SCOPE: "15",
    MAX_BROADCAST_ROWS: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.unionOutputPartitioning": "true",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


class JobOutcome(NamedTuple):
    """A job, its output table and its input data directory."""

    job: object
    table: pa.Table
    data_dir: str


def _create_low_limit_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in LOW_LIMIT_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("matchprint-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cramped(spark):
    """Return a session that treats even small groups as skewed and disables automatic broadcast joins."""
    return _create_low_limit_session(spark)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    return {
        "small": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "medium": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "cramped_medium": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


def _uses_outcome_fixture(test: pytest.Item) -> bool:
    return "outcome" in test.fixturenames


def pytest_collection_modifyitems(items):
    """Reorder tests so that those waiting on a background job run last."""
    items.sort(key=_uses_outcome_fixture)


@pytest.fixture(scope="session", autouse=True)
def background_jobs(request, spark, data_dirs):
    """Run the selected tests' jobs concurrently, since query planning dominates small jobs' runtime."""

    def run_job(job, dataset):
        session = (
            _create_low_limit_session(spark)
            if dataset in ("awkward", "cramped_medium")
            else spark.newSession()
        )
        return JobOutcome(
            job, job(session, data_dirs[dataset]).toArrow(), data_dirs[dataset]
        )

    cases = [
        test.callspec.params["outcome"]
        for test in filter(_uses_outcome_fixture, request.session.items)
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, background_jobs):
    """Return the job result for a case generated by `comparing.parametrize_jobs`."""
    return background_jobs[request.param].result()
