"""Shared fixtures: the Spark session and the input tables for end-to-end job tests."""

import os

import hypothesis
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from layerwatch.session import build_session
from layerwatch.sources.feed import Feed, read_inbox_stream
from layerwatch.sources.tables import ARRIVAL_ORDER_COLUMNS, SCHEMAS, read_table
from layerwatch.streaming import change_log
from layerwatch.streaming.job import StreamJob
from tests.support import made_up

hypothesis.settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="subfolder of TEST_DATA_DIR with the stored tables to use",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("layerwatch-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def stored_tables():
    """Return a function mapping a scale factor to its data directory. Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of stored tables")
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    """Write small synthetic tables in which nearly every row is an edge case, and return their directory."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("tables"), **made_up.generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["made_up", "stored"])
def data_dir(request, made_up_dir):
    """Parametrize a test over the synthetic and stored tables."""
    if request.param == "made_up":
        return made_up_dir
    return request.getfixturevalue("stored_tables")(request.config.getoption("--scale"))


@pytest.fixture
def new_job(spark, tmp_path):
    """Return a factory for jobs that share output and checkpoint locations, to simulate restarts."""
    return lambda: StreamJob(spark, f"{tmp_path}/output", f"{tmp_path}/checkpoint")


@pytest.fixture
def new_feed(spark, made_up_dir, tmp_path):
    """Return a factory for feeds that deliver a table in a given number of bursts."""

    def make_feed(table, bursts, data_dir=made_up_dir):
        df = read_table(spark, data_dir, table)
        burst = F.ceil(
            F.cume_dist().over(Window.orderBy(ARRIVAL_ORDER_COLUMNS[table])) * bursts
        )
        return Feed(df.withColumn("burst", burst), "burst", f"{tmp_path}/feeds/{table}")

    return make_feed


@pytest.fixture
def run_with_restart(spark, new_feed, new_job, made_up_dir, tmp_path, monkeypatch):
    """Return a function that streams tables through a job in several micro-batches, with a restart partway through."""
    monkeypatch.setattr(change_log, "SNAPSHOT_BATCHES", 3)

    def run(build, tables, bursts=5, data_dir=made_up_dir):
        feeds = [new_feed(table, bursts, data_dir) for table in tables]
        assert all(feed.pending == bursts for feed in feeds)
        for bursts_in_run in (2, bursts - 2):
            job = new_job()
            build(
                job,
                *(
                    read_inbox_stream(
                        spark, f"{tmp_path}/feeds/{table}", SCHEMAS[table]
                    )
                    for table in tables
                ),
            )
            with job.running():
                for feed in feeds * bursts_in_run:
                    feed.deliver()
                    job.catch_up()
        job.close()
        return job

    return run
