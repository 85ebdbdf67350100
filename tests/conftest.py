"""Fixtures for the Spark session, input tables and a thread pool that runs marked jobs.

Query planning dominates the runtime on tables this small, so the jobs of all selected tests are
submitted up front and run concurrently. A test declares its job with
``@pytest.mark.job(run=..., tables=...)`` and gets the output from the ``result`` fixture.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache
from threading import Lock

import pytest

from ledgerfold.session import build_session
from ledgerfold.workspace import SHARED_FOLDER_SETTING, shared_folder
from tests.builders import make_edge_case_rows, read_tables, sample_folder, write_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Use a large UTC offset to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", SETTINGS)
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    shared_folder(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return a function that resolves a dataset name to its input directory.

    The name is a sample scale, ``mixed`` (the smallest sample plus edge-case rows) or ``empty``.
    Datasets are prepared lazily, so only tests that read a sample require the sample data.
    """
    root = tmp_path_factory.mktemp("tables")
    lock = Lock()

    @cache
    def prepare_dataset(name):
        if name == "empty":
            return write_tables(root / name)
        if name != "mixed":
            return sample_folder(name)
        sample = read_tables(sample_folder("sf0.001"))
        mixed = {
            table: sample[table] + rows for table, rows in make_edge_case_rows().items()
        }
        return write_tables(root / name, **mixed)

    def get_data_dir(name):
        with lock:
            return prepare_dataset(name)

    return get_data_dir


def _data_dir_for_test(item, folders) -> str:
    marker = item.get_closest_marker("job")
    return folders(marker.kwargs.get("tables", "mixed") if marker else "mixed")


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request, spark, folders):
    def run_job(item):
        job = item.get_closest_marker("job").kwargs["run"]
        return job(spark, _data_dir_for_test(item, folders)).toArrow()

    pool = ThreadPoolExecutor(5)
    marked_items = [
        item for item in request.session.items if item.get_closest_marker("job")
    ]
    yield {item.nodeid: pool.submit(run_job, item) for item in marked_items}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def alone(started_jobs):
    """Wait for all background jobs to finish, for tests that modify or measure shared state."""
    wait(started_jobs.values())


@pytest.fixture
def data_dir(request, folders):
    """Return the job's input directory: the ``mixed`` dataset unless the marker overrides it."""
    return _data_dir_for_test(request.node, folders)


@pytest.fixture
def result(request, started_jobs):
    """Return the output of the test's job as an Arrow table."""
    return started_jobs.pop(request.node.nodeid).result()


def pytest_collection_modifyitems(items):
    """Run tests without a job marker first, to overlap with background jobs, and ``alone`` tests last."""
    items.sort(key=lambda item: item.get_closest_marker("job") is not None)
    items.sort(key=lambda item: "alone" in item.fixturenames)
