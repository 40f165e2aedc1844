"""Spark session and dataset fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from reelrank.plans import all_jobs
from reelrank.sources.scratch import scratch_scope
from tests import odd_data
from tests.support import write_dataset

# Skip the optimizing JIT compiler: it only adds overhead across thousands of tiny Spark jobs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Yield a local session with a non-UTC time zone, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.default.parallelism", "3")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session
    session.stop()


class DataFolders(dict):
    """Maps dataset names to folders. Other names resolve under TEST_DATA_DIR, which must be set."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            raise LookupError(f"set TEST_DATA_DIR to the folder that holds {name}")
        return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return the folders of the external datasets, an edge-case dataset and an empty dataset."""
    return DataFolders(
        odd=write_dataset(tmp_path_factory.mktemp("odd"), **odd_data.tables()),
        empty=write_dataset(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="module")
def job_runs(request, spark, datasets):
    """Submit each ``(job, dataset)`` pair used by the module's selected tests to a thread pool.

    Scheduling overhead dominates on small tables, so running jobs concurrently saves minutes.
    """

    def run_job(job, dataset):
        with scratch_scope(spark):
            return all_jobs()[job](spark, datasets[dataset]).toArrow()

    requested_runs = [
        (item.callspec.params["job"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {key: pool.submit(run_job, *key) for key in dict.fromkeys(requested_runs)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, dataset):
    """Return the output of ``job`` on ``dataset`` with default arguments, as an Arrow table."""
    return job_runs[job, dataset].result()


@pytest.fixture
def folder(datasets, dataset):
    """Return the folder of the test's ``dataset``."""
    return datasets[dataset]
