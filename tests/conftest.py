import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logmill import LogTable, build_session
from tests.support.files import write_folder
from tests.support.odd_logs import write_edge_case_log_home

_test_outcomes = {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("logmill-tests", "local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_home(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_home(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_home(tmp_path_factory):
    return write_edge_case_log_home(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds DataFrames from tuples. Using Arrow avoids a Python worker on every action."""

    def create_df(rows, ddl):
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )

    return create_df


@pytest.fixture
def table_of(spark, tmp_path):
    """Return a factory that writes files to ``tmp_path / "logs"`` and opens a ``LogTable`` with the given options."""

    def open_table(files, **options):
        return LogTable(spark, logDir=write_folder(tmp_path / "logs", files), **options)

    return open_table


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def check(request, name):
    """Run an assertion parametrized by job name and report the result for the current test case.

    Small jobs leave most cores idle, so the first case runs all selected cases of the test concurrently.
    """

    def run_assertion(assertion):
        test_func = request.function
        if test_func not in _test_outcomes:
            job_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(6) as pool:
                _test_outcomes[test_func] = {
                    job_name: pool.submit(assertion, job_name) for job_name in job_names
                }
        _test_outcomes[test_func][name].result()

    return run_assertion
