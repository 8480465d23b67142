import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame, SparkSession

from taskloom.operators.ordering import MIN_SLICE_ROWS_SETTING
from taskloom.session import configure
from taskloom.sources.versions import VersionLog
from tests.awkward import generate_edge_case_tables
from tests.build import DataFolder, make_arrow_table


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the sample data set in TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # The next three only speed up tests, by reusing generated code and not capturing call sites.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(pytestconfig) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--scale"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path of a dataset large enough to evaluate models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return DataFolder(tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_tables()
    )


@pytest.fixture
def data(tmp_path) -> DataFolder:
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame with an input table's schema."""

    def make_df(table: str, *rows: dict) -> DataFrame:
        return spark.createDataFrame(make_arrow_table(table, list(rows)))

    return make_df


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(setting) -> None:
    """Lower the minimum slice size so groups of a few dozen rows use the large-group code path."""
    setting(MIN_SLICE_ROWS_SETTING, 5)


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that fails the job just before or after its nth version publish."""
    original_publish = VersionLog.publish

    @contextmanager
    def inject_failure(nth: int = 1, published: bool = False):
        attempts = count(1)

        def failing_publish(version_log, version):
            should_fail = next(attempts) == nth
            if published or not should_fail:
                original_publish(version_log, version)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionLog, "publish", failing_publish)
            yield

    return inject_failure
