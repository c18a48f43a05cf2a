"""Shared fixtures for the Spark session, warehouses and test tables."""

from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from hindscore.session import build_session
from hindscore.sources.folder import Folder
from hindscore.sources.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.support import table_folder


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("hindscore-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Fail the n-th upcoming commit to any store, or to the given store, after its data is written."""
    original_publish = Folder.publish_json

    def inject_failure(n, store=""):
        commit_counter = count(1)

        def failing_publish(folder, name, content):
            if folder.path.endswith(f"{store}/_versions") and next(commit_counter) == n:
                raise InterruptedError("stopped by the test")
            original_publish(folder, name, content)

        monkeypatch.setattr(Folder, "publish_json", failing_publish)

    return inject_failure


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every subsequent Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small synthetic tables that cover edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample():
    """Return the directory of sample tables."""
    return table_folder("sf0.01")


@pytest.fixture(params=["awkward", "sample"])
def folder(request):
    """Parametrize a test over the edge-case and sample table directories."""
    return request.getfixturevalue(request.param)
