from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark import SparkContext

from fitmill.operators import ordering
from fitmill.session import build_session, create_local_dataframe
from fitmill.sources.workspace import Workspace
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to catch results that depend on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture
def out(spark, tmp_path) -> Workspace:
    return Workspace.open(spark, tmp_path / "out")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def thin_slices(monkeypatch):
    """Split small inputs into many slices to exercise state carried across slice boundaries."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)


@pytest.fixture
def other_cluster(spark, monkeypatch):
    """Return a context manager that simulates two cores and three shuffle partitions."""

    @contextmanager
    def override_parallelism():
        original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", 3)
        try:
            with monkeypatch.context() as patch:
                patch.setattr(SparkContext, "defaultParallelism", 2)
                yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

    return override_parallelism
