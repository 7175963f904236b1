import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cupel.analytics import history
from cupel.jobs.lake import Lake
from cupel.operators import components, joins, merge, ordered
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_exports_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_exports_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_exports_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "lake"))


@pytest.fixture
def everything_is_hot(monkeypatch):
    """Lower the skew thresholds so that a few rows are enough to trigger salting and slicing."""
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(joins, "FREQUENT_KEY_ROWS", 10)
    monkeypatch.setattr(merge, "ROWS_PER_BUCKET", 2)
    monkeypatch.setattr(history, "ROWS_PER_BLOCK", 2)
    monkeypatch.setattr(components, "LINKS_PER_CONTRACTION", 2)


@pytest.fixture
def settings(spark):
    """Override Spark options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        spark.conf.set(key, value)
