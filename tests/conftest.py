"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from rowferry.session import build_session
from rowferry.sources.tables import Table
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a DST gap in the test data's date range, to expose time zone shifts.

    Failed tasks are retried once, to mimic task retries on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    timezone_class = session._jvm.java.util.TimeZone
    timezone_class.setDefault(timezone_class.getTimeZone("UTC"))
    session._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def built_dirs(sample_dir, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(Path(sample_dir), edge_case_dir)
    write_empty_tables(Path(sample_dir), empty_dir)
    return {"awkward": str(edge_case_dir), "empty": str(empty_dir)}


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, built_dirs, session_setting) -> str:
    """Parametrize a test over sample, edge-case and empty tables with the same schemas.

    The last two use a tiny advisory partition size so skewed partitions are split as at scale.
    """
    if request.param == "sample":
        return sample_dir
    session_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return built_dirs[request.param]


@pytest.fixture
def out(tmp_path) -> Path:
    """Return an output path with special characters to expose globbing and URL encoding bugs."""
    return tmp_path / "out [1] 50%+é"


@pytest.fixture
def session_setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_setting(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_setting
    for name, value in original_settings.items():
        spark.conf.set(name, value)
