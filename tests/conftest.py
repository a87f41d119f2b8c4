"""Shared fixtures for the Spark session and input table directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from offerflow.session import build_session
from tests import awkward
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on this, so use a zone with a fractional-hour offset from UTC and the business zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("offerflow-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables covering a wide range of edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session", params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest, awkward_dir: str) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return data_dir("sf0.01") if request.param == "sample" else awkward_dir
