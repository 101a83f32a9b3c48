"""Shared fixtures for the Spark session, source tables and empty warehouses."""

import os
from pathlib import Path

import pytest

from starsmelt import Warehouse, build_session
from tests.helpers import settings, with_empty_catalog
from tests.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        local_cores=8,
        settings={
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the folder containing the source tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(data_dir, tmp_path_factory):
    """Return a folder containing the smallest source tables with edge-case rows added."""
    folder = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(data_dir / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return with_empty_catalog(Warehouse(spark, str(tmp_path / "warehouse")))


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and shuffle partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
