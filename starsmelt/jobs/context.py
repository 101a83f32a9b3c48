"""Shared job setup: load dates for the two batches and helpers that build layers from a source folder."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starsmelt import layout, schemas
from starsmelt.plans.gold import Star, build_star
from starsmelt.plans.silver import (
    STANDARD_RULES,
    CleaningRules,
    to_silver_schema,
    build_silver_tables,
)
from starsmelt.scratch import new_scratch_path
from starsmelt.sources.folder import TableReader, make_parquet_reader
from starsmelt.sources.warehouse import Warehouse

# Use fixed dates instead of the system clock so that job results are reproducible.
TODAY = date(2025, 1, 1)
LOAD_TIME = datetime(2025, 1, 1)
DELTA_LOAD_TIME = datetime(2025, 4, 1)


def _generate_prefix() -> str:
    return f"job_{uuid.uuid4().hex[:12]}_"


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with unique database names in the session's shared checkpoint directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), _generate_prefix())


def reopen_in_new_session(warehouse: Warehouse) -> Warehouse:
    """Simulate opening the warehouse in a new process with no metastore: files exist, but tables are unregistered."""
    return Warehouse(warehouse.spark, warehouse.root, _generate_prefix())


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a source table without cleaning it."""
    return make_parquet_reader(spark, folder)(table)


def build_silver_layer(
    spark: SparkSession, folder: str, rules: CleaningRules = STANDARD_RULES
) -> TableReader:
    """Return a reader for the silver tables, defined as queries over the source tables."""
    return build_silver_tables(make_parquet_reader(spark, folder), TODAY, rules)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned sales lines."""
    return build_silver_layer(spark, folder)(schemas.SALES)


def build_star_schema(
    spark: SparkSession, folder: str, rules: CleaningRules = STANDARD_RULES
) -> Star:
    """Build the star schema from the source tables without publishing it."""
    return build_star(spark, build_silver_layer(spark, folder, rules))


def write_silver_table(
    warehouse: Warehouse, table: str, df: DataFrame, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Overwrite a silver table with cleaned rows and read it back."""
    return warehouse.full_refresh(
        layout.SILVER[table], to_silver_schema(table, df, load_time)
    )
