"""The bronze layer: a typed, uncleaned copy of each extract."""

from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.types import StructType

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.operators.frames import literal_rows
from starsmelt.sources.delimited import CSV, Dialect, read_extract
from starsmelt.sources.folder import TableReader
from starsmelt.sources.load_log import SUCCESS, LoadRun, LogEntry, logged_load
from starsmelt.sources.tables import delete_rows, count_table_rows
from starsmelt.sources.warehouse import Warehouse


class BronzeLoadResult(NamedTuple):
    """The load log entry and the number of purged rows for each table."""

    outcomes: list[LogEntry]
    rows_purged: dict[str, int]


def get_extract_patterns(landing_dir: str) -> dict[str, str]:
    """Return a glob pattern for each extract in a landing directory.

    Patterns match files or subdirectories named after the table, such as ``crm_cust_info_0001.csv``, or named
    after the entity (case-insensitive) inside a source system directory, such as ``crm/CUST_INFO.csv``.
    """
    patterns = {}
    for name in schemas.BRONZE:
        source_system, _, entity = name.partition("_")
        entity_pattern = "".join(
            f"[{char}{char.upper()}]" if char.isalpha() else char for char in entity
        )
        patterns[name] = f"{landing_dir}/{{{name}*,*{source_system}/{entity_pattern}*}}"
    return patterns


def get_extract_schema(table_name: str, dialect: Dialect) -> StructType:
    """Return the declared schema of an extract in the given dialect."""
    has_dates = table_name == schemas.SALES and not dialect.integer_sales_dates
    return schemas.SALES_WITH_DATES if has_dates else schemas.BRONZE[table_name]


def purge_undated_customers(warehouse: Warehouse) -> int:
    """Delete bronze customer records whose create date was blank or zero, and return the number deleted."""
    return delete_rows(
        warehouse, layout.BRONZE[schemas.CUSTOMERS], isnull("cst_create_date")
    )


def read_extracts(
    spark: SparkSession, extract_paths: Mapping[str, str], dialect: Dialect = CSV
) -> TableReader:
    """Return a reader for the typed extracts. ``extract_paths`` maps each table to a file, directory or glob."""
    return lambda name: read_extract(
        spark, extract_paths[name], get_extract_schema(name, dialect), dialect
    )


def store_bronze(
    run: LoadRun, read_raw: TableReader, tables: Collection[str] = tuple(schemas.BRONZE)
) -> BronzeLoadResult:
    """Overwrite the bronze tables with raw data, then purge customers without a create date.

    Tables load concurrently and without a shuffle. A failed load leaves its table unchanged and doesn't stop the
    others.
    """
    rows_purged = dict.fromkeys(tables, 0)

    def load_table(name: str) -> LogEntry:
        log_entry = logged_load(run, layout.BRONZE[name], partial(read_raw, name))
        if name == schemas.CUSTOMERS and log_entry.status == SUCCESS:
            rows_purged[name] = purge_undated_customers(run.warehouse)
        return log_entry

    return BronzeLoadResult(
        run_concurrently(
            run.warehouse.spark, [partial(load_table, name) for name in tables]
        ),
        rows_purged,
    )


def load_bronze(
    run: LoadRun, extract_paths: Mapping[str, str], dialect: Dialect = CSV
) -> BronzeLoadResult:
    """Read the extract files and load them with ``store_bronze``."""
    return store_bronze(
        run, read_extracts(run.warehouse.spark, extract_paths, dialect), extract_paths
    )


def summarize_bronze_load(warehouse: Warehouse, result: BronzeLoadResult) -> DataFrame:
    """Return each table's logged load metrics alongside its exact current row count."""
    log_df = literal_rows(
        warehouse.spark,
        [
            entry._asdict() | {"rows_purged": result.rows_purged[entry.table_name]}
            for entry in result.outcomes
        ],
        "table_name string, status string, rows_loaded bigint, bad_lines bigint, rows_purged bigint",
    )
    row_counts_df = count_table_rows(warehouse, "bronze").withColumnRenamed(
        "row_count", "rows_stored"
    )
    return log_df.join(row_counts_df, "table_name", "left")
