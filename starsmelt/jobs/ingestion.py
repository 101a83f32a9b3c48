"""Jobs that restore delimited extract files from the line archive and ingest them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starsmelt import layout, schemas
from starsmelt.jobs.context import LOAD_TIME, TODAY, create_warehouse, read_raw_table
from starsmelt.plans import bronze, gold, refresh, silver
from starsmelt.plans.reconciliation import load_and_reconcile
from starsmelt.scratch import new_scratch_path
from starsmelt.sources.archive import (
    FILE_NAME_HASH_SQL,
    find_malformed_lines,
    restore_extracts,
    extract_file_name_hash,
)
from starsmelt.sources.delimited import CSV, FILE, TSV, ingest_csv, ingest_tsv
from starsmelt.sources.load_log import LoadRun, require_success
from starsmelt.sources.tables import create_table


def _restore_extract_files(
    spark: SparkSession, folder: str, archive: str, extracts: Iterable[str]
) -> dict[str, str]:
    return restore_extracts(
        read_raw_table(spark, folder, archive),
        extracts,
        new_scratch_path(spark, "extracts"),
    )


def _ingest(spark: SparkSession, folder: str, archive: str, table: str) -> DataFrame:
    read_extract = ingest_tsv if archive == schemas.TSV_ARCHIVE else ingest_csv
    path = _restore_extract_files(spark, folder, archive, [table])[table]
    schema = schemas.BRONZE[table]
    return create_table(
        create_warehouse(spark),
        layout.BRONZE[table],
        read_extract(spark, path, schema),
        schema,
    )


def ingest_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quoted customer CSV extract into a typed bronze table without cleaning it."""
    return _ingest(spark, folder, schemas.CSV_ARCHIVE, schemas.CUSTOMERS)


def ingest_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales CSV extract into a typed bronze table."""
    return _ingest(spark, folder, schemas.CSV_ARCHIVE, schemas.SALES)


def ingest_products_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product TSV extract, which uses month-first dates, into a typed bronze table."""
    return _ingest(spark, folder, schemas.TSV_ARCHIVE, schemas.PRODUCTS)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine each malformed line with its text, location and error, so that it can be fixed upstream."""
    malformed_df = find_malformed_lines(
        read_raw_table(spark, folder, schemas.CSV_ARCHIVE), schemas.BRONZE
    )
    return create_warehouse(spark).full_refresh(layout.REJECTED_LINES, malformed_df)


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six extracts, purge undated customers, and summarize the load log and stored tables."""
    extracts = _restore_extract_files(
        spark, folder, schemas.CSV_ARCHIVE, schemas.BRONZE
    )
    with LoadRun(create_warehouse(spark)) as run:
        load_result = bronze.load_bronze(run, extracts, CSV)
    return bronze.summarize_bronze_load(run.warehouse, load_result)


def reconcile_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract files with their headers, and reconcile line counts for each file."""
    archive = read_raw_table(spark, folder, schemas.CSV_ARCHIVE)
    part_counts_df = load_and_reconcile(
        create_warehouse(spark),
        _restore_extract_files(spark, folder, schemas.CSV_ARCHIVE, schemas.BRONZE),
    )
    file_names_df = archive.select("file_name").distinct()
    return (
        part_counts_df.join(
            file_names_df, extract_file_name_hash(FILE) == expr(FILE_NAME_HASH_SQL)
        )
        .groupBy("extract_name", "file_name")
        .agg(
            F.max("header_line").alias("header_line"),
            (F.sum(col("line_count") - 1) + 1).alias("line_count"),
            *[
                F.sum(column).alias(column)
                for column in (
                    "empty_lines",
                    "repeated_headers",
                    "rows_loaded",
                    "bad_lines",
                )
            ],
        )
    )


def dim_products_from_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension by loading the two TSV extracts through bronze, silver and gold."""
    extracts = _restore_extract_files(
        spark, folder, schemas.TSV_ARCHIVE, [schemas.PRODUCTS, schemas.CATEGORIES]
    )
    warehouse = create_warehouse(spark)
    with LoadRun(warehouse) as run:
        require_success(bronze.load_bronze(run, extracts, TSV).outcomes)
        require_success(
            silver.load_silver(
                run, warehouse.layer(layout.BRONZE), TODAY, LOAD_TIME, tables=extracts
            )
        )
        with run.attempt(layout.DIM_PRODUCTS) as attempt:
            attempt.stage(
                layout.DIM_PRODUCTS,
                gold.product_dimension(warehouse.layer(layout.SILVER)),
            )
    return warehouse.read(layout.DIM_PRODUCTS)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild bronze, silver, gold and the quality reports from the six extracts, and return the sales fact table."""
    extracts = _restore_extract_files(
        spark, folder, schemas.CSV_ARCHIVE, schemas.BRONZE
    )
    return refresh.refresh_warehouse(
        create_warehouse(spark), extracts, CSV, TODAY, LOAD_TIME
    ).sales
