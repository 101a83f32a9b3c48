"""Jobs that clean source tables, write them to the silver layer and read back the result."""

from pyspark.sql import DataFrame, SparkSession

from starsmelt import layout, schemas
from starsmelt.jobs.context import (
    DELTA_LOAD_TIME,
    LOAD_TIME,
    TODAY,
    create_warehouse,
    read_raw_table,
    build_silver_layer,
    write_silver_table,
)
from starsmelt.plans import silver
from starsmelt.sources.folder import make_parquet_reader
from starsmelt.sources.load_log import LoadRun, require_success


def _clean(
    spark: SparkSession,
    folder: str,
    table: str,
    rules: silver.CleaningRules = silver.STANDARD_RULES,
) -> DataFrame:
    return write_silver_table(
        create_warehouse(spark), table, build_silver_layer(spark, folder, rules)(table)
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per CRM customer, with cleaned text and decoded marital status and gender."""
    return _clean(spark, folder, schemas.CUSTOMERS)


def silver_customers_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean CRM customers without deduplicating by ID."""
    return _clean(spark, folder, schemas.CUSTOMERS, silver.KEEP_ALL_RULES)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean product versions: split keys, fill missing costs, decode product lines and recompute end dates."""
    return _clean(spark, folder, schemas.PRODUCTS)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales lines with cleaned keys, parsed dates and repaired amounts and prices."""
    return _clean(spark, folder, schemas.SALES)


def silver_sales_text_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the sales delta, whose dates are strings and may be the zero date."""
    sales_df = silver.silver_sales(read_raw_table(spark, folder, schemas.SALES_DELTA))
    return write_silver_table(
        create_warehouse(spark), schemas.SALES, sales_df, DELTA_LOAD_TIME
    )


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ERP demographics: conform customer numbers to the CRM, null future birthdates and standardize gender."""
    return _clean(spark, folder, schemas.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ERP locations: conform customer numbers to the CRM and standardize country names."""
    return _clean(spark, folder, schemas.LOCATIONS)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line breaks and padding from ERP categories."""
    return _clean(spark, folder, schemas.CATEGORIES)


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all six silver tables in one logged run, and report counts of rows, nulls and unknown values."""
    read_bronze = make_parquet_reader(spark, folder)
    with LoadRun(create_warehouse(spark)) as run:
        require_success(silver.load_silver(run, read_bronze, TODAY, LOAD_TIME))
    return silver.summarize_silver(read_bronze, run.warehouse.layer(layout.SILVER))
