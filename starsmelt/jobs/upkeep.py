"""Jobs for in-place table maintenance and for demonstrating recovery from load failures."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, trunc, xxhash64
from pyspark.sql.types import IntegerType

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.jobs.context import (
    DELTA_LOAD_TIME,
    LOAD_TIME,
    TODAY,
    clean_sales,
    reopen_in_new_session,
    create_warehouse,
    read_raw_table,
    write_silver_table,
)
from starsmelt.operators.aggregates import total
from starsmelt.operators.frames import with_label_columns
from starsmelt.plans import bronze, gold, silver
from starsmelt.plans.resume import LoadStopped, load_progress, resume_load
from starsmelt.scratch import materialize
from starsmelt.sources.compaction import compact_table
from starsmelt.sources.folder import make_parquet_reader
from starsmelt.sources.load_log import LoadRun, logged_load, read_log, require_success
from starsmelt.sources.tables import (
    build_table_inventory,
    cast_table_columns,
    update_rows,
)
from starsmelt.sources.warehouse import Warehouse

# In-place replacements for country values, applied by exact match.
COUNTRY_PATCHES = {"DE": "Germany", "US": "United States", None: "N/A"}
# Tables that a quarterly delivery may include.
DELTA_TABLES = (
    schemas.CUSTOMER_DELTA,
    schemas.PRODUCT_DELTA,
    "erp_loc_delta",
    schemas.SALES_DELTA,
)


def _create_table_copy(
    spark: SparkSession, folder: str, name: str
) -> tuple[Warehouse, layout.Table]:
    warehouse = create_warehouse(spark)
    table = layout.BRONZE[name]
    warehouse.full_refresh(table, read_raw_table(spark, folder, name))
    return warehouse, table


def purge_undated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Delete customer records without a valid create date from a stored bronze table."""
    warehouse, table = _create_table_copy(spark, folder, schemas.CUSTOMERS)
    bronze.purge_undated_customers(warehouse)
    return warehouse.read(table)


def patch_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Replace country codes with full names and nulls with "N/A" in a stored location table."""
    warehouse, table = _create_table_copy(spark, folder, schemas.LOCATIONS)
    updates = [
        (col("cntry").eqNullSafe(old), {"cntry": new})
        for old, new in COUNTRY_PATCHES.items()
    ]
    update_rows(warehouse, table, updates)
    return warehouse.read(table)


def retype_sales_money(spark: SparkSession, folder: str) -> DataFrame:
    """Cast a stored sales table's monetary columns from decimal to integer."""
    warehouse, table = _create_table_copy(spark, folder, schemas.SALES)
    cast_table_columns(
        warehouse, table, {"sls_sales": IntegerType(), "sls_price": IntegerType()}
    )
    return warehouse.read(table)


def logged_delta_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load a quarterly delivery twice and return the load log, which records missing source tables as failed."""
    read_source = make_parquet_reader(spark, folder)
    warehouse = create_warehouse(spark)
    readers = {
        layout.Table("bronze", name): partial(read_source, name)
        for name in DELTA_TABLES
    }
    for _ in range(2):
        with LoadRun(warehouse) as run:
            run_concurrently(
                spark,
                [
                    partial(logged_load, run, table, reader)
                    for table, reader in readers.items()
                ],
            )
    return read_log(warehouse).select(
        "run_no", "table_name", "status", "rows_loaded", "load_time", "message"
    )


def resume_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load in its sales step, resume it twice in other sessions, and report which run completed each table."""
    warehouse = create_warehouse(spark)
    load_id = TODAY.isoformat()
    load_args = (make_parquet_reader(spark, folder), load_id, TODAY, LOAD_TIME)
    with suppress(LoadStopped):
        resume_load(
            reopen_in_new_session(warehouse),
            *load_args,
            must_stop=lambda step: step == "silver_sales"
        )
    resume_load(reopen_in_new_session(warehouse), *load_args)
    resume_load(warehouse, *load_args)
    return load_progress(warehouse, load_id)


def _build_silver_sales_delta(spark: SparkSession, folder: str) -> DataFrame:
    cleaned_df = silver.silver_sales(read_raw_table(spark, folder, schemas.SALES_DELTA))
    return silver.to_silver_schema(schemas.SALES, cleaned_df, DELTA_LOAD_TIME)


def reopen_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build each layer in a separate session and return the table inventory from a fourth session."""
    read_source = make_parquet_reader(spark, folder)
    warehouse = create_warehouse(spark)
    run_concurrently(
        spark,
        [
            partial(warehouse.full_refresh, table, read_source(name))
            for name, table in layout.BRONZE.items()
        ],
    )
    with LoadRun(reopen_in_new_session(warehouse)) as run:
        require_success(
            silver.load_silver(
                run, run.warehouse.layer(layout.BRONZE), TODAY, LOAD_TIME
            )
        )
    with LoadRun(reopen_in_new_session(warehouse)) as run:
        run.warehouse.require(*layout.SILVER.values())
        run.warehouse.append_rows(
            layout.SILVER[schemas.SALES], _build_silver_sales_delta(spark, folder)
        )
        gold.load_gold(run, run.warehouse.layer(layout.SILVER))
    reopened_warehouse = reopen_in_new_session(warehouse)
    reopened_warehouse.require(
        *layout.BRONZE.values(),
        *layout.SILVER.values(),
        *gold.DIMENSIONS,
        layout.FACT_SALES
    )
    return build_table_inventory(reopened_warehouse, ["bronze", "silver", "gold"])


def compact_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the sales delta in small batches, then return monthly totals and file counts before and after compaction."""
    warehouse = create_warehouse(spark)
    table = layout.SILVER[schemas.SALES]
    num_batches = 4
    write_silver_table(warehouse, schemas.SALES, clean_sales(spark, folder))
    sales_delta_df = materialize(
        _build_silver_sales_delta(spark, folder), "delivered-sales"
    )
    for batch_id in range(num_batches):
        warehouse.append_rows(
            table,
            sales_delta_df.filter(
                pmod(xxhash64("sls_ord_num"), num_batches) == batch_id
            ),
        )

    def compute_monthly_totals(stage: str) -> DataFrame:
        sales_df = warehouse.read(table)
        totals_df = sales_df.groupBy(
            trunc("sls_order_dt", "month").alias("order_month")
        ).agg(
            count("*").alias("line_count"),
            total("sls_sales").alias("sales_total"),
            lit(len(sales_df.inputFiles())).cast("bigint").alias("table_files"),
        )
        return with_label_columns(totals_df, stage=stage)

    before_df = materialize(compute_monthly_totals("before"), "months")
    compact_table(warehouse, table)
    return before_df.unionByName(compute_monthly_totals("after"))
