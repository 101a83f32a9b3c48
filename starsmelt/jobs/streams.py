"""Jobs that replay source tables through streaming queries and return the output tables.

After each input batch, the query restarts in a new session that is given only the warehouse path.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.jobs.context import (
    reopen_in_new_session,
    create_warehouse,
    read_raw_table,
    build_silver_layer,
)
from starsmelt.plans import gold
from starsmelt.sources.folder import make_parquet_reader
from starsmelt.sources.warehouse import Warehouse
from starsmelt.streaming import customers, sales
from starsmelt.streaming.replay import replay_extract, replay_table


def _replay(
    rows: DataFrame,
    build_writer: Callable[[Warehouse, DataFrame], DataStreamWriter],
    warehouse: Warehouse,
) -> None:
    replay_table(
        rows,
        lambda stream_df: build_writer(reopen_in_new_session(warehouse), stream_df),
    )


def stream_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest sales extract files through bronze into silver as they arrive."""
    warehouse = create_warehouse(spark)
    archive_df = read_raw_table(spark, folder, schemas.CSV_ARCHIVE)
    replay_extract(
        archive_df,
        schemas.SALES,
        lambda landing_dir: sales.load_sales_files(
            reopen_in_new_session(warehouse), landing_dir
        ),
    )
    return warehouse.read(layout.STREAMED_SALES).drop(schemas.LOAD_TIME)


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dimensions, then stream the sales delta into the fact table, looking up surrogate keys."""
    warehouse = create_warehouse(spark)
    read_silver = build_silver_layer(spark, folder)

    def publish_dimension(dimension: layout.Table) -> None:
        warehouse.full_refresh(dimension, gold.DIMENSIONS[dimension](read_silver))

    run_concurrently(
        spark, [partial(publish_dimension, dimension) for dimension in gold.DIMENSIONS]
    )
    _replay(
        read_raw_table(spark, folder, schemas.SALES_DELTA),
        sales.load_fact_sales,
        warehouse,
    )
    return warehouse.read(layout.STREAMED_FACT)


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest record per customer as initial and delta records arrive out of order."""
    warehouse = create_warehouse(spark)
    read_source = make_parquet_reader(spark, folder)
    customers_df = read_source(schemas.CUSTOMERS).unionByName(
        read_source(schemas.CUSTOMER_DELTA)
    )
    _replay(customers_df, customers.keep_latest_customers, warehouse)
    return warehouse.read(layout.CURRENT_CUSTOMERS)


def stream_dedupe_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed sales lines, regardless of how late the duplicates arrive."""
    warehouse = create_warehouse(spark)
    _replay(read_raw_table(spark, folder, schemas.SALES), sales.dedupe_sales, warehouse)
    return warehouse.read(layout.DISTINCT_SALES)


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily totals per product, updating past days with late-arriving data."""
    warehouse = create_warehouse(spark)
    _replay(
        read_raw_table(spark, folder, schemas.SALES), sales.keep_daily_sales, warehouse
    )
    return warehouse.read(layout.DAILY_SALES)


def stream_sales_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Validate streamed sales lines, quarantine invalid ones, and count validation results per month."""
    warehouse = create_warehouse(spark)
    _replay(read_raw_table(spark, folder, schemas.SALES), sales.screen_sales, warehouse)
    return sales.count_verdicts(warehouse)
