"""Incremental load jobs that write the year-end tables and then apply the next quarter's delta."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsmelt import layout, schemas
from starsmelt.analytics import comparisons, customers
from starsmelt.jobs.context import (
    DELTA_LOAD_TIME,
    LOAD_TIME,
    TODAY,
    clean_sales,
    create_warehouse,
    read_raw_table,
    build_silver_layer,
    write_silver_table,
)
from starsmelt.operators.frames import union_all
from starsmelt.operators.joins import enrich, flag_matches
from starsmelt.operators.ordering import add_surrogate_keys
from starsmelt.plans import gold, holding, merges
from starsmelt.plans.key_map import extend_key_map
from starsmelt.plans.silver import to_silver_schema, load_silver, silver_sales
from starsmelt.sources.folder import make_parquet_reader
from starsmelt.sources.load_log import LoadRun, require_success
from starsmelt.sources.warehouse import Warehouse

YEAR_END, DELIVERY = "2024", "2025-Q1"


def _create_warehouse_with_table(
    spark: SparkSession, folder: str, table: str
) -> Warehouse:
    warehouse = create_warehouse(spark)
    write_silver_table(warehouse, table, build_silver_layer(spark, folder)(table))
    return warehouse


def append_sales_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Append the cleaned delta to silver sales, leaving existing rows unchanged."""
    warehouse = _create_warehouse_with_table(spark, folder, schemas.SALES)
    delta_df = silver_sales(read_raw_table(spark, folder, schemas.SALES_DELTA))
    warehouse.append_rows(
        layout.SILVER[schemas.SALES],
        to_silver_schema(schemas.SALES, delta_df, DELTA_LOAD_TIME),
    )
    return warehouse.read(layout.SILVER[schemas.SALES])


def preview_sales_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each incoming order as new, unchanged or corrected, and report the revenue impact of merging it."""
    delta_df = silver_sales(read_raw_table(spark, folder, schemas.SALES_DELTA))
    return comparisons.compute_sales_merge_impact(clean_sales(spark, folder), delta_df)


def merge_sales_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new, late-arriving and corrected orders into silver sales, replacing each resent order in full."""
    warehouse = _create_warehouse_with_table(spark, folder, schemas.SALES)
    merges.merge_sales(
        warehouse,
        read_raw_table(spark, folder, schemas.SALES_DELTA),
        DELIVERY,
        DELTA_LOAD_TIME,
    )
    return warehouse.read(layout.SILVER[schemas.SALES])


def merge_customer_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delta into silver customers, and return each customer with its merge action."""
    warehouse = _create_warehouse_with_table(spark, folder, schemas.CUSTOMERS)
    changes_df = merges.merge_customers(
        warehouse,
        read_raw_table(spark, folder, schemas.CUSTOMER_DELTA),
        DELTA_LOAD_TIME,
    )
    merged_df = warehouse.read(layout.SILVER[schemas.CUSTOMERS])
    return enrich(merged_df, changes_df, "cst_id").fillna({"merge_action": "kept"})


def merge_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new, corrected and backdated versions into the product history, and flag those from the delta."""
    read_source = make_parquet_reader(spark, folder)
    warehouse = _create_warehouse_with_table(spark, folder, schemas.PRODUCTS)
    warehouse.full_refresh(
        layout.BRONZE[schemas.PRODUCTS], read_source(schemas.PRODUCTS)
    )
    delta_df = read_source(schemas.PRODUCT_DELTA)
    merges.merge_product_versions(warehouse, delta_df, DELIVERY, DELTA_LOAD_TIME)
    history_df = warehouse.read(layout.SILVER[schemas.PRODUCTS]).drop(schemas.LOAD_TIME)
    return flag_matches(history_df, {"from_delta": (delta_df, "prd_id")})


def extend_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to new customers, keeping existing keys stable, and compare with a full renumbering."""
    read_source = make_parquet_reader(spark, folder)
    warehouse = create_warehouse(spark)

    def assign_keys(table: str) -> DataFrame:
        customer_ids_df = read_source(table).selectExpr("cst_id AS customer_id")
        return extend_key_map(
            warehouse,
            layout.CUSTOMER_KEY_MAP,
            customer_ids_df,
            "customer_id",
            "customer_key",
        )

    assign_keys(schemas.CUSTOMERS)
    new_keys_df = assign_keys(schemas.CUSTOMER_DELTA)
    key_map_df = flag_matches(
        warehouse.read(layout.CUSTOMER_KEY_MAP),
        {"is_new": (new_keys_df, "customer_id")},
    )
    renumbered_df = add_surrogate_keys(key_map_df, "renumbered_key", ["customer_id"])
    return renumbered_df.select(
        "customer_id", "customer_key", "is_new", "renumbered_key"
    )


def release_held_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Hold sales with unmatched customers or products, then release those resolved by late-arriving dimensions."""
    read_source = make_parquet_reader(spark, folder)
    warehouse = create_warehouse(spark)
    sales_df = clean_sales(spark, folder)
    holding.hold_unmatched_sales(
        warehouse,
        sales_df,
        read_source(schemas.CUSTOMERS),
        read_source(schemas.PRODUCTS),
        YEAR_END,
    )
    holding.release_held_sales(
        warehouse,
        read_source(schemas.CUSTOMER_DELTA),
        read_source(schemas.PRODUCT_DELTA),
        DELIVERY,
    )
    held_and_released_df = union_all(
        warehouse.read(table).withColumn(
            "released", lit(table == layout.RELEASED_SALES)
        )
        for table in (layout.HELD_SALES, layout.RELEASED_SALES)
    )
    return held_and_released_df.drop(
        "sls_ship_dt", "sls_due_dt", "sls_quantity", "sls_price", layout.DELIVERY_COLUMN
    )


def _create_loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    read_source = make_parquet_reader(spark, folder)
    warehouse = create_warehouse(spark)
    warehouse.full_refresh(
        layout.BRONZE[schemas.PRODUCTS], read_source(schemas.PRODUCTS)
    )
    with LoadRun(warehouse) as run:
        require_success(load_silver(run, read_source, TODAY, LOAD_TIME))
    return warehouse


def apply_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all three deltas into a loaded warehouse, republish the star schema and return the sales fact table."""
    warehouse = _create_loaded_warehouse(spark, folder)
    return merges.apply_delivery(
        warehouse, make_parquet_reader(spark, folder), DELIVERY, DELTA_LOAD_TIME
    ).sales


def star_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact rows added, removed or restated by the delta, ignoring surrogate key changes."""
    warehouse = _create_loaded_warehouse(spark, folder)
    with LoadRun(warehouse) as run:
        gold.load_gold(run, warehouse.layer(layout.SILVER))
    star_before = gold.read_star_version(warehouse)
    star_after = merges.apply_delivery(
        warehouse, make_parquet_reader(spark, folder), DELIVERY, DELTA_LOAD_TIME
    )
    return warehouse.full_refresh(
        layout.STAR_CHANGES, comparisons.diff_sales(star_before, star_after)
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's version history across both batches, with effective date ranges."""
    read_source = make_parquet_reader(spark, folder)
    return customers.build_customer_history(
        read_source(schemas.CUSTOMERS).unionByName(read_source(schemas.CUSTOMER_DELTA))
    )
