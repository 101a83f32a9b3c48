"""Jobs that publish all or part of the star schema and read back the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starsmelt import layout, schemas
from starsmelt.jobs.context import (
    DELTA_LOAD_TIME,
    LOAD_TIME,
    TODAY,
    create_warehouse,
    build_silver_layer,
    build_star_schema,
)
from starsmelt.operators.aggregates import total
from starsmelt.operators.frames import with_label_columns, union_all
from starsmelt.plans import gold, silver, views
from starsmelt.plans.merges import merge_customers
from starsmelt.plans.refresh import refresh_from_tables
from starsmelt.scratch import materialize
from starsmelt.sources.folder import make_parquet_reader
from starsmelt.sources.load_log import LoadRun, require_success
from starsmelt.sources.warehouse import Warehouse


def _publish_dimension(
    spark: SparkSession,
    folder: str,
    table: layout.Table,
    rules: silver.CleaningRules = silver.STANDARD_RULES,
    **names: str
) -> DataFrame:
    dimension_df = gold.DIMENSIONS[table](
        build_silver_layer(spark, folder, rules), names
    )
    return create_warehouse(spark).full_refresh(table, dimension_df)


def _publish_fact(
    spark: SparkSession,
    folder: str,
    rules: silver.CleaningRules = silver.STANDARD_RULES,
) -> DataFrame:
    return create_warehouse(spark).full_refresh(
        layout.FACT_SALES, build_star_schema(spark, folder, rules).sales
    )


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension from the CRM and two ERP sources, with consecutive surrogate keys."""
    return _publish_dimension(spark, folder, layout.DIM_CUSTOMERS)


def dim_customers_trim_only(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension using trim-only text cleaning and exact matching of gender values."""
    return _publish_dimension(
        spark, folder, layout.DIM_CUSTOMERS, silver.TRIM_ONLY_RULES
    )


def dim_customers_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension without deduplicating by ID or nulling future birth dates."""
    return _publish_dimension(
        spark, folder, layout.DIM_CUSTOMERS, silver.KEEP_ALL_RULES
    )


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dimension of current products, with categories and consecutive surrogate keys."""
    return _publish_dimension(spark, folder, layout.DIM_PRODUCTS)


def dim_products_trim_only(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product dimension using the trim-only rules, which keep null costs, raw names and raw categories."""
    return _publish_dimension(
        spark,
        folder,
        layout.DIM_PRODUCTS,
        silver.TRIM_ONLY_RULES,
        maintenance_required="maintenance",
    )


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales fact table, with surrogate keys from both dimensions built in the same run."""
    return _publish_fact(spark, folder)


def fact_sales_trim_only(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales fact table using the trim-only rules, which leave padded product numbers unmatched."""
    return _publish_fact(spark, folder, silver.TRIM_ONLY_RULES)


def load_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three gold tables together and return sales with customer and product attributes."""
    with LoadRun(create_warehouse(spark)) as run:
        return gold.load_gold(run, build_silver_layer(spark, folder)).described_sales()


def load_star_all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load all layers using the sales delta (string dates), keeping all dated customer records, and return enriched sales."""
    read_source = make_parquet_reader(spark, folder)

    def read_raw(name: str) -> DataFrame:
        return read_source(schemas.SALES_DELTA if name == schemas.SALES else name)

    star = refresh_from_tables(
        create_warehouse(spark), read_raw, TODAY, DELTA_LOAD_TIME, silver.KEEP_ALL_RULES
    )
    customer_columns = ["customer_id", "marital_status", "birthdate", "create_date"]
    order_number, product_key, _, *measures = gold.FACT_COLUMNS.values()
    return star.sales_with(customer_columns).select(
        order_number, product_key, *customer_columns, *measures
    )


def _create_warehouse_with_views(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, dict[str, str]]:
    with LoadRun(create_warehouse(spark)) as run:
        require_success(
            silver.load_silver(
                run, make_parquet_reader(spark, folder), TODAY, LOAD_TIME
            )
        )
    return run.warehouse, views.publish_gold_views(run.warehouse)


def _snapshot_view_totals(
    spark: SparkSession, names: dict[str, str], stage: str
) -> DataFrame:
    """Materialize each view's row count and the fact view's sales total so later writes don't affect them."""

    def compute_view_totals(view: str) -> DataFrame:
        sales_total = total("sales_amount") if view == "fact_sales" else lit(None)
        totals_df = spark.table(names[view]).agg(
            count("*").alias("row_count"), sales_total.alias("sales_total")
        )
        return with_label_columns(totals_df, stage=stage, view_name=view)

    return materialize(union_all(map(compute_view_totals, names)), "view-totals")


def publish_gold_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema as views over silver and return their totals before and after appending the sales delta."""
    read_source, (warehouse, view_names) = make_parquet_reader(
        spark, folder
    ), _create_warehouse_with_views(spark, folder)
    before_df = _snapshot_view_totals(spark, view_names, "before")
    sales_delta_df = silver.to_silver_schema(
        schemas.SALES,
        silver.silver_sales(read_source(schemas.SALES_DELTA)),
        DELTA_LOAD_TIME,
    )
    warehouse.append_rows(layout.SILVER[schemas.SALES], sales_delta_df)
    return before_df.unionByName(_snapshot_view_totals(spark, view_names, "after"))


def check_gold_views(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the customer delta to shift the views' surrogate keys, audit the views, and return orphan sales."""
    warehouse, view_names = _create_warehouse_with_views(spark, folder)
    merge_customers(
        warehouse,
        make_parquet_reader(spark, folder)(schemas.CUSTOMER_DELTA),
        DELTA_LOAD_TIME,
    )
    views.audit_views(warehouse, view_names)
    key_columns = ["customer_key", "product_key", "customer_id", "product_number"]
    return warehouse.read(layout.UNLINKED_SALES).select(
        "order_number", "order_date", "sales_amount", *key_columns
    )
