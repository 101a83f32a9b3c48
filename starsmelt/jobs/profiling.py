"""Data profiling jobs: samples, value counts, approximate statistics and cross-source comparisons."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starsmelt import schemas
from starsmelt.analytics import audits, comparisons
from starsmelt.functions.keys import product_number
from starsmelt.jobs.context import (
    TODAY,
    read_raw_table,
    build_silver_layer,
    build_star_schema,
)
from starsmelt.operators.frames import with_label_columns, union_all
from starsmelt.operators.joins import get_matched_rows
from starsmelt.operators.ordering import add_running_values, add_surrogate_keys
from starsmelt.operators.rows import (
    keep_valid_dates,
    filter_by_keys,
    preview,
    sort_rows,
)
from starsmelt.operators.sketches import profile_columns, find_heavy_hitters
from starsmelt.plans.silver import RULE_SETS, STANDARD_RULES
from starsmelt.sources.folder import make_parquet_reader

WATCHED_PRODUCTS = ("NV-AL-AL-APSW-S", "WA-OA-OA-APSX-S")
HEAVY_HITTER_MIN_SHARE = 0.01


def preview_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return 50 arbitrary raw sales lines for inspecting a load."""
    return preview(read_raw_table(spark, folder, schemas.SALES))


def sorted_create_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all valid customer creation dates in ascending order, with their sort positions."""
    dates_df = keep_valid_dates(
        read_raw_table(spark, folder, schemas.CUSTOMERS).select("cst_create_date"),
        "cst_create_date",
    )
    return sort_rows(
        add_surrogate_keys(dates_df, "sort_position", ["cst_create_date"]),
        ["sort_position"],
    )


def lookup_product_history(
    spark: SparkSession, folder: str, keys: Iterable[str] = WATCHED_PRODUCTS
) -> DataFrame:
    """Return all raw versions for the given full product keys, with source and recomputed end dates."""
    versions_df = filter_by_keys(
        read_raw_table(spark, folder, schemas.PRODUCTS), "prd_key", keys
    ).drop("prd_cost", "prd_line")
    latest_first = [
        desc(column) for column in ("prd_start_dt", "prd_id", "prd_nm", "prd_end_dt")
    ]
    with_next_start_df = add_running_values(
        versions_df, ["prd_key"], latest_first, previous={"next_start": "prd_start_dt"}
    )
    return with_next_start_df.withColumn(
        "recomputed_end", col("next_start") - timedelta(days=1)
    ).drop("next_start")


def products_with_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw versions of every product with at least one sale."""
    read_source = make_parquet_reader(spark, folder)
    product_number_col = product_number(col("prd_key")).alias("product_number")
    versions_df = read_source(schemas.PRODUCTS).select(
        "prd_id", product_number_col, "prd_nm", "prd_start_dt"
    )
    return get_matched_rows(
        versions_df, read_source(schemas.SALES), ("product_number", "sls_prd_key")
    )


def code_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values of every coded column before and after cleaning, to verify standardization."""
    return audits.count_code_values(
        bronze=make_parquet_reader(spark, folder),
        silver=build_silver_layer(spark, folder),
    )


def compare_rule_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each silver table that would change under the alternative cleaning rule sets."""
    alternatives = {
        name: rules for name, rules in RULE_SETS.items() if rules != STANDARD_RULES
    }
    return comparisons.diff_rule_sets(
        make_parquet_reader(spark, folder), STANDARD_RULES, alternatives, TODAY
    )


def reconcile_gender_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Report gender conflicts between the CRM and ERP, with the resolved warehouse value."""
    return audits.compare_gender_sources(build_silver_layer(spark, folder))


def reconcile_sales_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly sales row counts and amounts across bronze, silver and gold."""
    return audits.summarize_sales_by_layer(
        read_raw_table(spark, folder, schemas.SALES),
        build_star_schema(spark, folder).sales,
    )


def audit_sales_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sales lines by type of amount and price error, with the revenue impact of the repairs."""
    return audits.summarize_sales_repairs(read_raw_table(spark, folder, schemas.SALES))


def customer_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer numbers that are missing or duplicated in any of the three customer sources."""
    return audits.audit_customer_coverage(build_silver_layer(spark, folder))


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find product category IDs missing from the ERP, and ERP categories that are unused or duplicated."""
    return audits.audit_category_coverage(build_silver_layer(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of the six raw tables."""
    return union_all(
        with_label_columns(
            profile_columns(read_raw_table(spark, folder, table)), table_name=table
        )
        for table in schemas.BRONZE
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which customers and products account for at least 1% of all raw sales lines."""
    heavy_hitters_df = find_heavy_hitters(
        read_raw_table(spark, folder, schemas.SALES),
        ["sls_cust_id", "sls_prd_key"],
        HEAVY_HITTER_MIN_SHARE,
    )
    return heavy_hitters_df.withColumnRenamed("estimated_rows", "estimated_lines")
