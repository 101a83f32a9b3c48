"""Data quality reports for each layer, plus individual checks that return the failing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from starsmelt import schemas
from starsmelt.analytics import audits
from starsmelt.functions import faults
from starsmelt.jobs.context import (
    TODAY,
    clean_sales,
    read_raw_table,
    build_silver_layer,
    build_star_schema,
)
from starsmelt.operators import checks
from starsmelt.operators.aggregates import count_duplicate_versions
from starsmelt.operators.cleansing import fill_defaults, scrub_text
from starsmelt.operators.frames import with_label_columns, union_all
from starsmelt.operators.joins import find_orphan_rows
from starsmelt.operators.rows import get_current_versions
from starsmelt.plans import quality
from starsmelt.plans.merges import has_order_number
from starsmelt.plans.silver import STANDARD_RULES
from starsmelt.sources.folder import TableReader, make_parquet_reader

PRIMARY_KEYS = {schemas.CUSTOMERS: "cst_id", schemas.PRODUCTS: "prd_id"}
FREE_TEXT_COLUMNS = {
    schemas.CUSTOMERS: ("cst_key", "cst_firstname", "cst_lastname"),
    schemas.PRODUCTS: ("prd_nm",),
    schemas.CATEGORIES: quality.CATEGORY_TEXT_COLUMNS,
}


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw tables before cleaning, returning one row per check with the number of findings."""
    return quality.bronze_quality_report(make_parquet_reader(spark, folder))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the cleaned tables with eleven assertions and five distinct-value listings."""
    return quality.silver_quality_report(
        build_silver_layer(spark, folder), make_parquet_reader(spark, folder), TODAY
    )


def gold_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the star schema for key uniqueness, referential integrity and join fan-out."""
    return quality.gold_quality_report(
        build_star_schema(spark, folder), read_raw_table(spark, folder, schemas.SALES)
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and null primary keys in the raw customer and product tables."""
    key_dfs = {
        name: read_raw_table(spark, folder, name).select(key).toDF("key_value")
        for name, key in PRIMARY_KEYS.items()
    }
    return union_all(
        with_label_columns(
            checks.check_primary_key(key_dfs[name], ["key_value"]), table_name=name
        )
        for name in key_dfs
    )


def check_duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find products repeated within an order, distinguishing exact duplicates from conflicting lines."""
    key_columns = ["sls_ord_num", "sls_prd_key"]
    return count_duplicate_versions(
        scrub_text(read_raw_table(spark, folder, schemas.SALES), key_columns),
        key_columns,
    )


def check_category_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find current products that fan out in the category join, which duplicates sales rows."""
    read_silver = build_silver_layer(spark, folder)
    current_products_df = get_current_versions(
        read_silver(schemas.PRODUCTS), "prd_end_dt"
    )
    return checks.check_join_fanout(
        current_products_df,
        read_silver(schemas.CATEGORIES),
        ("cat_id", "id"),
        ["prd_key"],
    )


def check_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw text values with leading or trailing spaces."""
    values_df = union_all(
        with_label_columns(
            read_raw_table(spark, folder, name).unpivot(
                [], list(columns), "column_name", "raw_value"
            ),
            table_name=name,
        )
        for name, columns in FREE_TEXT_COLUMNS.items()
    )
    return checks.check_whitespace(values_df, ["raw_value"])


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions with a null, zero or negative cost, and flag which layers' checks they fail."""
    products_df = read_raw_table(spark, folder, schemas.PRODUCTS)
    costs_df = products_df.select(
        "prd_id", "prd_key", "prd_cost", col("prd_cost").alias("clean")
    )
    invalid_df = checks.check_lower_bound(
        costs_df, "prd_cost", strict=True, allow_null=False
    )
    failure_flags = {
        "fails_bronze": faults.is_below("prd_cost", strict=True),
        "fails_silver": faults.is_below("clean", allow_null=False),
    }
    return (
        fill_defaults(invalid_df, {"clean": STANDARD_RULES.default_cost})
        .withColumns(failure_flags)
        .drop("clean")
    )


def check_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find product versions that end before they start, in both the raw data and the rebuilt history."""

    def find_invalid_versions(layer: str, read_table: TableReader) -> DataFrame:
        invalid_df = checks.check_date_order(
            read_table(schemas.PRODUCTS), "prd_start_dt", ["prd_end_dt"]
        )
        start_date = to_date("prd_start_dt").alias("start_date")
        end_date = to_date("prd_end_dt").alias("end_date")
        return with_label_columns(
            invalid_df.select("prd_id", "prd_key", start_date, end_date), layer=layer
        )

    return find_invalid_versions("bronze", make_parquet_reader(spark, folder)).union(
        find_invalid_versions("silver", build_silver_layer(spark, folder))
    )


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned sales lines whose order date is after the ship date or due date."""
    return checks.check_date_order(
        clean_sales(spark, folder), "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]
    )


def check_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose cleaned lines have conflicting customers or order dates, which splits them in reports."""
    order_lines_df = clean_sales(spark, folder).filter(has_order_number())
    return checks.check_dependency(
        order_lines_df, ["sls_ord_num"], ["sls_cust_id", "sls_order_dt"]
    )


def check_sales_before_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned sales lines that predate their product's first version and so have no applicable cost."""
    read_silver = build_silver_layer(spark, folder)
    return audits.find_sales_before_launch(
        read_silver(schemas.SALES), read_silver(schemas.PRODUCTS)
    )


def check_integer_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw sales lines whose integer due date is malformed or out of range."""
    sales_df = read_raw_table(spark, folder, schemas.SALES).select(
        "sls_ord_num", "sls_prd_key", "sls_due_dt"
    )
    return checks.check_int_dates(sales_df, "sls_due_dt")


def check_amount_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Find combinations of amount, quantity and price that are still inconsistent after cleaning."""
    return checks.check_amount_identity(
        clean_sales(spark, folder), *schemas.SALES_MEASURES
    )


def check_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find implausibly old or future birth dates in the raw demographics."""
    demographics_df = read_raw_table(spark, folder, schemas.DEMOGRAPHICS)
    return checks.check_date_range(
        demographics_df, "bdate", quality.EARLIEST_BIRTHDATE, TODAY
    )


def check_zero_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines in the sales delta that contain a zero-date placeholder."""
    sales_delta_df = read_raw_table(spark, folder, schemas.SALES_DELTA).drop(
        *schemas.SALES_MEASURES
    )
    return checks.check_zero_dates(sales_delta_df, schemas.SALES_DATES)


def check_star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan fact rows that are missing a match in the customer or product dimension."""
    return quality.find_orphan_facts(build_star_schema(spark, folder))


def sales_without_product(spark: SparkSession, folder: str) -> DataFrame:
    """Find cleaned sales lines with no current product version, keeping the product number for tracing."""
    read_silver = build_silver_layer(spark, folder)
    current_products_df = get_current_versions(
        read_silver(schemas.PRODUCTS), "prd_end_dt"
    )
    return find_orphan_rows(
        read_silver(schemas.SALES), current_products_df, ("sls_prd_key", "prd_key")
    )


def sales_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw sales lines with no matching CRM customer, keeping the customer ID for tracing."""
    read_source = make_parquet_reader(spark, folder)
    return find_orphan_rows(
        read_source(schemas.SALES),
        read_source(schemas.CUSTOMERS),
        ("sls_cust_id", "cst_id"),
    )
