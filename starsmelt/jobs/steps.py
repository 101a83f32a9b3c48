"""Jobs that run a single pipeline step on a full source table to show its effect in isolation.

Cleaning jobs return each transformed column alongside its original value, ``raw_<column>``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.jobs.context import (
    LOAD_TIME,
    TODAY,
    create_warehouse,
    read_raw_table,
    build_silver_layer,
)
from starsmelt.operators import aggregates, cleansing, joins, rows, versions
from starsmelt.plans import gold, silver
from starsmelt.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starsmelt.sources import tables

_NAME_COLUMNS = ("cst_firstname", "cst_lastname")


def _read_with_raw_columns(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    return read_raw_table(spark, folder, table).selectExpr(
        "*", *[f"{column} AS raw_{column}" for column in columns]
    )


def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trim leading and trailing spaces from customer names."""
    return cleansing.trim_columns(
        _read_with_raw_columns(spark, folder, CUSTOMERS, *_NAME_COLUMNS), _NAME_COLUMNS
    )


def scrub_text(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line breaks and leading and trailing spaces from customer names."""
    return cleansing.scrub_text(
        _read_with_raw_columns(spark, folder, CUSTOMERS, *_NAME_COLUMNS), _NAME_COLUMNS
    )


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Map product line codes to their full names."""
    return cleansing.decode_codes(
        _read_with_raw_columns(spark, folder, PRODUCTS, "prd_line"),
        "prd_line",
        silver.PRODUCT_LINES,
    )


def decode_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize ERP gender values by whole-word match."""
    return cleansing.decode_synonyms(
        _read_with_raw_columns(spark, folder, DEMOGRAPHICS, "gen"),
        "gen",
        silver.GENDER_ALIASES,
    )


def decode_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize ERP gender values by their first letter."""
    return cleansing.decode_prefixes(
        _read_with_raw_columns(spark, folder, DEMOGRAPHICS, "gen"),
        "gen",
        silver.GENDERS,
    )


def standardize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Replace country codes and blanks with standard names."""
    return cleansing.standardize_values(
        _read_with_raw_columns(spark, folder, LOCATIONS, "cntry"),
        "cntry",
        silver.COUNTRIES,
    )


def split_key(spark: SparkSession, folder: str) -> DataFrame:
    """Split composite product keys into category ID and product number."""
    return cleansing.split_key(
        _read_with_raw_columns(spark, folder, PRODUCTS, "prd_key"),
        "prd_key",
        silver.PRODUCT_KEY_PARTS,
    )


def strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the source system prefix from ERP customer numbers."""
    return cleansing.strip_prefix(
        _read_with_raw_columns(spark, folder, DEMOGRAPHICS, "cid"),
        "cid",
        silver.ERP_CUSTOMER_PREFIX,
    )


def remove_separators(spark: SparkSession, folder: str) -> DataFrame:
    """Remove hyphens from customer numbers in the location table."""
    return cleansing.remove_separators(
        _read_with_raw_columns(spark, folder, LOCATIONS, "cid"), "cid"
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null product costs with the default cost."""
    defaults = {"prd_cost": silver.STANDARD_RULES.default_cost}
    return cleansing.fill_defaults(
        _read_with_raw_columns(spark, folder, PRODUCTS, *defaults), defaults
    )


def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The integer dates of sales as real dates."""
    return cleansing.parse_int_dates(
        _read_with_raw_columns(spark, folder, SALES, *schemas.SALES_DATES),
        schemas.SALES_DATES,
    )


def null_zero_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the sales delta's date strings, converting zero dates to null."""
    sales_delta_df = _read_with_raw_columns(
        spark, folder, schemas.SALES_DELTA, *schemas.SALES_DATES
    )
    return cleansing.null_zero_dates(sales_delta_df, schemas.SALES_DATES)


def null_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace future birth dates with null."""
    return cleansing.null_future_dates(
        _read_with_raw_columns(spark, folder, DEMOGRAPHICS, "bdate"), "bdate", TODAY
    )


def truncate_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate product version start timestamps to dates."""
    return cleansing.truncate_to_date(
        _read_with_raw_columns(spark, folder, PRODUCTS, "prd_start_dt"),
        ["prd_start_dt"],
    )


def repair_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute missing or incorrect sales amounts to two decimal places."""
    return cleansing.repair_amount(
        _read_with_raw_columns(spark, folder, SALES, "sls_sales"),
        *schemas.SALES_MEASURES,
    )


def derive_price(spark: SparkSession, folder: str) -> DataFrame:
    """Derive missing or non-positive prices from the sales amount, to two decimal places."""
    sales_df = cleansing.derive_price(
        _read_with_raw_columns(spark, folder, SALES, "sls_price"),
        *schemas.SALES_MEASURES,
    )
    return rows.cast_columns(
        sales_df, {"sls_price": sales_df.schema["raw_sls_price"].dataType}
    )


def stamp_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Add a load timestamp to the location records."""
    return cleansing.stamp_load_time(
        read_raw_table(spark, folder, LOCATIONS), LOAD_TIME
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw customer records with a null ID."""
    return rows.drop_null_keys(read_raw_table(spark, folder, CUSTOMERS), ["cst_id"])


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest raw record for each customer ID."""
    customers_df = drop_null_keys(spark, folder)
    return versions.get_latest_per_key(
        customers_df, ["cst_id"], ["cst_create_date"], silver.CUSTOMER_ATTRIBUTES
    )


def close_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Set each raw product version's end date to the day before the next version starts."""
    products_df = read_raw_table(spark, folder, PRODUCTS)
    return versions.close_versions(
        products_df,
        ["prd_key"],
        "prd_start_dt",
        "prd_end_dt",
        silver.VERSION_TIEBREAK_COLUMNS,
    )


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned product versions that have no end date."""
    return rows.get_current_versions(
        build_silver_layer(spark, folder)(PRODUCTS), "prd_end_dt"
    )


def enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Join every cleaned product version, including historical ones, to its category."""
    read_silver = build_silver_layer(spark, folder)
    return joins.enrich(
        read_silver(PRODUCTS), read_silver(CATEGORIES), ("cat_id", "id")
    )


def integrate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich cleaned CRM customers with all ERP demographic and location attributes."""
    read_silver = build_silver_layer(spark, folder)
    sources = [
        (read_silver(table), ("cst_key", "cid")) for table in (DEMOGRAPHICS, LOCATIONS)
    ]
    return joins.enrich_from_sources(read_silver(CUSTOMERS), sources)


def prefer_source(spark: SparkSession, folder: str) -> DataFrame:
    """Coalesce CRM and ERP gender for the enriched customers, keeping both source columns."""
    return cleansing.coalesce_sources(
        integrate_sources(spark, folder), "gender", "cst_gndr", "gen"
    )


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Apply business column names to the enriched customers, before surrogate keys are assigned."""
    return cleansing.rename_columns(prefer_source(spark, folder), gold.CUSTOMER_COLUMNS)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer IDs duplicated by the joins to the ERP tables."""
    return aggregates.find_duplicate_keys(integrate_sources(spark, folder), ["cst_id"])


def value_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted distinct country names after cleaning."""
    return rows.sort_rows(
        aggregates.value_domain(build_silver_layer(spark, folder)(LOCATIONS), "cntry"),
        ["cntry"],
    )


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw sales to a table with integer monetary columns, rounding the values on write."""
    sales_df = read_raw_table(spark, folder, SALES)
    return tables.create_table(
        create_warehouse(spark),
        layout.BRONZE[SALES],
        sales_df,
        schemas.SALES_WITH_INT_AMOUNTS,
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bronze customer table from the initial extract, then overwrite it with the delta."""
    warehouse = create_warehouse(spark)
    table = layout.BRONZE[CUSTOMERS]
    warehouse.full_refresh(table, read_raw_table(spark, folder, CUSTOMERS))
    return warehouse.full_refresh(
        table, read_raw_table(spark, folder, schemas.CUSTOMER_DELTA)
    )


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read IDs, keys and costs from a stored product table, pruning the other columns."""
    warehouse = create_warehouse(spark)
    table = layout.BRONZE[PRODUCTS]
    warehouse.full_refresh(table, read_raw_table(spark, folder, PRODUCTS))
    return tables.scan_table(warehouse, table, ["prd_id", "prd_key", "prd_cost"])


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bronze layer and return the exact row count of each table."""
    warehouse = create_warehouse(spark)
    source_dfs = {
        table: read_raw_table(spark, folder, name)
        for name, table in layout.BRONZE.items()
    }
    run_concurrently(
        spark,
        [
            partial(warehouse.full_refresh, table, df)
            for table, df in source_dfs.items()
        ],
    )
    return tables.count_table_rows(warehouse, "bronze")
