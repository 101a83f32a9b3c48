"""The silver layer: one cleaned table for each bronze table.

Only customers and products need a shuffle. Sales, by far the largest table, uses only narrow transformations.
"""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.types import IntegralType

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.functions import keys
from starsmelt.functions.codes import UNKNOWN
from starsmelt.operators import cleansing
from starsmelt.operators.frames import with_label_columns, union_all
from starsmelt.operators.rows import conform_to_schema, drop_null_keys
from starsmelt.operators.versions import close_versions, get_latest_per_key
from starsmelt.sources.folder import TableReader
from starsmelt.sources.load_log import LoadRun, LogEntry, logged_load
from starsmelt.sources.tables import count_rows

# Mappings between source system codes and standard labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
GENDERS = {"F": "Female", "M": "Male"}
GENDER_ALIASES = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}
# Prefix that the ERP adds to some customer numbers.
ERP_CUSTOMER_PREFIX = "NAS"

PRODUCT_KEY_PARTS = {"cat_id": keys.category_id, "prd_key": keys.product_number}

# Raw columns used to break ties between records with the same date, in priority order.
CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
VERSION_TIEBREAK_COLUMNS = ("prd_id", "prd_nm", "prd_cost", "prd_line")


def silver_customers(
    raw: DataFrame, *, dedupe: bool = True, scrub: bool = True
) -> DataFrame:
    """Drop customers with a null id, clean text columns, and decode marital status and gender.

    ``dedupe`` keeps the latest record per id, breaking ties by the greatest raw values so the result is
    independent of input order. Without ``scrub``, names are only trimmed and the key is left unchanged.
    """
    df = drop_null_keys(raw, ["cst_id"])
    if dedupe:
        df = get_latest_per_key(
            df, ["cst_id"], ["cst_create_date"], CUSTOMER_ATTRIBUTES
        )
    name_columns = ["cst_firstname", "cst_lastname"]
    df = (
        cleansing.scrub_text(df, ["cst_key", *name_columns])
        if scrub
        else cleansing.trim_columns(df, name_columns)
    )
    df = cleansing.decode_codes(df, "cst_marital_status", MARITAL_STATUSES)
    return cleansing.decode_codes(df, "cst_gndr", GENDERS)


def silver_products(
    raw: DataFrame, *, default_cost: int | None = 0, scrub: bool = True
) -> DataFrame:
    """Clean all product versions, split the key into category id and product number, and recompute end dates.

    Source end dates are unreliable, so each version ends the day before the next version with the same full key
    starts, and the latest stays open. Columns outside the raw schema are passed through.
    """
    df = close_versions(
        raw, ["prd_key"], "prd_start_dt", "prd_end_dt", VERSION_TIEBREAK_COLUMNS
    )
    df = cleansing.split_key(df, "prd_key", PRODUCT_KEY_PARTS)
    if scrub:
        df = cleansing.scrub_text(df, ["prd_nm"])
    df = cleansing.fill_defaults(df, {"prd_cost": default_cost})
    df = cleansing.decode_codes(df, "prd_line", PRODUCT_LINES)
    df = cleansing.truncate_to_date(df, ["prd_start_dt"])
    return df.selectExpr(*dict.fromkeys(["prd_id", "cat_id", *raw.columns]))


def silver_sales(raw: DataFrame, *, scrub: bool = True) -> DataFrame:
    """Clean keys, parse dates, and repair amounts and prices in whole currency units, keeping every sales line.

    The input format is detected from the schema: dates may be yyyymmdd integers, ISO strings or date types, and
    monetary values decimal or integer. Columns outside the raw schema are passed through.
    """
    has_int_dates = isinstance(raw.schema["sls_order_dt"].dataType, IntegralType)
    parse_dates = (
        cleansing.parse_int_dates if has_int_dates else cleansing.null_zero_dates
    )
    df = cleansing.scrub_text(raw, ["sls_ord_num", "sls_prd_key"]) if scrub else raw
    return cleansing.repair_amount_and_price(
        parse_dates(df, schemas.SALES_DATES), *schemas.SALES_MEASURES
    )


def silver_demographics(
    raw: DataFrame,
    as_of: date | None = None,
    *,
    null_future: bool = True,
    gender_match: Literal["prefix", "word"] = "prefix",
    unknown: str = UNKNOWN,
    scrub: bool = True,
) -> DataFrame:
    """Convert ERP customer numbers to CRM format, standardize gender, and optionally null birth dates after ``as_of``."""
    df = cleansing.scrub_text(raw, ["cid", "gen"]) if scrub else raw
    df = cleansing.strip_prefix(df, "cid", ERP_CUSTOMER_PREFIX)
    if null_future:
        df = cleansing.null_future_dates(df, "bdate", as_of)
    if gender_match == "prefix":
        return cleansing.decode_prefixes(df, "gen", GENDERS, unknown)
    return cleansing.decode_synonyms(df, "gen", GENDER_ALIASES, unknown)


def silver_locations(raw: DataFrame, *, scrub: bool = True) -> DataFrame:
    """Convert ERP customer numbers to CRM format and standardize country names."""
    df = cleansing.scrub_text(raw, ["cid", "cntry"]) if scrub else raw
    return cleansing.standardize_values(
        cleansing.remove_separators(df, "cid"), "cntry", COUNTRIES
    )


def silver_categories(raw: DataFrame, *, scrub: bool = True) -> DataFrame:
    """Remove line breaks and surrounding whitespace from the ERP categories."""
    return (
        cleansing.scrub_text(raw, ["id", "cat", "subcat", "maintenance"])
        if scrub
        else raw
    )


class CleaningRules(NamedTuple):
    """Cleaning options that vary between teams. The defaults are the strictest."""

    dedupe_customers: bool = True
    scrub: bool = True
    default_cost: int | None = 0
    null_future_births: bool = True
    gender_match: Literal["prefix", "word"] = "prefix"
    unknown_gender: str = UNKNOWN


STANDARD_RULES = CleaningRules()
TRIM_ONLY_RULES = CleaningRules(
    scrub=False, default_cost=None, gender_match="word", unknown_gender="N/A"
)
KEEP_ALL_RULES = CleaningRules(dedupe_customers=False, null_future_births=False)
RULE_SETS = {
    "standard": STANDARD_RULES,
    "trim-only": TRIM_ONLY_RULES,
    "keep-all": KEEP_ALL_RULES,
}


def clean_table(
    name: str,
    raw: DataFrame,
    as_of: date | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Clean a DataFrame that has the schema of the source table ``name``."""
    cleaners = {
        schemas.CUSTOMERS: partial(silver_customers, dedupe=rules.dedupe_customers),
        schemas.PRODUCTS: partial(silver_products, default_cost=rules.default_cost),
        schemas.SALES: silver_sales,
        schemas.DEMOGRAPHICS: partial(
            silver_demographics,
            as_of=as_of,
            null_future=rules.null_future_births,
            gender_match=rules.gender_match,
            unknown=rules.unknown_gender,
        ),
        schemas.LOCATIONS: silver_locations,
        schemas.CATEGORIES: silver_categories,
    }
    return cleaners[name](raw, scrub=rules.scrub)


def build_silver_tables(
    bronze: TableReader,
    as_of: date | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> TableReader:
    """Return a reader that lazily cleans ``bronze`` tables without writing them or adding a load timestamp."""
    return lambda name: clean_table(name, bronze(name), as_of, rules)


def to_silver_schema(name: str, df: DataFrame, load_time: datetime | None) -> DataFrame:
    """Add the load timestamp and conform cleaned rows to their silver table's schema."""
    return conform_to_schema(
        cleansing.stamp_load_time(df, load_time), schemas.SILVER[name]
    )


def load_silver(
    run: LoadRun,
    bronze: TableReader,
    as_of: date | None = None,
    load_time: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
    tables: Iterable[str] = tuple(schemas.SILVER),
) -> list[LogEntry]:
    """Overwrite the silver tables concurrently with a shared load timestamp and return their log entries."""
    silver, load_time = (
        build_silver_tables(bronze, as_of, rules),
        load_time or datetime.now(),
    )

    def load_table(name: str) -> LogEntry:
        return logged_load(
            run,
            layout.SILVER[name],
            lambda: to_silver_schema(name, silver(name), load_time),
        )

    return run_concurrently(
        run.warehouse.spark, [partial(load_table, name) for name in tables]
    )


def _count_rows_and_cells(df: DataFrame) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.agg(
        count("*").alias("rows_out"),
        sum(count_if(isnull(column)) for column in df.columns).alias("null_cells"),
        sum(count_if(col(column) == UNKNOWN) for column in string_columns).alias(
            "na_cells"
        ),
    )


def summarize_silver(bronze: TableReader, silver: TableReader) -> DataFrame:
    """Return each table's input and output row counts, and its null and unknown value counts after cleaning."""
    input_counts = count_rows({name: bronze(name) for name in schemas.SILVER})
    output_counts = union_all(
        with_label_columns(_count_rows_and_cells(silver(name)), table_name=name)
        for name in schemas.SILVER
    )
    return input_counts.select("table_name", col("row_count").alias("rows_in")).join(
        output_counts, "table_name"
    )
