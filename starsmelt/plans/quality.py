"""Data quality reports for bronze, silver and gold: one row per check, with the number of findings.

Reports contain only counts. Use ``operators.checks`` to retrieve the underlying rows.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import IntegralType, StringType

from starsmelt.functions import faults
from starsmelt.functions.dates import date_from_int, date_from_text
from starsmelt.operators.checks import check_star_integrity, flag_missing_members
from starsmelt.operators.suites import (
    LISTING,
    Check,
    count_distinct_values,
    count_invalid_rows,
    count_duplicate_keys,
    run_checks,
    count_extra_rows,
)
from starsmelt.plans.gold import Star
from starsmelt.plans.silver import silver_sales
from starsmelt.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_MEASURES,
)
from starsmelt.sources.folder import TableReader

VERDICT_OK = "ok"
EARLIEST_BIRTHDATE = date(1924, 1, 1)
CATEGORY_TEXT_COLUMNS = ("cat", "subcat", "maintenance")


def _is_ordered_after_ship_or_due() -> Column:
    return faults.is_out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def _is_invalid_due_date(raw: DataFrame) -> Column:
    """Return whether the raw due date is out of range. Supports integer, string and date columns."""
    raw_due_date = col("sls_due_dt")
    data_type = raw.schema["sls_due_dt"].dataType
    if isinstance(data_type, IntegralType):
        return faults.is_invalid_int_date("sls_due_dt")
    due_date = (
        date_from_text(raw_due_date)
        if isinstance(data_type, StringType)
        else raw_due_date
    )
    return ~due_date.between(
        date_from_int(lit(faults.EARLIEST_INT_DATE)),
        date_from_int(lit(faults.LATEST_INT_DATE)),
    )


def _invalid_rows_check(
    tables: TableReader, name: str, description: str, is_invalid: Column
) -> Check:
    return Check(name, description, count_invalid_rows(tables(name), is_invalid))


def _distinct_values_check(tables: TableReader, name: str, column: str) -> Check:
    return Check(
        name,
        f"values of {column}",
        count_distinct_values(tables(name), [column]),
        LISTING,
    )


def _primary_key_check(tables: TableReader, name: str, key: str) -> Check:
    return Check(
        name,
        f"{key} is present and unique",
        count_duplicate_keys(tables(name), key, or_null=True),
    )


def _whitespace_check(tables: TableReader, name: str, *columns: str) -> Check:
    return _invalid_rows_check(
        tables,
        name,
        f"no outer spaces in {', '.join(columns)}",
        faults.is_any_untrimmed(columns),
    )


def _version_date_order_check(tables: TableReader) -> Check:
    ends_before_start = faults.is_out_of_order("prd_start_dt", ["prd_end_dt"])
    return _invalid_rows_check(
        tables, PRODUCTS, "no version ends before it starts", ends_before_start
    )


def bronze_quality_report(bronze: TableReader) -> DataFrame:
    """Profile the raw tables to identify data quality issues before cleaning."""
    bronze = cache(bronze)
    return run_checks(
        [
            _primary_key_check(bronze, CUSTOMERS, "cst_id"),
            _whitespace_check(bronze, CUSTOMERS, "cst_lastname"),
            _whitespace_check(bronze, CUSTOMERS, "cst_key"),
            _distinct_values_check(bronze, CUSTOMERS, "cst_marital_status"),
            _invalid_rows_check(
                bronze, CUSTOMERS, "every record is dated", isnull("cst_create_date")
            ),
            _invalid_rows_check(
                bronze,
                PRODUCTS,
                "costs are positive",
                faults.is_below("prd_cost", strict=True),
            ),
            _distinct_values_check(bronze, PRODUCTS, "prd_line"),
            _version_date_order_check(bronze),
            _whitespace_check(bronze, CATEGORIES, *CATEGORY_TEXT_COLUMNS),
            _distinct_values_check(bronze, CATEGORIES, "maintenance"),
        ]
    )


def silver_quality_report(
    silver: TableReader, bronze: TableReader, as_of: date | None = None
) -> DataFrame:
    """Audit the cleaned tables. Due dates are checked in bronze because cleaning sets some invalid ones to null."""
    silver, bronze = cache(silver), cache(bronze)
    is_invalid_cost = faults.is_below("prd_cost", allow_null=False)
    is_invalid_amount = faults.is_inconsistent_amount(*SALES_MEASURES)
    is_invalid_birthdate = faults.is_outside_date_range(
        "bdate", EARLIEST_BIRTHDATE, as_of
    )
    demographics = silver(DEMOGRAPHICS)
    return run_checks(
        [
            _primary_key_check(silver, CUSTOMERS, "cst_id"),
            _whitespace_check(silver, CUSTOMERS, "cst_key"),
            _distinct_values_check(silver, CUSTOMERS, "cst_marital_status"),
            _primary_key_check(silver, PRODUCTS, "prd_id"),
            _whitespace_check(silver, PRODUCTS, "prd_nm"),
            _invalid_rows_check(
                silver, PRODUCTS, "costs are present and not negative", is_invalid_cost
            ),
            _distinct_values_check(silver, PRODUCTS, "prd_line"),
            _version_date_order_check(silver),
            _invalid_rows_check(
                bronze,
                SALES,
                "delivered due dates are in range",
                _is_invalid_due_date(bronze(SALES)),
            ),
            _invalid_rows_check(
                silver,
                SALES,
                "orders precede shipping and payment",
                _is_ordered_after_ship_or_due(),
            ),
            Check(
                SALES,
                "amount is quantity times price",
                count_distinct_values(silver(SALES), SALES_MEASURES, is_invalid_amount),
            ),
            Check(
                DEMOGRAPHICS,
                "birth dates are plausible",
                count_distinct_values(demographics, ["bdate"], is_invalid_birthdate),
            ),
            _distinct_values_check(silver, DEMOGRAPHICS, "gen"),
            _distinct_values_check(silver, LOCATIONS, "cntry"),
            _whitespace_check(silver, CATEGORIES, *CATEGORY_TEXT_COLUMNS),
            _distinct_values_check(silver, CATEGORIES, "maintenance"),
        ]
    )


def gold_quality_report(star: Star, source_sales: DataFrame) -> DataFrame:
    """Audit the star schema. Surrogate keys are unique by construction; duplicate natural keys cause join fan-out."""
    fact = flag_missing_members(star.sales_keys(), star.dimensions)
    gold = {
        "dim_customers": star.customers,
        "dim_products": star.products,
        "fact_sales": fact,
    }.get
    is_orphan = col("missing_customer") | col("missing_product")
    return run_checks(
        [
            Check(
                "dim_customers",
                "customer_key is unique",
                count_duplicate_keys(star.customers, "customer_key"),
            ),
            Check(
                "dim_products",
                "product_key is unique",
                count_duplicate_keys(star.products, "product_key"),
            ),
            _invalid_rows_check(
                gold, "fact_sales", "every line finds both dimensions", is_orphan
            ),
            _primary_key_check(gold, "dim_customers", "customer_id"),
            _primary_key_check(gold, "dim_products", "product_number"),
            Check(
                "fact_sales",
                "no line is multiplied",
                count_extra_rows(fact, source_sales),
            ),
        ]
    )


def find_orphan_facts(star: Star) -> DataFrame:
    """Return fact rows with no match in the customer or product dimension."""
    return check_star_integrity(star.sales, star.dimensions)


def with_verdict(raw: DataFrame) -> DataFrame:
    """Clean sales lines and add a ``verdict`` column with the first failed check, or ``ok``."""
    verdict = (
        when(col("_bad_due_date"), "bad_due_date")
        .when(_is_ordered_after_ship_or_due(), "date_order")
        .when(faults.is_inconsistent_amount(*SALES_MEASURES), "bad_amount")
        .otherwise(VERDICT_OK)
    )
    cleaned_df = silver_sales(
        raw.withColumn("_bad_due_date", _is_invalid_due_date(raw))
    )
    return cleaned_df.withColumn("verdict", verdict).drop("_bad_due_date")
