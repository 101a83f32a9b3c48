"""Audits of the changes made by the loads and of discrepancies between source systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, trunc, when

from starsmelt.functions.dates import date_from_int
from starsmelt.functions.faults import any_of, is_inconsistent_amount
from starsmelt.functions.money import expected_amount
from starsmelt.operators.aggregates import (
    key_coverage,
    reconcile_sources,
    total,
    value_counts,
)
from starsmelt.operators.frames import with_label_columns, union_all
from starsmelt.operators.joins import enrich
from starsmelt.operators.rows import get_current_versions
from starsmelt.plans.silver import silver_sales
from starsmelt.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES_MEASURES,
)
from starsmelt.sources.folder import TableReader

CODED_COLUMNS = {
    CUSTOMERS: ("cst_marital_status", "cst_gndr"),
    PRODUCTS: ("prd_line",),
    DEMOGRAPHICS: ("gen",),
    LOCATIONS: ("cntry",),
    CATEGORIES: ("maintenance",),
}

_MONEY_TOTAL_TYPE = "decimal(38,2)"


def summarize_sales_repairs(raw_sales: DataFrame) -> DataFrame:
    """Count raw sales lines by amount and price error type, with total amounts before and after repair."""
    amount = col("sls_sales")
    price = col("sls_price")
    amount_fault = (
        when(amount.isNull(), "missing")
        .when(amount <= 0, "not_positive")
        .when(amount != expected_amount(col("sls_quantity"), price), "mismatch")
        .otherwise("none")
    )
    price_fault = (
        when(price.isNull(), "missing")
        .when(price == 0, "zero")
        .when(price < 0, "negative")
        .otherwise("none")
    )
    classified = raw_sales.withColumns(
        {"amount_fault": amount_fault, "price_fault": price_fault, "delivered": amount}
    )
    return (
        silver_sales(classified)
        .groupBy("amount_fault", "price_fault")
        .agg(
            count("*").alias("line_count"),
            total("delivered").cast(_MONEY_TOTAL_TYPE).alias("raw_amount"),
            total("sls_sales").alias("repaired_amount"),
            count_if(is_inconsistent_amount(*SALES_MEASURES)).alias(
                "still_inconsistent"
            ),
        )
    )


def summarize_sales_by_layer(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare monthly row counts and amounts across the three layers to expose repairs, lost rows and fan-out.

    Each layer is counted independently. For bronze rows, only the order date is parsed.
    """
    bronze = raw_sales.select(date_from_int(col("sls_order_dt")), "sls_sales").toDF(
        "order_date", "bronze_amount"
    )
    silver = (
        silver_sales(raw_sales)
        .select("sls_order_dt", "sls_sales")
        .toDF("order_date", "silver_amount")
    )
    gold = fact.select(
        "order_date",
        col("sales_amount").alias("gold_amount"),
        when(isnull("product_key") | isnull("customer_key"), col("sales_amount")).alias(
            "unlinked_amount"
        ),
    )
    layers = {"bronze": bronze, "silver": silver, "gold": gold}
    return (
        union_all(with_label_columns(df, layer=layer) for layer, df in layers.items())
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            *[
                count_if(col("layer") == layer).alias(f"{layer}_rows")
                for layer in layers
            ],
            total("bronze_amount").cast(_MONEY_TOTAL_TYPE).alias("bronze_amount"),
            *[
                total(amount).alias(amount)
                for amount in ("silver_amount", "gold_amount", "unlinked_amount")
            ],
        )
    )


def find_sales_before_launch(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return cleaned sales lines ordered before ``launch_date``, the start date of the product's first version."""
    launch_dates = products.groupBy("prd_key").agg(
        F.min("prd_start_dt").alias("launch_date")
    )
    return enrich(sales, launch_dates, ("sls_prd_key", "prd_key")).filter(
        col("sls_order_dt") < col("launch_date")
    )


def count_code_values(**layers: TableReader) -> DataFrame:
    """Return value counts for every coded column in each of the given layers."""
    return union_all(
        with_label_columns(
            value_counts(read_table(name), columns), layer=layer, table_name=name
        )
        for layer, read_table in layers.items()
        for name, columns in CODED_COLUMNS.items()
    )


def compare_gender_sources(silver: TableReader) -> DataFrame:
    """Count customers per combination of CRM and ERP gender, along with the resolved warehouse value."""
    erp_genders = silver(DEMOGRAPHICS).select("cid", "gen").distinct()
    joined = enrich(silver(CUSTOMERS), erp_genders, ("cst_key", "cid"))
    reconciled = reconcile_sources(joined, "cst_gndr", "gen", "cst_id")
    return reconciled.toDF("crm_gender", "erp_gender", "resolved_gender", "customers")


def audit_customer_coverage(silver: TableReader) -> DataFrame:
    """Return customer numbers that are missing or duplicated in any of the three customer sources."""
    sources = {
        "crm_rows": silver(CUSTOMERS).select("cst_key"),
        "demographic_rows": silver(DEMOGRAPHICS).select("cid"),
        "location_rows": silver(LOCATIONS).select("cid"),
    }
    is_missing_or_duplicated = any_of(col(count_col) != 1 for count_col in sources)
    causes_fanout = (col("crm_rows") > 0) & (
        greatest("demographic_rows", "location_rows") > 1
    )
    return (
        key_coverage(sources, "customer_number")
        .filter((col("customer_number") != "") & is_missing_or_duplicated)
        .withColumn("multiplies_customer", causes_fanout)
    )


def audit_category_coverage(silver: TableReader) -> DataFrame:
    """Compare the ERP category list with current products and return a coverage status per category id."""
    sources = {
        "category_rows": silver(CATEGORIES).select("id"),
        "product_rows": get_current_versions(silver(PRODUCTS), "prd_end_dt").select(
            "cat_id"
        ),
    }
    status = (
        when(col("category_rows") == 0, "unlisted")
        .when(col("category_rows") > 1, "repeated")
        .when(col("product_rows") == 0, "unused")
        .otherwise("ok")
    )
    return key_coverage(sources, "category_id").withColumn("status", status)
