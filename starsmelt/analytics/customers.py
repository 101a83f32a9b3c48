"""Customer analytics: purchase behavior, retention, change history and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    isnotnull,
    lit,
    months_between,
    nullif,
    trunc,
    try_divide,
)

from starsmelt.functions.dates import age_in_years
from starsmelt.functions.text import ascii_lower, scrub
from starsmelt.operators.aggregates import summarize_keys, total
from starsmelt.operators.graph import group_by_shared_value
from starsmelt.operators.ordering import add_running_values
from starsmelt.operators.rows import drop_null_keys
from starsmelt.operators.similarity import find_fuzzy_matches
from starsmelt.operators.versions import build_change_history, get_latest_per_key
from starsmelt.plans.gold import Star
from starsmelt.plans.quality import EARLIEST_BIRTHDATE
from starsmelt.plans.silver import CUSTOMER_ATTRIBUTES, silver_customers


def summarize_customers(star: Star, as_of: date) -> DataFrame:
    """Summarize age, orders, spend and recency for every customer in the dimension, including those with no orders."""
    distinct_counts = {"order_count": "order_number", "product_count": "product_key"}
    measures = {
        "total_sales": ("sales_amount", F.sum),
        "total_quantity": ("quantity", F.sum),
        "first_order_date": ("order_date", F.min),
        "last_order_date": ("order_date", F.max),
    }
    customer_sales = summarize_keys(
        star.sales, "customer_key", distinct_counts, measures
    )
    age = age_in_years(col("birthdate"), as_of).alias("age")
    return (
        star.customers.select("customer_key", "customer_id", "country", age)
        .join(customer_sales, "customer_key", "left")
        .fillna(0, ["order_count", "product_count", "total_sales", "total_quantity"])
        .withColumn("recency_days", datediff(lit(as_of), "last_order_date"))
        .withColumn("avg_order_value", try_divide("total_sales", "order_count"))
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    monthly_spend = (
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
        .groupBy("sls_cust_id", trunc("sls_order_dt", "month").alias("month"))
        .agg(total("sls_sales").alias("spend"))
    )
    # Both windows have at most one row per month, so partition size is bounded regardless of order volume.
    cohort_month = F.min("month").over(Window.partitionBy("sls_cust_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohorts = (
        monthly_spend.withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("spend").alias("total_sales"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "retention",
        "total_sales",
    )


def build_order_sequence(sales: DataFrame) -> DataFrame:
    """Sequence each customer's dated orders, with gaps in days and running spend. Includes the walk-in account."""
    orders = (
        drop_null_keys(sales, ["sls_cust_id", "sls_ord_num"])
        .groupBy(
            col("sls_cust_id").alias("customer_id"),
            col("sls_ord_num").alias("order_number"),
        )
        .agg(
            F.min("sls_order_dt").alias("order_date"),
            count("*").alias("line_count"),
            total("sls_sales").alias("order_value"),
        )
        .filter(isnotnull("order_date"))
    )
    sequenced = add_running_values(
        orders,
        ["customer_id"],
        ["order_date", "order_number"],
        position="sequence_no",
        totals={"running_spend": "order_value"},
        previous={"previous_date": "order_date"},
    )
    gap_days = datediff("order_date", "previous_date").alias("days_since_previous")
    return sequenced.select(*orders.columns, "sequence_no", gap_days, "running_spend")


def build_customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build customer change history, starting a new version whenever a day's latest record differs after cleaning."""
    dedup_keys = ["cst_id", "cst_create_date"]
    daily = get_latest_per_key(
        drop_null_keys(raw_customers, dedup_keys), dedup_keys, CUSTOMER_ATTRIBUTES
    )
    return build_change_history(
        silver_customers(daily, dedupe=False),
        ["cst_id"],
        "cst_create_date",
        CUSTOMER_ATTRIBUTES,
    )


def find_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group CRM ids that are linked by shared customer numbers, such as reopened accounts."""
    normalized = raw_customers.withColumn(
        "cst_key", nullif(scrub(col("cst_key")), lit(""))
    )
    return group_by_shared_value(normalized, "cst_id", "cst_key")


def find_similar_customers(customers: DataFrame) -> DataFrame:
    """Find customer pairs in the dimension with the same plausible birth date and names within edit distance 1."""
    has_full_name = (col("first_name") != "") & (col("last_name") != "")
    candidates = customers.filter(
        has_full_name & (col("birthdate") >= EARLIEST_BIRTHDATE)
    )
    candidates = candidates.withColumn(
        "name", ascii_lower(concat_ws(" ", "first_name", "last_name"))
    )
    pairs = find_fuzzy_matches(candidates, "customer_id", "birthdate", "name")
    return pairs.toDF("customer_id_a", "customer_id_b", "name_distance")
