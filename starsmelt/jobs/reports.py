"""Business reports on customers, products and sales."""

from pyspark.sql import DataFrame, SparkSession

from starsmelt import schemas
from starsmelt.analytics import customers, products, sales
from starsmelt.jobs.context import (
    TODAY,
    clean_sales,
    read_raw_table,
    build_silver_layer,
    build_star_schema,
)
from starsmelt.plans.gold import build_customer_members


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's age, orders, spend and recency."""
    return customers.summarize_customers(build_star_schema(spark, folder), TODAY)


def report_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-order month."""
    return customers.compute_cohort_retention(clean_sales(spark, folder))


def report_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """List each customer's orders chronologically, with time between orders and cumulative spend."""
    return customers.build_order_sequence(clean_sales(spark, folder))


def match_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate accounts: same birth date and names within an edit distance of one."""
    read_silver = build_silver_layer(spark, folder)
    customers_df = build_customer_members(
        read_silver(schemas.CUSTOMERS),
        read_silver(schemas.DEMOGRAPHICS),
        read_silver(schemas.LOCATIONS),
    )
    return customers.find_similar_customers(customers_df)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of CRM IDs linked by shared customer numbers."""
    return customers.find_identity_groups(
        read_raw_table(spark, folder, schemas.CUSTOMERS)
    )


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all current products by revenue, with their buyers and ABC class."""
    return products.rank_products(build_star_schema(spark, folder))


def report_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per country and year."""
    return products.get_top_products(build_star_schema(spark, folder))


def report_margin_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly margin per product, using the cost as of each order date."""
    read_silver = build_silver_layer(spark, folder)
    return products.compute_margin_as_of(
        read_silver(schemas.SALES), read_silver(schemas.PRODUCTS)
    )


def report_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with confidence and lift."""
    return products.find_product_pairs(clean_sales(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets of two to five products that appear in at least ten orders."""
    return products.find_frequent_product_sets(clean_sales(spark, folder))


def report_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales with year-to-date totals and a year-over-year comparison."""
    return sales.compute_monthly_sales(build_star_schema(spark, folder).sales)


def report_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by year, country and category, with all subtotals and the grand total."""
    return sales.build_sales_cube(build_star_schema(spark, folder))


def report_shipping_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shipping lead times for sales lines per country and order month."""
    return sales.compute_shipping_times(build_star_schema(spark, folder))


def report_daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily backlog of sales lines ordered but not yet shipped."""
    return sales.compute_daily_backlog(clean_sales(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, for each day, the number of distinct customers who ordered in the trailing 30 days."""
    return sales.estimate_active_customers(clean_sales(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return sales.estimate_order_value_quantiles(clean_sales(spark, folder))
