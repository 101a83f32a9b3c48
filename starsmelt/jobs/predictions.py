"""Jobs that train a model on earlier data and hold out later data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsmelt import schemas
from starsmelt.jobs.context import (
    TODAY,
    clean_sales,
    read_raw_table,
    build_silver_layer,
    build_star_schema,
)
from starsmelt.models import (
    anomalies,
    catalog,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from starsmelt.plans.gold import product_dimension
from starsmelt.plans.quality import VERDICT_OK, with_verdict

NEW_PRODUCTS_FROM = date(2023, 7, 1)
LAST_HALF_YEAR = date(2024, 7, 1)
LAST_QUARTER = date(2024, 10, 1)


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(clean_sales(spark, folder), TODAY)


def predict_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Predict product lines from names, categories and costs, to suggest values missing from the CRM."""
    return catalog.predict_product_line(
        product_dimension(build_silver_layer(spark, folder)), NEW_PRODUCTS_FROM
    )


def predict_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Predict product costs from names and categories, to impute missing, zero or negative values."""
    return catalog.predict_product_cost(
        product_dimension(build_silver_layer(spark, folder)), NEW_PRODUCTS_FROM
    )


def predict_repeat_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which buyers order again in the year's last quarter, and include the actual outcomes."""
    return repeat_purchase.predict_repeat_purchase(
        clean_sales(spark, folder), LAST_QUARTER, TODAY - LAST_QUARTER
    )


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products per buyer, excluding those already purchased by mid-year."""
    return recommendations.recommend_products(
        clean_sales(spark, folder), LAST_HALF_YEAR
    )


def forecast_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast sales per product category for the year's last six months, and include the actuals."""
    return forecast.forecast_category_sales(
        build_star_schema(spark, folder), LAST_HALF_YEAR
    )


def score_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score sales lines that pass the rule-based checks for anomalies in price, quantity or shipping time."""
    valid_df = with_verdict(read_raw_table(spark, folder, schemas.SALES)).filter(
        col("verdict") == VERDICT_OK
    )
    return anomalies.score_anomalies(
        valid_df, build_silver_layer(spark, folder)(schemas.PRODUCTS)
    )
