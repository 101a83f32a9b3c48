"""Forecast monthly sales per product category from trend and seasonality.

``ahead`` is the month offset from the first forecast month (negative for history), and years are counted back from
that month. Growth and seasonal shares are medians over years with sales in all twelve months, which makes both
robust to an outlier month. All window functions run over monthly aggregates, so partition sizes are bounded.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    median,
    months_between,
    pmod,
    trunc,
    when,
    zeroifnull,
)

from starsmelt.operators.aggregates import total
from starsmelt.plans.gold import Star
from starsmelt.scratch import materialize


def _filter_complete_years(history: DataFrame) -> DataFrame:
    """Keep rows from years with sales in all twelve months, adding ``years_ago`` and ``year_sales``."""
    year_window = Window.partitionBy("category", "years_ago")
    return (
        history.withColumn("years_ago", floor((-1 - col("ahead")) / 12))
        .withColumns(
            {
                "year_sales": F.sum("sales").over(year_window),
                "months": count("*").over(year_window),
            }
        )
        .filter((col("months") == 12) & (col("year_sales") > 0))
    )


def _compute_seasonality(complete_years: DataFrame) -> DataFrame:
    """Compute the median ``share`` of annual sales per category for each of the twelve months ``ahead``."""
    share = median(col("sales") / col("year_sales"))
    return complete_years.groupBy("category", pmod("ahead", 12).alias("ahead")).agg(
        share.alias("share")
    )


def _compute_trend(history: DataFrame, complete_years: DataFrame) -> DataFrame:
    """Project each category's ``coming_year`` sales as last year's sales plus the median annual growth."""
    category_window = Window.partitionBy("category").orderBy("years_ago")
    sales_change = col("year_sales") - lead("year_sales").over(category_window)
    years_between = lead("years_ago").over(category_window) - col("years_ago")
    growth = (
        complete_years.select("category", "years_ago", "year_sales")
        .distinct()
        .withColumn("change", sales_change / years_between)
        .groupBy("category")
        .agg(median("change").alias("growth"))
    )
    # Annualize the run rate for categories with less than a year of history.
    recent_sales = total(when(col("ahead") >= -12, col("sales")))
    history_months = -F.min("ahead")
    level = history.groupBy("category").agg(
        (recent_sales / least(history_months, lit(12)) * 12).alias("last_year")
    )
    projected_sales = col("last_year") + when(
        col("last_year") > 0, zeroifnull("growth")
    ).otherwise(0)
    return level.join(growth, "category", "left").select(
        "category", projected_sales.alias("coming_year")
    )


def forecast_category_sales(
    star: Star, first_month: date, months: int = 6
) -> DataFrame:
    """Return forecast and actual sales for ``months`` months from ``first_month``, fitting on earlier sales only."""
    if not 1 <= months <= 12 or first_month.day != 1:
        raise ValueError(
            "A forecast starts on the first of a month and covers one to twelve months."
        )
    month_offset = months_between(trunc("order_date", "month"), lit(first_month)).cast(
        "int"
    )
    totals = (
        star.sales_with(product=["category"])
        .dropna(subset=["category", "order_date", "sales_amount"])
        .groupBy("category", month_offset.alias("ahead"))
        .agg(F.sum("sales_amount").alias("sales"))
    )
    monthly_sales = materialize(totals, "category-months")
    history = monthly_sales.filter(col("ahead") < 0)
    complete_years = _filter_complete_years(history)
    share = coalesce("share", lit(1 / 12))
    return (
        _compute_trend(history, complete_years)
        .withColumn("ahead", explode(lit(list(range(months)))))
        .join(_compute_seasonality(complete_years), ["category", "ahead"], "left")
        .join(monthly_sales, ["category", "ahead"], "left")
        .select(
            "category",
            add_months(lit(first_month), "ahead").alias("order_month"),
            zeroifnull("sales").alias("actual_sales"),
            (greatest("coming_year", lit(0)) * greatest(share, lit(0))).alias(
                "forecast_sales"
            ),
        )
    )
