"""Sales analytics: trends by period and country, shipping times and backlog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    last_day,
    least,
    lit,
    month,
    percentile_approx,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from starsmelt.operators.aggregates import total
from starsmelt.operators.partitions import split_hot_keys
from starsmelt.operators.rows import drop_null_keys
from starsmelt.operators.sketches import estimate_rolling_distinct
from starsmelt.plans.gold import Star
from starsmelt.scratch import materialize

# The relative rank error of order value percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _explode_months(start_date: Column | str, end_date: Column | str) -> Column:
    """Explode a date range into one row per overlapping month, represented by the first day of the month."""
    return explode(
        sequence(
            trunc(start_date, "month"),
            trunc(end_date, "month"),
            expr("INTERVAL 1 MONTH"),
        )
    )


def compute_monthly_sales(fact: DataFrame) -> DataFrame:
    """Aggregate every month from the first sale to the last, with year-to-date sales and a year-over-year ratio."""
    totals = (
        fact.filter(isnotnull("order_date"))
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_number").alias("order_count"),
            count_distinct("customer_key").alias("customer_count"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    monthly_totals = materialize(totals, "months")
    calendar = monthly_totals.select(
        _explode_months(F.min("order_month"), F.max("order_month")).alias("order_month")
    )
    all_months = calendar.join(monthly_totals, "order_month", "left").fillna(0)
    ytd_window = Window.partitionBy(year("order_month")).orderBy("order_month")
    yoy_window = Window.partitionBy(month("order_month")).orderBy("order_month")
    return all_months.withColumns(
        {
            "ytd_sales": F.sum("total_sales").over(ytd_window),
            "yoy_ratio": try_divide("total_sales", lag("total_sales").over(yoy_window)),
        }
    )


def _flag_first_order_rows(attributes: Sequence[str]) -> dict[int, Column]:
    """Map each grouping id of a three-attribute cube to a flag for the first row of each order in each group.

    The prefixes of the three attribute rotations cover all eight grouping sets, so only three sorts are needed.
    """
    bits = dict(zip(attributes, (4, 2, 1), strict=True))
    flags = {}
    for start in range(3):
        sort_order = [*attributes[start:], *attributes[:start]]
        order_window = Window.partitionBy("order_number").orderBy(*sort_order)
        level = 7
        is_first = row_number().over(order_window) == 1
        flags.setdefault(level, is_first)
        for attribute in sort_order:
            level -= bits[attribute]
            is_first = is_first | ~col(attribute).eqNullSafe(
                lag(attribute).over(order_window)
            )
            flags.setdefault(level, is_first)
    return dict(sorted(flags.items()))


def build_sales_cube(star: Star) -> DataFrame:
    """Build a cube of line counts, order counts and sales by year, country and category.

    ``subtotal_level`` is a bitmask of the rolled-up attributes (year = 4, country = 2, category = 1), which
    distinguishes a subtotal's null from an unknown value.

    A distinct count inside the cube would shuffle every order eight times. Instead, each order is flagged once per
    group, which makes the count additive, and the cube runs over pre-aggregated totals. An order's window partition
    has one row per group, regardless of its line count. Lines are shuffled once, by order number, into partitions
    of a fixed size; only hot keys (very large orders) are aggregated beforehand.
    """
    attributes = ["order_year", "country", "category"]
    lines = star.sales_with(customer=["country"], product=["category"]).withColumn(
        "order_year", year("order_date")
    )
    flags = {
        f"orders_{level}": is_first
        for level, is_first in _flag_first_order_rows(attributes).items()
    }
    lines = lines.select(
        "order_number",
        *attributes,
        lit(1).alias("lines"),
        col("sales_amount").alias("amount"),
    )
    non_hot, hot, num_partitions = split_hot_keys(lines, "order_number")

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        sums = F.sum("lines").alias("lines"), total("amount").alias("amount")
        return df.groupBy("order_number", *attributes).agg(*sums)

    base_totals = (
        aggregate_by_order(
            non_hot.unionByName(aggregate_by_order(hot)).repartition(
                num_partitions, "order_number"
            )
        )
        .withColumns(flags)
        .groupBy(*attributes)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("amount").alias("amount"),
            *[
                count_if(col(flag) & isnotnull("order_number")).alias(flag)
                for flag in flags
            ],
        )
    )
    level = grouping_id().cast("int")
    cube = base_totals.cube(*attributes).agg(
        level.alias("subtotal_level"),
        F.sum("lines").alias("line_count"),
        get(array(*map(F.sum, flags)), level).alias("order_count"),
        F.sum("amount").alias("total_sales"),
    )
    return cube.select(
        "subtotal_level", *attributes, "line_count", "order_count", "total_sales"
    )


def compute_shipping_times(star: Star) -> DataFrame:
    """Compute order-to-ship lead times in days per country and month, with exact percentiles.

    Percentiles come from a histogram of lead times, so no task has to sort or buffer a month's sales lines.
    """
    shipped = star.sales_with(customer=["country"]).filter(
        col("shipping_date") >= col("order_date")
    )
    histogram = shipped.groupBy(
        "country",
        trunc("order_date", "month").alias("order_month"),
        datediff("shipping_date", "order_date").alias("days"),
    ).agg(
        count("*").alias("lines"),
        count_if(col("shipping_date") > col("due_date")).alias("overdue"),
    )
    window = Window.partitionBy("country", "order_month")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("lines").over(window.orderBy("days")),
            "in_all": F.sum("lines").over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_all") * percent, col("days")))

    return cumulative.groupBy("country", "order_month").agg(
        F.sum("lines").alias("line_count"),
        (F.sum(col("days") * col("lines")) / F.sum("lines")).alias("avg_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(95).alias("p95_days"),
        F.sum("overdue").alias("shipped_after_due"),
    )


def compute_daily_backlog(sales: DataFrame) -> DataFrame:
    """Compute the daily backlog of sales lines that were ordered but not yet shipped.

    Individual lines are never exploded into days. They are first aggregated by open interval, then by interval
    segment within each month, and a month has at most 496 distinct segments.
    """
    open_lines = sales.filter(col("sls_ship_dt") > col("sls_order_dt")).select(
        col("sls_order_dt").alias("first_day"),
        date_sub("sls_ship_dt", 1).alias("final_day"),
        lit(1).alias("open_lines"),
        col("sls_sales").alias("open_amount"),
        col("sls_order_dt").alias("oldest_order_date"),
    )
    measures = [
        F.sum("open_lines").alias("open_lines"),
        total("open_amount").alias("open_amount"),
        F.min("oldest_order_date").alias("oldest_order_date"),
    ]
    intervals = open_lines.groupBy("first_day", "final_day").agg(*measures)
    segment_start = greatest("first_day", "month")
    segment_end = least("final_day", last_day("month"))
    segments = (
        intervals.withColumn("month", _explode_months("first_day", "final_day"))
        .groupBy(segment_start.alias("since"), segment_end.alias("until"))
        .agg(*measures)
    )
    days = segments.withColumn(
        "step", explode(sequence(lit(0), datediff("until", "since")))
    )
    return days.groupBy(date_add("since", "step").alias("backlog_date")).agg(*measures)


def estimate_active_customers(sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct customers on each order date and over the trailing ``window_days`` days."""
    lines = drop_null_keys(sales, ["sls_order_dt", "sls_cust_id"])
    estimates = estimate_rolling_distinct(
        lines, "sls_order_dt", "sls_cust_id", window_days
    )
    return estimates.toDF(
        "order_date", "line_count", "customers_1d", f"customers_{window_days}d"
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month."""
    orders = (
        drop_null_keys(sales, ["sls_ord_num"])
        .groupBy("sls_ord_num")
        .agg(
            trunc(F.min("sls_order_dt"), "month").alias("order_month"),
            F.sum("sls_sales").alias("value"),
        )
        .dropna()
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    monthly_stats = orders.groupBy("order_month").agg(
        count("*").alias("order_count"),
        percentile_approx("value", list(quantiles.values()), PERCENTILE_ACCURACY).alias(
            "cuts"
        ),
    )
    quantile_cols = [
        col("cuts")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return monthly_stats.select("order_month", "order_count", *quantile_cols)
