"""Detect sales lines that pass rule-based validation but are outliers for their product.

Price, quantity and shipping time are compared with the product's median on a log scale. Each deviation is
scaled by the spread of the product's category, which has enough lines for a stable estimate. Using medians
and percentiles keeps these baselines robust to outliers.

The lines are scanned twice: once to build the per-product histograms behind all baselines, and once to score.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    exp,
    greatest,
    lit,
    log,
    percentile,
    rint,
    struct,
    when,
)

from starsmelt.operators.aggregates import histograms
from starsmelt.operators.joins import enrich
from starsmelt.operators.partitions import estimate_num_tasks
from starsmelt.operators.versions import get_latest_per_key
from starsmelt.scratch import materialize

ANOMALY_THRESHOLD = 4.0
# Products with fewer lines fall back to their category's baseline.
MIN_LINES = 5

# 90% of normally distributed values lie within this many standard deviations of the mean.
_P90_ABS_Z_SCORE = 1.645

_GLOBAL_BASELINE_KEY = "all lines"


class _Measure(NamedTuple):
    """A column to score. ``least_spread`` is a lower bound on the spread for categories with near-zero variance."""

    name: str
    column: str
    least_spread: float
    offset: int = 0

    def level(self) -> Column:
        """Return the log-transformed value. ``offset`` avoids taking the log of 0."""
        return log(col(self.column) + self.offset)

    def distance(self) -> Column:
        return F.abs(self.level() - col(f"usual_{self.name}"))

    def usual_value(self) -> Column:
        return F.round(exp(f"usual_{self.name}") - self.offset, 1)


# Discounts plus a few years of price increases can move a price by 25%, which must stay below the threshold.
_PRICE = _Measure("price", "sls_price", least_spread=0.08)
_QUANTITY = _Measure("quantity", "sls_quantity", least_spread=0.5)
_SHIPPING = _Measure("shipping", "shipping_days", least_spread=0.25, offset=1)
_MEASURES = (_PRICE, _QUANTITY, _SHIPPING)


def _percentile(log_value: Column, quantile: float, weight: Column | int = 1) -> Column:
    """Compute a weighted percentile. Logs have a narrow range, so rounding bounds the distinct values per group."""
    return percentile(F.round(log_value, 4), quantile, weight)


def _baseline_key(product_col: str) -> Column:
    """Build the baseline join key from the product, falling back to the global key if the product is null."""
    return coalesce(
        concat(lit("product "), product_col), lit(_GLOBAL_BASELINE_KEY)
    ).alias("norm_key")


def _build_histogram(lines: DataFrame) -> DataFrame:
    """Count each measure's values per product and globally. Each row holds one measure; the other two are null."""
    columns = [measure.column for measure in _MEASURES]
    counts = materialize(histograms(lines, "norm_key", columns), "product-histogram")
    overall = counts.groupBy(*columns).agg(
        F.sum("count").alias("count"), lit(_GLOBAL_BASELINE_KEY).alias("norm_key")
    )
    return counts.filter(col("norm_key") != _GLOBAL_BASELINE_KEY).unionByName(overall)


def _compute_baseline_levels(histogram: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``cat_id`` and its log-scale baseline for each measure."""
    by_product = histogram.repartition(
        estimate_num_tasks(histogram.sparkSession, histogram.count()), "norm_key"
    )
    medians = by_product.groupBy("norm_key").agg(
        (F.sum("count") / len(_MEASURES)).alias("lines"),
        *[
            _percentile(measure.level(), 0.5, col("count")).alias(measure.name)
            for measure in _MEASURES
        ],
    )
    versions = products.dropna(subset="prd_key").select(
        "prd_key", "prd_start_dt", "prd_id", "cat_id", "prd_cost"
    )
    latest = get_latest_per_key(versions, ["prd_key"], ["prd_start_dt", "prd_id"])
    catalog = latest.select(
        _baseline_key("prd_key"), "cat_id", log("prd_cost").alias("cost")
    )
    category = when(
        col("norm_key") == _GLOBAL_BASELINE_KEY, _GLOBAL_BASELINE_KEY
    ).otherwise(coalesce("cat_id", lit("")))
    product_medians = materialize(
        medians.join(catalog, "norm_key", "left").withColumn("cat_id", category),
        "product-medians",
    )

    category_medians = product_medians.groupBy("cat_id").agg(
        _percentile(col("price") - col("cost"), 0.5).alias("markup"),
        _percentile(col("quantity"), 0.5).alias("peer_quantity"),
        _percentile(col("shipping"), 0.5).alias("peer_shipping"),
    )
    joined = enrich(product_medians, category_medians, "cat_id").withColumn(
        "peer_price", col("cost") + col("markup")
    )
    is_rare = col("lines") < MIN_LINES
    baseline_cols = [
        coalesce(when(is_rare, col(f"peer_{measure.name}")), measure.name).alias(
            f"usual_{measure.name}"
        )
        for measure in _MEASURES
    ]
    return materialize(
        joined.select("norm_key", "cat_id", *baseline_cols), "product-levels"
    )


def _compute_baselines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each measure's baseline level and spread per product, with display values in the ``shown`` struct."""
    histogram = _build_histogram(lines)
    levels = _compute_baseline_levels(histogram, products)

    def estimate_spread(measure: _Measure) -> Column:
        robust_stddev = (
            _percentile(measure.distance(), 0.9, col("count")) / _P90_ABS_Z_SCORE
        )
        return greatest(robust_stddev, lit(measure.least_spread)).alias(
            f"spread_{measure.name}"
        )

    spreads = (
        enrich(histogram, levels, "norm_key")
        .groupBy("cat_id")
        .agg(*map(estimate_spread, _MEASURES))
    )
    display_values = struct(
        _PRICE.usual_value().alias("usual_price"),
        _QUANTITY.usual_value().alias("usual_quantity"),
        _SHIPPING.usual_value().alias("usual_shipping_days"),
    )
    baselines = enrich(
        levels, materialize(spreads, "category-spreads"), "cat_id"
    ).withColumn("shown", display_values)
    return materialize(baselines, "product-norms")


def score_anomalies(accepted_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each accepted silver sales line with its baseline values and an ``anomaly_score``.

    The score is the largest absolute z-score across measures, ``main_reason`` names that measure, and
    ``is_anomaly`` flags scores at or above the threshold. Lines without a product use the global baseline.
    """
    lines = accepted_sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_price",
        "sls_quantity",
        datediff("sls_ship_dt", "sls_order_dt").alias("shipping_days"),
    )

    def score_measure(measure: _Measure) -> Column:
        score = measure.distance() / col(f"spread_{measure.name}")
        return struct(score.alias("score"), lit(measure.name).alias("measure"))

    keyed_lines = lines.select("*", _baseline_key("sls_prd_key"))
    with_baselines = enrich(
        keyed_lines, _compute_baselines(keyed_lines, products), "norm_key"
    )
    scored = with_baselines.withColumn(
        "worst", greatest(*map(score_measure, _MEASURES))
    ).select(
        *lines.columns,
        "shown.*",
        (rint(col("worst.score") * 100) / 100).alias("anomaly_score"),
        col("worst.measure").alias("main_reason"),
    )
    return scored.withColumn("is_anomaly", col("anomaly_score") >= ANOMALY_THRESHOLD)
