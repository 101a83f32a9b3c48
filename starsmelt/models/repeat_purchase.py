"""Predict the probability that an existing buyer makes a repeat purchase."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from starsmelt.scratch import materialize

RECENT_PERIODS_IN_DAYS = (90, 180, 365)
RIDGE_PENALTY = 0.01


def _feature_columns() -> dict[str, Column]:
    recency = col("recency_days")
    tenure = col("tenure_days")
    order_days = col("order_days")
    return {
        "idle_years": recency / 365,
        "log_idle_days": log1p(recency),
        "log_tenure": log1p(tenure),
        "log_order_days": log1p(order_days),
        # Expected number of orders since the last one, given the buyer's historical order rate.
        "log_missed_orders": log1p(recency * order_days / (tenure - recency + 90)),
        **{
            f"log_order_days_{days}": log1p(f"order_days_{days}")
            for days in RECENT_PERIODS_IN_DAYS
        },
    }


def _build_buyer_snapshot(
    visits: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build each buyer's features from orders before ``cutoff``, with the ``ordered_again`` label for the horizon."""
    days_ago = datediff(lit(cutoff), "day")
    buyers = visits.groupBy("customer_id").agg(
        count_if(days_ago > 0).alias("order_days"),
        F.min(when(days_ago > 0, days_ago)).alias("recency_days"),
        F.max(days_ago).alias("tenure_days"),
        *[
            count_if(days_ago.between(1, days)).alias(f"order_days_{days}")
            for days in RECENT_PERIODS_IN_DAYS
        ],
        bool_or(days_ago.between(1 - horizon.days, 0)).alias("ordered_again"),
    )
    return buyers.filter(col("order_days") > 0).withColumns(_feature_columns())


def predict_repeat_purchase(
    sales: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Return each existing buyer's ``probability`` of ordering within the horizon, and the actual outcome.

    Trains a logistic regression on a snapshot one horizon before ``cutoff``, so all training labels predate the
    cutoff. If the training data lacks either class, every buyer gets the smoothed base rate.
    """
    order_dates = sales.select("sls_cust_id", "sls_order_dt").toDF("customer_id", "day")
    visits = materialize(order_dates.dropna().distinct(), "visits")
    features = list(_feature_columns())
    label = col("ordered_again").cast("double").alias("label")
    train_df = materialize(
        _build_buyer_snapshot(visits, cutoff - horizon, horizon).select(
            *features, label
        ),
        "examples",
    )
    buyers = _build_buyer_snapshot(visits, cutoff, horizon)

    num_examples, num_positives = train_df.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
        )
        scored = regression.fit(assembler.transform(train_df)).transform(
            assembler.transform(buyers)
        )
    else:
        scored = buyers.withColumn(
            "prediction", lit((num_positives + 1) / (num_examples + 2))
        )
    # Round off floating-point noise caused by the nondeterministic summation order across tasks.
    probability = F.round("prediction", 6).alias("probability")
    return scored.select(
        "customer_id", "order_days", "recency_days", "ordered_again", probability
    )
