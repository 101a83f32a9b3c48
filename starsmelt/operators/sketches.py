"""Approximate aggregates using fixed-size, mergeable sketches: one scan and no shuffle of the raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

# HyperLogLog sketches have 2**14 registers, for a standard error of 0.8%.
HLL_PRECISION = 14


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch. Values are hashed first to support any type and empty strings, which HLL would skip."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count`` and a ``distinct_estimate`` for each ``column_name``."""
    profiles = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            hll_sketch_estimate(_distinct_sketch(column)).alias("distinct_estimate"),
        )
        for column in df.columns
    ]
    return df.select(inline(array(*profiles)))


def estimate_rolling_distinct(
    df: DataFrame, date_column: str, column: str, window_days: int
) -> DataFrame:
    """Return ``row_count`` and the estimated ``distinct_on_day`` and ``distinct_in_window`` for each date in ``df``.

    The window covers the ``window_days`` calendar days ending on that date. Each daily sketch is merged into every
    window that contains it, so the input is scanned once rather than once per window.
    """
    daily_df = df.groupBy(date_column).agg(
        count("*").alias("rows"), _distinct_sketch(column).alias("sketch")
    )
    exploded_df = daily_df.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_window_end = col("age") == 0
    rolling_df = exploded_df.groupBy(
        date_add(date_column, "age").alias(date_column)
    ).agg(
        F.max(when(is_window_end, col("rows"))).alias("row_count"),
        F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias(
            "distinct_on_day"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_in_window"),
    )
    return rolling_df.filter(isnotnull("row_count"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each ``key_value`` found in at least ``min_share`` of rows, per ``column_name``, with ``estimated_rows``.

    Values below half that share are never reported. The sketch tracks enough values to limit the error to
    an eighth of ``min_share``, and the filter threshold is halfway between the two bounds.
    """
    top_k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(28 / min_share))
    sketches = [
        call_function(
            "approx_top_k", col(column).cast("string"), top_k, max_items_tracked
        ).alias(column)
        for column in columns
    ]
    top_k_df = df.agg(count("*").alias("_rows"), *sketches).unpivot(
        "_rows", list(columns), "column_name", "leaders"
    )
    return (
        top_k_df.select(
            "_rows",
            "column_name",
            inline("leaders").alias("key_value", "estimated_rows"),
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= 0.75 * min_share * col("_rows"))
        )
        .drop("_rows")
    )
