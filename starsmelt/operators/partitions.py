"""Size aggregation tasks by row count, so that a larger table gets more tasks instead of larger ones.

Spark sizes tasks by compressed bytes, so one task can receive millions of narrow rows. A high-cardinality
aggregation then holds nearly all of them in memory.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from starsmelt.operators.skew import hot_keys
from starsmelt.scratch import materialize

ROWS_PER_TASK = 300_000


class Split(NamedTuple):
    """Rows split by key skew, with the recommended number of ``tasks``. Each ``ordinary`` key fits in one task."""

    ordinary: DataFrame
    hot: DataFrame
    tasks: int


def estimate_num_tasks(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Return the number of tasks needed to use every core and average at most ``rows_per_task`` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / (rows_per_task or ROWS_PER_TASK)),
    )


def has_hot_key(df: DataFrame, key: str, num_tasks: int) -> Column:
    """Return a predicate for keys that are null or, based on a sample of ``df``, would fill over half a task."""
    return isnull(key) | col(key).isin(list(hot_keys(df, key, num_tasks)))


def split_hot_keys(df: DataFrame, key: str) -> Split:
    """Materialize ``df`` and separate the rows with null or hot keys from the rest."""
    materialized_df = materialize(df, "rows-to-group")
    num_tasks = estimate_num_tasks(df.sparkSession, materialized_df.count())
    is_hot = has_hot_key(materialized_df, key, num_tasks)
    return Split(
        materialized_df.filter(~is_hot), materialized_df.filter(is_hot), num_tasks
    )
