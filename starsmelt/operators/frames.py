"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from starsmelt.functions.constants import typed_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify these rows in a union."""
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as log entries, from plan literals to avoid starting a Python worker.

    ``schema`` is a DDL string such as ``"name string, total bigint"``.
    """
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
