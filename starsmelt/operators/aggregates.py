"""Skew-safe aggregations for profiling keys and codes. None sends all rows of a hot key to a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from starsmelt.functions.codes import UNKNOWN
from starsmelt.operators.cleansing import coalesce_sources
from starsmelt.operators.frames import union_all
from starsmelt.operators.partitions import split_hot_keys

# Maps output name to (value, aggregate). The aggregate must be able to merge its own partial results,
# as ``sum``, ``min`` and ``max`` can.
Measures = Mapping[str, tuple[Column | str, Callable[[str], Column]]]


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``duplicate_count``. Null is treated as a regular key value."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("duplicate_count"))
        .filter("duplicate_count > 1")
    )


def count_duplicate_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``duplicate_count`` and ``distinct_versions`` (1 for exact duplicates)."""
    versions = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("duplicate_count"),
            count("*").alias("distinct_versions"),
        )
        .filter("duplicate_count > 1")
    )


def value_domain(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` per ``column_name`` and ``code_value`` in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "code_value")
    return unpivoted.groupBy("column_name", "code_value").agg(
        count("*").alias("row_count")
    )


def _combine_measures(measures: Measures) -> list[Column]:
    return [agg_func(name).alias(name) for name, (_, agg_func) in measures.items()]


def _aggregate_by_key_and_value(
    df: DataFrame, key: str, columns: Sequence[str], measures: Measures
) -> list[DataFrame]:
    """Aggregate the measures by key and each column's value, returning separate results for regular and hot keys.

    ``_column`` is the index of the column that a row describes; the other columns are null. Rows with regular keys
    are shuffled once before being exploded per column. Rows with hot keys are repartitioned by value, and in the
    first stage also salted with the input partition ID, because the value may be skewed as well.
    """
    measure_columns = {
        name: col(value) if isinstance(value, str) else value
        for name, (value, _) in measures.items()
    }
    regular_df, hot_df, num_tasks = split_hot_keys(
        df.withColumns(measure_columns).select(key, *columns, *measures), key
    )
    group_keys = [key, "_column", *columns]

    def explode_by_column(input_df: DataFrame) -> DataFrame:
        exploded = input_df.withColumn(
            "_column", explode(lit(list(range(len(columns)))))
        )
        masked_columns = {
            name: when(col("_column") == index, col(name))
            for index, name in enumerate(columns)
        }
        return exploded.withColumns(masked_columns)

    def aggregate(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        return input_df.groupBy(*group_keys, *extra_keys).agg(
            *_combine_measures(measures)
        )

    salted = (
        explode_by_column(hot_df)
        .withColumn("_origin", spark_partition_id())
        .repartition(num_tasks, *group_keys, "_origin")
    )
    return [
        aggregate(explode_by_column(regular_df.repartition(num_tasks, key))),
        aggregate(aggregate(salted, "_origin").repartition(num_tasks, *group_keys)),
    ]


def summarize_keys(
    df: DataFrame, key: str, distinct: Mapping[str, str], measures: Measures
) -> DataFrame:
    """Compute the ``measures`` and exact counts of distinct non-null values for each non-null key.

    ``distinct`` maps each count's output name to its input column. Per-task memory doesn't grow with table size.
    The required columns are materialized.
    """
    counts = [count(column).alias(name) for name, column in distinct.items()]
    deduplicated_measures = {
        name: when(col("_column") == 0, col(name)) for name in measures
    }
    partials = _aggregate_by_key_and_value(
        df.filter(isnotnull(key)), key, list(distinct.values()), measures
    )
    return union_all(
        part.withColumns(deduplicated_measures)
        .groupBy(key)
        .agg(*counts, *_combine_measures(measures))
        for part in partials
    )


def histograms(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each column value per key. Each row describes one column; the others are null."""
    return union_all(
        _aggregate_by_key_and_value(df, key, columns, {"count": (lit(1), F.sum)})
    ).drop("_column")


def reconcile_sources(
    df: DataFrame, master: str, fallback: str, entity: str, unknown: str = UNKNOWN
) -> DataFrame:
    """Return each (master, fallback) value pair with its ``resolved`` value and count of distinct ``entities``."""
    pairs = df.groupBy(master, fallback).agg(count_distinct(entity).alias("entities"))
    resolved = coalesce_sources(pairs, "resolved", master, fallback, unknown)
    return resolved.select(master, fallback, "resolved", "entities")


def compare_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each distinct row's occurrences in tables that share a schema, with one count column per table.

    Aggregating a union takes a single shuffle and avoids join fan-out on duplicate rows.
    """
    tagged = union_all(
        df.withColumn("_table", lit(index)) for index, df in enumerate(tables.values())
    )
    counts = [
        count_if(col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return tagged.groupBy(*tagged.drop("_table").columns).agg(*counts)


def key_coverage(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each non-null ``key`` with its row count per source. Each source must have only its key column."""
    return compare_row_counts(
        {name: df.toDF(key).filter(isnotnull(key)) for name, df in sources.items()}
    )
