"""Row numbers, running totals and lag values over tables and groups of any size.

A plain window processes a whole group, or the whole table if unpartitioned, in one task. These operators use a
global sort to range-partition the rows evenly instead, splitting large groups if needed. Each partition is
processed independently, then adjusted by a few values carried over from the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    lag,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starsmelt.functions.constants import typed_literal
from starsmelt.scratch import materialize

Order = Sequence[str | Column]

_SLICE = "_slice"
_INDEX = "_index"
_GROUP = "_group"
# Spark stores the row index within a partition in the lower 33 bits of this id.
_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def _materialize_sorted_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort into range partitions and materialize them, since recomputing would sample different boundaries.

    The input partition id is the final tiebreaker, so that large numbers of identical rows can still be split.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    indexed_df = sorted_df.selectExpr(
        "*", f"spark_partition_id() AS {_SLICE}", f"{_INDEX_IN_PARTITION} AS {_INDEX}"
    )
    return materialize(indexed_df, "sorted")


def _compute_partition_offsets(sorted_df: DataFrame) -> Column:
    """Return the number of rows in preceding partitions. Collects one count per partition to the driver."""
    if len(sorted_df.inputFiles()) <= 1:
        return lit(0)
    row_counts = dict(sorted_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (row_counts.get(partition_id, 0) for partition_id in range(max(row_counts))),
        initial=0,
    )
    return get(typed_literal(list(offsets), "array<bigint>"), _SLICE)


def add_surrogate_keys(
    df: DataFrame, key_column: str, order_by: Order, first: int = 1
) -> DataFrame:
    """Prepend a gapless surrogate key, assigned in ascending order with nulls first. Runs the sort eagerly.

    The keys are deterministic, provided that rows which tie on ``order_by`` are identical.
    """
    sorted_df = _materialize_sorted_partitions(df, order_by)
    key = _compute_partition_offsets(sorted_df) + col(_INDEX) + first
    return sorted_df.select(key.alias(key_column), "*").drop(_SLICE, _INDEX)


def _compute_partition_carryover(
    sorted_df: DataFrame, totals: Mapping[str, str], previous: Mapping[str, str]
) -> DataFrame:
    """Compute the row count, sums and last values that each group carries over from preceding partitions.

    Only a group that starts a partition can span several, so the result has at most two rows per partition.
    """
    boundary_groups_df = sorted_df.filter(col(_INDEX) == 0).select(_GROUP)
    partial_aggs_df = (
        sorted_df.join(broadcast(boundary_groups_df), _GROUP, "semi")
        .groupBy(_GROUP, _SLICE)
        .agg(
            count("*").alias("_rows"),
            *[F.sum(column).alias(name) for name, column in totals.items()],
            *[max_by(column, _INDEX).alias(name) for name, column in previous.items()],
        )
    )
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = struct(
        *[
            F.sum(name).over(preceding_window).alias(name)
            for name in ("_rows", *totals)
        ],
        *[last(name).over(preceding_window).alias(name) for name in previous],
    )
    return partial_aggs_df.select(_GROUP, _SLICE, carryover.alias("_carried"))


def add_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    position: str | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add row numbers, running totals and lag values per group. Runs the sort eagerly.

    With no ``keys``, the whole table is one group. ``position`` names a 1-based row number column. ``totals`` maps
    output columns to the columns to sum up to and including the current row, treating nulls as 0. ``previous``
    maps output columns to the columns to lag by one row.
    """
    totals, previous = totals or {}, previous or {}
    keyed_df = df.withColumn(_GROUP, struct(*keys) if keys else lit(0))
    sorted_df = _materialize_sorted_partitions(keyed_df, [*keys, *order_by])
    local_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_INDEX)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = F.row_number().over(local_window)
    carryover = col("_carried")

    new_columns = (
        {position: row_number + zeroifnull(carryover["_rows"])} if position else {}
    )
    for name, column in totals.items():
        new_columns[name] = zeroifnull(F.sum(column).over(running_window)) + zeroifnull(
            carryover[name]
        )
    for name, column in previous.items():
        new_columns[name] = when(row_number == 1, carryover[name]).otherwise(
            lag(column).over(local_window)
        )

    joined_df = sorted_df.join(
        broadcast(_compute_partition_carryover(sorted_df, totals, previous)),
        [_GROUP, _SLICE],
        "left",
    )
    return joined_df.withColumns(new_columns).drop(_GROUP, _SLICE, _INDEX, "_carried")


def surrogate_keys_sql(
    query: str,
    columns: Sequence[str],
    key_column: str,
    order_by: Sequence[str],
    num_partitions: int,
    leading: int = 1,
    sampled: str | None = None,
) -> str:
    """Build the SQL equivalent of ``add_surrogate_keys`` for views, which can't materialize intermediate results.

    Rows are range-partitioned by the first ``leading`` sort columns only, so rows that tie on those share a partition.
    The boundaries are their distinct values with the smallest hashes in the ``sampled`` query, which can be a cheaper
    query with roughly the same values. This sample is uniform and deterministic, so a task retry can't move a row
    to another partition. Spark prunes the whole computation when the key isn't selected.
    """
    search_steps = ", ".join(
        str(2**power) for power in reversed(range((num_partitions - 1).bit_length()))
    )
    range_key_sql = f"struct({', '.join(order_by[:leading])}) AS lead"
    return f"""
        WITH sampled AS (
            SELECT lead FROM (SELECT DISTINCT {range_key_sql} FROM ({sampled or query}))
            ORDER BY xxhash64(lead), lead LIMIT {num_partitions - 1}
        ),
        bounded AS (SELECT *, {range_key_sql}, (SELECT sort_array(collect_list(lead)) FROM sampled) AS bounds FROM ({query})),
        sliced AS (
            SELECT *, reduce(
                array({search_steps}), 0, (found, step) -> IF(get(bounds, found + step - 1) <= lead, found + step, found)
            ) AS slice
            FROM bounded
        ),
        offsets AS (
            SELECT slice, sum(count(*)) OVER (ORDER BY slice) - count(*) AS rows_before FROM sliced GROUP BY slice
        )
        SELECT /*+ BROADCAST(offsets) */
            rows_before + row_number() OVER (PARTITION BY slice ORDER BY {", ".join(order_by)}) AS {key_column},
            {", ".join(columns)}
        FROM sliced LEFT JOIN offsets USING (slice)"""
