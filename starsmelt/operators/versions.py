"""Deduplicate to the latest record per key, or build an SCD Type 2 history with validity dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    isnull,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    when,
)

# Number of salt buckets for versions with the same key and start date.
SAME_DAY_SALTS = 1024


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by``, ``tiebreakers``, then the remaining columns.

    Nulls rank lowest. Partial aggregation shuffles only one row per key and task, however often the key repeats.
    """
    sort_columns = [
        column
        for column in dict.fromkeys([*order_by, *tiebreakers, *df.columns])
        if column not in keys
    ]
    latest_df = df.groupBy(*keys).agg(F.max(struct(*sort_columns)).alias("_latest"))
    return latest_df.select(
        *[column if column in keys else f"_latest.{column}" for column in df.columns]
    )


def close_versions(
    df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Set ``end_column`` to the day before the key's next version starts, or null if there is no next start date.

    Versions are ordered by ``start_column`` and ``tiebreakers``, nulls first. To avoid skew, each key's rows are first
    partitioned by start date and a salt. Every row but the last in a bucket has a successor on the same day. Only
    the last rows enter the per-key window, so its size is bounded by the number of dates and salts.
    """
    sort_columns = [start_column, *tiebreakers]
    salted_df = df.withColumns(
        {"_day": to_date(start_column), "_salt": spark_partition_id() % SAME_DAY_SALTS}
    )
    same_day_window = Window.partitionBy(*keys, "_day", "_salt").orderBy(*sort_columns)
    # _followed is null on the last row of each salt bucket; it excludes the other rows from the per-key window.
    flagged_df = salted_df.withColumn(
        "_followed", lead(struct("_day", "_salt")).over(same_day_window)
    )
    lead_date = lead("_day").over(
        Window.partitionBy(*keys, "_followed").orderBy(*sort_columns)
    )
    next_start = when(isnull("_followed"), lead_date).otherwise(col("_day"))
    return flagged_df.withColumn(end_column, date_sub(next_start, 1)).drop(
        "_day", "_salt", "_followed"
    )


def build_change_history(
    df: DataFrame, keys: Sequence[str], date_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal attributes into SCD Type 2 versions.

    Each version has a ``version_no``, ``valid_from`` and an inclusive ``valid_to``. The input must have one row per
    key and date, which also bounds each window by the number of dates.
    """
    window = Window.partitionBy(*keys).orderBy(date_column)
    state = struct(*attributes)
    changes_df = df.withColumn(
        "_changed", ~state.eqNullSafe(lag(state).over(window))
    ).filter("_changed")
    return changes_df.select(
        *keys,
        row_number().over(window).alias("version_no"),
        *attributes,
        col(date_column).alias("valid_from"),
        date_sub(lead(date_column).over(window), 1).alias("valid_to"),
    )


def as_of_lookup(
    df: DataFrame, versions_df: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Add a ``version`` struct with the attributes of the key's latest version on or before the row's date, or null.

    Both inputs must have at most one row per key and date. They are unioned and forward-filled per key, in a window
    bounded by the number of dates, to avoid joining each row to every version of its key.
    """
    attributes = [
        column for column in versions_df.columns if column not in (key, date_column)
    ]
    changes_df = versions_df.dropna(subset=[key, date_column]).select(
        key, date_column, struct(*attributes).alias("_starting")
    )
    timeline_df = df.unionByName(changes_df, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_column, isnull("_starting"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumn(
        "version", last("_starting", ignorenulls=True).over(running_window)
    )
    return filled_df.filter("_starting IS NULL").drop("_starting")
