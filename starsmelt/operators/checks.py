"""Data quality checks. Each returns its violations, so an empty result is a pass."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, nullifzero
from pyspark.sql.types import StringType

from starsmelt.functions import faults
from starsmelt.functions.dates import ZERO_DATE
from starsmelt.operators.joins import enrich, flag_matches
from starsmelt.operators.rows import sort_rows
from starsmelt.operators.skew import fits_broadcast
from starsmelt.scratch import materialize


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``."""
    counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return counts.filter(faults.any_of([col("row_count") > 1, *map(isnull, keys)]))


def check_dependency(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return keys that violate the functional dependency ``keys`` -> ``columns``, ignoring nulls in ``columns``.

    The result includes each key's ``row_count`` and one ``<column>_differs`` flag per column.
    """
    flags = {
        f"{column}_differs": ~F.min(column).eqNullSafe(F.max(column))
        for column in columns
    }
    groups = df.groupBy(*keys).agg(
        count("*").alias("row_count"), *[flags[name].alias(name) for name in flags]
    )
    return groups.filter(faults.any_of(map(col, flags)))


def check_join_fanout(
    df: DataFrame, lookup: DataFrame, on: tuple[str, str], keys: Sequence[str]
) -> DataFrame:
    """Return keys that would be duplicated after a left join, with ``duplicate_count`` and ``current_rows``.

    The lookup is pre-aggregated to match counts, so the check itself never causes fan-out.
    """
    match_counts = lookup.groupBy(on[1]).agg(count("*").alias("_matches"))
    return (
        enrich(df, match_counts, on)
        .groupBy(*keys)
        .agg(
            expr("sum(coalesce(_matches, 1)) AS duplicate_count"),
            count("*").alias("current_rows"),
        )
        .filter("duplicate_count > 1")
    )


def check_whitespace(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with leading or trailing spaces in any of the columns."""
    return df.filter(faults.is_any_untrimmed(columns))


def check_lower_bound(
    df: DataFrame,
    column: str,
    bound: float = 0,
    *,
    strict: bool = False,
    allow_null: bool = True,
) -> DataFrame:
    """Return rows whose value is below ``bound``, equal to it if ``strict``, or null unless ``allow_null``."""
    return df.filter(
        faults.is_below(column, bound, strict=strict, allow_null=allow_null)
    )


def check_date_order(
    df: DataFrame, earlier_column: str, later_columns: Sequence[str]
) -> DataFrame:
    """Return rows where the date in ``earlier_column`` is after any date in ``later_columns``."""
    return df.filter(faults.is_out_of_order(earlier_column, later_columns))


def check_int_dates(
    df: DataFrame,
    column: str,
    low: int = faults.EARLIEST_INT_DATE,
    high: int = faults.LATEST_INT_DATE,
) -> DataFrame:
    """Return rows with a malformed or out-of-range yyyymmdd integer. A 0 (missing date) is reported as null."""
    return df.filter(faults.is_invalid_int_date(column, low, high)).withColumn(
        column, nullifzero(column)
    )


def check_amount_identity(
    df: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Return the distinct, sorted triples that aren't all positive or that violate amount = quantity * price."""
    columns = [amount, quantity, price]
    return sort_rows(
        df.filter(faults.is_inconsistent_amount(*columns)).select(*columns).distinct(),
        columns,
    )


def check_date_range(
    df: DataFrame, column: str, low: date, high: date | None = None
) -> DataFrame:
    """Return the distinct dates before ``low`` or after ``high`` (default: today), with their ``row_count``."""
    out_of_range = df.filter(faults.is_outside_date_range(column, low, high))
    return out_of_range.groupBy(column).agg(count("*").alias("row_count"))


def check_zero_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows containing zero dates, counted in ``zero_dates``. In non-string columns, a zero date is null."""
    zero_flags = [
        col(column).eqNullSafe(
            ZERO_DATE if isinstance(df.schema[column].dataType, StringType) else None
        )
        for column in columns
    ]
    return df.filter(faults.any_of(zero_flags)).withColumn(
        "zero_dates", sum(flag.cast("int") for flag in zero_flags)
    )


def flag_missing_members(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one flag per dimension, marking fact rows whose foreign key is null or missing from that dimension.

    ``dimensions`` is keyed by surrogate key column; the flag for ``customer_key`` is ``missing_customer``.
    A large dimension is joined only to the fact table's distinct keys. The fact table is then joined to the orphan
    keys, of which there are none when referential integrity holds, so it doesn't need to be shuffled.
    """
    lookups, flags = {}, {}
    for key, dimension in dimensions.items():
        flag = f"missing_{key.removesuffix('_key')}"
        dimension_keys = dimension.select(key).distinct()
        if fits_broadcast(dimension_keys):
            lookups[flag], flags[flag] = (dimension_keys, key), ~col(flag)
        else:
            orphan_keys = materialize(
                fact.select(key).distinct().join(dimension_keys, key, "anti"),
                "dangling-keys",
            )
            lookups[flag], flags[flag] = (orphan_keys, key), col(flag) | isnull(key)
    return flag_matches(fact, lookups).withColumns(flags)


def check_star_integrity(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each fact row that violates referential integrity once, with the ``flag_missing_members`` flags."""
    flagged = flag_missing_members(fact, dimensions)
    return flagged.filter(
        faults.any_of(
            col(column) for column in flagged.columns if column not in fact.columns
        )
    )
