"""Data quality predicates that are true for invalid rows. Nulls are not flagged unless stated otherwise."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit, try_multiply

from starsmelt.functions.dates import date_or_today
from starsmelt.functions.text import has_outer_spaces

# Valid range for dates stored as yyyymmdd integers.
EARLIEST_INT_DATE = 19000101
LATEST_INT_DATE = 20500101


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true."""
    return reduce(or_, conditions)


def is_any_untrimmed(columns: Iterable[str]) -> Column:
    """Check whether any of the columns has leading or trailing spaces."""
    return any_of(has_outer_spaces(col(column)) for column in columns)


def is_below(
    column: str, threshold: float = 0, *, strict: bool = False, allow_null: bool = True
) -> Column:
    """Flag values below the threshold, values equal to it if ``strict``, and nulls unless ``allow_null``."""
    value = col(column)
    return coalesce(
        value <= threshold if strict else value < threshold, lit(not allow_null)
    )


def is_out_of_order(earlier_column: str, later_columns: Iterable[str]) -> Column:
    """Check whether the date in ``earlier_column`` is after any date in ``later_columns``."""
    return col(earlier_column) > reduce(least, map(col, later_columns))


def is_invalid_int_date(
    column: str, min_date: int = EARLIEST_INT_DATE, max_date: int = LATEST_INT_DATE
) -> Column:
    """Flag out-of-range yyyymmdd integers, including any not eight digits long. Calendar validity isn't checked."""
    return ~col(column).between(min_date, max_date)


def is_outside_date_range(
    column: str, min_date: date, max_date: date | None = None
) -> Column:
    """Check whether the date is before ``min_date`` or after ``max_date``, which defaults to today."""
    return ~col(column).between(date_or_today(min_date), date_or_today(max_date))


def is_inconsistent_amount(
    amount_column: str, quantity_column: str, price_column: str
) -> Column:
    """Flag rows where amount, quantity or price is null or non-positive, or where amount != quantity * price."""
    quantity = col(quantity_column).cast("bigint")
    unit_price = col(price_column)
    is_consistent = (
        (quantity > 0)
        & (unit_price > 0)
        & (col(amount_column) == try_multiply(quantity, unit_price))
    )
    return ~is_consistent.eqNullSafe(True)
