"""Date expressions. Invalid dates become null instead of raising, whether or not ANSI mode is enabled."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_date,
    lit,
    localtimestamp,
    make_date,
    to_date,
    to_timestamp_ntz,
    try_add,
    try_to_date,
    when,
)

ISO_FORMAT = "yyyy-MM-dd"
ZERO_DATE = "0000-00-00"

# Regex pattern for each supported date format token.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def date_from_int(number: Column) -> Column:
    """Convert an eight-digit yyyymmdd integer to a date using arithmetic, which is much cheaper than parsing text.

    Spark has no ``try_make_date``, so ``try_add`` converts invalid-date errors to null. Validating the date
    first would double the generated code, and the JVM doesn't JIT-compile methods larger than 8,000 bytes.
    """
    year = (number / 10000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    return when(
        number.between(10_000_000, 99_999_999),
        try_add(make_date(year, month, day), lit(0)),
    )


def _format_to_regex(date_format: str) -> str:
    """Build a validation regex for the format. Spark's parser alone would also accept signs and year 0."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]+", date_format)
    unsupported = [
        token
        for token in tokens
        if token.isalpha() and token not in _FORMAT_TOKEN_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"Date format {date_format!r} may only separate {', '.join(_FORMAT_TOKEN_PATTERNS)}."
        )
    return (
        r"\A"
        + "".join(
            _FORMAT_TOKEN_PATTERNS.get(token) or re.escape(token) for token in tokens
        )
        + r"\z"
    )


def date_from_text(text: Column, date_format: str = ISO_FORMAT) -> Column:
    """Parse a string that exactly matches ``date_format``. Invalid dates, including the zero date, become null."""
    parsed_date = (
        text.try_cast("date")
        if date_format == ISO_FORMAT
        else try_to_date(text, date_format)
    )
    return when(text.rlike(_format_to_regex(date_format)), parsed_date)


def date_or_today(value: date | None) -> Column:
    """Return a date literal, or the query's current date if ``value`` is None."""
    return current_date() if value is None else to_date(lit(value.isoformat()))


def timestamp_or_now(value: datetime | None) -> Column:
    """Return a timestamp literal unaffected by the session time zone, or the query time if ``value`` is None."""
    return (
        localtimestamp() if value is None else to_timestamp_ntz(lit(value.isoformat()))
    )


def null_if_future(date_col: Column, as_of: date | None = None) -> Column:
    """Replace dates strictly after ``as_of`` with null."""
    return when(date_col <= date_or_today(as_of), date_col)


def age_in_years(birthdate: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``."""
    is_before_birthday = (
        F.month(birthdate) * 100 + F.day(birthdate) > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birthdate) - is_before_birthday.cast("int")
