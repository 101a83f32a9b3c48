"""DataFrame cleansing rules. Each is a projection, so Catalyst can collapse chained calls."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, trim
from pyspark.sql.types import StringType

from starsmelt.functions import codes, dates, money, text
from starsmelt.functions.codes import UNKNOWN
from starsmelt.schemas import LOAD_TIME

Rule = Callable[[Column], Column]


def _apply_rule(df: DataFrame, columns: Iterable[str], rule: Rule) -> DataFrame:
    return df.withColumns({column: rule(col(column)) for column in columns})


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces, leaving other whitespace intact."""
    return _apply_rule(df, columns, trim)


def scrub_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove all CR and LF characters, then trim spaces."""
    return _apply_rule(df, columns, text.scrub)


def decode_codes(
    df: DataFrame, column: str, labels: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Map each code to its label; null and unmapped codes get ``default``."""
    return df.withColumn(column, codes.decode(col(column), labels, default))


def decode_synonyms(
    df: DataFrame,
    column: str,
    synonyms: Mapping[str, Iterable[str]],
    default: str = UNKNOWN,
) -> DataFrame:
    """Map each synonym to its canonical label."""
    return df.withColumn(column, codes.decode_synonym(col(column), synonyms, default))


def decode_prefixes(
    df: DataFrame, column: str, labels: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Scrub each value and map it to a label by prefix match."""
    return df.withColumn(column, codes.decode_prefix(col(column), labels, default))


def standardize_values(
    df: DataFrame, column: str, aliases: Mapping[str, str], blank: str = UNKNOWN
) -> DataFrame:
    """Replace aliases with canonical names and blanks with ``blank``; other values are only trimmed."""
    return df.withColumn(column, codes.standardize(col(column), aliases, blank))


def split_key(df: DataFrame, column: str, extractors: Mapping[str, Rule]) -> DataFrame:
    """Split a composite key into columns. Every extractor reads the original key, even if one overwrites it."""
    return df.withColumns(
        {name: extract(col(column)) for name, extract in extractors.items()}
    )


def strip_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix``, matched case-insensitively."""
    return df.withColumn(column, text.remove_prefix(col(column), prefix))


def remove_separators(df: DataFrame, column: str, characters: str = "-") -> DataFrame:
    """Remove all separator characters from an identifier."""
    return df.withColumn(column, text.remove_characters(col(column), characters))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column defaults. A default of ``None`` leaves the column unchanged."""
    return df.withColumns(
        {column: coalesce(column, lit(value)) for column, value in defaults.items()}
    )


def parse_int_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse yyyymmdd integers as dates; anything other than a valid eight-digit date becomes null."""
    return _apply_rule(df, columns, dates.date_from_int)


def null_zero_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as dates, mapping the zero date to null. Other types can't hold it and are skipped."""
    string_columns = [
        column
        for column in columns
        if isinstance(df.schema[column].dataType, StringType)
    ]
    return _apply_rule(df, string_columns, dates.date_from_text)


def null_future_dates(
    df: DataFrame, column: str, as_of: date | None = None
) -> DataFrame:
    """Set dates after ``as_of`` (default: today) to null."""
    return df.withColumn(column, dates.null_if_future(col(column), as_of))


def truncate_to_date(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Truncate timestamps to dates."""
    return _apply_rule(df, columns, to_date)


def repair_amount(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Recompute amounts that are null, non-positive or not equal to quantity * abs(price)."""
    return df.withColumn(
        amount, money.repaired_amount(col(amount), col(quantity), col(price))
    )


def derive_price(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Replace null or non-positive prices with amount / quantity."""
    return df.withColumn(
        price, money.derived_price(col(amount), col(quantity), col(price))
    )


def repair_amount_and_price(
    df: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Repair amount and price, computing both from the original values, and round the results to integers."""
    source_columns = col(amount), col(quantity), col(price)
    return df.withColumns(
        {
            amount: money.round_to_integer(money.repaired_amount(*source_columns)),
            price: money.round_to_integer(money.derived_price(*source_columns)),
        }
    )


def coalesce_sources(
    df: DataFrame,
    output_column: str,
    master: str,
    fallback: str,
    unknown: str = UNKNOWN,
) -> DataFrame:
    """Add ``output_column`` with the first known value of ``master`` and ``fallback``, or else ``unknown``."""
    return df.withColumn(
        output_column, codes.coalesce_known(col(master), col(fallback), unknown)
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename only the mapped columns, in mapping order."""
    return df.select(*mapping).toDF(*mapping.values())


def stamp_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the load timestamp column, defaulting to the current time."""
    return df.withColumn(LOAD_TIME, dates.timestamp_or_now(load_time))
