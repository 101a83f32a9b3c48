"""Split delimited lines into fields and parse the fields as their declared types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from starsmelt.functions.dates import ISO_FORMAT, ZERO_DATE, date_from_text

_DATETIME_TYPES = (DateType, TimestampNTZType)


def strip_trailing_cr(line: Column) -> Column:
    """Strip the CR of a CRLF line ending, preserving any other CR."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields. Fields enclosed in double quotes may contain delimiters and doubled quotes.

    Most lines have no quotes and use a plain split. For the rest, a regex strips the enclosing quotes and
    replaces each unquoted delimiter with an LF, which cannot occur within a line.
    """
    delimiter_pattern = delimiter if delimiter.isalnum() else "\\" + delimiter
    field_pattern = rf'{delimiter_pattern}(?:"((?:[^"]++|"")*+)"(?={delimiter_pattern}|\z)|([^{delimiter_pattern}]*+))'
    lf_delimited = regexp_replace(concat(lit(delimiter), line), field_pattern, "\n$1$2")
    unescaped = replace(substr(lf_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(
        split(line, delimiter_pattern)
    )


def is_populated(field: Column, data_type: DataType) -> Column:
    """Check whether the field is non-empty and, for date and timestamp types, not the zero date."""
    return (
        ~field.isin("", ZERO_DATE)
        if isinstance(data_type, _DATETIME_TYPES)
        else field != ""
    )


def parse_field(
    field: Column, data_type: DataType, date_format: str = ISO_FORMAT
) -> Column:
    """Parse the field as ``data_type``, returning null if it is empty or invalid.

    This is stricter than a cast, which would silently accept padding, exponents and extra decimal places.
    """
    if isinstance(data_type, StringType):
        return when(field != "", field)
    if isinstance(data_type, _DATETIME_TYPES):
        return date_from_text(field, date_format).cast(data_type.simpleString())
    if isinstance(data_type, (IntegralType, DecimalType)):
        scale = data_type.scale if isinstance(data_type, DecimalType) else 0
        fraction_pattern = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
        return when(
            field.rlike(rf"\A-?[0-9]+{fraction_pattern}\z"),
            field.try_cast(data_type.simpleString()),
        )
    raise TypeError(f"Extracts can't hold {data_type.simpleString()} columns.")
