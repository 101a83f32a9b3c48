"""Parse delimited extract files into typed rows without dropping malformed lines.

Spark reads the file splits line by line, and built-in expressions split and cast the fields. Unlike Spark's
CSV source, this keeps whitespace-only lines, preserves a CR inside a field while treating a trailing CR as a
line ending, and reports which column caused a parse error.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from starsmelt.functions.dates import ISO_FORMAT
from starsmelt.functions.fields import (
    is_populated,
    split_fields,
    parse_field,
    strip_trailing_cr,
)

LINE = "line_text"
BAD_LINE = "dwh_bad_line"
FILE = "dwh_file"
IS_HEADER = "is_header"


class Dialect(NamedTuple):
    """File format options for an extract. Lines end with LF or CRLF, and fields may be double-quoted.

    Sales dates are yyyymmdd integers regardless of ``date_format``, unless ``integer_sales_dates`` is False.
    """

    separator: str = ","
    date_format: str = ISO_FORMAT
    header: bool = True
    integer_sales_dates: bool = True


CSV = Dialect()
TSV = Dialect("\t", "M/d/yyyy")


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read files as a batch or stream, returning each line's ``line_text``, file path and split start offset."""
    lines_df = reader.schema(f"{LINE} string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.selectExpr(
        LINE, f"_metadata.file_path AS {FILE}", "_metadata.file_block_start AS _split"
    )


def mark_headers(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Add ``is_header`` and the file's ``header_line`` to a batch DataFrame from ``read_lines``.

    The header is the first row, even if empty, of the split that starts at byte 0. A task may read several files,
    so an initial scan finds each file's first row without parsing. The result is no larger than Spark's file
    listing. If Spark splits the files differently on the second scan, the load fails to prevent data loss.
    """
    if not dialect.header:
        return lines_df.selectExpr(
            "*", "string(NULL) AS header_line", f"false AS {IS_HEADER}"
        )
    indexed_df = lines_df.withColumn("_row", monotonically_increasing_id())
    agg_exprs = (
        f"min_by({LINE}, _row) AS header_line",
        "min(_row) AS _first",
        "max(_row) AS _last",
    )
    headers_df = (
        indexed_df.filter("_split = 0").groupBy(FILE).agg(*map(expr, agg_exprs))
    )
    is_header = f"""CASE WHEN _split > 0 THEN false WHEN _row BETWEEN _first AND _last THEN _row = _first
        ELSE raise_error(concat({FILE}, ' was split differently between two scans')) END AS {IS_HEADER}"""
    return indexed_df.join(broadcast(headers_df), FILE, "left").selectExpr(
        *lines_df.columns, "header_line", is_header
    )


def drop_headers(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return the non-header lines of a batch DataFrame from ``read_lines``."""
    return mark_headers(lines_df, dialect).filter(f"NOT {IS_HEADER}").select(LINE)


def _with_fields(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    line_col = col(LINE)
    non_empty_df = lines_df.filter(~line_col.isin("", "\r")).withColumn(
        LINE, strip_trailing_cr(line_col)
    )
    return non_empty_df.withColumn("_fields", split_fields(line_col, dialect.separator))


def _get_field(position: int) -> Column:
    return expr(f"get(_fields, {position})")


def _parse_and_validate(
    lines_df: DataFrame, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Parse non-empty lines into typed columns, recording errors in ``_reason`` and ``_unfit``."""
    parsed_df = _with_fields(lines_df, dialect).withColumns(
        {
            field.name: parse_field(
                _get_field(position), field.dataType, dialect.date_format
            )
            for position, field in enumerate(schema)
        }
    )
    invalid_cols = [
        when(
            isnull(field.name) & is_populated(_get_field(position), field.dataType),
            field.name,
        )
        for position, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    field_count_matches = size("_fields") == len(schema)
    first_invalid_col = when(
        field_count_matches, coalesce(*invalid_cols, lit(None).cast("string"))
    )
    reason = when(~field_count_matches, "field_count").when(
        isnotnull("_unfit"), "bad_value"
    )
    return parsed_df.withColumn("_unfit", first_invalid_col).withColumn(
        "_reason", reason
    )


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    dialect: Dialect = CSV,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-empty line into a typed row, mapping fields by position, and add the ``dwh_bad_line`` flag.

    A line is malformed if its field count is wrong or a field fails to parse. It is still loaded: invalid and
    missing fields become null, and extra fields are dropped. Input columns listed in ``keep`` are passed through.
    """
    return _parse_and_validate(lines_df, schema, dialect).select(
        *schema.names, isnotnull("_reason").alias(BAD_LINE), *keep
    )


def bad_lines(
    lines_df: DataFrame, schema: StructType, dialect: Dialect = CSV
) -> DataFrame:
    """Return malformed lines with a ``reason``: ``field_count``, or ``bad_value`` with the first invalid column."""
    # Avoid a filter: Spark would push it below the projections and split each line once per column.
    error_expr = "inline(IF(_reason IS NULL, NULL, array(struct(_reason AS reason, _unfit AS column_name))))"
    return _parse_and_validate(lines_df, schema, dialect).selectExpr(
        *lines_df.columns, error_expr
    )


def read_extract(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = CSV
) -> DataFrame:
    """Read a file, folder or glob pattern into typed rows with the ``dwh_bad_line`` flag."""
    return parse_lines(
        drop_headers(read_lines(spark.read, path), dialect), schema, dialect
    )


def ingest_csv(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = True
) -> DataFrame:
    """Read CSV files with ISO dates into typed rows."""
    return read_extract(spark, path, schema, CSV._replace(header=header)).drop(BAD_LINE)


def ingest_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_format: str = TSV.date_format,
    *,
    header: bool = True,
) -> DataFrame:
    """Read TSV files into typed rows. Dates are parsed month-first by default."""
    return read_extract(
        spark, path, schema, Dialect(TSV.separator, date_format, header)
    ).drop(BAD_LINE)
