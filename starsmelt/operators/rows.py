"""Filter, sort and update rows. Spark pushes the filters down to the scan."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from starsmelt.operators.cleansing import null_zero_dates


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    for key in keys:
        df = df.filter(isnotnull(key))
    return df


def get_current_versions(df: DataFrame, end_column: str) -> DataFrame:
    """Return the current records of a history table, identified by a null end date."""
    return df.filter(isnull(end_column))


def filter_by_keys(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Return the rows whose key exactly matches one of ``values``."""
    return df.filter(col(column).isin(*values))


def keep_valid_dates(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with a valid date in ``column``, converting strings to dates."""
    return null_zero_dates(df, [column]).filter(isnotnull(column))


def sort_rows(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Sort ascending, nulls first, by column names or 1-based ordinals."""
    return df.orderBy(*columns)


def preview(
    df: DataFrame, num_rows: int = 50, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``num_rows`` arbitrary rows, or the first ones by ``order_by``. Neither requires a full sort."""
    return (sort_rows(df, order_by) if order_by else df).limit(num_rows)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true. Rows where it is null are kept."""
    return df.filter(~predicate.eqNullSafe(True))


def update_where(
    df: DataFrame, predicate: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Assign values or expressions where the predicate is true. All are evaluated against the original row."""
    return df.withColumns(
        {
            column: when(predicate, value).otherwise(col(column))
            for column, value in assignments.items()
        }
    )


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to ``types``. Fractional-to-integer casts round half away from zero instead of truncating."""
    casts = {}
    for column, target_type in types.items():
        source_type = df.schema[column].dataType
        if source_type != target_type:
            needs_rounding = isinstance(source_type, FractionalType) and isinstance(
                target_type, IntegralType
            )
            casts[column] = (F.round(column) if needs_rounding else col(column)).cast(
                target_type
            )
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    typed_df = cast_columns(df, {field.name: field.dataType for field in schema})
    return typed_df if df.columns == schema.names else typed_df.select(*schema.names)
