"""Create, modify and profile warehouse tables. Readers see the old data until the new data is fully written."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit
from pyspark.sql.types import DataType, StructType

from starsmelt.functions.faults import any_of
from starsmelt.layout import Table
from starsmelt.operators.frames import literal_rows, union_all
from starsmelt.operators.rows import (
    conform_to_schema,
    delete_where,
    cast_columns,
    update_where,
)
from starsmelt.sources.warehouse import Warehouse, collect_partition_values

# A predicate selecting the rows to update, and the value or expression to assign to each updated column.
Update = tuple[Column, Mapping[str, object]]


def create_table(
    warehouse: Warehouse, table: Table, df: DataFrame, schema: StructType
) -> DataFrame:
    """Create or replace the table with ``df`` cast to ``schema``, and read it back."""
    return warehouse.full_refresh(table, conform_to_schema(df, schema))


def scan_table(
    warehouse: Warehouse, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table or view, optionally selecting a subset of columns."""
    df = warehouse.read(table)
    return df.select(*columns) if columns else df


def delete_rows(warehouse: Warehouse, table: Table, predicate: Column) -> int:
    """Delete matching rows, rewriting only the affected partitions, and return the number deleted.

    The staged files are checked for remaining matches before they are published.
    """
    matching_df = warehouse.read(table).filter(predicate)
    deleted_count = matching_df.count()
    if deleted_count:
        partitions = collect_partition_values(table, matching_df)
        staged_table = warehouse.stage(
            table, delete_where(warehouse.read(table, partitions), predicate)
        )
        if not warehouse.read_draft(staged_table).filter(predicate).isEmpty():
            raise RuntimeError(
                f"Rows of {table} still match after the delete, which is not published."
            )
        warehouse.repoint(staged_table, partitions)
    return deleted_count


def update_rows(warehouse: Warehouse, table: Table, updates: Sequence[Update]) -> None:
    """Apply the updates in order, in a single rewrite of the affected partitions.

    If any row changes partition, the whole table is replaced so readers never see duplicate or missing rows.
    """
    current_df = warehouse.read(table)

    def apply_updates(df: DataFrame) -> DataFrame:
        for predicate, assignments in updates:
            df = update_where(df, predicate, assignments)
        return df

    matching_df = current_df.filter(any_of(predicate for predicate, _ in updates))
    if table.partitioning:
        partition_expr = expr(
            table.partitioning.expression or table.partitioning.column
        )
        moved_df = apply_updates(
            matching_df.withColumn("_old_place", partition_expr)
        ).filter(partition_expr != col("_old_place"))
        if not moved_df.isEmpty():
            _replace_keeping_properties(
                warehouse,
                table,
                conform_to_schema(apply_updates(current_df), current_df.schema),
            )
            return
    partitions = collect_partition_values(table, matching_df)
    warehouse.rewrite(
        table,
        conform_to_schema(
            apply_updates(warehouse.read(table, partitions)), current_df.schema
        ),
        partitions,
    )


def cast_table_columns(
    warehouse: Warehouse, table: Table, column_types: Mapping[str, DataType]
) -> None:
    """Cast columns, updating the table's schema and data together. Skip the rewrite if no type changes."""
    current_df = warehouse.read(table)
    cast_df = cast_columns(current_df, column_types)
    if cast_df.dtypes != current_df.dtypes:
        _replace_keeping_properties(warehouse, table, cast_df)


def _replace_keeping_properties(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> None:
    warehouse.publish(
        warehouse.stage(table, df)._replace(properties=warehouse.properties(table))
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``row_count`` of each named DataFrame. For Parquet tables Spark reads only the footers."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_table_rows(warehouse: Warehouse, layer: str) -> DataFrame:
    """Return the ``table_name`` and exact ``row_count`` of every table in a layer."""
    tables = {
        name: warehouse.read(Table(layer, name))
        for name in warehouse.table_names(layer)
    }
    return (
        count_rows(tables)
        if tables
        else literal_rows(warehouse.spark, [], "table_name string, row_count bigint")
    )


def build_table_inventory(warehouse: Warehouse, layers: Sequence[str]) -> DataFrame:
    """Return the ``column_names``, ``row_count`` and ``null_cells`` of every table in the given layers."""

    def profile_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        return df.agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
            sum(count_if(isnull(column)) for column in df.columns).alias("null_cells"),
        )

    tables = [
        warehouse.find(layer, name)
        for layer in layers
        for name in warehouse.table_names(layer)
    ]
    schema = "layer string, table_name string, column_names string, row_count bigint, null_cells bigint"
    return union_all(
        [literal_rows(warehouse.spark, [], schema), *map(profile_table, tables)]
    )
