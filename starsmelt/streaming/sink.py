"""Idempotent sinks for writing micro-batches to warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from starsmelt.layout import BATCH_COLUMN, Table, get_changelog_table
from starsmelt.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

BATCHES_PER_COMPACTION = 100


def build_stream_writer(
    warehouse: Warehouse, table: Table, stream_df: DataFrame, write_batch: BatchWriter
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``write_batch`` per batch. The caller sets the trigger and starts it.

    The checkpoint is stored in the warehouse under the name of the target ``table``.
    """
    checkpoint = f"{warehouse.root}/_streams/{table}"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )


def computed_once(write_batch: BatchWriter) -> BatchWriter:
    """Cache each micro-batch while ``write_batch`` runs, so that multiple actions don't recompute it."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return write_cached


def require_table_on_resume(warehouse: Warehouse, table: Table, batch_id: int) -> None:
    """Raise ``LookupError`` if the stream has already written batches but the target table is missing."""
    if batch_id > 0 and not warehouse.has(table):
        raise LookupError(
            f"The stream is at batch {batch_id}, but {table} with the earlier ones can't be found."
        )


def append_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch as its own partition, so that replaying it doesn't create duplicates."""
    require_table_on_resume(warehouse, table, batch_id)
    warehouse.add_partitions(table, rows.withColumn(BATCH_COLUMN, lit(batch_id)))


def upsert(
    warehouse: Warehouse,
    view: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Upsert rows by key into a merge-on-read view. Keys must be unique within a batch and may be null.

    Each batch is appended to a changelog table, and the view selects the latest row per key. The changelog is
    compacted periodically to keep reads fast.
    """
    table = get_changelog_table(view)
    append_batch(warehouse, table, updates_df, batch_id)
    if not warehouse.has(view):
        select_list = ", ".join(
            name if name in keys else f"max_by({name}, {BATCH_COLUMN}) AS {name}"
            for name in updates_df.columns
        )
        warehouse.publish_view(
            view,
            f"SELECT {select_list} FROM {warehouse.sql_name(table)} GROUP BY {', '.join(keys)}",
        )
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        warehouse.full_refresh(
            table, warehouse.read(view).withColumn(BATCH_COLUMN, lit(batch_id))
        )
