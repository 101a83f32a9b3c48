"""Compact the small files created by repeated appends to a table."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starsmelt.functions.constants import lookup_value
from starsmelt.layout import Table
from starsmelt.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 << 20


def _partition_column(table: Table) -> Column:
    return col(table.partitioning.column) if table.partitioning else lit(0)


def _get_target_file_counts(
    warehouse: Warehouse, table: Table, target_bytes: int
) -> dict[object, int]:
    """Return the size-based target file count for each partition that has at least twice that many files."""
    df = warehouse.read_stored(table)
    files_df = df.select(
        _partition_column(table).alias("part"),
        "_metadata.file_path",
        "_metadata.file_size",
    ).distinct()
    stats = files_df.groupBy("part").agg(F.count("*"), F.sum("file_size")).collect()
    return {
        partition: target_count
        for partition, count, size in stats
        if count >= 2 * (target_count := math.ceil(size / target_bytes))
    }


def compact_table(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite fragmented partitions into files of about ``target_bytes``, leaving other partitions untouched.

    The data is unchanged, and readers see the old files until all new ones are written. Compacted files compress
    better, so several passes may be needed. The operation is idempotent: a second call rewrites nothing.
    """
    partition_col = _partition_column(table)
    while target_counts := _get_target_file_counts(warehouse, table, target_bytes):
        file_offsets = dict(
            zip(target_counts, accumulate(target_counts.values(), initial=0))
        )
        bucket = pmod(
            xxhash64("_metadata.file_path", "_metadata.row_index"),
            lookup_value(partition_col, target_counts, 1),
        )
        fragmented_df = warehouse.read_stored(table).filter(
            partition_col.isin(*target_counts)
        )
        bucketed_df = fragmented_df.withColumn(
            "_file", (lookup_value(partition_col, file_offsets, 0) + bucket).cast("int")
        )
        compacted_df = bucketed_df.repartitionById(
            sum(target_counts.values()), "_file"
        ).drop("_file")
        warehouse.repoint(warehouse.stage(table, compacted_df), target_counts)
