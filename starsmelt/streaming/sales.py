"""Streaming loads for sales line items. Each returns a writer; the caller sets the trigger and starts it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, trunc, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.operators.aggregates import compare_row_counts, total
from starsmelt.operators.joins import get_matched_rows
from starsmelt.operators.skew import fits_broadcast
from starsmelt.plans.gold import fact_sales
from starsmelt.plans.quality import VERDICT_OK, with_verdict
from starsmelt.plans.silver import to_silver_schema, silver_sales
from starsmelt.scratch import materialize
from starsmelt.sources.delimited import (
    BAD_LINE,
    CSV,
    Dialect,
    parse_lines,
    read_lines,
    drop_headers,
)
from starsmelt.sources.warehouse import Warehouse, collect_partition_values
from starsmelt.streaming.sink import (
    append_batch,
    computed_once,
    require_table_on_resume,
    build_stream_writer,
    upsert,
)


def _append_outputs(
    warehouse: Warehouse, outputs: dict[layout.Table, DataFrame], batch_id: int
) -> None:
    tasks = [
        partial(append_batch, warehouse, table, df, batch_id)
        for table, df in outputs.items()
    ]
    run_concurrently(warehouse.spark, tasks)


def load_sales_files(
    warehouse: Warehouse, path: str, dialect: Dialect = CSV
) -> DataStreamWriter:
    """Ingest new extract files under ``path``, appending raw rows to bronze and cleaned rows to silver."""

    @computed_once
    def append_bronze_and_silver(raw: DataFrame, batch_id: int) -> None:
        cleaned_df = to_silver_schema(schemas.SALES, silver_sales(raw), load_time=None)
        _append_outputs(
            warehouse,
            {layout.STREAMED_RAW_SALES: raw, layout.STREAMED_SALES: cleaned_df},
            batch_id,
        )

    def parse_and_append(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(
            drop_headers(batch_df, dialect), schemas.BRONZE[schemas.SALES], dialect
        )
        append_bronze_and_silver(parsed_df.drop(BAD_LINE), batch_id)

    return build_stream_writer(
        warehouse,
        layout.STREAMED_SALES,
        read_lines(warehouse.spark.readStream, path),
        parse_and_append,
    )


def load_fact_sales(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Clean incoming sales, look up surrogate keys in the published dimensions, and append to a fact table.

    A gold load regenerates the surrogate keys, which makes the keys of all previously streamed rows stale.
    """

    def append_facts(batch_df: DataFrame, batch_id: int) -> None:
        fact_df = fact_sales(
            batch_df,
            warehouse.read(layout.DIM_PRODUCTS),
            warehouse.read(layout.DIM_CUSTOMERS),
        )
        append_batch(warehouse, layout.STREAMED_FACT, fact_df, batch_id)

    return build_stream_writer(
        warehouse, layout.STREAMED_FACT, silver_sales(raw), append_facts
    )


def dedupe_sales(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Deduplicate raw sales, appending only the first occurrence of each row.

    Duplicates can arrive years later, so stateful deduplication would store every row twice. Instead, each batch is
    compared with the target table. Duplicates share an order date, so only the batch's partitions are scanned.
    If the batch is small enough to broadcast, the scanned rows are also pre-filtered by row hash.
    A single shuffle then finds both duplicates within the batch and rows that already exist in the table.
    """
    table = layout.DISTINCT_SALES

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        require_table_on_resume(warehouse, table, batch_id)
        if not warehouse.has(table):
            warehouse.append_rows(table, batch_df.distinct())
            return
        incoming_df = materialize(batch_df, "arrived-lines")
        existing_df = warehouse.read(
            table, collect_partition_values(table, incoming_df)
        )
        if fits_broadcast(incoming_df):
            hashed_dfs = [
                df.withColumn("_hash", xxhash64(*batch_df.columns))
                for df in (existing_df, incoming_df)
            ]
            existing_df = get_matched_rows(*hashed_dfs, "_hash")
        counts_df = compare_row_counts(
            {"_arrived": incoming_df, "_stored": existing_df.select(*batch_df.columns)}
        )
        warehouse.append_rows(
            table, counts_df.filter(col("_stored") == 0).select(*batch_df.columns)
        )

    return build_stream_writer(warehouse, table, raw, append_new_rows)


def keep_daily_sales(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Maintain sales totals per day and product. Late-arriving rows update the totals for their order date."""
    totals_df = (
        silver_sales(raw)
        .filter(isnotnull("sls_order_dt"))
        .groupBy(
            col("sls_order_dt").alias("order_date"),
            col("sls_prd_key").alias("product_number"),
        )
        .agg(
            count("*").alias("line_count"),
            total("sls_sales").alias("total_sales"),
            total("sls_quantity").alias("total_quantity"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            warehouse,
            layout.DAILY_SALES,
            batch_df,
            ["order_date", "product_number"],
            batch_id,
        )

    return build_stream_writer(warehouse, layout.DAILY_SALES, totals_df, upsert_batch)


def screen_sales(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Route valid rows to the accepted table and invalid rows to quarantine, and record verdict counts per batch."""

    @computed_once
    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("verdict") == VERDICT_OK
        month = trunc("sls_order_dt", "month").alias("order_month")
        outputs = {
            layout.ACCEPTED_SALES: batch_df.filter(is_valid).drop("verdict"),
            layout.QUARANTINED_SALES: batch_df.filter(~is_valid),
            layout.SALES_VERDICTS: batch_df.groupBy(month, "verdict").agg(
                count("*").alias("line_count")
            ),
        }
        _append_outputs(warehouse, outputs, batch_id)

    return build_stream_writer(
        warehouse, layout.ACCEPTED_SALES, with_verdict(raw), route_batch
    )


def count_verdicts(warehouse: Warehouse) -> DataFrame:
    """Return row counts by order month and verdict across all batches validated so far."""
    batch_counts_df = warehouse.read(layout.SALES_VERDICTS)
    return batch_counts_df.groupBy("order_month", "verdict").agg(
        F.sum("line_count").alias("line_count")
    )
