"""Maintain the current customer records from an out-of-order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter

from starsmelt import schemas
from starsmelt.layout import CURRENT_CUSTOMERS, Table
from starsmelt.operators.rows import drop_null_keys
from starsmelt.plans.silver import CUSTOMER_ATTRIBUTES, silver_customers
from starsmelt.sources.warehouse import Warehouse
from starsmelt.streaming.sink import build_stream_writer, upsert


def keep_latest_customers(
    warehouse: Warehouse, raw: DataFrame, table: Table = CURRENT_CUSTOMERS
) -> DataStreamWriter:
    """Clean and upsert the latest record for each customer ID, along with its ``records_seen`` count.

    The state stores the latest raw record per ID. Incoming records are compared with raw rather than cleaned
    values, so a late-arriving older record never overwrites a newer one. Each batch writes only changed customers.
    """
    record = struct("cst_create_date", *CUSTOMER_ATTRIBUTES)
    latest_df = (
        drop_null_keys(raw, ["cst_id"])
        .groupBy("cst_id")
        .agg(F.max(record).alias("winner"), count("*").alias("records_seen"))
        .select("cst_id", "winner.*", "records_seen")
        .select(*schemas.BRONZE[schemas.CUSTOMERS].names, "records_seen")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, table, batch_df, ["cst_id"], batch_id)

    return build_stream_writer(
        warehouse, table, silver_customers(latest_df, dedupe=False), upsert_batch
    )
