"""Warehouse table definitions: layer, name and partitioning."""

from typing import NamedTuple

from starsmelt import schemas

LAYERS = ("bronze", "silver", "gold", "reject", "audit", "staging")

DELIVERY_COLUMN = "dwh_delivery"
BATCH_COLUMN = "dwh_batch"


class Partitioning(NamedTuple):
    """A table's partition column, which is never null.

    If a SQL ``expression`` is given, the column is internal: it is computed on write and dropped on read.
    """

    column: str
    expression: str | None = None


class Table(NamedTuple):
    """A table or view in a warehouse layer."""

    layer: str
    name: str
    partitioning: Partitioning | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


def partition_by_year(date_column: str) -> Partitioning:
    """Partition by calendar year. Null dates go to partition 0."""
    return Partitioning("dwh_year", f"coalesce(year({date_column}), 0)")


def partition_by_quarter(date_column: str) -> Partitioning:
    """Partition by calendar quarter, e.g. 20244 for Q4 2024. Null dates go to partition 0."""
    return Partitioning(
        "dwh_quarter", f"coalesce(year({date_column}) * 10 + quarter({date_column}), 0)"
    )


def partition_by_raw_quarter(int_date_column: str) -> Partitioning:
    """Like ``partition_by_quarter``, for unvalidated yyyymmdd integers. Nulls and years outside 1900-2099 go to partition 0."""
    quarter_expr = f"{int_date_column} div 10000 * 10 + least(({int_date_column} div 100 % 100 + 2) div 3, 4)"
    return Partitioning(
        "dwh_quarter",
        f"IF({int_date_column} BETWEEN 19000101 AND 20991231, {quarter_expr}, 0)",
    )


# Each delivery or micro-batch gets its own partition so that writes are idempotent.
BY_DELIVERY = Partitioning(DELIVERY_COLUMN)
BY_BATCH = Partitioning(BATCH_COLUMN, f"bigint({BATCH_COLUMN})")

BRONZE = {name: Table("bronze", name) for name in schemas.BRONZE}
# Bronze rows with source file lineage.
TRACED = {name: Table("audit", f"{name}_traced") for name in schemas.BRONZE}

# Deliveries are quarterly and mostly affect recent orders, so a merge rewrites only a few sales partitions.
SILVER = {
    name: Table(
        "silver",
        name,
        partition_by_quarter("sls_order_dt") if name == schemas.SALES else None,
    )
    for name in schemas.SILVER
}
HELD_SALES = Table("silver", "crm_sales_held")
RELEASED_SALES = Table("silver", "crm_sales_released", BY_DELIVERY)

DIM_CUSTOMERS = Table("gold", "dim_customers")
DIM_PRODUCTS = Table("gold", "dim_products")
# Partition by year to limit small files: after the joins, every task has sales from all dates and writes a file per partition.
FACT_SALES = Table("gold", "fact_sales", partition_by_year("order_date"))
CUSTOMER_KEY_MAP = Table("gold", "customer_key_map")

REJECTED_LINES = Table("reject", "extract_lines")
REJECTED_PRODUCTS = Table("reject", schemas.PRODUCTS, BY_DELIVERY)
REJECTED_SALES = Table("reject", schemas.SALES, BY_DELIVERY)

LOAD_LOG = Table("audit", "load_log")
FINISHED_STEPS = Table("audit", "finished_steps")
SILVER_QUALITY = Table("audit", "silver_quality")
GOLD_QUALITY = Table("audit", "gold_quality")
VIEW_QUALITY = Table("audit", "view_quality")
UNLINKED_SALES = Table("audit", "unlinked_sales")
FILE_RECONCILIATION = Table("audit", "file_accounts")
STAR_CHANGES = Table("audit", "star_changes")

# Streaming sinks: each table is written exclusively by one streaming query.
STREAMED_RAW_SALES = Table("bronze", "crm_sales_streamed", BY_BATCH)
STREAMED_SALES = Table("silver", "crm_sales_streamed", BY_BATCH)
STREAMED_FACT = Table("gold", "fact_sales_streamed", BY_BATCH)
DISTINCT_SALES = Table(
    "bronze", "crm_sales_distinct", partition_by_raw_quarter("sls_order_dt")
)
ACCEPTED_SALES = Table("silver", "crm_sales_accepted", BY_BATCH)
QUARANTINED_SALES = Table("reject", "crm_sales_quarantined", BY_BATCH)
SALES_VERDICTS = Table("audit", "sales_verdicts", BY_BATCH)
# Views that select the latest row per key from changelog tables written by each micro-batch.
DAILY_SALES = Table("gold", "report_daily_sales")
CURRENT_CUSTOMERS = Table("silver", "crm_cust_current")


def get_changelog_table(view: Table) -> Table:
    """Return the changelog table backing a view maintained by a streaming query."""
    return Table(view.layer, f"{view.name}_changes", BY_BATCH)
