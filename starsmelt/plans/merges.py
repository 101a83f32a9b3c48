"""Incrementally merge a delivery into the existing tables without a full reload.

A merge stages all of its files before repointing the table, so readers see the previous data until the switch.
Merges are idempotent per delivery, so an interrupted merge can be completed by rerunning it.
Rows with a missing merge key go to a ``reject`` table.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from starsmelt import layout
from starsmelt.concurrency import run_concurrently
from starsmelt.functions.keys import product_number
from starsmelt.operators.joins import enrich, find_orphan_rows, get_matched_rows
from starsmelt.plans.gold import Star, load_gold
from starsmelt.plans.silver import (
    STANDARD_RULES,
    CleaningRules,
    to_silver_schema,
    clean_table,
)
from starsmelt.schemas import (
    CUSTOMER_DELTA,
    CUSTOMERS,
    PRODUCT_DELTA,
    PRODUCTS,
    SALES,
    SALES_DELTA,
)
from starsmelt.scratch import materialize
from starsmelt.sources.deliveries import file_under_delivery, mark_applied, was_applied
from starsmelt.sources.folder import TableReader
from starsmelt.sources.load_log import LoadRun
from starsmelt.sources.warehouse import Warehouse, collect_partition_values


def merge_customers(
    warehouse: Warehouse,
    raw: DataFrame,
    load_time: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Upsert customers, updating an existing record only if the incoming one is strictly newer.

    Returns each changed ``cst_id`` with its ``merge_action``, ``inserted`` or ``updated``.
    """
    if not rules.dedupe_customers:
        raise ValueError(
            "Customers can only be merged under rules that keep one record per id."
        )
    table = layout.SILVER[CUSTOMERS]
    existing_df = warehouse.read(table)
    incoming_df = to_silver_schema(
        CUSTOMERS, clean_table(CUSTOMERS, raw, rules=rules), load_time
    )

    lookup_df = existing_df.select(
        "cst_id",
        lit(True).alias("_is_stored"),
        col("cst_create_date").alias("_stored_date"),
    )
    is_newer = coalesce(
        col("cst_create_date") > col("_stored_date"), isnotnull("cst_create_date")
    )
    action = when(isnull("_is_stored"), "inserted").when(is_newer, "updated")
    classified_df = enrich(incoming_df, lookup_df, "cst_id").select(
        *incoming_df.columns, action.alias("merge_action")
    )
    changes_df = materialize(
        classified_df.filter(isnotnull("merge_action")), "customer-changes"
    )
    if not changes_df.isEmpty():
        warehouse.rewrite(
            table,
            find_orphan_rows(existing_df, changes_df, "cst_id").unionByName(
                changes_df.drop("merge_action")
            ),
        )
    return changes_df.select("cst_id", "merge_action")


def has_order_number() -> Column:
    """Return whether a cleaned sales line has a non-empty order number. Never evaluates to null."""
    return coalesce("sls_ord_num", lit("")) != ""


def merge_sales(
    warehouse: Warehouse,
    raw: DataFrame,
    delivery: str,
    load_time: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> None:
    """Upsert the delivery's orders. Each is replaced in full, so it may lose lines or change date.

    A single two-column scan finds the partitions affected by the old or new rows. Only those partitions are
    rewritten, and they are swapped in atomically.
    """
    table = layout.SILVER[SALES]
    if was_applied(warehouse, table, delivery):
        return
    incoming_df = materialize(
        to_silver_schema(SALES, clean_table(SALES, raw, rules=rules), load_time),
        "delivered-sales",
    )
    orders_df = incoming_df.filter(has_order_number())
    rejected_df = incoming_df.filter(~has_order_number())

    def upsert_orders() -> None:
        superseded_df = get_matched_rows(
            warehouse.read(table), orders_df, "sls_ord_num"
        )
        partitions = collect_partition_values(
            table, superseded_df.unionByName(orders_df)
        )
        unchanged_df = find_orphan_rows(
            warehouse.read(table, partitions), orders_df, "sls_ord_num"
        )
        warehouse.rewrite(table, unchanged_df.unionByName(orders_df), partitions)

    write_rejects = partial(
        file_under_delivery, warehouse, layout.REJECTED_SALES, rejected_df, delivery
    )
    run_concurrently(warehouse.spark, [upsert_orders, write_rejects])
    mark_applied(warehouse, table, delivery)


def merge_product_versions(
    warehouse: Warehouse,
    raw: DataFrame,
    delivery: str,
    load_time: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> None:
    """Upsert the delivery's product versions by ``prd_id`` and recompute their SCD Type 2 end dates.

    A new version closes the current one, and a backdated version shortens its predecessor. Versions are ordered
    by raw values, so the delivery is also merged into bronze, and every product that gained or lost a version
    has its silver rows rebuilt from bronze. All other silver rows are copied unchanged.
    """
    bronze = layout.BRONZE[PRODUCTS]
    silver = layout.SILVER[PRODUCTS]
    if was_applied(warehouse, silver, delivery):
        return
    versions_df = raw.filter(isnotnull("prd_id"))
    rejected_df = raw.filter(isnull("prd_id"))
    history_df = warehouse.read(bronze)
    merged_df = find_orphan_rows(history_df, versions_df, "prd_id").unionByName(
        versions_df
    )

    # Versions with a null product key share one history, so coalesce the join key to let them match.
    join_key = coalesce(product_number(col("prd_key")), lit("")).alias("product")
    affected_keys_df = (
        get_matched_rows(history_df, versions_df, "prd_id")
        .unionByName(versions_df)
        .select(join_key)
    )
    affected_versions_df = get_matched_rows(
        merged_df.select("*", join_key), affected_keys_df, "product"
    ).drop("product")
    existing_df = warehouse.read(silver).withColumn(
        "product", coalesce("prd_key", lit(""))
    )
    unchanged_df = find_orphan_rows(existing_df, affected_keys_df, "product").drop(
        "product"
    )
    rebuilt_df = to_silver_schema(
        PRODUCTS, clean_table(PRODUCTS, affected_versions_df, rules=rules), load_time
    )

    staged_silver, staged_bronze, _ = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.stage, silver, unchanged_df.unionByName(rebuilt_df)),
            partial(warehouse.stage, bronze, merged_df),
            partial(
                file_under_delivery,
                warehouse,
                layout.REJECTED_PRODUCTS,
                rejected_df,
                delivery,
            ),
        ],
    )
    # Repoint bronze last: a retry needs its old rows to detect which products lost a version.
    warehouse.repoint(staged_silver)
    warehouse.repoint(staged_bronze)
    mark_applied(warehouse, silver, delivery)


def apply_delivery(
    warehouse: Warehouse,
    deltas: TableReader,
    delivery: str,
    load_time: datetime | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> Star:
    """Merge a delivery's three incremental tables and republish the star schema. Safe to retry on failure."""
    options = {"load_time": load_time or datetime.now(), "rules": rules}
    merges = {
        CUSTOMERS: lambda: merge_customers(
            warehouse, deltas(CUSTOMER_DELTA), **options
        ),
        PRODUCTS: lambda: merge_product_versions(
            warehouse, deltas(PRODUCT_DELTA), delivery, **options
        ),
        SALES: lambda: merge_sales(warehouse, deltas(SALES_DELTA), delivery, **options),
    }
    with LoadRun(warehouse) as run:

        def run_logged_merge(name: str, merge: Callable[[], object]) -> None:
            with run.attempt(layout.SILVER[name]):
                merge()

        run_concurrently(
            warehouse.spark,
            [partial(run_logged_merge, name, merge) for name, merge in merges.items()],
        )
        return load_gold(run, warehouse.layer(layout.SILVER))
