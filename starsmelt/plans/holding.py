"""Handle late-arriving dimensions: hold sales with a missing customer or product and release them once it arrives."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from starsmelt.concurrency import run_concurrently
from starsmelt.functions.faults import any_of
from starsmelt.functions.keys import product_number
from starsmelt.layout import HELD_SALES, RELEASED_SALES
from starsmelt.operators.joins import flag_matches
from starsmelt.sources.deliveries import (
    file_under_delivery,
    mark_applied,
    publish_as_applied,
    was_applied,
)
from starsmelt.sources.warehouse import Warehouse

# Dimension member states: present when the sale arrived, arrived later, or still missing.
KNOWN, LATE, MISSING = "known", "late", "missing"

# Maps each state column to the match flag of its dimension lookup.
_MATCH_FLAG_COLUMNS = {
    "customer_state": "_found_customer",
    "product_state": "_found_product",
}


def _has_missing_member() -> Column:
    return any_of(col(state_col) == MISSING for state_col in _MATCH_FLAG_COLUMNS)


def _resolve_missing_members(
    sales: DataFrame, customers: DataFrame, products: DataFrame, new_state: str
) -> DataFrame:
    """Set ``new_state`` on missing dimension members that match a raw customer or product record."""
    product_numbers = products.select(
        product_number(col("prd_key")).alias("sls_prd_key")
    )
    lookups = {
        "_found_customer": (customers, ("sls_cust_id", "cst_id")),
        "_found_product": (product_numbers, "sls_prd_key"),
    }
    state_updates = {
        state_col: when(
            (col(state_col) == MISSING) & col(flag_col), new_state
        ).otherwise(col(state_col))
        for state_col, flag_col in _MATCH_FLAG_COLUMNS.items()
    }
    return flag_matches(sales, lookups).withColumns(state_updates).drop(*lookups)


def hold_unmatched_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    delivery: str,
) -> DataFrame:
    """Add cleaned sales with a missing dimension member to the holding table and return the matched sales.

    Idempotent for a given delivery.
    """
    unresolved_df = sales.withColumns(dict.fromkeys(_MATCH_FLAG_COLUMNS, lit(MISSING)))
    checked_df = _resolve_missing_members(unresolved_df, customers, products, KNOWN)
    if not was_applied(warehouse, HELD_SALES, delivery):
        held_df = checked_df.filter(_has_missing_member())
        if warehouse.has(HELD_SALES):
            held_df = warehouse.read(HELD_SALES).unionByName(held_df)
        publish_as_applied(warehouse, warehouse.stage(HELD_SALES, held_df), delivery)
    return checked_df.filter(~_has_missing_member()).drop(*_MATCH_FLAG_COLUMNS)


def release_held_sales(
    warehouse: Warehouse, customers: DataFrame, products: DataFrame, delivery: str
) -> None:
    """Recheck only the held sales against a later delivery's dimension members and release the fully matched rows.

    Rows are removed from the holding table only after being written to the released table. Safe to retry on failure.
    """
    if was_applied(warehouse, HELD_SALES, delivery):
        return
    checked_df = _resolve_missing_members(
        warehouse.read(HELD_SALES), customers, products, LATE
    )
    staged_held, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.stage, HELD_SALES, checked_df.filter(_has_missing_member())
            ),
            partial(
                file_under_delivery,
                warehouse,
                RELEASED_SALES,
                checked_df.filter(~_has_missing_member()),
                delivery,
            ),
        ],
    )
    warehouse.repoint(staged_held)
    mark_applied(warehouse, HELD_SALES, delivery)
