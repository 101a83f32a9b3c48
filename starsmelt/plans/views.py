"""The star schema as three SQL views that always reflect the current silver tables.

Every query that uses a surrogate key recomputes that dimension's keys. For read-heavy workloads, the tables in
``plans.gold`` are cheaper. Joins are salted for the hot keys detected when the views are created.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsmelt import layout, schemas
from starsmelt.concurrency import run_concurrently
from starsmelt.functions.codes import UNKNOWN
from starsmelt.operators.ordering import surrogate_keys_sql
from starsmelt.operators.skew import balanced_left_join_sql
from starsmelt.operators.suites import (
    Check,
    count_invalid_rows,
    count_duplicate_keys,
    run_checks,
)
from starsmelt.plans import gold
from starsmelt.plans.quality import find_orphan_facts
from starsmelt.scratch import materialize
from starsmelt.sources.warehouse import Warehouse

# The columns of each view.
VIEW_COLUMNS = {
    "dim_customers": ["customer_key", *gold.CUSTOMER_COLUMNS.values()],
    "dim_products": ["product_key", *gold.PRODUCT_COLUMNS.values()],
    "fact_sales": list(gold.FACT_COLUMNS.values()),
}


def _column_aliases_sql(aliases: Mapping[str, str]) -> str:
    return ", ".join(f"`{source}` AS `{alias}`" for source, alias in aliases.items())


def _silver_sql_name(warehouse: Warehouse, name: str) -> str:
    return warehouse.sql_name(layout.SILVER[name])


def _left_joins_sql(
    warehouse: Warehouse, name: str, lookups: Sequence[tuple[str, str, str]]
) -> str:
    """Build SQL that left joins a silver table to ``lookups``, each given as (left key, subquery, right key)."""
    df = warehouse.read(layout.SILVER[name])
    join_builders = [
        partial(balanced_left_join_sql, df, left_key, "dwh_row", query, right_key)
        for left_key, query, right_key in lookups
    ]
    indexed_sql = f"(SELECT *, _metadata.row_index AS dwh_row FROM {_silver_sql_name(warehouse, name)})"
    return "\n".join([indexed_sql, *run_concurrently(warehouse.spark, join_builders)])


def _get_num_slices(warehouse: Warehouse) -> int:
    """Return the slice count, using several slices per shuffle partition to balance partition sizes."""
    return 8 * int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))


def _customers_query(warehouse: Warehouse) -> str:
    demographics_sql = f"SELECT cid AS person, bdate, gen FROM {_silver_sql_name(warehouse, schemas.DEMOGRAPHICS)}"
    locations_sql = f"SELECT cid AS resident, cntry FROM {_silver_sql_name(warehouse, schemas.LOCATIONS)}"
    from_sql = _left_joins_sql(
        warehouse,
        schemas.CUSTOMERS,
        [
            ("cst_key", demographics_sql, "person"),
            ("cst_key", locations_sql, "resident"),
        ],
    )
    dimension_sql = f"""
        SELECT {_column_aliases_sql(gold.CUSTOMER_COLUMNS)}
        FROM (SELECT *, coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}') AS gender FROM {from_sql})"""
    key, *columns = VIEW_COLUMNS["dim_customers"]
    sort_keys_sql = f"SELECT cst_id AS customer_id FROM {_silver_sql_name(warehouse, schemas.CUSTOMERS)}"
    return surrogate_keys_sql(
        dimension_sql,
        columns,
        key,
        gold.CUSTOMER_ORDER,
        _get_num_slices(warehouse),
        sampled=sort_keys_sql,
    )


def _products_query(warehouse: Warehouse) -> str:
    categories_sql = f"SELECT id, cat, subcat, maintenance FROM {_silver_sql_name(warehouse, schemas.CATEGORIES)}"
    from_sql = _left_joins_sql(
        warehouse, schemas.PRODUCTS, [("cat_id", categories_sql, "id")]
    )
    dimension_sql = f"SELECT {_column_aliases_sql(gold.PRODUCT_COLUMNS)} FROM {from_sql} WHERE prd_end_dt IS NULL"
    key, *columns = VIEW_COLUMNS["dim_products"]
    sort_keys_sql = f"""SELECT prd_start_dt AS start_date, prd_key AS product_number
        FROM {_silver_sql_name(warehouse, schemas.PRODUCTS)} WHERE prd_end_dt IS NULL"""
    return surrogate_keys_sql(
        dimension_sql,
        columns,
        key,
        gold.PRODUCT_ORDER,
        _get_num_slices(warehouse),
        leading=2,
        sampled=sort_keys_sql,
    )


def _fact_query(
    warehouse: Warehouse, views: Mapping[str, str], names: Mapping[str, str]
) -> str:
    def build_lookup_sql(view: str, *columns: str) -> str:
        return f"SELECT {_column_aliases_sql({names.get(column, column): column for column in columns})} FROM {views[view]}"

    lookups = [
        (
            "sls_prd_key",
            build_lookup_sql("dim_products", "product_key", "product_number"),
            "product_number",
        ),
        (
            "sls_cust_id",
            build_lookup_sql("dim_customers", "customer_key", "customer_id"),
            "customer_id",
        ),
    ]
    return f"SELECT {_column_aliases_sql(gold.FACT_COLUMNS)} FROM {_left_joins_sql(warehouse, schemas.SALES, lookups)}"


def publish_gold_views(
    warehouse: Warehouse, layer: str = "gold", names: gold.ColumnRenames = None
) -> dict[str, str]:
    """Create the views over the warehouse's silver tables and return the SQL name of each.

    Use a different ``layer`` to avoid name collisions if the warehouse also stores gold tables. ``names`` renames
    columns to match what downstream queries expect.
    """
    names = names or {}
    views = {
        view: warehouse.sql_name(layout.Table(layer, view)) for view in VIEW_COLUMNS
    }
    queries = [
        _customers_query(warehouse),
        _products_query(warehouse),
        _fact_query(warehouse, views, names),
    ]
    for (view, columns), query in zip(VIEW_COLUMNS.items(), queries, strict=True):
        select_list = _column_aliases_sql(
            {column: names.get(column, column) for column in columns}
        )
        warehouse.publish_view(
            layout.Table(layer, view), f"SELECT {select_list} FROM ({query})"
        )
    return views


def audit_views(warehouse: Warehouse, views: Mapping[str, str]) -> DataFrame:
    """Check the views' current data for duplicate keys and orphan sales, and return the report.

    Each view is read once, selecting only the required columns. The report and orphan sales are written to tables.
    """
    required_columns = {
        "dim_customers": ["customer_key", "customer_id"],
        "dim_products": ["product_key", "product_number"],
        "fact_sales": [
            "order_number",
            "order_date",
            "sales_amount",
            "customer_key",
            "product_key",
        ],
    }
    read_tasks = [
        partial(
            materialize,
            warehouse.spark.table(views[view]).select(*required_columns[view]),
            view,
        )
        for view in required_columns
    ]
    star = gold.Star(*run_concurrently(warehouse.spark, read_tasks))
    orphans = gold.Star(star.customers, star.products, find_orphan_facts(star))
    orphans = warehouse.full_refresh(
        layout.UNLINKED_SALES, orphans.sales_with(["customer_id"], ["product_number"])
    )
    checks = [
        Check(
            "dim_customers",
            "customer_key is unique",
            count_duplicate_keys(star.customers, "customer_key"),
        ),
        Check(
            "dim_products",
            "product_key is unique",
            count_duplicate_keys(star.products, "product_key"),
        ),
        Check(
            "fact_sales",
            "every line finds both dimensions",
            count_invalid_rows(orphans, lit(True)),
        ),
    ]
    return warehouse.full_refresh(layout.VIEW_QUALITY, run_checks(checks))
