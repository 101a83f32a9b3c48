"""Tests for merging incremental batches into existing tables, including idempotency and failure recovery."""

from contextlib import suppress
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql.functions import lit

from starsmelt import layout, schemas
from starsmelt.jobs.context import write_silver_table
from starsmelt.plans import holding, merges, silver
from starsmelt.plans.key_map import extend_key_map
from tests.helpers import (
    as_multiset,
    fail_once,
    get_table_files,
    make_source_df,
    table,
    with_empty_catalog,
)

EARLY, LATE = date(2024, 1, 1), date(2024, 6, 1)
CUSTOMERS, PRODUCTS, SALES = (
    layout.SILVER[name] for name in (schemas.CUSTOMERS, schemas.PRODUCTS, schemas.SALES)
)


def customers(key, records):
    return make_source_df(
        schemas.CUSTOMERS,
        *[(cst_id, key, None, None, None, None, created) for cst_id, created in records]
    )


def make_product_versions(*records):
    return make_source_df(
        schemas.PRODUCTS,
        *[(n, key, "x", 1, "M", datetime(year, 1, 1)) for n, key, year in records]
    )


def test_customer_upsert_updates_only_from_strictly_newer_records(warehouse):
    existing = customers(
        "old", [(1, EARLY), (2, LATE), (3, LATE), (4, None), (5, None)]
    )
    write_silver_table(warehouse, schemas.CUSTOMERS, silver.silver_customers(existing))
    incoming = customers(
        "z",
        [
            (1, LATE),
            (2, LATE),
            (3, None),
            (4, EARLY),
            (5, None),
            (6, None),
            (None, LATE),
        ],
    )
    assert as_multiset(merges.merge_customers(warehouse, incoming)) == as_multiset(
        [(1, "updated"), (4, "updated"), (6, "inserted")]
    )
    keys = dict(warehouse.read(CUSTOMERS).select("cst_id", "cst_key").collect())
    assert keys == {1: "z", 2: "old", 3: "old", 4: "z", 5: "old", 6: "z"}

    files = get_table_files(warehouse, CUSTOMERS)
    assert merges.merge_customers(warehouse, incoming).isEmpty()
    assert get_table_files(warehouse, CUSTOMERS) == files


def test_customer_merge_rejects_rules_without_deduplication(warehouse):
    with pytest.raises(ValueError, match="one record per id"):
        merges.merge_customers(
            warehouse, customers("z", []), rules=silver.KEEP_ALL_RULES
        )


def test_sales_merge_replaces_whole_orders_and_preserves_other_partitions(warehouse):
    def read_order_lines():
        return as_multiset(warehouse.read(SALES).select("sls_ord_num", "sls_prd_key"))

    existing = [
        ("A", "p", 1, 20230101),
        ("B", "p", 1, 20240101),
        ("B", "q", 1, 20240501),
        (None, "p", 1, 20240101),
    ]
    write_silver_table(
        warehouse,
        schemas.SALES,
        silver.silver_sales(make_source_df(schemas.SALES, *existing)),
    )
    files_before = get_table_files(warehouse, SALES)
    incoming = make_source_df(
        schemas.SALES_DELTA,
        (" B\r", "r", 1, "2025-01-09"),
        (" ", "p", 1),
        (None, "p", 1),
    )
    merges.merge_sales(warehouse, incoming, "winter")

    files_after = get_table_files(warehouse, SALES)
    expected = as_multiset([("A", "p"), ("B", "r"), (None, "p")])
    assert read_order_lines() == expected
    assert {file.split("/")[-2] for file in files_before & files_after} == {
        "dwh_quarter=20231"
    }
    assert warehouse.read(layout.REJECTED_SALES).count() == 2

    merges.merge_sales(warehouse, incoming, "winter")
    assert (
        get_table_files(warehouse, SALES) == files_after
        and warehouse.read(layout.REJECTED_SALES).count() == 2
    )
    merges.merge_sales(warehouse, incoming, "winter, under another name")
    assert read_order_lines() == expected


def test_partition_swap_is_atomic_when_any_catalog_call_fails(
    spark, warehouse, monkeypatch
):
    def read_order_dates(session):
        return sorted(
            session.read(SALES)
            .selectExpr("sls_ord_num", "string(sls_order_dt)")
            .collect()
        )

    lines = [
        ("A", "p", 1, 20220101),
        ("A", "p", 1, 20230101),
        ("B", "p", 1, 20240101),
        ("C", "p", 1, 20240501),
    ]
    existing = silver.to_silver_schema(
        schemas.SALES, silver.silver_sales(make_source_df(schemas.SALES, *lines)), None
    )
    old_files = warehouse.stage(SALES, existing)
    updated = (
        warehouse.read_draft(old_files)
        .filter("sls_ord_num > 'A'")
        .withColumn("sls_order_dt", lit(LATE))
    )
    new_files = warehouse.stage(SALES, updated)
    old = [
        ("A", "2022-01-01"),
        ("A", "2023-01-01"),
        ("B", "2024-01-01"),
        ("C", "2024-05-01"),
    ]
    new = [*old[:2], ("B", "2024-06-01"), ("C", "2024-06-01")]

    for successful_calls in count():
        warehouse.publish(old_files)
        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(spark, "sql", spark.sql)
            fail_once(spark, "sql", after=successful_calls)
            warehouse.repoint(new_files, [20241, 20242])
            break
        assert (
            read_order_dates(warehouse)
            == read_order_dates(with_empty_catalog(warehouse))
            in (old, new)
        )
    assert (
        successful_calls >= 4
        and read_order_dates(warehouse)
        == read_order_dates(with_empty_catalog(warehouse))
        == new
    )


def test_product_merge_recomputes_adjacent_version_end_dates_after_failure(warehouse):
    p, q, r = "AB-CD-P", "AB-CD-Q", "AB-CD-R"
    existing = make_product_versions(
        (1, p, 2020), (2, p, 2024), (3, q, 2020), (4, q, 2022), (5, None, 2020)
    )
    warehouse.full_refresh(layout.BRONZE[schemas.PRODUCTS], existing)
    write_silver_table(warehouse, schemas.PRODUCTS, silver.silver_products(existing))
    backdated = (6, p, 2022)
    changed_key = (4, r, 2022)
    null_key = (7, None, 2021)
    rejected = (None, p, 2025)
    incoming = make_product_versions(backdated, changed_key, null_key, rejected)

    fail_once(warehouse, "repoint", after=1)
    with pytest.raises(OSError, match="power cut"):
        merges.merge_product_versions(warehouse, incoming, "winter")
    for batch_name in ("winter", "winter, under another name"):
        merges.merge_product_versions(warehouse, incoming, batch_name)
        end_years = warehouse.read(PRODUCTS).selectExpr("prd_id", "year(prd_end_dt)")
        assert as_multiset(end_years) == as_multiset(
            [
                (1, 2021),
                (6, 2023),
                (2, None),
                (3, None),
                (4, None),
                (5, 2020),
                (7, None),
            ]
        )
    assert (
        warehouse.read(layout.REJECTED_PRODUCTS)
        .filter("dwh_delivery = 'winter'")
        .count()
        == 1
    )


def test_existing_surrogate_keys_are_stable(warehouse):
    key_map = layout.Table("gold", "keys")

    def assign_keys(*ids):
        return as_multiset(
            extend_key_map(
                warehouse, key_map, table("id bigint", [(n,) for n in ids]), "id", "key"
            )
        )

    assert assign_keys(30, 10, 10, None) == as_multiset([(1, 10), (2, 30)])
    assert assign_keys(30, 20, 5) == as_multiset([(3, 5), (4, 20)])
    assert assign_keys(30, 20, 5) == as_multiset([])
    assert as_multiset(warehouse.read(key_map)) == as_multiset(
        [(1, 10), (2, 30), (3, 5), (4, 20)]
    )


def test_held_sale_is_released_exactly_once_after_all_dimension_members_arrive(
    warehouse,
):
    def make_dimensions(customer_id, product_key):
        return customers(None, [(customer_id, None)] * 2), make_source_df(
            schemas.PRODUCTS, (1, product_key)
        )

    def read_states(sales_table):
        return as_multiset(
            warehouse.read(sales_table).select(
                "sls_ord_num", "customer_state", "product_state"
            )
        )

    sales = make_source_df(
        schemas.SALES, ("A", "P", 1), ("B", "P", 2), ("C", "Q", 2), ("D", None, None)
    )
    for session in (with_empty_catalog(warehouse), warehouse):
        matched = holding.hold_unmatched_sales(
            session, sales, *make_dimensions(1, "AB-CD-P"), "autumn"
        )
        assert (
            as_multiset(matched) == as_multiset(sales.filter("sls_ord_num = 'A'"))
            and session.read(layout.HELD_SALES).count() == 3
        )

    fail_once(warehouse, "repoint")
    with pytest.raises(OSError, match="power cut"):
        holding.release_held_sales(warehouse, *make_dimensions(2, None), "winter")
    holding.release_held_sales(warehouse, *make_dimensions(2, None), "winter")
    assert read_states(layout.HELD_SALES) == as_multiset(
        [("C", "late", "missing"), ("D", "missing", "missing")]
    )
    holding.release_held_sales(warehouse, *make_dimensions(None, "AB-CD-Q"), "spring")
    assert read_states(layout.HELD_SALES) == as_multiset([("D", "missing", "missing")])
    assert read_states(layout.RELEASED_SALES) == as_multiset(
        [("B", "late", "known"), ("C", "late", "late")]
    )
