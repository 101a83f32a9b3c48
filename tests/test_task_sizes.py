"""Test that high-cardinality aggregations scale their task count with table size and match reference results."""

import math
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, date_add, year, zeroifnull

from starsmelt import schemas
from starsmelt.analytics.customers import summarize_customers
from starsmelt.analytics.products import rank_products
from starsmelt.analytics.sales import build_sales_cube
from starsmelt.models.anomalies import score_anomalies
from starsmelt.operators import partitions
from starsmelt.operators.aggregates import histograms
from starsmelt.plans.gold import Star
from tests.helpers import as_multiset, get_query_plan, stored_plans, table

ROWS_PER_TASK = 1000


@pytest.fixture
def tasks(spark, monkeypatch):
    """Patch ROWS_PER_TASK and return the task count for the sales fact table, which exceeds the core count."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def star(spark, tasks):
    """Build a star schema with nulls in every fact column. A third of the sales share one order, customer and product."""

    def build_skewed_expr(cardinality, null_every):
        return f"CASE WHEN id % 3 = 0 THEN 1 WHEN id % {null_every} > 0 THEN 1 + id % {cardinality} END"

    sales_df = spark.range(tasks * ROWS_PER_TASK, numPartitions=3).selectExpr(
        f"string({build_skewed_expr(1000, 7)}) AS order_number",
        f"{build_skewed_expr(200, 11)} AS customer_key",
        f"{build_skewed_expr(151, 13)} AS product_key",
        f"date_add(DATE '2023-01-01', int({build_skewed_expr(500, 17)})) AS order_date",
        f"{build_skewed_expr(50, 19)} AS sales_amount",
        f"int({build_skewed_expr(4, 23)}) AS quantity",
    )
    ids_df = spark.range(1, 201, numPartitions=1)
    customer_exprs = [
        "id AS customer_key",
        "id AS customer_id",
        "string(id % 3) AS country",
        "date(NULL) AS birthdate",
    ]
    product_exprs = [
        "id AS product_key",
        "string(id) AS product_number",
        "string(id % 4) AS category",
    ]
    return Star(
        ids_df.selectExpr(*customer_exprs),
        ids_df.filter("id <= 151").selectExpr(*product_exprs),
        sales_df,
    )


def get_shuffle_partition_counts(key, plans):
    return {
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({key}#\w+, (\d+)\)", " ".join(plans)
        )
    }


def expected_task_count(star, key):
    return math.ceil(star.sales.dropna(subset=key).count() / ROWS_PER_TASK)


def reference_summary(star, key, distinct_key, *date_aggs):
    distinct_counts = map(count_distinct, ("order_number", distinct_key))
    return (
        star.sales.dropna(subset=key)
        .groupBy(key)
        .agg(*distinct_counts, F.sum("sales_amount"), F.sum("quantity"), *date_aggs)
    )


def test_product_ranking_sizes_partitions_by_row_count(star):
    with stored_plans() as plans:
        ranking_df = rank_products(star)
    assert expected_task_count(star, "product_key") in get_shuffle_partition_counts(
        "product_key", plans
    )
    actual = ranking_df.drop(
        "product_number", "category", "sales_rank", "cumulative_sales", "abc_class"
    )
    assert as_multiset(actual) == as_multiset(
        reference_summary(star, "product_key", "customer_key", F.max("order_date"))
    )


def test_sales_cube_shuffles_orders_once_into_partitions_sized_by_row_count(
    star, tasks
):
    cube_df = build_sales_cube(star)
    assert get_shuffle_partition_counts("order_number", [get_query_plan(cube_df)]) == {
        tasks
    }
    expected = (
        star.sales_with(["country"], ["category"])
        .withColumn("year", year("order_date"))
        .cube("year", "country", "category")
        .agg(
            F.count("*"),
            count_distinct("order_number"),
            zeroifnull(F.sum("sales_amount")),
            F.grouping_id(),
        )
    )
    assert as_multiset(cube_df) == as_multiset(
        [(grouping_id, *rest) for *rest, grouping_id in expected.collect()]
    )


def test_anomaly_baselines_size_partitions_by_row_count(star, tasks):
    columns = (
        "sls_ord_num",
        "sls_cust_id",
        "sls_prd_key",
        "sls_order_dt",
        "sls_price",
        "sls_quantity",
    )
    sales_df = star.sales.toDF(*columns).withColumn(
        "sls_ship_dt", date_add("sls_order_dt", 3)
    )
    with stored_plans() as plans:
        score_anomalies(sales_df, table(schemas.SILVER[schemas.PRODUCTS], []))
    assert tasks in get_shuffle_partition_counts("norm_key", plans)


def test_histograms_match_grouping_sets(star):
    columns = ["sales_amount", "quantity"]
    expected = star.sales.groupingSets(
        [["product_key", column] for column in columns], "product_key", *columns
    ).count()
    assert as_multiset(histograms(star.sales, "product_key", columns)) == as_multiset(
        expected
    )


def test_customer_summary_sizes_partitions_by_row_count(star):
    summary_df = summarize_customers(star, date(2025, 1, 1))
    assert expected_task_count(star, "customer_key") in get_shuffle_partition_counts(
        "customer_key", [get_query_plan(summary_df)]
    )
    actual = summary_df.drop(
        "customer_id", "country", "age", "recency_days", "avg_order_value"
    )
    date_aggs = F.min("order_date"), F.max("order_date")
    assert as_multiset(actual) == as_multiset(
        reference_summary(star, "customer_key", "product_key", *date_aggs)
    )
