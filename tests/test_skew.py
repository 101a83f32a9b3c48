"""Test that the balanced join matches a standard join and distributes hot keys across tasks."""

import pytest
from pyspark.sql.functions import col, mode, when

from starsmelt import layout, schemas
from starsmelt.jobs.context import build_silver_layer, write_silver_table
from starsmelt.operators import skew
from starsmelt.operators.skew import balanced_join, balanced_left_join_sql, hot_keys
from starsmelt.plans.gold import product_dimension
from starsmelt.plans.views import publish_gold_views
from tests.helpers import (
    as_multiset,
    largest_partition_share,
    get_query_plan,
    settings,
    table,
)


def make_skewed_df(spark, hot_key, num_rows=30_000):
    """Build a DataFrame where a third of the keys are the hot key, a tenth of the rest are null, and the others are unique."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 10 = 1 THEN NULL ELSE id END AS key"
    return spark.range(num_rows, numPartitions=8).selectExpr(key_expr)


def test_only_hot_key_is_salted(spark):
    assert list(hot_keys(make_skewed_df(spark, -1), "key")) == [-1]
    assert hot_keys(spark.range(30_000), "id") == {}
    assert hot_keys(spark.range(0), "id") == {}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salting_both_sides_matches_standard_join(how, spark, as_if_large):
    left = make_skewed_df(spark, -1).union(table("key bigint", [(-2,), (-2,)]))
    right = (
        make_skewed_df(spark, -2, 15_000)
        .union(table("key bigint", [(-1,), (-1,)]))
        .selectExpr("key", "key + 1 AS value")
    )
    joined_df = balanced_join(left, right, "key", how)
    assert "BroadcastExchange" not in get_query_plan(joined_df)
    assert as_multiset(joined_df) == as_multiset(left.join(right, "key", how))


def test_distributes_hot_and_null_keys_across_tasks(spark, as_if_large):
    left = make_skewed_df(spark, 0)
    right = spark.range(30_000).selectExpr("id AS key", "id AS value")
    assert largest_partition_share(left.join(right, "key", "left")) > 0.33
    assert largest_partition_share(balanced_join(left, right, "key", "left")) < 0.3


def test_distributes_right_side_hot_key(spark, as_if_large):
    left = spark.range(30_000).toDF("key")
    right = make_skewed_df(spark, 0).selectExpr("key", "1 AS value")
    assert largest_partition_share(left.join(right, "key", "left")) > 0.33
    assert largest_partition_share(balanced_join(left, right, "key", "left")) < 0.3


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_distributes_hot_key_from_single_input_partition(hot_side, spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id", "map(id, 1) AS unhashable"
    )
    sides = skewed_df.repartition(8, "key"), spark.range(30_000).toDF("key")
    left, right = sides if hot_side == "left" else reversed(sides)
    unsalted_df = left.join(right, "key")
    balanced_df = balanced_join(left, right, "key", "inner")
    assert (
        largest_partition_share(balanced_df)
        < 0.3
        < largest_partition_share(unsalted_df)
    )
    assert as_multiset(balanced_df.select("key", "id")) == as_multiset(
        unsalted_df.select("key", "id")
    )


@pytest.mark.parametrize("is_hot", ["id < 20000", "id < 10000 OR id % 8 = 0"])
def test_distributes_hot_key_concentrated_in_few_partitions(is_hot, spark, as_if_large):
    left = spark.range(60_000, numPartitions=6).selectExpr(
        f"IF({is_hot}, 0, id) AS key", "id AS `row.id`"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        joined_df = balanced_join(left, spark.range(60_000).toDF("key"), "key", "inner")
        assert largest_partition_share(joined_df) < 0.1
        assert as_multiset(joined_df) == as_multiset(left)


def test_salting_ignores_values_that_may_change_on_task_retry(spark, as_if_large):
    def get_partition_assignments(attempt):
        unstable_exprs = (
            f"id + {attempt} * 1e-9 AS total",
            f"array({attempt}, 3 - {attempt}) AS collected",
        )
        left = spark.range(9000, numPartitions=3).selectExpr(
            "IF(id < 3000, 0, id) AS key", "id", *unstable_exprs
        )
        joined_df = balanced_join(left, spark.range(9000).toDF("key"), "key", "inner")
        return as_multiset(joined_df.selectExpr("id", "spark_partition_id()"))

    assert get_partition_assignments(1) == get_partition_assignments(2)


def test_unique_hint_skips_right_side_sampling_and_preserves_duplicate_keys(
    spark, as_if_large, monkeypatch
):
    sampled_keys = []
    monkeypatch.setattr(
        skew, "hot_keys", lambda df, key: sampled_keys.append(key) or hot_keys(df, key)
    )
    left = make_skewed_df(spark, 0)
    right = table("key bigint, value int", [(0, 1), (0, 2), (2, 3)])
    assert as_multiset(
        balanced_join(left, right, "key", "left", unique=True)
    ) == as_multiset(left.join(right, "key", "left"))
    assert sampled_keys == ["key"]


def test_sql_join_distributes_hot_keys_and_stays_correct_when_skew_changes(
    spark, as_if_large
):
    def run_join(hot_key):
        left = make_skewed_df(spark, hot_key).selectExpr(
            "key", "monotonically_increasing_id() div 3 AS row_no"
        )
        return spark.sql(f"SELECT key, other FROM {{left}} {join_clause}", left=left)

    join_clause = balanced_left_join_sql(
        make_skewed_df(spark, 0),
        "key",
        "row_no",
        "SELECT id AS other FROM range(9999)",
        "other",
    )
    assert largest_partition_share(run_join(0)) < 0.3
    for hot_key in (0, 5):
        left, right = make_skewed_df(spark, hot_key), spark.range(9999)
        assert as_multiset(run_join(hot_key)) == as_multiset(
            left.join(right, left.key == right.id, "left")
        )


def test_product_view_salts_hot_category_and_matches_dimension(
    spark, warehouse, odd_folder, monkeypatch
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    tables = {
        name: build_silver_layer(spark, odd_folder)(name) for name in schemas.SILVER
    }
    hot_category = (
        tables[schemas.CATEGORIES].agg(mode("id", deterministic=True)).first()[0]
    )
    category_expr = when(col("prd_id") % 3 == 0, hot_category).otherwise(col("cat_id"))
    tables[schemas.PRODUCTS] = tables[schemas.PRODUCTS].withColumn(
        "cat_id", category_expr
    )
    for name, df in tables.items():
        write_silver_table(warehouse, name, df)
    view_df = spark.table(publish_gold_views(warehouse)["dim_products"])
    assert "id_salt" in get_query_plan(view_df)
    assert as_multiset(view_df) == as_multiset(
        product_dimension(warehouse.layer(layout.SILVER))
    )


def test_broadcasts_small_right_side_to_avoid_shuffle(spark):
    plan = get_query_plan(
        balanced_join(
            make_skewed_df(spark, 0),
            table("key bigint, value int", [(0, 1)]),
            "key",
            "left",
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        balanced_join(spark.range(1), spark.range(1), "id", "full")


def test_all_hot_keys_are_salted_with_many_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert (
            len(hot_keys(spark.range(3_000_000).selectExpr("id % 300 AS key"), "key"))
            == 300
        )
