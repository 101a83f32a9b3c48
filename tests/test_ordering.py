"""Distributed ordering operators must match window functions, which are correct but run each group in one task."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, desc, lag, lead, zeroifnull

from starsmelt.operators.ordering import (
    add_running_values,
    add_surrogate_keys,
    surrogate_keys_sql,
)
from starsmelt.operators.versions import (
    as_of_lookup,
    build_change_history,
    close_versions,
    get_latest_per_key,
)
from tests.helpers import as_multiset, table

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def events():
    """Return skewed events with nulls in every column and one hot key. A third of the rows are identical."""
    rng = random.Random(5)
    keys = [None, "a", "b", "é", *["hot"] * 4]
    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(hours=7 * n) for n in range(20)),
    ]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), rng.choice([None, -3, 1, 8]))
        for _ in range(400)
    ]
    rows += [("hot", datetime(2024, 1, 3), 2)] * 200
    rng.shuffle(rows)
    return table("key string, time timestamp_ntz, amount int", rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_gapless_regardless_of_partitioning(events, partitions):
    expected = events.select(
        F.row_number().over(Window.orderBy(*events.columns)) + 100, "*"
    )
    assert as_multiset(
        add_surrogate_keys(
            events.repartition(partitions), "id", events.columns, first=101
        )
    ) == as_multiset(expected)


def test_surrogate_keys_for_duplicate_rows_are_assigned_across_tasks(spark):
    keyed_df = add_surrogate_keys(
        spark.range(800, numPartitions=8).selectExpr("1 AS same"), "id", ["same"]
    )
    assert len(keyed_df.inputFiles()) >= 4
    assert sorted(row.id for row in keyed_df.collect()) == list(range(1, 801))


def test_surrogate_keys_handle_empty_input(events):
    assert add_surrogate_keys(events.limit(0), "id", ["key"]).collect() == []


@pytest.mark.parametrize(("slices", "leading"), [(2, 1), (5, 2), (4096, 3)])
def test_sql_surrogate_keys_match_dataframe_implementation(
    spark, events, slices, leading
):
    query = surrogate_keys_sql(
        "SELECT * FROM {events}", events.columns, "id", events.columns, slices, leading
    )
    assert as_multiset(spark.sql(query, events=events)) == as_multiset(
        add_surrogate_keys(events, "id", events.columns)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_carry_across_partitions(events, keys):
    order_by = [desc("time"), "amount", "key"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected = events.select(
        "*",
        F.row_number().over(window),
        zeroifnull(
            F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, 0))
        ),
        lag("amount").over(window),
    )
    actual = add_running_values(
        events,
        keys,
        order_by,
        position="n",
        totals={"sum": "amount"},
        previous={"last": "amount"},
    )
    assert as_multiset(actual) == as_multiset(expected)


def test_close_versions_matches_lead_window(events):
    next_start = lead("time").over(Window.partitionBy("key").orderBy("time", "amount"))
    expected = events.withColumn("end", date_sub(next_start.cast("date"), 1))
    assert as_multiset(
        close_versions(events, ["key"], "time", "end", ["amount"])
    ) == as_multiset(expected)


def test_keeps_latest_row_per_key_with_nulls_last(events):
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(desc("time"), desc("amount"))
    )
    expected = events.withColumn("place", row_number).filter("place = 1").drop("place")
    assert as_multiset(get_latest_per_key(events, ["key"], ["time"])) == as_multiset(
        expected
    )


def test_change_history_creates_version_only_on_change():
    days = [date(2024, 2, 26) + timedelta(days=2 * n) for n in range(4)]
    records_df = table(
        "id int, day date, name string", zip([1] * 4, days, [None, None, "b", None])
    )
    assert as_multiset(
        build_change_history(records_df, ["id"], "day", ["name"])
    ) == as_multiset(
        [
            (1, 1, None, days[0], date(2024, 2, 29)),
            (1, 2, "b", days[2], date(2024, 3, 2)),
            (1, 3, None, days[3], None),
        ]
    )


def test_as_of_lookup_returns_effective_version():
    jan_1, jan_2, jan_3 = (date(2024, 1, day) for day in (1, 2, 3))
    sales_df = table(
        "key string, day date",
        [("a", jan_1), ("a", jan_2), ("a", jan_3), ("b", jan_3), (None, jan_3)],
    )
    costs_df = table(
        "key string, day date, cost int",
        [("a", jan_2, 5), ("a", None, 9), (None, jan_1, 7)],
    )
    actual = as_of_lookup(sales_df, costs_df, "key", "day").select(
        "key", "day", "version.cost"
    )
    assert as_multiset(actual) == as_multiset(
        [
            ("a", jan_1, None),
            ("a", jan_2, 5),
            ("a", jan_3, 5),
            ("b", jan_3, None),
            (None, jan_3, None),
        ]
    )
