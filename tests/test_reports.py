"""Compare reports optimized for large tables against simple reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, year, zeroifnull

from starsmelt import schemas
from starsmelt.analytics.comparisons import compute_sales_merge_impact
from starsmelt.analytics.sales import (
    compute_daily_backlog,
    compute_monthly_sales,
    build_sales_cube,
)
from starsmelt.plans.gold import Star
from tests.helpers import as_multiset, table

FACT_SCHEMA = "order_number string, customer_key bigint, product_key bigint, order_date date, sales_amount bigint"


def test_sales_cube_matches_builtin_cube(as_if_large):
    rng = random.Random(7)
    orders = [None, *["hot"] * 15, *map(str, range(30))]
    keys = [None, 1, 2, 3]
    order_dates = [None, date(2023, 5, 1), date(2024, 5, 1)]
    rows = [
        tuple(map(rng.choice, (orders, keys, keys, order_dates, [None, -2, 5])))
        for _ in range(200)
    ]
    star = Star(
        table(
            "customer_key bigint, country string",
            [(1, "Norway"), (2, "Peru"), (3, None)],
        ),
        table(
            "product_key bigint, category string",
            [(1, "Tents"), (2, "Tents"), (3, "Ropes")],
        ),
        table(FACT_SCHEMA, rows),
    )
    expected = (
        star.sales_with(["country"], ["category"])
        .withColumn("year", year("order_date"))
        .cube("year", "country", "category")
        .agg(
            count("*"),
            count_distinct("order_number"),
            zeroifnull(F.sum("sales_amount")),
            F.grouping_id(),
        )
    )
    assert as_multiset(build_sales_cube(star)) == as_multiset(
        [(grouping_id, *rest) for *rest, grouping_id in expected.collect()]
    )


def test_backlog_matches_daily_counts_across_month_and_year_boundaries():
    rng = random.Random(8)
    rows, open_lines_by_day = [], defaultdict(list)
    for _ in range(80):
        order_date, amount = date(2023, 12, 1) + timedelta(
            rng.randrange(100)
        ), rng.choice([None, 3, 10])
        days_to_ship = rng.choice([-1, 0, 1, 2, 31, 400])
        rows.append(
            (
                "A",
                "p",
                1,
                order_date,
                order_date + timedelta(days_to_ship),
                None,
                amount,
            )
        )
        for offset in range(days_to_ship):
            open_lines_by_day[order_date + timedelta(offset)].append(
                (order_date, amount or 0)
            )
    expected = [
        (
            day,
            len(open_lines),
            sum(amount for _, amount in open_lines),
            min(open_lines)[0],
        )
        for day, open_lines in open_lines_by_day.items()
    ]
    assert as_multiset(
        compute_daily_backlog(table(schemas.SILVER[schemas.SALES], rows))
    ) == as_multiset(expected)


def test_months_without_sales_are_zero_filled_and_yield_null_yoy_ratio():
    sales_by_date = {
        date(2023, 11, 5): 10,
        date(2024, 11, 30): 25,
        date(2024, 12, 1): 4,
        None: 99,
    }
    fact_df = table(
        f"{FACT_SCHEMA}, quantity int",
        [("A", 1, 1, day, amount) for day, amount in sales_by_date.items()],
    )
    actual = (
        compute_monthly_sales(fact_df)
        .orderBy("order_month")
        .select("total_sales", "ytd_sales", "yoy_ratio")
        .collect()
    )
    assert actual == [
        (10, 10, None),
        (0, 10, None),
        *[(0, 0, None)] * 10,
        (25, 25, 2.5),
        (4, 29, None),
    ]


def test_redelivered_order_is_unchanged_only_if_lines_and_duplicate_counts_match():
    schema = "sls_ord_num string, sls_sales bigint"
    existing_df = table(
        schema,
        [
            ("same", 5),
            ("same", None),
            ("fewer", 5),
            ("fewer", 5),
            ("other", 1),
            (None, 1),
        ],
    )
    incoming_df = table(
        schema,
        [("same", None), ("same", 5), ("fewer", 5), ("first", 2), ("", 1), (None, 1)],
    )
    assert as_multiset(
        compute_sales_merge_impact(existing_df, incoming_df)
    ) == as_multiset(
        [
            ("same", "unchanged", 2, 2, 5, 5),
            ("fewer", "corrected", 2, 1, 10, 5),
            ("first", "new", 0, 1, 0, 2),
        ]
    )
