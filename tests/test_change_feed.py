"""Test diffing two published star schemas by business attributes without denormalizing unchanged rows."""

import random
from datetime import date

from starsmelt import layout
from starsmelt.analytics.comparisons import diff_rows, diff_sales
from starsmelt.plans.gold import Star
from tests.helpers import as_multiset, stored_plans, table

CUSTOMER_SCHEMA = (
    "customer_key bigint, customer_id bigint, country string, gender string"
)
PRODUCT_SCHEMA = (
    "product_key bigint, product_number string, category string, product_line string"
)
FACT_SCHEMA = "order_number string, customer_key long, product_key long, order_date date, sales_amount long, quantity int"


def random_star(seed, customers, products):
    rng = random.Random(seed)
    foreign_keys = [
        [None, *range(1, len(members) + 1)] for members in (customers, products)
    ]
    column_values = [None, "A"], *foreign_keys, [None, date(2024, 1, 1)], [5], [1]
    fact_rows = [tuple(map(rng.choice, column_values)) for _ in range(150)]
    dimension_rows = [
        [(key, *member) for key, member in enumerate(members, 1)]
        for members in (customers, products)
    ]
    return Star(
        table(CUSTOMER_SCHEMA, dimension_rows[0]),
        table(PRODUCT_SCHEMA, dimension_rows[1]),
        table(FACT_SCHEMA, fact_rows),
    )


def test_key_based_diff_matches_denormalized_diff(as_if_large):
    duplicate_customer = (7, "Peru", None)
    null_member = (None, None, None)
    before = random_star(
        1,
        [duplicate_customer, duplicate_customer, (8, "Chad", "Male"), (9, None, None)],
        [("p", "Tents"), ("q",), null_member],
    )
    after = random_star(
        2,
        [
            (6,),
            duplicate_customer,
            duplicate_customer,
            (8, "Fiji", "Male"),
            (9,),
            null_member,
        ],
        [("q",), ("p", "Ropes"), ("q",)],
    )
    with stored_plans() as plans:
        actual_df = diff_sales(before, after)
    expected_df = diff_rows(before.described_sales(), after.described_sales())
    assert actual_df.dtypes == expected_df.dtypes and as_multiset(
        actual_df
    ) == as_multiset(expected_df)
    shuffles = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "hashpartitioning(order_number" in line
    ]
    assert shuffles and not any("country" in line for line in shuffles)


def test_snapshot_is_unchanged_after_full_refresh(warehouse):
    original_df = table(FACT_SCHEMA, [("A", 1, 1, date(2024, 1, 1)), ("B",)])
    warehouse.full_refresh(layout.FACT_SALES, original_df)
    snapshot_df = warehouse.read_version(layout.FACT_SALES)
    warehouse.full_refresh(
        layout.FACT_SALES, table(FACT_SCHEMA, [("C", 2, 2, date(2024, 1, 1))])
    )
    assert as_multiset(snapshot_df) == as_multiset(original_df)
