"""Tests for analytics reports, using small datasets with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from starsmelt import schemas
from starsmelt.analytics import audits, customers, products, sales
from starsmelt.plans.gold import Star
from tests.helpers import as_multiset, make_source_df, table

NEW_YEAR = date(2025, 1, 1)


def date_in_may(day):
    return date(2024, 5, day)


def silver_sales(*order_lines):
    """Build a silver sales DataFrame from (product, customer, order date, amount, quantity) tuples."""
    rows = [
        ("SO", product, customer, order_date, None, None, *measures)
        for product, customer, order_date, *measures in order_lines
    ]
    return table(schemas.SILVER[schemas.SALES], rows)


@pytest.fixture
def star():
    customer_rows = [
        (1, 11, "Peru", date(2000, 1, 1)),
        (2, 12, "Peru", date(2000, 1, 2)),
        (3, 13, "Norway", None),
    ]
    product_rows = [
        (1, "tent", "Shelter"),
        (2, "rope", "Climbing"),
        (3, "peg", "Shelter"),
        (4, "map", None),
    ]
    sales_rows = [
        ("A", 1, 1, date_in_may(1), date_in_may(2), date_in_may(9), 60, 1),
        ("A", 2, 1, date_in_may(1), date_in_may(3), date_in_may(9), 15, 3),
        ("B", 1, 1, date_in_may(10), date_in_may(20), date_in_may(15), 20, 2),
        ("C", 3, 2, date_in_may(11), date_in_may(14), date_in_may(14), 5, 5),
        ("D", None, 2, None, date_in_may(1), None, 7, 1),
    ]
    return Star(
        table(
            "customer_key bigint, customer_id bigint, country string, birthdate date",
            customer_rows,
        ),
        table(
            "product_key bigint, product_number string, category string", product_rows
        ),
        table(
            "order_number string, product_key bigint, customer_key bigint, order_date date, shipping_date date,"
            " due_date date, sales_amount bigint, quantity int",
            sales_rows,
        ),
    )


def test_customer_summary(star):
    assert as_multiset(customers.summarize_customers(star, NEW_YEAR)) == as_multiset(
        [
            (
                1,
                11,
                "Peru",
                25,
                2,
                2,
                95,
                6,
                date_in_may(1),
                date_in_may(10),
                236,
                47.5,
            ),
            (
                2,
                12,
                "Peru",
                24,
                2,
                1,
                12,
                6,
                date_in_may(11),
                date_in_may(11),
                235,
                6.0,
            ),
            (3, 13, "Norway", None, 0, 0, 0, 0, None, None, None, None),
        ]
    )


def test_abc_class_boundaries_are_exactly_80_and_95_percent(star):
    assert as_multiset(products.rank_products(star)) == as_multiset(
        [
            (1, "tent", "Shelter", 2, 1, 80, 3, date_in_may(10), 1, 80, "A"),
            (2, "rope", "Climbing", 1, 1, 15, 3, date_in_may(1), 2, 95, "B"),
            (3, "peg", "Shelter", 1, 1, 5, 5, date_in_may(11), 3, 100, "C"),
            (4, "map", None, 0, 0, 0, 0, None, 4, 100, "C"),
        ]
    )


def test_top_products(star):
    assert as_multiset(products.get_top_products(star, 2)) == as_multiset(
        [("Peru", 2024, 1, "tent", 80), ("Peru", 2024, 2, "rope", 15)]
    )


def test_shipping_times_of_1_2_3_and_10_days(star):
    assert as_multiset(sales.compute_shipping_times(star)) == as_multiset(
        [("Peru", date_in_may(1), 4, 4.0, 2, 10, 1)]
    )


def test_margin_uses_cost_as_of_order_date():
    sales_df = silver_sales(
        ("p", 1, date_in_may(1), 50, 1),
        ("p", 1, date_in_may(2), 100, 2),
        ("p", 1, date_in_may(10), 50, 1),
    )
    product_versions = [
        (1, "AB", "p", "", 30, "Road", date_in_may(2)),
        (2, "AB", "p", "", 45, "Road", date_in_may(10)),
    ]
    margins_df = products.compute_margin_as_of(
        sales_df, table(schemas.SILVER[schemas.PRODUCTS], product_versions)
    )
    assert as_multiset(margins_df) == as_multiset(
        [("p", 2024, 3, 200, 1, 2 * 30 + 45, (100 - 60) + (50 - 45))]
    )


def test_cohort_retention():
    july = date(2024, 7, 1)
    purchases = [
        (1, date_in_may(1), 10),
        (1, date_in_may(31), 5),
        (2, date_in_may(9), 20),
        (2, july, 7),
        (3, july, None),
        (None, july, 99),
    ]
    assert as_multiset(
        customers.compute_cohort_retention(
            silver_sales(*[("p", *purchase) for purchase in purchases])
        )
    ) == as_multiset(
        [
            (date_in_may(1), 0, 2, 2, 1.0, 35),
            (date_in_may(1), 2, 1, 2, 0.5, 7),
            (july, 0, 1, 1, 1.0, 0),
        ]
    )


def test_sales_repairs():
    sales_measures = [
        (20, 2, 10),
        (None, 2, 10),
        (0, 1, 10),
        (70, 2, -25),
        (30, 3, None),
        (30, 3, 0),
    ]
    raw_df = make_source_df(
        schemas.SALES,
        *[("SO", "p", 1, None, None, None, *measures) for measures in sales_measures]
    )
    assert as_multiset(audits.summarize_sales_repairs(raw_df)) == as_multiset(
        [
            ("none", "none", 1, Decimal(20), 20, 0),
            ("missing", "none", 1, Decimal(0), 20, 0),
            ("not_positive", "none", 1, Decimal(0), 10, 0),
            ("mismatch", "negative", 1, Decimal(70), 50, 1),
            ("none", "missing", 1, Decimal(30), 30, 0),
            ("mismatch", "zero", 1, Decimal(30), 0, 1),
        ]
    )
