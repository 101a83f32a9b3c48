"""Each data quality check detects its seeded violations and passes on clean tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from starsmelt import schemas
from starsmelt.operators import checks, suites
from starsmelt.operators.aggregates import find_duplicate_keys
from starsmelt.plans import quality
from starsmelt.plans.gold import build_star
from starsmelt.plans.silver import build_silver_tables
from tests.helpers import as_multiset, make_source_df, table


def test_single_null_violates_primary_key_but_is_not_a_duplicate():
    ids = table("id int", [(1,), (1,), (2,), (None,)])
    assert as_multiset(checks.check_primary_key(ids, ["id"])) == as_multiset(
        [(1, 2), (None, 1)]
    )
    assert as_multiset(find_duplicate_keys(ids, ["id"])) == as_multiset([(1, 2)])


@pytest.mark.parametrize(
    ("strict", "allow_null", "flagged"),
    [(False, True, [-1]), (True, True, [-1, 0]), (False, False, [-1, None])],
)
def test_lower_bound(strict, allow_null, flagged):
    costs = table("cost int", [(-1,), (0,), (1,), (None,)])
    violations = checks.check_lower_bound(
        costs, "cost", strict=strict, allow_null=allow_null
    )
    assert as_multiset(violations) == as_multiset([(cost,) for cost in flagged])


def test_integer_dates_are_checked_by_range_not_by_calendar():
    dates = table(
        "day int",
        [(0,), (5489,), (20500102,), (20500101,), (19000101,), (20230230,), (None,)],
    )
    assert as_multiset(checks.check_int_dates(dates, "day")) == as_multiset(
        [(None,), (5489,), (20500102,)]
    )


def test_zero_date_check_flags_zero_strings_and_null_dates():
    valid_date = date(2024, 1, 1)
    dates = table(
        "text string, typed date",
        [("0000-00-00", None), (None, valid_date), ("", None)],
    )
    assert as_multiset(
        checks.check_zero_dates(dates, ["text", "typed"])
    ) == as_multiset([("0000-00-00", None, 2), ("", None, 1)])


def test_star_integrity_reports_each_orphaned_fact_row_once():
    fact = table("customer_key int, product_key int", [(1, 1), (1, 9), (None, 9)])
    dimensions = {
        key: table(f"{key} int", [(1,), (1,), (None,)]) for key in fact.columns
    }
    assert as_multiset(checks.check_star_integrity(fact, dimensions)) == as_multiset(
        [(1, 9, False, True), (None, 9, True, True)]
    )


def test_dependency_check_ignores_null_values():
    lines = table("id int, buyer int", [(1, 7), (1, None), (2, 7), (2, 8), (3, None)])
    assert as_multiset(
        checks.check_dependency(lines, ["id"], ["buyer"])
    ) == as_multiset([(2, 2, True)])


def test_suite_counts_match_individual_checks():
    df = table(
        "a string, b string",
        [(None, "x"), ("x", None), ("", "null"), ("null", ""), ("null", "")],
    )
    cases = {
        "faulty": (suites.count_invalid_rows(df, col("a") > ""), 3),
        "values": (suites.count_distinct_values(df, ["a"]), 4),
        "pairs": (suites.count_distinct_values(df, ["a", "b"]), 4),
        "faulty values": (suites.count_distinct_values(df, ["a"], col("a") > ""), 2),
        "repeats": (
            suites.count_duplicate_keys(df, "a"),
            find_duplicate_keys(df, ["a"]).count(),
        ),
        "bad keys": (
            suites.count_duplicate_keys(df, "a", or_null=True),
            checks.check_primary_key(df, ["a"]).count(),
        ),
        "surplus": (suites.count_extra_rows(df, df.distinct()), 1),
        "empty": (suites.count_distinct_values(df.limit(0), ["a"]), 0),
    }
    report = suites.run_checks(
        [suites.Check("rows", name, metric) for name, (metric, _) in cases.items()]
    )
    expected = [
        (name, violation_count, violation_count == 0)
        for name, (_, violation_count) in cases.items()
    ]
    assert as_multiset(
        report.select("check_name", "result_rows", "passed")
    ) == as_multiset(expected)


@pytest.mark.parametrize(
    ("layout", "last_good", "first_bad"),
    [
        (schemas.BRONZE[schemas.SALES], 20500101, 20500102),
        (schemas.SALES_WITH_TEXT_DATES, "2050-01-01", "2050-01-02"),
        (schemas.SALES_WITH_DATES, date(2050, 1, 1), date(2050, 1, 2)),
    ],
)
def test_due_dates_are_validated_for_every_sales_schema(layout, last_good, first_bad):
    cases = [("ok", last_good), ("ok", None), ("bad_due_date", first_bad)]
    sales = table(
        layout,
        [
            (expected, "P", 1, None, None, due_date, 20, 2, 10)
            for expected, due_date in cases
        ],
    )
    assert all(
        row.verdict == row.sls_ord_num for row in quality.with_verdict(sales).collect()
    )


def test_clean_tables_pass_all_quality_reports(spark):
    # A synthetic customer with one order.
    bronze = {
        schemas.CUSTOMERS: make_source_df(
            schemas.CUSTOMERS, (1, "CU1", "Ada", "Example", "S", "F", date(2024, 1, 1))
        ),
        schemas.PRODUCTS: make_source_df(
            schemas.PRODUCTS, (1, "AB-CD-P1", "Tent", 5, "M")
        ),
        schemas.SALES: make_source_df(
            schemas.SALES, ("SO1", "P1", 1, 20240101, 20240102, 20240103, 20, 2, 10)
        ),
        schemas.DEMOGRAPHICS: make_source_df(
            schemas.DEMOGRAPHICS, ("NASCU1", date(1980, 1, 1), "F")
        ),
        schemas.LOCATIONS: make_source_df(schemas.LOCATIONS),
        schemas.CATEGORIES: make_source_df(
            schemas.CATEGORIES, ("AB_CD", "Shelter", "Tents", "No")
        ),
    }.get
    report = (
        quality.bronze_quality_report(bronze)
        .union(quality.silver_quality_report(build_silver_tables(bronze), bronze))
        .union(
            quality.gold_quality_report(
                build_star(spark, build_silver_tables(bronze)), bronze(schemas.SALES)
            )
        )
    )
    assert as_multiset(report.select("passed")) == {(True,): 10 + 16 + 6}
