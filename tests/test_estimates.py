"""Compare the approximate jobs with exact results on the medium and edge case datasets."""

from bisect import bisect_left, bisect_right

import pytest

from starsmelt.jobs import profiling, reports
from starsmelt.jobs.equivalents import build_equivalent_sql
from starsmelt.operators.sketches import profile_columns
from tests.helpers import as_multiset, connect_duckdb, table


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, data_dir, odd_folder):
    return odd_folder if request.param == "odd" else str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    connection = connect_duckdb(folder)
    connection.execute(f"CREATE TABLE lines AS {build_equivalent_sql('silver_sales')}")
    return lambda query: connection.execute(query).fetchall()


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_column_profile(spark, folder, exact):
    profile = profiling.approx_column_profile(spark, folder).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 32
    for name, column, *metrics in profile:
        [(total, non_null, distinct)] = exact(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {name}"
        )
        assert metrics == [total, total - non_null, close_to(distinct)]


def test_profile_distinguishes_empty_strings_from_nulls():
    profile = profile_columns(
        table("blank string, missing int", [("", None), ("", None)])
    )
    assert as_multiset(profile) == as_multiset(
        [("blank", 2, 0, 1), ("missing", 2, 2, 0)]
    )


def test_active_customers(spark, folder, exact):
    expected = exact(
        """
        SELECT sls_order_dt, count(*), count(DISTINCT sls_cust_id), (
            SELECT count(DISTINCT sls_cust_id) FROM lines WHERE sls_order_dt - day.sls_order_dt BETWEEN -29 AND 0
        )
        FROM lines AS day WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    )
    actual = sorted(
        map(tuple, reports.approx_active_customers(spark, folder).collect())
    )
    assert actual == [
        (day, line_count, close_to(daily), close_to(rolling))
        for day, line_count, daily, rolling in expected
    ]


def test_order_value_quantiles(spark, folder, exact):
    values = dict(exact("""
        SELECT date_trunc('month', day)::DATE, list(value ORDER BY value)
        FROM (SELECT min(sls_order_dt), sum(sls_sales) FROM lines WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num)
            AS totals(day, value)
        WHERE day IS NOT NULL AND value IS NOT NULL GROUP BY 1"""))
    actual = reports.approx_order_value_quantiles(spark, folder).collect()
    assert as_multiset([row[:2] for row in actual]) == as_multiset(
        [(month, len(orders)) for month, orders in values.items()]
    )
    for month, count, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values[month]
            assert bisect_left(values[month], quantile) <= (probability + 0.005) * count
            assert (
                bisect_right(values[month], quantile) >= (probability - 0.005) * count
            )


def test_heavy_keys(spark, folder, exact):
    [(row_count,)] = exact("SELECT count(*) FROM crm_sales_details")
    counts = {
        (column, value): count
        for column in ("sls_cust_id", "sls_prd_key")
        for value, count in exact(
            f"SELECT {column}::VARCHAR, count({column}) FROM crm_sales_details GROUP BY 1"
        )
    }
    estimates = {
        (column, value): count
        for column, value, count in profiling.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * row_count
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.005 * row_count
            and abs(estimate - counts[key]) <= 0.005 * row_count
        )
