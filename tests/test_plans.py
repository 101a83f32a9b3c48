"""Test the query plan properties that determine load performance on large tables."""

import re

import pytest

from starsmelt import schemas
from starsmelt.jobs import quality, reports
from starsmelt.jobs.context import clean_sales, read_raw_table, build_star_schema
from starsmelt.operators.checks import check_star_integrity
from starsmelt.plans.quality import gold_quality_report, with_verdict
from starsmelt.sources.archive import get_data_lines
from starsmelt.sources.delimited import parse_lines
from tests.helpers import as_multiset, get_query_plan, settings, stored_plans

# The JVM interprets longer methods instead of compiling them, which is several times slower.
JIT_METHOD_SIZE_LIMIT = 8000

SALES_SCANS = {
    "parsing": lambda spark, folder: parse_lines(
        get_data_lines(
            read_raw_table(spark, folder, schemas.CSV_ARCHIVE), [schemas.SALES]
        ),
        schemas.BRONZE[schemas.SALES],
    ),
    "cleaning": clean_sales,
    "screening": lambda spark, folder: with_verdict(
        read_raw_table(spark, folder, schemas.SALES)
    ).filter("verdict = 'ok'"),
    "checking dates": quality.check_sales_date_order,
}


@pytest.mark.parametrize("work", SALES_SCANS)
def test_sales_scans_avoid_shuffle_and_fit_jit_limit(spark, odd_folder, work):
    df = SALES_SCANS[work](spark, odd_folder)
    assert "Exchange" not in get_query_plan(df)
    (method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
    )
    assert int(method_size) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (quality.check_birthdate_range, "LessThan(bdate,1924-01-01)", "gen"),
        (quality.check_integer_dates, "LessThan(sls_due_dt,19000101)", "sls_price"),
        (
            quality.check_zero_dates,
            "EqualNullSafe(sls_order_dt,0000-00-00)",
            "sls_price",
        ),
        (reports.report_cohort_retention, "IsNotNull(sls_cust_id)", "sls_ord_num"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, odd_folder, job, pushed, unread
):
    plan = get_query_plan(job(spark, odd_folder))
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan))
    assert unread not in " ".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    ("report", "tables"),
    [(quality.bronze_quality_report, 3), (quality.silver_quality_report, 7)],
)
def test_quality_report_scans_each_table_once(spark, odd_folder, report, tables):
    assert get_query_plan(report(spark, odd_folder)).count("ReadSchema") == tables


def test_integrity_check_with_large_dimensions_does_not_shuffle_fact_table(spark):
    fact_df = spark.range(-2, 9).selectExpr("nullif(id, 8) AS customer_key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        orphans_df = check_star_integrity(
            fact_df, {"customer_key": spark.range(50_000).toDF("customer_key")}
        )
        assert "BroadcastHashJoin" in get_query_plan(
            orphans_df
        ) and "SortMergeJoin" not in get_query_plan(orphans_df)
        assert as_multiset(orphans_df) == as_multiset(
            [(-2, True), (-1, True), (None, True)]
        )


def test_gold_report_on_unpublished_star_with_large_dimensions_joins_sales_once(
    spark, odd_folder
):
    expected = as_multiset(quality.gold_quality_report(spark, odd_folder))
    star = build_star_schema(spark, odd_folder)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), stored_plans() as plans:
        assert (
            as_multiset(
                gold_quality_report(
                    star, read_raw_table(spark, odd_folder, schemas.SALES)
                )
            )
            == expected
        )
    assert sum("sls_prd_key" in plan for plan in plans) == 1
