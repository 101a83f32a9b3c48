"""Every job runs on the small source tables with added edge case rows and matches its equivalent SQL, if any."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starsmelt.jobs.equivalents import build_equivalent_sql, has_sql
from starsmelt.jobs.listing import all_jobs
from starsmelt.scratch import materialize
from tests.helpers import as_multiset, connect_duckdb, get_query_plan, stored_plans

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]

# Only a window over the views' slices may use a single partition, because it processes one row per slice.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Window .*\n.*Sort \[(?!slice#).*\n.*Exchange SinglePartition"
    "|EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin"
)


@pytest.fixture(scope="module")
def plans_of_writes():
    with stored_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def runs(spark, odd_folder, plans_of_writes):
    """Return a (DataFrame, Arrow table) future per job. Jobs run concurrently, as small inputs leave most cores idle."""

    def run_job(job):
        result = job(spark, odd_folder)
        return result, result.toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in JOBS.items()}


@pytest.fixture(scope="module")
def duck(odd_folder):
    return connect_duckdb(odd_folder)


@pytest.mark.parametrize("name", JOBS)
def test_result_plan_has_no_python_udf_cross_join_or_global_window(name, runs):
    assert not UNSCALABLE_PLAN_PATTERN.search(
        get_query_plan(runs[name].result()[0], "simple")
    )


def test_intermediate_write_plans_have_no_unscalable_operators(
    spark, runs, plans_of_writes
):
    assert len(plans_of_writes) > len(JOBS)
    assert [
        plan for plan in plans_of_writes if UNSCALABLE_PLAN_PATTERN.search(plan)
    ] == []
    materialize(
        spark.range(9).selectExpr("row_number() OVER (ORDER BY id) AS place"), "planted"
    )
    assert UNSCALABLE_PLAN_PATTERN.search(plans_of_writes.pop())


@pytest.mark.parametrize(
    "name", ["sorted_create_dates", "check_amount_identity", "value_domain"]
)
def test_sorted_jobs_return_their_rows_in_order(name, runs, duck):
    rows = [tuple(row.values()) for row in runs[name].result()[1].to_pylist()]
    assert (
        rows
        == duck.execute(
            f"FROM ({build_equivalent_sql(name)}) ORDER BY ALL NULLS FIRST"
        ).fetchall()
    )


def test_preview_returns_fifty_source_rows(runs, duck):
    duck.register("shown", runs["preview_sales"].result()[1])
    assert duck.execute("SELECT count(*) FROM shown").fetchall() == [(50,)]
    assert duck.execute("FROM shown EXCEPT ALL FROM crm_sales_details").fetchall() == []


def test_delta_loads_log_each_status_for_both_runs(runs, duck):
    row_counts = {
        name: duck.execute(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        for name in ("crm_cust_delta", "crm_prd_delta", "crm_sales_delta")
    }
    entries = [(name, "SUCCESS", row_count) for name, row_count in row_counts.items()]
    entries += [
        ("erp_loc_delta", "FAILED", None),
        ("TOTAL_EXECUTION", "INFO", sum(row_counts.values())),
    ]
    log = runs["logged_delta_loads"].result()[0]
    assert as_multiset(log.drop("load_time", "message")) == as_multiset(
        [(run, *entry) for run in (1, 2) for entry in entries]
    )
    assert log.where("load_time IS NULL OR message IS NULL").isEmpty()


def test_every_job_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)` \|", docs, re.MULTILINE) == list(JOBS)


def test_compaction_preserves_monthly_totals_and_reduces_file_count(runs, duck):
    monthly_sql = f"""SELECT date_trunc('month', sls_order_dt)::DATE, count(*), coalesce(sum(sls_sales), 0)
        FROM ({build_equivalent_sql("append_sales_delta")}) GROUP BY ALL"""
    rows = [
        tuple(row.values())
        for row in runs["compact_sales_table"].result()[1].to_pylist()
    ]
    expected = [
        (stage, *totals)
        for totals in duck.execute(monthly_sql).fetchall()
        for stage in ("before", "after")
    ]
    file_counts = {row[0]: row[-1] for row in rows}
    assert (
        as_multiset([row[:-1] for row in rows]) == as_multiset(expected)
        and file_counts["after"] < file_counts["before"]
    )
