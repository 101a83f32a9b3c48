"""End-to-end tests for loads from extract files. All customer data is synthetic."""

import re
from datetime import date, datetime

import pytest

from starsmelt import cli, layout, schemas
from starsmelt.plans.bronze import get_extract_patterns, load_bronze
from starsmelt.plans.gold import read_star
from starsmelt.plans.refresh import refresh_warehouse
from starsmelt.plans.resume import STEPS, LoadStopped, load_progress, resume_load
from starsmelt.plans.views import audit_views, publish_gold_views
from starsmelt.sources.delimited import Dialect
from starsmelt.sources.folder import make_parquet_reader
from starsmelt.sources.load_log import LoadRun
from tests.helpers import (
    as_multiset,
    get_table_files,
    get_query_plan,
    make_source_df,
    with_empty_catalog,
)

AS_OF = date(2025, 1, 1)
LOAD_TIME = datetime(2025, 1, 1)

EXTRACTS = {
    schemas.CUSTOMERS: [
        "7,CU7, Ada ,Example,s,,2024-01-01",
        "8,CU8,Bo,Sample,M,M,0000-00-00",
    ],
    schemas.PRODUCTS: [
        "1,AB-CD-P1,Tent,,M ,2023-01-01,2020-01-01",
        "2,AB-CD-P1,Tent,9,M ,2024-01-01,",
    ],
    schemas.SALES: [
        "SO1,P1,7,20240201,20240203,20240301,70,2,-25",
        "SO2,P9,8,0,20240203,20240301,10,1,10",
        "END",
    ],
    schemas.DEMOGRAPHICS: ["NASCU7,1980-05-05,female"],
    schemas.LOCATIONS: ["CU-7,DE"],
    schemas.CATEGORIES: ["AB_CD,Shelter,Tents,Yes"],
}


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "extracts"
    folder.mkdir()
    for name, lines in EXTRACTS.items():
        header = ",".join(schemas.BRONZE[name].names)
        (folder / f"{name}_00001.csv").write_bytes(
            "\r\n".join([header, *lines]).encode()
        )
    return folder


def list_tables(warehouse, *layers):
    return [
        layout.Table(layer, name)
        for layer in layers
        for name in warehouse.table_names(layer)
    ]


def test_refresh_is_idempotent_except_for_log_and_views_match_tables(
    spark, warehouse, delivery
):
    def refresh_and_snapshot():
        refresh_warehouse(
            warehouse,
            get_extract_patterns(str(delivery)),
            as_of=AS_OF,
            load_time=LOAD_TIME,
        )
        tables = list_tables(warehouse, "bronze", "silver", "gold", "audit")
        return {
            str(table): as_multiset(
                warehouse.read(table).drop("dwh_quarter", "dwh_year")
            )
            for table in tables
        }

    first = refresh_and_snapshot()
    second = refresh_and_snapshot()
    assert (
        second.pop("audit.load_log").total()
        == 2 * first.pop("audit.load_log").total()
        == 2 * (len(first) + 1)
    )
    assert first == second and len(first) == 6 + 6 + 3 + 2
    assert first["gold.dim_customers"] == as_multiset(
        [
            (
                1,
                7,
                "CU7",
                "Ada",
                "Example",
                "Germany",
                "Single",
                "Female",
                date(1980, 5, 5),
                date(2024, 1, 1),
            )
        ]
    )
    assert {row[:3] for row in first["gold.fact_sales"]} == {
        ("SO1", 1, 1),
        ("SO2", None, None),
        ("END", None, None),
    }
    views = publish_gold_views(
        warehouse,
        layer="live",
        names={"first_name": "given name", "customer_id": "account"},
    )
    for view, name in views.items():
        assert as_multiset(spark.table(name)) == first[f"gold.{view}"]
    assert spark.table(views["dim_customers"]).select(
        "account", "given name"
    ).first() == (7, "Ada")
    assert "Window" not in get_query_plan(
        spark.table(views["fact_sales"]).select("sales_amount")
    )
    assert (
        get_query_plan(spark.table(views["dim_customers"]), "simple").count("FileScan")
        <= 8
    )

    report = audit_views(warehouse, publish_gold_views(warehouse, layer="live"))
    assert [row.passed for row in report.orderBy("check_no").collect()] == [
        True,
        True,
        False,
    ]
    assert (
        as_multiset(
            with_empty_catalog(warehouse).read(layout.Table("live", "fact_sales"))
        )
        == first["gold.fact_sales"]
    )


def test_cli_refreshes_merges_and_queries(spark, warehouse, delivery, tmp_path, capsys):
    cli.main(
        [
            "refresh",
            warehouse.root,
            str(delivery),
            "--prefix",
            "shop_",
            "--as-of",
            "2025-01-01",
        ]
    )
    assert "every line finds both dimensions" in capsys.readouterr().out

    delta_rows = {
        schemas.CUSTOMER_DELTA: (8, "CU8", "Bo", "Sample", "M", "M", date(2025, 2, 1)),
        schemas.PRODUCT_DELTA: (3, "AB-CD-P9", "Tarp", 4, "T", datetime(2025, 2, 1)),
        schemas.SALES_DELTA: ("SO1", "P9", 7, "2025-02-02", None, None, 30, 3, 10),
    }
    for name, row in delta_rows.items():
        make_source_df(name, row).write.parquet(f"{tmp_path}/later/{name}.parquet")
    cli.main(
        ["merge", warehouse.root, f"{tmp_path}/later", "spring", "--prefix", "night_"]
    )

    query = """SELECT order_number, first_name, product_name, sales_amount FROM desk_gold.fact_sales
        JOIN desk_gold.dim_customers USING (customer_key) JOIN desk_gold.dim_products USING (product_key)"""
    cli.main(
        [
            "--output",
            f"{tmp_path}/answer",
            "sql",
            query,
            "--root",
            warehouse.root,
            "--prefix",
            "desk_",
        ]
    )
    assert as_multiset(spark.read.parquet(f"{tmp_path}/answer")) == as_multiset(
        [("SO1", "Ada", "Tarp", 30), ("SO2", "Bo", "Tarp", 10)]
    )

    capsys.readouterr()
    cli.main(["views", warehouse.root, "--prefix", "desk_"])
    assert re.search(r"dim_customers *\|2 ", capsys.readouterr().out)
    cli.main(["replaced", warehouse.root, "--prefix", "desk_", "--days", "0"])
    assert "gold/fact_sales/" in capsys.readouterr().out
    cli.main(["compact", warehouse.root, "audit", "load_log", "--prefix", "desk_"])
    assert capsys.readouterr().out.count(".parquet") == 1
    cli.main(["tables", warehouse.root, "--prefix", "desk_"])
    assert "fact_sales" in capsys.readouterr().out


def test_cli_reconciles_line_counts(warehouse, delivery):
    (delivery / f"{schemas.LOCATIONS}_00002.csv").write_bytes(
        b"cid,cntry\r\n\r\n \ncid,cntry\n\n,"
    )
    cli.main(["reconcile", warehouse.root, str(delivery), "--prefix", warehouse.prefix])
    reconciliation = warehouse.read(layout.FILE_RECONCILIATION).filter(
        f"extract_name = '{schemas.LOCATIONS}'"
    )
    counts = reconciliation.drop("extract_name", "dwh_file")
    assert as_multiset(counts) == as_multiset(
        [("cid,cntry", 2, 0, 0, 1, 0), ("cid,cntry", 6, 2, 1, 3, 1)]
    )


def test_cli_quarantines_malformed_lines(spark, warehouse, delivery):
    cli.main(
        ["quarantine", warehouse.root, str(delivery), "--prefix", warehouse.prefix]
    )
    assert as_multiset(
        warehouse.read(layout.REJECTED_LINES).drop("file_name")
    ) == as_multiset([(4, schemas.SALES, "field_count", None, "END")])


def test_bronze_load_finds_extracts_by_source_system_and_accepts_iso_sales_dates(
    warehouse, tmp_path
):
    files = {
        "from_crm/sales_details.csv": "SO1,P1,7,2024-02-01,0000-00-00,,20,2,10",
        "erp/PX_CAT_G1V2.txt": "AB_CD,Shelter,Tents,Yes",
    }
    for name, line in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(f"header\n{line}\n")
    with LoadRun(warehouse) as run:
        load = load_bronze(
            run, get_extract_patterns(str(tmp_path)), Dialect(integer_sales_dates=False)
        )
    bad_line_counts = {
        entry.table_name: entry.bad_lines
        for entry in load.outcomes
        if entry.status == "SUCCESS"
    }
    assert bad_line_counts == {schemas.SALES: 0, schemas.CATEGORIES: 0}
    assert warehouse.read(layout.BRONZE[schemas.SALES]).first()[3:6] == (
        date(2024, 2, 1),
        None,
        None,
    )


def test_cli_runs_a_job(odd_folder, capsys):
    cli.main(["job", "value_domain", odd_folder])
    assert "Germany" in capsys.readouterr().out


def test_missing_extract_is_logged_and_blocks_downstream_layers(warehouse, delivery):
    (delivery / f"{schemas.LOCATIONS}_00001.csv").unlink()
    with pytest.raises(SystemExit, match=schemas.LOCATIONS):
        cli.main(
            ["refresh", warehouse.root, str(delivery), "--prefix", warehouse.prefix]
        )
    assert as_multiset(warehouse.read(layout.LOAD_LOG).select("status")) == {
        ("SUCCESS",): 5,
        ("FAILED",): 1,
        ("INFO",): 1,
    }
    assert list_tables(warehouse, "silver", "gold") == []


def test_interrupted_load_exposes_no_partial_writes_and_resumes_from_storage(
    spark, warehouse, odd_folder
):
    def run_load(session, stop_during=None):
        bronze = make_parquet_reader(spark, odd_folder)
        return resume_load(
            session,
            bronze,
            "night",
            AS_OF,
            LOAD_TIME,
            must_stop=lambda step: step == stop_during,
        )

    first, second, third, fourth = (with_empty_catalog(warehouse) for _ in range(4))
    with pytest.raises(LoadStopped):
        run_load(first, stop_during="silver_sales")
    committed_files = {
        table: get_table_files(first, table)
        for table in list_tables(first, "silver", "gold")
    }
    assert set(committed_files) == {STEPS[0].table, STEPS[1].table}

    with pytest.raises(LoadStopped):
        run_load(second, stop_during="fact_sales")
    assert list_tables(second, "gold") == []
    runs = load_progress(second, "night").orderBy("step_no").select("finished_in_run")
    assert [run for (run,) in runs.collect()] == [1, 1, 2, 2, 2, 2, 2, 2, None]

    assert run_load(third) == ["fact_sales"]
    assert run_load(fourth) == []
    assert as_multiset(read_star(fourth).described_sales()) == as_multiset(
        read_star(third).described_sales()
    )
    assert {
        table: get_table_files(third, table) for table in committed_files
    } == committed_files
    assert len(list_tables(third, "silver", "gold")) == len(STEPS)
    attempts = (
        third.read(layout.LOAD_LOG)
        .filter(f"table_name = '{schemas.SALES}'")
        .select("run_no", "status")
    )
    assert as_multiset(attempts) == as_multiset([(1, "FAILED"), (2, "SUCCESS")])


def test_completed_steps_are_logged_while_load_is_running(spark, warehouse, odd_folder):
    log_entries = []

    def capture_log_and_check_stop(step):
        log_entries[:] = (
            warehouse.read(layout.LOAD_LOG)
            .select("run_no", "table_name", "status")
            .collect()
        )
        return step == "silver_products"

    with pytest.raises(LoadStopped):
        resume_load(
            warehouse,
            make_parquet_reader(spark, odd_folder),
            "night",
            must_stop=capture_log_and_check_stop,
        )
    assert log_entries == [(1, schemas.CUSTOMERS, "SUCCESS")]
