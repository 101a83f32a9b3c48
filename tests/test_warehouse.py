"""Tests for warehouse tables: read consistency during and after writes, and load logging."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from starsmelt import Warehouse
from starsmelt.layout import BY_DELIVERY, LOAD_LOG, Table, partition_by_quarter
from starsmelt.scratch import materialize, require_shared_storage, get_checkpoint_dir
from starsmelt.sources import tables
from starsmelt.sources.compaction import compact_table
from starsmelt.sources.deliveries import file_under_delivery, mark_applied, was_applied
from starsmelt.sources.load_log import LoadRun, logged_load
from starsmelt.sources.retention import find_unreferenced_folders
from tests.helpers import (
    as_multiset,
    fail_once,
    get_table_files,
    get_query_plan,
    table,
    with_empty_catalog,
)

WINTER = date(2024, 1, 5)
SUMMER = date(2024, 7, 5)
ROWS = [(1, WINTER), (2, SUMMER), (2, SUMMER), (None, None)]
PLAIN = Table("silver", "orders")
PARTITIONED = Table("silver", "orders", partition_by_quarter("day"))
COPY_TABLE = Table("gold", "orders")


def make_orders_df(*rows):
    return table("id int, day date", rows)


def make_failing_df(spark):
    ids_df = spark.range(100, numPartitions=4)
    return ids_df.selectExpr(
        "int(IF(id = 99, raise_error('lost'), id)) AS id", "current_date() AS day"
    )


@pytest.fixture(params=[PLAIN, PARTITIONED], ids=["plain", "partitioned"])
def stored(request, warehouse):
    warehouse.full_refresh(request.param, make_orders_df(*ROWS))
    return request.param


@pytest.mark.parametrize(
    "write", [Warehouse.full_refresh, Warehouse.rewrite, Warehouse.append_rows]
)
def test_failed_write_preserves_existing_rows(spark, warehouse, stored, write):
    with pytest.raises(PySparkException, match="lost"):
        write(warehouse, stored, make_failing_df(spark))
    spark.catalog.refreshTable(warehouse.sql_name(stored))
    assert as_multiset(warehouse.read(stored)) == as_multiset(ROWS)


def test_publish_exposes_staged_tables_together_and_retains_old_files(
    spark, warehouse, stored
):
    old_files = get_table_files(warehouse, stored)
    orders_draft = warehouse.stage(stored, warehouse.read(stored).filter("id = 1"))
    copy_draft = warehouse.stage(COPY_TABLE, warehouse.read_draft(orders_draft))
    assert not warehouse.has(COPY_TABLE) and warehouse.read(stored).count() == 4

    warehouse.publish(orders_draft, copy_draft)
    assert (
        as_multiset(warehouse.read(stored))
        == as_multiset(warehouse.read(COPY_TABLE))
        == as_multiset([(1, WINTER)])
    )
    assert as_multiset(spark.read.parquet(*old_files)) == as_multiset(ROWS)
    assert [
        entry.name for entry in spark.catalog.listTables(f"{warehouse.prefix}silver")
    ] == ["orders"]


@pytest.mark.parametrize("renames_done", [1, 3])
def test_failed_swap_rolls_back_all_table_renames(warehouse, renames_done):
    warehouse.publish(
        *[
            warehouse.stage(target, make_orders_df(*ROWS))
            for target in (PLAIN, COPY_TABLE)
        ]
    )
    drafts = [
        warehouse.stage(target, make_orders_df()) for target in (PLAIN, COPY_TABLE)
    ]
    fail_once(warehouse, "_rename", after=renames_done)
    with pytest.raises(OSError, match="power cut"):
        warehouse.publish(*drafts)
    assert (
        as_multiset(warehouse.read(PLAIN))
        == as_multiset(warehouse.read(COPY_TABLE))
        == as_multiset(ROWS)
    )
    assert warehouse.table_names("silver") == ["orders"]


def test_append_resolves_columns_by_name_keeps_files_and_rejects_schema_mismatches(
    warehouse, stored
):
    files_before = get_table_files(warehouse, stored)
    warehouse.append_rows(stored, table("day date, id int", [(WINTER, 7)]))
    for mismatched_schema in (
        "id bigint, day date",
        "day date",
        "id int, day date, extra int",
    ):
        with pytest.raises(ValueError, match="don't fit"):
            warehouse.append_rows(stored, table(mismatched_schema, [(None,)]))
    assert as_multiset(warehouse.read(stored)) == as_multiset([*ROWS, (7, WINTER)])
    assert files_before < get_table_files(warehouse, stored)


def test_append_rejects_rows_missing_partition_source_column(warehouse, stored):
    with pytest.raises(ValueError, match="don't fit"):
        warehouse.append_rows(stored, table("id int", [(8,)]))


def test_delete_update_and_cast(warehouse, stored):
    assert tables.delete_rows(warehouse, stored, col("id") == 2) == 2
    tables.update_rows(
        warehouse,
        stored,
        [(col("id") == 1, {"day": SUMMER}), (col("day") == SUMMER, {"id": 5})],
    )
    tables.cast_table_columns(warehouse, stored, {"id": LongType()})
    assert as_multiset(warehouse.read(stored)) == as_multiset(
        [(5, SUMMER), (None, None)]
    )
    assert warehouse.read(stored).dtypes == [("id", "bigint"), ("day", "date")]

    files_before = get_table_files(warehouse, stored)
    assert tables.delete_rows(warehouse, stored, col("id") == 2) == 0
    tables.cast_table_columns(warehouse, stored, {"id": LongType()})
    assert get_table_files(warehouse, stored) == files_before


def test_update_rewrites_only_affected_partitions_and_read_prunes_partitions(warehouse):
    files_before = set(
        warehouse.full_refresh(PARTITIONED, make_orders_df(*ROWS)).inputFiles()
    )
    tables.update_rows(warehouse, PARTITIONED, [(col("id") == 1, {"id": 5})])
    unchanged_partitions = {
        file.split("/")[-2]
        for file in files_before & get_table_files(warehouse, PARTITIONED)
    }
    assert unchanged_partitions == {"dwh_quarter=0", "dwh_quarter=20243"}
    q1_df = warehouse.read(PARTITIONED, [20241])
    assert as_multiset(q1_df) == as_multiset(
        [(5, WINTER)]
    ) and "PartitionFilters" in get_query_plan(q1_df)


def test_empty_tables_keep_schema_and_appear_in_row_counts(warehouse):
    assert tables.count_table_rows(warehouse, "silver").collect() == []
    assert (
        warehouse.full_refresh(PARTITIONED, make_orders_df()).dtypes
        == make_orders_df().dtypes
    )
    assert as_multiset(tables.count_table_rows(warehouse, "silver")) == as_multiset(
        [("orders", 0)]
    )
    with pytest.raises(AnalysisException, match="gold`.`orders"):
        warehouse.read(COPY_TABLE)


def test_views_reflect_base_table_changes(warehouse, stored):
    ids_view = Table("gold", "ids")
    warehouse.publish_view(
        ids_view, f"SELECT id FROM {warehouse.sql_name(stored)} WHERE day IS NOT NULL"
    )
    assert warehouse.read(ids_view).count() == 3
    warehouse.append_rows(stored, make_orders_df((7, WINTER)))
    assert as_multiset(warehouse.read(ids_view)) == as_multiset(
        [(1,), (2,), (2,), (7,)]
    )
    warehouse.full_refresh(stored, make_orders_df())
    assert warehouse.read(ids_view).isEmpty()

    warehouse.full_refresh(stored, make_orders_df(*ROWS).drop("id"))
    reopened_warehouse = with_empty_catalog(warehouse)
    assert reopened_warehouse.read(stored).count() == 4 and not reopened_warehouse.has(
        ids_view
    )


def test_supports_relative_root_with_special_characters(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    warehouse = with_empty_catalog(Warehouse(spark, "the team's 100% root"))
    warehouse.full_refresh(PARTITIONED, make_orders_df(*ROWS))
    tables.delete_rows(warehouse, PARTITIONED, col("day") > WINTER)
    tables.update_rows(warehouse, PARTITIONED, [(col("id") == 1, {"id": 5})])
    assert as_multiset(warehouse.read(PARTITIONED)) == as_multiset(
        [(5, WINTER), (None, None)]
    )
    assert (tmp_path / "the team's 100% root" / "silver" / "orders").is_dir()


def test_delivery_writes_are_idempotent(warehouse):
    reject_table = Table("reject", "orders", BY_DELIVERY)
    delivery_names = ["2025/Q1 = 'spring'", "2025%2FQ1"]
    for name in delivery_names * 2:
        file_under_delivery(warehouse, reject_table, make_orders_df((1, WINTER)), name)
    assert as_multiset(warehouse.read(reject_table)) == as_multiset(
        [(1, WINTER, name) for name in delivery_names]
    )


def test_applied_delivery_markers_persist_until_full_refresh(warehouse, stored):
    mark_applied(warehouse, stored, "spring's key accounts")
    tables.cast_table_columns(warehouse, stored, {"id": LongType()})
    assert was_applied(warehouse, stored, "spring's key accounts") and not was_applied(
        warehouse, stored, "summer"
    )
    warehouse.full_refresh(stored, make_orders_df())
    assert not was_applied(warehouse, stored, "spring's key accounts")


def test_folder_is_unreferenced_only_when_none_of_its_partitions_is_in_use(warehouse):
    def list_unreferenced(**min_age):
        return [
            row.folder
            for row in find_unreferenced_folders(
                warehouse, timedelta(**min_age)
            ).collect()
        ]

    initial_draft = warehouse.stage(PARTITIONED, make_orders_df(*ROWS))
    warehouse.publish(initial_draft)
    tables.delete_rows(warehouse, PARTITIONED, col("id") == 1)
    assert initial_draft.folder not in list_unreferenced(days=0)
    warehouse.full_refresh(PARTITIONED, make_orders_df())
    assert (
        initial_draft.folder in list_unreferenced(days=0)
        and len(list_unreferenced(days=0)) == 2
    )
    assert (
        list_unreferenced(hours=1) == []
        and find_unreferenced_folders(
            with_empty_catalog(warehouse), timedelta(0)
        ).count()
        == 2
    )


def test_load_log_records_outcomes_and_persists_across_runs_and_catalog_resets(
    spark, warehouse
):
    with LoadRun(warehouse) as run:
        logged_load(run, PLAIN, lambda: make_orders_df(*ROWS))
    with LoadRun(with_empty_catalog(warehouse)) as run:
        assert "lost" in logged_load(run, PLAIN, lambda: make_failing_df(spark)).message
        logged_load(
            run, Table("silver", "nothing"), lambda: make_orders_df().filter("false")
        )
    assert as_multiset(
        tables.scan_table(
            run.warehouse, LOAD_LOG, ["run_no", "table_name", "status", "rows_loaded"]
        )
    ) == as_multiset(
        [
            (1, "orders", "SUCCESS", 4),
            (1, "TOTAL_EXECUTION", "INFO", 4),
            (2, "orders", "FAILED", None),
            (2, "nothing", "SUCCESS", 0),
            (2, "TOTAL_EXECUTION", "INFO", 0),
        ]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(make_orders_df(*ROWS), "orders").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cluster_rejects_relative_paths_and_warns_on_local_paths(spark):
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"), _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(ValueError, match="relative"):
        Warehouse(cluster_session, "warehouse")
    with pytest.warns(UserWarning, match="every machine"):
        require_shared_storage(cluster_session, "file:/data/scratch")


def test_new_session_resumes_from_last_published_state(warehouse, stored):
    tables.delete_rows(with_empty_catalog(warehouse), stored, col("id") == 1)
    mark_applied(with_empty_catalog(warehouse), stored, "spring")
    with_empty_catalog(warehouse).append_rows(
        stored, make_orders_df((7, WINTER), (8, SUMMER))
    )
    with_empty_catalog(warehouse).stage(stored, make_orders_df())

    reopened_warehouse = with_empty_catalog(warehouse)
    assert reopened_warehouse.find("silver", "orders") == stored and was_applied(
        reopened_warehouse, stored, "spring"
    )
    assert as_multiset(reopened_warehouse.read(stored)) == as_multiset(
        [*ROWS[1:], (7, WINTER), (8, SUMMER)]
    )
    with pytest.raises(LookupError, match="gold.orders"):
        reopened_warehouse.require(stored, COPY_TABLE)


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(warehouse):
    warehouse.full_refresh(PARTITIONED, make_orders_df(*ROWS).coalesce(1))
    warehouse.append_rows(PARTITIONED, make_orders_df(*[(7, WINTER)] * 8))
    expected_rows = as_multiset(warehouse.read(PARTITIONED))
    files_before = get_table_files(warehouse, PARTITIONED)
    compact_table(warehouse, PARTITIONED, target_bytes=100)
    assert get_table_files(warehouse, PARTITIONED) == files_before

    compact_table(warehouse, PARTITIONED)
    files_after = get_table_files(warehouse, PARTITIONED)
    assert (
        len(files_after) == 3
        and len(files_after & files_before) == 2
        and as_multiset(warehouse.read(PARTITIONED)) == expected_rows
    )
    compact_table(warehouse, PARTITIONED)
    assert get_table_files(warehouse, PARTITIONED) == files_after
