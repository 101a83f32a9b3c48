"""Test that streams apply every row exactly once, regardless of where a failure occurs."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starsmelt import layout, schemas
from starsmelt.streaming import customers, sales, sink
from starsmelt.streaming.replay import replay_table
from starsmelt.streaming.sink import build_stream_writer
from tests.helpers import (
    as_multiset,
    fail_once,
    get_table_files,
    get_shuffle_write_bytes,
    make_source_df,
    table,
    with_empty_catalog,
)

NEW_YEAR = date(2024, 1, 1)
LONG_AGO = date(2019, 1, 1)
FIRST_SALE = ("A", "P", 1, 20240101, None, None, 20, 2, 10)
SAME_DAY_SALE = ("B", "P", 1, 20240101, None, None, 10, 1, 10)
LATE_ARRIVING_SALE = ("C", None, 1, 20190101)

# Per stream: the consumer, the write method to fail, and the expected table contents after ingesting the rows above.
STREAMS = {
    "daily totals": (
        sales.keep_daily_sales,
        "add_partitions",
        {layout.DAILY_SALES: [(NEW_YEAR, "P", 3, 50, 5), (LONG_AGO, None, 1, 0, 0)]},
    ),
    "distinct lines": (
        sales.dedupe_sales,
        "append_rows",
        {layout.DISTINCT_SALES: [("A",), ("B",), ("C",)]},
    ),
    "fact": (
        sales.load_fact_sales,
        "add_partitions",
        {layout.STREAMED_FACT: [("A", 7, 9), ("A", 7, 9), ("B", 7, 9), ("C", None, 9)]},
    ),
    "screening": (
        sales.screen_sales,
        "add_partitions",
        {
            layout.ACCEPTED_SALES: [("A",), ("A",), ("B",)],
            layout.QUARANTINED_SALES: [("C",)],
            layout.SALES_VERDICTS: [
                (NEW_YEAR, "ok", 1),
                (NEW_YEAR, "ok", 2),
                (LONG_AGO, "bad_amount", 1),
            ],
        },
    ),
}


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.mark.parametrize(
    "written", [False, True], ids=["before the write", "after the write"]
)
@pytest.mark.parametrize("name", STREAMS)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, warehouse, tmp_path, name, written
):
    consume, write_method, expected = STREAMS[name]
    if consume is sales.load_fact_sales:
        warehouse.full_refresh(
            layout.DIM_PRODUCTS,
            table("product_key bigint, product_number string", [(7, "P")]),
        )
        warehouse.full_refresh(
            layout.DIM_CUSTOMERS,
            table("customer_key bigint, customer_id bigint", [(9, 1)]),
        )
    input_dir = str(tmp_path / "inbox")
    make_source_df(schemas.SALES, FIRST_SALE).write.parquet(input_dir)
    stream = spark.readStream.schema(schemas.BRONZE[schemas.SALES]).parquet(input_dir)
    run_available_now(consume(warehouse, stream))

    make_source_df(
        schemas.SALES, FIRST_SALE, SAME_DAY_SALE, LATE_ARRIVING_SALE
    ).write.mode("append").parquet(input_dir)
    failing_warehouse, restarted_warehouse, reader_warehouse = (
        with_empty_catalog(warehouse) for _ in range(3)
    )
    fail_once(failing_warehouse, write_method, when_done=written)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_available_now(consume(failing_warehouse, stream))
    run_available_now(consume(restarted_warehouse, stream))
    for target, rows in expected.items():
        assert as_multiset(
            [row[: len(rows[0])] for row in reader_warehouse.read(target).collect()]
        ) == as_multiset(rows)


def test_csv_files_with_headers_load_incrementally_into_bronze_and_silver(
    warehouse, tmp_path
):
    def read_amounts(target):
        return as_multiset(warehouse.read(target).select("sls_ord_num", "sls_sales"))

    for i in (1, 2):
        (tmp_path / f"sales_{i}.csv").write_bytes(
            f"header\r\n SO{i},P,1,20240101,0,,,2,5\r\n".encode()
        )
        run_available_now(
            sales.load_sales_files(
                with_empty_catalog(warehouse), f"{tmp_path}/sales_*.csv"
            )
        )
    assert read_amounts(layout.STREAMED_RAW_SALES) == as_multiset(
        [(" SO1", None), (" SO2", None)]
    )
    assert read_amounts(layout.STREAMED_SALES) == as_multiset(
        [("SO1", 10), ("SO2", 10)]
    )


@pytest.mark.parametrize("keys", [(" Z", "A"), ("A", " Z")])
def test_ties_are_broken_by_raw_values_not_arrival_order(warehouse, keys):
    customers_df = make_source_df(
        schemas.CUSTOMERS, *[(1, key, None, None, None, None, NEW_YEAR) for key in keys]
    ).coalesce(1)
    replay_table(
        customers_df,
        lambda stream: customers.keep_latest_customers(
            with_empty_catalog(warehouse), stream
        ),
        2,
    )
    assert as_multiset(
        warehouse.read(layout.CURRENT_CUSTOMERS).select("cst_key", "records_seen")
    ) == as_multiset([("A", 2)])


def test_replay_delivers_each_row_once_across_batches(spark, warehouse):
    batches = {}

    def record_batch(batch_df, batch_id):
        batches[batch_id] = sorted(row.id for row in batch_df.collect())

    target = layout.Table("bronze", "ids")
    replay_table(
        spark.range(5, numPartitions=1),
        lambda stream: build_stream_writer(warehouse, target, stream, record_batch),
        2,
    )
    assert batches == {0: [0, 2, 4], 1: [1, 3]}


@pytest.mark.parametrize(
    ("consume", "target"),
    [
        (sales.dedupe_sales, layout.DISTINCT_SALES),
        (sales.keep_daily_sales, layout.DAILY_SALES),
    ],
)
def test_empty_replay_creates_target_table(warehouse, consume, target):
    replay_table(
        make_source_df(schemas.SALES), lambda stream: consume(warehouse, stream)
    )
    assert warehouse.read(target).isEmpty()


def stream_rows(warehouse, consume, df, input_dir):
    df.write.mode("append").parquet(str(input_dir))
    run_available_now(
        consume(
            warehouse,
            warehouse.spark.readStream.schema(df.schema).parquet(str(input_dir)),
        )
    )


def test_small_batch_writes_only_affected_customers_until_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    def ingest_batch(num_rows, key):
        batch_df = make_source_df(
            schemas.CUSTOMERS, *[(customer_id, key) for customer_id in range(num_rows)]
        )
        stream_rows(
            warehouse, customers.keep_latest_customers, batch_df, tmp_path / "inbox"
        )
        return get_table_files(
            warehouse, layout.get_changelog_table(layout.CURRENT_CUSTOMERS)
        )

    monkeypatch.setattr(sink, "BATCHES_PER_COMPACTION", 3)
    first_files = ingest_batch(500, "A")
    second_files = ingest_batch(10, "B")
    compacted_files = ingest_batch(5, "C")
    _ = ingest_batch(1, "D")
    assert (
        first_files < second_files
        and spark.read.parquet(*second_files - first_files).count() == 10
    )
    assert spark.read.parquet(*compacted_files).count() == 500
    actual = as_multiset(
        with_empty_catalog(warehouse)
        .read(layout.CURRENT_CUSTOMERS)
        .select("cst_key", "records_seen")
    )
    assert actual == {("A", 1): 490, ("B", 2): 5, ("C", 3): 4, ("D", 4): 1}


def test_small_batch_does_not_shuffle_existing_sales(spark, warehouse, tmp_path):
    def measure_shuffle_bytes(order_ids):
        bytes_before = get_shuffle_write_bytes(spark)
        batch_df = make_source_df(
            schemas.SALES, *[(f"SO{i}", "P", i, 20240101) for i in order_ids]
        )
        stream_rows(warehouse, sales.dedupe_sales, batch_df, tmp_path / "inbox")
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(range(40_000)) > 20 * measure_shuffle_bytes(
        range(39_995, 40_005)
    )
    assert warehouse.read(layout.DISTINCT_SALES).count() == 40_005


def test_large_batch_and_existing_sales_are_shuffled_once(
    spark, warehouse, tmp_path, as_if_large
):
    def make_sales_df(order_ids):
        return make_source_df(
            schemas.SALES, *[(f"SO{i}", None, i, 20240101) for i in order_ids]
        )

    def measure_shuffle_bytes(order_ids):
        bytes_before = get_shuffle_write_bytes(spark)
        stream_rows(
            warehouse, sales.dedupe_sales, make_sales_df(order_ids), tmp_path / "inbox"
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    first_bytes = measure_shuffle_bytes(range(20_000))
    second_bytes = measure_shuffle_bytes([*range(19_000, 39_000), 30_000])
    assert second_bytes < 2.5 * first_bytes
    assert as_multiset(warehouse.read(layout.DISTINCT_SALES)) == as_multiset(
        make_sales_df(range(39_000))
    )


def test_resumed_stream_raises_when_target_table_is_missing(warehouse):
    with pytest.raises(LookupError, match="batch 3"):
        sink.append_batch(
            warehouse,
            layout.STREAMED_RAW_SALES,
            make_source_df(schemas.SALES, FIRST_SALE),
            3,
        )
