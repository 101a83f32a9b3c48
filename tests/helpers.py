"""Helpers for building test DataFrames and comparing results."""

import io
import itertools
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsmelt import Warehouse, schemas


def table(schema, rows):
    """Create a DataFrame from tuples, padding short tuples with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_source_df(name, *rows):
    """Create a DataFrame with the schema of the named source table."""
    return table(schemas.SOURCES[name], rows)


def as_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def connect_duckdb(folder):
    """Open an in-memory DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for name in schemas.SOURCES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def with_empty_catalog(warehouse):
    """Simulate a new session without a metastore: the same warehouse files, but no catalog entries."""
    return Warehouse(
        warehouse.spark, warehouse.root, prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


def get_table_files(warehouse, target_table):
    return set(warehouse.read(target_table).inputFiles())


def fail_once(warehouse, method_name, *, after=0, when_done=False):
    """Make a warehouse method fail once after ``after`` calls. With ``when_done``, it runs before raising."""
    original_method = getattr(warehouse, method_name)
    call_counter = itertools.count()

    def flaky_method(*args):
        if next(call_counter) != after:
            return original_method(*args)
        if when_done:
            original_method(*args)
        raise OSError("power cut")

    setattr(warehouse, method_name, flaky_method)


@contextmanager
def stored_plans():
    """Capture the physical plan of each DataFrame written to files or tables within the block."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("parquet", "text", "insertInto"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_capture(getattr(DataFrameWriter, method_name)),
            )
        yield plans


def get_shuffle_write_bytes(spark):
    """Return the cumulative shuffle bytes written by this local session."""
    executor = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor.metricRegistry().counter("shuffleBytesWritten").getCount()
