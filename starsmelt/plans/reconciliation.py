"""Load extract files and reconcile each file's line count with the rows loaded."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from starsmelt import layout
from starsmelt.concurrency import run_concurrently
from starsmelt.functions.fields import strip_trailing_cr
from starsmelt.operators.frames import with_label_columns, union_all
from starsmelt.plans.bronze import get_extract_schema
from starsmelt.sources.delimited import (
    BAD_LINE,
    CSV,
    FILE,
    IS_HEADER,
    LINE,
    Dialect,
    mark_headers,
    parse_lines,
    read_lines,
)
from starsmelt.sources.load_log import LoadFailed
from starsmelt.sources.warehouse import StagedTable, Warehouse


def _count_lines_per_file(lines_df: DataFrame) -> DataFrame:
    text = strip_trailing_cr(col(LINE))
    header = strip_trailing_cr(col("header_line"))
    is_body_line = ~col(IS_HEADER)
    return lines_df.groupBy(FILE).agg(
        F.max(when(col(IS_HEADER), text)).alias("header_line"),
        count("*").alias("line_count"),
        count_if(is_body_line & (text == "")).alias("empty_lines"),
        count_if(is_body_line & (text != "") & (text == header)).alias(
            "repeated_headers"
        ),
    )


def load_and_reconcile(
    warehouse: Warehouse, extracts: Mapping[str, str], dialect: Dialect = CSV
) -> DataFrame:
    """Write each extract's typed rows, tagged with their source file, and a per-file reconciliation report.

    The report compares each file's line count with the rows read back from the staged table. If any file fails to
    reconcile, for example because it changed during the load, nothing is published.
    """

    def stage_extract(name: str) -> tuple[StagedTable, DataFrame]:
        lines_df = mark_headers(
            read_lines(warehouse.spark.read, extracts[name]), dialect
        )
        parsed_df = parse_lines(
            lines_df.filter(~col(IS_HEADER)),
            get_extract_schema(name, dialect),
            dialect,
            keep=[FILE],
        )
        staged = warehouse.stage(layout.TRACED[name], parsed_df)
        row_counts = warehouse.read_draft(staged).groupBy(FILE)
        row_counts = row_counts.agg(
            count("*").alias("rows_loaded"), count_if(BAD_LINE).alias("bad_lines")
        )
        return staged, with_label_columns(
            _count_lines_per_file(lines_df).join(row_counts, FILE, "full").fillna(0),
            extract_name=name,
        )

    staged_tables, reports = zip(
        *run_concurrently(
            warehouse.spark, [partial(stage_extract, name) for name in extracts]
        )
    )
    staged_report = warehouse.stage(layout.FILE_RECONCILIATION, union_all(reports))
    expected_line_count = int(dialect.header) + col("empty_lines") + col("rows_loaded")
    if (
        mismatch := warehouse.read_draft(staged_report)
        .filter(col("line_count") != expected_line_count)
        .first()
    ):
        raise LoadFailed(f"The stored rows of {mismatch[FILE]} don't match its lines.")
    warehouse.publish(*staged_tables, staged_report)
    return warehouse.read(layout.FILE_RECONCILIATION)
