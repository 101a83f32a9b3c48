"""Archive extract files as a table with one row per line: ``file_name, line_no, extract_name, line_text``.

This allows a delivery to be audited line by line and reloaded after the source files are deleted.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from starsmelt import schemas
from starsmelt.operators.frames import union_all
from starsmelt.operators.ordering import add_running_values
from starsmelt.sources.delimited import CSV, LINE, Dialect, bad_lines
from starsmelt.sources.folder import make_folder

MAX_LINES_PER_PART = 1_000_000
# Path-safe identifier for an archived file, whose name may contain any character.
FILE_NAME_HASH_SQL = "md5(file_name)"


def archive_files(spark: SparkSession, extract_paths: Mapping[str, str]) -> DataFrame:
    """Read each extract's files into archive rows. Each path may be a file, folder or glob pattern."""
    lines_df = union_all(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            lit(extract_name).alias("extract_name"),
            col("value").alias(LINE),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "_place"
            ),
        )
        for extract_name, path in extract_paths.items()
    )
    return add_running_values(
        lines_df, ["file_name"], ["_place"], position="line_no"
    ).select(*schemas.ARCHIVE.names)


def get_data_lines(archive_df: DataFrame, extract_names: Iterable[str]) -> DataFrame:
    """Return the archived lines of the given extracts, excluding each file's header."""
    return archive_df.filter(col("extract_name").isin(*extract_names)).filter(
        "line_no > 1"
    )


def restore_extracts(
    archive_df: DataFrame,
    extract_names: Iterable[str],
    output_path: str,
    part_lines: int = MAX_LINES_PER_PART,
) -> dict[str, str]:
    """Restore extracts as text files under the new folder ``output_path`` and return each extract's folder.

    Files longer than ``part_lines`` lines are split for parallelism, with the header repeated in each part.
    """
    folders = {
        extract_name: f"{output_path}/extract_name={extract_name}"
        for extract_name in extract_names
    }
    partition_cols = ["extract_name", "file", "part"]
    lines_df = archive_df.filter(col("extract_name").isin(*folders)).selectExpr(
        "extract_name",
        f"{FILE_NAME_HASH_SQL} AS file",
        f"(line_no - 1) div {part_lines} AS part",
        "line_no",
        LINE,
    )
    header = expr(f"max(IF(line_no = 1, {LINE}, '')) AS {LINE}")
    parts = expr("collect_set(part) AS parts")
    headers_df = (
        lines_df.groupBy(*partition_cols[:2])
        .agg(header, parts)
        .selectExpr(*partition_cols[:2], "explode(parts)", "1L", LINE)
    )
    sorted_df = (
        lines_df.filter("line_no > 1")
        .union(headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    sorted_df.select(*partition_cols, LINE).write.partitionBy(*partition_cols).text(
        output_path
    )
    for folder in folders.values():
        make_folder(archive_df.sparkSession, folder)
    return folders


def extract_file_name_hash(path_col: str) -> Column:
    """Extract the original file's name hash (``FILE_NAME_HASH_SQL``) from a column of restored file paths."""
    return regexp_extract(path_col, r"/file=(\w+)/part=\d+/[^/]*$", 1)


def find_malformed_lines(
    archive_df: DataFrame,
    extract_schemas: Mapping[str, StructType],
    dialect: Dialect = CSV,
) -> DataFrame:
    """Return the lines that don't match their extract's schema, with the file name, line number and reason."""
    malformed_df = union_all(
        bad_lines(get_data_lines(archive_df, [name]), schema, dialect)
        for name, schema in extract_schemas.items()
    )
    return malformed_df.select(
        "file_name", "line_no", "extract_name", "reason", "column_name", LINE
    )
