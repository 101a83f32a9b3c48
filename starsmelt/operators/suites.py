"""Run data quality checks as a single query that scans each table once, however many checks use it.

Every check filters rows, groups them by a value and aggregates the groups. Each row is tagged for every check whose
filter it matches, so all checks share one aggregation, with partial aggregation before the shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from starsmelt.operators.aggregates import total
from starsmelt.operators.frames import union_all

# An assertion passes when it finds no violations. A listing is for manual review and always passes.
ASSERTION, LISTING = "assertion", "listing"


class CheckMetric(NamedTuple):
    """A metric that filters ``table`` by ``chosen``, groups by ``value`` and sums ``findings`` over the groups.

    ``findings`` may reference the group's ``value``, cast to string, and its row ``count``.
    """

    table: DataFrame
    chosen: Column
    value: Column
    findings: Column


class Check(NamedTuple):
    """A named data quality check whose result is the sum of its metrics."""

    table_name: str
    check_name: str
    tallies: Sequence[CheckMetric]
    kind: str = ASSERTION


def count_invalid_rows(df: DataFrame, is_invalid: Column) -> list[CheckMetric]:
    """Count the rows where ``is_invalid`` is true."""
    return [CheckMetric(df, is_invalid, lit(None), col("count"))]


def count_distinct_values(
    df: DataFrame, columns: Sequence[str], predicate: Column | None = None
) -> list[CheckMetric]:
    """Count distinct values, including null, in all rows or only those matching ``predicate``."""
    value = col(columns[0]) if len(columns) == 1 else to_json(struct(*columns))
    return [
        CheckMetric(df, lit(True) if predicate is None else predicate, value, lit(1))
    ]


def count_duplicate_keys(
    df: DataFrame, key: str, *, or_null: bool = False
) -> list[CheckMetric]:
    """Count the keys that occur more than once and, with ``or_null``, the null key even if it occurs once."""
    is_invalid = (col("count") > 1) | (isnull("value") & lit(or_null))
    return [CheckMetric(df, lit(True), col(key), is_invalid.cast("int"))]


def count_extra_rows(df: DataFrame, source_df: DataFrame) -> list[CheckMetric]:
    """Count how many more rows ``df`` has than ``source_df``."""
    return [
        *count_invalid_rows(df, lit(True)),
        CheckMetric(source_df, lit(True), lit(None), -col("count")),
    ]


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, numbered from 1, with its ``result_rows`` and whether it ``passed``.

    Checks share a scan if they were given the same DataFrame object.
    """
    tags_by_df, results = defaultdict(list), []
    for check_no, check in enumerate(checks, start=1):
        metric_exprs = []
        for metric_no, metric in enumerate(check.tallies):
            tag = lit(f"{check_no}.{metric_no}")
            tagged_value = struct(
                tag.alias("tag"), metric.value.cast("string").alias("value")
            )
            tags_by_df[metric.table].append(when(metric.chosen, tagged_value))
            metric_exprs.append(when(col("tag") == tag, metric.findings))
        results.append(
            struct(
                lit(check_no).alias("check_no"),
                lit(check.table_name).alias("table_name"),
                lit(check.check_name).alias("check_name"),
                lit(check.kind).alias("kind"),
                total(coalesce(*metric_exprs)).alias("result_rows"),
            )
        )
    tagged_df = union_all(
        df.select(inline(array(*tags))) for df, tags in tags_by_df.items()
    )
    counts_df = tagged_df.filter(isnotnull("tag")).groupBy("tag", "value").count()
    report_df = counts_df.select(inline(array(*results)))
    return report_df.withColumn(
        "passed", (col("kind") == LISTING) | (col("result_rows") == 0)
    )
