"""Joins for warehouse loads. Null keys never match, and duplicate keys on the right side cause fan-out.

``on`` is a shared column name or a (left, right) pair of column names. All of these joins broadcast a small
right side and otherwise salt hot keys. ``unique`` declares that the join key is unique on the right, which
skips hot key detection for that side.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from starsmelt.operators.skew import JoinColumns, balanced_join, hot_keys


class KeyLookup(NamedTuple):
    """A dimension lookup that joins a fact's ``column`` to ``natural_key`` and selects the ``wanted`` columns."""

    column: str
    dimension: DataFrame
    natural_key: str
    wanted: Sequence[str]


def enrich(
    df: DataFrame, lookup: DataFrame, on: JoinColumns, *, unique: bool = False
) -> DataFrame:
    """Left join ``lookup`` to add its non-key columns; unmatched rows get nulls."""
    return balanced_join(df, lookup, on, "left", unique=unique)


def enrich_from_sources(
    master: DataFrame,
    sources: Iterable[tuple[DataFrame, JoinColumns]],
    *,
    unique: bool = False,
) -> DataFrame:
    """Left join each secondary source to ``master``. Source rows without a match are ignored."""
    joined = master
    get_hot_keys = cache(partial(hot_keys, master))
    for source, on in sources:
        joined = balanced_join(joined, source, on, "left", get_hot_keys, unique=unique)
    return joined


def resolve_keys(fact: DataFrame, lookups: Sequence[KeyLookup]) -> DataFrame:
    """Replace natural keys with surrogate keys, or with null where the dimension has no match."""
    sources = [
        (dimension.selectExpr(f"{key} AS {column}", *output_columns), column)
        for column, dimension, key, output_columns in lookups
    ]
    return enrich_from_sources(fact, sources).drop(
        *[lookup.column for lookup in lookups]
    )


def get_matched_rows(df: DataFrame, other: DataFrame, on: JoinColumns) -> DataFrame:
    """Return rows with a match in ``other`` (semi join). Multiple matches don't duplicate a row."""
    return balanced_join(df, other, on, "semi")


def find_orphan_rows(
    fact: DataFrame, dimension: DataFrame, on: JoinColumns
) -> DataFrame:
    """Return rows with no match in ``dimension`` (anti join), including rows with a null key."""
    return balanced_join(fact, dimension, on, "anti")


def flag_matches(
    df: DataFrame, flags: Mapping[str, tuple[DataFrame, JoinColumns]]
) -> DataFrame:
    """Add one boolean column per lookup table marking the rows that match it. No rows are dropped or duplicated."""
    lookups = [
        (
            other.select(on if isinstance(on, str) else on[1])
            .distinct()
            .withColumn(flag, lit(True)),
            on,
        )
        for flag, (other, on) in flags.items()
    ]
    return enrich_from_sources(df, lookups).withColumns(
        {flag: isnotnull(flag) for flag in flags}
    )
