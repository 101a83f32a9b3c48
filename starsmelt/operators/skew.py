"""An equi-join that handles key skew on either side.

A right side within the session's broadcast threshold needs no shuffle, so skew can't arise. Above the threshold,
hot keys are detected by sampling. Their rows are salted across several tasks, and matching rows on the other side
are replicated for each salt. Sampling only affects partitioning, never the join result.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    StructType,
    VariantType,
)

from starsmelt.concurrency import run_concurrently
from starsmelt.functions.constants import lookup_value


class SaltSpec(NamedTuple):
    """A hot key's salt count (``tasks``) and whether it is concentrated in a few input partitions (``crowded``)."""

    tasks: int
    crowded: bool


JoinColumns = str | tuple[str, str]
Salts = Mapping[object, SaltSpec]

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"
_RIGHT_KEY = "_right_key"
_FILTERING_JOINS = ("semi", "anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> Salts:
    """Return a ``SaltSpec`` for each key that would fill over half a shuffle partition, based on a sample.

    There are fewer than ``2 * partitions`` such keys, so all are found. A key is ``crowded`` if its rows from a single
    input partition would overfill a shuffle partition. ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    partitions = partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = (
        df.select(col(key).alias("value"))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .withColumn("partition", spark_partition_id())
        .rollup("value", "partition")
        .count()
        .orderBy(desc("count"))
        .take(4 * partitions + 1)
    )
    # The largest count is the rollup's grand total, and rows with a null partition are per-key subtotals.
    total = max((count for _, _, count in counts), default=0)
    counts = [
        (value, partition, count)
        for value, partition, count in counts
        if count >= MIN_SAMPLED_ROWS
    ]
    crowded_keys = {
        value
        for value, partition, count in counts
        if partition is not None and partitions * count > total
    }
    salts = {
        value: SaltSpec(
            math.ceil(2 * partitions * count / total), value in crowded_keys
        )
        for value, partition, count in counts
        if partition is None and value is not None
    }
    return {value: spec for value, spec in salts.items() if spec.tasks > 1}


def _salt_count(key: str, salts: Salts) -> Column:
    return lookup_value(
        col(key), {value: spec.tasks for value, spec in salts.items()}, default=1
    )


def _is_deterministic_type(kind: DataType) -> bool:
    """Return whether a type is stable across task retries. Float sums and collected lists depend on row order."""
    if isinstance(kind, StructType):
        return all(_is_deterministic_type(field.dataType) for field in kind)
    return isinstance(kind, AtomicType) and not isinstance(
        kind, (DoubleType, FloatType, VariantType)
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a 32-bit hash of the columns with deterministic types and unambiguous names."""
    names = [name.lower() for name in df.columns]
    hash_fields = [
        field
        for field in df.schema
        if _is_deterministic_type(field.dataType)
        and names.count(field.name.lower()) == 1
    ]
    return F.hash(
        lit(0), *(f"`{field.name.replace('`', '``')}`" for field in hash_fields)
    ).cast("long")


def _assign_salt(df: DataFrame, key: str, salts: Salts) -> Column:
    """Return a salt that is deterministic across task retries.

    The salt is derived from the input partition id, so identical rows can be split too. For keys concentrated in a
    few partitions, such as after a shuffle or sort on the key, it also includes a row hash.
    """
    salt_source = spark_partition_id()
    if crowded_keys := [value for value, spec in salts.items() if spec.crowded]:
        salt_source += when(col(key).isin(crowded_keys), _row_hash(df)).otherwise(0)
    return pmod(salt_source, _salt_count(key, salts)).cast("int")


def _explode_salts(key: str, salts: Salts) -> Column:
    return explode(sequence(lit(0), _salt_count(key, salts) - 1)) if salts else lit(0)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    get_salts: Callable[[str], Salts],
    unique: bool,
) -> DataFrame:
    def get_right_salts() -> Salts:
        return {} if unique or how in _FILTERING_JOINS else hot_keys(right, _RIGHT_KEY)

    left_salts, right_salts = run_concurrently(
        left.sparkSession, [partial(get_salts, key), get_right_salts]
    )
    # Null keys never match, so they can take any salt without replicating right rows.
    left_salt = when(isnull(key), spark_partition_id()).otherwise(
        _assign_salt(left, key, left_salts)
    )
    left = left.withColumn(_LEFT_SALT, left_salt).withColumn(
        _RIGHT_SALT, _explode_salts(key, right_salts)
    )
    right = (
        right.filter(isnotnull(_RIGHT_KEY))
        .withColumn(_RIGHT_SALT, _assign_salt(right, _RIGHT_KEY, right_salts))
        .withColumn(_LEFT_SALT, _explode_salts(_RIGHT_KEY, left_salts))
    )
    salt_conditions = [left[salt] == right[salt] for salt in (_LEFT_SALT, _RIGHT_SALT)]
    joined_df = left.join(right, [col(key) == col(_RIGHT_KEY), *salt_conditions], how)
    if how == "left" and right_salts:
        # A replicated left row is known to match under some salt, so drop its unmatched replicas.
        joined_df = joined_df.filter(
            isnotnull(_RIGHT_KEY) | (_salt_count(key, right_salts) == 1)
        )
    return joined_df.drop(_LEFT_SALT, _RIGHT_SALT)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinColumns,
    how: str,
    get_salts: Callable[[str], Salts] | None = None,
    *,
    unique: bool = False,
) -> DataFrame:
    """Run a broadcast or salted join on one column or a (left, right) column pair. Null keys never match.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The result has the left columns, followed for inner and
    left joins by the right columns except the join key. If ``left`` is expensive to compute, such as an earlier join,
    ``get_salts`` can supply a column's ``hot_keys`` from a cheaper table with a similar key distribution. Set
    ``unique`` if the right keys are unique: that side then has no hot keys and isn't sampled.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"Unsupported join type {how!r}.")
    left_key, right_key = (on, on) if isinstance(on, str) else on
    right = right.withColumnRenamed(right_key, _RIGHT_KEY)
    if how in _FILTERING_JOINS:
        right = right.select(_RIGHT_KEY).distinct()
    if fits_broadcast(right):
        return left.join(broadcast(right), col(left_key) == col(_RIGHT_KEY), how).drop(
            _RIGHT_KEY
        )
    return _salted_join(
        left, right, left_key, how, get_salts or partial(hot_keys, left), unique
    ).drop(_RIGHT_KEY)


def balanced_left_join_sql(
    left: DataFrame, key: str, row_number: str, right_query: str, right_key: str
) -> str:
    """Build a salted ``LEFT JOIN`` clause for views, which can't sample for hot keys at query time.

    Hashes of the current hot keys in ``left`` are embedded in the SQL, and their rows are salted by the
    ``row_number`` column. The join result stays correct if the data changes later.
    """
    salts = hot_keys(left.select(xxhash64(key).alias(key)), key)
    if not salts:
        return f"LEFT JOIN ({right_query}) ON {right_key} = {key}"

    def salt_count_sql(column: str) -> str:
        entries = ", ".join(
            f"{key_hash}L, {spec.tasks}" for key_hash, spec in salts.items()
        )
        return f"coalesce(try_element_at(map({entries}), xxhash64({column})), 1)"

    replicated_sql = f"SELECT *, explode(sequence(0, {salt_count_sql(right_key)} - 1)) AS {right_key}_salt FROM ({right_query})"
    return f"LEFT JOIN ({replicated_sql}) ON {right_key} = {key} AND {right_key}_salt = {row_number} % {salt_count_sql(key)}"
