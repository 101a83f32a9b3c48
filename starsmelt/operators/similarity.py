"""Fuzzy-match strings within edit distance 1, without comparing every pair in a block."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from starsmelt.operators.skew import balanced_join, hot_keys
from starsmelt.scratch import materialize


def _find_candidate_pairs(records_df: DataFrame) -> DataFrame:
    """Return pairs of spellings ``a`` and ``b`` that may be one edit apart, plus a self-pair per duplicate spelling.

    Uses symmetric deletion: each spelling is hashed unchanged (``cut`` 0) and with one character deleted, once per
    run of equal characters. For a substitution, both spellings share a deletion variant; for an insertion, one equals
    a deletion variant of the other. Only similar spellings are joined, and each appears once per hash, even in a
    block that holds most of the table.
    """
    spellings_df = records_df.groupBy("spelling", "block", "text").count()
    self_pairs_df = spellings_df.filter(col("count") > 1).select("spelling", "spelling")

    variants_df = spellings_df.withColumn(
        "cut", explode(sequence(lit(0), length("text")))
    )
    variants_df = variants_df.filter(
        "cut = 0 OR substring(text, cut, 1) <> substring(text, cut + 1, 1)"
    )
    variant = when(col("cut") == 0, col("text")).otherwise(
        overlay("text", lit(""), "cut", 1)
    )
    hashed_df = variants_df.select(xxhash64("block", variant), "spelling", "cut")
    # Spark underestimates the size of exploded rows, so hint a sort-merge join to prevent a broadcast.
    joined_df = hashed_df.toDF("rest", "a", "cut_a").join(
        hashed_df.toDF("rest", "b", "cut_b").hint("merge"), "rest"
    )
    is_insertion = (col("cut_a") == 0) & (col("cut_b") > 0)
    is_substitution = (least("cut_a", "cut_b") > 0) & (col("a") < col("b"))
    return (
        joined_df.filter(is_insertion | is_substitution)
        .select("a", "b")
        .union(self_pairs_df)
        .distinct()
    )


def find_fuzzy_matches(
    df: DataFrame, entity_key: str, blocking_key: str, text: str
) -> DataFrame:
    """Find all entity pairs with the same ``blocking_key`` whose ``text`` differs by at most one code point.

    Returns ``entity_a`` < ``entity_b`` and the minimum edit ``distance`` between their rows. Hashes only
    generate candidates; matches are verified against the original strings.
    """
    records_df = (
        df.select(entity_key, blocking_key, text)
        .toDF("entity", "block", "text")
        .dropna()
        .distinct()
    )
    records_df = materialize(
        records_df.withColumn("spelling", xxhash64("block", "text")), "records"
    )
    pairs_df = materialize(_find_candidate_pairs(records_df), "spellings")
    get_salts = partial(hot_keys, pairs_df)
    lookup_df = records_df.select("spelling", struct("entity", "block", "text"))
    for side in ("a", "b"):
        pairs_df = balanced_join(
            pairs_df, lookup_df.toDF(side, f"record_{side}"), side, "inner", get_salts
        )

    a, b = col("record_a"), col("record_b")
    distances_df = pairs_df.filter(
        (a["entity"] != b["entity"]) & (a["block"] == b["block"])
    ).select(
        least(a["entity"], b["entity"]).alias("entity_a"),
        greatest(a["entity"], b["entity"]).alias("entity_b"),
        levenshtein(a["text"], b["text"], threshold=1).alias("distance"),
    )
    matches_df = distances_df.filter(col("distance").between(0, 1))
    return matches_df.groupBy("entity_a", "entity_b").agg(
        F.min("distance").alias("distance")
    )
