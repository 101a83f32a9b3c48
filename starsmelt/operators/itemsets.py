"""Exact, level-wise frequent itemset mining that never holds a large basket in memory.

Two techniques prevent a combinatorial explosion on huge baskets. First, as in Apriori, a candidate is only generated
from two frequent itemsets that differ in their last item. Second, *large* baskets, however many there are, are counted
without being expanded: each candidate is looked up in those that contain its rarest item. Itemsets that occur only in
large baskets must still be generated. If ``n`` baskets contain one, the smallest can generate it, so a large basket
contributes only the items that it shares with ``n - 1`` larger baskets to candidate generation.

An *occurrence* is a row recording that ``basket`` contains the prefix ``stem`` followed by ``item``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from starsmelt.operators.skew import balanced_join
from starsmelt.scratch import materialize

# Baskets with more items than this are large. The threshold only affects the counting strategy, not the results.
LARGE_BASKET_THRESHOLD = 100


def _extend_itemsets_from_lists(occurrences: DataFrame) -> DataFrame:
    """Extend itemsets in regular baskets, whose items per prefix fit in one row. Takes one shuffle instead of two."""
    prefix_groups = occurrences.groupBy("basket", "stem").agg(
        sort_array(collect_list("item")).alias("siblings")
    )
    remaining_items = F.slice("siblings", col("place") + 2, F.size("siblings"))
    return prefix_groups.select(
        "*", posexplode("siblings").alias("place", "first")
    ).select(
        "basket",
        lit(True).alias("is_ordinary"),
        concat("stem", array("first")).alias("stem"),
        explode(remaining_items).alias("item"),
    )


def _extend_itemsets_by_join(occurrences: DataFrame) -> DataFrame:
    """Extend itemsets with a self-join on basket and prefix. Works for baskets of any size."""
    keyed = occurrences.withColumn("family", xxhash64("basket", "stem"))
    other = keyed.select("family", struct(*occurrences.columns).alias("other"))
    is_same_group = (col("basket") == col("other.basket")) & (
        col("stem") == col("other.stem")
    )
    return (
        balanced_join(keyed, other, "family", "inner")
        .filter((col("item") < col("other.item")) & is_same_group)
        .select(
            "basket",
            "is_ordinary",
            concat("stem", array("item")).alias("stem"),
            "other.item",
        )
    )


def _extend_itemsets(occurrences: DataFrame, all_regular: bool) -> DataFrame:
    """Extend each itemset by one item and return the occurrences, with the full itemset in ``items``."""
    extended = _extend_itemsets_from_lists(occurrences.filter("is_ordinary"))
    if not all_regular:
        extended = extended.unionByName(
            _extend_itemsets_by_join(occurrences.filter("NOT is_ordinary"))
        )
    return extended.withColumn("items", concat("stem", array("item")))


def _get_candidate_memberships(large_baskets: DataFrame, min_count: int) -> DataFrame:
    """Return large-basket memberships, excluding each item's ``min_count - 1`` largest baskets."""
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    largest_baskets = large_baskets.withColumn("place", size_rank).filter(
        col("place") < min_count
    )
    return large_baskets.join(largest_baskets, ["basket", "item"], "anti").select(
        "basket", "item"
    )


def _add_large_basket_counts(counts: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Increase each itemset's ``basket_count`` by the number of large baskets that contain all of its items."""
    counts = materialize(counts, "proposed-sets")
    has_all_items = col("count") == F.size("items")
    item_counts = materialize(
        large_baskets.groupBy("item").agg(count("*").alias("holders")), "large-holders"
    )
    candidate_items = balanced_join(
        counts.select("items", explode("items").alias("item")),
        item_counts,
        "item",
        "inner",
    )
    rarest_items = candidate_items.groupBy("items").agg(
        min_by("item", "holders").alias("item"), count("*").alias("count")
    )
    candidate_baskets = balanced_join(
        materialize(rarest_items.filter(has_all_items), "rarest-items"),
        large_baskets,
        "item",
        "inner",
    )
    matched_items = candidate_baskets.select(
        "items", "basket", explode("items").alias("item")
    ).join(large_baskets, ["basket", "item"], "semi")
    matches = (
        matched_items.groupBy("items", "basket")
        .count()
        .filter(has_all_items)
        .select("items", lit(1))
    )
    return (
        counts.union(matches)
        .groupBy("items")
        .agg(F.sum("basket_count").alias("basket_count"))
    )


def frequent_itemsets(
    memberships: DataFrame,
    min_count: int,
    max_size: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> list[DataFrame]:
    """Return the itemsets found in at least ``min_count`` baskets, as one DataFrame per size starting at 1.

    ``memberships`` must hold distinct, non-null (``basket``, ``item``) pairs and is scanned several times. Each
    result has the sorted ``items`` and their ``basket_count``. The list ends at ``max_size``, or after the
    first empty result for a size of two or more.
    """
    is_frequent = col("basket_count") >= min_count
    frequent_items = materialize(
        memberships.groupBy("item")
        .agg(count("*").alias("basket_count"))
        .filter(is_frequent),
        "items",
    )
    itemsets = [frequent_items.select(array("item").alias("items"), "basket_count")]

    basket_sizes = memberships.groupBy("basket").agg(count("*").alias("size"))
    basket_sizes = materialize(
        basket_sizes.filter(col("size") > large_basket_threshold), "large-baskets"
    )
    with_sizes = balanced_join(
        balanced_join(memberships, frequent_items, "item", "semi"),
        basket_sizes,
        "basket",
        "left",
    )
    occurrences = with_sizes.filter(isnull("size")).select(
        "basket", "item", lit(True).alias("is_ordinary")
    )
    large_baskets = (
        None
        if basket_sizes.isEmpty()
        else materialize(with_sizes.filter(isnotnull("size")), "large-memberships")
    )
    if large_baskets is not None:
        occurrences = occurrences.union(
            _get_candidate_memberships(large_baskets, min_count).withColumn(
                "is_ordinary", lit(False)
            )
        )
    occurrences = occurrences.withColumn(
        "stem", array().cast(itemsets[0].schema["items"].dataType)
    )

    for size in range(2, max_size + 1):
        is_read_once = large_baskets is None and size == max_size
        candidates = _extend_itemsets(
            occurrences if is_read_once else materialize(occurrences, "occurrences"),
            large_baskets is None,
        )
        counts = candidates.groupBy("items").agg(
            count_if("is_ordinary").alias("basket_count")
        )
        counts = (
            counts
            if large_baskets is None
            else _add_large_basket_counts(counts, large_baskets)
        )
        frequent = materialize(counts.filter(is_frequent), "itemsets")
        itemsets.append(frequent)
        if size == max_size or frequent.isEmpty():
            break
        # A hash collision only keeps an infrequent itemset for one more iteration, where the support filter prunes it.
        hashed = [
            df.withColumn("set", xxhash64("items")) for df in (candidates, frequent)
        ]
        occurrences = balanced_join(*hashed, "set", "semi").select(*occurrences.columns)
    return itemsets
