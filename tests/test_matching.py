"""Compare connected components, fuzzy matching and frequent itemsets with brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starsmelt.operators.graph import group_by_shared_value
from starsmelt.operators.itemsets import frequent_itemsets
from starsmelt.operators.similarity import find_fuzzy_matches
from tests.helpers import as_multiset, get_shuffle_write_bytes, table


def test_connected_components_handle_long_chains_and_hubs():
    rng = random.Random(2)
    chain = rng.sample(range(1000), 120)
    edges = [
        (node, f"link{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in range(2000, 2200)] * 2
    edges += [(rng.randrange(3000, 3080), f"v{rng.randrange(80)}") for _ in range(90)]
    edges += [(-1, None), (-2, None), (None, "hub"), (None, "link0")]

    groups = [{node} for node in {node for node, _ in edges} - {None}]
    for value in {value for _, value in edges} - {None}:
        nodes = {node for node, edge_value in edges if edge_value == value}
        merged = set().union(*(group for group in groups if group & nodes))
        groups = [merged, *(group for group in groups if not group & nodes)]

    actual = group_by_shared_value(
        table("id bigint, value string", edges), "id", "value"
    )
    assert as_multiset(actual) == as_multiset(
        [(node, min(group), len(group)) for group in groups for node in group]
    )


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_fuzzy_matching_finds_all_pairs_within_one_edit(as_if_large):
    rng = random.Random(3)
    records = [
        (
            rng.randrange(150),
            rng.choice([1, 1, 1, 2]),
            "".join(rng.choices("ab é𝒜", k=rng.randrange(6))),
        )
        for _ in range(200)
    ]
    records += [
        (900, 1, "x" * 3000 + "a"),
        (901, 1, "x" * 3000 + "b"),
        (902, 1, "x" * 3000 + "bcd"),
    ]
    expected = {}
    for (a, block_a, text_a), (b, block_b, text_b) in combinations(sorted(records), 2):
        if (
            a != b
            and block_a == block_b
            and (text_a == text_b or is_one_edit_apart(text_a, text_b))
        ):
            expected[a, b] = min(expected.get((a, b), 1), int(text_a != text_b))

    with_nulls = table(
        "id int, block int, text string",
        [*records, (903, None, "a"), (904, None, "a"), (905, 1, None)],
    )
    assert as_multiset(
        find_fuzzy_matches(with_nulls, "id", "block", "text")
    ) == as_multiset([(*ids, n) for ids, n in expected.items()])


@pytest.mark.parametrize(
    ("how_many", "min_count", "large_basket"),
    [(60, 1, 0), (60, 4, 100), (400, 1, 10), (400, 6, 3), (900, 70, 2)],
)
def test_itemset_counts_include_any_number_of_large_baskets(
    how_many, min_count, large_basket
):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample("abcdefghijkl", rng.choice([1, 2, 3, 4, 6])))
        for _ in range(how_many)
    ]
    baskets += [list("abcdefghijklmnop"), list("abcdefghijklmn")]
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3, 4)
        for items in combinations(basket, size)
    )

    basket_items = table(
        "basket int, item string",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    levels = frequent_itemsets(basket_items, min_count, 4, large_basket)
    actual = [(tuple(items), n) for level in levels for items, n in level.collect()]
    assert as_multiset(actual) == as_multiset(
        [(items, n) for items, n in counts.items() if n >= min_count]
    )


def test_large_basket_avoids_pair_explosion(spark):
    large_basket = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets = spark.range(100_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    pairs = frequent_itemsets(
        large_basket.union(two_item_baskets), min_count=2, max_size=2
    )[1]
    assert as_multiset(pairs.groupBy("basket_count").count()) == as_multiset(
        [(2, 50_000)]
    )


def test_avoids_pair_explosion_when_large_basket_count_exceeds_min_support(spark):
    large_baskets = spark.range(200_000).selectExpr(
        "explode(array(-1 - id div 20000, -11 - id div 20000)) AS basket", "id"
    )
    two_item_baskets = spark.range(200_000).selectExpr("id div 2 AS basket", "id")
    large_basket_only_items = spark.range(-20, 0).selectExpr(
        "id AS basket", "explode(array(-1L, -2L))"
    )
    basket_items = (
        large_baskets.union(two_item_baskets)
        .union(large_basket_only_items)
        .toDF("basket", "item")
    )
    pairs = frequent_itemsets(basket_items, min_count=3, max_size=2)[1]
    assert as_multiset(pairs.groupBy("basket_count").count()) == as_multiset(
        [(3, 100_000), (20, 1)]
    )


def test_many_disjoint_large_baskets_avoid_pair_explosion(spark):
    basket_items = spark.range(400_000).selectExpr(
        "explode(array(-1 - id div 2000, id div 2)) AS basket", "id AS item"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    pairs = frequent_itemsets(basket_items, min_count=2, max_size=2)[1]
    assert as_multiset(pairs.groupBy("basket_count").count()) == as_multiset(
        [(2, 200_000)]
    )
    # Generating all 400 million pairs would shuffle gigabytes.
    assert get_shuffle_write_bytes(spark) - bytes_before < 200e6
