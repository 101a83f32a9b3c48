import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from starsmelt.llm import queries
from starsmelt.llm.arrays import Texts
from starsmelt.llm.bagminhash import build_shingle_bags, compute_signatures
from starsmelt.llm.near_duplicates import (
    _SimilarityEdgeBuilder,
    drop_near_duplicates,
    group_near_duplicates,
)
from starsmelt.llm.words import WORD_PATTERN
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    replace_random_words,
    random_text,
    table,
)


def brute_force_class_representatives(texts):
    """Return, for each text, the index of the first text in its near-duplicate class."""
    bags, inverted_index = [], defaultdict(list)
    for index, text in enumerate(texts):
        words = re.findall(WORD_PATTERN, text)
        bags.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
        for shingle in bags[-1]:
            inverted_index[shingle].append(index)
    class_ids = list(range(len(texts)))
    for a, b in {
        pair
        for indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(indices, 2)
    }:
        if (
            class_ids[a] != class_ids[b]
            and 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
        ):
            lower_id, higher_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                lower_id if class_id == higher_id else class_id
                for class_id in class_ids
            ]
    return class_ids


def signatures_of(weights, num_components):
    texts = [
        " ".join(f"w{word}" for word, count in enumerate(bag) for _ in range(count))
        for bag in weights
    ]
    return compute_signatures(
        build_shingle_bags(Texts.of([text.encode() for text in texts]), 1),
        num_components,
    )


@pytest.mark.parametrize(
    "some, others",
    [
        ([1], [3]),
        ([5, 7], [6, 5]),
        ([1000, 1, 0], [700, 40, 300]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(some, others):
    left_signature, right_signature = signatures_of([some, others], 20_000)
    similarity = np.minimum(some, others).sum() / np.maximum(some, others).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_chunk():
    assert np.array_equal(
        signatures_of([[2, 9]], 160)[0],
        signatures_of([[1] * 500, [], [2, 9], [1]], 160)[2],
    )


def test_matches_brute_force_near_threshold_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    original = random_text(1, 150)
    boilerplate = random_text(2, 100)
    texts = [
        replace_random_words(original, seed, rng.randrange(6)) for seed in range(150)
    ]
    texts += [
        f"{boilerplate} {random_text(seed, rng.randint(5, 60))}"
        for seed in range(100, 250)
    ]
    texts += [
        " ".join(random_text(3, 600).split()[start : start + 100])
        for start in rng.sample(range(500), 80)
    ]
    texts += ["x y " * repeats for repeats in (40, 48, 90, 5000)]
    rng.shuffle(texts)
    pair_counts = []
    original_verified = _SimilarityEdgeBuilder.verified
    monkeypatch.setattr(
        _SimilarityEdgeBuilder,
        "verified",
        lambda self, pairs: pair_counts.append(pairs.distinct().count())
        or original_verified(self, pairs),
    )

    rows_by_id = collect_by_doc_id(group_near_duplicates(table(spark, texts)))
    expected = brute_force_class_representatives(texts)
    assert [rows_by_id[doc_id][2:] for doc_id in range(len(texts))] == [
        (class_id, expected.count(class_id), class_id == doc_id)
        for doc_id, class_id in enumerate(expected)
    ]
    assert len(pair_counts) == 3 and sum(pair_counts) < 8 * len(texts)


def test_keeps_one_row_per_near_duplicate_class(spark, as_if_large):
    words = random_text(1, 104).split()
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    unrelated = random_text(2, 30)
    rows = [
        (5, full_text),
        (5, full_text),
        (None, full_text),
        (6, at_threshold),
        (7, " ".join(words[21:])),
        (None, unrelated),
    ]
    rows += [
        (None, unrelated),
        (9, None),
        (10, ""),
        (11, " \n"),
        (12, "two words"),
        (13, "two\twords"),
        (12, "two"),
    ]
    deduplicated_df = drop_near_duplicates(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        5: 1,
        7: 1,
        None: 1,
        9: 1,
        12: 2,
    }


def test_extreme_and_null_doc_ids_are_valid_class_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [(None, "a"), (max_id, "a"), (None, "b"), (min_id, "c"), (0, "c")]
    representatives_df = group_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)
    ).filter("is_first")
    assert set(
        representatives_df.select("doc_id", "class_id", "class_size").collect()
    ) == {
        (max_id, max_id, 2),
        (None, None, 1),
        (min_id, min_id, 2),
    }


def test_query_matches_brute_force(spark, folder, corpus):
    rows_by_id = collect_by_doc_id(queries.near_dedup(spark, folder))
    doc_ids = list(corpus)
    expected = [
        doc_ids[index] for index in brute_force_class_representatives(corpus.values())
    ]
    assert [rows_by_id[doc_id].class_id for doc_id in doc_ids] == expected
