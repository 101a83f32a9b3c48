import hashlib
from collections import Counter
from itertools import compress, groupby
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsmelt.llm import queries, sorted_runs
from starsmelt.llm.sorted_runs import common_prefix, front_code, merge_runs
from starsmelt.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    random_texts_with_repeats,
    random_text,
    table,
)


def brute_force_remove_spans(texts, min_length):
    """Yield each text's remaining bytes and removed span count after removing repeated substrings."""
    texts = [text.encode() for text in texts]
    substring_counts = Counter(
        hash(text[start : start + min_length])
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for text in texts:
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - min_length + 1):
            if substring_counts[hash(text[start : start + min_length])] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        yield bytes(compress(text, keep_mask)), sum(
            not is_kept for is_kept, _ in groupby(keep_mask)
        )


def front_code_runs(runs):
    return [[(*entry, None) for entry in front_code(sorted(run))] for run in runs]


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert [entry[:2] for entry in merge_runs(front_code_runs(runs))] == list(
        zip(prefix_lengths, sorted_strings)
    )


def test_merge_does_not_rescan_known_prefixes(monkeypatch):
    strings = [
        b"p" * 500 + text.encode() for text in random_texts_with_repeats(1, 400, "ab")
    ]
    runs = front_code_runs([strings[run_index::8] for run_index in range(8)])
    scanned_lengths = []

    def spy_common_prefix(a, b, known):
        scanned_lengths.append(common_prefix(a, b, known) - known)
        return known + scanned_lengths[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", spy_common_prefix)
    merged_prefix_total = sum(prefix_length for prefix_length, _, _ in merge_runs(runs))
    assert sum(scanned_lengths) == merged_prefix_total - sum(
        prefix_length for run in runs for prefix_length, _, _ in run
    )


@pytest.mark.parametrize(
    "length, alphabet, crowd", [(30, "ab", 1000), (50, "abé", 4), (7, "abc日\0", 1000)]
)
def test_matches_brute_force_with_and_without_skewed_prefixes(
    spark, as_if_large, length, alphabet, crowd
):
    texts = random_texts_with_repeats(length, 500, alphabet)
    rows_by_id = collect_by_doc_id(
        remove_repeated_bytes(table(spark, texts), length, crowd=crowd)
    )
    for doc_id, (expected_bytes, span_count) in enumerate(
        brute_force_remove_spans(texts, length)
    ):
        row = rows_by_id[doc_id]
        assert (row.kept_bytes, len(row.removed_spans), row.n_removed) == (
            expected_bytes,
            span_count,
            row.n_bytes - len(expected_bytes),
        )


def test_matches_must_reach_min_length_within_one_document(spark):
    at_threshold = random_text(1, 99)[:400]
    too_short = random_text(2, 99)[:399]
    split_text = random_text(3, 99)[:500]
    duplicated = random_text(4, 99)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text,
        split_text[:250],
        split_text[250:],
        "a" * 400,
    ]
    rows = [*enumerate(texts), (8, "b" * 300_000), (9, duplicated), (9, duplicated)]
    result_rows = (
        remove_repeated_bytes(spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in result_rows] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        0,
        300_000,
        len(duplicated),
        len(duplicated),
    ]
    assert (result_rows[0].kept_bytes, result_rows[0].removed_spans) == (
        b"<>",
        [(1, 401)],
    )


def test_query_matches_brute_force(spark, folder, corpus):
    rows_by_id = collect_by_doc_id(queries.suffix_array_dedup(spark, folder))
    for (doc_id, text), (expected_bytes, span_count) in zip(
        corpus.items(), brute_force_remove_spans(corpus.values(), 400)
    ):
        num_bytes = len(text.encode())
        assert rows_by_id[doc_id] == (
            doc_id,
            num_bytes,
            num_bytes - len(expected_bytes),
            span_count,
            hashlib.sha256(expected_bytes).hexdigest(),
        )
