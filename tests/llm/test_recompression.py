import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsmelt.llm import queries
from starsmelt.llm.arrays import Texts
from starsmelt.llm.recompression import (
    find_highest_stable_symbols,
    remove_repeated_passages,
)
from starsmelt.llm.sql import SUBSTRING_DEDUP_SQL
from starsmelt.llm.words import WORD_PATTERN, split_words
from tests.helpers import as_multiset
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    random_texts_with_repeats,
    random_text,
    table,
)


def brute_force_filter(texts, window):
    seen_passages, kept_words_per_text = set(), []
    for text in texts:
        words, removed_positions = re.findall(WORD_PATTERN, text or ""), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen_passages:
                removed_positions.update(range(start, start + window))
            seen_passages.add(passage)
        kept_words_per_text.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return kept_words_per_text


@settings(max_examples=150)
@given(
    st.integers(0, 10**6),
    st.integers(1, 30),
    st.sampled_from(["ab", "abc", "abcdefghij"]),
)
def test_equal_windows_get_the_same_symbol_in_any_context(seed, window, alphabet):
    words = split_words(
        Texts.of(
            [
                text.encode()
                for text in random_texts_with_repeats(seed, 20, alphabet, " ")
            ]
        )
    )
    _, starts = words.windows(window)
    symbol_by_window = {}
    for start, symbol_id, symbol_start, symbol_length in zip(
        starts, *find_highest_stable_symbols(words.hashes, starts, window)
    ):
        assert start <= symbol_start and symbol_start + symbol_length <= start + window
        symbol = (symbol_id, symbol_start - start, symbol_length)
        assert (
            symbol_by_window.setdefault(
                words.hashes[start : start + window].tobytes(), symbol
            )
            == symbol
        )


@pytest.mark.parametrize(
    "window, alphabet", [(20, "ab"), (7, ["a", "b", "é", "日本", "a b"])]
)
def test_matches_brute_force_on_overlapping_and_periodic_repeats(
    spark, as_if_large, window, alphabet
):
    texts = random_texts_with_repeats(window, 400, alphabet, " ")
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(table(spark, texts), window)
    )
    for doc_id, expected_words in enumerate(brute_force_filter(texts, window)):
        row = rows_by_id[doc_id]
        assert re.findall(WORD_PATTERN, row.kept_text) == expected_words
        assert (
            row.n_words - len(expected_words)
            == row.n_removed
            == sum(end - start for start, end in row.removed_spans)
        )


def test_preserves_first_occurrence_and_remaining_whitespace(spark):
    passage = random_text(1, 20)
    texts = [
        f" intro\n{passage}\n",
        f"one\ttwo\n\n{passage.replace(' ', '  ')} three\r\nfour ",
        passage,
        "x " * 60_000,
    ]
    rows_by_id = collect_by_doc_id(remove_repeated_passages(table(spark, texts)))
    assert [rows_by_id[doc_id].kept_text for doc_id in range(4)] == [
        texts[0],
        "one\ttwo\n\nthree\r\nfour ",
        "",
        "x ",
    ]
    assert rows_by_id[1].removed_spans == [(2, 22)]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    first_text = random_text(1, 25)
    second_text = random_text(2, 25)
    rows = [
        (None, first_text),
        (7, first_text),
        (7, first_text),
        (8, f"a {second_text}"),
        (8, f"b {second_text}"),
    ]
    result_rows = (
        remove_repeated_passages(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
        .orderBy("doc_id", "n_removed")
        .collect()
    )
    assert [(row.doc_id, row.n_removed) for row in result_rows] == [
        (None, 25),
        (7, 0),
        (7, 0),
        (8, 0),
        (8, 25),
    ]


def test_query_matches_sql(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").toArrow()
    expected = (
        duckdb.connect()
        .register("documents", documents)
        .sql(SUBSTRING_DEDUP_SQL)
        .fetchall()
    )
    assert as_multiset(queries.substring_dedup(spark, folder)) == as_multiset(expected)
