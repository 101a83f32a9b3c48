from hypothesis import given, settings
from hypothesis import strategies as st

from starsmelt.llm import queries
from starsmelt.llm.arrays import Texts
from starsmelt.llm.decontamination import (
    PieceIndex,
    flag_contaminated,
    substring_edit_distance,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    replace_random_words,
    random_text,
    table,
)

ITEM_SCHEMA = "item_id string, text string"


def brute_force_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_symbol != pattern_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert substring_edit_distance(pattern, text) == brute_force_edit_distance(
        pattern, text
    )


@settings(max_examples=200)
@given(
    st.lists(st.text("abc", max_size=16), max_size=5),
    st.lists(st.text("abc", max_size=50), min_size=1, max_size=5),
    st.sampled_from([0, 0.25, 0.5]),
)
def test_piece_index_finds_all_matches_within_edit_threshold(
    items, texts, max_edit_rate
):
    def to_space_separated(values):
        return Texts.of([" ".join(value).encode() for value in values])

    pairs = [
        (row, item)
        for row in range(len(texts))
        for item in range(len(items))
        if items[item]
    ]
    distances = [
        (row, item, brute_force_edit_distance(items[item], texts[row]))
        for row, item in pairs
    ]
    expected = [
        (row, item, edits)
        for row, item, edits in distances
        if edits <= max_edit_rate * len(items[item])
    ]
    assert (
        sorted(
            PieceIndex(to_space_separated(items), max_edit_rate, 1).matches(
                to_space_separated(texts)
            )
        )
        == expected
    )


def test_finds_fuzzy_matches_across_blocks(spark):
    item = random_text(1, 30)
    unicode_item = "Wie groß ist die Straße in 東京?"
    rows = [
        ("a", item),
        ("a", item),
        ("b", unicode_item),
        (None, random_text(2, 9)),
        ("short", "w1"),
        ("null", None),
        ("none", ""),
    ]
    texts = [
        f"{random_text(3, 100_000)} {item}",
        f"before {replace_random_words(item, 1, 6)} after",
        replace_random_words(item, 1, 7),
        f"»WIE  GROSS\nist, die STRASSE in東京« {random_text(2, 9)}",
        "w1 w1 w1 w1",
    ]
    actual = collect_by_doc_id(
        flag_contaminated(
            table(spark, texts),
            spark.createDataFrame(rows, ITEM_SCHEMA),
            block_bytes=100,
        )
    )
    assert [actual[doc_id].matches for doc_id in range(5)] == [
        [("a", 0)],
        [("a", 6)],
        [],
        [(None, 0), ("b", 0)],
        [],
    ]
    assert [actual[doc_id].contaminated for doc_id in range(5)] == [
        True,
        True,
        False,
        True,
        False,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert (
        not flag_contaminated(
            table(spark, [random_text(1, 30)]), spark.createDataFrame([], ITEM_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_query_flags_all_exact_matches_with_few_extra_matches(spark, folder, corpus):
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    exact_matches = {
        (doc_id, item.item_id)
        for doc_id, text in corpus.items()
        for item in items
        if item.text in text
    }
    rows = queries.decontamination(spark, folder).collect()
    actual = {(row.doc_id, match.item_id) for row in rows for match in row.matches}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )
