import hashlib
import os
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsmelt.llm import bpe, queries
from starsmelt.llm.arrays import Texts
from starsmelt.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpora import collect_by_doc_id, table

FRAGMENTS = [
    *"'''   \n\t\r\x0b\x1c\x85\xa0 　stmdST1²٣.!<|é日🙂́\0",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def encode_token_ids(texts, vocabulary):
    packed = bpe.encode_chunk(
        Texts.of([text.encode() for text in texts]), vocabulary, bpe.tokenizer_classes()
    )
    return [np.frombuffer(ids, bpe.TOKEN_TYPE).tolist() for ids in packed.to_pylist()]


def reference_token_ids(texts, tokenizer):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_whitespace_contractions_and_special_tokens_match_reference(
    vocabulary, tokenizer, texts
):
    assert encode_token_ids(texts, vocabulary) == reference_token_ids(texts, tokenizer)


def test_tokens_do_not_cross_document_boundaries(vocabulary, tokenizer):
    texts = ["a <|endof", "text|> it'", "s", "we'l", "l ", "x"]
    assert encode_token_ids(texts, vocabulary) == reference_token_ids(texts, tokenizer)


def test_unicode_word_boundaries_match_reference(vocabulary, tokenizer):
    characters = [
        chr(code_point)
        for code_point in [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    ]
    texts = [f"{character}'s" for character in characters]
    actual = encode_token_ids(texts, vocabulary)
    expected = reference_token_ids(texts, tokenizer)
    assert [
        hex(ord(text[0]))
        for text, ids, expected_ids in zip(texts, actual, expected)
        if ids != expected_ids
    ] == []


def test_pair_compatibility_matches_exact_merge(vocabulary):
    token_bytes = vocabulary.spellings.to_pylist()
    run_tokens = [
        token
        for token, data in enumerate(token_bytes)
        if set(data) in ({45}, {46}, {48}, {97})
    ]
    random_pairs = np.random.default_rng(0).integers(0, 6000, (20_000, 2))
    pairs = np.concatenate(
        [random_pairs, [(left, right) for left in run_tokens for right in run_tokens]]
    )
    word_ids, tokens = vocabulary.merge_exactly(
        Texts.of([token_bytes[left] + token_bytes[right] for left, right in pairs])
    )
    merged = np.split(tokens, np.flatnonzero(np.diff(word_ids)) + 1)
    expected = [np.array_equal(pair, result) for pair, result in zip(pairs, merged)]
    assert vocabulary.compatible(*pairs.T).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_round_trips_long_and_edge_case_texts(spark, vocabulary, tokenizer):
    texts = [
        None,
        "",
        "a" * 100_001,
        " " * 5000 + "x",
        "héllo <|endoftext|>wörld's 日本語",
        "ab1" * 20_000,
    ]
    texts.append("".join(np.random.default_rng(0).choice(list("etaoinshr"), 100_000)))
    actual = collect_by_doc_id(
        bpe.decode(
            bpe.unpack_tokens(bpe.encode(table(spark, texts), vocabulary)), vocabulary
        )
    )
    for doc_id, ids in enumerate(
        reference_token_ids([text or "" for text in texts], tokenizer)
    ):
        row = actual[doc_id]
        assert (row.token_ids, row.n_tokens, row.decoded_text) == (
            ids,
            len(ids),
            texts[doc_id] or "",
        )


def test_truncated_utf8_decodes_to_replacement_character(spark, vocabulary, tokenizer):
    ids = reference_token_ids(["a日"], tokenizer)[0][:-1]
    packed_df = spark.createDataFrame(
        [(np.array(ids, bpe.TOKEN_TYPE).tobytes(),)], "tokens binary"
    )
    assert (
        bpe.decode(packed_df, vocabulary).first().decoded_text
        == tokenizer.decode(ids)
        == "a�"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_reference_tokenizer(spark, folder, corpus, tokenizer):
    actual = collect_by_doc_id(queries.bpe_round_trip(spark, folder))
    for (doc_id, text), ids in zip(
        corpus.items(), reference_token_ids(list(corpus.values()), tokenizer)
    ):
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4").tobytes(), text.encode())
        ]
        assert actual[doc_id] == (doc_id, len(ids), *digests)
