"""Encode texts as byte-level BPE token ids and decode them, without a shuffle.

Each task splits a chunk of texts into words, encodes each distinct word once (see ``bpe_vocabulary``) and maps the
tokens back to the original texts.
"""

import re
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, make_valid_utf8
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from starsmelt.llm.arrays import (
    LOW_BYTE_MASKS,
    Texts,
    sliding_uint64,
    list_array,
    struct_array,
)
from starsmelt.llm.bpe_vocabulary import Vocabulary
from starsmelt.llm.documents import expand_struct
from starsmelt.llm.tasks import make_text_udf, to_utf8_bytes
from starsmelt.llm.words import classify_characters, all_code_points

# Token ids are stored in the layout that training jobs memory-map.
TOKEN_TYPE = np.dtype("<u4")

# Contraction suffixes are separate words, as is each run of one character class or of unclassified characters.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_CHARACTER_CLASSES = (r"\p{L}", r"\p{N}", r"\p{White_Space}")
_WHITESPACE_CLASS = 3
_CODE_POINT_BATCH_SIZE = 1 << 14


@cache
def tokenizer_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    The set of letters varies by Unicode version, so this uses ``tokenizers``, the library that defines the file format.
    """
    characters = all_code_points()
    table = np.zeros(len(characters), dtype=np.uint8)
    for class_id, pattern in enumerate(_CHARACTER_CLASSES, start=1):
        find_matches = Split(
            Regex(f"{pattern}+"), "removed", invert=True
        ).pre_tokenize_str
        for offset in range(0, len(characters), _CODE_POINT_BATCH_SIZE):
            for _, (start, end) in find_matches(
                characters[offset : offset + _CODE_POINT_BATCH_SIZE]
            ):
                table[offset + start : offset + end] = class_id
    return table


def _find_special_token_spans(
    texts: Texts, special_tokens: list[bytes]
) -> list[tuple[int, int]]:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    data = texts.data.tobytes()
    bounds = pairwise(texts.offsets.tolist())
    return [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(data, start, end)
    ]


def _find_word_boundaries(
    texts: Texts, class_table: np.ndarray, special_tokens: list[bytes]
) -> np.ndarray:
    """Return word offsets matching the standard byte-level pre-tokenizer. Each special token is a separate word."""
    data = texts.data
    classes = classify_characters(texts.data, class_table)
    special_spans = (
        _find_special_token_spans(texts, special_tokens) if special_tokens else []
    )
    is_hard_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[
        np.array(special_spans, dtype=np.int64)
    ] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, attach it to that word.
    is_whitespace = classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace[data[last_whitespace] == 0x20] + 1] = False
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    lookahead = sliding_uint64(data)[apostrophes]
    for suffix in _CONTRACTIONS:
        starts = apostrophes[
            lookahead & LOW_BYTE_MASKS[len(suffix)] == int.from_bytes(suffix, "little")
        ]
        starts = starts[
            ~is_hard_boundary[starts + 1] & ~is_hard_boundary[starts + len(suffix) - 1]
        ]
        is_boundary[starts + 1], is_boundary[starts + len(suffix)] = False, True

    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def encode_chunk(
    texts: Texts, vocabulary: Vocabulary, class_table: np.ndarray
) -> pa.Array:
    """Return the packed token ids for each text."""
    boundaries = _find_word_boundaries(texts, class_table, list(vocabulary.specials))
    words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
    tokens, offsets = vocabulary.encode_words(Texts.from_arrow(words.dictionary))
    packed = Texts(
        tokens.astype(TOKEN_TYPE).view(np.uint8), offsets * TOKEN_TYPE.itemsize
    )
    word_tokens = Texts.from_arrow(packed.to_arrow().take(words.indices))
    return Texts(
        word_tokens.data,
        word_tokens.offsets[np.searchsorted(boundaries, texts.offsets)],
    ).to_arrow()


def _decode_chunk(packed: Texts, spellings: pa.Array) -> pa.Array:
    tokens = Texts.from_arrow(spellings.take(packed.data.view(TOKEN_TYPE)))
    texts = Texts(tokens.data, tokens.offsets[packed.offsets // TOKEN_TYPE.itemsize])
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _round_trip_chunk(
    texts: Texts, vocabulary: Vocabulary, class_table: np.ndarray
) -> pa.Array:
    tokens = encode_chunk(texts, vocabulary, class_table)
    return struct_array(
        tokens=tokens,
        decoded_text=_decode_chunk(Texts.from_arrow(tokens), vocabulary.spellings),
    )


def _unpack_chunk(packed: Texts) -> pa.Array:
    return list_array(
        packed.offsets // TOKEN_TYPE.itemsize,
        packed.data.view(TOKEN_TYPE).astype(np.int32),
    )


def _to_valid_utf8(text: str) -> Column:
    return make_valid_utf8(to_utf8_bytes(text).cast("string"))


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", (length("tokens") / TOKEN_TYPE.itemsize).cast("long")
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Tokenize each text, adding ``tokens`` (little-endian unsigned 32-bit ids) and the count ``n_tokens``.

    No special tokens are inserted, and there is no padding or truncation. A special token that appears in the text is
    encoded as its id. Null or empty texts produce no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, so document ids and duplicates have no effect. Existing output columns are overwritten.
    """
    encode_fn = partial(
        encode_chunk, vocabulary=vocabulary, class_table=tokenizer_classes()
    )
    encode_udf = make_text_udf(documents.sparkSession, encode_fn, "binary")
    return _with_token_count(
        documents.withColumn("tokens", encode_udf(_to_valid_utf8(text)))
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, *, tokens: str = "tokens"
) -> DataFrame:
    """Decode packed token ids, including special tokens, into a ``decoded_text`` column.

    Null decodes to an empty string and an incomplete character to U+FFFD. An out-of-range id raises an error.
    """
    decode_udf = make_text_udf(
        encoded.sparkSession,
        partial(_decode_chunk, spellings=vocabulary.spellings),
        "string",
    )
    return encoded.withColumn("decoded_text", decode_udf(to_utf8_bytes(tokens)))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    round_trip_fn = partial(
        _round_trip_chunk, vocabulary=vocabulary, class_table=tokenizer_classes()
    )
    round_trip_udf = make_text_udf(
        documents.sparkSession, round_trip_fn, "tokens binary, decoded_text string"
    )
    return _with_token_count(
        expand_struct(documents, round_trip_udf(_to_valid_utf8(text)))
    )


def unpack_tokens(encoded: DataFrame, *, tokens: str = "tokens") -> DataFrame:
    """Unpack tokens into a ``token_ids`` array column for per-token operations. Null produces an empty array."""
    unpack_udf = make_text_udf(encoded.sparkSession, _unpack_chunk, "array<int>")
    return encoded.withColumn("token_ids", unpack_udf(to_utf8_bytes(tokens)))
