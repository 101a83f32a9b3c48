"""Word tokenization, both as Spark expressions and as byte offsets into a task's text buffer."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from starsmelt.llm.arrays import Texts, hash_slices, sizes_to_segment_ids, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Character classes for word characters and for scripts without spaces, where each character counts as a word.
_WORD_CLASSES = (r"[\p{L}\p{M}\p{N}]", r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]")
_UNSPACED_SCRIPT_CLASS = 2


def extract_words(text: Column) -> Column:
    """Split text on ASCII whitespace without normalizing it. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts: word ``i`` is ``texts.data[starts[i]:ends[i]]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_slices(self.texts.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``size`` words within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return sizes_to_segment_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )


def _words_from_mask(texts: Texts, mask: np.ndarray, boundaries: np.ndarray) -> Words:
    """Build word spans from contiguous bytes selected by ``mask``, also splitting at ``boundaries``."""
    is_continuation = np.zeros(len(mask) + 1, dtype=bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[boundaries] = False
    return Words(
        texts,
        np.flatnonzero(mask & ~is_continuation[:-1]),
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
    )


def split_words(texts: Texts) -> Words:
    """Split texts on ASCII whitespace, producing the same words as ``extract_words``."""
    data = texts.data
    return _words_from_mask(
        texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), texts.offsets
    )


def all_code_points() -> str:
    """Return all Unicode code points in order, with surrogates replaced by U+FFFD."""
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )


@cache
def class_table(*patterns: str) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of its last matching pattern, or 0 if none match."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for class_id, pattern in enumerate(patterns, start=1):
        for match in regex.finditer(f"{pattern}+", all_code_points()):
            table[match.start() : match.end()] = class_id
    return table


def classify_characters(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map each byte to its character's class in ``table``. ``data`` must be valid UTF-8."""
    classes = np.frombuffer(
        bytearray(data).translate(table[:256].tobytes()), dtype=np.uint8
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), dtype="<u4"
    )
    classes[non_ascii_indices] = table[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return classes


def fold_case(texts: Texts) -> Texts:
    return Texts.of(
        [text.decode(errors="replace").casefold().encode() for text in texts]
    )


def split_normalized_words(texts: Texts) -> Words:
    """Tokenize texts into case-folded alphanumeric words, ignoring punctuation and whitespace."""
    folded = fold_case(texts)
    classes = classify_characters(folded.data, class_table(*_WORD_CLASSES))
    unspaced_starts = np.flatnonzero(
        (classes == _UNSPACED_SCRIPT_CLASS) & (folded.data >= 0xC0)
    )
    widths = np.where(folded.data[unspaced_starts] >= 0xF0, 4, 3)
    return _words_from_mask(
        folded,
        classes > 0,
        np.concatenate([folded.offsets, unspaced_starts, unspaced_starts + widths]),
    )
