"""Input features for the toxicity network, built from each word and its byte n-grams.

Both have a learned embedding and an *evidence* feature: the log-count ratio of toxic to clean training texts containing
them (Wang and Manning, ACL 2012). This ratio lets the network learn from text-level labels in a few hundred steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from starsmelt.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from starsmelt.llm.tasks import iter_chunks
from starsmelt.llm.words import Words, split_normalized_words

VECTOR_SIZE = 4
NUM_FEATURES = 2 * (VECTOR_SIZE + 1)

# A word's n-grams (``runs``) are its 4- to 7-byte prefixes and every 5-byte substring that ends after byte 7.
_SHORTEST_STEM = 4
_LONGEST_STEM = 7
_INNER_RUN = 5
# Pseudocount for smoothing the log-count ratio, split between toxic and clean in proportion to the observed counts.
_SMOOTHING = 4

# Distinct keys and their document frequencies within one chunk.
_KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DistinctWords:
    """Distinct (word, group) pairs in a batch of texts. ``uses`` maps each word occurrence to its pair's index."""

    uses: np.ndarray
    hashes: np.ndarray
    groups: np.ndarray
    runs: np.ndarray
    run_counts: np.ndarray

    @classmethod
    def of(cls, words: Words, groups: np.ndarray) -> Self:
        groups = np.repeat(groups, words.counts).astype(np.uint64)
        word_ids, unique_keys = pd.factorize(words.hashes + groups)
        word_indices = np.empty(len(unique_keys), dtype=np.int64)
        word_indices[word_ids] = np.arange(len(word_ids))
        starts = words.starts[word_indices]
        sizes = words.ends[word_indices] - words.starts[word_indices]
        counts = np.maximum(sizes - _SHORTEST_STEM + 1, 1)
        ends = concat_ranges(np.minimum(sizes, _SHORTEST_STEM), counts)
        lengths = np.where(ends <= _LONGEST_STEM, ends, _INNER_RUN)
        ngrams = (
            sliding_uint64(words.texts.data)[np.repeat(starts, counts) + ends - lengths]
            & LOW_BYTE_MASKS[lengths]
        )
        return cls(
            word_ids,
            words.hashes[word_indices],
            groups[word_indices],
            mix64(ngrams),
            counts,
        )

    def distinct_runs(self) -> np.ndarray:
        """Return the n-gram hashes, deduplicated within each group."""
        return self.runs[
            ~pd.Index(self.runs + np.repeat(self.groups, self.run_counts)).duplicated()
        ]


def _count_keys(keys: np.ndarray) -> _KeyCounts:
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys, counts.astype(np.uint16)


class _EmbeddingTable:
    """Embeddings and per-class document frequencies for each training key, plus a final out-of-vocabulary entry."""

    def __init__(
        self, clean_counts: Sequence[_KeyCounts], toxic_counts: Sequence[_KeyCounts]
    ):
        sorted_keys = np.sort(
            np.concatenate([keys for keys, _ in (*clean_counts, *toxic_counts)])
        )
        self._keys = pd.Index(sorted_keys[find_run_starts(sorted_keys)])
        self._clean, self._toxic = doc_freqs = np.zeros(
            (2, len(self._keys) + 1), dtype=np.float32
        )
        for class_freqs, chunk_counts in zip(doc_freqs, (clean_counts, toxic_counts)):
            for keys, counts in chunk_counts:
                class_freqs[self.entries(keys)] += counts
        self._imagined_toxic = _SMOOTHING * float(self._toxic.sum() / doc_freqs.sum())
        self.vectors = np.zeros((VECTOR_SIZE, len(self._keys) + 1), dtype=np.float32)

    def entries(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.get_indexer(keys)

    def evidence(self, indices: np.ndarray, labels: np.ndarray | None) -> np.ndarray:
        """Return smoothed log-count ratios. Training uses leave-one-out counts so rare words don't leak the label."""
        clean = self._clean[indices]
        toxic = self._toxic[indices]
        if labels is not None:
            clean = clean - (labels == 0)
            toxic = toxic - (labels == 1)
        return np.log(
            (1 + toxic / self._imagined_toxic)
            / (1 + clean / (_SMOOTHING - self._imagined_toxic))
        )


class WordInputs:
    """Embedding tables for all words and n-grams in the training texts."""

    def __init__(self, clean: pa.Array, toxic: pa.Array):
        word_counts, ngram_counts = ([], []), ([], [])
        for label, column in enumerate((clean, toxic)):
            for _, texts in iter_chunks(column):
                per_text_vocab = DistinctWords.of(
                    split_normalized_words(texts), np.arange(len(texts))
                )
                word_counts[label].append(_count_keys(per_text_vocab.hashes))
                ngram_counts[label].append(_count_keys(per_text_vocab.distinct_runs()))
        self._words = _EmbeddingTable(*word_counts)
        self._runs = _EmbeddingTable(*ngram_counts)

    def features(self, vocab: DistinctWords, training: bool = False) -> np.ndarray:
        """Return one feature row per distinct word, plus a zero padding row. In training, groups are class labels."""
        word_ids = self._words.entries(vocab.hashes)
        ngram_ids = self._runs.entries(vocab.runs)
        word_labels = vocab.groups if training else None
        ngram_labels = np.repeat(vocab.groups, vocab.run_counts) if training else None
        ngram_offsets = sizes_to_offsets(vocab.run_counts)[:-1]
        columns = [
            *(dim[word_ids] for dim in self._words.vectors),
            *(
                np.add.reduceat(dim[ngram_ids], ngram_offsets) / vocab.run_counts
                for dim in self._runs.vectors
            ),
            self._words.evidence(word_ids, word_labels),
            np.maximum.reduceat(
                self._runs.evidence(ngram_ids, ngram_labels), ngram_offsets
            ),
        ]
        return np.pad(np.stack(columns, axis=1, dtype=np.float32), [(0, 1), (0, 0)])

    def descend(self, vocab: DistinctWords, updates: np.ndarray) -> None:
        """Apply a gradient descent step to the embeddings. ``updates`` has the shape returned by ``features``."""
        word_ids = self._words.entries(vocab.hashes)
        ngram_ids = self._runs.entries(vocab.runs)
        ngram_to_word = sizes_to_segment_ids(vocab.run_counts)
        for dim in range(VECTOR_SIZE):
            np.subtract.at(self._words.vectors[dim], word_ids, updates[:-1, dim])
            ngram_updates = (updates[:-1, VECTOR_SIZE + dim] / vocab.run_counts).astype(
                np.float32
            )
            np.subtract.at(
                self._runs.vectors[dim], ngram_ids, ngram_updates[ngram_to_word]
            )
