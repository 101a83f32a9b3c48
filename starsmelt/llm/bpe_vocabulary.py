"""Vectorized, speculative byte-level BPE encoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, NCMA 2023). A cheap greedy longest-match tokenization can therefore be verified pairwise,
and only words with an invalid pair need to fall back to exact merging.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd

from starsmelt.llm.arrays import (
    Texts,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
)

# Parallel arrays of word ids and token ids. Each word's tokens are contiguous and in order.
Tokens = tuple[np.ndarray, np.ndarray]

_NO_MERGE_RANK = np.iinfo(np.int64).max
# Vectorized merging is quadratic in word length, so words longer than this many bytes use a heap.
_LONG_WORD_THRESHOLD = 64


def _build_byte_decoder() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _sort_by_word(parts: Sequence[Tokens]) -> Tokens:
    word_ids, tokens = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(word_ids, kind="stable")
    return word_ids[order], tokens[order]


class Vocabulary:
    """A BPE vocabulary: the bytes of each token id, merges as id pairs in rank order, and special token ids."""

    def __init__(
        self,
        spellings: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special_tokens: Mapping[bytes, int],
    ):
        self.spellings = Texts.of(spellings).to_arrow()
        self.specials = special_tokens
        token_ids = {
            token_bytes: token
            for token, token_bytes in enumerate(spellings)
            if token_bytes
        }
        self._byte_tokens = np.array([token_ids[bytes([byte])] for byte in range(256)])
        self._lefts, self._rights = np.array(merges, dtype=np.int64).T
        self._merges = pd.Index(self._lefts << 32 | self._rights)
        self._products = np.array(
            [token_ids[spellings[left] + spellings[right]] for left, right in merges]
        )
        # Rank of the merge that produces each token, or -1 for single bytes.
        self._made_at = np.full(len(spellings), -1)
        self._made_at[self._products] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(
            self._made_at[self._lefts], self._made_at[self._rights]
        )
        if (self._made_at[self._products] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must come from one merge, ranked after those that make its parts."
            )

        # A token is a valid greedy candidate only if it is the encoding of its own bytes.
        word_ids, tokens = self.merge_exactly(Texts.of(list(token_ids)))
        candidates = tokens[np.bincount(word_ids)[word_ids] == 1]
        self._build_trie(
            {spellings[token]: token for token in candidates.tolist()}
            | dict(special_tokens)
        )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        unsupported = (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True),
            config.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token.get(option)
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        )
        if any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        byte_decoder = _build_byte_decoder()
        token_ids = model["vocab"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        bytes_by_id = {
            token: bytes(map(byte_decoder.get, token_str))
            for token_str, token in token_ids.items()
        }
        bytes_by_id |= {
            token: token_bytes for token_bytes, token in special_tokens.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(token_ids[left], token_ids[right]) for left, right in pairs]
        return cls(
            [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)],
            merges,
            special_tokens,
        )

    def _build_trie(self, tokens: Mapping[bytes, int]) -> None:
        """Build the token trie. Edge ``n`` packs a parent node and a byte, and leads to node ``n``. The root is -1."""
        prefixes = sorted(
            {
                token_bytes[:end]
                for token_bytes in tokens
                for end in range(1, len(token_bytes) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [nodes.get(prefix[:-1], -1) << 8 | prefix[-1] for prefix in prefixes]
        )
        self._node_tokens = np.array(
            [tokens.get(prefix, -1) for prefix in prefixes], dtype=np.int32
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._merges.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token that is a prefix of each ``data[start:end]``, and its end offset."""
        tokens = np.empty_like(starts)
        match_ends = np.empty_like(starts)
        span_ids = np.arange(len(starts))
        nodes = np.full(len(starts), -1)
        positions = starts
        while len(span_ids):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions])
            positions = positions + 1
            matched = np.flatnonzero((nodes >= 0) & (self._node_tokens[nodes] >= 0))
            tokens[span_ids[matched]], match_ends[span_ids[matched]] = (
                self._node_tokens[nodes[matched]],
                positions[matched],
            )
            active = np.flatnonzero((nodes >= 0) & (positions < ends[span_ids]))
            span_ids = span_ids[active]
            nodes = nodes[active]
            positions = positions[active]
        return tokens, match_ends

    def propose(self, words: Texts) -> Tokens:
        """Tokenize each word by greedy longest match. Long words are split into segments processed in one batch."""
        segment_counts = -(-words.sizes // _LONG_WORD_THRESHOLD)
        word_ids = sizes_to_segment_ids(segment_counts)
        positions = words.offsets[word_ids] + _LONG_WORD_THRESHOLD * concat_ranges(
            0, segment_counts
        )
        pending = np.arange(len(positions))
        ends = np.minimum(positions + _LONG_WORD_THRESHOLD, words.offsets[word_ids + 1])
        parts = [(pending[:0], positions[:0])]
        while len(pending):
            tokens, positions = self._longest_tokens(words.data, positions, ends)
            parts.append((pending, tokens))
            active = np.flatnonzero(positions < ends)
            pending = pending[active]
            positions = positions[active]
            ends = ends[active]
        segment_ids, tokens = _sort_by_word(parts)
        return word_ids[segment_ids], tokens

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated bytes.

        Merges are undone in reverse rank order. At each step, the two tokens at the boundary must not have a merge
        that takes precedence over the one just undone. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left_ids), dtype=bool)
        pair_ids = np.arange(len(left_ids))
        rank_limits = np.full(len(left_ids), _NO_MERGE_RANK)
        while len(pair_ids):
            has_conflict = self._ranks(left_ids, right_ids) < rank_limits
            is_compatible[pair_ids[has_conflict]] = False
            last_ranks = np.maximum(self._made_at[left_ids], self._made_at[right_ids])
            active = np.flatnonzero(~has_conflict & (last_ranks >= 0))
            pair_ids = pair_ids[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            last_ranks = last_ranks[active]
            split_right = self._made_at[right_ids] == last_ranks
            left_ids = np.where(split_right, left_ids, self._rights[last_ranks])
            right_ids = np.where(split_right, self._lefts[last_ranks], right_ids)
            rank_limits = last_ranks + split_right
        return is_compatible

    def _merge_side_by_side(
        self, word_ids: np.ndarray, tokens: np.ndarray
    ) -> Iterator[Tokens]:
        """Apply one merge per word in each vectorized step, yielding words as they finish."""
        ranks = np.empty_like(tokens)
        stale_idx = np.arange(len(tokens))
        while len(tokens):
            ranks[stale_idx] = self._ranks(
                tokens[stale_idx], tokens.take(stale_idx + 1, mode="wrap")
            )
            word_starts = find_run_starts(word_ids)
            ranks[word_starts - 1] = _NO_MERGE_RANK
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(tokens)),
            )
            is_active = min_ranks != _NO_MERGE_RANK
            yield word_ids[~is_active], tokens[~is_active]

            best_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            best_idx = best_idx[find_run_starts(word_ids[best_idx])]
            tokens[best_idx], is_active[best_idx + 1] = (
                self._products[ranks[best_idx]],
                False,
            )
            active = np.flatnonzero(is_active)
            word_ids = word_ids[active]
            tokens = tokens[active]
            ranks = ranks[active]
            merged_idx = np.searchsorted(active, best_idx)
            stale_idx = np.concatenate([merged_idx - 1, merged_idx])

    def _merge_with_heap(self, word: np.ndarray) -> np.ndarray:
        """Merge one word in O(n log n). Tokens form a linked list in which -1 marks deleted entries and the end."""
        tokens = [*word.tolist(), -1]
        merge_ranks = self._rank_of_pair
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = sorted(
            (merge_ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merge_ranks
        )
        while heap:
            rank, pos = heappop(heap)
            if merge_ranks.get((tokens[pos], tokens[next_pos[pos]])) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._products[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (pair := (tokens[left], tokens[right])) in merge_ranks:
                        heappush(heap, (merge_ranks[pair], left))
        return np.array([token for token in tokens if token >= 0])

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(
                zip(self._lefts.tolist(), self._rights.tolist())
            )
        }

    def merge_exactly(self, words: Texts) -> Tokens:
        """Apply standard BPE: merge each word's leftmost lowest-ranked pair until no merges remain."""
        word_ids = sizes_to_segment_ids(words.sizes)
        tokens = self._byte_tokens[words.data]
        is_long = words.sizes > _LONG_WORD_THRESHOLD
        parts = [
            (word_ids[:0], tokens[:0]),
            *self._merge_side_by_side(
                word_ids[~is_long[word_ids]], tokens[~is_long[word_ids]]
            ),
        ]
        for word_id in np.flatnonzero(is_long):
            merged = self._merge_with_heap(
                tokens[words.offsets[word_id] : words.offsets[word_id + 1]]
            )
            parts.append((np.full(len(merged), word_id), merged))
        return _sort_by_word(parts)

    def encode_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning a flat token array and each word's offset into it."""
        word_ids, tokens = self.propose(words)
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        pair_codes, pairs = pd.factorize(
            tokens[pair_starts] << 32 | tokens[pair_starts + 1]
        )
        needs_fallback = np.zeros(len(words), dtype=bool)
        needs_fallback[
            word_ids[
                pair_starts[
                    ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[pair_codes]
                ]
            ]
        ] = True

        fallback_idx, fallback_tokens = self.merge_exactly(
            Texts.from_arrow(words.to_arrow().filter(needs_fallback))
        )
        is_valid = ~needs_fallback[word_ids]
        word_ids, tokens = _sort_by_word(
            [
                (word_ids[is_valid], tokens[is_valid]),
                (np.flatnonzero(needs_fallback)[fallback_idx], fallback_tokens),
            ]
        )
        return tokens, sizes_to_offsets(np.bincount(word_ids, minlength=len(words)))
