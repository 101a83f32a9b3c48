"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item that allows k word edits is split into k + 1 pieces, so at least one piece must match exactly. Tasks look up
each word n-gram in the piece index and compute the exact edit distance around each hit with Myers's bit-parallel
algorithm (JACM 1999). This finds every occurrence within the edit budget, and the search does not shuffle the texts.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starsmelt.llm.arrays import (
    RollingHasher,
    Texts,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from starsmelt.llm.documents import (
    KEY_COLUMN_NAMES,
    KEY_SCHEMA,
    build_keyed_batch,
    select_keyed_texts,
    join_findings,
)
from starsmelt.llm.tasks import map_texts, to_utf8_bytes
from starsmelt.llm.words import Words, split_normalized_words
from starsmelt.llm.workspace import Workspace
from starsmelt.operators.frames import union_all

ERROR_RATE = 0.2
MIN_WORDS = 4
# Approximate size of each benchmark block sent to the executors. Each block requires one pass over the documents.
BLOCK_BYTES = 1 << 24


def substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text.

    Bit i of ``vert_pos`` or ``vert_neg`` marks a +1 or -1 delta from row i to row i + 1 in the current DP column.
    """
    symbol_masks = defaultdict(int)
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        eq_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((eq_mask & vert_pos) + vert_pos ^ vert_pos | eq_mask) & full_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1
    return min_distance


class PieceIndex:
    """An inverted index from piece hashes to benchmark items."""

    def __init__(self, items: Texts, error_rate: float, min_words: int):
        words = split_normalized_words(items)
        self._hashes = words.hashes
        self._offsets = words.offsets
        self._lengths = words.counts
        self._budgets = np.floor(np.round(words.counts * error_rate, 9)).astype(
            np.int64
        )
        piece_counts = np.where(words.counts >= min_words, self._budgets + 1, 0)
        item_idx = sizes_to_segment_ids(piece_counts)
        sizes = words.counts[item_idx] // piece_counts[item_idx]
        piece_offsets = concat_ranges(0, piece_counts) * sizes
        starts = words.offsets[item_idx] + piece_offsets

        codes, unique_hashes = pd.factorize(
            RollingHasher(words.hashes)(starts, starts + sizes)
        )
        order = np.argsort(codes)
        self._pieces = pd.Index(unique_hashes)
        self._piece_sizes = np.unique(sizes).tolist()
        self._uses = sizes_to_offsets(np.bincount(codes))
        self._items = item_idx[order]
        self._skipped = piece_offsets[order]

    def _alignments(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, start) for each piece hit, where start is the item's word offset assuming no edits."""
        hasher = RollingHasher(words.hashes)
        for size in self._piece_sizes:
            rows, starts = words.windows(size)
            piece_ids = self._pieces.get_indexer(hasher(starts, starts + size))
            hits = np.flatnonzero(piece_ids >= 0)
            posting_starts = self._uses[piece_ids[hits]]
            posting_ends = self._uses[piece_ids[hits] + 1]
            hits = np.repeat(hits, posting_ends - posting_starts)
            postings = concat_ranges(posting_starts, posting_ends - posting_starts)
            item_starts = starts[hits] - self._skipped[postings]
            yield from zip(
                rows[hits].tolist(),
                self._items[postings].tolist(),
                item_starts.tolist(),
            )

    def matches(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, edits) for each item found in a text, with the edit distance of its closest match."""
        words = split_normalized_words(texts)
        candidate_spans = defaultdict(list)
        for row, item, item_start in sorted(set(self._alignments(words))):
            start = max(item_start - self._budgets[item], words.offsets[row])
            end = min(
                item_start + self._lengths[item] + self._budgets[item],
                words.offsets[row + 1],
            )
            spans = candidate_spans[row, item]
            if spans and start <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([start, end])
        for (row, item), spans in candidate_spans.items():
            pattern = self._hashes[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            edits = min(
                substring_edit_distance(pattern, words.hashes[start:end].tolist())
                for start, end in spans
            )
            if edits <= self._budgets[item]:
                yield row, item, edits


def _find_matches(
    texts: Texts, documents: pa.RecordBatch, index: PieceIndex, item_ids: pa.Array
) -> pa.RecordBatch:
    rows, items, edits = (
        np.array(list(index.matches(texts)), dtype=np.int32).reshape(-1, 3).T
    )
    return build_keyed_batch(documents, rows, item_id=item_ids.take(items), edits=edits)


def _iter_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    return (
        items.where(pmod(xxhash64("*"), num_blocks) == block_id).toArrow()
        for block_id in range(num_blocks)
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    *,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a sorted ``matches`` array of the items found, each with its ``edits`` count.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item of n words matches if it is within
    ``floor(error_rate * n)`` word edits of a span of the document. Case, punctuation and whitespace are ignored.

    Items under ``min_words`` words, including null and empty ones, are skipped to avoid false positives. Null or
    empty documents are never flagged. Ids may be null or duplicated in either input; a duplicate item is listed once.
    Existing output columns are overwritten.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "The error rate must be from 0 to under 1, and min_words at least 1."
        )
    texts = select_keyed_texts(documents, doc_id, text)
    schema = f"{KEY_SCHEMA}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits int"
    with Workspace(documents.sparkSession, "contamination") as workspace:
        items = workspace.store(
            benchmark.select("item_id", to_utf8_bytes("text").alias("text")).distinct()
        )
        block_matches = []
        for block in _iter_blocks(items, block_bytes):
            index = PieceIndex(
                Texts.from_arrow(block["text"].combine_chunks()), error_rate, min_words
            )
            search_fn = partial(
                _find_matches, index=index, item_ids=block["item_id"].combine_chunks()
            )
            block_matches.append(workspace.store(map_texts(texts, search_fn, schema)))
        matches_agg = sort_array(collect_set(struct("item_id", "edits"))).alias(
            "matches"
        )
        matches = workspace.result(
            union_all(block_matches).groupBy(*KEY_COLUMN_NAMES).agg(matches_agg)
        )
    joined, findings_col = join_findings(documents, matches, doc_id, text)
    output_cols = {
        "contaminated": isnotnull(findings_col),
        "matches": coalesce(col(findings_col)["matches"], array()),
    }
    return joined.withColumns(output_cols).drop(findings_col)
