"""Remove duplicate passages using recompression (Jeż, JACM 2016).

Recompression parses a text bottom-up, in rounds that replace runs of one symbol and then pairs of symbols with new
symbols. Each new symbol is a hash of its children, so all tasks agree on symbols without a shared dictionary.
Identical passages are therefore parsed identically except near their boundaries. The highest context-independent
symbol of a window of words, its *core*, is the same wherever the window occurs.

Consecutive windows with the same core form a *segment*. Spark then runs three stages, each on fewer rows:

1. Count the cores. A segment with a unique core has no duplicate windows.
2. Group segments by core and hash. All but the first in each group are duplicates in their entirety.
3. Where different segments share a core, such as at the boundaries of a duplicate, compare individual windows.

The stages use aggregations and salted joins, so a passage found in most documents is never collected in one task.
Two passages are considered equal if their 64-bit core hashes and content hashes both match.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, pmod, struct

from starsmelt.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHasher,
    Texts,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
    struct_array,
)
from starsmelt.llm.documents import (
    KEY_COLUMN_NAMES,
    KEY_SCHEMA,
    build_keyed_batch,
    select_keyed_texts,
    expand_struct,
    join_findings,
)
from starsmelt.llm.spans import SPANS_TYPE, Spans, collect_spans_by_document
from starsmelt.llm.tasks import map_texts, make_text_udf, to_utf8_bytes
from starsmelt.llm.words import split_words
from starsmelt.llm.workspace import Workspace
from starsmelt.operators.frames import union_all
from starsmelt.operators.skew import balanced_join

WINDOW_WORDS = 20

# A passage is the word range [start, end) of a document: a segment or a single window. "name" is its content hash.
_PASSAGE_SCHEMA = f"{KEY_SCHEMA}, start int, end int, core long, name long"
_POSITION_COLUMNS = (*KEY_COLUMN_NAMES, "start", "end")
# Count cores in this many sequential passes to reduce the peak disk usage of the largest shuffle.
_CORE_PARTS = 2


def _find_run_merges(
    word_hashes: np.ndarray, symbols: np.ndarray, offsets: np.ndarray, level: int
) -> tuple[np.ndarray, ...]:
    """Return masks of the symbols that merge with the next in a run, and that could merge left or right in another context.

    Above the word level, the word adjacent to a window's interior is still inside the window. A symbol can only
    equal its neighbour if that word equals the symbol's own last or first word.
    """
    merges_next = symbols[:-1] == symbols[1:]
    if level == 0:
        all_true = np.ones(len(symbols), dtype=bool)
        return merges_next, all_true, all_true
    before = word_hashes[offsets - 1]
    after = word_hashes.take(offsets, mode="clip")
    return merges_next, before[:-1] == before[1:], after[:-1] == after[1:]


def _find_pair_merges(symbols: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
    """Return the merge masks for pairs. One hash bit marks a symbol as a left or right half, so pairs never overlap."""
    is_left = (symbols >> np.uint64(level % 64) & np.uint64(1)).astype(bool)
    return is_left[:-1] & ~is_left[1:], ~is_left, is_left


def find_highest_stable_symbols(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start and size of each window's highest symbol that is independent of words outside the window."""
    core_symbols = np.empty(len(starts), np.uint64)
    symbol_starts = np.empty_like(starts)
    symbol_sizes = np.empty_like(starts)
    symbols = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    # The interior of each active window spans the symbols from low to high, inclusive.
    active_windows = np.arange(len(starts))
    low = starts
    high = starts + window - 1
    for level in count():
        if not len(active_windows):
            return core_symbols, symbol_starts, symbol_sizes
        merge_masks = (
            _find_pair_merges(symbols, level)
            if level % 2
            else _find_run_merges(word_hashes, symbols, offsets, level)
        )
        merges_next, may_merge_left, may_merge_right = merge_masks
        is_boundary = np.concatenate([[True], ~merges_next, [True]])
        parents = np.cumsum(is_boundary[:-1]) - 1
        next_low = (parents + may_merge_left)[low]
        next_high = (parents - may_merge_right)[high]

        is_active = next_low <= next_high
        if not is_active.all():
            finished = np.flatnonzero(~is_active)
            window_idx = active_windows[finished]
            symbol_idx = low[finished]
            (
                core_symbols[window_idx],
                symbol_starts[window_idx],
                symbol_sizes[window_idx],
            ) = (
                symbols[symbol_idx],
                offsets[symbol_idx],
                offsets[symbol_idx + 1] - offsets[symbol_idx],
            )
            active_windows = active_windows[is_active]
            next_low = next_low[is_active]
            next_high = next_high[is_active]

        boundaries = np.flatnonzero(is_boundary)
        child_counts = np.diff(boundaries)
        merged_idx = np.flatnonzero(child_counts > 1)
        next_symbols = symbols[boundaries[:-1]]
        next_symbols[merged_idx] = mix64(
            next_symbols[merged_idx] * GOLDEN_RATIO_64
            + symbols[boundaries[merged_idx] + 1]
            + child_counts[merged_idx].astype(np.uint64)
        )
        symbols = next_symbols
        offsets = offsets[boundaries]
        low = next_low
        high = next_high


def _extract_segments(
    texts: Texts, documents: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Extract all segments. Duplicates within a document are resolved here: they get a null core and are merged if consecutive."""
    words = split_words(texts)
    hasher = RollingHasher(words.hashes)
    rows, starts = words.windows(window)
    symbols, symbol_starts, symbol_sizes = find_highest_stable_symbols(
        words.hashes, starts, window
    )
    # Short symbols would match by chance, so extend their cores with the surrounding words in the window.
    core_sizes = np.maximum(symbol_sizes, 2 * window // 5)
    core_starts = np.clip(
        symbol_starts - (core_sizes - symbol_sizes) // 2,
        starts,
        starts + window - core_sizes,
    )

    run_starts = find_run_starts(core_starts, symbol_starts, symbols)
    cores = symbols[run_starts] * GOLDEN_RATIO_64 + hasher(
        core_starts[run_starts], core_starts[run_starts] + core_sizes[run_starts]
    )
    ends = starts[run_starts] + np.diff(run_starts, append=len(starts)) + window - 1
    rows = rows[run_starts]
    starts = starts[run_starts]
    segment_hashes = hasher(starts, ends)

    is_duplicate = np.ones(len(segment_hashes), dtype=bool)
    is_duplicate[
        np.unique(segment_hashes + rows.astype(np.uint64), return_index=True)[1]
    ] = False
    output_idx = find_run_starts(is_duplicate, np.cumsum(~is_duplicate))
    rows = rows[output_idx]
    ends = np.maximum.reduceat(ends, output_idx)
    return build_keyed_batch(
        documents,
        rows,
        start=(starts[output_idx] - words.offsets[rows]).astype(np.int32),
        end=(ends - words.offsets[rows]).astype(np.int32),
        core=pa.array(cores[output_idx].view(np.int64), mask=is_duplicate[output_idx]),
        name=segment_hashes[output_idx].view(np.int64),
    )


def _extract_windows(
    texts: Texts, documents: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Explode the segments in each document's ``stretches`` column into individual windows."""
    words = split_words(texts)
    segments = documents["stretches"]
    segment_starts, segment_ends, cores = (
        field.to_numpy() for field in segments.flatten().flatten()
    )
    window_counts = segment_ends - segment_starts - window + 1
    rows = np.repeat(
        sizes_to_segment_ids(segments.value_lengths().to_numpy()), window_counts
    )
    starts = concat_ranges(segment_starts, window_counts)
    absolute_starts = words.offsets[rows] + starts
    return build_keyed_batch(
        documents,
        rows,
        start=starts.astype(np.int32),
        end=(starts + window).astype(np.int32),
        core=np.repeat(cores, window_counts),
        name=RollingHasher(words.hashes)(
            absolute_starts, absolute_starts + window
        ).view(np.int64),
    )


def _get_first_occurrences(passages_df: DataFrame) -> DataFrame:
    return passages_df.groupBy("core", "name").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("first"), F.count("*").alias("copies")
    )


def _get_duplicate_occurrences(
    passages_df: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    repeated_df = first_occurrences_df.filter(col("copies") > 1).select(
        "name", col("core").alias("first_core"), "first"
    )
    joined_df = balanced_join(passages_df, repeated_df, "name", "inner")
    return joined_df.filter(
        (col("core") == col("first_core")) & (struct(*_POSITION_COLUMNS) > col("first"))
    ).select(*_POSITION_COLUMNS)


def _parse_documents(
    texts: DataFrame, window: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the within-document duplicates and the segments whose core is not unique."""
    with Workspace(texts.sparkSession, "stretches") as parse_workspace:
        segments_df = parse_workspace.store(
            map_texts(texts, partial(_extract_segments, window=window), _PASSAGE_SCHEMA)
        )
        partition_dfs = (
            segments_df.filter(pmod("core", _CORE_PARTS) == partition_id)
            for partition_id in range(_CORE_PARTS)
        )
        shared_core_dfs = [
            workspace.store(
                parse_workspace.shared_rows(partition_df, "core").drop("holders")
            )
            for partition_df in partition_dfs
        ]
        return workspace.store(
            segments_df.filter(isnull("core")).select(*_POSITION_COLUMNS)
        ), union_all(shared_core_dfs)


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    with Workspace(texts.sparkSession, "repeated-passages") as workspace:
        intra_doc_duplicates_df, shared_core_df = _parse_documents(
            texts, window, workspace
        )
        first_segments_df = workspace.store(_get_first_occurrences(shared_core_df))

        partial_matches_df = workspace.shared_rows(
            first_segments_df.select("core", "first.*"), "core"
        )
        segments_by_doc_df = partial_matches_df.groupBy(*KEY_COLUMN_NAMES).agg(
            collect_list(struct("start", "end", "core")).alias("stretches")
        )
        windows_df = workspace.store(
            map_texts(
                texts.join(segments_by_doc_df, list(KEY_COLUMN_NAMES)),
                partial(_extract_windows, window=window),
                _PASSAGE_SCHEMA,
            )
        )
        first_windows_df = workspace.store(
            _get_first_occurrences(windows_df).filter(col("copies") > 1)
        )

        duplicate_dfs = [
            intra_doc_duplicates_df,
            _get_duplicate_occurrences(shared_core_df, first_segments_df),
            _get_duplicate_occurrences(windows_df, first_windows_df),
        ]
        return workspace.result(collect_spans_by_document(union_all(duplicate_dfs)))


def _remove_spans(texts: Texts, spans: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    removed_spans = Spans.merged(spans, words.offsets)
    byte_starts = words.starts[removed_spans.starts]
    text_ends = texts.offsets[np.searchsorted(texts.offsets, byte_starts, side="right")]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[removed_spans.ends], text_ends
    )
    return struct_array(
        kept_text=texts.without(byte_starts, byte_ends).to_arrow().view(pa.string()),
        n_words=words.counts,
        n_removed=removed_spans.covered(),
        removed_spans=removed_spans.to_arrow(),
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts at an earlier position in the input.

    Positions are ordered by integer document id and then by offset, so the first occurrence of a passage is kept.
    Adds ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans``, whose ``start`` and exclusive ``end`` are
    zero-based word offsets. A span's trailing whitespace is removed with it; all other whitespace is preserved.

    Null texts become empty, and texts shorter than the window are unchanged. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text are treated as one document: neither is
    earlier, and both get the same result. Existing columns with the same names as the outputs are overwritten.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spans = _find_duplicate_spans(select_keyed_texts(documents, doc_id, text), window)
    joined_df, findings_column = join_findings(documents, spans, doc_id, text)
    return_schema = (
        f"kept_text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    remove_spans_udf = make_text_udf(
        documents.sparkSession, _remove_spans, return_schema
    )
    return expand_struct(
        joined_df, remove_spans_udf(to_utf8_bytes(text), col(findings_column)["spans"])
    ).drop(findings_column)
