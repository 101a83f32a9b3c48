"""Remove every occurrence of long duplicate byte strings using a distributed merge sort of suffixes.

1. Anchors select a sparse set of suffixes that still covers every duplicate (see ``suffixes``). Counting prefix
   hashes filters out the suffixes that are already unique, so only the rest are shuffled.
2. Tasks sort their suffixes and shuffle them to buckets as front-coded runs. Buckets are assigned by prefix, since
   only suffixes with the same prefix can contain the same substring. No splitters need to be sampled or broadcast.
3. Each bucket merges its runs with a loser tree, producing its part of the suffix array and the longest common
   prefix (LCP) lengths. Duplicates are derived from those, so matches rely on actual bytes and never on hashes.

A *hot* prefix is salted across several buckets. Each bucket resolves its own duplicates and forwards one copy of
every distinct suffix to another pass with longer prefixes, until no hot prefixes remain. Bucket size does not grow
with the corpus.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsmelt.llm.arrays import Texts, list_array, sizes_to_offsets, struct_array
from starsmelt.llm.documents import (
    KEY_COLUMN_NAMES,
    KEY_SCHEMA,
    build_keyed_batch,
    select_keyed_texts,
    expand_struct,
    join_findings,
)
from starsmelt.llm.sorted_runs import front_code, merge_runs
from starsmelt.llm.spans import SPANS_TYPE, Spans, collect_spans_by_document
from starsmelt.llm.suffixes import Anchoring, Suffix, find_repeats
from starsmelt.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    iter_text_chunks,
    make_text_udf,
    to_utf8_bytes,
)
from starsmelt.llm.workspace import Workspace
from starsmelt.operators.frames import union_all

MIN_MATCH_BYTES = 400
HOT_PREFIX_THRESHOLD = 1000
# Approximate number of suffixes a task sorts or merges at a time.
MAX_SUFFIXES_IN_MEMORY = 30_000

_KEY_FIELDS = dict.fromkeys(KEY_COLUMN_NAMES, pa.int64())
_SUFFIX_FIELDS = {
    "after": pa.binary(),
    "before": pa.binary(),
    **_KEY_FIELDS,
    "anchor": pa.int32(),
    "last": pa.int32(),
}
_ENCODED_SUFFIX_SCHEMA = pa.schema({"shared": pa.int32(), **_SUFFIX_FIELDS})
_RUN_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "crowded": pa.bool_(),
        "run": pa.list_(pa.struct(_ENCODED_SUFFIX_SCHEMA)),
    }
)
# Each merge output row is either a span to remove or a suffix for the next pass.
_MERGED_SCHEMA = pa.schema(
    {
        **_KEY_FIELDS,
        "start": pa.int32(),
        "end": pa.int32(),
        "passed_on": pa.struct(_SUFFIX_FIELDS),
    }
)

# Tuples of (suffix, prefix hash, prefix occurrence count).
_Candidates = Iterator[tuple[Suffix, int, int]]


def _iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in columns))


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[column_idx] for row in rows] for column_idx in range(len(schema))],
        schema=schema,
    )


def _extract_prefixes(
    texts: Texts, documents: pa.RecordBatch, anchoring: Anchoring
) -> pa.RecordBatch:
    """Extract the prefix hash at each anchor, keeping at most two copies per document, enough to detect a duplicate."""
    rows, *_, prefix_hashes = anchoring.anchors(texts)
    order = np.lexsort((prefix_hashes, rows))
    rows = rows[order]
    prefix_hashes = prefix_hashes[order]
    keep_mask = np.ones(len(rows), dtype=bool)
    keep_mask[2:] = (rows[2:] != rows[:-2]) | (prefix_hashes[2:] != prefix_hashes[:-2])
    return build_keyed_batch(
        documents, rows[keep_mask], prefix=prefix_hashes[keep_mask]
    )


def _iter_suffixes_from_texts(batches: Batches, anchoring: Anchoring) -> _Candidates:
    """Yield the suffixes whose prefix hashes appear in the documents' ``shared`` column."""
    for texts, documents in iter_text_chunks(batches):
        prefix_counts = dict(_iter_rows(documents["shared"].flatten().flatten()))
        keys = list(_iter_rows(documents.select(KEY_COLUMN_NAMES).columns))
        data = texts.data.tobytes()
        text_offsets = texts.offsets.tolist()
        ranges_by_suffix = defaultdict(list)
        for row, start, end, anchor, prefix_hash in zip(
            *(column.tolist() for column in anchoring.anchors(texts))
        ):
            if prefix_hash in prefix_counts:
                anchor_ranges = ranges_by_suffix[
                    data[anchor:end], data[start:anchor], row, prefix_hash
                ]
                position = anchor - text_offsets[row]
                if anchor_ranges and position - anchor_ranges[-1][1] <= end - start:
                    anchor_ranges[-1][1] = position
                else:
                    anchor_ranges.append([position, position])
        for (
            after,
            before,
            row,
            prefix_hash,
        ), anchor_ranges in ranges_by_suffix.items():
            for first, last in anchor_ranges:
                yield Suffix(
                    after, before[::-1], *keys[row], first, last
                ), prefix_hash, prefix_counts[prefix_hash]


def _iter_suffixes_from_rows(batches: Batches) -> _Candidates:
    for batch in batches:
        for *fields, prefix_hash, prefix_count in _iter_rows(
            batch.select([*Suffix._fields, "prefix", "holders"]).columns
        ):
            yield Suffix(*fields), prefix_hash, prefix_count


def _build_sorted_runs(
    batches: Batches, read: Callable[[Batches], _Candidates], buckets: int, crowd: int
) -> Batches:
    """Yield sorted, front-coded runs. Bucket assignment depends only on the suffix, so it is stable across task retries."""
    candidates = read(batches)
    while candidate_counts := Counter(islice(candidates, MAX_SUFFIXES_IN_MEMORY)):
        runs = defaultdict(list)
        for (suffix, prefix_hash, prefix_count), row_count in candidate_counts.items():
            salt = hash((suffix.doc, suffix.variant, suffix.anchor)) % math.ceil(
                prefix_count / crowd
            )
            runs[(prefix_hash + salt) % buckets, prefix_count > crowd] += [
                suffix
            ] * min(row_count, 2)
        encoded_rows = []
        for run in map(sorted, runs.values()):
            encoded_rows += [
                (*encoded, *suffix[1:])
                for encoded, suffix in zip(
                    front_code(suffix.after for suffix in run), run
                )
            ]
        offsets = sizes_to_offsets([len(run) for run in runs.values()])
        run_lists = list_array(
            offsets,
            _to_record_batch(encoded_rows, _ENCODED_SUFFIX_SCHEMA).to_struct_array(),
        )
        yield pa.record_batch([*map(list, zip(*runs)), run_lists], schema=_RUN_SCHEMA)


def _merge_bucket(bucket: pa.Table, anchoring: Anchoring) -> pa.Table:
    run_lists = bucket["run"].combine_chunks()
    encoded_rows = [
        (row[0], row[1], row[2:]) for row in _iter_rows(run_lists.flatten().flatten())
    ]
    runs = [
        encoded_rows[start:end]
        for start, end in pairwise(
            sizes_to_offsets(run_lists.value_lengths().to_numpy())
        )
    ]
    sorted_suffixes = [
        (lcp, Suffix(after, *payload)) for lcp, after, payload in merge_runs(runs)
    ]

    rows = []
    for extent in find_repeats(sorted_suffixes, anchoring):
        suffix = extent.suffix
        rows.append(
            (
                suffix.doc,
                suffix.variant,
                suffix.anchor - extent.before,
                suffix.last + extent.after,
                None,
            )
        )
    batches = [_to_record_batch(rows, _MERGED_SCHEMA)]
    if bucket["crowded"][0].as_py():
        distinct_suffixes = {
            (suffix.after, suffix.before): suffix for _, suffix in sorted_suffixes
        }
        next_suffixes = (
            next_suffix
            for suffix in distinct_suffixes.values()
            for next_suffix in anchoring.narrower().split(suffix)
        )
        while rows := [
            (None, None, None, None, next_suffix)
            for next_suffix in islice(next_suffixes, MAX_SUFFIXES_IN_MEMORY)
        ]:
            batches.append(_to_record_batch(rows, _MERGED_SCHEMA))
    return pa.Table.from_batches(batches)


def _merge_sort(
    source_df: DataFrame,
    read: Callable[[Batches], _Candidates],
    num_suffixes: int,
    anchoring: Anchoring,
    crowd: int,
) -> DataFrame:
    """Run one merge sort pass over the roughly ``num_suffixes`` suffixes that ``read`` extracts from ``source_df``."""
    num_partitions = int(
        source_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Use several buckets per partition to reduce partition skew.
    buckets = max(8 * num_partitions, math.ceil(num_suffixes / MAX_SUFFIXES_IN_MEMORY))
    build_runs = partial(_build_sorted_runs, read=read, buckets=buckets, crowd=crowd)
    grouped_runs = map_batches(
        source_df, build_runs, from_arrow_schema(_RUN_SCHEMA).toDDL()
    ).groupBy("bucket", "crowded")
    return grouped_runs.applyInArrow(
        lambda bucket: _merge_bucket(bucket, anchoring),
        from_arrow_schema(_MERGED_SCHEMA),
    )


def _find_duplicate_spans(
    texts: DataFrame, anchoring: Anchoring, crowd: int
) -> DataFrame:
    with Workspace(texts.sparkSession, "repeated-bytes") as workspace:
        prefixes_df = workspace.store(
            map_texts(
                texts,
                partial(_extract_prefixes, anchoring=anchoring),
                f"{KEY_SCHEMA}, prefix long",
            )
        )
        shared_prefix_df = workspace.store(workspace.shared_rows(prefixes_df, "prefix"))
        prefixes_by_doc_df = shared_prefix_df.groupBy(*KEY_COLUMN_NAMES).agg(
            collect_set(struct("prefix", "holders")).alias("shared")
        )
        read = partial(_iter_suffixes_from_texts, anchoring=anchoring)
        merged_dfs = [
            workspace.store(
                _merge_sort(
                    texts.join(prefixes_by_doc_df, list(KEY_COLUMN_NAMES)),
                    read,
                    shared_prefix_df.count(),
                    anchoring,
                    crowd,
                )
            )
        ]

        while num_pending := (
            pending_df := merged_dfs[-1].where(isnull("start")).select("passed_on.*")
        ).count():
            anchoring = anchoring.narrower()
            hashed_df = pending_df.withColumn(
                "prefix", xxhash64(substring("after", 1, anchoring.prefix))
            )
            shared_prefix_df = workspace.shared_rows(hashed_df, "prefix")
            merged_dfs.append(
                workspace.store(
                    _merge_sort(
                        shared_prefix_df,
                        _iter_suffixes_from_rows,
                        num_pending,
                        anchoring,
                        crowd,
                    )
                )
            )
        return workspace.result(
            collect_spans_by_document(union_all(merged_dfs).where(isnotnull("start")))
        )


def _remove_spans(texts: Texts, spans: pa.ListArray) -> pa.StructArray:
    removed_spans = Spans.merged(spans, texts.offsets)
    return struct_array(
        kept_bytes=texts.without(removed_spans.starts, removed_spans.ends).to_arrow(),
        n_bytes=texts.sizes,
        n_removed=removed_spans.covered(),
        removed_spans=removed_spans.to_arrow(),
    )


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = MIN_MATCH_BYTES,
    *,
    crowd: int = HOT_PREFIX_THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs elsewhere in the input.

    All occurrences are removed, including overlapping ones and those within one document. Substrings never cross
    document boundaries. Adds ``kept_bytes`` (binary, because a removal may split a character), ``n_bytes``,
    ``n_removed`` and the maximal ``removed_spans``, whose ``start`` and exclusive ``end`` are zero-based byte offsets.
    Prefixes with more than ``crowd`` occurrences are salted across several tasks, which never affects the result.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Integer ids may be null or
    duplicated: each row is a separate occurrence, so identical rows count as duplicates. Existing columns with the
    same names as the outputs are overwritten.
    """
    if length < 1 or crowd < 2:
        raise ValueError("The length must be at least 1 and the crowd at least 2.")
    anchoring = Anchoring(length, slack=max(1, 2 * length // 3))
    spans = _find_duplicate_spans(
        select_keyed_texts(documents, doc_id, text), anchoring, crowd
    )
    joined_df, findings_column = join_findings(documents, spans, doc_id, text)
    return_schema = (
        f"kept_bytes binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    remove_spans_udf = make_text_udf(
        documents.sparkSession, _remove_spans, return_schema
    )
    return expand_struct(
        joined_df, remove_spans_udf(to_utf8_bytes(text), col(findings_column)["spans"])
    ).drop(findings_column)
