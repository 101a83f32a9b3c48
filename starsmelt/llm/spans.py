"""Word or byte ranges to remove from documents."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from starsmelt.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    struct_array,
)
from starsmelt.llm.documents import KEY_COLUMN_NAMES

SPANS_TYPE = "array<struct<start: long, end: long>>"


def collect_spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Aggregate distinct (``start``, ``end``) pairs into one ``spans`` array per document, bounded by document length."""
    return spans_df.groupBy(*KEY_COLUMN_NAMES).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


@dataclass(frozen=True)
class Spans:
    """Sorted, maximal ranges of words or bytes in concatenated texts that start at ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merged(cls, span_lists: pa.ListArray, offsets: np.ndarray) -> Self:
        """Merge overlapping or adjacent spans within each text. Null lists are treated as empty."""
        flat_spans = span_lists.flatten()
        rows = sizes_to_segment_ids(span_lists.value_lengths().fill_null(0).to_numpy())
        starts, ends = (
            flat_spans.field(name).to_numpy() + offsets[rows]
            for name in ("start", "end")
        )
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_boundary = np.ones(len(starts) + 1, dtype=bool)
        is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
        return cls(starts[is_boundary[:-1]], max_ends[is_boundary[1:]], offsets)

    def covered(self) -> np.ndarray:
        """Return the number of words or bytes covered by spans in each text."""
        return np.diff(
            sizes_to_offsets(self.ends - self.starts)[
                np.searchsorted(self.starts, self.offsets)
            ]
        )

    def to_arrow(self) -> pa.ListArray:
        """Return each text's spans as an Arrow list, with positions relative to the start of that text."""
        list_offsets = np.searchsorted(self.starts, self.offsets)
        text_starts = np.repeat(self.offsets[:-1], np.diff(list_offsets))
        return list_array(
            list_offsets,
            struct_array(start=self.starts - text_starts, end=self.ends - text_starts),
        )
