"""Size-limited stratified samples of labelled texts for training classifiers."""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    isnotnull,
    length,
    lit,
    xxhash64,
)

from starsmelt.llm.tasks import to_utf8_bytes
from starsmelt.llm.workspace import Workspace


@dataclass(frozen=True)
class SampleSize:
    """Limits on a sample's distinct texts and total bytes, split evenly across labels."""

    texts: int = 6000
    bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """Untruncated sampled texts by label, and each label's distinct text count in the source table."""

    texts: dict[object, pa.Array]
    totals: dict[object, int]


def held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a row is in the 25% test split. Rows with a null id are never held out."""
    return (crc32(col(doc_id).cast("string")) % 4).eqNullSafe(2)


def text_metadata_columns(text: str) -> list[Column]:
    """Return the columns needed for sampling: the text's hash (``digest``) and byte length (``size``)."""
    return [
        xxhash64(to_utf8_bytes(text)).alias("digest"),
        length(to_utf8_bytes(text)).cast("long").alias("size"),
    ]


def _select_lowest_hashes(
    candidates_df: DataFrame,
    label_counts: Mapping[object, int],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Select the candidates with the lowest hashes, up to ``max_rows`` and ``max_bytes`` per label.

    Hashes are uniform, so a normalized hash times the label's count estimates a text's rank within its label. A single
    top-k on that rank fetches twice the required rows for all labels, without collecting an entire label in one task.
    """
    label_count = create_map(
        *(lit(value) for entry in label_counts.items() for value in entry)
    )[col("label")]
    estimated_rank = (col("digest") / 2.0**64 + 0.5) * label_count
    top_candidates = (
        candidates_df.where(col("size") <= max_bytes)
        .orderBy(estimated_rank)
        .limit(2 * max_rows * len(label_counts))
        .toArrow()
    )
    sizes_by_label = top_candidates.to_pandas().groupby("label")["size"]
    within_limits = (sizes_by_label.cumcount() < max_rows) & (
        sizes_by_label.cumsum() <= max_bytes
    )
    return candidates_df.sparkSession.createDataFrame(
        top_candidates.filter(within_limits.to_numpy()).drop_columns("size")
    )


def draw_sample(
    documents: DataFrame, text: str, labelled_df: DataFrame, size: SampleSize
) -> Sample:
    """Sample the texts with the lowest hashes for each label.

    ``labelled_df`` must contain the ``text_metadata_columns`` and ``label``. Selection runs on those narrow rows, so
    only the selected texts are shuffled or collected.
    """
    with Workspace(documents.sparkSession, "sample") as workspace:
        candidates_df = workspace.store(
            labelled_df.select("digest", "size", "label")
            .where(isnotnull("label"))
            .distinct()
        )
        label_counts = dict(
            candidates_df.groupBy("label").count().orderBy("label").take(size.texts + 1)
        )
        if len(label_counts) > size.texts:
            raise ValueError("There are more labels than the sample has room for.")
        if not label_counts:
            return Sample({}, {})
        selected_df = _select_lowest_hashes(
            candidates_df,
            label_counts,
            size.texts // len(label_counts),
            size.bytes // len(label_counts),
        )
    texts_df = documents.select(
        to_utf8_bytes(text).alias("text"), text_metadata_columns(text)[0]
    )
    sample_table = (
        texts_df.join(broadcast(selected_df), "digest")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    texts_by_label = {
        label: sample_table.filter(pc.field("label") == label)["text"].combine_chunks()
        for label in label_counts
    }
    return Sample(
        {label: texts for label, texts in texts_by_label.items() if len(texts)},
        label_counts,
    )
