"""Score texts for toxicity by running a recurrent network over overlapping word windows.

A text's odds of being toxic are the summed odds of its top-k windows: one high-confidence window is enough, several
borderline ones add up, and length alone has no effect. Labels are only available per text, so each training step
learns from the currently highest-scoring windows of each text in the batch. Scoring requires no shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsmelt.llm.arrays import (
    RollingHasher,
    Texts,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from starsmelt.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from starsmelt.llm.samples import SampleSize, draw_sample, text_metadata_columns
from starsmelt.llm.tasks import iter_chunks, make_text_udf, to_utf8_bytes
from starsmelt.llm.word_inputs import NUM_FEATURES, DistinctWords, WordInputs
from starsmelt.llm.words import Words, split_normalized_words

TOXICITY_THRESHOLD = 0.3

WINDOW_WORDS = 40
WINDOW_STRIDE = 32
TOP_K_WINDOWS = 4
HIDDEN_SIZE = 8

TRAINING_STEPS = 160
_TEXTS_PER_LABEL = 16
_NETWORK_RATE, _VECTOR_RATE = 0.03, 0.3
# Input noise during training keeps the network from memorising individual texts by their exact feature values.
_INPUT_NOISE = 0.35
_WINDOW_BATCH_SIZE = 512


def _build_windows(words: Words, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and its word IDs by time step, padded with -1 for short texts.

    The last window is aligned to the end of the text, so every word has context.
    """
    last_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
    counts = np.where(words.counts > 0, -(-last_starts // WINDOW_STRIDE) + 1, 0)
    rows = sizes_to_segment_ids(counts)
    positions = (
        np.minimum(concat_ranges(0, counts) * WINDOW_STRIDE, last_starts[rows])
        + np.arange(WINDOW_WORDS)[:, None]
    )
    return (
        rows,
        np.append(word_ids, -1)[
            np.where(
                positions < words.counts[rows], words.offsets[rows] + positions, -1
            )
        ],
    )


def _compute_window_logits(
    weights: Weights, features: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.array_split(
        windows, windows.shape[1] // _WINDOW_BATCH_SIZE + 1, axis=1
    )
    return np.concatenate(
        [
            ForwardPass(weights, features.take(batch, axis=0), batch >= 0).logits
            for batch in batches
        ]
    )


def _select_top_windows(rows: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return the indices of the ``TOP_K_WINDOWS`` highest-scoring windows of each text."""
    order = np.lexsort((-logits, rows))
    return order[concat_ranges(0, np.bincount(rows)) < TOP_K_WINDOWS]


def _pool_text_logits(rows: np.ndarray, logits: np.ndarray, texts: int) -> np.ndarray:
    pooled = np.full(texts, -np.inf)
    np.logaddexp.at(pooled, rows, logits)
    return pooled


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. The network trains on balanced classes, so ``base_logit`` adds the prior log odds."""

    base_logit: float
    inputs: WordInputs | None = None
    weights: Weights | None = None

    def scores(self, texts: Texts) -> np.ndarray:
        if not self.inputs:
            return sigmoid(np.full(len(texts), self.base_logit))
        words = split_normalized_words(texts)
        vocab = DistinctWords.of(words, np.zeros(len(texts), dtype=np.int64))
        rows, windows = _build_windows(words, vocab.uses)
        logits = _compute_window_logits(
            self.weights, self.inputs.features(vocab), windows
        )
        top_indices = _select_top_windows(rows, logits)
        return sigmoid(
            _pool_text_logits(rows[top_indices], logits[top_indices], len(texts))
            + self.base_logit
        )


def _deduplicate_texts(column: pa.Array) -> pa.Array:
    """Drop texts without words and near-duplicates of earlier texts, whose shared rare words would leak the label."""
    packed_keys, word_counts = [], []
    for row_slice, texts in iter_chunks(column):
        words = split_normalized_words(texts)
        starts = np.arange(len(words.hashes))
        ends = np.minimum(starts + 4, np.repeat(words.offsets[1:], words.counts))
        # Pack the shingle hash (high bits) and row index (low bits) so each shingle's earliest text sorts first.
        rows = (sizes_to_segment_ids(words.counts) + row_slice.start).astype(np.uint64)
        packed_keys.append(RollingHasher(words.hashes)(starts, ends) << 32 | rows)
        word_counts.append(words.counts)
    sorted_keys = np.sort(np.concatenate(packed_keys))
    rows = sorted_keys.astype(np.int32)
    shingle_hashes = (sorted_keys >> 32).astype(np.uint32)
    run_starts = find_run_starts(shingle_hashes)
    is_new = rows == np.repeat(rows[run_starts], np.diff(run_starts, append=len(rows)))
    return column.filter(
        2 * np.bincount(rows[is_new], minlength=len(column))
        > np.concatenate(word_counts)
    )


def _train(clean: pa.Array, toxic: pa.Array, steps: int) -> tuple[WordInputs, Weights]:
    rng = np.random.default_rng(0)
    inputs = WordInputs(clean, toxic)
    optimizer = Adam(init_weights(NUM_FEATURES, HIDDEN_SIZE, rng))
    labels = np.repeat([0, 1], _TEXTS_PER_LABEL)
    for step in range(steps):
        samples = [
            texts.take(rng.integers(len(texts), size=_TEXTS_PER_LABEL))
            for texts in (clean, toxic)
        ]
        words = split_normalized_words(Texts.from_arrow(pa.concat_arrays(samples)))
        vocab = DistinctWords.of(words, labels)
        features = inputs.features(vocab, training=True)
        features[:-1] += _INPUT_NOISE * rng.standard_normal(
            features[:-1].shape, dtype=np.float32
        )
        rows, windows = _build_windows(words, vocab.uses)
        top_indices = _select_top_windows(
            rows, _compute_window_logits(optimizer.weights, features, windows)
        )
        rows = rows[top_indices]
        top_windows = windows[:, top_indices]

        forward = ForwardPass(
            optimizer.weights, features[top_windows], top_windows >= 0
        )
        pooled = _pool_text_logits(rows, forward.logits, len(labels))
        logit_grads = (
            (sigmoid(pooled) - labels)[rows]
            * np.exp(forward.logits - pooled[rows])
            / len(labels)
        )
        weight_grads, input_grads = forward.backward(logit_grads.astype(np.float32))
        feature_grads = np.zeros_like(features)
        np.add.at(feature_grads, top_windows, input_grads)
        lr_scale = min(1, 2 * (1 - step / steps))
        optimizer.step(weight_grads, lr_scale * _NETWORK_RATE)
        inputs.descend(vocab, lr_scale * _VECTOR_RATE * feature_grads)
    return inputs, optimizer.weights


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = SampleSize(),
    *,
    steps: int = TRAINING_STEPS,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on a sample of whole texts, bounded by ``sample_size``, with 0/1 ``labels`` joined by document ID.

    Other label values, null labels and null IDs are ignored. An ID with both labels is treated as toxic, and
    duplicates count once. Training requires a text with words in each class; otherwise the model scores every text
    with the smoothed toxic rate, which is 0.1 when there are no labels.
    """
    valid_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    labelled = documents.select(
        col(doc_id).alias("id"), *text_metadata_columns(text)
    ).join(doc_labels, "id")
    sample = draw_sample(documents, text, labelled, sample_size)
    base_logit = math.log(
        (sample.totals.get(1, 0) + 0.1) / (sample.totals.get(0, 0) + 0.9)
    )
    examples = [
        deduplicated
        for texts in sample.texts.values()
        if len(deduplicated := _deduplicate_texts(texts))
    ]
    return (
        ToxicityModel(base_logit, *_train(*examples, steps))
        if len(examples) == 2
        else ToxicityModel(base_logit)
    )


def _score_chunk(texts: Texts, model: ToxicityModel) -> pa.Array:
    return pa.array(model.scores(texts))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    *,
    text: str = "text",
) -> DataFrame:
    """Add each text's toxicity ``score`` (0 to 1) and ``predicted`` (1 at or above ``threshold``, otherwise 0).

    A trained model scores null texts and texts without words as 0. Rows are scored independently, so IDs and
    duplicates have no effect. Existing columns with the same names as the outputs are overwritten.
    """
    score_udf = make_text_udf(
        documents.sparkSession, partial(_score_chunk, model=model), "double"
    )
    scored = documents.withColumn("score", score_udf(to_utf8_bytes(text)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
