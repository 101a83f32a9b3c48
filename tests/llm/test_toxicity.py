"""Test the toxicity classifier. The insults in these texts are synthetic test data."""

import random

import numpy as np
import pytest

from starsmelt.llm import queries
from starsmelt.llm.arrays import Texts
from starsmelt.llm.gru import ForwardPass, init_weights
from starsmelt.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from tests.llm.corpora import collect_by_doc_id, random_text, table

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockheaded", "dunderpate", "lackwit", "clodpoll"]


def random_toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = random_text(seed, num_words, 300).split()
    for _ in range(3):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        random_toxic_text(seed, 90) if seed % 4 == 0 else random_text(seed, 90, 300)
        for seed in range(400)
    ] + [None, ""]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(402)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (2, 7),
    ]
    return fit_toxicity(
        table(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA), steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(0, 0.3, value.shape)
        for name, value in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 5, 3))
    mask = np.arange(6)[:, None] <= np.arange(5)
    logit_gradients = rng.normal(size=5)
    weight_gradients, input_gradients = ForwardPass(weights, inputs, mask).backward(
        logit_gradients
    )
    baseline_loss = ForwardPass(weights, inputs, mask).logits @ logit_gradients
    for values, gradient in [
        (inputs, input_gradients),
        *((weights[name], weight_gradients[name]) for name in weights),
    ]:
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        loss_delta = (
            ForwardPass(weights, inputs, mask).logits @ logit_gradients - baseline_loss
        )
        values -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_detects_insults_at_any_position(model):
    words = random_text(999, 130, 300).split()
    texts = [
        " ".join([*words[:position], "LACKWIT! Clodpoll,", *words[position:]]).encode()
        for position in range(131)
    ]
    assert model.scores(Texts.of(texts)).min() >= TOXICITY_THRESHOLD


def test_scores_long_clean_and_empty_texts(spark, model):
    long_text = random_text(998, 150_000, 300)
    rows_by_id = collect_by_doc_id(
        score_toxicity(
            table(
                spark,
                [long_text, f"{long_text} dunderpate lackwit", "w1", None, "", "?!"],
            ),
            model,
        )
    )
    assert [rows_by_id[doc_id].predicted for doc_id in range(6)] == [0, 1, 0, 0, 0, 0]
    assert [rows_by_id[doc_id].score for doc_id in range(3, 6)] == [0, 0, 0]


def test_character_features_generalize_to_unseen_spellings(model):
    inflected_score, clean_score = model.scores(
        Texts.of([b"w1 w2 dunderpates w3 lackwitted w4", b"w1 w2 unheard w3 words w4"])
    )
    assert inflected_score > 5 * clean_score


@pytest.mark.parametrize(
    "labels, share", [([], 0.1), ([(0, 0)], 0.05), ([(0, 0), (1, 1)], 1.1 / 3)]
)
def test_falls_back_to_base_rate_without_examples_of_both_classes(spark, labels, share):
    documents_df = table(spark, ["some words", None])
    model = fit_toxicity(documents_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [
        row.score for row in score_toxicity(documents_df, model).collect()
    ] == pytest.approx([share, share])


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet"))
    rows = (
        queries.toxicity(spark, str(data_dir / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.9 * sum(row.predicted for row in rows)
