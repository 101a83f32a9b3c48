"""Identify languages in two steps: first the family, then the language within it.

Texts are vectorized as hashed byte n-grams. One-vs-rest linear support vector machines (SVMs) select the family.
One-vs-one SVMs then vote on the language within it, so each only has to separate two closely related languages.
Prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsmelt.llm.arrays import Texts, struct_array
from starsmelt.llm.documents import expand_struct
from starsmelt.llm.gru import sigmoid
from starsmelt.llm.samples import SampleSize, draw_sample, text_metadata_columns
from starsmelt.llm.tasks import iter_chunks, make_text_udf, to_utf8_bytes
from starsmelt.llm.words import classify_characters, class_table, fold_case

UNDETERMINED = "und"

# Related languages by ISO 639-1 code. An unlisted language forms its own family.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "Romance": "ca es fr gl it la oc pt ro".split(),
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "Baltic": "lt lv".split(),
    "Celtic": "br cy ga gd".split(),
    "Indo-Iranian": "bn fa gu hi ku mr ne pa ps ur".split(),
    "Uralic": "et fi hu".split(),
    "Turkic": "az kk ky tk tr tt uz".split(),
    "Semitic": "am ar he mt".split(),
    "Austronesian": "id jv ms su tl".split(),
}

DIMENSION_BITS = 13
_NGRAM_SIZES = (2, 3, 4)
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_CLASSES = (r"\p{M}", r"\p{L}")

_SVM_PENALTY = 1.0
_EPOCHS = 8
# Maps the target training margin of 1 to a confidence of about 0.98.
_MARGIN_SLOPE = 4.0

# The indices and values of a vector's nonzero entries.
_SparseVector = tuple[np.ndarray, np.ndarray]


def _vectorize(texts: Texts) -> np.ndarray:
    """Return the square roots of the n-gram frequencies of each text's letters, or zeros if it has no letters."""
    padded = Texts.of([b" %b   " % text for text in fold_case(texts)])
    char_classes = classify_characters(padded.data, class_table(*_LETTER_CLASSES))
    letters = np.append(
        np.where(char_classes > 0, padded.data, 0x20), np.frombuffer(b"   ", np.uint8)
    )
    four_grams = np.ndarray(
        len(char_classes), dtype="<u4", buffer=letters, strides=(1,)
    ).copy()
    row_offsets = np.repeat(np.arange(len(texts)) << DIMENSION_BITS, padded.sizes)
    # Map n-grams that start with two spaces to feature 0. This includes those that cross into the next text.
    four_grams[four_grams & 0xFFFF == 0x2020] = 0

    counts = np.zeros((len(texts), 1 << DIMENSION_BITS), dtype=np.float32)
    for size in _NGRAM_SIZES:
        feature_indices = (
            four_grams & (1 << 8 * size) - 1
        ) * _FIBONACCI_MULTIPLIER >> 32 - DIMENSION_BITS
        counts += np.bincount(
            row_offsets + feature_indices, minlength=counts.size
        ).reshape(counts.shape)
    counts[:, 0] = 0
    counts[
        np.maximum.reduceat(char_classes, padded.offsets[:-1]) < len(_LETTER_CLASSES)
    ] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_svm(
    positives: Sequence[_SparseVector], negatives: Sequence[_SparseVector]
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008). Expects unit vectors."""
    examples = [*positives, *negatives]
    ridge = 0.5 / _SVM_PENALTY
    weights = np.zeros(1 << DIMENSION_BITS, dtype=np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            (feature_indices, values), label = examples[i], (
                1 if i < len(positives) else -1
            )
            gradient = (
                label * float(weights.take(feature_indices) @ values)
                - 1
                + ridge * duals[i]
            )
            if delta := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += delta
                weights[feature_indices] += label * delta * values
    return weights


@dataclass(frozen=True)
class FamilyClassifier:
    """A family's one-vs-rest SVM, and a one-vs-one SVM for each pair of its languages in ``combinations`` order."""

    languages: Sequence[str]
    against_others: np.ndarray
    duels: Sequence[np.ndarray]

    def choose(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's most-voted language and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(self.languages), len(vectors)))
        min_confidence = np.ones_like(votes)
        for pair, weights in zip(
            combinations(range(len(self.languages)), 2), self.duels
        ):
            margins = vectors @ weights
            for language, signed_margins in zip(pair, (margins, -margins)):
                votes[language] += signed_margins > 0
                min_confidence[language] = np.minimum(
                    min_confidence[language], sigmoid(_MARGIN_SLOPE * signed_margins)
                )
        predictions = np.argmax(votes + min_confidence / 2, axis=0)
        return (
            np.array(self.languages, dtype=object)[predictions],
            min_confidence[predictions, np.arange(len(vectors))],
        )


def fit_language_classifier(
    documents: DataFrame,
    sample_size: SampleSize = SampleSize(),
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    text: str = "text",
    lang: str = "lang",
) -> list[FamilyClassifier]:
    """Train the classifier on a sample of full texts for each ``lang`` value, limited by ``sample_size``.

    Null languages and texts without letters are ignored, and duplicates count once. Tags such as ``pt-BR`` belong to
    the family of their primary subtag.
    """
    labelled_df = documents.select(
        *text_metadata_columns(text), documents[lang].cast("string").alias("label")
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    examples = {}
    languages_by_family = defaultdict(list)
    for language, column in draw_sample(
        documents, text, labelled_df, sample_size
    ).texts.items():
        dense = (
            vector
            for _, texts in iter_chunks(column)
            for vector in _vectorize(texts)
            if vector.any()
        )
        if sparse := [
            (np.flatnonzero(vector).astype(np.uint16), vector[vector > 0])
            for vector in dense
        ]:
            code = language.lower().partition("-")[0]
            examples[language] = sparse
            languages_by_family[family_by_language.get(code, code)].append(language)

    def fit_family(languages: Sequence[str]) -> FamilyClassifier:
        positives = [vector for language in languages for vector in examples[language]]
        negatives = [
            vector
            for language in examples
            if language not in languages
            for vector in examples[language]
        ]
        pairwise_svms = [
            _fit_svm(examples[first], examples[second])
            for first, second in combinations(languages, 2)
        ]
        return FamilyClassifier(
            languages, _fit_svm(positives, negatives), pairwise_svms
        )

    return [fit_family(languages) for languages in languages_by_family.values()]


def _identify_chunk(texts: Texts, model: Sequence[FamilyClassifier]) -> pa.StructArray:
    languages = np.full(len(texts), UNDETERMINED, dtype=object)
    scores = np.zeros(len(texts))
    if model:
        vectors = _vectorize(texts)
        margins = np.stack([vectors @ family.against_others for family in model])
        predicted_families = np.where(vectors.any(axis=1), margins.argmax(axis=0), -1)
        family_confidences = 1 / np.exp(
            _MARGIN_SLOPE / 2 * (margins - margins.max(axis=0))
        ).sum(axis=0)
        for family_index, family in enumerate(model):
            rows = np.flatnonzero(predicted_families == family_index)
            languages[rows], language_confidences = family.choose(vectors[rows])
            scores[rows] = family_confidences[rows] * language_confidences
    return struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)


def identify_language(
    documents: DataFrame, model: Sequence[FamilyClassifier], *, text: str = "text"
) -> DataFrame:
    """Add each full text's predicted language as ``lang_pred``, with a margin-based confidence ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model had no training data. Ties go
    to the language that sorts first. Rows are classified independently, so ids and duplicates don't affect the result.
    Existing columns with the output names are overwritten.
    """
    predict_chunk = partial(_identify_chunk, model=model)
    predict_udf = make_text_udf(
        documents.sparkSession, predict_chunk, "lang_pred string, score double"
    )
    return expand_struct(documents, predict_udf(to_utf8_bytes(text)))
