import random
import zlib

import pytest
from pyspark.sql.functions import col, lit, when

from starsmelt.llm import queries
from starsmelt.llm.language import fit_language_classifier, identify_language
from starsmelt.llm.samples import (
    SampleSize,
    draw_sample,
    held_out,
    text_metadata_columns,
)
from tests.llm.corpora import collect_by_doc_id, table

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages with real language codes. The first three differ in only one syllable.
SYLLABLES = {
    "da": "og jeg det ikke af",
    "nb-NO": "og jeg det ikke av",
    "sv": "og jeg det ikke är",
    "ru": "он на то ра ли",
    "tlh": "qa pla ghu tlh vo",
}


def random_language_text(language, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_language_text(language, seed, 30), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    return fit_language_classifier(
        spark.createDataFrame(
            [*rows, (None, "da"), ("og", None), ("123", "xx")], LABELLED_SCHEMA
        )
    )


def test_similar_languages_share_a_family_with_one_classifier_per_pair(model):
    classifier_counts = {tuple(family.languages): len(family.duels) for family in model}
    assert classifier_counts == {("da", "nb-NO", "sv"): 3, ("ru",): 0, ("tlh",): 0}


def test_prediction_on_unseen_texts_ignores_case_and_uses_full_text(spark, model):
    texts = [random_language_text(language, 99, 30).upper() for language in SYLLABLES]
    texts.append(
        f"{random_language_text('ru', 1, 2000)} {random_language_text('sv', 2, 100_000)}"
    )
    rows_by_id = collect_by_doc_id(identify_language(table(spark, texts), model))
    assert [rows_by_id[doc_id].lang_pred for doc_id in range(6)] == [*SYLLABLES, "sv"]
    assert all(0.5 < row.score <= 1 for row in rows_by_id.values())


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows_by_id = collect_by_doc_id(
        identify_language(
            table(spark, [None, "", "12 ?! 🙂 ́", "x", "日"]).coalesce(1), model
        )
    )
    assert [rows_by_id[doc_id][2:] for doc_id in range(3)] == [("und", 0)] * 3
    assert rows_by_id[3].lang_pred in SYLLABLES and rows_by_id[4].lang_pred in SYLLABLES


@pytest.mark.parametrize("rows, expected", [([], "und"), ([("og jeg", "da")], "da")])
def test_fits_with_zero_or_one_training_language(spark, rows, expected):
    model = fit_language_classifier(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert (
        identify_language(table(spark, ["anything"]), model).first().lang_pred
        == expected
    )


@pytest.mark.parametrize(
    "size, drawn", [(SampleSize(texts=40), 20), (SampleSize(texts=40, bytes=80), 10)]
)
def test_sample_is_bounded_and_deduplicated(spark, size, drawn):
    df = spark.range(1000, 9000).selectExpr(
        "string(IF(id < 5000, id, 7)) AS text", "id < 5000 AS label"
    )
    sample = draw_sample(
        df, "text", df.select(*text_metadata_columns("text"), "label"), size
    )
    assert {label: len(texts) for label, texts in sample.texts.items()} == {
        False: 1,
        True: drawn,
    }
    assert sample.totals == {False: 1, True: 4000}


def test_sample_excludes_oversized_texts_instead_of_truncating(spark):
    df = table(spark, ["far too long"]).withColumn("label", lit("en"))
    assert (
        draw_sample(
            df,
            "text",
            df.select(*text_metadata_columns("text"), "label"),
            SampleSize(bytes=5),
        ).texts
        == {}
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, folder, tmp_path
):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    masked_df = documents_df.withColumn(
        "lang", when(held_out(), "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        queries.language_id(spark, str(tmp_path)).join(documents_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and row.lang_pred != "hidden"
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
