"""Test that every operator handles nulls, duplicate rows, empty tables and column name collisions."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from starsmelt.llm import bpe
from starsmelt.llm.decontamination import flag_contaminated
from starsmelt.llm.html_text import extract_text
from starsmelt.llm.language import fit_language_classifier, identify_language
from starsmelt.llm.near_duplicates import group_near_duplicates
from starsmelt.llm.quality import judge_quality
from starsmelt.llm.recompression import remove_repeated_passages
from starsmelt.llm.suffix_dedup import remove_repeated_bytes
from starsmelt.llm.toxicity import fit_toxicity, score_toxicity
from starsmelt.llm.urls import fit_url_filter, classify_urls
from tests.helpers import as_multiset, table
from tests.llm.corpora import DOCUMENT_SCHEMA, random_text

ROWS = [
    (1, None),
    (2, ""),
    (None, None),
    (None, "no id"),
    (3, "twice"),
    (3, "twice"),
    (3, "other"),
    (-4, random_text(1, 99)),
]
# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = "doc variant spans node class bag label size digest first start suffix _working_0 _WORKING_1".split()

# Each operator's main output column and its expected value for a null or empty text.
EMPTY_RESULTS = {
    "passages": ("n_removed", 0),
    "contamination": ("contaminated", False),
    "toxicity": ("score", 0),
    "quality": ("kept", False),
    "bytes": ("n_bytes", 0),
    "html": ("text", ""),
    "language": ("lang_pred", "und"),
    "near duplicates": ("class_id", 1),
    "urls": ("host", ""),
    "tokens": ("n_tokens", 0),
}


def run_operator(name, df, vocabulary):
    """Run the named operator on the ``body`` column, fitting any model it needs on the same DataFrame."""
    labelled_df = df.withColumns(
        {"toxic": pmod("doc_id", 2), "lang": pmod("doc_id", 2)}
    )
    urls_df = labelled_df.selectExpr("body AS url", "toxic AS blocked")
    benchmark_df = df.select(col("doc_id").alias("item_id"), col("body").alias("text"))
    operators = {
        "passages": partial(remove_repeated_passages, df, text="body"),
        "contamination": partial(flag_contaminated, df, benchmark_df, text="body"),
        "toxicity": lambda: score_toxicity(
            df, fit_toxicity(df, labelled_df, steps=2, text="body"), text="body"
        ),
        "quality": partial(judge_quality, df, text="body"),
        "bytes": partial(remove_repeated_bytes, df, text="body"),
        "html": partial(extract_text, df, html="body"),
        "language": lambda: identify_language(
            df, fit_language_classifier(labelled_df, text="body"), text="body"
        ),
        "near duplicates": partial(group_near_duplicates, df, text="body"),
        "urls": lambda: classify_urls(df, fit_url_filter(urls_df, trees=1), url="body"),
        "tokens": lambda: bpe.decode(
            bpe.encode(df, vocabulary, text="body"), vocabulary
        ),
    }
    return operators[name]()


@pytest.mark.parametrize("name", EMPTY_RESULTS)
def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary, name):
    output_column, expected_for_empty_text = EMPTY_RESULTS[name]
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).selectExpr("5L", "string(X'61FF20C3')")
    input_df = (
        table(DOCUMENT_SCHEMA, ROWS)
        .union(invalid_utf8_df)
        .toDF("doc_id", "body")
        .coalesce(2)
    )
    result_df = run_operator(
        name,
        input_df.withColumns(
            dict.fromkeys([*INTERNAL_COLUMN_NAMES, output_column], lit("own"))
        ),
        vocabulary,
    )

    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.select(
        "doc_id", F.hex("body"), output_column, *INTERNAL_COLUMN_NAMES
    ).collect()
    assert as_multiset([row[:2] for row in rows]) == as_multiset(
        input_df.select("doc_id", F.hex("body"))
    )
    assert {value for row in rows for value in row[3:]} == {"own"}
    assert [row[2] for row in rows if not row[1]] == [expected_for_empty_text] * 3


@pytest.mark.parametrize("name", EMPTY_RESULTS)
def test_handles_empty_table(vocabulary, name):
    result_df = run_operator(name, table("doc_id long, body string", []), vocabulary)
    assert EMPTY_RESULTS[name][0] in result_df.columns and result_df.collect() == []
