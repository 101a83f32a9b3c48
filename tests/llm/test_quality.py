import duckdb
import pytest

from starsmelt.llm import queries
from starsmelt.llm.quality import Threshold, judge_quality
from starsmelt.llm.sql import QUALITY_COUNTS_SQL
from tests.llm.corpora import collect_by_doc_id, random_texts_with_repeats, table

# Sixty distinct synthetic words, with a stop word before every other one.
WORDS = [
    word
    for a in "bcdfgh"
    for b in "aeiou"
    for word in (f"{a}{b}lm", "the", f"{b}{a}ter")
]
CLEAN_TEXT = " ".join(WORDS)
LINES = [" ".join(WORDS[start : start + 9]) for start in range(0, len(WORDS), 9)]


def assert_counts_match_sql(quality_df, documents_df):
    expected = (
        duckdb.connect()
        .register("documents", documents_df.toArrow())
        .sql(QUALITY_COUNTS_SQL)
    )
    assert sorted(map(tuple, quality_df.select(expected.columns).collect())) == sorted(
        expected.fetchall()
    )


def test_counts_match_sql_on_edge_case_texts(spark):
    edge_cases = [
        None,
        "",
        " \t\n",
        "a\n\na\n \n \na \na",
        "🙂 <é>\x0b#&| x",
        "a b c d e",
        "a a a a a a",
        "x y " * 30_000,
    ]
    documents_df = table(
        spark,
        edge_cases + random_texts_with_repeats(1, 200, ["a", "b", "c\n", "$"], " "),
    )
    assert_counts_match_sql(judge_quality(documents_df), documents_df)


def test_query_matches_sql(spark, folder):
    assert_counts_match_sql(
        queries.quality_rules(spark, folder),
        spark.read.parquet(f"{folder}/documents.parquet"),
    )


def test_each_rule_flags_only_its_own_violation(spark):
    failing_text_by_rule = {
        "n_words": "far too short",
        "repeat_word_ratio": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "mean_word_length": f"{CLEAN_TEXT} {'x' * 2000}",
        "symbol_ratio": " | ".join(WORDS),
        "capital_ratio": CLEAN_TEXT.upper().replace("THE", "the"),
        "digit_ratio": CLEAN_TEXT.replace("lm", "123456"),
        "stop_word_ratio": CLEAN_TEXT.replace("the ", ""),
        "duplicate_line_ratio": "\nmenu\n".join(LINES),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in LINES),
        "ellipsis_line_ratio": "...\r\n".join(LINES),
    }
    rows_by_id = collect_by_doc_id(
        judge_quality(table(spark, [*failing_text_by_rule.values(), CLEAN_TEXT]))
    )
    assert [
        rows_by_id[doc_id].failed_rules for doc_id in range(len(failing_text_by_rule))
    ] == [[rule] for rule in failing_text_by_rule]
    assert [doc_id for doc_id, row in rows_by_id.items() if row.kept] == [
        len(failing_text_by_rule)
    ]


@pytest.mark.parametrize(
    "thresholds, kept", [([], True), ([Threshold("n_words", at_most=49)], False)]
)
def test_base_rule_has_inclusive_bound_and_applies_with_any_thresholds(
    spark, thresholds, kept
):
    texts = [" ".join(WORDS[:size] + WORDS[:5]) for size in (45, 44)]
    rows_by_id = collect_by_doc_id(judge_quality(table(spark, texts), thresholds))
    assert [
        (row.n_repeat_words, row.base_failed, row.kept) for row in rows_by_id.values()
    ] == [
        (10, False, kept),
        (10, True, False),
    ]


def test_filter_decisions_match_quality_labels(spark, folder):
    labelled_df = queries.quality_rules(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    rows = labelled_df.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)


def test_plan_has_no_python_udf_or_shuffle(spark, folder):
    plan = (
        queries.quality_rules(spark, folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange", "Generate"))
