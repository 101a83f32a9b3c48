import re

import pytest

import corpus_pipeline
from starsmelt.llm.words import WORD_PATTERN
from starsmelt.scratch import materialize
from tests.helpers import as_multiset, table
from tests.llm.corpora import random_text
from tests.llm.test_near_duplicates import brute_force_class_representatives
from tests.llm.test_recompression import brute_force_filter

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, rest string"


def test_each_stage_processes_full_output_of_previous_stage(spark, folder, monkeypatch):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]

    def wrap_stage(name, stage):
        def run_and_capture(*args):
            stage_dfs.append(materialize(stage(*args), name))
            return stage_dfs[-1]

        return name, run_and_capture

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    token_rows = corpus_pipeline.run(spark, folder).collect()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, near_deduped, passage_deduped, decontaminated = (
        dict(sorted(df.select("doc_id", "text").collect())) for df in stage_dfs[:-1]
    )

    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    assert sum(
        row.toxic == (row.doc_id not in non_toxic) for row in labels
    ) >= 0.95 * len(labels)
    assert non_toxic.items() < raw.items()
    assert list(near_deduped) == [
        list(non_toxic)[index]
        for index in sorted(set(brute_force_class_representatives(non_toxic.values())))
    ]
    expected = {
        doc_id: words
        for doc_id, words in zip(
            near_deduped, brute_force_filter(near_deduped.values(), 20)
        )
        if words
    }
    assert {
        doc_id: re.findall(WORD_PATTERN, text)
        for doc_id, text in passage_deduped.items()
    } == expected
    assert stage_dfs[3].filter("n_chars <> length(text)").isEmpty()

    benchmark_items = [
        row.text for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    ]
    assert decontaminated.items() < passage_deduped.items() and not any(
        item in text for item in benchmark_items for text in decontaminated.values()
    )
    assert sorted(row.doc_id for row in token_rows) == list(decontaminated) and all(
        row.round_trip for row in token_rows
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, None),
            (None, "no id", "en"),
            (2, random_text(1, 50), None, "web", 7, "a", "b"),
        ],
    ],
)
def test_clean_edge_case_rows_pass_every_stage_unchanged(spark, data_dir, rows):
    documents_df = table(DOCUMENT_SCHEMA, rows)
    folder = str(data_dir / "sf0.001")
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        assert as_multiset(stage(spark, documents_df, folder)) == as_multiset(
            documents_df
        )
    assert [
        row.round_trip for row in tokenize(spark, documents_df, folder).collect()
    ] == [True] * len(rows)
