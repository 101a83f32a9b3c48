"""Five-stage pipeline that turns raw documents into training tokens.

The stages are toxicity filtering, near-duplicate removal, substring deduplication, benchmark decontamination and
tokenization. Each stage takes the Spark session, the output of the previous stage, and the directory that contains
the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage processes texts without truncation, accepts null ids and texts, and returns an empty DataFrame for empty
input. All but the last preserve the input columns, regardless of their names. Ties are broken by the smallest id.
Duplicate rows are treated identically, except in near-duplicate removal, which keeps one of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from starsmelt.llm import bpe
from starsmelt.llm.decontamination import flag_contaminated
from starsmelt.llm.near_duplicates import drop_near_duplicates
from starsmelt.llm.queries import load_default_vocabulary, train_toxicity_model
from starsmelt.llm.recompression import remove_repeated_passages
from starsmelt.llm.toxicity import score_toxicity
from starsmelt.llm.workspace import Workspace
from starsmelt.sources.folder import make_parquet_reader


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, packing non-text columns into a ``rest`` struct so operators can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unpack_extra_columns(
    packed: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the original columns of ``docs``, applying any column ``overrides``."""
    column_exprs = {"text": col("text")} | overrides
    return packed.select(
        *(
            column_exprs.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    scored = score_toxicity(
        _pack_extra_columns(docs), train_toxicity_model(spark, sf_dir)
    )
    return _unpack_extra_columns(scored.filter(col("predicted") == 0), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Texts without words are one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier and update ``n_chars``. Drop documents whose words are all removed.

    Documents with nothing to remove, including those with null text, are returned unchanged.
    """
    deduped = remove_repeated_passages(_pack_extra_columns(docs))
    is_unchanged = col("n_removed") == 0
    retained = deduped.filter(is_unchanged | (col("n_removed") < col("n_words")))
    text = when(is_unchanged, col("text")).otherwise(col("kept_text"))
    n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(length("kept_text"))
    return _unpack_extra_columns(retained, docs, text=text, n_chars=n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged = flag_contaminated(
        _pack_extra_columns(docs), make_parquet_reader(spark, sf_dir)("benchmark")
    )
    return _unpack_extra_columns(flagged.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed ``tokens`` with a round-trip check. Null text has no tokens and passes."""
    encoded = bpe.encode_and_decode(
        docs.select("doc_id", "text"), load_default_vocabulary()
    )
    round_trip = col("decoded_text") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id", "n_tokens", "tokens", round_trip.alias("round_trip")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory.

    Each result is deleted once the next is complete, so the directory holds at most two copies of the corpus.
    """
    docs = make_parquet_reader(spark, sf_dir)("documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark, "pipeline") as workspace:
        for stage in filter_stages:
            docs = workspace.supersede(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))
