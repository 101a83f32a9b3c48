"""Predefined queries that run each operator on a directory of Parquet tables and return one summary row per input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, sha2, size

from starsmelt.llm import bpe
from starsmelt.llm.bpe_vocabulary import Vocabulary
from starsmelt.llm.decontamination import flag_contaminated
from starsmelt.llm.html_text import extract_text
from starsmelt.llm.language import fit_language_classifier, identify_language
from starsmelt.llm.near_duplicates import group_near_duplicates
from starsmelt.llm.quality import judge_quality
from starsmelt.llm.recompression import remove_repeated_passages
from starsmelt.llm.samples import held_out
from starsmelt.llm.suffix_dedup import remove_repeated_bytes
from starsmelt.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starsmelt.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_filter,
    classify_urls,
    label_by_terms,
)
from starsmelt.llm.words import extract_words
from starsmelt.sources.folder import make_parquet_reader

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def load_default_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary from the directory given by the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_parquet_reader(spark, data_dir)("documents").select("doc_id", "text")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the held-out split."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        make_parquet_reader(spark, data_dir)("labels").filter(~held_out()),
    )


def _sha256(column: Column | str, alias: str) -> Column:
    return sha2(column, 256).alias(alias)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a hash of its remaining words."""
    digest = _sha256(concat_ws(" ", extract_words(col("kept_text"))), "kept_sha256")
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and matched benchmark items with word edit distances."""
    flagged_df = flag_contaminated(
        _read_documents(spark, data_dir),
        make_parquet_reader(spark, data_dir)("benchmark"),
    )
    return flagged_df.select(
        "doc_id", "contaminated", size("matches").alias("n_matches"), "matches"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality filter, and the rules it fails."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return judge_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's counts and a hash of its remaining bytes."""
    span_count = size("removed_spans").cast("long").alias("n_spans")
    deduplicated_df = remove_repeated_bytes(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        _sha256("kept_bytes", "kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible text of each page and its length in characters."""
    pages_df = extract_text(
        make_parquet_reader(spark, data_dir)("pages").select("page_id", "html")
    )
    return pages_df.select(
        "page_id", "text", length("text").cast("long").alias("n_chars")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    model = fit_language_classifier(
        make_parquet_reader(spark, data_dir)("documents").filter(~held_out())
    )
    predictions_df = identify_language(_read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, at a similarity of 0.8 on shingles of five words."""
    return group_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "class_size", "is_first"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``, falling back to a tree model trained on unwanted host names."""
    pages_df = make_parquet_reader(spark, data_dir)("pages").select("page_id", "url")
    classified_df = classify_urls(
        pages_df, fit_url_filter(label_by_terms(pages_df)), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded text."""
    round_trip_df = bpe.encode_and_decode(
        _read_documents(spark, data_dir), load_default_vocabulary()
    )
    return round_trip_df.select(
        "doc_id",
        "n_tokens",
        _sha256("tokens", "ids_sha256"),
        _sha256("decoded_text", "decoded_sha256"),
    )
