"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees on lexical features.

The trees are trained with MLlib and compiled into ``CASE`` expressions, so features, rules and trees all run as
Spark built-in functions. The only join is against the host suffix statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starsmelt.llm.documents import get_temp_column_name, expand_struct
from starsmelt.operators.joins import enrich
from starsmelt.scratch import materialize

ALLOW, BLOCK = "allow", "block"

SAMPLE_ROWS = 20_000
TREES = 12
TREE_DEPTH = 4
LEARNING_RATE = 0.3

# Words in the host names of gambling, drug, adult, advertising and link-farm sites.
UNWANTED_TERMS = (
    "ads adult bet bets betting casino pills poker porn spam viagra warez xxx".split()
)


class Rule(NamedTuple):
    """Matches URLs on the lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


class Split(NamedTuple):
    """An internal decision tree node. Leaves are represented as floats."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble whose outputs sum to the log odds of blocking, plus statistics per host ``suffix``."""

    trees: Sequence[Split | float]
    suffixes: DataFrame


def _sanitize_url(url: Column) -> Column:
    return make_valid_utf8(coalesce(url, lit("")))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(_sanitize_url(url), r"://([^/?#]*)([^?#]*)\??([^#]*)", group)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _parts(url: Column) -> dict[str, Column]:
    # The suffix is the last domain label, or the last two as in co.uk, excluding the port.
    suffix = regexp_extract(
        extract_host(url),
        r"\.((?:(?:ac|co|com|edu|gov|net|org)\.(?=..\b))?[^.:]+)\.?(:\d*)?$",
        1,
    )
    return {
        "url": _sanitize_url(url),
        "host": extract_host(url),
        "path": _extract_url_part(url, 2),
        "query": _extract_url_part(url, 3),
        "suffix": suffix,
    }


def _entropy(column_name: str) -> Column:
    """Compute the Shannon entropy of each string in bits per character."""
    text = col(column_name)
    distinct_chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probabilities = transform(
        distinct_chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _feature_columns() -> dict[str, Column]:
    """Build the model's feature expressions from the ``_parts`` columns and the suffix statistics."""

    def count_matches(part: str, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    def digit_ratio(part: str) -> Column:
        return count_matches(part, "[0-9]") / greatest(length(part), lit(1))

    features = {
        "length": length("url"),
        "host_length": length("host"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": count_matches("query", "[^&]+"),
        "escapes": count_matches("url", "%"),
        "suffix_urls": coalesce("suffix_urls", lit(0)),
        "suffix_block_rate": coalesce("suffix_block_rate", lit(0)),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _with_features(
    df: DataFrame, url: Column, passthrough: Column, suffix_stats: DataFrame
) -> DataFrame:
    url_parts = df.select(
        passthrough, *(part.alias(name) for name, part in _parts(url).items())
    )
    return enrich(url_parts, suffix_stats, "suffix").withColumns(_feature_columns())


def label_by_terms(
    pages: DataFrame, terms: Sequence[str] = UNWANTED_TERMS, *, url: str = "url"
) -> DataFrame:
    """Bootstrap weak labels by marking each ``url`` as ``blocked`` if any word in its host is in ``terms``."""
    host_words = split(extract_host(col(url)), "[^a-z]+")
    return pages.select(
        col(url).alias("url"),
        arrays_overlap(host_words, lit(list(terms))).alias("blocked"),
    )


def _parse_tree(
    node: JavaObject, feature_names: Sequence[str], weight: float
) -> Split | float:
    if not node.numDescendants():
        return weight * node.prediction()
    children = (
        _parse_tree(child, feature_names, weight)
        for child in (node.leftChild(), node.rightChild())
    )
    return Split(
        feature_names[node.split().featureIndex()], node.split().threshold(), *children
    )


def fit_url_filter(
    labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, *, trees: int = TREES
) -> UrlModel:
    """Train a URL classifier from the ``url`` and ``blocked`` columns.

    Suffix statistics cover all rows; the trees are fitted on the ``sample_rows`` URLs with the lowest hashes. Rows
    with nulls are ignored, and a URL with both labels is blocked. With no training rows, the model allows everything.
    """
    url_labels = labelled.select("url", col("blocked").cast("double")).dropna()
    url_labels = url_labels.groupBy("url").agg(F.max("blocked").alias("label"))
    # Smooth with a pseudocount of ten allowed URLs so one or two examples can't dominate a rare suffix.
    block_rate = (F.sum("label") / (count("*") + 10)).alias("suffix_block_rate")
    by_suffix = url_labels.groupBy(_parts(col("url"))["suffix"].alias("suffix"))
    suffix_stats = materialize(
        by_suffix.agg(count("*").alias("suffix_urls"), block_rate), "url-suffixes"
    )

    feature_names = list(_feature_columns())
    sampled_urls = url_labels.orderBy(xxhash64("url")).limit(sample_rows)
    train = _with_features(sampled_urls, col("url"), col("label"), suffix_stats)
    train = materialize(
        train.select("label", array(*feature_names).alias("features")), "url-sample"
    )
    if train.isEmpty():
        return UrlModel([float("-inf")], suffix_stats)
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        minInfoGain=1e-9,
        seed=0,
    )
    model = gbt.fit(train.withColumn("features", array_to_vector("features")))
    # MLlib's margin is half the log odds.
    ensemble = zip(model.trees, model.treeWeights)
    return UrlModel(
        [
            _parse_tree(tree._java_obj.rootNode(), feature_names, 2 * weight)
            for tree, weight in ensemble
        ],
        suffix_stats,
    )


def _compile_tree(tree: Split | float) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    return when(
        col(tree.feature) <= tree.threshold, _compile_tree(tree.at_most)
    ).otherwise(_compile_tree(tree.above))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null. Ties go to the first rule listed."""

    def compile_rule(rule: Rule) -> Column:
        matches = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            matches,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(compile_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    *,
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule``, the model's ``block_score`` and the ``verdict``.

    A matching rule sets the verdict; otherwise scores at or above ``threshold`` are blocked. A null URL, or one
    without ``://``, has an empty host and path, matches no rule and is still scored. Rows are classified independently,
    so IDs and duplicates have no effect. Existing columns with the same names as the outputs are overwritten.
    """
    row_col = get_temp_column_name(pages)
    featurized = _with_features(
        pages, col(url), struct("*").alias(row_col), model.suffixes
    )
    rule = _longest_matching_rule(rules)
    score = 1 / (1 + exp(-sum(map(_compile_tree, model.trees))))
    scored = featurized.select(
        row_col, "host", "path", rule.alias("rule"), score.alias("block_score")
    )
    verdict = coalesce(
        "rule.verdict", when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    outputs = struct(
        "host",
        "path",
        col("rule.name").alias("rule"),
        "block_score",
        verdict.alias("verdict"),
    )
    return expand_struct(
        scored.select(f"{row_col}.*", outputs.alias(row_col)), col(row_col)
    ).drop(row_col)
