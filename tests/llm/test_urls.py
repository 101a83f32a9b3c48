"""Test URL parsing and filtering. All hosts in these tests are fictitious."""

import random

import duckdb
import pytest

from starsmelt.llm import queries
from starsmelt.llm.sql import URL_RULE_MATCHES_SQL
from starsmelt.llm.urls import _entropy, fit_url_filter, classify_urls, label_by_terms
from tests.helpers import as_multiset, get_query_plan

LABELLED_SCHEMA = "url string, blocked boolean"

CASES = {
    "https://WWW.Example.NET/en/a?x=/de/": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/#a?b": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "a/b://É.example.com/de/\nc://x.org/fr/": (
        "É.example.com",
        "/de/\nc://x.org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://planet/" + "ab/" * 50_000: ("planet", "/" + "ab/" * 50_000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def random_labelled_urls(seed):
    """Yield (url, blocked) pairs, blocking URLs with a random hex host, a suspicious TLD or many query parameters."""
    rng = random.Random(seed)
    for _ in range(600):
        name, page = (
            "".join(rng.choices(["ba", "ne", "tor", "li"], k=3)) for _ in range(2)
        )
        kind = rng.randrange(6)
        suffix = rng.choice(["com", "org", "co.uk"])
        host = {0: f"{rng.getrandbits(48):x}.{suffix}", 1: f"{name}.zip"}.get(
            kind, f"{name}.{suffix}"
        )
        yield f"https://{host}/{page}?" + "&".join(
            ["k=v"] * (6 if kind == 2 else kind % 2)
        ), kind < 3


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    allow_all_model = fit_url_filter(
        spark.createDataFrame([(None, True), ("http://a.net", None)], LABELLED_SCHEMA)
    )
    classified_df = classify_urls(
        spark.createDataFrame([(url,) for url in CASES], "url string"),
        allow_all_model,
        queries.URL_RULES,
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in classified_df.collect()
    } == CASES


def test_entropy(spark):
    df = spark.createDataFrame([("",), ("aaaa",), ("ab🙂c",), ("aabc",)], "url string")
    assert [bits for (bits,) in df.select(_entropy("url")).collect()] == pytest.approx(
        [0, 0, 2, 1.5]
    )


def test_tree_model_is_accurate_on_unseen_urls(spark):
    train_df, test_df = (
        spark.createDataFrame(random_labelled_urls(seed), LABELLED_SCHEMA)
        for seed in (1, 2)
    )
    rows = classify_urls(test_df, fit_url_filter(train_df, sample_rows=500)).collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 0.98 * len(
        rows
    )


def test_terms_match_only_whole_words_in_host(spark):
    urls = ["http://Best-Casino7.com/", "http://roads.com/casino", None]
    labelled_df = label_by_terms(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    assert [row.blocked for row in labelled_df.collect()] == [True, False, False]


def test_query_matches_sql_and_blocks_unwanted_hosts_without_udfs(spark, folder):
    classified_df = queries.url_filter(spark, folder)
    pages_df = spark.read.parquet(f"{folder}/pages.parquet")
    expected = (
        duckdb.connect()
        .register("pages", pages_df.toArrow())
        .sql(URL_RULE_MATCHES_SQL)
        .fetchall()
    )
    rows = classified_df.collect()
    assert as_multiset(
        [(*row[:4], row.rule and row.verdict) for row in rows]
    ) == as_multiset(expected)
    assert all(
        (row.verdict == "block") == ("-" in row.host) for row in rows if not row.rule
    )
    assert not any(
        node in get_query_plan(classified_df) for node in ("Python", "Arrow", "UDF")
    )
