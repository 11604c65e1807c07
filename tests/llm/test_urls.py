"""Test URL rules and compare log-likelihood ratios against a reference implementation."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from clicksieve.llm.corpus import read_table
from clicksieve.llm.urls import PAGE_RULES, UrlModel, classify_urls, url_verdicts
from tests.build import make_df
from tests.compare import get_physical_plan, collect_rows
from tests.llm.texts import (
    make_df_with_colliding_columns,
    generate_text,
    check_and_drop_colliding_columns,
)

PAGES_SCHEMA = "page_id bigint, url string"
EXAMPLES_SCHEMA = "host string, path string, verdict string"

PARSED = {
    "https://WWW.Example.NET/en/Page?x=/y#z": (
        "www.example.net",
        "/en/Page",
        "example.net/en/",
    ),
    "http://example.net/english": ("example.net", "/english", "net/"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://net/": ("net", "/", "net/"),
    "http://internet/": ("internet", "/", None),
    "http://example.net": ("example.net", "", None),
    "http://example.net?to=/en/": ("example.net", "", None),
    "http://example.net:80/en/": ("example.net:80", "/en/", None),
    "ftp://a.example.com/de/\nx://b/": (
        "a.example.com",
        "/de/\nx://b/",
        "example.com/de/",
    ),
    "://É.ORG/fr/#": ("É.org", "/fr/", "org/fr/"),
    "http://x.org/" + "long/" * 20_000: ("x.org", "/" + "long/" * 20_000, None),
    "example.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_synthetic_sites(seeds):
    alphabets = {"allow": "abcdeilmno", "block": "xzqkwvo-"}
    return [
        (generate_text(seed, 2, alphabet).replace(" ", "") + ".test", "/page", verdict)
        for verdict, alphabet in alphabets.items()
        for seed in seeds
    ]


def log_likelihood(address, examples, order):
    def extract_ngrams(text):
        padded = "\x02" * order + re.sub(r"\d", "0", text) + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for text in examples for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1
    total = 0
    for context, symbol in extract_ngrams(address):
        prob = 1 / 88
        for counts in filter(
            None, (counts_by_context[context[i:]] for i in range(order, -1, -1))
        ):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total += math.log(prob)
    return total / (len(address) + 1)


def assert_log_ratios_match_reference(rows, examples, order):
    address_col = concat("host", "path")
    train_df = examples.filter(pmod(xxhash64(address_col), lit(5)) != 0).select(
        address_col, "verdict"
    )
    texts = defaultdict(set)
    for text, verdict in collect_rows(train_df):
        texts[verdict].add(text)
    assert rows
    for row in rows:
        address = row.host + row.path
        block, allow = (
            log_likelihood(address, texts[v], order) for v in ("block", "allow")
        )
        assert row.log_ratio == pytest.approx(block - allow, abs=1e-8)


def test_url_parsing_and_rule_matching(spark, as_if_huge):
    pages = make_df_with_colliding_columns(
        spark, PAGES_SCHEMA, [(None, url) for url in PARSED] * 2
    )
    rows = check_and_drop_colliding_columns(
        classify_urls(pages.withColumn("host", lit("stale")), PAGE_RULES)
    )
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in PAGE_RULES}
    assert Counter(row["url"] for row in rows) == dict.fromkeys(PARSED, 2)
    for row in rows:
        assert (row["host"], row["path"], row["rule"]) == PARSED[row["url"]]
        model_verdict = "block" if row["block_chance"] > 0.5 else "allow"
        assert row["verdict"] == rule_verdicts.get(row["rule"], model_verdict)


def test_log_ratios_and_held_out_accuracy(spark):
    examples = make_df(spark, EXAMPLES_SCHEMA, make_synthetic_sites(range(150)))
    model = UrlModel.fit(examples, order=3, min_count=1)
    rows = model.score(
        make_df(spark, EXAMPLES_SCHEMA, make_synthetic_sites(range(200, 215)))
    ).collect()
    assert_log_ratios_match_reference(rows, examples, order=3)
    assert all(abs(row.block_chance - (row.verdict == "block")) < 0.25 for row in rows)


def test_model_too_large_to_broadcast_retains_all_contexts(spark, as_if_huge):
    rng = random.Random(3)
    hosts = ["".join(rng.choices(string.ascii_lowercase, k=80)) for _ in range(1_000)]
    sites = [(host, "/", rng.choice(["allow", "block"])) for host in hosts]
    examples = make_df(spark, EXAMPLES_SCHEMA, sites)
    model = UrlModel.fit(examples, min_count=1)
    assert model.contexts.count() > 50_000
    assert_log_ratios_match_reference(
        model.score(make_df(spark, EXAMPLES_SCHEMA, sites[:3])).collect(),
        examples,
        order=4,
    )


def test_empty_training_set_defaults_to_allow(spark):
    assert classify_urls(make_df(spark, PAGES_SCHEMA, []), PAGE_RULES).isEmpty()
    (row,) = classify_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/")]), []
    ).collect()
    assert (row.rule, row.verdict, row.block_chance) == (None, "allow", 0.5)


def test_url_verdicts_on_sample_dataset(spark, small_shop):
    result = url_verdicts(spark, small_shop)
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "Arrow", "RDD")
    )
    rows = result.collect()
    agrees_with_rule = [
        (row.block_chance > 0.5) == (row.verdict == "block") for row in rows if row.rule
    ]
    assert len(rows) == read_table(spark, small_shop, "pages").count()
    assert sum(agrees_with_rule) > 0.9 * len(agrees_with_rule)
