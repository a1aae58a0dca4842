"""Tests for URL rules and both character n-gram models, using a recursive reference and synthetic URLs."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_digest

from beatwatch.llm.queries import URL_RULES
from beatwatch.llm.url_filter import filter_urls, score_urls
from beatwatch.llm.url_rules import Rule
from beatwatch.sources.tables import create_small_df
from tests.checking import assert_rows
from tests.llm.corpus import with_conflicting_columns, random_word


def make_pages_df(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id bigint, url string")


def random_url(seed, is_spam):
    rng = random.Random(seed)
    topic = rng.choice(
        ["casino-win", "cheap-pills"] if is_spam else ["library", "Museum"]
    )
    return f"https://{random_word(rng)}.{topic}.test/{random_word(rng)}/{rng.randrange(999)}"


def extract_char_ngrams(url):
    padded = (
        "^^^"
        + re.sub(r"[^a-z0./:?=&#_-]", "*", re.sub("[0-9]", "0", url.lower()))
        + "$"
    )
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def fit_reference_model(urls):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_char_ngrams(url)):
        for start in range(4):
            counts_by_context[ngram[start:3]][ngram[3]] += 1

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 38
        counts = counts_by_context[ngram[:-1]]
        if counts.total() < 3:
            return backoff_prob
        return (counts[ngram[-1]] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return probability


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://WWW.Example.NET/en/1?q=/x#y": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://a.net": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "http://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/"),
        "x://a?b://c.net/": ("a", "", None),
        "example.net/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        f"http://a.net/{'x' * 100_000}": ("a.net", f"/{'x' * 100_000}", "net/"),
    }
    rows = filter_urls(
        with_conflicting_columns(make_pages_df(spark, cases)), URL_RULES
    ).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == cases
    verdicts = {rule.host + rule.path: {rule.verdict} for rule in URL_RULES}
    assert all(
        row.verdict in verdicts.get(row.rule, {"allow", "block"}) for row in rows
    )


def test_likelihood_ratios_match_reference_and_held_out_urls_are_classified(spark):
    rows = [
        (random_url(n, n % 3 == 0), n % 3 == 0 if n < 300 else None, n)
        for n in range(400)
    ]
    urls = create_small_df(spark, rows, "url string, rejected boolean, n int")
    train_rows = [
        r
        for r in rows
        if int.from_bytes(xxh64_digest(r[0].encode(), 42), signed=True) % 5
    ]
    block_lm, allow_lm = (
        fit_reference_model(url for url, y, _ in train_rows if y is label)
        for label in (True, False)
    )
    for row in score_urls(urls).collect():
        log_ratios = [
            math.log(block_lm(ngram) / allow_lm(ngram))
            for ngram in extract_char_ngrams(row.url)
        ]
        assert row.ratio == pytest.approx(sum(log_ratios) / len(log_ratios))
        assert (row.block_chance > 0.5) == (row.n % 3 == 0)


def test_model_applies_only_when_no_rule_matches(spark):
    rules = [Rule("block", "casino-win.test"), Rule("allow", "library.test")]
    urls = ["https://casino-win.other/ba/1", "https://library.other/ba/1"]
    urls += ["https://casino-win.casino-win.library.test/casino-win"]
    urls += [random_url(n, n % 2) for n in range(200)]
    classified = filter_urls(make_pages_df(spark, urls), rules).filter("page_id < 3")
    expected = [(0, None, "block"), (1, None, "allow"), (2, "library.test/", "allow")]
    assert_rows(classified.select("page_id", "rule", "verdict"), expected)


def test_allows_all_urls_without_blocked_examples_and_deduplicates_rows(spark):
    rows = [(1, "http://a.test/"), (1, "http://a.test/"), (None, None)]
    classified = filter_urls(
        create_small_df(spark, rows, "page_id bigint, url string"), []
    )
    assert_rows(
        classified.select("page_id", "verdict"), [(1, "allow"), (None, "allow")]
    )
    assert filter_urls(make_pages_df(spark, []), URL_RULES).isEmpty()


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/ab")]
    assert_rows(
        filter_urls(make_pages_df(spark, ["x://a.test/ab"]), rules).select("verdict"),
        [("block",)],
    )
