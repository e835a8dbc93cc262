"""Tests for URL filtering. All URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedmend.llm import jobs
from feedmend.llm.markov import CharacterModels
from feedmend.llm.url_filter import classify_urls
from feedmend.storage.scratch import Scratch
from tests.llm.corpora import to_multiset, table, words


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id").selectExpr(
        "*", "text AS url", "'other' AS host", "'other' AS verdict"
    )


def reference_rule_match(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def mean_log_probability(training_texts, text, order):
    def extract_ngrams(value):
        padded = "\x02" * order + value + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    transition_counts = defaultdict(Counter)
    for context, character in (
        ngram for example in training_texts for ngram in extract_ngrams(example)
    ):
        for size in range(order + 1):
            transition_counts[context[order - size :]][character] += 1
    total = 0
    for context, character in extract_ngrams(text):
        probability = 1 / 256
        for counts in filter(
            None,
            (transition_counts[context[order - size :]] for size in range(order + 1)),
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / len(extract_ngrams(text))


def test_log_ratios_match_reference_models(spark):
    accepted = ["news.org/a", "news.org/😀", "wiki.org"]
    rejected = ["win.biz/a", "winwin.biz", ""]
    texts = [*accepted, *rejected, "unseen\nline", "news.biz"]
    labelled = [(text, text in rejected) for text in accepted + rejected]
    examples_df = spark.createDataFrame(labelled, "text string, rejected boolean")
    with Scratch(spark) as scratch:
        models = CharacterModels.count(examples_df, 3, scratch)
        actual = dict(
            models.log_ratios(
                spark.createDataFrame(list(zip(texts, texts)), ["key", "text"])
            ).collect()
        )
    expected = {
        t: mean_log_probability(rejected, t, 3) - mean_log_probability(accepted, t, 3)
        for t in texts
    }
    assert actual == pytest.approx(expected)


def test_sample_url_verdicts_match_reference(spark, sample_dir):
    pages = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    actual = jobs.url_verdicts(spark, sample_dir).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (page["page_id"], *reference_rule_match(page["url"])) for page in pages
    )
    for row in actual:
        assert row.verdict == jobs.URL_RULES.get(
            row.rule, "block" if row.block_probability >= 0.9 else "allow"
        )


def test_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://example.com",
            "http://COM/",
            "http://notcom/",
            "x://É.Net/es/",
        ),
        *(
            "http://a.WWW.example.com/en/?x",
            "http://xexample.com/en/",
            "http://example.com/EN/",
            "a://net?/es/",
        ),
        *(
            "http://example.com:80/en/",
            "a://b://example.com/en/",
            "http://net/fr/\n#x",
            "http://a.com/" + "p" * 50_000,
        ),
    ]
    rows = [*enumerate(urls), (None, "http://net/es/"), (5, urls[5])]
    actual = classify_urls(make_pages_df(spark, rows), jobs.URL_RULES).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (page_id, *reference_rule_match(url)) for page_id, url in rows
    )
    assert {row.verdict for row in actual} == {"allow", "block"}


def test_longer_host_breaks_tie_between_equal_length_rules(spark):
    rules = {"test/ab/": "block", "xy.test/": "allow"}
    assert classify_urls(
        make_pages_df(spark, [(1, "http://xy.test/ab/")]), rules
    ).first()[3:5] == ("xy.test/", "allow")


def test_character_models_classify_urls_from_unseen_hosts(spark):
    def make_url(seed, is_spam):
        name = "".join(words(seed, 2))
        return (
            f"http://{name}-casino.test/win?bonus={seed}"
            if is_spam
            else f"https://{name}.test/articles/{seed}"
        )

    examples = [(make_url(i, i % 2), ["allow", "block"][i % 2]) for i in range(400)]
    unseen = [(i, make_url(i, i % 2)) for i in range(400, 600)]
    actual = classify_urls(
        make_pages_df(spark, unseen),
        {},
        spark.createDataFrame(examples, ["url", "verdict"]),
    ).collect()
    assert sum(
        (row.verdict == "block") == (row.page_id % 2 == 1) for row in actual
    ) >= 0.95 * len(unseen)


def test_defaults_to_allow_without_training_examples(spark):
    actual = classify_urls(
        make_pages_df(spark, [(1, "http://a.org/")]), jobs.URL_RULES
    ).first()
    assert (actual.verdict, actual.block_probability) == ("allow", None)


def test_empty_table(spark):
    assert classify_urls(make_pages_df(spark, []), jobs.URL_RULES).collect() == []
