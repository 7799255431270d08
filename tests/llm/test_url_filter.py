"""Tests for URL rules against a Python reference and for boosted-tree held-out accuracy. All URLs are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newssift.llm import plans
from newssift.llm.boosting import BoostingParams, BoostedTreesModel
from newssift.llm.url_filter import UrlFilter, apply_rules, character_entropy
from tests.llm.support import ascii_lower, with_conflicting_columns
from tests.support import (
    evaluate_expression,
    collect_multiset,
    create_df,
    physical_plan,
    rows,
)

LABELLED_SCHEMA = "url string, verdict string"
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://xorg/",
        "HTTP://A.Example.ORG/es/É?a#b",
    ],
    *[
        "http://example.org/ES/",
        "http://example.org:80/es/",
        "http://myexample.org/es/",
        "http://example.org/en/12",
    ],
    *[
        "http://a.com?x=/de/",
        "x?u=http://a.com/de/\n",
        "http://É.com/fr/://b",
        "http://a.net/" + "x/9" * 100_000,
        None,
    ],
]


def by_rules(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in plans.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(matching_rules, key=lambda rule: len(str(rule)), default=None)
    return (
        host,
        path,
        longest_rule and str(longest_rule),
        longest_rule and longest_rule.verdict,
    )


def make_labelled_urls(seed, count):
    """Generate allowed article URLs and blocked URLs: random hosts, tracking links and normal pages on bad domains."""
    rng = random.Random(seed)

    def make_word(letters="aeinrst", length=6):
        return "".join(rng.choices(letters, k=length))

    url_factories = [
        lambda: (
            f"https://www.good{make_word('ab', 3)}.example/{make_word()}/{make_word()}.html",
            "allow",
        ),
        lambda: (f"https://{make_word()}.example/{make_word()}?page=2", "allow"),
        lambda: (
            f"https://www.evil{make_word('ab', 3)}.example/{make_word()}/{make_word()}.html",
            "block",
        ),
        lambda: (
            f"http://{make_word(string.ascii_lowercase + string.digits, 24)}.example/",
            "block",
        ),
        lambda: (
            f"https://{make_word()}.example/r?"
            + "&".join(f"{make_word(length=2)}={make_word()}" for _ in range(6)),
            "block",
        ),
    ]
    return [rng.choice(url_factories)() for _ in range(count)]


def test_full_table_matches_reference_rules_without_python_udfs(spark, data_dir):
    result_df = plans.url_verdicts(spark, data_dir)
    urls = dict(
        rows(pq.read_table(f"{data_dir}/pages.parquet", columns=["page_id", "url"]))
    )
    actual = result_df.collect()
    assert sorted(row.page_id for row in actual) == sorted(urls)
    assert not re.search("Python|Arrow|RDD", physical_plan(result_df))
    for row in actual:
        *expected_fields, verdict = by_rules(urls[row.page_id])
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            verdict or ("block" if row.block_score > 0.5 else "allow")
        )


def test_parses_edge_case_urls_and_applies_rules(spark):
    urls = with_conflicting_columns(
        create_df(spark, "url string", zip(EDGE_CASE_URLS)),
        "host",
        "path",
        "rule",
        "verdict",
    )
    result_df = apply_rules(urls, plans.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert rows(result_df) == list(map(by_rules, EDGE_CASE_URLS))


def test_classifies_held_out_urls_accurately(spark, no_broadcasts):
    train_rows = [
        *make_labelled_urls(0, 2000),
        *((url, "block") for url in EDGE_CASE_URLS),
        ("http://unlabelled.example/", None),
    ]
    url_filter = UrlFilter.train(
        with_conflicting_columns(
            create_df(spark, LABELLED_SCHEMA, train_rows), "blocked"
        ),
        BoostingParams(trees=4),
    )
    held_out = [*make_labelled_urls(1, 1000), *((url, None) for url in EDGE_CASE_URLS)]
    urls = with_conflicting_columns(
        create_df(spark, "url string, truth string", held_out),
        "entropy",
        "first",
        "verdict",
    )
    predictions_df = url_filter.judge(urls)
    assert collect_multiset(
        predictions_df.select("url", "truth", "entropy")
    ) == Counter((*row, "mine") for row in held_out)
    assert (
        np.mean(
            [
                label == verdict
                for label, verdict in rows(predictions_df.select("truth", "verdict"))
                if label
            ]
        )
        > 0.98
    )
    assert all(0 < score < 1 for score, in rows(predictions_df.select("block_score")))


def test_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    grid = spark.range(4000).selectExpr(
        "int(id % 20) AS a", "int(id div 20 % 20) AS b", "(a > 5) != (b > 12) AS label"
    )
    params = BoostingParams(trees=2, depth=2)
    model, refit_model = (
        BoostedTreesModel.fit(
            grid.repartition(n_partitions), ["a", "b"], "label", params
        )
        for n_partitions in (1, 5)
    )
    assert (
        model == refit_model
        and grid.filter((model.probability() > 0.5) != F.col("label")).isEmpty()
    )


def test_entropy(spark):
    expected = {"": 0, "aaaa": 0, "abab": 1, "a😀\n.": 2, "aab": math.log2(3) - 2 / 3}
    assert evaluate_expression(
        spark, character_entropy(F.col("x")), expected
    ) == pytest.approx(expected)


def test_filter_trained_on_empty_input_allows_all_urls(spark):
    url_filter = UrlFilter.train(empty_df := create_df(spark, LABELLED_SCHEMA, []))
    predictions_df = url_filter.judge(
        create_df(spark, "url string", [("http://a.example/",), (None,)])
    )
    assert rows(predictions_df.select("verdict", "block_score")) == [
        ("allow", 0.5)
    ] * 2 and not rows(url_filter.judge(empty_df))
