"""Tests for URL classification against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlake.llm.jobs import SITE_RULES
from marketlake.llm.url_filter import (
    build_bloom_filter,
    classify_urls,
    apply_bloom_filter,
)
from tests.llm.samples import table

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/A?x=/#y",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org./es/",
    "http://user@example.org:80/es/",
    "http://example.org?/es/",
    "http://example.org/en/19#top",
    "a://É.com/de/\nline://x.org/",
    "http://" + "a." * 50_000 + "com/fr/" + "b" * 100_000,
]


def brute_force_match_url(url, rules, default_verdict):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, default_verdict, None))
    return host, path, rule, verdict


@pytest.mark.parametrize("options", [{}, {"bits_per_rule": 0.1, "broadcast_bytes": 0}])
def test_verdicts_are_exact_despite_bloom_filter_false_positives(spark, options):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "b", "ab", "net", "com"], k=rng.randint(1, 4))
        )
        return host, "".join(rng.choices(["/x", "/y", "/xy", "/"], k=rng.randint(0, 3)))

    rules = [
        *SITE_RULES,
        *(
            (*generate_host_and_path(), rng.choice(["allow", "block"]))
            for _ in range(300)
        ),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *("https://" + "".join(generate_host_and_path()) for _ in range(400)),
        *[EDGE_CASE_URLS[6]] * 200,
    ]
    pages_df = table(spark, enumerate(urls), PAGES)
    classified_df = classify_urls(
        pages_df, table(spark, rules, RULES), "block", **options
    )
    assert sorted(classified_df.collect()) == [
        (page_id, *brute_force_match_url(url, rules, "block"))
        for page_id, url in enumerate(urls)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", classified_df._jdf.queryExecution().toString()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(60_000).select(
        "id", F.format_string("site%d.test/", "id").alias("rule")
    )
    num_blocks = 10_000 * 16 // 512
    candidates_df = apply_bloom_filter(
        urls_df, build_bloom_filter(urls_df.where("id < 10000"), num_blocks), num_blocks
    )
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 10_000), F.count("*") - 10_000
    ).head()
    assert true_positives == 10_000 and 0 < false_positives < 250


def test_ignores_invalid_rules_and_classifies_null_and_duplicate_ids(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
        ("", "a/", "block"),
    ]
    pages_df = table(spark, [(None, "x://a/"), (1, "x://B"), (1, "x://B")], PAGES)
    classified_df = classify_urls(
        pages_df, table(spark, [*invalid_rules, ("B", None, "block")], RULES)
    )
    assert classified_df.orderBy("page_id").collect() == [
        (None, "a", "/", None, "allow"),
        *[(1, "b", "", "b", "block")] * 2,
    ]


def test_empty_tables(spark):
    pages_df = table(spark, [(1, "x://a.org/")], PAGES)
    unmatched_df = classify_urls(pages_df, table(spark, [], RULES))
    assert unmatched_df.collect() == [(1, "a.org", "/", None, "allow")]
    assert (
        classify_urls(
            table(spark, [], PAGES), table(spark, SITE_RULES, RULES)
        ).collect()
        == []
    )
