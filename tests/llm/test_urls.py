"""Test URL filtering against brute-force matching of every rule on every page. All URLs are synthetic."""

import random
from collections import Counter

from flowsieve.llm import prefix_join
from flowsieve.llm.recipe import URL_RULES
from flowsieve.llm.urls import apply_url_rules
from tests.llm.corpora import PAGES_SCHEMA, collect_by_key, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def compute_reference_verdict(host, path, rules):
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matching_rules)[2:] if matching_rules else (None, "allow")


def test_nested_rules_across_many_blocks_match_brute_force(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(prefix_join, "MIN_BLOCK_ROWS", 50)
    rng = random.Random(10)

    def generate_url_parts():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/ü"], k=rng.randint(0, 3)))

    rules = [
        (*generate_url_parts(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rules = [rule for rule in rules if "." in rule[0] or len(rule[1]) > 1]
    url_parts = [
        generate_url_parts() if page_id % 3 else ("ab.a.a", "/x/")
        for page_id in range(3000)
    ]
    pages = [
        (page_id, f"https://{host}{path}?q=/x", None)
        for page_id, (host, path) in enumerate(url_parts)
    ]
    verdicts_df = apply_url_rules(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        spark.createDataFrame(rules, RULES_SCHEMA),
    )
    assert collect_by_key(verdicts_df, "page_id") == {
        page_id: (page_id, host, path, *compute_reference_verdict(host, path, rules))
        for page_id, (host, path) in enumerate(url_parts)
    }


def test_handles_edge_case_rows(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "", "", "", None, "allow"),
        (3, "example.net/en/", "", "", None, "allow"),
        (4, "http://example.net", "example.net", "", None, "allow"),
        (
            5,
            "HTTP://WWW.Example.NET/EN/#/en/",
            "www.example.net",
            "/EN/",
            "net/",
            "block",
        ),
        (6, "x://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (7, "a://É.org/fr/b://c", "É.org", "/fr/b://c", "org/fr/", "allow"),
        (8, "http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            9,
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        (
            None,
            "http://example.com/de/\n",
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
    ] * 2
    pages = spark.createDataFrame([(*case[:2], None) for case in cases], PAGES_SCHEMA)
    rules = [
        *URL_RULES,
        *URL_RULES,
        (None, "/", "block"),
        ("", "", "block"),
        ("com", None, None),
    ]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages), spark.createDataFrame(rules, RULES_SCHEMA)
    )
    assert Counter(map(tuple, verdicts_df.collect())) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_applies_default_verdict_without_rules(spark):
    pages = spark.createDataFrame([(1, "http://example.net/", None)], PAGES_SCHEMA)
    verdicts_df = apply_url_rules(
        pages, spark.createDataFrame([], RULES_SCHEMA), default="block"
    )
    assert verdicts_df.collect() == [(1, "example.net", "/", None, "block")]
