"""Tests for URL rules against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pytest

from reelmill.llm.queries import URL_RULES
from reelmill.llm.url_rules import RULE_SCHEMA, apply_url_rules, create_rule_table
from tests.llm.support import add_conflicting_columns
from tests.support import frame, rows_of

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}
RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def test_parses_urls_and_applies_expected_rules(spark):
    long_path = "/de/" + "x" * 100_000
    cases = {
        "https://M.Example.ORG/es/a?b#c": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://É.com?x=/de/": ("É.com", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "a\n://com/de/\n://b/": ("com", "/de/\n://b/", "com/de/", "block"),
        f"http://a.com{long_path}": ("a.com", long_path, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = frame(spark, PAGE_SCHEMA, [*enumerate(cases)] * 2)
    result_df = apply_url_rules(
        add_conflicting_columns(pages_df, "host", "Rule", "ranked"),
        create_rule_table(spark, URL_RULES),
    )
    expected = [(page_id, *result) for page_id, result in enumerate(cases.values())]
    assert rows_of(result_df.select(*RESULT_COLUMNS)) == sorted(expected * 2)


@pytest.mark.parametrize(
    "prefix_bytes", [1, 4], ids=["colliding prefixes", "usual prefixes"]
)
def test_verdicts_match_brute_force(spark, no_broadcasts, prefix_bytes):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randrange(1, 5)))
        return host, "".join(["/", *rng.choices("xy/é", k=4)][: rng.randrange(6)])

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(600)] + [
        "http://a.b/x"
    ] * 300

    def compute_expected_result(url):
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(h + p), action == "block", len(h), h + p, action)
            for h, p, action in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(None, "block"))[-2:]

    pages_df = add_conflicting_columns(frame(spark, PAGE_SCHEMA, enumerate(urls)))
    rules_df = frame(
        spark, RULE_SCHEMA, [*rules, *rules, (None, "/", "allow"), ("a", None, None)]
    )
    result_df = apply_url_rules(
        pages_df, rules_df, default="block", prefix_bytes=prefix_bytes
    )
    assert rows_of(result_df.select(*RESULT_COLUMNS)) == [
        (n, *compute_expected_result(url)) for n, url in enumerate(urls)
    ]


def test_handles_empty_tables(spark):
    result_df = apply_url_rules(
        frame(spark, PAGE_SCHEMA, [(None, "http://a/")]), create_rule_table(spark, {})
    )
    assert rows_of(result_df.select(*RESULT_COLUMNS)) == [
        (None, "a", "/", None, "allow")
    ]
    assert (
        apply_url_rules(
            frame(spark, PAGE_SCHEMA, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
