"""Tests for URL parsing, rule matching and rule precedence."""

import pytest

from seatkeeper.llm.queries import URL_RULES
from seatkeeper.llm.url_rules import classify_urls, create_rules_df
from tests.comparing import assert_same_rows
from tests.llm.documents import assert_no_python_or_cross_join, with_conflicting_columns

CASES = [
    (
        "https://A.Example.ORG/es/x?y#z",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://Ä.com/de/\n://x", "Ä.com", "/de/\n://x", "com/de/", "block"),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        "http://" + "a." * 5000 + "com/de/",
        "a." * 5000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(spark, broadcast_bytes):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [(page_id, case[0]) for page_id, case in cases])
    )
    verdicts_df = classify_urls(
        pages_df, create_rules_df(spark, URL_RULES), broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(verdicts_df, [(page_id, *case[1:]) for page_id, case in cases])
    assert_no_python_or_cross_join(verdicts_df)


def test_tie_breaking_prefers_longer_host_then_block_rule(spark):
    rules = [
        ("block", "org/ab"),
        ("allow", "x.org/"),
        ("allow", "NET/"),
        ("block", "net/"),
    ]
    pages_df = create_pages_df(spark, [(1, "http://x.org/abc"), (2, "http://x.net/")])
    verdicts_df = classify_urls(
        pages_df, create_rules_df(spark, [*rules, (None, "x.net/"), ("allow", None)])
    )
    assert_same_rows(
        verdicts_df.select("rule", "verdict"), [("x.org/", "allow"), ("net/", "block")]
    )


def test_hash_prefix_collision_does_not_match(spark):
    blocked_host, colliding_host = spark.sql(
        "SELECT min(host), max(host) FROM (SELECT 'h' || id || '/' AS host FROM range(300000))"
        " GROUP BY left(sha2(host, 256), 8) HAVING count(*) > 1"
    ).first()
    pages_df = create_pages_df(
        spark, [(1, f"http://{blocked_host}"), (2, f"http://{colliding_host}")]
    )
    verdicts_df = classify_urls(
        pages_df, create_rules_df(spark, [("block", blocked_host)])
    )
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_handles_empty_rules_and_empty_pages(spark):
    verdicts_df = classify_urls(
        create_pages_df(spark, [(1, "http://a/b")]),
        create_rules_df(spark, []),
        default="block",
    )
    assert_same_rows(verdicts_df, [(1, "a", "/b", None, "block")])
    assert classify_urls(
        create_pages_df(spark, []), create_rules_df(spark, URL_RULES)
    ).isEmpty()
