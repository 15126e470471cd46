"""Test URL filtering against brute-force rule matching. The URLs are synthetic."""

import random

import pytest

from reeltally.llm import queries
from reeltally.llm.urls import filter_urls
from tests.builders import collect_rows
from tests.llm.corpus import assert_matches_sql, table

RULES_SCHEMA = "host string, path string, verdict string"


def test_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://Example.COM/en/x?a=/b#c": (
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://É..net/fr/\n://x": ("É..net", "/fr/\n://x", "net/fr/", "block"),
        "a?b://net?/es/": ("net", "", None, "allow"),
        "x://net/es/"
        + "a/" * 50_000: ("net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    }
    records = [(page_id, url, "own", "own") for page_id, url in enumerate(expected)] * 2
    pages = table(
        spark, records, "page_id long, url string, winner string, verdict string"
    )
    verdicts_df = filter_urls(pages, table(spark, queries.URL_RULES, RULES_SCHEMA))
    actual = collect_rows(
        verdicts_df, "page_id", "winner", "host", "path", "rule", "verdict"
    )
    assert actual == [
        (page_id, "own", *row)
        for page_id, row in enumerate(expected.values())
        for _ in range(2)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_colliding_prefixes_and_tied_rules_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [generate_host_and_path() for _ in range(400)]

    def evaluate_rules(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), r[2] == "block", len(r[0])),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    pages = table(
        spark,
        enumerate(f"http://{host}{path}" for host, path in urls),
        "page_id long, url string",
    )
    rules_df = table(
        spark, [*rules, (None, "/", "allow"), ("a", "/", None)], RULES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages,
        rules_df,
        default="block",
        prefix_bytes=1,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_rows(verdicts_df, "page_id", "rule", "verdict") == [
        (page_id, *evaluate_rules(*url)) for page_id, url in enumerate(urls)
    ]


def test_empty_rules_give_default_verdict(spark):
    verdicts_df = filter_urls(
        table(spark, [("http://a/",)], "url string"), table(spark, [], RULES_SCHEMA)
    )
    assert collect_rows(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_query_matches_reference_sql(spark, medium_dir):
    pages = queries.read_table(spark, medium_dir, "pages")
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), queries.URL_VERDICTS_SQL, pages=pages
    )
