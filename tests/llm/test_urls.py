import contextlib
import random
import re

import pytest

from clickforge.llm import jobs, tables
from clickforge.llm.urls import apply_url_rules
from tests import support

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a/b",
    "://",
    "x://a",
    "x://A.b?/a/",
    "x://a#/b",
    "x://.a/",
    "x://a./",
    "x://ba/",
    "x://a:80/",
    "x://É.a/\n/",
    "x://a/\U0010ffff\U0010ffff",
    "x://b/y://a/",
    "x://" + "a." * 5000 + "b/",
]


def brute_force_rule_matches(pages, rules):
    results = []
    for page_id, url in pages:
        parts = re.search("://([^/?#]*)([^?#]*)", url or "") or ("", "", "")
        host, path = parts[1].encode().lower().decode(), parts[2]
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        results.append(
            (page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:])
        )
    return sorted(results)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("routes", [contextlib.nullcontext, support.large_table_routes])
def test_nested_rules_match_brute_force(spark, routes):
    rng = random.Random(8)

    def generate_host_and_path(max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/a", "/ab", "/"], k=rng.randrange(max_segments + 1))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = (
        ["http://" + "".join(generate_host_and_path(4)) for _ in range(500)]
        + ["x://a.b/a"] * 250
        + EDGE_CASE_URLS
    )
    pages = list(enumerate(urls))
    with routes(spark):
        result_df = apply_url_rules(
            support.create_df(spark, PAGES, pages),
            support.create_df(spark, RULES, rules),
        )
        assert collect_sorted_rows(result_df) == brute_force_rule_matches(pages, rules)


def test_handles_malformed_rules_duplicate_pages_and_column_name_collisions(spark):
    rules = [
        ("A", None, "allow"),
        (None, "/", "block"),
        ("a", "/x", None),
        ("a", "/x", "maybe"),
    ]
    pages_df = support.create_df(
        spark, PAGES, [(1, "x://a/x"), (1, "x://a/x"), (None, "x://b/")]
    )
    pages_df = pages_df.selectExpr(
        "*", "1 AS host", "2 AS key", "3 AS id", "4 AS stack"
    )
    result_df = apply_url_rules(
        pages_df, support.create_df(spark, RULES, rules), default="block"
    )
    assert list(map(tuple, result_df.orderBy("page_id").collect())) == [
        (None, "b", "/", None, "block"),
        (1, "a", "/x", "a", "allow"),
    ]


def test_empty_tables(spark):
    pages_df = support.create_df(spark, PAGES, [(1, "x://a/")])
    empty_rules_df = support.create_df(spark, RULES, [])
    assert collect_sorted_rows(apply_url_rules(pages_df, empty_rules_df)) == [
        (1, "a", "/", None, "allow")
    ]
    assert collect_sorted_rows(apply_url_rules(pages_df.limit(0), empty_rules_df)) == []


def test_job_matches_brute_force(spark, medium_dir):
    pages = (
        tables.read(spark, medium_dir, tables.PAGES).select("page_id", "url").collect()
    )
    assert collect_sorted_rows(
        jobs.classify_page_urls(spark, medium_dir)
    ) == brute_force_rule_matches(pages, jobs.URL_RULES)
