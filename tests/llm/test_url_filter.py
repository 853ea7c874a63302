"""Test the token index against brute-force rule matching. All hosts are fictitious."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from bridgeflow.llm import queries
from bridgeflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    build_rule_index,
    build_rule_table,
)
from tests.compare import values
from tests.llm.samples import (
    assert_preserves_extra_columns,
    collect_ordered_by_doc_id,
    make_documents,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://NET/",
    "http://Example.NET/EN/1",
    "http://example.net:80/en/",
    "http://badexample.net/en/",
    "http://ÉX.example.com/de/?a=b#c",
    "http://example.com?x=/de/",
    "http://a.org/x.example.net/en/",
    "a://b://example.net/",
    "http://x\n.net/line\nbreak\n",
    "http://a.org/fr/" + "long/" * 20_000,
    *["https://www.example.net/en/7"] * 3,
]


def compute_reference_verdict(url: str | None, site_rules: dict[str, str]) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")

    def matches_url(rule: str) -> bool:
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )

    ranked = sorted(
        filter(matches_url, site_rules),
        key=lambda rule: (-len(rule), site_rules[rule] == ALLOW, rule),
    )
    return (
        (host, path, ranked[0], site_rules[ranked[0]])
        if ranked
        else (host, path, None, ALLOW)
    )


def urls(spark, raw_urls):
    return make_documents(spark, raw_urls).withColumnRenamed("text", "url")


def collect_verdicts(spark, raw_urls, site_rules) -> list[tuple]:
    classified = classify_urls(
        urls(spark, raw_urls), build_rule_table(spark, site_rules, {})
    )
    return collect_ordered_by_doc_id(classified, "struct(host, path, rule, verdict)")


def test_verdicts_match_reference_on_edge_case_urls(spark):
    expected = [
        compute_reference_verdict(url, queries.SITE_RULES) for url in EDGE_CASE_URLS
    ]
    assert collect_verdicts(spark, EDGE_CASE_URLS, queries.SITE_RULES) == expected


def test_verdicts_match_reference_on_random_site_rules(spark):
    rng = random.Random(0)

    def generate_host_path() -> str:
        host = ".".join(rng.choices(["a", "ab", "b-a", "é", "x+"], k=rng.randint(1, 3)))
        return "/".join(
            [host, *rng.choices(["", "p", "pq", "P", "(*"], k=rng.randint(0, 2))]
        )

    site_rules = {generate_host_path(): rng.choice([ALLOW, BLOCK]) for _ in range(80)}
    raw_urls = [
        f"http://{generate_host_path()}{rng.choice(['', '?p', '#/p'])}"
        for _ in range(600)
    ]
    assert collect_verdicts(spark, raw_urls, site_rules) == [
        compute_reference_verdict(url, site_rules) for url in raw_urls
    ]


def test_falls_back_to_patterns_when_no_site_rule_matches(spark):
    patterns = dict.fromkeys(
        ["||ads.", "casino", "/img/*.gif|", "/go^", "*warez*"], BLOCK
    )
    cases = {
        "http://ADS.a.test/": "||ads. block",
        "http://x.ads.a.test/": "||ads. block",
        "http://roads.a.test/ads.x": "allow",
        "http://a.test/?q=Casino": "casino block",
        "http://a.test/casinos": "allow",
        "http://a.test/casino/history": "/history allow",
        "http://a.test/img/x/y.gif": "/img/*.gif| block",
        "http://a.test/img/y.gif?x": "allow",
        "http://a.test/go": "/go^ block",
        "http://a.test/go-on": "allow",
        "http://a.test/bestwarez1": "*warez* block",
        "http://trusted.test/casino": "casino allow",
    }
    rules = build_rule_table(
        spark, {"trusted.test": ALLOW}, patterns | {"/history": ALLOW}
    )
    classified = classify_urls(
        urls(spark, list(cases)).selectExpr("*", "1 AS VERDICT"), rules
    )
    assert collect_ordered_by_doc_id(
        classified, "concat_ws(' ', pattern, verdict)"
    ) == list(cases.values())
    assert_preserves_extra_columns(classified)


def test_indexes_rules_by_rarest_complete_token(spark):
    tokens = spark.sql(
        "SELECT explode(split('com com com example example de', ' ')) AS token"
    )
    rules = build_rule_table(
        spark, {"example.com/de/": BLOCK, "example.com/d": BLOCK}, {"*x*": BLOCK}
    )
    expected = [("*x*", ""), ("example.com/d", "example"), ("example.com/de/", "de")]
    assert values(build_rule_index(rules, tokens), "rule", "token") == expected


def test_handles_empty_input_and_invalid_rules(spark):
    assert collect_verdicts(spark, [], queries.SITE_RULES) == []
    assert collect_verdicts(spark, ["http://a/"], {"a": None, "": BLOCK}) == [
        ("a", "/", None, ALLOW)
    ]
    with pytest.raises(PySparkException, match="unknown kind or verdict"):
        collect_verdicts(spark, ["http://a/"], {"a": "deny"})


def test_query_matches_reference_on_sample_pages(spark, data_dir):
    folder = data_dir / "sf0.01"
    page_urls = dict(
        spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    )
    classified = queries.url_verdicts(spark, str(folder)).collect()
    assert len(classified) == len(page_urls) and any(row.pattern for row in classified)
    for row in classified:
        host, path, rule, verdict = compute_reference_verdict(
            page_urls[row.page_id], queries.SITE_RULES
        )
        assert row[1:5] == (
            host,
            path,
            rule,
            BLOCK if row.pattern and not rule else verdict,
        )
