from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.equivalent_sql import load_sql
from orderloom.llm import queries, staging
from orderloom.llm.reputation import (
    beta_quantile,
    compute_host_reputation,
    classify_urls,
)
from orderloom.llm.urls import domain_and_suffix
from tests.llm.corpus import run_corpus_sql, table, with_conflicting_columns
from tests.support import assert_same_rows

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, is_bad boolean"
RULE_SCHEMA = "host string, path string, verdict string"


def make_page_outcomes(host: str, num_bad: int, num_pages: int) -> list[tuple]:
    return [(f"http://{host}/{page}", page < num_bad) for page in range(num_pages)]


def test_applies_rules_to_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/x?a=/#b",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("x://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        (
            "http://tie.org/" + "x" * 100_000,
            "tie.org",
            "/" + "x" * 100_000,
            "tie.org/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *queries.URL_RULES,
        ("tie.org", "/", "allow"),
        ("TIE.org", "/", "block"),
        (None, "/", "block"),
    ]
    pages = with_conflicting_columns(
        table(spark, [(None, url) for url, *_ in cases], PAGES)
    )
    result = classify_urls(
        pages, table(spark, [], OUTCOMES), table(spark, rules, RULE_SCHEMA)
    )
    assert_same_rows(
        result.select("host", "path", "rule", "verdict"), [case[1:] for case in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES),
            table(spark, [], OUTCOMES),
            table(spark, [], RULE_SCHEMA),
        ).count()
        == 0
    )


def test_host_verdicts_use_domain_reputation(spark, monkeypatch, as_at_scale):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 0)
    outcomes = [
        row
        for n in range(30)
        for row in make_page_outcomes(f"h{n % 6}.good{n // 6}.org", 1, 20)
    ]
    outcomes += [
        row for n in range(6) for row in make_page_outcomes(f"h{n}.bad.org", 19, 20)
    ]
    outcomes += make_page_outcomes("unlucky.good0.org", 2, 2) + [
        ("http://h0.good0.org", None)
    ]
    expected_verdicts = {
        "h0.bad.org/": "block",
        "unseen.bad.org/": "block",
        "h0.bad.org/pardoned": "allow",
        "unlucky.good0.org/": "allow",
        "unseen.good0.org/": "allow",
        "unseen.test/": "allow",
    }
    pages = table(spark, enumerate(f"http://{url}" for url in expected_verdicts), PAGES)
    rules = table(spark, [("bad.org", "/pardoned", "allow")], RULE_SCHEMA)
    result = classify_urls(pages, table(spark, outcomes, OUTCOMES), rules)
    assert_same_rows(
        result.select("page_id", "verdict"), enumerate(expected_verdicts.values())
    )


def test_shrinkage_estimates_are_more_accurate_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    rates = {}
    outcomes = []
    for domain in range(40):
        domain_rate = rng.beta(1.5, 4)
        for host in (
            f"h{n}.d{domain}.{'com' if domain % 2 else 'co.uk'}" for n in range(10)
        ):
            rates[host], num_pages = rng.beta(
                15 * domain_rate, 15 * (1 - domain_rate)
            ), int(rng.integers(1, 15))
            outcomes += make_page_outcomes(
                host, int(rng.binomial(num_pages, rates[host])), num_pages
            )
    hosts = compute_host_reputation(table(spark, outcomes, OUTCOMES)).toPandas()
    true_rates = hosts["host"].map(rates)
    assert ((hosts["bad_rate"] - true_rates) ** 2).mean() < 0.4 * (
        (hosts["bad"] / hosts["pages"] - true_rates) ** 2
    ).mean()
    assert (hosts["at_least"] <= true_rates).mean() > 0.88 and (
        true_rates <= hosts["at_most"]
    ).mean() > 0.88


def test_beta_quantiles_match_monte_carlo_estimates(spark):
    shapes = [(2.0, 9.0), (30.0, 4.0), (6.0, 6.0), (0.5, 40.0)]
    rng = np.random.default_rng(0)
    bounds = (
        spark.range(1)
        .select(*[beta_quantile(F.lit(a), F.lit(b), 0.05) for a, b in shapes])
        .first()
    )
    assert list(bounds) == pytest.approx(
        [np.quantile(rng.beta(a, b, 200_000), 0.05) for a, b in shapes], abs=0.01
    )


def test_extracts_registered_domain_and_suffix(spark):
    cases = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("me@www.shop.com.:8080", "shop.com", "com"),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("localhost", "localhost", "localhost"),
    ]
    assert_same_rows(
        table(spark, cases, "host string").select("host", *domain_and_suffix("host")),
        cases,
    )


def test_query_rule_verdicts_match_reference_sql(spark, sample_dir):
    rule_verdict = F.when(
        F.col("rule").isNotNull() | ~F.col("verdict").isin("allow", "block"),
        F.col("verdict"),
    )
    result = queries.url_verdicts(spark, sample_dir).withColumn("verdict", rule_verdict)
    assert_same_rows(result, run_corpus_sql(sample_dir, load_sql("url_rule_verdicts")))
