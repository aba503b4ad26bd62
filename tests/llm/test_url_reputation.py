"""Tests for URL reputation. All URLs, including their usernames, are synthetic."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from riskloom.llm.beta import beta_quantile
from riskloom.llm.jobs import URL_RULES
from riskloom.llm.shrinkage import with_group_posteriors
from riskloom.llm.url_reputation import Rule, classify_urls
from tests.llm.corpus import sort_rows, table

SCHEMA = "page_id long, url string, is_bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://tie.org/"
        + "a" * 100_000: ("tie.org", "/" + "a" * 100_000, "tie.org/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(spark, [(n, url, None) for n, url in enumerate(cases)] * 2, SCHEMA)
    classified = classify_urls(
        pages, [*URL_RULES, Rule("allow", "tie.org"), Rule("block", "tie.org")]
    ).collect()
    assert sort_rows(row[:5] for row in classified) == sort_rows(
        [(n, *case) for n, case in enumerate(cases.values())] * 2
    )


def test_blocks_hosts_based_on_host_or_domain_labels(spark):
    labelled = [(f"h{n % 6}.spam.co.uk", n % 20 != 0) for n in range(120)]
    labelled += [(f"h{n % 6}.fine{n % 5}.co.uk", n % 23 == 0) for n in range(600)]
    labelled += [("rogue.fine0.co.uk", True)] * 150 + [("unlucky.fine1.co.uk", True)]
    unlabelled = [
        (host, None)
        for host in (
            "new.spam.co.uk",
            "me@h0.spam.co.uk.:8080",
            "new.fine1.co.uk",
            "10.0.0.1",
        )
    ]
    pages = table(
        spark,
        [
            (n, f"http://{host}/", is_bad)
            for n, (host, is_bad) in enumerate(labelled + unlabelled)
        ],
        SCHEMA,
    )
    rows_by_host = {row.host: row for row in classify_urls(pages).collect()}
    blocked = {host for host, row in rows_by_host.items() if row.verdict == "block"}
    assert blocked == {
        host for host in rows_by_host if "spam" in host or "rogue" in host
    }
    assert (rows_by_host["new.spam.co.uk"].domain, rows_by_host["10.0.0.1"].domain) == (
        "spam.co.uk",
        "10.0.0.1",
    )


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(1)
    host_rates = rng.beta(3, 3, 30)
    true_rates = {
        (host, path): rng.beta(20 * p, 20 * (1 - p))
        for host, p in enumerate(host_rates)
        for path in range(12)
    }
    outcomes = {key: rng.random(5) < rate for key, rate in true_rates.items()}
    rows = [
        (*key, n, int(hit))
        for key, hits in outcomes.items()
        for n, hit in enumerate(hits)
    ]
    labelled = spark.createDataFrame(rows, "a long, b long, n long, hit int")
    estimates = with_group_posteriors(labelled, ["a", "b"], "hit", "n")
    posteriors = {(row.a, row.b): row for row in estimates.collect()}
    errors = np.array(
        [posteriors[key].rate_mean - rate for key, rate in true_rates.items()]
    )
    assert np.mean(errors**2) < 0.4 * np.mean(
        [(outcomes[key].mean() - rate) ** 2 for key, rate in true_rates.items()]
    )
    assert np.std(
        errors / [posteriors[key].rate_sd for key in true_rates]
    ) == pytest.approx(1, abs=0.35)


@pytest.mark.parametrize("share", [0.001, 0.05, 0.5, 0.95])
def test_beta_quantiles_match_closed_forms(share):
    shapes = np.array([0.01, 0.5, 1, 1, 7.5, 1e4])
    ones = np.ones(6)
    assert beta_quantile(share, shapes, ones) == pytest.approx(
        share ** (1 / shapes), abs=1e-9
    )
    assert beta_quantile(share, ones, shapes) == pytest.approx(
        1 - (1 - share) ** (1 / shapes), abs=1e-9
    )
    arcsine, binomial, near_normal, low, high = beta_quantile(
        share, [0.5, 12, 3e8, 0, 4], [0.5, 30, 7e8, 4, 0]
    )
    assert arcsine == pytest.approx(math.sin(share * math.pi / 2) ** 2, abs=1e-9)
    binomial_tail = sum(
        math.comb(41, n) * binomial**n * (1 - binomial) ** (41 - n)
        for n in range(12, 42)
    )
    assert binomial_tail == pytest.approx(share)
    assert near_normal == pytest.approx(
        NormalDist(0.3, math.sqrt(0.21 / 1e9)).inv_cdf(share), abs=1e-8
    )
    assert (low, high) == pytest.approx((0, 1), abs=1e-9)
    assert not len(beta_quantile(share, [], []))


def test_two_bad_pages_do_not_block_host_when_half_of_hosts_are_clean(spark):
    labelled = [(f"h{n % 20}.org.example", n % 2 == 0) for n in range(400)] + [
        ("few.org.example", True)
    ] * 2
    pages = table(
        spark,
        [(n, f"http://{host}/", is_bad) for n, (host, is_bad) in enumerate(labelled)],
        SCHEMA,
    )
    result = classify_urls(pages).filter("host = 'few.org.example'").first()
    assert (result.bad_rate, result.bad_rate_bound) == pytest.approx(
        (2.5 / 3, 0.4307), abs=0.01
    )
    assert result.verdict == "allow"


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert classify_urls(table(spark, [], SCHEMA), URL_RULES).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "org")
