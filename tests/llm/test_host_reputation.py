"""Tests for URL classification: parsing, rule matching and host reputation shrinkage. All URLs are synthetic."""

import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from spindlebook.llm.beta import MAX_TAIL_PROBABILITY, beta_lower_bound
from spindlebook.llm.host_reputation import (
    WEAKEST_PRIOR,
    compute_host_reputation,
    classify_urls,
)
from spindlebook.llm.queries import URL_RULES, url_verdicts
from tests.llm.corpus import query_duckdb, with_clashing_columns
from tests.support import frame, collect_tuples


def make_pages(spark, rows):
    return frame(spark, "url string, is_bad boolean", rows)


def make_outcomes(host, bad=0, good=0, unknown=0):
    return [(host, True)] * bad + [(host, False)] * good + [(host, None)] * unknown


def collect_reputations(spark, rows):
    return {
        row.host: row
        for row in compute_host_reputation(
            frame(spark, "host string, is_bad boolean", rows)
        ).collect()
    }


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.ORG/es/x?q=/en/1": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "ftp://com/de/\nx://org/": ("com", "/de/\nx://org/", "com/de/", "block"),
        "http://É.example.com:80/fr/": ("É.example.com:80", "/fr/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://x.com/de/"
        + "a" * 100_000: ("x.com", "/de/" + "a" * 100_000, "com/de/", "block"),
    }
    classified = classify_urls(
        make_pages(spark, [(url, None) for url in expected]), URL_RULES
    )
    assert {
        row[0]: row[1:]
        for row in collect_tuples(classified, "url", "host", "path", "rule", "verdict")
    } == expected


def test_host_follows_domain_prior_until_its_own_labels_outweigh_it(spark):
    rows = [
        row
        for n in range(30)
        for subdomain in "ab"
        for row in make_outcomes(f"{subdomain}.shop{n}.test", bad=2, good=18)
    ]
    rows += [
        row
        for n in range(30)
        for row in make_outcomes(f"h{n}.spam.test", bad=19, good=1)
    ]
    rows += make_outcomes("new.spam.test", unknown=1) + make_outcomes(
        "reformed.spam.test", good=300
    )
    rows += make_outcomes("unlucky.shop1.test", bad=1) + make_outcomes(
        "stranger.test", unknown=2
    )
    urls = [(f"http://{host}/", is_bad) for host, is_bad in rows] + [
        ("http://h1.spam.test/ok", None)
    ]
    classified = classify_urls(
        make_pages(spark, urls), [URL_RULES[0]._replace(host="spam.test", path="/ok")]
    )

    blocked = {
        url
        for url, verdict in collect_tuples(classified, "url", "verdict")
        if verdict == "block"
    }
    assert blocked == {
        "http://new.spam.test/",
        *(f"http://h{n}.spam.test/" for n in range(30)),
    }
    assert classified.count() == len(urls)


def test_posteriors_match_manual_calculation(spark):
    reputations = collect_reputations(
        spark, make_outcomes("a.x.test", bad=1) + make_outcomes("b.x.test", unknown=1)
    )
    # One label gives no between-group variance, so all priors use WEAKEST_PRIOR, centred on the global rate (1 + 1) / 3.
    posterior_mean = (WEAKEST_PRIOR * 2 / 3 + 1) / (WEAKEST_PRIOR + 1)
    for host, concentration in (
        ("a.x.test", WEAKEST_PRIOR + 1),
        ("b.x.test", WEAKEST_PRIOR),
    ):
        posterior_std = math.sqrt(
            posterior_mean * (1 - posterior_mean) / (concentration + 1)
        )
        assert (
            reputations[host].bad_share,
            reputations[host].deviation,
        ) == pytest.approx((posterior_mean, posterior_std))


@pytest.mark.parametrize("tail", [0.001, 0.05, MAX_TAIL_PROBABILITY])
def test_beta_lower_bound_matches_closed_forms_binomial_sum_and_normal_limit(tail):
    rng = np.random.default_rng(1)
    shapes = 10 ** rng.uniform(-4, 8, 2000)
    ones = np.ones(2000)
    assert beta_lower_bound(shapes, ones, tail) == pytest.approx(
        tail ** (1 / shapes), abs=1e-9
    )
    assert beta_lower_bound(ones, shapes, tail) == pytest.approx(
        1 - (1 - tail) ** (1 / shapes), abs=1e-9
    )

    alphas, betas = rng.integers(1, 400, (2, 100))
    for a, n, x in zip(
        alphas, alphas + betas - 1, beta_lower_bound(alphas, betas, tail), strict=True
    ):
        binomial_tail = sum(
            math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1)
        )
        assert binomial_tail == pytest.approx(tail, abs=1e-6)

    alphas, betas = 10 ** rng.uniform(5, 8, (2, 2000))
    means = alphas / (alphas + betas)
    z_scores = (beta_lower_bound(alphas, betas, tail) - means) / np.sqrt(
        means * (1 - means) / (alphas + betas)
    )
    assert z_scores == pytest.approx(NormalDist().inv_cdf(tail), abs=0.02)


def test_single_bad_page_does_not_block_host(spark):
    (row,) = classify_urls(make_pages(spark, [("http://a.test/", True)])).collect()
    assert (
        row.bad_share == pytest.approx(7 / 9)
        and 0.3 < row.bad_share_bound < 0.4
        and row.verdict == "allow"
    )
    with pytest.raises(ValueError, match="doubt"):
        classify_urls(make_pages(spark, []), doubt=0.5)


def test_prior_strength_is_recovered_and_shrinkage_reduces_error(spark):
    rng = random.Random(3)
    true_rates = {
        f"h{n}.site{n % 10}.test": rng.betavariate(4, 16) for n in range(1500)
    }
    reputations = collect_reputations(
        spark,
        [
            (host, rng.random() < rate)
            for host, rate in true_rates.items()
            for _ in range(12)
        ],
    )

    sample_host = reputations["h0.site0.test"]
    prior_strength = (
        sample_host.bad_share * (1 - sample_host.bad_share) / sample_host.deviation**2
        - 1
        - sample_host.labelled
    )
    assert 14 < prior_strength < 28
    posterior_error = sum(
        (reputations[host].bad_share - rate) ** 2 for host, rate in true_rates.items()
    )
    assert (
        posterior_error
        < sum(
            (reputations[host].bad / 12 - rate) ** 2
            for host, rate in true_rates.items()
        )
        / 2
    )


def test_extracts_domains_and_suffixes(spark):
    expected = {
        "www.shop.co.uk": ("shop.co.uk", "co.uk"),
        "me:pw@a.b.test.:8080": ("b.test", "test"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.7:80": ("192.0.2.7", ""),
        "[::1]": ("[::1]", ""),
    }
    reputations = collect_reputations(spark, [(host, None) for host in expected])
    assert {
        host: (row.domain, row.suffix) for host, row in reputations.items()
    } == expected


def test_handles_column_name_collisions_and_empty_input(spark):
    (row,) = classify_urls(
        with_clashing_columns(make_pages(spark, [("http://a.test/x", False)]))
    ).collect()
    assert (row.host, row.path, row.rule, row.verdict) == (
        "a.test",
        "/x",
        None,
        "allow",
    )
    assert (row.row, row["a.b"]) == ("extra row", "extra a.b")
    assert classify_urls(make_pages(spark, []), URL_RULES).isEmpty()


def test_all_pages_are_classified_and_mean_bad_share_matches_labels(spark, medium_dir):
    classified = url_verdicts(spark, medium_dir).collect()
    (bad_label_rate,) = query_duckdb(
        medium_dir, "SELECT avg((quality = 0 OR toxic = 1)::INT) FROM labels"
    )[0].to_pylist()
    assert (
        len({row.page_id for row in classified})
        == len(classified)
        == len(query_duckdb(medium_dir, "FROM pages"))
    )
    assert sum(row.bad_share for row in classified) / len(classified) == pytest.approx(
        bad_label_rate, abs=0.1
    )
