import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tracegrade.llm import queries, urls
from tracegrade.llm.url_filter import (
    beta_lower_bound,
    classify_urls,
    compute_site_reputation,
)
from tracegrade.runtime.bounds import create_local_df
from tracegrade.sources.tables import read_table

# All hosts and URLs in this module are synthetic test data.
PAGES = "page_id long, url string, host string, verdict string"
OUTCOMES = "url string, bad boolean"


def make_pages_df(spark, page_urls):
    return create_local_df(
        spark, [(n or None, url, "x", "y") for n, url in enumerate(page_urls)], PAGES
    )


def make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{site}/{n}", n < n_bad)
        for site, (n_bad, total) in counts.items()
        for n in range(total)
    ]
    return create_local_df(
        spark,
        [*rows, (None, True), ("http://a.fine.test/", None), ("nonsense", True)],
        OUTCOMES,
    )


def by_hand(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    best_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_match and best_match.host + best_match.path,
        best_match.verdict if best_match else "allow",
    )


def test_rules_handle_edge_case_urls(spark):
    page_urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://a.com?x=/en/",
        "http://xcom/",
    ]
    page_urls += ["x://É.NET/es/"]
    page_urls += [
        "https://WWW.Example.com/en/a?b#c",
        "http://m.example.com/en/",
        "http://myexample.com/en/",
    ] * 2
    page_urls += [
        "http://a.net/FR/",
        "http://a.net:80/fr/",
        "a\n://b.net/fr/\n://c",
        "http://a.net/es/" + "x" * 10**6,
    ]
    rows = classify_urls(
        make_pages_df(spark, page_urls),
        create_local_df(spark, [], OUTCOMES),
        queries.URL_RULES,
    ).collect()
    assert {row.page_id or 0: row[1:5] for row in rows} == dict(
        enumerate(map(by_hand, page_urls))
    )


def test_verdicts_use_site_outcomes_and_fall_back_to_domain_prior(
    spark, without_broadcast
):
    counts = {
        f"{subdomain}.fine{n}.test": (n % 3, 30)
        for n in range(12)
        for subdomain in "ab"
    }
    counts |= {f"{subdomain}.spam.co.uk": (19, 20) for subdomain in "abcd"}
    counts |= {
        "unlucky.fine0.test": (1, 1),
        "hacked.fine1.test": (190, 200),
        "alone.test": (20, 20),
    }
    verdicts = {
        "new.spam.co.uk": "block",
        "hacked.fine1.test": "block",
        "user@Alone.test.:8080": "block",
    }
    verdicts |= dict.fromkeys(
        ["unlucky.fine0.test", "new.fine2.test", "b.fine1.test", "unknown.example"],
        "allow",
    )
    pages = make_pages_df(spark, [f"https://{host}/" for host in verdicts])
    rows = classify_urls(pages.union(pages), make_outcomes_df(spark, counts)).collect()
    assert sorted((row.page_id or 0, row.verdict) for row in rows) == sorted(
        [*enumerate(verdicts.values())] * 2
    )


def test_shrinkage_estimates_have_lower_mse_than_raw_rates_on_simulated_data(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(1.5, 4.5, 60)
    true_rates = {
        f"s{n}.d{d}.test": rng.beta(20 * p, 20 * (1 - p))
        for d, p in enumerate(domain_rates)
        for n in range(8)
    }
    counts = {
        site: (int(rng.binomial(6, rate)), 6) for site, rate in true_rates.items()
    }
    sites = (
        compute_site_reputation(
            make_pages_df(spark, []), make_outcomes_df(spark, counts)
        )
        .filter("n_labelled > 0")
        .collect()
    )
    shrinkage_mse = np.mean(
        [(row.bad_share - true_rates[row.site]) ** 2 for row in sites]
    )
    assert shrinkage_mse < 0.4 * np.mean(
        [(row.n_bad / row.n_labelled - true_rates[row.site]) ** 2 for row in sites]
    )
    assert np.mean(
        [true_rates[row.site] >= row.bad_share_low for row in sites]
    ) == pytest.approx(0.9, abs=0.07)


def test_lower_bound_is_close_to_the_sampled_quantile(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.5, 2.0, 9.0, 300.0)
        for beta in (0.5, 3.0, 200.0)
    ]
    bound = beta_lower_bound(col("alpha"), col("beta"), 0.9)
    for alpha, beta, actual in (
        create_local_df(spark, shapes, "alpha double, beta double")
        .select("*", bound)
        .collect()
    ):
        assert actual == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(alpha, beta, 10**5), 0.1),
            abs=0.02,
        )


def test_extracts_registered_domains(spark):
    domains = {
        "a.b.co.uk": "b.co.uk",
        "a.b.test": "b.test",
        "test": "test",
        "10.0.0.1": "10.0.0.1",
        "[::1]": "[::1]",
    }
    site = col("site")
    sites = create_local_df(spark, zip(domains), "site string")
    assert (
        dict(
            sites.select(
                site, urls.extract_domain(site, urls.extract_suffix(site))
            ).collect()
        )
        == domains
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), create_local_df(spark, [], OUTCOMES)
        ).collect()
        == []
    )


def test_query_applies_rules_without_python_udfs(spark, larger_data_dir):
    expected = {
        page.page_id: by_hand(page.url)
        for page in read_table(spark, larger_data_dir, "pages").collect()
    }
    verdicts = queries.url_verdicts(spark, larger_data_dir)
    rows = verdicts.collect()
    assert len(rows) == len(expected) and any(row.n_labelled for row in rows)
    for row in rows:
        has_bad_reputation = row.rule is None and row.bad_share_low > 0.5
        assert row[1:5] == (
            *expected[row.page_id][:3],
            "block" if has_bad_reputation else expected[row.page_id][3],
        )
    assert not any(
        keyword in verdicts._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
