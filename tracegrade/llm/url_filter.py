"""Allow or block URLs by rules, falling back to host reputation when no rule matches. Column expressions only.

Reputation is a hierarchical empirical-Bayes estimate of a site's bad-page rate. A suffix's rate has a beta prior
centred on the global rate, a registered domain's on its suffix's rate, and a site's on its domain's rate. The prior
strength at each level is estimated from the labels. Sites with few or no labels are therefore shrunk towards their
parent, while sites with many labels are scored mostly on their own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tracegrade.llm import urls
from tracegrade.llm.joins import lookup, stored

LEVELS = ("suffix", "domain", "site")

# Prior strength bounds, in pseudo-counts of labelled pages. The default applies when it cannot be estimated.
_LEAST_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MOST_STRENGTH = 200.0
_EPSILON = 1e-9


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationPolicy:
    """A site is blocked if, with probability ``confidence``, more than ``max_bad_share`` of its pages are bad."""

    max_bad_share: float = 0.5
    confidence: float = 0.9
    compound_suffixes: tuple[str, ...] = urls.COMPOUND_SUFFIXES


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) using labelled ``outcomes`` (``url``, boolean ``bad``).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` (the first listed on ties) or null, the
    ``verdict``, and the columns of :func:`compute_site_reputation`. A null or malformed URL has an empty host and path,
    no reputation, and is allowed. Duplicate rows and null ids are classified as usual, and other columns are ignored.
    Outcomes containing a null are ignored; with no outcomes, only rules can block. Empty ``pages`` returns no rows.
    """
    parsed = pages.select(
        "page_id",
        urls.extract_host(col("url")).alias("host"),
        urls.extract_path(col("url")).alias("path"),
    )
    sites = stored(compute_site_reputation(pages, outcomes, policy), "site-reputation")
    joined = lookup(
        parsed.withColumn("site", urls.extract_site(col("host"))),
        sites,
        "site",
        "page_id",
        "left",
    )
    reputation_verdict = when(
        col("bad_share_low") > policy.max_bad_share, "block"
    ).otherwise("allow")
    return joined.withColumn("fitting", _match_longest_rule(rules)).select(
        *parsed.columns,
        "fitting.rule",
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        *sites.columns,
    )


def compute_site_reputation(
    pages: DataFrame, outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Return one row per ``site`` in either table, with its ``domain``, page counts ``n_labelled`` and ``n_bad``,
    posterior mean ``bad_share`` and lower bound ``bad_share_low``."""
    sites = _count_site_labels(pages, outcomes, policy.compound_suffixes)
    n_labelled, n_bad = (
        total or 0 for total in sites.agg(F.sum("n_labelled"), F.sum("n_bad")).first()
    )
    # At each level, alpha and beta start as the parent's posterior and are updated to the group's posterior.
    sites = sites.withColumns(
        {"alpha": lit(n_bad + 1.0), "beta": lit(n_labelled - n_bad + 1.0)}
    )
    for level in LEVELS:
        sites = _apply_shrinkage(sites, level)
    alpha, beta = col("alpha"), col("beta")
    lower_bound = beta_lower_bound(alpha, beta, policy.confidence)
    rate_cols = [
        (alpha / (alpha + beta)).alias("bad_share"),
        lower_bound.alias("bad_share_low"),
    ]
    return sites.select("site", "domain", "n_labelled", "n_bad", *rate_cols)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the ``1 - confidence`` quantile of a beta distribution, using Paulson's cube-root approximation.

    The approximation requires ``beta >= 1/3``. Smaller values are clamped, which can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(1 / 3))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a**2 - z**2 * var_a
    odds = (
        (margin / (mean_a * mean_b + z * sqrt(margin * var_b + mean_b**2 * var_a))) ** 3
        * alpha
        / beta
    )
    return when((mean_a > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _count_site_labels(
    pages: DataFrame, outcomes: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    all_urls = outcomes.select("url", col("bad").cast("boolean")).unionByName(
        pages.select("url"), True
    )
    counts = (
        all_urls.groupBy(urls.extract_site(urls.extract_host(col("url"))).alias("site"))
        .agg(count("bad").alias("n_labelled"), count_if("bad").alias("n_bad"))
        .filter("site != ''")
        .withColumn("suffix", urls.extract_suffix(col("site"), compound_suffixes))
        .withColumn("domain", urls.extract_domain(col("site"), col("suffix")))
    )
    return stored(counts, "site-counts")


def _apply_shrinkage(sites: DataFrame, level: str) -> DataFrame:
    """Replace ``alpha`` and ``beta`` with the posterior of each site's group at this level."""
    count_aggs = [F.sum("n_labelled").alias("n"), F.sum("n_bad").alias("bad")]
    groups = sites.groupBy(level).agg(
        *count_aggs, F.max("alpha").alias("alpha"), F.max("beta").alias("beta")
    )
    groups = stored(groups, f"{level}-counts")
    n_bad = col("bad")
    n_good = col("n") - col("bad")
    strength = _estimate_prior_strength(groups)
    # Subtract the group's own counts from its parent to avoid double counting. Then widen the resulting prior by
    # this level's dispersion, matching the mean and variance of the two chained beta distributions.
    alpha = greatest(col("alpha") - n_bad, lit(_EPSILON))
    beta = greatest(col("beta") - n_good, lit(_EPSILON))
    prior_scale = strength / (strength + alpha + beta + 1)
    posterior = groups.select(
        level,
        (alpha * prior_scale + n_bad).alias("alpha"),
        (beta * prior_scale + n_good).alias("beta"),
    )
    return lookup(sites.drop("alpha", "beta"), posterior, level, spread_by="site")


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate ``alpha + beta`` of a level's prior by the method of moments.

    The expected Pearson statistic of a beta-binomial group against its parent is about ``1 + (n - 1) rho``, discounted
    by the group's share of that parent, where ``rho = 1 / (strength + 1)``. Groups are weighted by the approximate
    precision of their statistic, so that a single large group cannot dominate the estimate.
    """
    n = col("n")
    total = col("alpha") + col("beta")
    parent_rate = col("alpha") / total
    correction = 1 - n / total
    pearson = try_divide(
        (col("bad") - n * parent_rate) ** 2, n * parent_rate * (1 - parent_rate)
    )
    weight = (n - 1) / (n + _DEFAULT_STRENGTH) ** 2
    moments = [
        count("*"),
        F.sum(weight * (pearson - correction)),
        F.sum(weight * (n - 1) * correction),
    ]
    n_groups, excess, max_excess = groups.filter("n > 1").agg(*moments).first()
    if n_groups < 2 or excess is None:
        return _DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, _LEAST_STRENGTH), _MOST_STRENGTH)
        if excess > 0
        else _MOST_STRENGTH
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(path)
        candidates.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )
