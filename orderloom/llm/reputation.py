"""URL filtering based on explicit rules and empirical Bayes host reputation.

Each host's bad-page rate has a beta prior centered on the rate for the rest of its registered domain. The domain's
prior comes from the rest of its suffix, and the suffix's from all pages. Prior strength (a pseudo-count of pages) is
estimated at each level from the between-group variance. A few bad pages are therefore enough to block a host in a
low-reputation domain but not in a high-reputation one, and an unlabelled host inherits its domain's reputation.
"""

from __future__ import annotations

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.staging import StagedTable, join_skewed, stage
from orderloom.llm.urls import (
    COMPOUND_SUFFIXES,
    ascii_lower,
    domain_and_suffix,
    host_and_parents,
    extract_host,
    extract_path,
)

ALLOW, BLOCK = "allow", "block"

# Bounds on prior strength, in pages. The default applies when no group has a pair of labelled pages to compare.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1_000.0
DEFAULT_STRENGTH = 10.0


def _prior_strength_metrics() -> dict[str, Column]:
    """Return aggregates whose ratio is the method-of-moments estimate of the beta-binomial intraclass correlation."""
    pages = F.col("pages").cast("double")
    bad = F.col("bad")
    mean = F.col("prior_mean")
    # Sum of (x - mean)(y - mean) over ordered page pairs, normalized by page count below so that no group dominates.
    cross_products = (
        (bad - pages * mean) ** 2 - bad * (1 - mean) ** 2 - (pages - bad) * mean**2
    )
    has_pairs = pages > 1
    return {
        "covariance": F.sum(F.when(has_pairs, cross_products / pages)),
        "variance": F.sum(F.when(has_pairs, (pages - 1) * mean * (1 - mean))),
    }


def _estimate_prior_strength(level_stats: StagedTable) -> float:
    covariance = level_stats.measures["covariance"]
    variance = level_stats.measures["variance"]
    if not variance:
        return DEFAULT_STRENGTH
    return (
        min(max(variance / covariance - 1, MIN_STRENGTH), MAX_STRENGTH)
        if covariance > 0
        else MAX_STRENGTH
    )


def _with_prior(
    children: DataFrame, parents: StagedTable, parent_key: str
) -> StagedTable:
    """Add `prior_mean`: the parent's posterior mean, excluding the child's own pages to avoid double counting."""
    strength = _estimate_prior_strength(parents)
    parent_stats = parents.select(
        parent_key, F.struct("pages", "bad", "prior_mean").alias("above")
    )
    bad = F.col("above.bad") - F.col("bad") + strength * F.col("above.prior_mean")
    pages = F.col("above.pages") - F.col("pages") + strength
    with_prior = join_skewed(children, parent_stats, parent_key).select(
        *children.columns, (bad / pages).alias("prior_mean")
    )
    return stage(with_prior, **_prior_strength_metrics())


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Estimate a beta quantile using a normal approximation to the arcsine square root transform."""
    total = alpha + beta
    center = F.asin(
        F.sqrt(
            F.least(F.greatest((alpha - 0.25) / (total - 0.5), F.lit(0.0)), F.lit(1.0))
        )
    )
    angle = center + NormalDist().inv_cdf(probability) / (2 * F.sqrt(total))
    return F.sin(F.least(F.greatest(angle, F.lit(0.0)), F.pi() / 2)) ** 2


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per host from `outcomes`, which has `url` and a boolean `is_bad` (null if unlabelled).

    Returns `host`, `domain`, `suffix`, the labelled and bad page counts (`pages`, `bad`), the posterior mean
    `bad_rate`, and its one-sided credible bounds `at_least` and `at_most`, each at level `confidence`. Rows are not
    deduplicated. URLs without a host are grouped under the empty string.
    """
    host_counts = outcomes.groupBy(extract_host("url").alias("host")).agg(
        F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad")
    )
    domain, suffix = domain_and_suffix("host", suffixes)
    hosts = stage(
        host_counts.withColumns({"domain": domain, "suffix": suffix}),
        pages=F.sum("pages"),
        bad=F.sum("bad"),
    )
    global_rate = ((hosts.measures["bad"] or 0) + 0.5) / (
        (hosts.measures["pages"] or 0) + 1
    )

    def sum_counts_by(*keys: str) -> DataFrame:
        return hosts.rows.groupBy(*keys).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )

    by_suffix = stage(
        sum_counts_by("suffix").withColumn("prior_mean", F.lit(global_rate)),
        **_prior_strength_metrics(),
    )
    by_host = _with_prior(
        hosts.rows,
        _with_prior(sum_counts_by("suffix", "domain"), by_suffix, "suffix"),
        "domain",
    )
    alpha = F.col("bad") + _estimate_prior_strength(by_host) * F.col("prior_mean")
    beta = F.col("pages") + _estimate_prior_strength(by_host) - alpha
    return by_host.rows.select(
        *["host", "domain", "suffix", "pages", "bad"],
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_quantile(alpha, beta, 1 - confidence).alias("at_least"),
        beta_quantile(alpha, beta, confidence).alias("at_most"),
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, as structs that rank by length, then block over allow."""
    rule_text = F.concat(ascii_lower("host"), "path")
    rule = F.struct(
        F.length(rule_text).alias("length"), "verdict", rule_text.alias("rule"), "path"
    )
    valid_rules = rules.dropna(subset=["host", "path"]).filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    domain_rules = stage(
        valid_rules.groupBy(ascii_lower("host").alias("covering")).agg(
            F.collect_set(rule).alias("rules")
        )
    )
    host_ancestors = hosts.select(
        "host", F.explode(host_and_parents("host")).alias("covering")
    )
    matched_rules = join_skewed(host_ancestors, domain_rules, "covering")
    return matched_rules.groupBy("host").agg(
        F.flatten(F.collect_list("rules")).alias("rules")
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule` and `verdict`, plus its host's `bad_rate` and `at_least`.

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host and all subdomains by path prefix. The
    longest match takes precedence, with ties resolved to block. Incomplete rules are ignored. If no rule matches,
    `rule` is null and the page is blocked when its host's bad-page rate exceeds `max_bad_rate` at level `confidence`.
    See `compute_host_reputation` for the `outcomes` schema. With no outcomes, no page is blocked by reputation.

    A null URL, or one without `://`, has an empty host and path. Duplicate rows and null ids are preserved, and
    other columns are ignored. Apart from a single lookup, all work is done per host rather than per page.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    reputation = compute_host_reputation(
        unlabelled.union(outcomes.select("url", "is_bad")), confidence, suffixes
    )
    host_lookup = reputation.select("host", "bad_rate", "at_least").join(
        _rules_by_host(reputation, rules), "host", "left"
    )

    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    reputation_verdict = F.when(F.col("at_least") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return (
        join_skewed(parsed_urls, stage(host_lookup), "host")
        .withColumn("deciding", best_match)
        .withColumn("verdict", F.coalesce("deciding.verdict", reputation_verdict))
        .select(
            "page_id",
            "host",
            "path",
            "deciding.rule",
            "verdict",
            "bad_rate",
            "at_least",
        )
    )
