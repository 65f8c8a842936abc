"""URL filtering by explicit rules and by host reputation, using only DataFrame operations.

Reputation is a hierarchical beta-binomial model: a host's bad-page rate has a beta prior centred on its
registered domain's rate, which in turn is centred on the suffix's rate, and that on the corpus-wide rate.
The prior strength at each level is estimated from the labelled pages (empirical Bayes), so a host with
few labels is shrunk towards its parent while a host with many is dominated by its own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.llm.addresses import host_suffix, registered_domain, url_host, url_path
from nameloom.llm.frames import (
    ColumnOrName,
    column,
    hashable_columns,
    isolate_columns,
    restore,
)
from nameloom.operators.joins import size_aware_join
from nameloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_LEVELS = ("host", "domain", "suffix", "corpus")
# Prior strength in pseudo-counts (pages). The default applies when between-sibling variance cannot be estimated.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class Rule:
    """A fixed ``verdict`` for the URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    url: ColumnOrName = "url",
    bad: ColumnOrName = "bad",
    *,
    max_bad_rate: float = 0.5,
    credibility: float = 0.95,
) -> DataFrame:
    """Add each page's ``host``, ``path``, matching ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.

    ``labelled_pages`` has a ``url`` and a ``bad`` label. The longest matching rule determines the verdict, and
    block rules win ties. If no rule matches, a page is blocked when the lower credible bound of its host's
    bad rate, at the given ``credibility``, exceeds ``max_bad_rate``.

    A URL that is null or has no ``://`` gets an empty host and path, and all such URLs are scored as a single
    host. Null labels are ignored, and duplicate labels all count. Without any labels, only rules can block a
    page. Empty input gives empty output. Input columns with the same name as one of the six output columns are
    overwritten; all others are preserved.
    """
    work_df = isolate_columns(pages, host=url_host(url), path=url_path(url))
    labels_df = labelled_pages.select(
        url_host(url).alias("host"), column(bad).cast("boolean").alias("bad")
    )
    hosts_df = work_df.select("host").unionByName(labels_df, allowMissingColumns=True)
    reputations_df = materialize(
        compute_host_reputations(hosts_df, credibility).select(
            "host", "bad_rate", "bad_rate_bound"
        )
    )
    scored_df = size_aware_join(
        work_df,
        reputations_df,
        "host",
        spread_by=hashable_columns(work_df),
        row_bytes=F.length("host") + 64,
    )
    scored_df = scored_df.withColumn("rule", _match_rule(rules))
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "host": "host",
        "path": "path",
        "rule": "rule.text",
        "verdict": F.coalesce("rule.verdict", reputation_verdict),
        "bad_rate": "bad_rate",
        "bad_rate_bound": "bad_rate_bound",
    }
    return restore(scored_df, pages, output_columns)


def compute_host_reputations(pages: DataFrame, credibility: float = 0.95) -> DataFrame:
    """Return the posterior bad rate of each ``host``, given pages whose ``bad`` label is true, false or null.

    The output has the counts ``labelled`` and ``bad``, the beta parameters ``alpha`` and ``beta``, the posterior
    mean ``bad_rate``, and ``bad_rate_bound``, which the rate exceeds with probability ``credibility``.
    """
    host_counts_df = pages.groupBy("host").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    parent_columns = {
        "domain": registered_domain("host"),
        "suffix": host_suffix("host"),
        "corpus": F.lit(""),
    }
    level_df = materialize(host_counts_df.withColumns(parent_columns))
    child_levels = []
    for level_index in range(1, len(_LEVELS)):
        parent_keys = _LEVELS[level_index:]
        strength = _estimate_prior_strength(level_df, parent_keys)
        # Each child is a single draw from its parent however many pages it has, so its counts are down-weighted.
        level_df = level_df.withColumn(
            "say", (strength + 1) / (F.col("labelled") + strength)
        )
        child_levels.append((level_df, parent_keys, strength))
        weighted_counts = [
            F.sum(F.col(count_col) * F.col("say")).alias(count_col)
            for count_col in ("labelled", "bad")
        ]
        level_df = materialize(level_df.groupBy(*parent_keys).agg(*weighted_counts))

    posterior_df = level_df.withColumns(
        {"alpha": F.expr("bad + 1"), "beta": F.expr("labelled - bad + 1")}
    )
    for level_df, parent_keys, strength in reversed(child_levels):
        # Use the parent's leave-one-out mean as the prior, to avoid double-counting this child's own pages.
        prior = F.expr("(alpha - say * bad) / (alpha + beta - say * labelled)")
        parent_df = materialize(posterior_df.select(*parent_keys, "alpha", "beta"))
        child_key = _LEVELS[-len(parent_keys) - 1]
        row_bytes = F.octet_length(F.concat(*parent_keys)) + 96
        posterior_df = size_aware_join(
            level_df,
            parent_df,
            *parent_keys,
            spread_by=[child_key],
            row_bytes=row_bytes,
        ).withColumns(
            {
                "alpha": strength * prior + F.col("bad"),
                "beta": strength * (1 - prior) + F.expr("labelled - bad"),
            }
        )
    lower_bound = beta_lower_bound(F.col("alpha"), F.col("beta"), credibility)
    rate_columns = {
        "bad_rate": F.expr("alpha / (alpha + beta)"),
        "bad_rate_bound": lower_bound,
    }
    return posterior_df.select("host", "labelled", "bad", "alpha", "beta").withColumns(
        rate_columns
    )


def beta_lower_bound(alpha: Column, beta: Column, credibility: float) -> Column:
    """Approximate the ``1 - credibility`` quantile of a beta distribution with Paulson's cube-root formula.

    Accurate to about 0.03. ``beta`` is clamped to at least 0.25, which can only lower the bound, and a
    very small ``alpha`` gives 0.
    """
    z = NormalDist().inv_cdf(credibility)
    beta = F.greatest(beta, F.lit(0.25))
    var_bad = 1 / (9 * alpha)
    var_good = 1 / (9 * beta)
    mean_bad, mean_good = 1 - var_bad, 1 - var_good
    margin = mean_bad**2 - z**2 * var_bad
    root = margin / (
        mean_bad * mean_good + z * F.sqrt(mean_good**2 * var_bad + margin * var_good)
    )
    odds = alpha * root**3
    return F.when(mean_bad > z * F.sqrt(var_bad), odds / (odds + beta)).otherwise(0.0)


def _estimate_prior_strength(level_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta-binomial concentration from the overdispersion of bad rates among siblings."""
    parent_stats_df = (
        level_df.where("labelled > 0")
        .groupBy(*parent_keys)
        .agg(
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(labelled) AS pages"),
            F.expr("sum(bad) / sum(labelled) AS rate"),
            F.expr("sum(power(bad, 2) / labelled) AS rate_squares"),
            F.expr("sum(power(labelled, 2)) AS size_squares"),
        )
    )
    excess_variance, max_excess = (
        parent_stats_df.where("freedom > 0")
        .withColumn("variance", F.expr("rate * (1 - rate) * pages / (pages - 1)"))
        .selectExpr(
            "sum(rate_squares - pages * rate * rate - variance * freedom)",
            "sum(variance * (pages - size_squares / pages - freedom))",
        )
        .first()
    )
    if (max_excess or 0) < 1e-9:
        return _DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess_variance - 1, _MIN_STRENGTH), _MAX_STRENGTH)
        if excess_variance > 0
        else _MAX_STRENGTH
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("text"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<text: string, verdict: string>")
    )
