"""Tests for URL rules and host reputation, using synthetic sites."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nameloom.llm.jobs import URL_RULES
from nameloom.llm.reputation import (
    ALLOW,
    BLOCK,
    Rule,
    beta_lower_bound,
    filter_urls,
    compute_host_reputations,
)
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_dicts, rows_of
from tests.support.plans import collect_stage_metrics

OUTCOMES_SCHEMA = "url string, bad boolean"


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("https://a.b.ORG/x", "org/", ALLOW),
        ("https://example.org/es/1", "example.org/es/", BLOCK),
        ("https://m.example.org/en/12?x", "example.org/en/1", BLOCK),
        ("https://notexample.org/es/", "org/", ALLOW),
        ("https://example.org/ES/", "org/", ALLOW),
        ("https://example.org?/es/", None, ALLOW),
        ("https://a.com/de/" + "x" * 500_000, "com/de/", BLOCK),
        ("https://telecom/de/", None, ALLOW),
        ("https://a.net/ab", "a.net/", BLOCK),
        *[("example.org/es/", None, ALLOW), ("", None, ALLOW), (None, None, ALLOW)] * 2,
    ]
    rules = [*URL_RULES, Rule(ALLOW, "net", "/ab"), Rule(BLOCK, "a.net")]
    result_df = filter_urls(
        with_clashing_columns(make_df(spark, expected, "url string")),
        make_df(spark, [], OUTCOMES_SCHEMA),
        rules,
    )
    assert_clashing_columns_preserved(result_df, "host", "path", "rule")
    assert_rows_equal(result_df.select("url", "rule", "verdict"), expected)


def test_hosts_with_few_labels_shrink_toward_parent_domain(spark, like_a_cluster):
    def make_outcomes(host, num_good, num_bad):
        return (
            [(f"http://{host}/", False)] * num_good
            + [(f"http://{host}/", True)] * num_bad
            + [(f"http://{host}/", None)]
        )

    outcomes = (
        make_outcomes("hacked.fine0.com", 2, 60)
        + make_outcomes("unlucky.fine1.com", 0, 1)
        + make_outcomes("honest.farm.com", 60, 1)
    )
    for i in range(12):
        outcomes += make_outcomes(f"h{i}.farm.com", 1, 19) + make_outcomes(
            f"site{i}.zz", 0, 20
        )
        for host in "abcd":
            outcomes += make_outcomes(f"{host}.fine{i}.com", 19, 1) + make_outcomes(
                f"{host}.fine{i}.net", 19, 1
            )
    expected_verdicts = {
        "http://h1.farm.com/": BLOCK,
        "http://unseen.farm.com/": BLOCK,
        "http://honest.farm.com/": ALLOW,
        "http://hacked.fine0.com/": BLOCK,
        "http://unlucky.fine1.com/": ALLOW,
        "http://unseen.net/": ALLOW,
        "http://h1.farm.com/fr/": ALLOW,
    }
    urls_df = make_urls_df(spark, [*expected_verdicts, "http://unseen.zz/"])
    result_df = filter_urls(
        urls_df, make_df(spark, outcomes, OUTCOMES_SCHEMA), URL_RULES, credibility=0.8
    )
    rows_by_url = {row["url"]: row for row in collect_dicts(result_df)}
    assert {
        url: rows_by_url[url]["verdict"] for url in expected_verdicts
    } == expected_verdicts
    assert (
        rows_by_url["http://unseen.zz/"]["bad_rate"]
        > 0.7
        > 0.2
        > rows_by_url["http://unseen.net/"]["bad_rate"]
    )


def test_recovers_prior_strength_and_shrinkage_outperforms_raw_rates(spark):
    rng = random.Random(1)
    true_rates = {
        f"h{n}.d{n % 4}.com": rng.betavariate(4 * (n % 4 + 1), 20 - 4 * (n % 4 + 1))
        for n in range(600)
    }
    pages = [
        (host, rng.random() < rate)
        for host, rate in true_rates.items()
        for _ in range(rng.randint(2, 40))
    ]
    reputations = collect_dicts(
        compute_host_reputations(make_df(spark, pages, "host string, bad boolean"))
    )
    assert (
        14
        < reputations[0]["alpha"] + reputations[0]["beta"] - reputations[0]["labelled"]
        < 30
    )
    shrinkage_sse = sum(
        (row["bad_rate"] - true_rates[row["host"]]) ** 2 for row in reputations
    )
    assert shrinkage_sse < 0.6 * sum(
        (row["bad"] / row["labelled"] - true_rates[row["host"]]) ** 2
        for row in reputations
    )


def estimate_prior_strength(groups: list[list[np.ndarray]]) -> float:
    """Estimate the prior's effective sample size in pages from the (labelled, bad) counts of each group's members."""
    excess_variance = max_excess_variance = 0.0
    for sizes, bad_counts in (
        np.transpose(members) for members in groups if len(members) > 1
    ):
        total_pages = sizes.sum()
        rate = bad_counts.sum() / sizes.sum()
        variance = rate * (1 - rate) * total_pages / (total_pages - 1)
        excess_variance += sizes @ (bad_counts / sizes - rate) ** 2 - variance * (
            len(sizes) - 1
        )
        max_excess_variance += variance * (
            total_pages - sizes @ sizes / total_pages - len(sizes) + 1
        )
    return (
        float(np.clip(max_excess_variance / excess_variance - 1, 1, 1000))
        if excess_variance > 0
        else 1000.0
    )


def compute_posteriors_recursively(
    counts: dict[tuple, np.ndarray],
) -> dict[tuple, np.ndarray]:
    """Return the posterior (pages, bad pages) for each node at one hierarchy level. A node's parent is `key[:-1]`."""
    if () in counts:
        return {(): counts[()] + (2, 1)}
    children = {
        key[:-1]: [other for other in counts if other[:-1] == key[:-1]]
        for key in counts
    }
    strength = estimate_prior_strength(
        [[counts[key] for key in siblings] for siblings in children.values()]
    )
    effective_counts = {
        key: observed * (strength + 1) / (observed[0] + strength)
        for key, observed in counts.items()
    }
    parent_posteriors = compute_posteriors_recursively(
        {
            parent: sum(map(effective_counts.get, keys))
            for parent, keys in children.items()
        }
    )
    leave_one_out = {
        key: parent_posteriors[key[:-1]] - effective_counts[key] for key in counts
    }
    return {
        key: observed + strength * leave_one_out[key] / leave_one_out[key][0]
        for key, observed in counts.items()
    }


def test_posterior_matches_direct_computation_across_three_levels(spark):
    rng, pages, counts = random.Random(2), [], {}
    for suffix, suffix_rate in {"com": 0.1, "net": 0.3, "zz": 0.7}.items():
        for domain in range(5):
            domain_rate = rng.betavariate(8 * suffix_rate, 8 * (1 - suffix_rate))
            for host in range(rng.randint(1, 6)):
                host_rate = rng.betavariate(6 * domain_rate, 6 * (1 - domain_rate))
                outcomes = [rng.random() < host_rate for _ in range(rng.randint(1, 40))]
                pages += [
                    (f"h{host}.d{domain}.{suffix}", is_bad) for is_bad in outcomes
                ]
                counts[suffix, f"d{domain}", f"h{host}"] = np.array(
                    [len(outcomes), sum(outcomes)], float
                )
    expected = [
        (".".join(key[::-1]), bad, total - bad)
        for key, (total, bad) in compute_posteriors_recursively(counts).items()
    ]
    result_df = compute_host_reputations(
        make_df(spark, pages, "host string, bad boolean")
    )
    assert_rows_equal(result_df.select("host", "alpha", "beta"), expected)


def test_null_urls_do_not_cause_skew(spark, like_a_cluster, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    pages_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, NULL, concat('http://h', id % 500)) AS url"
    )
    rows = []
    stages = collect_stage_metrics(
        spark,
        lambda: rows.extend(
            filter_urls(pages_df, make_df(spark, [], OUTCOMES_SCHEMA)).collect()
        ),
    )
    large_stages = [
        stage.rows_fetched for stage in stages if sum(stage.rows_fetched) >= 6000
    ]
    assert (
        len(rows) == 6000
        and large_stages
        and all(
            max(rows_per_task) < 0.3 * sum(rows_per_task)
            for rows_per_task in large_stages
        )
    )


def test_beta_lower_bound_approximates_quantile_with_bounded_overestimate(spark):
    shapes = [0.01, 0.4, 1.0, 3.0, 40.0, 5000.0]
    params_df = make_df(
        spark,
        [(alpha, beta) for alpha in shapes for beta in shapes],
        "alpha double, beta double",
    )
    for alpha, beta, bound in rows_of(
        params_df.select("*", beta_lower_bound(F.col("alpha"), F.col("beta"), 0.95))
    ):
        quantile = np.quantile(
            np.random.default_rng(0).beta(alpha, beta, 100_000), 0.05
        )
        assert bound < quantile + 0.02 and (beta < 0.25 or bound > quantile - 0.03)


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert (
        filter_urls(
            make_urls_df(spark, []), make_df(spark, [], OUTCOMES_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="maybe"):
        Rule("maybe", "org")
