"""Recover unknown labels by fitting a model to known labels and hashing the most probable candidates.

The model is a small probabilistic grammar, as used for passwords (Weir et al., IEEE S&P 2009). Each label
has a pattern (``shape``), its sequence of vowels, consonants, digits and other characters. Each character
is conditioned on a trigram (``context``): its own character class and those of its two neighbours.

The search starts from the most likely label of each pattern. Each iteration substitutes one more character,
to the right of the previous substitution, and prunes candidates below the probability threshold. This yields
exactly the labels that meet the threshold, of any length and alphabet. The threshold is the only bound: there
are at most ``1 / min_probability`` candidates and ``log2`` of that many iterations, since a substituted
character has a probability of at most 0.5.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nameloom.functions.hashing import labelhash
from nameloom.operators.joins import size_aware_join
from nameloom.session import choose_partition_count
from nameloom.sources.scratch import materialize

_LABEL_PATTERN = (
    "translate(regexp_replace(label, '[^a-z0-9-]', '?'), "
    f"'aeioubcdfghjklmnpqrstvwxyz0123456789', '{'V' * 5}{'C' * 21}{'9' * 10}')"
)
_PATTERN_TRIGRAMS = "regexp_extract_all(concat('^', shape, '$'), '(?=(...))', 1)"
_WORDS_PER_TASK = 5_000_000


def guess_labels(
    unknown_hashes: DataFrame, known_labels: DataFrame, min_probability: float
) -> DataFrame:
    """Return the unknown hashes that match a generated candidate, with its ``label`` and ``probability``.

    ``known_labels`` is the training set of ``label`` and ``weight`` values. Both inputs should be materialized.
    """
    candidates = generate_candidate_labels(known_labels, min_probability).withColumn(
        "labelhash", labelhash("label")
    )
    return size_aware_join(
        candidates, unknown_hashes, "labelhash", row_bytes=128, how="inner"
    )


def generate_candidate_labels(
    known_labels: DataFrame, min_probability: float
) -> DataFrame:
    """Generate every ``label`` whose ``probability`` is at least ``min_probability``."""
    # Costs are negative log probabilities. A candidate's slack is its remaining cost budget.
    budget = -math.log(min_probability)
    num_tasks = math.ceil(1 / min_probability / _WORDS_PER_TASK)
    training_df = known_labels.where("label != ''").selectExpr(
        "label", "weight", f"{_LABEL_PATTERN} AS shape"
    )
    char_model = materialize(_fit_character_model(training_df))
    seeds = materialize(_most_likely_labels(training_df, char_model, budget))
    substitutions = materialize(_substitutions_within_budget(seeds, char_model))

    candidates = seeds.selectExpr(
        "xxhash64(shape) AS shape_id", "label", "slack", "0 AS done", "true AS can_grow"
    )
    candidate_dfs = [candidates]
    while not (frontier := candidates.where("can_grow")).isEmpty():
        frontier = frontier.repartition(
            choose_partition_count(known_labels.sparkSession, num_tasks), "label"
        )
        candidates = materialize(
            size_aware_join(
                frontier, substitutions, "shape_id", spread_by=["label"], how="inner"
            )
            .where("position > done AND extra_cost <= slack")
            .selectExpr(
                "shape_id",
                "overlay(label, character, position, 1) AS label",
                "slack - extra_cost AS slack",
                "position AS done",
                "slack - extra_cost >= cheapest_after AS can_grow",
            )
        )
        candidate_dfs.append(candidates)
    return reduce(DataFrame.union, candidate_dfs).select(
        "label", F.exp(F.col("slack") - budget).alias("probability")
    )


def _fit_character_model(training_df: DataFrame) -> DataFrame:
    """Compute the ``cost`` of each character in each context.

    ``is_best`` flags the context's most likely character, and ``extra_cost`` is the cost relative to that one.
    """
    pairs_sql = f"zip_with({_PATTERN_TRIGRAMS}, split(label, ''), (context, character) -> (context, character))"
    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy("context")
    return (
        training_df.selectExpr("weight", f"inline({pairs_sql})")
        .groupBy("context", "character")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "context",
            "character",
            F.log(F.sum("weight").over(context_window) / F.col("weight")).alias("cost"),
            F.log(F.max("weight").over(context_window) / F.col("weight")).alias(
                "extra_cost"
            ),
            (
                F.row_number().over(
                    context_window.orderBy(F.desc("weight"), "character")
                )
                == 1
            ).alias("is_best"),
        )
    )


def _with_candidate_characters(patterns: DataFrame, char_model: DataFrame) -> DataFrame:
    """Explode each pattern into one row per 1-based ``position`` and candidate character."""
    positions = patterns.selectExpr(
        "* EXCEPT (shape)",
        "xxhash64(shape) AS shape_id",
        f"posexplode({_PATTERN_TRIGRAMS})",
    )
    positions = positions.selectExpr(
        "* EXCEPT (pos, col)", "pos + 1 AS position", "col AS context"
    )
    return size_aware_join(
        positions, char_model, "context", spread_by=["shape_id"], how="inner"
    )


def _most_likely_labels(
    training_df: DataFrame, char_model: DataFrame, budget: float
) -> DataFrame:
    """Return the most likely ``label`` of each pattern with its ``slack``, dropping labels that exceed the budget."""
    patterns = training_df.groupBy("shape").agg(F.sum("weight").alias("weight"))
    pattern_slack = (
        F.log(F.max("weight") / (training_df.select(F.sum("weight")).first()[0] or 1))
        + budget
    )
    return (
        _with_candidate_characters(patterns, char_model.where("is_best"))
        .groupBy("shape_id")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(position, character))).character, '') AS label"
            ),
            (pattern_slack - F.sum("cost")).alias("slack"),
        )
        .where("slack >= 0")
        .selectExpr(f"{_LABEL_PATTERN} AS shape", "label", "slack")
    )


def _substitutions_within_budget(seeds: DataFrame, char_model: DataFrame) -> DataFrame:
    """Return the substitutions within each pattern's budget, with the minimum extra cost at any later position."""
    later_positions = (
        Window.partitionBy("shape_id")
        .orderBy(F.desc("position"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_candidate_characters(seeds.drop("label"), char_model.where("NOT is_best"))
        .where("extra_cost <= slack")
        .select("shape_id", "position", "character", "extra_cost")
        .withColumn("cheapest_after", F.min("extra_cost").over(later_positions))
    )
