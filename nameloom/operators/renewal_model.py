"""Predict renewals with logistic regression, using features from a registration's first 30 days.

Every feature is a small integer, so the training rows aggregate into a bounded table of distinct feature
vectors and their counts. A weighted fit on that table is equivalent to a fit on all rows. It needs only one
pass over the data and produces the same model regardless of partitioning or row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nameloom import protocol
from nameloom.functions.hashing import child_node
from nameloom.functions.sqltext import literal, in_list
from nameloom.functions.times import (
    MICROS_PER_DAY,
    period_number,
    is_unreleased,
    whole_days_between,
)
from nameloom.operators import registrations, spells
from nameloom.operators.joins import lookup_join
from nameloom.sources.scratch import materialize

OBSERVATION_WINDOW_DAYS = 30

# Maps each usage flag to the event kinds that set it.
_USAGE_SIGNALS = {
    "set_resolver": ("new_resolver",),
    "set_address": ("addr_changed", "address_changed"),
    "set_text": protocol.TEXT_KINDS,
    "set_content": ("contenthash_changed",),
}
USAGE_KINDS = tuple(kind for kinds in _USAGE_SIGNALS.values() for kind in kinds)

# Seven binary flags and three bucketed counts (4, 3 and 4 levels): at most 6,144 distinct feature vectors.
FEATURES = (
    *_USAGE_SIGNALS,
    "length(name) <= 4",
    "name NOT RLIKE '[^0-9]'",
    "name RLIKE '[^a-z0-9]'",
    "least(greatest(term_days, 0) div 360, 3)",
    "least(floor(log2(bought_that_day)), 2)",
    "least(floor(log2(bought_so_far)), 3)",
)


def build_examples(
    ledger_events: DataFrame,
    usage_events: DataFrame,
    train_until: datetime,
    as_of: datetime,
) -> DataFrame:
    """Build one example per registration with a known end time.

    The output columns are ``labelhash``, ``spell_no``, ``split``, ``renewed`` and ``features``. The split is
    ``open`` while the registration can still be renewed. Otherwise it is ``train`` if the first term ended
    before ``train_until``, else ``test``. Features exclude renewals to avoid label leakage.
    """
    all_spells = spells.split_into_spells(
        registrations.ledger_entries(ledger_events, "owner"), "name", "owner"
    )
    purchases = materialize(
        all_spells.where(
            "opened_by = 'registered' AND first_end_time IS NOT NULL"
        ).withColumns(
            {
                "day": period_number("started_at", MICROS_PER_DAY),
                "term_days": whole_days_between("started_at", "first_end_time"),
                "node": child_node(literal(protocol.ETH_NODE), "labelhash"),
            }
        )
    )
    split = (
        F.when(is_unreleased("first_end_time", as_of), "open")
        .when(F.col("first_end_time") < F.lit(train_until), "train")
        .otherwise("test")
    )
    purchases_with_usage = lookup_join(
        purchases, _early_usage_features(purchases, usage_events), "node", "day"
    )
    return (
        lookup_join(
            purchases_with_usage, _owner_purchase_features(purchases), "owner", "day"
        )
        .withColumn("split", split)
        .selectExpr(
            "labelhash",
            "spell_no",
            "split",
            "if(split = 'open', NULL, renewals > 0) AS renewed",
            f"array({', '.join(f'coalesce(int({feature}), 0)' for feature in FEATURES)}) AS features",
        )
    )


def fit_and_predict(examples: DataFrame, regularization: float = 0.01) -> DataFrame:
    """Fit on the ``train`` split from ``build_examples`` and score every row with a renewal ``probability``."""
    examples = materialize(examples)
    # Add one pseudo-observation per class so the fit is defined even if the training set is single-class or empty.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0, {len(FEATURES)}) AS features", "id = 1 AS renewed"
    )
    weighted_examples = (
        examples.where("split = 'train'")
        .select("features", "renewed")
        .union(prior)
        .groupBy("features", "renewed")
        .count()
        .coalesce(1)
        .sortWithinPartitions("features", "renewed")
        .select(
            array_to_vector("features").alias("features"),
            F.expr("double(renewed) AS label"),
            "count",
        )
    )
    model = LogisticRegression(
        weightCol="count", regParam=regularization, tol=1e-5
    ).fit(weighted_examples)
    terms = (
        f"{weight!r}D * features[{index}]"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return examples.withColumn(
        "probability", F.expr(f"1 / (1 + exp(-({log_odds})))")
    ).drop("features")


def _early_usage_features(purchases: DataFrame, usage_events: DataFrame) -> DataFrame:
    """Compute usage flags per node and registration day, covering that calendar day and the next 29.

    Events are pre-aggregated to one row per node and day, so a hot node cannot skew the window partitions.
    """
    usage = usage_events.select(
        "node", period_number("block_timestamp", MICROS_PER_DAY).alias("day"), "kind"
    )
    kinds_by_flag = {**_USAGE_SIGNALS, "registered": ("registered",)}
    observation_window = (
        Window.partitionBy("node")
        .orderBy("day")
        .rangeBetween(0, OBSERVATION_WINDOW_DAYS - 1)
    )
    return (
        usage.union(purchases.selectExpr("node", "day", "'registered'"))
        .groupBy("node", "day")
        .agg(
            *(
                F.expr(f"bool_or({in_list('kind', kinds)}) AS {flag}")
                for flag, kinds in kinds_by_flag.items()
            )
        )
        .withColumns(
            {flag: F.max(flag).over(observation_window) for flag in _USAGE_SIGNALS}
        )
        .where("registered")
    )


def _owner_purchase_features(purchases: DataFrame) -> DataFrame:
    """Compute daily and cumulative registration counts per owner."""
    daily_counts = purchases.groupBy("owner", "day").agg(
        F.count("*").alias("bought_that_day")
    )
    cumulative_window = Window.partitionBy("owner").orderBy("day")
    return daily_counts.withColumn(
        "bought_so_far", F.sum("bought_that_day").over(cumulative_window)
    )
