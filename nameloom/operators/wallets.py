"""Wallet behaviour analytics: bulk registrations, transfer clusters and active wallet counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nameloom.functions.sqltext import in_list
from nameloom.functions.times import (
    MICROS_PER_SECOND,
    period_number,
    utc_date,
    utc_month,
)
from nameloom.operators.components import connected_components
from nameloom.operators.ordering import deduplicate_logs
from nameloom.operators.registrations import TOTAL_COST_WEI, wei_to_eth
from nameloom.protocol import ZERO_ADDRESS
from nameloom.sources.catalog import Contract


def registration_bursts(
    registrations: DataFrame, max_gap_seconds: int = 3600, min_size: int = 3
) -> DataFrame:
    """Sessionize registrations by owner and return the bursts with at least ``min_size`` registrations.

    A gap over ``max_gap_seconds`` starts a new burst. Events in one time bucket of that length always share
    a burst, so they are pre-aggregated, limiting the window's input to one row per owner and bucket.
    """
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    buckets = (
        _deduplicated_purchases(registrations)
        .groupBy(
            "owner", period_number("block_timestamp", max_gap_micros).alias("slot")
        )
        .agg(
            F.expr("min(block_timestamp) AS started_at"),
            F.expr("max(block_timestamp) AS ended_at"),
            F.expr("count(*) AS registrations"),
            F.sum(wei_to_eth("wei")).alias("cost_eth"),
        )
    )
    owner_window = Window.partitionBy("owner").orderBy("slot")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(owner_window)
    )
    return (
        buckets.withColumn("after_pause", gap_micros > max_gap_micros)
        .withColumn("burst_no", F.count_if("after_pause").over(owner_window))
        .groupBy("owner", "burst_no")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(registrations) AS registrations"),
            F.expr("coalesce(sum(cost_eth), 0) AS cost_eth"),
        )
        .where(f"registrations >= {min_size}")
        .drop("burst_no")
    )


def buyer_profiles(registrations: DataFrame) -> DataFrame:
    """Return each buyer's registration count, number of active days and total spend in ETH."""
    # Prefer an exact sum, which is independent of row order; fall back to floating point on overflow.
    total_wei = "coalesce(double(try_sum(wei)), sum(double(wei)), 0)"
    return (
        _deduplicated_purchases(registrations)
        .groupBy("owner")
        .agg(
            F.count("*").alias("registrations"),
            F.count_distinct(utc_date("block_timestamp")).alias("active_days"),
            wei_to_eth(total_wei).alias("spend_eth"),
        )
    )


def wallet_clusters(transfers: DataFrame, contracts: Sequence[Contract]) -> DataFrame:
    """Cluster wallets connected by name transfers, excluding mints, burns and the service's contracts."""
    excluded_addresses = [ZERO_ADDRESS, *(contract.address for contract in contracts)]
    edges = transfers.selectExpr("from_address AS a", "to_address AS b").where(
        f"NOT ({in_list('a', excluded_addresses)} OR {in_list('b', excluded_addresses)})"
    )
    return connected_components(edges).selectExpr(
        "vertex AS wallet", "smallest AS cluster_id", "size AS cluster_size"
    )


def estimate_active_wallets(
    interactions: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct senders per contract family for each month and its trailing twelve months.

    Transactions are scanned once into a HyperLogLog sketch per month, and the trailing estimate is a union
    of sketches. The standard error is about ``2 ** (-lg_config_k / 2)``, 0.8% by default.
    """
    trailing_window = "PARTITION BY family ORDER BY month RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW"
    return (
        interactions.groupBy("family", utc_month("block_timestamp").alias("month"))
        .agg(
            F.count("*").alias("tx_count"),
            F.hll_sketch_agg("from_address", lg_config_k).alias("senders"),
        )
        .selectExpr(
            "* EXCEPT (senders)",
            "hll_sketch_estimate(senders) AS wallets",
            f"hll_sketch_estimate(hll_union_agg(senders) OVER ({trailing_window})) AS wallets_12m",
        )
    )


def _deduplicated_purchases(registrations: DataFrame) -> DataFrame:
    purchases = registrations.where("owner IS NOT NULL")
    return deduplicate_logs(
        purchases, "owner", "block_timestamp", F.expr(f"{TOTAL_COST_WEI} AS wei")
    )
