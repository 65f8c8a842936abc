"""Aggregate user spending on names and gas fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.times import utc_date, utc_month
from nameloom.operators.ordering import deduplicate_logs
from nameloom.operators.prices import with_eth_usd_rate
from nameloom.operators.registrations import LEDGER_EVENT, TOTAL_COST_WEI, wei_to_eth
from nameloom.protocol import WEI_PER_ETH
from nameloom.sources.scratch import materialize


def monthly_revenue(periods: DataFrame) -> DataFrame:
    """Aggregate revenue by month, event and price tier, in ETH and in USD at the time of payment."""
    price_tier = F.expr("int(base_cost_usd_per_year) AS usd_per_year")
    return periods.groupBy(
        utc_month("start_time").alias("month"), "event", price_tier
    ).agg(
        F.expr("count(*) AS periods"),
        F.expr("count(DISTINCT labelhash) AS names"),
        F.expr("count_if(eth_usd_rate IS NULL) AS unpriced"),
        F.expr("coalesce(sum(cost), 0) AS cost_eth"),
        F.expr("coalesce(sum(cost * eth_usd_rate), 0) AS cost_usd"),
        F.expr("coalesce(sum(premium_usd), 0) AS premium_usd"),
    )


def gas_spend(interactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate gas fees by month and contract family, in ETH and in USD at the time of each transaction.

    Fees are pre-aggregated by block timestamp before the price join, so individual transactions are never shuffled.
    """
    transactions = materialize(
        interactions.select(
            "block_timestamp", "family", "from_address", "gas_used", "gas_price"
        )
    )
    month = utc_month("block_timestamp").alias("month")
    fees_by_timestamp = transactions.groupBy("block_timestamp", "family").agg(
        F.expr("count(*) AS tx_count"),
        F.expr(f"sum(double(gas_used) * gas_price / {WEI_PER_ETH}) AS fee"),
    )
    monthly_fees = (
        with_eth_usd_rate(fees_by_timestamp, prices, "block_timestamp")
        .groupBy(month, "family")
        .agg(
            F.expr("sum(tx_count) AS tx_count"),
            F.expr("sum(if(eth_usd_rate IS NULL, tx_count, 0)) AS unpriced"),
            F.expr("coalesce(sum(fee), 0) AS fee_eth"),
            F.expr("coalesce(sum(fee * eth_usd_rate), 0) AS fee_usd"),
        )
    )
    sender_counts = transactions.groupBy(month, "family").agg(
        F.count_distinct("from_address").alias("senders")
    )
    return monthly_fees.join(sender_counts, ["month", "family"]).select(
        "month", "family", "tx_count", "senders", "unpriced", "fee_eth", "fee_usd"
    )


def cost_quantiles(controller_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the p50, p90 and p99 cost per year and event, with a relative rank error of ``1 / accuracy``."""
    costs = deduplicate_logs(
        controller_events,
        F.year(utc_date("block_timestamp")).alias("year"),
        F.expr(f"{LEDGER_EVENT} AS event"),
        wei_to_eth(TOTAL_COST_WEI).alias("cost"),
    )
    return (
        costs.groupBy("year", "event")
        .agg(
            F.count("cost").alias("periods"),
            F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy).alias("quantiles"),
        )
        .where("periods > 0")
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )
