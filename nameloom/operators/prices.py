"""Derive and look up ETH/USD prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.times import utc_date
from nameloom.operators.joins import as_of_join, lookup_join


def pool_prices(sync_events: DataFrame, pool_address: str) -> DataFrame:
    """Compute the price after each trade in the pool with valid, positive reserves. Duplicates are not removed.

    The reserves are denominated in millionths of a dollar and in wei, hence the 1e12 scale factor.
    """

    def parse_reserve_sql(column: str) -> str:
        return rf"if({column} RLIKE r'\A[0-9]{{1,38}}\z', cast({column} AS double), NULL) AS {column}"

    return (
        sync_events.where(F.col("contract_address") == pool_address)
        .selectExpr(
            "block_number",
            "log_index",
            "block_timestamp",
            parse_reserve_sql("reserve0"),
            parse_reserve_sql("reserve1"),
        )
        .where("reserve0 > 0 AND reserve1 > 0")
        .selectExpr(
            "* EXCEPT (reserve0, reserve1)", "1e12 * reserve0 / reserve1 AS ether_price"
        )
    )


def prune_prices_to_range(prices: DataFrame, df: DataFrame, time_col: str) -> DataFrame:
    """Filter ``pool_prices`` to the time range of ``df``, plus the last price before that range.

    This avoids shuffling the full price history for a small batch.
    """
    time_range = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros).cast("long")) for micros in time_range
    )
    earlier_prices = prices.where(F.col("block_timestamp") < min_time)
    opening_price = earlier_prices.orderBy(
        "block_timestamp", "block_number", "log_index", ascending=False
    ).limit(1)
    return prices.where(F.col("block_timestamp").between(min_time, max_time)).union(
        opening_price
    )


def with_eth_usd_rate(
    df: DataFrame, prices: DataFrame, time_col: str, timed: DataFrame | None = None
) -> DataFrame:
    """Add ``eth_usd_rate``, the latest price from ``pool_prices`` at or before each row's ``time_col``."""
    rates = prices.withColumnsRenamed(
        {"block_timestamp": time_col, "ether_price": "eth_usd_rate"}
    )
    return as_of_join(
        df, rates, time_col, "eth_usd_rate", "block_number", "log_index", timed=timed
    )


def with_daily_price(
    df: DataFrame, daily_prices: DataFrame, time_col: str
) -> DataFrame:
    """Add ``ether_price``, the daily feed's price on the UTC date of ``time_col``, or null if it is missing."""
    prices = daily_prices.selectExpr("price_date", "eth_usd AS ether_price")
    return lookup_join(
        df.withColumn("price_date", utc_date(time_col)), prices, "price_date"
    ).drop("price_date")
