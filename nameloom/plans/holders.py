"""Jobs that analyse wallet holdings, spending and behaviour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nameloom import defaults, protocol
from nameloom.operators import holdings, segments, spending, wallets
from nameloom.plans import derive
from nameloom.sources.chain import Inputs, open_source


def token_holders(
    spark: SparkSession, inputs: Inputs, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Rank wallets by the number of registrar tokens they hold for unreleased names."""
    events = derive.events(
        open_source(spark, inputs), *protocol.LEDGER_KINDS, "registrar_transfer"
    )
    return holdings.token_holders(events, as_of)


def wrapped_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current holder, fuses and expiry of every wrapped name."""
    return holdings.wrapped_names(
        derive.events(open_source(spark, inputs), *protocol.WRAPPED_STATE_KINDS)
    )


def gas_spend_usd(
    spark: SparkSession, inputs: Inputs, price_pool: str = defaults.PRICE_POOL
) -> DataFrame:
    """Aggregate gas spend per month and contract family, converted to USD at the time of each transaction."""
    source = open_source(spark, inputs)
    return spending.gas_spend(
        derive.interactions(source), derive.pool_prices(source, price_pool)
    )


def approx_active_wallets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate active wallets per contract family for each month and its trailing twelve months."""
    return wallets.estimate_active_wallets(
        derive.interactions(open_source(spark, inputs))
    )


def registration_bursts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Detect bulk buying: bursts of at least three registrations by one owner with no gap of over an hour."""
    return wallets.registration_bursts(
        derive.events(open_source(spark, inputs), *protocol.REGISTRATION_KINDS)
    )


def wallet_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster wallets into connected components of the name transfer graph."""
    source = open_source(spark, inputs)
    return wallets.wallet_clusters(
        derive.events(source, "registrar_transfer"), source.contracts()
    )


def wallet_segments(
    spark: SparkSession, inputs: Inputs, segment_count: int = 4
) -> DataFrame:
    """Segment name buyers by behaviour, from single-name users to bulk buyers."""
    registrations = derive.events(
        open_source(spark, inputs), *protocol.REGISTRATION_KINDS
    )
    return segments.with_segment(wallets.buyer_profiles(registrations), segment_count)
