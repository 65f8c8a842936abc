"""Jobs for registration terms, pricing, expiry and renewal."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from nameloom import defaults, protocol
from nameloom.operators import (
    expiry,
    prices,
    registrations,
    renewal_model,
    revenue,
    spells,
    spending,
)
from nameloom.operators.registrations import PERIOD_COLUMNS
from nameloom.plans import derive, store, tables
from nameloom.sources.chain import Inputs, open_source
from nameloom.sources.dataset import Dataset
from nameloom.sources.scratch import materialize


def price_ticks(
    spark: SparkSession, inputs: Inputs, price_pool: str = defaults.PRICE_POOL
) -> DataFrame:
    """Return the ETH/USD price after each trade in the price pool."""
    return derive.pool_prices(open_source(spark, inputs), price_pool).distinct()


def registration_ledger(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a ledger of registrations, renewals and migrations, with labels filled in and costs in ETH."""
    return derive.ledger(open_source(spark, inputs))


def registration_periods(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    price_pool: str = defaults.PRICE_POOL,
) -> DataFrame:
    """Store and return each ledger entry's duration, list price and premium, in ETH and USD, sorted by time."""
    dataset = Dataset(spark, target)
    store.replace_periods(
        derive.periods(open_source(spark, inputs), price_pool), dataset
    )
    return dataset.read(tables.REGISTRATION_PERIODS)


def periods_with_daily_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Price registrations and renewals in USD by calendar date, using the daily price feed."""
    source = open_source(spark, inputs)
    paid_entries = derive.ledger(source).where("event != 'migrated'")
    priced_entries = prices.with_daily_price(
        paid_entries, source.table("daily_prices"), "start_time"
    )
    return priced_entries.selectExpr(
        *PERIOD_COLUMNS, "ether_price", "cost * ether_price AS cost_usd"
    )


def periods_with_transactions(
    spark: SparkSession, inputs: Inputs, price_pool: str = defaults.PRICE_POOL
) -> DataFrame:
    """Enrich each registration period with the sender, recipient and gas of its transaction."""
    source = open_source(spark, inputs)
    periods = materialize(
        derive.periods(source, price_pool).select(*PERIOD_COLUMNS, "eth_usd_rate")
    )
    return registrations.with_transactions(periods, source.table("chain_txs"))


def monthly_revenue(
    spark: SparkSession, inputs: Inputs, price_pool: str = defaults.PRICE_POOL
) -> DataFrame:
    """Aggregate registration and renewal revenue by month and price tier, in ETH and USD."""
    return spending.monthly_revenue(
        derive.periods(open_source(spark, inputs), price_pool)
    )


def earned_revenue(
    spark: SparkSession, inputs: Inputs, price_pool: str = defaults.PRICE_POOL
) -> DataFrame:
    """Compute paid, earned and deferred revenue per month, prorating each payment over its term."""
    source = open_source(spark, inputs)
    terms = revenue.paid_terms(
        derive.ledger_entries(source), derive.pool_prices(source, price_pool)
    )
    return revenue.recognize_revenue_by_month(materialize(terms))


def approx_cost_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the approximate median and upper quantiles of registration and renewal costs per year."""
    return spending.cost_quantiles(
        derive.events(open_source(spark, inputs), *protocol.CONTROLLER_KINDS)
    )


def active_names(
    spark: SparkSession, inputs: Inputs, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the registrations that are unexpired or still within their grace period."""
    return derive.active_names(open_source(spark, inputs), as_of)


def active_names_by_month(
    spark: SparkSession,
    inputs: Inputs,
    first_month: date = defaults.FIRST_MONTH,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Return point-in-time counts of registered, in-grace and released names at the start of each month."""
    events = derive.ledger_events(open_source(spark, inputs))
    return expiry.status_by_month(events, first_month, as_of.astimezone(UTC).date())


def registration_spells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split each name's history into spells: a registration and its renewals, up to the next registration."""
    return spells.split_into_spells(derive.ledger_entries(open_source(spark, inputs)))


def reregistrations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return re-registered names with their new owner, cost and time since the previous expiry."""
    entries = registrations.ledger_entries(
        derive.ledger_events(open_source(spark, inputs)), "owner"
    )
    return spells.reregistrations(
        materialize(spells.split_into_spells(entries, "name", "owner", "cost"))
    )


def renewal_cohorts(
    spark: SparkSession, inputs: Inputs, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Compute the renewal rate for each monthly cohort of registrations and migrations."""
    return spells.renewal_cohorts(registration_spells(spark, inputs), as_of)


def renewal_prediction(
    spark: SparkSession,
    inputs: Inputs,
    train_until: datetime = defaults.TRAIN_UNTIL,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Predict each registration's renewal probability, training on those that ended before ``train_until``."""
    source = open_source(spark, inputs)
    usage_events = derive.events(source, *renewal_model.USAGE_KINDS)
    return renewal_model.fit_and_predict(
        renewal_model.build_examples(
            derive.ledger_events(source), usage_events, train_until, as_of
        )
    )
