"""Build the ledger of registrations, renewals and migrations, and compute their prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.functions.sqltext import in_list
from nameloom.functions.times import expiry_time, whole_days_between
from nameloom.operators.joins import lookup_join, bloom_prefilter, salted_join
from nameloom.operators.labels import prefilter_dictionary, with_label
from nameloom.operators.ordering import (
    LOG_KEY,
    Materializer,
    last_event,
    split_groups,
    deduplicate_logs,
)
from nameloom.operators.prices import with_eth_usd_rate
from nameloom.protocol import (
    LEDGER_KINDS,
    SHORT_LABEL_USD_PER_YEAR,
    STANDARD_USD_PER_YEAR,
    WEI_PER_ETH,
)

# Leading columns shared by the registration period tables.
PERIOD_COLUMNS = (
    *LOG_KEY,
    "labelhash",
    "label",
    "event",
    "start_time",
    "end_time",
    "cost",
)

# The newest controller emits the base cost and premium separately instead of a total.
TOTAL_COST_WEI = "if(kind = 'registered_v4', try_add(base_cost, premium), cost)"

LEDGER_EVENT = """
    CASE kind WHEN 'controller_renewed' THEN 'renewed' WHEN 'name_migrated' THEN 'migrated' ELSE 'registered' END"""


def wei_to_eth(wei_sql: str) -> Column:
    """Convert an exact wei amount to floating-point ETH."""
    return F.expr(f"cast({wei_sql} AS double) / {WEI_PER_ETH}")


def ledger_entries(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per registration, renewal and migration, with its emitted ``name``, ETH amounts and ``extra_cols``."""
    cost_sql = f"if(kind = 'name_migrated', 0, {TOTAL_COST_WEI})"
    return deduplicate_logs(
        term_events(events),
        "block_timestamp",
        "labelhash",
        "name",
        "event",
        "end_time",
        wei_to_eth(cost_sql).alias("cost"),
        wei_to_eth("if(kind = 'controller_renewed', cost, base_cost)").alias(
            "base_cost"
        ),
        wei_to_eth("if(kind = 'controller_renewed', 0, premium)").alias("premium"),
        *extra_cols,
    )


def ledger(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build the ledger from ``ledger_entries``, applying each label hash's latest known ``label`` to all its rows.

    A renewal period starts at the event timestamp rather than the previous expiry, so a name's periods overlap.
    """
    labeled_entries = _with_registered_label(entries, dictionary)
    return labeled_entries.withColumnRenamed("block_timestamp", "start_time").select(
        *PERIOD_COLUMNS, "base_cost", "premium"
    )


def periods(
    entries: DataFrame,
    dictionary: DataFrame,
    prices: DataFrame,
    stage: Materializer | None = None,
) -> DataFrame:
    """Return the ledger enriched with each period's duration, list price, exchange rate and premium.

    If the controller did not emit a premium, it is inferred as the amount paid above the list price. When
    ``stage`` is given, only entries with an ambiguous label are shuffled to resolve it.
    """
    price_tiers_sql = " ".join(
        f"WHEN {length} THEN {usd}D" for length, usd in SHORT_LABEL_USD_PER_YEAR.items()
    )
    excess_cost_sql = "cost - base_cost_usd / eth_usd_rate"
    return (
        with_eth_usd_rate(
            _with_registered_label(entries, dictionary, stage),
            prices,
            "block_timestamp",
            timed=entries,
        )
        .withColumnRenamed("block_timestamp", "start_time")
        .withColumns(
            {
                "duration_years": whole_days_between("start_time", "end_time") / 365.25,
                "base_cost_usd_per_year": F.expr(
                    f"CASE length(label) {price_tiers_sql} ELSE {STANDARD_USD_PER_YEAR}D END"
                ),
            }
        )
        .withColumn("base_cost_usd", F.expr("base_cost_usd_per_year * duration_years"))
        .withColumn(
            "premium",
            F.expr(
                f"coalesce(premium, if({excess_cost_sql} < 0, 0D, {excess_cost_sql}))"
            ),
        )
        .selectExpr(
            *LOG_KEY,
            "labelhash",
            "label",
            "event",
            "start_time AS event_timestamp",
            "start_time",
            "end_time",
            "cost",
            "duration_years",
            "base_cost_usd_per_year",
            "base_cost_usd",
            "eth_usd_rate",
            "premium",
            "premium * eth_usd_rate AS premium_usd",
        )
    )


def with_transactions(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add the transaction sender, recipient and gas columns to a materialized DataFrame; null if unmatched.

    Nearly all on-chain transactions are unrelated, so a Bloom filter drops them before the shuffle.
    """
    tx_details = transactions.select(
        "transaction_hash", "from_address", "to_address", "gas_used", "gas_price"
    )
    return lookup_join(
        df, bloom_prefilter(tx_details, df, "transaction_hash"), "transaction_hash"
    )


def term_events(events: DataFrame) -> DataFrame:
    """Filter to events that set a name's expiry, adding the ``event`` type and the new ``end_time``."""
    return events.where(
        f"{in_list('kind', LEDGER_KINDS)} AND labelhash IS NOT NULL"
    ).withColumns({"event": F.expr(LEDGER_EVENT), "end_time": expiry_time("expires")})


def registered_names(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the expiry and latest known label for each label hash.

    Migration events carry no name, so their label comes from the dictionary. It is joined after the
    aggregation, once per name instead of once per event.
    """
    summary = entries.groupBy("labelhash").agg(
        F.max("end_time").alias("expires_at"),
        last_event("name", where="name IS NOT NULL").alias("named"),
        last_event("name", where="event = 'migrated'").alias("migration"),
    )
    migration_label_sql = (
        "if(greatest(named, migration) = migration, known_label, NULL)"
    )
    return with_label(summary, dictionary, "known_label", unique=True).selectExpr(
        "labelhash",
        f"coalesce({migration_label_sql}, named.name) AS label",
        "expires_at",
    )


def _with_registered_label(
    entries: DataFrame, dictionary: DataFrame, stage: Materializer | None = None
) -> DataFrame:
    """Add ``label`` as in ``registered_names``. Label hashes with one consistent name and no migration use that name."""
    if stage is None:
        labels = registered_names(entries, dictionary).drop("expires_at")
        return salted_join(entries, labels, "labelhash", spread_by=LOG_KEY)
    is_ambiguous = (
        "bool_or(event = 'migrated' OR name IS NULL) OR min(name) != max(name)"
    )
    ambiguous_entries, consistent_entries = split_groups(
        entries, ["labelhash"], stage, is_ambiguous
    )
    migration_dictionary = prefilter_dictionary(
        entries.where("event = 'migrated'"), dictionary
    )
    return _with_registered_label(ambiguous_entries, migration_dictionary).unionByName(
        consistent_entries.withColumn("label", F.col("name"))
    )
