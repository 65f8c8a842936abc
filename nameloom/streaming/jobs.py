"""Structured Streaming jobs. Each starts a query on a ``Feed`` and resumes from its checkpoint if one exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nameloom import defaults, protocol
from nameloom.operators import activity, decode, prices, records, registry
from nameloom.operators.ordering import EVENT_ORDER, LOG_KEY, last_event
from nameloom.operators.registrations import TOTAL_COST_WEI, wei_to_eth
from nameloom.sources.dataset import RUN_COLUMN
from nameloom.sources.versions import Table
from nameloom.streaming.feed import Feed

INGESTED_LOGS = Table(
    "ingested_logs", "Tracked logs with their kind and decoded fields.", appendable=True
)
UNIQUE_LOGS = Table("unique_logs", "Every tracked log exactly once.", appendable=True)
COUNTED_EVENTS = Table(
    "counted_events", "The events that the daily activity has counted.", appendable=True
)
PRICED_REGISTRATIONS = Table(
    "priced_registrations", "Registrations and renewals in dollars.", appendable=True
)
LATEST_ADDRESSES = Table(
    "latest_addresses",
    "The last address event of each node on each resolver.",
    appendable=True,
    merge_by=records.RESOLVER_NODE_KEY,
    merge_with=("max(latest) AS latest",),
)
LIVE_REGISTRY = Table(
    "live_registry",
    "Each node's creation, last owner and last resolver.",
    appendable=True,
    merge_by=("node",),
    merge_with=(
        "max(ownership) AS ownership",
        "max(delegation) AS delegation",
        "min(creation) AS creation",
    ),
)
DAILY_ACTIVITY = Table(
    "daily_activity",
    "Events per day and kind.",
    appendable=True,
    merge_by=("event_date", "kind"),
    merge_with=(
        "sum(event_count) AS event_count",
        "min(first_block) AS first_block",
        "max(last_block) AS last_block",
    ),
)


def ingest(feed: Feed) -> StreamingQuery:
    """Write every tracked log with all its columns, its kind and a struct of its decoded ``fields``."""
    layouts = feed.source.layouts()
    fields_expr = f"struct({', '.join(decode.typed_field_exprs(layouts))}) AS fields"
    logs = decode.classify_logs(feed.tracked_logs(), layouts)
    return feed.store(
        logs, {INGESTED_LOGS: lambda batch_df, _: batch_df.selectExpr("*", fields_expr)}
    )


def dedupe(feed: Feed) -> StreamingQuery:
    """Deduplicate the tracked logs so that each is written exactly once."""
    return feed.store(
        feed.tracked_logs(),
        {
            UNIQUE_LOGS: lambda batch_df, _: _sort_by_block(
                feed.new_to(UNIQUE_LOGS, batch_df)
            )
        },
    )


def latest_addresses(feed: Feed) -> StreamingQuery:
    """Upsert the latest address event per resolver and node, by event order rather than arrival order."""
    value_cols = ("block_number", "addr")
    events = (
        feed.events("addr_changed")
        .where("node IS NOT NULL")
        .select(*records.RESOLVER_NODE_KEY, *EVENT_ORDER, *value_cols)
    )
    latest_event = last_event(*value_cols).alias("latest")
    return feed.store(
        events,
        {
            LATEST_ADDRESSES: lambda batch_df, _: batch_df.groupBy(
                *records.RESOLVER_NODE_KEY
            ).agg(latest_event)
        },
    )


def live_registry(feed: Feed) -> StreamingQuery:
    """Upsert each node's owner and resolver independently. Older events never overwrite newer ones."""
    events = registry.node_events(feed.events(*protocol.NODE_KINDS)).select(
        "node",
        "kind",
        *EVENT_ORDER,
        "block_number",
        "owner",
        "resolver",
        "parent_node",
        "labelhash",
    )
    return feed.store(
        events, {LIVE_REGISTRY: lambda batch_df, _: registry.node_state(batch_df)}
    )


def daily_activity(feed: Feed) -> StreamingQuery:
    """Maintain event counts per day and kind. Late-arriving events are counted on their block date."""

    def aggregate_run(_: DataFrame, run_number: int) -> DataFrame:
        return activity.daily_activity(
            feed.dataset.read(COUNTED_EVENTS).where(F.col(RUN_COLUMN) == run_number)
        )

    events = feed.events().select(*LOG_KEY, "block_timestamp", "block_number", "kind")
    transforms = {
        COUNTED_EVENTS: lambda batch_df, _: _sort_by_block(
            feed.new_to(COUNTED_EVENTS, batch_df)
        ),
        DAILY_ACTIVITY: aggregate_run,
    }
    return feed.store(events, transforms)


def priced_registrations(
    feed: Feed, price_pool: str = defaults.PRICE_POOL
) -> StreamingQuery:
    """Write deduplicated registrations and renewals, priced in USD at the latest pool price as of their block."""

    def price_batch(batch_df: DataFrame, _: int) -> DataFrame:
        pool_prices = prices.pool_prices(feed.source.table("pool_syncs"), price_pool)
        pruned_prices = prices.prune_prices_to_range(
            pool_prices, batch_df, "block_timestamp"
        )
        payments_with_rate = prices.with_eth_usd_rate(
            feed.new_to(PRICED_REGISTRATIONS, batch_df),
            pruned_prices,
            "block_timestamp",
        )
        return _sort_by_block(
            payments_with_rate.select(
                *batch_df.columns,
                "eth_usd_rate",
                F.expr("cost_eth * eth_usd_rate AS cost_usd"),
            )
        )

    events = feed.events(*protocol.CONTROLLER_KINDS).where("labelhash IS NOT NULL")
    cost_eth = wei_to_eth(TOTAL_COST_WEI).alias("cost_eth")
    payments = events.select(
        *LOG_KEY,
        "block_number",
        "kind",
        "labelhash",
        "name",
        "block_timestamp",
        cost_eth,
    )
    return feed.store(payments, {PRICED_REGISTRATIONS: price_batch})


def _sort_by_block(df: DataFrame) -> DataFrame:
    """Sort each partition by block number so that deduplicating later batches can skip unrelated Parquet pages."""
    return df.sortWithinPartitions("block_number")


STREAMS = {
    job.__name__: job
    for job in (
        ingest,
        dedupe,
        latest_addresses,
        live_registry,
        daily_activity,
        priced_registrations,
    )
}
