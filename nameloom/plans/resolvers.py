"""Jobs for node records on resolver contracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nameloom import defaults, protocol
from nameloom.operators import activity, quality, records, resolution, texts
from nameloom.operators.filters import filter_without_pushdown
from nameloom.plans import derive, store, tables
from nameloom.sources.chain import Inputs, open_source
from nameloom.sources.dataset import Dataset, Table


def resolvers_table(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Write all current records per node and resolver contract."""
    return _store_with_resolvers(tables.RESOLVERS, spark, inputs, target, as_of)


def resolvers_clustered(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Write the resolvers table sorted for lookups by contract and node, and return a summary per contract."""
    published = _store_with_resolvers(
        tables.RESOLVERS_CLUSTERED, spark, inputs, target, as_of
    )
    return published.groupBy("address").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(node) AS first_node"),
        F.expr("max(node) AS last_node"),
        F.expr("sum(size(text_records)) AS text_record_count"),
    )


def resolver_stats(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Write resolver row counts per record kind, for monitoring."""
    return _store_with_resolvers(tables.RESOLVER_STATS, spark, inputs, target, as_of)


def nonempty_resolvers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the resolver rows that have an address, text record, content hash or reverse name set."""
    return resolution.nonempty_resolvers(derive.resolvers(open_source(spark, inputs)))


def resolvers_extended(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the resolvers table with record counts and a flag for reverse records."""
    source = open_source(spark, inputs)
    return resolution.extended_resolvers(
        derive.resolvers(source), derive.tree_edges(source)
    )


def resolver_eth_addresses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current ETH address per node and resolver."""
    return records.eth_addresses(_load_latest_writes(spark, inputs, "addr_changed"))


def resolver_contenthashes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current content hash per node and resolver, without decoding it."""
    return records.contenthashes(
        _load_latest_writes(spark, inputs, "contenthash_changed")
    )


def resolver_reverse_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current reverse name per node and resolver, from both events and call traces."""
    return records.reverse_names(_load_latest_writes(spark, inputs, "name_changed"))


def resolver_pubkeys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current public key per node and resolver."""
    return records.pubkeys(_load_latest_writes(spark, inputs, "pubkey_changed"))


def resolver_abis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the published ABI content types per node and resolver."""
    return records.abis(_load_latest_writes(spark, inputs, "abi_changed"))


def resolver_interfaces(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the currently implemented interfaces per node and resolver."""
    return records.interfaces(_load_latest_writes(spark, inputs, "interface_changed"))


def resolver_authorizations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the addresses that each owner currently authorizes to edit a node's records."""
    return records.authorizations(
        _load_latest_writes(spark, inputs, "authorisation_changed")
    )


def resolver_coin_addresses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current addresses for all coin types per node and resolver."""
    return records.coin_addresses(_load_latest_writes(spark, inputs, "address_changed"))


def resolver_text_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current text records per node and resolver, across both event layouts."""
    return records.text_records(
        _load_latest_writes(spark, inputs, *protocol.TEXT_KINDS)
    )


def resolver_text_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the text keys set per node and resolver, regardless of their values."""
    return records.text_keys(
        derive.events(open_source(spark, inputs), *protocol.TEXT_KINDS)
    )


def text_record_lookup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find nodes with a URL or a for-sale notice by matching text record keys and values, and extract the URL."""
    events = derive.events(open_source(spark, inputs), *protocol.TEXT_KINDS)
    matching_writes = records.latest_writes(
        filter_without_pushdown(events, "text_key IN ('url', 'notice')")
    )
    lookup_results = records.text_records(matching_writes).select(
        "address",
        "node",
        texts.has_text_record("url").alias("has_url"),
        texts.text_value("url").alias("url"),
        texts.has_text_record("notice", "for sale").alias("for_sale"),
    )
    return lookup_results.where("has_url OR for_sale")


def live_text_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the text records currently visible to clients."""
    source = open_source(spark, inputs)
    writes = derive.standing_writes(source, *protocol.TEXT_KINDS, "version_changed")
    return texts.live_text_records(writes, derive.current_resolvers(source))


def text_key_usage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return usage statistics for each text record key in use."""
    return texts.text_key_usage(
        _load_latest_writes(spark, inputs, *protocol.TEXT_KINDS)
    )


def resolver_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the count and time span of record updates per node and resolver."""
    return activity.resolver_activity(
        derive.events(open_source(spark, inputs), *protocol.RECORD_KINDS)
    )


def approx_hot_nodes(
    spark: SparkSession, inputs: Inputs, share: float = 0.01
) -> DataFrame:
    """Find the nodes that account for a large share of a year's resolver writes, such as bot-operated names."""
    return quality.find_hot_nodes(
        derive.events(open_source(spark, inputs), *protocol.RESOLVER_KINDS), share
    )


def _store_with_resolvers(
    table: Table,
    spark: SparkSession,
    inputs: Inputs,
    target: str | None,
    as_of: datetime,
) -> DataFrame:
    """Write ``table`` together with the resolvers table to keep them consistent, then read ``table`` back."""
    dataset = Dataset(spark, target)
    store.replace_resolvers(
        derive.resolvers(open_source(spark, inputs)), dataset, as_of, [table]
    )
    return dataset.read(table)


def _load_latest_writes(spark: SparkSession, inputs: Inputs, *kinds: str) -> DataFrame:
    return derive.standing_writes(open_source(spark, inputs), *kinds)
