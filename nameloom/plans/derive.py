"""Intermediate tables computed directly from the source, for jobs that need no persisted dataset.

Each reads only the contracts, event kinds and fields that it needs. Results that an operator reads more
than once are materialized, so the logs are scanned once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from nameloom import protocol
from nameloom.functions.sqltext import in_list
from nameloom.operators import (
    decode,
    expiry,
    extract,
    labels,
    prices,
    records,
    registrations,
    registry,
    resolution,
)
from nameloom.sources.catalog import distinct_families
from nameloom.sources.chain import ChainSource
from nameloom.sources.scratch import materialize


def tracked_logs(source: ChainSource, *families: str) -> DataFrame:
    """Return the tracked logs of the given contract families (all by default)."""
    return extract.tracked_logs(source.logs(), source.tracked(*families))


def events(source: ChainSource, *kinds: str) -> DataFrame:
    """Return the decoded events of the given kinds (all by default), without deduplicating."""
    layouts = source.layouts(*kinds)
    return decode.decode(tracked_logs(source, *distinct_families(layouts)), layouts)


def dictionary(source: ChainSource) -> DataFrame:
    """Build the label dictionary from the preimages table."""
    return labels.build_label_dictionary(source.table("preimages"))


def set_name_calls(source: ChainSource) -> DataFrame:
    """Extract the reverse names that appear only in call traces."""
    return extract.set_name_calls(source.table("chain_traces"), source.contracts())


def interactions(source: ChainSource) -> DataFrame:
    """Return the transactions sent to tracked contracts."""
    return extract.filter_contract_transactions(
        source.table("chain_txs"), source.contracts()
    )


def pool_prices(source: ChainSource, pool: str) -> DataFrame:
    """Return the ETH price after every trade in ``pool``."""
    return prices.pool_prices(source.table("pool_syncs"), pool)


def node_events(
    source: ChainSource, kinds: tuple[str, ...] = protocol.NODE_KINDS
) -> DataFrame:
    """Return registry events of the given kinds, keyed by the affected node."""
    filtered_events = events(source, *protocol.NODE_KINDS).where(in_list("kind", kinds))
    # Without new_owner events both modes return the same rows, and "parent" skips the hashing step.
    return registry.node_events(
        filtered_events, "child" if "new_owner" in kinds else "parent"
    )


def current_resolvers(source: ChainSource) -> DataFrame:
    """Return each node's current resolver according to the registry."""
    return registry.current_resolvers(
        registry.node_state(node_events(source, ("new_resolver",)))
    )


def tree_edges(source: ChainSource) -> DataFrame:
    """Return the edges of the name tree."""
    return registry.tree_edges(events(source, "new_owner"))


def named_nodes(
    source: ChainSource, kinds: tuple[str, ...] = protocol.NODE_KINDS
) -> DataFrame:
    """Return each node's state after the events of the given kinds, with its label and short name."""
    return registry.named_nodes(
        registry.node_state(node_events(source, kinds)), dictionary(source)
    )


def registry_rows(source: ChainSource) -> DataFrame:
    """Build the rows of the registry table."""
    return registry.build_registry(materialize(named_nodes(source)))


def standing_writes(source: ChainSource, *kinds: str) -> DataFrame:
    """Return the latest write to each record of the given kinds. Name records include those from call traces."""
    calls = set_name_calls(source) if "name_changed" in kinds else None
    return records.latest_writes(events(source, *kinds), calls)


def resolvers(source: ChainSource) -> DataFrame:
    """Build the rows of the resolvers table."""
    return records.resolvers(standing_writes(source, *protocol.PROFILE_KINDS))


def resolutions(source: ChainSource) -> DataFrame:
    """Build the rows of the resolutions table."""
    forward_records = records.forward_records(
        standing_writes(source, *protocol.FORWARD_KINDS)
    )
    return resolution.build_resolutions(registry_rows(source), forward_records)


def reverse_resolution_writes(source: ChainSource) -> DataFrame:
    """Return the latest name and address writes needed for reverse resolution."""
    return standing_writes(source, "name_changed", "addr_changed")


def claimed_names(source: ChainSource) -> DataFrame:
    """Return every distinct name ever claimed."""
    return resolution.claimed_names(
        events(source, "name_changed"), set_name_calls(source)
    )


def ledger_events(source: ChainSource) -> DataFrame:
    """Return the decoded registrations, renewals and migrations."""
    return events(source, *protocol.LEDGER_KINDS)


def ledger_entries(source: ChainSource) -> DataFrame:
    """Return deduplicated registrations, renewals and migrations, with amounts in ETH."""
    return registrations.ledger_entries(ledger_events(source))


def ledger(source: ChainSource) -> DataFrame:
    """Return the ledger entries enriched with their labels."""
    return registrations.ledger(materialize(ledger_entries(source)), dictionary(source))


def periods(source: ChainSource, pool: str) -> DataFrame:
    """Build the rows of the registration periods table."""
    entries = materialize(ledger_entries(source))
    return registrations.periods(entries, dictionary(source), pool_prices(source, pool))


def active_names(source: ChainSource, as_of: datetime) -> DataFrame:
    """Return the registrations that have not been released at ``as_of``."""
    return expiry.active_names(ledger_events(source), dictionary(source), as_of)
