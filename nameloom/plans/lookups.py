"""Jobs for forward and reverse name resolution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nameloom import defaults
from nameloom.functions.hashing import name_node
from nameloom.operators import (
    expiry,
    incremental,
    name_lists,
    normalization,
    payments,
    registry,
    resolution,
    trees,
)
from nameloom.plans import derive, tables
from nameloom.sources.chain import Inputs, open_source
from nameloom.sources.dataset import Dataset
from nameloom.sources.scratch import materialize


def resolutions_table(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write each name's forward resolution on its current resolver."""
    resolutions = derive.resolutions(open_source(spark, inputs))
    return Dataset(spark, target).publish(tables.RESOLUTIONS, resolutions)


def resolution_changes(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    since: datetime = defaults.LAST_REFRESH,
) -> DataFrame:
    """Write a snapshot of the resolutions as of ``since``, then merge and return the subsequent changes."""
    source = open_source(spark, inputs)
    dataset = Dataset(spark, target)
    previous_snapshot = dataset.publish(
        tables.RESOLUTIONS, derive.resolutions(source.before(since))
    )
    changes = materialize(
        incremental.diff_snapshots(
            previous_snapshot, derive.resolutions(source), "node"
        )
    )
    dataset.update(
        tables.RESOLUTIONS,
        lambda existing: incremental.apply_changes(existing, changes, "node"),
    )
    return changes.selectExpr(
        "node",
        "change_type",
        "old.addr AS old_addr",
        "name",
        "addr",
        "texts",
        "addresses",
    )


def active_resolutions(
    spark: SparkSession, inputs: Inputs, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the resolutions of names that are unreleased or resolve to an address."""
    source = open_source(spark, inputs)
    return resolution.active_resolutions(
        derive.resolutions(source), derive.active_names(source, as_of)
    )


def dangling_addresses(
    spark: SparkSession, inputs: Inputs, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Find released names and their subnames that still resolve to a wallet and are vulnerable to takeover."""
    source = open_source(spark, inputs)
    writes = derive.standing_writes(source, "addr_changed")
    addresses = resolution.resolved_addresses(
        resolution.filter_to_current_resolver(writes, derive.current_resolvers(source))
    )
    expiries = expiry.expiries(derive.ledger_events(source))
    released_nodes = trees.inherited_status(
        derive.tree_edges(source), expiries, as_of
    ).where("status = 'released'")
    return addresses.join(released_nodes, "node").drop("status")


def address_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each node's resolved address history, covering both resolver and record changes."""
    return payments.address_history(
        derive.events(open_source(spark, inputs), "new_resolver", "addr_changed")
    )


def payments_by_name(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the payments received by each name's address while the name resolved to it."""
    source = open_source(spark, inputs)
    return payments.payments_by_name(
        materialize(address_history(spark, source)), source.table("chain_txs")
    )


def stray_payments(spark: SparkSession, inputs: Inputs, days: int = 30) -> DataFrame:
    """Find payments to a name's previous address within ``days`` days of a change, possibly due to a stale cache."""
    source = open_source(spark, inputs)
    return payments.stray_payments(
        materialize(address_history(spark, source)), source.table("chain_txs"), days
    )


def resolved_addrs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the distinct (node, resolved address) pairs across all resolvers."""
    return resolution.resolved_addresses(
        derive.standing_writes(open_source(spark, inputs), "addr_changed")
    )


def reverse_records_table(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the reverse records whose names forward-resolve to the claiming wallet."""
    reverse_records = resolution.reverse_records(
        derive.reverse_resolution_writes(open_source(spark, inputs))
    )
    return Dataset(spark, target).publish(tables.REVERSE_RECORDS, reverse_records)


def primary_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each wallet's primary name, claimed and validated on the nodes' current resolvers only."""
    source = open_source(spark, inputs)
    current_writes = resolution.filter_to_current_resolver(
        derive.reverse_resolution_writes(source), derive.current_resolvers(source)
    )
    return resolution.reverse_records(materialize(current_writes))


def reverse_claims_unvalidated(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all claimed reverse names without forward validation, for debugging."""
    return resolution.unvalidated_claims(
        derive.standing_writes(open_source(spark, inputs), "name_changed")
    )


def reverse_claim_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every reverse name with the reason it passes or fails forward validation."""
    return resolution.audit_claims(
        derive.reverse_resolution_writes(open_source(spark, inputs))
    )


def transactions_with_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Enrich every transaction with the validated names of its sender and recipient."""
    source = open_source(spark, inputs)
    names = resolution.min_name_per_wallet(
        resolution.reverse_records(derive.reverse_resolution_writes(source))
    )
    # Materialize the names so Spark knows their size and only shuffles the transactions if it cannot broadcast the names.
    enriched = resolution.with_party_names(
        source.table("chain_txs"), materialize(names)
    )
    return enriched.select(
        "transaction_hash",
        "block_timestamp",
        "from_address",
        "to_address",
        "from_name",
        "to_name",
    )


def name_nodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every name ever claimed with its node, the join key for the state tables."""
    return derive.claimed_names(open_source(spark, inputs)).withColumn(
        "node", name_node("name")
    )


def normalized_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Normalize every name ever claimed using the Unicode rules, and return its node or validation error."""
    return normalization.normalize(derive.claimed_names(open_source(spark, inputs)))


def typed_name_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each distinct user-entered name with its count, and its node or error under the wallet's normalization lists."""
    source = open_source(spark, inputs)
    normalization_lists = name_lists.read_name_lists(
        *map(source.table, ("name_characters", "name_emoji", "name_confusables"))
    )
    name_counts = (
        source.table("typed_names").where("name IS NOT NULL").groupBy("name").count()
    )
    return name_lists.normalize_by_lists(
        name_counts.withColumnRenamed("count", "times_typed"), normalization_lists
    )


def resolve_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each user-entered name with its current wallet address, or the reason it fails to resolve."""
    source = open_source(spark, inputs)
    names = typed_name_check(spark, source).select("name", "node")
    state = registry.node_state(derive.node_events(source))
    writes = derive.standing_writes(source, "addr_changed")
    return resolution.resolve(names, state, writes, source.contract_table("resolver"))
