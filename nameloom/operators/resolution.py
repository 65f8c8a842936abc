"""Forward resolution (name to records) and validated reverse resolution (wallet to name)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.hashing import name_node, reverse_node
from nameloom.operators import records
from nameloom.operators.filters import filter_without_pushdown
from nameloom.operators.joins import lookup_join, salted_join, size_aware_join
from nameloom.protocol import ADDR_REVERSE_NODE, ZERO_ADDRESS
from nameloom.sources.scratch import materialize

_HAS_ADDRESS = f"addr != '{ZERO_ADDRESS}'"


def build_resolutions(registry: DataFrame, resolvers: DataFrame) -> DataFrame:
    """Join each node to the forward records on its current resolver.

    ``resolvers`` is the resolvers table or just ``forward_records``. The join key is unique on both sides.
    """
    return (
        registry.selectExpr("node", "resolver AS address", "name")
        .join(
            resolvers.where(records.has_forward_record()),
            list(records.RESOLVER_NODE_KEY),
        )
        .selectExpr(
            "node", "name", "addr", "to_json(text_records) AS texts", "addresses"
        )
    )


def resolve(
    names: DataFrame, state: DataFrame, writes: DataFrame, tracked_resolvers: DataFrame
) -> DataFrame:
    """Resolve each row's ``node``, adding its current ``resolver``, the ``addr`` stored there and a ``status``.

    ``state`` is the registry's ``node_state``. Both addresses are null if unset. The status is ``resolved``, or the
    first step that failed: ``invalid_name`` (no node), ``unknown_name``, ``no_resolver``, ``untracked_resolver`` or
    ``no_address``. As in a wallet's lookup, a name's ancestors and expiry are ignored.
    """
    nodes = state.selectExpr(
        "node",
        f"nullif(delegation.resolver, '{ZERO_ADDRESS}') AS resolver",
        "true AS _known",
    )
    addresses = (
        records.eth_addresses(writes)
        .where(_HAS_ADDRESS)
        .selectExpr("node", "address AS resolver", "addr")
    )
    # The join key can be skewed: invalid names all have a null node, and spellings of a popular name share one node.
    names = materialize(names)
    node_lookup = nodes.join(addresses, ["node", "resolver"], "left")
    joined = materialize(
        salted_join(names, node_lookup, "node", spread_by=names.columns)
    )
    tracked = tracked_resolvers.selectExpr("address AS resolver", "true AS _tracked")
    status_sql = """
        CASE
            WHEN node IS NULL THEN 'invalid_name'
            WHEN _known IS NULL THEN 'unknown_name'
            WHEN resolver IS NULL THEN 'no_resolver'
            WHEN _tracked IS NULL THEN 'untracked_resolver'
            WHEN addr IS NULL THEN 'no_address'
            ELSE 'resolved'
        END AS status"""
    flagged = size_aware_join(joined, tracked, "resolver", spread_by=names.columns)
    return flagged.select(*names.columns, "resolver", "addr", F.expr(status_sql))


def resolved_addresses(writes: DataFrame) -> DataFrame:
    """Return the distinct (node, resolved address) pairs across all resolvers."""
    return _forward_addresses(writes).distinct()


def reverse_records(writes: DataFrame) -> DataFrame:
    """Return the (wallet, name) pairs where the claimed name resolves back to the wallet, on any resolver.

    Both sides are hashed to the composite key (name node, wallet reverse node) and matched in a single equi-join.
    The key stays selective when many wallets claim one name or many names point to one wallet.
    """
    claims = _reverse_claims(writes).select(
        F.col("node").alias("claim_node"),
        "reverse_name",
        name_node("reverse_name").alias("node"),
    )
    forward_addresses = _forward_addresses(writes).withColumn(
        "claim_node", reverse_node("addr")
    )
    matches = claims.join(forward_addresses, ["claim_node", "node"])
    return matches.selectExpr("addr AS address", "reverse_name AS name").distinct()


def filter_to_current_resolver(
    writes: DataFrame, current_resolvers: DataFrame
) -> DataFrame:
    """Filter the latest writes to those on each node's current resolver, which is the one clients query."""
    resolver_keys = current_resolvers.selectExpr("node", "resolver AS address")
    return lookup_join(
        writes, resolver_keys, *records.RESOLVER_NODE_KEY, how="left_semi"
    )


def unvalidated_claims(writes: DataFrame) -> DataFrame:
    """Return all claimed names without forward validation. ``address`` is a prefix of the node, not a wallet."""
    return (
        _reverse_claims(writes)
        .selectExpr("substring(node, 1, 42) AS address", "reverse_name AS name")
        .distinct()
    )


def audit_claims(writes: DataFrame) -> DataFrame:
    """Return every reverse name with a ``status`` explaining why it passes or fails forward validation."""
    # The collected sets are bounded: a node has at most one address per tracked resolver contract.
    wallets_by_node = (
        _forward_addresses(writes)
        .withColumn("claim_node", reverse_node("addr"))
        .groupBy(F.col("node").alias("name_node"))
        .agg(
            F.expr("map_from_entries(collect_set(struct(claim_node, addr))) AS wallets")
        )
    )
    claims = records.reverse_names(writes).withColumn(
        "name_node", name_node("reverse_name")
    )
    status_sql = """
        CASE
            WHEN reverse_name = '' THEN 'cleared'
            WHEN name_node IS NULL THEN 'invalid_name'
            WHEN wallets IS NULL THEN 'no_forward_address'
            WHEN wallets[node] IS NOT NULL THEN 'verified'
            ELSE 'other_address'
        END"""
    return lookup_join(claims, wallets_by_node, "name_node").selectExpr(
        "address",
        "node",
        "reverse_name",
        f"{status_sql} AS status",
        "wallets[node] AS wallet",
    )


def claimed_names(name_events: DataFrame, calls: DataFrame) -> DataFrame:
    """Return every distinct ``name`` ever claimed through an event or a call."""
    event_names = filter_without_pushdown(
        name_events.select("name"), "name IS NOT NULL"
    )
    return event_names.union(calls.select("domain_name")).distinct()


def min_name_per_wallet(reverse_table: DataFrame) -> DataFrame:
    """Return the lexicographically smallest name for each wallet in the reverse records table."""
    return reverse_table.groupBy("address").agg(F.min("name").alias("name"))


def with_party_names(transactions: DataFrame, wallet_names: DataFrame) -> DataFrame:
    """Add each transaction's ``from_name`` and ``to_name``, looked up in the output of ``min_name_per_wallet``."""
    enriched = transactions
    for address_col, name_col in (
        ("from_address", "from_name"),
        ("to_address", "to_name"),
    ):
        salt_options = {"spread_by": ["transaction_hash"], "counted": transactions}
        enriched = size_aware_join(
            enriched,
            wallet_names.toDF(address_col, name_col),
            address_col,
            row_bytes=F.octet_length(name_col) + 96,
            **salt_options,
        )
    return enriched


def nonempty_resolvers(resolvers: DataFrame) -> DataFrame:
    """Return the resolver rows with a non-zero address, a text record, a content hash or a reverse name."""
    return resolvers.where(
        f"{_HAS_ADDRESS} OR size(text_records) > 0 OR contenthash != '' OR reverse_name != ''"
    )


def extended_resolvers(resolvers: DataFrame, edges: DataFrame) -> DataFrame:
    """The resolvers table with record counts, and a flag for the nodes directly below ``addr.reverse``."""
    reverse_nodes = edges.where(f"parent_node = '{ADDR_REVERSE_NODE}'").selectExpr(
        "node", "true AS reverse"
    )
    return resolvers.join(reverse_nodes, "node", "left").selectExpr(
        *(column for column in resolvers.columns if column != "text_records"),
        "bigint(size(text_records)) AS text_count",
        "bigint(size(json_object_keys(addresses))) AS address_count",
        "reverse IS NOT NULL AS is_reverse_record",
    )


def resolver_stats(resolvers: DataFrame, as_of: datetime) -> DataFrame:
    """Return a single summary row counting the resolver rows that have each record type."""
    coverage_conditions = {
        "eth_address": "addr IS NOT NULL",
        "text_records": "texts != ''",
        "multichain_addresses": "addresses != '{}'",
        "contenthash": "contenthash IS NOT NULL",
        "raw_contenthash": "raw_contenthash IS NOT NULL",
        "decoded_contenthash": "decoded_contenthash IS NOT NULL",
        "ipfs_content": "content_type = 'ipfs'",
        "ipns_content": "content_type = 'ipns'",
        "swarm_content": "content_type = 'swarm'",
        "reverse_name": "reverse_name IS NOT NULL",
    }
    return resolvers.selectExpr(
        "count(*) AS total_resolver_records",
        "count(DISTINCT address) AS unique_resolver_addresses",
        "count(DISTINCT node) AS unique_nodes",
        *(
            f"count_if({condition}) AS nodes_with_{record_type}"
            for record_type, condition in coverage_conditions.items()
        ),
    ).withColumn("stats_generated_at", F.lit(as_of))


def active_registry(registry: DataFrame, active_names: DataFrame) -> DataFrame:
    """Return the registry rows whose name is active, or whose node equals an active name's label hash."""
    active_hashes = active_names.selectExpr("labelhash AS node", "true AS _hash_active")
    flagged = _with_active_flag(registry, active_names).join(
        active_hashes, "node", "left"
    )
    return flagged.where("_name_active OR _hash_active").select(*registry.columns)


def active_resolutions(
    resolutions_table: DataFrame, active_names: DataFrame
) -> DataFrame:
    """Return the resolutions whose name is active or still points to a non-zero address."""
    flagged = _with_active_flag(resolutions_table, active_names)
    return flagged.where(f"_name_active OR {_HAS_ADDRESS}").select(
        *resolutions_table.columns
    )


def _with_active_flag(df: DataFrame, active_names: DataFrame) -> DataFrame:
    return lookup_join(
        df, active_names.selectExpr("name", "true AS _name_active").distinct(), "name"
    )


def _forward_addresses(writes: DataFrame) -> DataFrame:
    return records.eth_addresses(writes).where(_HAS_ADDRESS).select("node", "addr")


def _reverse_claims(writes: DataFrame) -> DataFrame:
    return records.reverse_names(writes).where("reverse_name != ''")
