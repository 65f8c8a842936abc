"""Derive each node's owner, resolver, position in the name tree and readable name from registry events."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.hashing import child_node
from nameloom.functions.packing import unpack_columns
from nameloom.operators.joins import bloom_prefilter, salted_join
from nameloom.operators.labels import with_label
from nameloom.operators.ordering import (
    first_event,
    last_event,
    provenance_exprs,
    deduplicate_logs,
)
from nameloom.operators.sequences import ChunkedEvents
from nameloom.protocol import (
    ADDR_REVERSE_NODE,
    ETH_NODE,
    REVERSE_NODE,
    ROOT_NODE,
    ZERO_ADDRESS,
)

# Display form of a label: its text, falling back to a hash prefix if the text is unknown.
DISPLAY_LABEL = "coalesce(label_text, concat('[', substring(labelhash, 3, 8), '...]'))"

_PARENT_TYPE = f"""
    CASE parent_node
        WHEN '{ROOT_NODE}' THEN 'root'
        WHEN '{ETH_NODE}' THEN 'eth'
        WHEN '{REVERSE_NODE}' THEN 'reverse'
        WHEN '{ADDR_REVERSE_NODE}' THEN 'addr.reverse'
    END"""

_SHORT_NAME = f"""
    CASE
        WHEN parent_type = 'addr.reverse' THEN concat(substring(labelhash, 3, 42), '.addr.reverse')
        WHEN parent_type IN ('eth', 'reverse') THEN concat({DISPLAY_LABEL}, '.', parent_type)
        ELSE {DISPLAY_LABEL}
    END"""


def node_events(
    events: DataFrame, new_owner_key: Literal["child", "parent"] = "child"
) -> DataFrame:
    """Key registry events by the node they affect, dropping events that do not identify one.

    A ``new_owner`` event references a parent and a label but assigns their child, so ``node`` is set to the
    child and the originals are kept as ``parent_node`` and ``labelhash``. Pass ``"parent"`` to key the event
    by the parent node instead. A precomputed ``child_node`` column, as found in stored events, is reused.
    """
    valid_events = events.where(
        "node IS NOT NULL AND (kind != 'new_owner' OR label IS NOT NULL)"
    ).selectExpr(
        "* EXCEPT (label)",
        "if(kind = 'new_owner', node, NULL) AS parent_node",
        "label AS labelhash",
    )
    if new_owner_key == "parent":
        return valid_events
    child = (
        F.col("child_node")
        if "child_node" in events.columns
        else child_node("parent_node", "labelhash")
    )
    return valid_events.withColumn("node", F.coalesce(child, "node"))


def subnode_assignments(new_owner_events: DataFrame) -> DataFrame:
    """Return the first ``new_owner`` event per parent, label and transaction, with the child node it assigns."""
    return (
        new_owner_events.where("node IS NOT NULL AND label IS NOT NULL")
        .groupBy("transaction_hash", "node", "label", "block_number")
        .agg(F.expr("min(struct(log_index, block_timestamp, owner)) AS first"))
        .selectExpr(
            "transaction_hash",
            "first.log_index",
            "first.block_timestamp",
            "node AS parent_node",
            "label AS labelhash",
            "first.owner",
        )
        .withColumn("child_node", child_node("parent_node", "labelhash"))
    )


def tree_edges(new_owner_events: DataFrame) -> DataFrame:
    """Return the name tree's distinct (``parent_node``, ``labelhash``, ``node``) edges, hashing each only once."""
    return (
        new_owner_events.where("node IS NOT NULL AND label IS NOT NULL")
        .selectExpr("node AS parent_node", "label AS labelhash")
        .distinct()
        .withColumn("node", child_node("parent_node", "labelhash"))
    )


def node_state(events: DataFrame) -> DataFrame:
    """Aggregate ``node_events`` into three nullable event structs per node, using a single shuffle.

    ``ownership`` is the latest owner change, ``delegation`` the latest resolver change and ``creation`` the
    first ``new_owner`` event.
    """
    return events.groupBy("node").agg(
        last_event("block_number", "owner", where="kind != 'new_resolver'").alias(
            "ownership"
        ),
        last_event("block_number", "resolver", where="kind = 'new_resolver'").alias(
            "delegation"
        ),
        first_event(
            "block_number",
            "owner",
            "parent_node",
            "labelhash",
            where="kind = 'new_owner'",
        ).alias("creation"),
    )


def current_owners(state: DataFrame) -> DataFrame:
    """Return the current owner of every node that has ever had one."""
    return state.where("ownership IS NOT NULL").selectExpr(
        "node", "ownership.owner", *provenance_exprs("ownership")
    )


def current_resolvers(state: DataFrame) -> DataFrame:
    """Return the current resolver of every node that has ever had one."""
    nodes_with_resolver = state.where("delegation IS NOT NULL")
    return nodes_with_resolver.selectExpr(
        "node", "delegation.resolver", *provenance_exprs("delegation")
    )


def node_creations(state: DataFrame) -> DataFrame:
    """Return each node's parent, label hash, initial owner and creation event metadata."""
    return state.where("creation IS NOT NULL").selectExpr(
        "node",
        "creation.parent_node",
        "creation.labelhash",
        "creation.owner AS creator",
        *provenance_exprs("creation", prefix="creation"),
    )


def named_nodes(state: DataFrame, label_dictionary: DataFrame) -> DataFrame:
    """Enrich ``node_state`` with each node's label and a short ``name`` that requires no ancestor lookup.

    Packed input is unpacked only after the label join. The result is always unpacked.
    """
    nodes = state.selectExpr("*", "creation.parent_node", "creation.labelhash")
    return (
        unpack_columns(with_label(nodes, label_dictionary, "label_text"))
        .withColumn("parent_type", F.expr(_PARENT_TYPE))
        .withColumn("name", F.expr(_SHORT_NAME))
    )


def build_hierarchy(nodes: DataFrame) -> DataFrame:
    """Build the hierarchy table from the ``named_nodes`` rows that have a creation event."""
    return nodes.where("creation IS NOT NULL").selectExpr(
        "node",
        "parent_node",
        "labelhash",
        "label_text",
        "name",
        "parent_type",
        "creation.owner AS creator",
        *provenance_exprs("creation", prefix="creation"),
    )


def build_registry(nodes: DataFrame, max_ancestors: int = 3) -> DataFrame:
    """Build the registry table: every node in use with its owner, resolver and readable name.

    A subname is fully qualified if one of its nearest ``max_ancestors`` ancestors ends in ``.eth`` and all
    labels on the path are known; otherwise it keeps its short name. To limit skew, names directly under
    ``eth`` skip the parent lookup, and joins on parents with many subnames are salted. ``nodes`` is the
    output of ``named_nodes`` and is scanned several times, so it should be materialized.
    """
    entries = nodes.where(
        f"labelhash IS NOT NULL OR ownership.owner IS NOT NULL OR delegation.resolver != '{ZERO_ADDRESS}'"
    ).selectExpr(
        "node",
        "labelhash",
        "parent_node",
        f"coalesce(ownership.owner, '{ZERO_ADDRESS}') AS owner",
        f"coalesce(delegation.resolver, '{ZERO_ADDRESS}') AS resolver",
        "name",
        "label_text",
    )
    eth_names = entries.where("endswith(name, '.eth')").selectExpr(
        "node AS parent_node", "name AS parent_name"
    )
    is_candidate = "label_text IS NOT NULL AND NOT endswith(name, '.eth')"
    is_subname = f"{is_candidate} AND NOT endswith(name, '.reverse')"
    candidates = entries.where(is_candidate)
    full_name_sql = "concat(label_text, '.', parent_name)"
    # Most names have no subnames, so prefilter them to avoid shuffling them at every level.
    eth_names = bloom_prefilter(eth_names, candidates, "parent_node")

    # Names propagate top-down, so every join uses the same parent keys and key frequencies are counted only once.
    def join_parents(children: DataFrame, parents: DataFrame, how: str) -> DataFrame:
        return salted_join(
            children,
            parents,
            "parent_node",
            spread_by=["node"],
            how=how,
            counted=candidates,
        )

    parents = eth_names if max_ancestors else eth_names.limit(0)
    for _ in range(max_ancestors - 1):
        parents = eth_names.union(
            join_parents(candidates, parents, "inner").selectExpr("node", full_name_sql)
        )
    subnames = join_parents(entries.where(is_subname), parents, "left")
    subnames = subnames.withColumn(
        "name", F.expr(f"coalesce({full_name_sql}, name)")
    ).drop("parent_name")
    return entries.where(f"NOT ({is_subname})").unionByName(subnames).drop("label_text")


def ownership_history(owner_events: DataFrame) -> DataFrame:
    """Return each node's owner history (SCD Type 2), with versions numbered from 1 and their validity intervals.

    ``owner_events`` are the ``node_events`` that set an owner. Repeating the current owner creates no new version.
    """
    deduplicated = deduplicate_logs(
        owner_events.where("owner IS NOT NULL"), "block_timestamp", "node", "owner"
    )
    chunks = ChunkedEvents(deduplicated, "node")
    return chunks.versions(chunks.rows, "owner").select(
        "node", "version_no", "owner", "valid_from", "valid_to"
    )
