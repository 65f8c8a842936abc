"""Jobs for the registry and the name tree."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nameloom import defaults, protocol
from nameloom.operators import activity, expiry, registry, resolution, trees
from nameloom.plans import derive, tables
from nameloom.sources.chain import Inputs, open_source
from nameloom.sources.dataset import Dataset


def registry_table(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write every node with its current owner, resolver and human-readable name."""
    registry_rows = derive.registry_rows(open_source(spark, inputs))
    return Dataset(spark, target).publish(tables.REGISTRY, registry_rows)


def active_registry(
    spark: SparkSession, inputs: Inputs, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the registry rows of names that have not been released."""
    source = open_source(spark, inputs)
    return resolution.active_registry(
        derive.registry_rows(source), derive.active_names(source, as_of)
    )


def child_nodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return subnode assignments, deduplicated per transaction, with the assigned node."""
    return registry.subnode_assignments(
        derive.events(open_source(spark, inputs), "new_owner")
    )


def registry_owners(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each node's current owner."""
    changes = derive.node_events(open_source(spark, inputs), protocol.OWNER_KINDS)
    return registry.current_owners(registry.node_state(changes))


def registry_resolvers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each node's current resolver according to the registry."""
    return derive.current_resolvers(open_source(spark, inputs))


def registry_first_labels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each node's parent, label hash, first owner and creation time, without using the label dictionary."""
    assignments = derive.node_events(open_source(spark, inputs), ("new_owner",))
    return registry.node_creations(registry.node_state(assignments))


def name_hierarchy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the name tree with each node's parent, label, short name and initial creation."""
    return registry.build_hierarchy(
        derive.named_nodes(open_source(spark, inputs), ("new_owner",))
    )


def registry_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the count and time span of each node's owner and resolver changes."""
    return activity.registry_activity(derive.node_events(open_source(spark, inputs)))


def ownership_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each node's successive owners with their validity intervals."""
    return registry.ownership_history(
        derive.node_events(open_source(spark, inputs), protocol.OWNER_KINDS)
    )


def full_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each node's fully qualified name, at any depth."""
    source = open_source(spark, inputs)
    return trees.full_names(derive.tree_edges(source), derive.dictionary(source))


def subtree_sizes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the subnames under each node, at any depth."""
    return trees.subtree_sizes(derive.tree_edges(open_source(spark, inputs)))


def subname_status(
    spark: SparkSession, inputs: Inputs, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return each subname with its second-level ancestor's expiry, to identify subnames of released names."""
    source = open_source(spark, inputs)
    expiries = expiry.expiries(derive.ledger_events(source))
    return trees.inherited_status(derive.tree_edges(source), expiries, as_of).where(
        "levels_below > 0"
    )
