"""Hierarchical queries over a name tree of arbitrary depth.

Both traversals use pointer doubling: each iteration joins a node to the ancestor reached so far,
doubling the distance covered. A tree of depth ``d`` takes about ``log2(d)`` iterations, only unfinished
nodes are advanced, and the transitive closure is never built. Each iteration is materialized to truncate
the query plan and tolerate executor loss. A node's hash is derived from its parent's, so there are no
cycles.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.times import expiry_status
from nameloom.operators.joins import salted_join
from nameloom.operators.labels import with_label
from nameloom.operators.registry import DISPLAY_LABEL
from nameloom.protocol import ETH_NODE, ROOT_NODE
from nameloom.sources.scratch import materialize


def full_names(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each node's fully qualified name, its depth, and whether it is connected to the root."""
    labelled_edges = with_label(edges, dictionary, "label_text")
    paths = _traverse_ancestors(
        materialize(
            labelled_edges.selectExpr("node", "parent_node", f"{DISPLAY_LABEL} AS path")
        )
    )
    return paths.selectExpr(
        "node",
        "path AS full_name",
        "steps AS depth",
        f"above = '{ROOT_NODE}' AS rooted",
    )


def inherited_status(
    edges: DataFrame, expiries: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each node under ``eth`` with its second-level ancestor and that ancestor's expiry and status.

    ``top_node`` is the ancestor and ``levels_below`` the distance to it. A second-level name maps to itself.
    """
    edges = materialize(edges)
    subname_edges = edges.where(f"parent_node != '{ETH_NODE}'")
    paths = _traverse_ancestors(
        subname_edges.selectExpr("node", "parent_node", "cast(NULL AS string) AS path")
    )
    second_level_nodes = (
        edges.where(f"parent_node = '{ETH_NODE}'")
        .join(expiries, "labelhash", "left")
        .selectExpr("node AS top_node", "expires_at")
    )
    subnames = paths.selectExpr("node", "above AS top_node", "steps AS levels_below")
    return (
        second_level_nodes.selectExpr(
            "top_node AS node", "top_node", "0 AS levels_below", "expires_at"
        )
        .unionByName(_join_ancestors(subnames, second_level_nodes, "top_node"))
        .withColumn("status", expiry_status("expires_at", as_of))
    )


def subtree_sizes(edges: DataFrame) -> DataFrame:
    """Return each node's child count, descendant count and subtree height.

    In the iteration for distance ``s``, each node holds the size and height of its subtree down to ``s - 1``
    levels and propagates them to the ancestor ``s`` levels up. Every descendant is therefore counted exactly
    once, and the statistics are pre-aggregated before the shuffle, regardless of a node's fan-out.
    """
    frontier = materialize(
        edges.selectExpr("node", "parent_node AS above", "1L AS size", "0 AS reach")
    )
    partial_stats = [
        frontier.selectExpr(
            "node", "0L AS children", "0L AS descendants", "0 AS height"
        )
    ]
    distance = 1
    while not frontier.isEmpty():
        contributions = frontier.selectExpr(
            "above AS node",
            f"{int(distance == 1)}L AS children",
            "size AS descendants",
            f"reach + {distance} AS height",
        )
        partial_stats.append(contributions)
        ancestor_pointers = frontier.selectExpr("node AS above", "above AS further")
        frontier = materialize(
            _join_ancestors(frontier, ancestor_pointers, "above")
            .join(_aggregate_subtree_stats(contributions), "node", "left")
            .selectExpr(
                "node",
                "further AS above",
                "size + coalesce(descendants, 0) AS size",
                "greatest(reach, height) AS reach",
            )
        )
        distance *= 2
    return (
        _aggregate_subtree_stats(reduce(DataFrame.union, partial_stats))
        .where("in_tree")
        .drop("in_tree")
    )


def _join_ancestors(
    nodes: DataFrame, ancestors: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join nodes to ancestors with salting, since most nodes share a few hot ancestors such as ``eth``."""
    return salted_join(nodes, ancestors, join_key, spread_by=["node"], how=how)


def _aggregate_subtree_stats(partial_stats: DataFrame) -> DataFrame:
    """Aggregate partial statistics per node. Only nodes in the tree have a row of height 0, their seed row."""
    return partial_stats.groupBy("node").agg(
        F.expr("sum(children) AS children"),
        F.expr("sum(descendants) AS descendants"),
        F.expr("max(height) AS height"),
        F.expr("min(height) = 0 AS in_tree"),
    )


def _traverse_ancestors(edges: DataFrame) -> DataFrame:
    """Traverse materialized edges (``node``, ``parent_node``, ``path``) up to an ancestor with no parent edge.

    Returns that ancestor as ``above``, its distance as ``steps``, and the traversed ``path`` values joined by dots.
    """
    initial_paths = edges.selectExpr(
        "node", "parent_node AS above", "1 AS steps", "path"
    )
    paths = materialize(
        _join_ancestors(
            initial_paths,
            edges.selectExpr("node AS above", "true AS goes_on"),
            "above",
            "left",
        )
    )
    completed = paths.where("goes_on IS NULL")
    while not (frontier := paths.where("goes_on")).isEmpty():
        ancestor_paths = completed.unionByName(frontier).selectExpr(
            "struct(above, steps, path, goes_on) AS upper", "node AS above"
        )
        paths = materialize(
            _join_ancestors(frontier, ancestor_paths, "above").selectExpr(
                "node",
                "upper.above",
                "steps + upper.steps AS steps",
                "concat(path, '.', upper.path) AS path",
                "upper.goes_on",
            )
        )
        completed = completed.unionByName(paths.where("goes_on IS NULL"))
    return completed.drop("goes_on")
