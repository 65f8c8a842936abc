"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every vertex picks the reachable vertex with the lowest random rank as its representative,
and the edges are rewritten to connect representatives. Each iteration is expected to eliminate at least a
quarter of the vertices, so the number of iterations is logarithmic even for long chains.

Reachability is computed locally, within the slice of edges that a task already has in memory, which usually
contracts far more than using only direct neighbours. Adjacency lists are never collected, and joins are salted
to handle skew from high-degree vertices and from the representatives of giant components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.python import register_pickle_by_value
from nameloom.operators.joins import salted_join, size_aware_join
from nameloom.sources.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, slice_edges: int = 500_000) -> DataFrame:
    """Return each ``vertex`` of the edges (``a``, ``b``) with its component's ``smallest`` vertex and ``size``.

    Vertices are strings or integers. Each task holds about ``slice_edges`` edges in memory at a time.
    """
    vertex_type = edges.schema["a"].dataType.simpleString()
    edges = materialize(_canonicalize_edges(edges))
    levels = []
    while not levels or not edges.isEmpty():
        propose = partial(
            _propose_representatives, seed=len(levels), slice_edges=slice_edges
        )
        representatives = materialize(
            edges.mapInPandas(
                propose,
                f"vertex {vertex_type}, representative {vertex_type}, rank long",
            )
            .groupBy("vertex")
            .agg(F.min_by("representative", "rank").alias("representative"))
        )
        levels.append(representatives)
        relabelled = _with_representative(
            _with_representative(edges, edges, "a", representatives),
            edges,
            "b",
            representatives,
        )
        edges = materialize(
            _canonicalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        )
        # Coalesce the remaining edges. Small partitions would rarely hold adjacent edges, causing extra iterations.
        edges = edges.coalesce(edges.count() // slice_edges + 1)

    members = levels.pop()
    for level in reversed(levels):
        members = materialize(
            _with_representative(level, level, "representative", members).selectExpr(
                "vertex",
                "coalesce(new_representative, representative) AS representative",
            )
        )
    components = members.groupBy("representative").agg(
        F.expr("min(vertex) AS smallest"), F.expr("count(*) AS size")
    )
    return salted_join(
        members, components, "representative", spread_by=["vertex"]
    ).drop("representative")


def local_connected_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label vertices 0 to ``num_vertices - 1`` with the smallest vertex in their component, using in-memory edges."""
    root = np.arange(num_vertices)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _with_representative(
    df: DataFrame, base_df: DataFrame, vertex_col: str, representatives: DataFrame
) -> DataFrame:
    """Add ``new_<vertex_col>``, that column's representative, to ``df``, which extends the materialised ``base_df``."""
    lookup = representatives.toDF(vertex_col, f"new_{vertex_col}")
    row_bytes = F.octet_length(F.concat_ws("", *lookup.columns)) + 64
    return size_aware_join(
        df,
        lookup,
        vertex_col,
        spread_by=base_df.columns,
        row_bytes=row_bytes,
        counted=base_df,
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _propose_representatives(
    batches: Iterator[pd.DataFrame], seed: int, slice_edges: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= slice_edges:
            yield _contract_slice(pd.concat(buffer), seed)
            buffer = []
    if buffer:
        yield _contract_slice(pd.concat(buffer), seed)


def _contract_slice(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each vertex in a slice of edges to the lowest-ranked vertex reachable within that slice."""
    endpoints, vertices = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    root = local_connected_components(len(vertices), *endpoints.reshape(2, -1))
    ranks = pd.util.hash_array(
        pd.util.hash_array(vertices, categorize=False) + np.uint64(seed)
    ).view(np.int64)
    min_rank_idx = pd.Series(ranks).groupby(root).transform("idxmin").to_numpy()
    return pd.DataFrame(
        {
            "vertex": vertices,
            "representative": vertices[min_rank_idx],
            "rank": ranks[min_rank_idx],
        }
    )
