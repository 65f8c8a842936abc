"""Exact Jaccard comparison within overlapping groups of sets, without materializing candidate pairs.

Each set is assigned to one ``home`` group, identified by the minimum ``leader`` of the groups it belongs to.
Home groups are split into blocks that fit in a task. Two blocks are compared, as a single matrix product,
if their home groups co-occur in some input group. Each pair of sets is therefore compared at most once,
and a comparison returns one row per set instead of one row per pair.

When a home group spans several blocks, the sets within half the maximum distance of its consensus set form
its ``core``. By the triangle inequality for Jaccard distance, these are all similar to each other and do
not need to be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.functions.python import make_arrow_udf, register_pickle_by_value
from nameloom.llm.shingles import Shingler
from nameloom.operators.components import local_connected_components
from nameloom.operators.joins import size_aware_join
from nameloom.sources.scratch import materialize

register_pickle_by_value(__name__)

# Fixed cost added to each set's shingle count when sizing blocks, which also caps the number of sets per block.
_PER_SET_OVERHEAD = 1000
_MAX_MATRIX_CELLS = 1 << 22
_LINKS_SCHEMA = "set_no long, links long, linked_to long"


def count_links(
    groups: DataFrame,
    members: DataFrame,
    threshold: float,
    shingle_words: int,
    block_shingles: int,
) -> DataFrame:
    """Return rows of ``set_no``, a partial ``links`` count and ``linked_to``, a set in the same connected component.

    ``groups`` has ``set_no`` and ``leader``. ``members`` has one row for each of those sets, with its ``size``,
    its number of ``copies`` and a representative ``text``. Summed per set, ``links`` counts the copies of all
    other sets with similarity of at least ``threshold``. The ``linked_to`` edges give the same connected
    components as the full similarity graph.
    """
    shingler = Shingler(shingle_words)
    members = materialize(
        members.join(
            groups.groupBy("set_no").agg(F.min("leader").alias("home")), "set_no"
        )
    )
    members = _mark_cores(members, shingler, (1 + threshold) / 2, block_shingles)
    cells = materialize(
        members.groupBy("home", "core").agg(
            _num_blocks(block_shingles),
            F.sum("copies").alias("all_copies"),
            F.min("set_no").alias("linked_to"),
        )
    )
    candidate_cells = materialize(_find_candidate_cells(groups, members, cells))
    cell_members = size_aware_join(members, cells, "home", "core", spread_by=["set_no"])
    core_links = cell_members.where("core").selectExpr(
        "set_no", "all_copies - copies AS links", "linked_to"
    )

    block_links = (
        size_aware_join(
            cell_members,
            candidate_cells,
            "home",
            spread_by=["set_no"],
            how="inner",
            counted=members,
        )
        .where("NOT (core AND other_core AND home = other_home)")
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
        )
        .withColumn(
            "block",
            F.concat_ws("/", "home", "core", F.pmod(F.xxhash64("set_no"), "parts")),
        )
        .withColumn("other", F.concat_ws("/", "other_home", "other_core", "other_part"))
        .selectExpr(
            "least(block, other) AS first_block",
            "greatest(block, other) AS second_block",
            "block <= other AS in_first",
            "block >= other AS in_second",
            "set_no",
            "copies",
            "text",
        )
        .groupBy("first_block", "second_block")
        .applyInArrow(
            lambda blocks: _compare_blocks(blocks, shingler, threshold), _LINKS_SCHEMA
        )
    )
    return block_links.unionByName(core_links)


def _num_blocks(block_shingles: int) -> Column:
    return F.ceil(F.sum(F.col("size") + _PER_SET_OVERHEAD) / block_shingles).alias(
        "parts"
    )


def _mark_cores(
    members: DataFrame, shingler: Shingler, core_threshold: float, block_shingles: int
) -> DataFrame:
    """Add the ``core`` flag. The consensus is sampled from one block; a poor one affects only performance."""
    large_homes = (
        members.groupBy("home").agg(_num_blocks(block_shingles)).where("parts > 1")
    )
    if large_homes.isEmpty():
        return members.withColumn("core", F.lit(False))
    centres = materialize(
        size_aware_join(members, large_homes, "home", spread_by=["set_no"], how="inner")
        .where(F.pmod(F.xxhash64("set_no"), "parts") == 0)
        .select("home", "text")
        .groupBy("home")
        .applyInArrow(
            lambda block: _compute_consensus(block, shingler),
            "home long, centre binary",
        )
    )
    is_near_udf = make_arrow_udf(
        lambda texts, centre: _is_near_centre(texts, centre, shingler, core_threshold),
        "boolean",
    )
    with_centres = size_aware_join(
        members,
        centres,
        "home",
        spread_by=["set_no"],
        row_bytes=F.length("centre") + 64,
    )
    is_core = is_near_udf(F.when(F.isnotnull("centre"), F.col("text")), "centre")
    return materialize(with_centres.withColumn("core", is_core).drop("centre"))


def _find_candidate_cells(
    groups: DataFrame, members: DataFrame, cells: DataFrame
) -> DataFrame:
    """For each ``home``, return the cells of every home that co-occurs with it in a group, including itself.

    Even a large group has few distinct homes, since each home ID is at most the group's minimum set ID.
    """
    home_pairs = (
        size_aware_join(groups, members.select("set_no", "home"), "set_no", how="inner")
        .groupBy("leader")
        .agg(F.collect_set("home").alias("homes"))
        .select("homes", F.explode("homes").alias("home"))
        .select("home", F.explode("homes").alias("other_home"))
        .distinct()
    )
    other_cells = cells.selectExpr(
        "home AS other_home", "core AS other_core", "parts AS other_parts"
    )
    return size_aware_join(home_pairs, other_cells, "other_home", how="inner")


def _compute_consensus(block: pa.Table, shingler: Shingler) -> pa.Table:
    shingles, doc_freq = np.unique(
        np.concatenate(list(shingler.sets(block["text"]))), return_counts=True
    )
    return pa.table(
        {
            "home": block["home"][:1],
            "centre": [shingles[2 * doc_freq > len(block)].tobytes()],
        }
    )


def _is_near_centre(
    texts: pa.Array, centres: pa.Array, shingler: Shingler, core_threshold: float
) -> pa.Array:
    def is_near(shingles: np.ndarray, serialized_centre: pa.Scalar) -> bool:
        centre = np.frombuffer(serialized_centre.as_py() or b"", np.uint64)
        overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
        return overlap / (len(shingles) + len(centre) - overlap) > core_threshold

    return pa.array(map(is_near, shingler.sets(texts), centres), pa.bool_())


def _compare_blocks(blocks: pa.Table, shingler: Shingler, threshold: float) -> pa.Table:
    """Compare every set of the first block with every set of the second, which may be the same block."""
    sets = list(shingler.sets(blocks["text"]))
    sizes = np.array(list(map(len, sets)))
    set_ids = blocks["set_no"].to_numpy()
    copies = blocks["copies"].to_numpy()
    first_idx, second_idx = (
        np.flatnonzero(blocks[side].to_numpy()) for side in ("in_first", "in_second")
    )
    overlaps = _count_common_shingles(sets, sizes, first_idx, second_idx)
    is_similar = (
        overlaps / (sizes[first_idx, None] + sizes[second_idx] - overlaps) >= threshold
    )
    is_similar &= first_idx[:, None] != second_idx
    link_counts = np.zeros(len(sets), np.int64)
    link_counts[first_idx], link_counts[second_idx] = (
        is_similar @ copies[second_idx],
        copies[first_idx] @ is_similar,
    )
    left, right = np.nonzero(is_similar)
    roots = local_connected_components(len(sets), first_idx[left], second_idx[right])
    has_links = link_counts > 0
    return pa.table(
        {
            "set_no": set_ids[has_links],
            "links": link_counts[has_links],
            "linked_to": set_ids[roots[has_links]],
        }
    )


def _count_common_shingles(
    sets: list[np.ndarray],
    sizes: np.ndarray,
    first_idx: np.ndarray,
    second_idx: np.ndarray,
) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shingles that occur in two or more sets."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    row_idx = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    col_idx = np.cumsum(~equals_prev[is_shared]) - 1
    overlaps = np.zeros((len(first_idx), len(second_idx)))
    num_shared = np.count_nonzero(equals_next & ~equals_prev)
    chunk_width = max(min(_MAX_MATRIX_CELLS // len(sets), num_shared), 1)
    for start in range(0, num_shared, chunk_width):
        entries = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[row_idx[entries], col_idx[entries] - start] = 1
        overlaps += incidence[first_idx] @ incidence[second_idx].T
    return overlaps
