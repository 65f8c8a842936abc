"""Find candidate similar sets with the Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run starts with all sets in one bucket. A bucket samples about 1 / threshold sketch positions and is
split by its sets' tokens at each position, so a pair at the threshold is expected to collide in one child
bucket while dissimilar pairs separate quickly. Splitting continues until a bucket is small enough for
pairwise comparison, or until it stops shrinking because its sets are all similar. Runs are repeated until
a pair at the threshold is found with the target probability, given the depth actually reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.python import register_pickle_by_value
from nameloom.llm.shingles import SKETCH_TOKENS, sketch_matrix
from nameloom.llm.words import mix64
from nameloom.operators.components import local_connected_components
from nameloom.operators.joins import fits_broadcast, bloom_prefilter, size_aware_join
from nameloom.sources.scratch import materialize

register_pickle_by_value(__name__)

# Number of splits between shuffles. Three tokens give 48 bits, so accidental collisions are very rare.
_LEVELS_PER_STEP = 3
# Depth assumed when choosing the initial number of runs. More runs are added if a bucket goes deeper.
_PLANNED_DEPTH = 9
_SET_BATCH_SIZE = 4096
_MEMBERS_SCHEMA = "set_no long, path long, parent_size long"


def find_candidate_groups(
    sets_df: DataFrame, threshold: float, recall: float, bucket_size: int
) -> DataFrame:
    """Return overlapping candidate groups as rows of ``set_no`` and ``leader``, the group's smallest ``set_no``.

    ``sets_df`` has a unique ``set_no`` and a ``sketch`` per row. A pair with similarity of at least ``threshold``
    shares a group with probability at least ``recall``. Returning groups instead of pairs keeps the output
    linear in the number of sets rather than quadratic in the group size.
    """
    group_dfs = []
    completed_runs = 0
    depth = _PLANNED_DEPTH
    while completed_runs < (required_runs := runs_for_recall(threshold, recall, depth)):
        roots_df = sets_df.select(
            "set_no",
            "sketch",
            F.sequence(F.lit(completed_runs + 1), F.lit(required_runs)).alias("paths"),
        )
        new_group_dfs, depth_reached = _split_buckets(
            sets_df,
            roots_df,
            threshold,
            _min_matching_tokens(threshold, recall),
            bucket_size,
        )
        group_dfs += new_group_dfs
        completed_runs = required_runs
        depth = max(depth, depth_reached)
    return reduce(DataFrame.unionByName, group_dfs).distinct()


def runs_for_recall(threshold: float, recall: float, depth: int) -> int:
    """Return how many runs a pair at the threshold needs to share a bucket at ``depth`` with probability ``recall``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    match_counts = np.arange(SKETCH_TOKENS + 1)
    extra_child_prob, min_children = math.modf(1 / threshold)
    miss_probs = np.zeros(len(match_counts))
    for _ in range(depth):
        child_miss_probs = 1 - match_counts / SKETCH_TOKENS * (1 - miss_probs)
        miss_probs = child_miss_probs**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_probs
        )
    miss_probs[: _min_matching_tokens(threshold, recall)] = 1
    match_count_probs = _match_count_probabilities(threshold)
    return next(
        runs
        for runs in count(1)
        if np.dot(match_count_probs, miss_probs**runs) <= 1 - recall
    )


def _match_count_probabilities(threshold: float) -> list[float]:
    """Return the binomial probabilities that two sketches at the threshold match on 0, 1, 2, ... tokens."""
    n = SKETCH_TOKENS
    return [
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(n + 1)
    ]


def _min_matching_tokens(threshold: float, recall: float) -> int:
    """Return the minimum token matches for an exact comparison, using up to 0.1% of the false-negative budget."""
    min_matches = sum(
        miss_prob <= (1 - recall) / 1000
        for miss_prob in accumulate(_match_count_probabilities(threshold))
    )
    if not min_matches:
        raise ValueError(
            f"the sketches are too short to find a similarity of {threshold}"
        )
    return min_matches


def _split_buckets(
    sets_df: DataFrame,
    roots_df: DataFrame,
    threshold: float,
    agreement: int,
    bucket_size: int,
) -> tuple[list[DataFrame], int]:
    """Split the buckets of several runs in parallel until only leaves remain. Return the groups and depth reached."""
    is_small = F.col("size") <= bucket_size
    # Stop splitting a bucket whose sets collided during the last step at least as often as pairs at the threshold would.
    is_homogeneous = F.coalesce(
        F.col("size") >= F.col("parent_size") * threshold**_LEVELS_PER_STEP,
        F.lit(False),
    )
    action = (
        F.when(is_small, "compare").when(is_homogeneous, "group").otherwise("split")
    )
    frontier_df = roots_df.withColumn("parent_size", F.lit(None).cast("long"))
    step_dfs = []
    while True:
        members_df = frontier_df.mapInArrow(
            partial(_extend_paths, threshold=threshold), _MEMBERS_SCHEMA
        )
        buckets_df = materialize(
            members_df.groupBy("path", "parent_size")
            .agg(F.count("*").alias("size"), F.min("set_no").alias("leader"))
            .where("size > 1")
            .select("path", "size", "leader", action.alias("fate"))
        )
        step_dfs.append(
            materialize(
                size_aware_join(
                    members_df.drop("parent_size"), buckets_df, "path", how="inner"
                )
            )
        )
        pending_df = step_dfs[-1].where("fate = 'split'")
        if pending_df.isEmpty():
            break
        frontier_df = pending_df.selectExpr(
            "set_no", "array(path) AS paths", "size AS parent_size"
        )
        frontier_df = materialize(_with_sketches(frontier_df, sets_df))

    leaves_df = reduce(DataFrame.unionByName, step_dfs)
    compared_df = (
        _with_sketches(
            leaves_df.where("fate = 'compare'").select("set_no", "path"), sets_df
        )
        .repartition("path")
        .sortWithinPartitions("path", "set_no")
        .mapInArrow(
            partial(_compare_buckets, agreement=agreement), "set_no long, leader long"
        )
    )
    return [
        compared_df,
        leaves_df.where("fate = 'group'").select("set_no", "leader"),
    ], _LEVELS_PER_STEP * len(step_dfs)


def _with_sketches(members_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Join sketches to bucket members. Most sets share no bucket, so a Bloom filter drops them before any shuffle."""
    if fits_broadcast(members_df):
        return F.broadcast(members_df).join(sets_df, "set_no")
    return members_df.join(bloom_prefilter(sets_df, members_df, "set_no"), "set_no")


def _extend_paths(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Extend each set's paths by ``_LEVELS_PER_STEP`` levels. The path hash seeds its bucket's position sampling."""
    extra_child_prob, min_children = math.modf(1 / threshold)
    for input_batch in batches:
        for start in range(0, len(input_batch), _SET_BATCH_SIZE):
            batch = input_batch.slice(start, _SET_BATCH_SIZE)
            tokens = sketch_matrix(batch["sketch"])
            row_indices = np.repeat(
                np.arange(len(batch)), batch["paths"].value_lengths().to_numpy()
            )
            paths = batch["paths"].flatten().to_numpy().astype(np.uint64)
            for _ in range(_LEVELS_PER_STEP):
                seeds = mix64(paths)
                child_counts = int(min_children) + (seeds / 2.0**64 < extra_child_prob)
                parents, branches = np.nonzero(
                    np.arange(int(min_children) + 1) < child_counts[:, None]
                )
                row_indices = row_indices[parents]
                branch_hashes = mix64(seeds[parents] + branches.astype(np.uint64))
                paths = (
                    mix64(branch_hashes)
                    ^ tokens[row_indices, branch_hashes % np.uint64(SKETCH_TOKENS)]
                )
            expanded = batch.select(["set_no", "parent_size"]).take(row_indices)
            yield expanded.add_column(1, "path", pa.array(paths.view(np.int64)))


def _compare_buckets(
    batches: Iterator[pa.RecordBatch], agreement: int
) -> Iterator[pa.RecordBatch]:
    """Brute-force the small buckets of a partition sorted by path, buffering the last bucket until it is complete."""
    buffer = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        paths = table["path"].to_numpy()
        last_bucket_start = np.searchsorted(paths, paths[-1])
        yield _link_similar(table.slice(0, last_bucket_start), agreement)
        buffer = table.slice(last_bucket_start).to_batches()
    if buffer:
        yield _link_similar(pa.Table.from_batches(buffer), agreement)


def _link_similar(table: pa.Table, agreement: int) -> pa.RecordBatch:
    """Group each bucket's sets that match on at least ``agreement`` sketch tokens, skipping already connected pairs."""
    paths = table["path"].to_numpy()
    set_ids = table["set_no"].to_numpy()
    tokens = sketch_matrix(table["sketch"])
    leaders = np.arange(len(table))
    candidates = np.arange(len(table))
    for offset in count(1):
        candidates = candidates[candidates + offset < len(table)]
        candidates = candidates[paths[candidates] == paths[candidates + offset]]
        if not len(candidates):
            break
        left = candidates[leaders[candidates] != leaders[candidates + offset]]
        left = left[
            np.count_nonzero(tokens[left] == tokens[left + offset], axis=1) >= agreement
        ]
        if len(left):
            leaders = local_connected_components(
                len(table), leaders[left], leaders[left + offset]
            )[leaders]
    is_grouped = np.bincount(leaders, minlength=len(table))[leaders] > 1
    return pa.record_batch(
        {"set_no": set_ids[is_grouped], "leader": set_ids[leaders[is_grouped]]}
    )
