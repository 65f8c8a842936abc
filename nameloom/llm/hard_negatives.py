"""Mine (anchor, positive, hard negative) triplets from labelled embeddings.

Anchors are partitioned into blocks and all rows into shards. Both are bounded in size and hashed by id, so a frequent
label or vector causes no skew. Each (block, shard) pair is scored once, exactly, and each task emits only its top rows
per anchor. The first pass finds the positives, whose scores define the score bands for the second pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nameloom.functions.python import register_pickle_by_value
from nameloom.llm.four_russians import GROUP_DIMENSIONS, BitPlanes
from nameloom.llm.frames import ColumnOrName, column
from nameloom.session import choose_partition_count
from nameloom.sources.scratch import materialize

register_pickle_by_value(__name__)

_MAX_SCORE = (1 << 63) - 1
_ANCHOR_BATCH_SIZE = 64
_CANDIDATE_COLUMNS = ("anchor_id", "positive_id", "positive_score", "id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: ColumnOrName,
    row_id: ColumnOrName = "vec_id",
    vector: ColumnOrName = "embedding",
    label: ColumnOrName = "label",
    *,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    band_percent: tuple[int, int] = (30, 90),
    shard_components: int = 1 << 22,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Each component x is quantized to floor(``scale`` * x), and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, breaking ties by smallest id. An anchor's positives are the top ``positives`` other
    rows with the same label. For each positive, the negatives are the top ``negatives`` rows with a different label
    whose score is within ``band_percent`` (inclusive) of the positive's score, ranked from 1. Rows above the band are
    likely mislabelled, and rows below it are too easy to be useful for training. Positives with an empty band are
    omitted.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Duplicate ids are
    resolved by keeping the smallest (label, vector). Short vectors are zero-padded. Input that is empty or has no
    anchors gives empty output, and other columns are ignored regardless of their names. Raises ``ValueError`` if the
    vector norms are large enough that a score could overflow 64 bits. Each task holds about ``shard_components``
    candidate vector components and as many anchor components; this setting does not affect the results.
    """
    quantized_df = materialize(
        _quantize_embeddings(embeddings, is_anchor, row_id, vector, label, scale)
    )
    grid = _PartitionGrid.over(quantized_df, shard_components)
    anchors_df = quantized_df.where("anchor")

    unbounded_band = _score_band(
        F.lit(0), F.lit(0), F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE)
    )
    positives_df = grid.best(
        anchors_df.withColumn("bands", F.array(unbounded_band)),
        positives,
        same_label=True,
    )
    min_score, max_score = (
        F.col("score").cast("decimal(19)") * percent / 100 for percent in band_percent
    )
    band = _score_band(
        F.col("id"), F.col("score"), F.ceil(min_score), F.floor(max_score)
    )
    bands_df = materialize(
        positives_df.groupBy(F.col("anchor_id").alias("id")).agg(
            F.collect_list(band).alias("bands")
        )
    )

    negatives_df = grid.best(
        anchors_df.join(bands_df, "id"), negatives, same_label=False
    )
    return negatives_df.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _PartitionGrid:
    """The materialized ``rows``, with the number of anchor ``blocks`` and candidate ``shards`` to partition them into."""

    rows: DataFrame
    blocks: int
    shards: int

    @classmethod
    def over(cls, df: DataFrame, shard_components: int) -> _PartitionGrid:
        size_expr = f"sum(size(vector) + {GROUP_DIMENSIONS})"
        score_bound_expr = "max(norm) * max(norm) FILTER (WHERE anchor)"
        stats = df.selectExpr(
            f"{size_expr} FILTER (WHERE anchor)", size_expr, score_bound_expr
        ).first()
        anchor_components, total_components, score_bound = (
            value or 0 for value in stats
        )
        if score_bound > 0.999 * _MAX_SCORE:
            raise ValueError(
                "the scores might not fit in 64 bits; lower the scale or normalise the vectors"
            )
        num_blocks = max(math.ceil(anchor_components / shard_components), 1)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            df,
            num_blocks,
            math.ceil(
                max(total_components / shard_components, parallelism / num_blocks)
            ),
        )

    def best(self, anchors_df: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` rows within each of the anchors' score ``bands``, with their ``rank``."""

        def assign_bucket(num_buckets: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(num_buckets))

        def explode_buckets(num_buckets: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))

        queries_df = anchors_df.withColumns(
            {"block": assign_bucket(self.blocks), "shard": explode_buckets(self.shards)}
        )
        candidates_df = self.rows.withColumns(
            {"block": explode_buckets(self.blocks), "shard": assign_bucket(self.shards)}
        )
        cells_df = queries_df.unionByName(candidates_df, allowMissingColumns=True).drop(
            "anchor", "norm"
        )
        # Scoring is expensive relative to its input size, so Spark must not coalesce these partitions by size.
        partitioned_df = cells_df.repartition(
            choose_partition_count(cells_df.sparkSession, self.blocks * self.shards),
            "block",
            "shard",
        )
        scored_df = partitioned_df.groupBy("block", "shard").applyInArrow(
            lambda cell: _top_k_in_cell(cell, count, same_label),
            ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS),
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "id"
        )
        return scored_df.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= count
        )


def _quantize_embeddings(
    df: DataFrame,
    is_anchor: ColumnOrName,
    row_id: ColumnOrName,
    vector: ColumnOrName,
    label: ColumnOrName,
    scale: int,
) -> DataFrame:
    """Return one row per valid ``id``, with its ``label``, quantized ``vector``, ``norm`` and ``anchor`` flag."""
    projected_df = df.select(
        column(row_id).cast("long").alias("id"),
        column(label).cast("string").alias("label"),
        column(vector).cast("array<double>").alias("vector"),
        column(is_anchor).eqNullSafe(True).alias("anchor"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = projected_df.where(F.isnotnull("id") & F.isnotnull("label") & is_finite)
    return (
        valid_df.withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale))
        )
        .groupBy("id")
        .agg(F.expr("min(struct(label, vector, anchor)) AS least"))
        .select("id", "least.*")
        .withColumn(
            "norm",
            F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
        )
    )


def _score_band(
    positive_id: Column, positive_score: Column, min_score: Column, max_score: Column
) -> Column:
    fields = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "lowest": min_score,
        "highest": max_score,
    }
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _top_k_in_cell(cell: pa.Table, count: int, same_label: bool) -> pa.Table:
    """Return the top ``count`` rows per band for one anchor block and one shard.

    Candidates must have the anchor's label if ``same_label`` is set, and a different label otherwise.
    """
    cell = cell.append_column(
        "kind", pc.index_in(cell["label"], cell["label"].unique())
    )
    anchors = cell.filter(cell["bands"].is_valid()).sort_by("kind")
    candidates = cell.filter(cell["bands"].is_null())
    candidates = candidates.sort_by(
        [(name, "ascending") for name in (("kind", "id") if same_label else ("id",))]
    )
    max_dimensions = pc.max(pc.list_value_length(cell["vector"])).as_py()
    width = GROUP_DIMENSIONS * max(math.ceil(max_dimensions / GROUP_DIMENSIONS), 1)
    planes = BitPlanes.of(_to_matrix(candidates["vector"], width))
    all_ids = candidates["id"].to_numpy()
    all_labels = candidates["kind"].to_numpy()
    results = []
    for batch_start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        batch = anchors.slice(batch_start, _ANCHOR_BATCH_SIZE)
        batch_results = []
        anchor_rows = batch.select(["id", "kind", "bands"]).to_pylist()
        label_range = anchor_rows[0]["kind"], anchor_rows[-1]["kind"] + 1
        start, end = (
            all_labels.searchsorted(label_range) if same_label else (0, len(candidates))
        )
        ids, labels = all_ids[start:end], all_labels[start:end]
        for anchor, scores in zip(
            anchor_rows,
            planes.between(start, end).products(_to_matrix(batch["vector"], width)),
        ):
            is_eligible = ((labels == anchor["kind"]) == same_label) & (
                ids != anchor["id"]
            )
            remaining = _prune_candidates(
                scores,
                is_eligible,
                min(band["highest"] for band in anchor["bands"]),
                count,
            )
            for *positive, min_score, max_score in map(dict.values, anchor["bands"]):
                top_k = _first(
                    scores,
                    remaining[
                        (scores[remaining] >= min_score)
                        & (scores[remaining] <= max_score)
                    ],
                    count,
                )
                batch_results += [
                    (anchor["id"], *positive, *row)
                    for row in zip(ids[top_k].tolist(), scores[top_k].tolist())
                ]
        results.append(
            np.array(batch_results, np.int64).reshape(-1, len(_CANDIDATE_COLUMNS))
        )
    return pa.table(
        list(np.vstack([np.empty((0, len(_CANDIDATE_COLUMNS)), np.int64), *results]).T),
        _CANDIDATE_COLUMNS,
    )


def _prune_candidates(
    scores: np.ndarray, is_eligible: np.ndarray, min_upper_bound: int, count: int
) -> np.ndarray:
    """Return the eligible indices, except those outscored by ``count`` others scoring at most ``min_upper_bound``.

    The pruned candidates cannot be in the top ``count`` of any band whose upper bound is at least ``min_upper_bound``.
    """
    bounded_scores = scores[is_eligible & (scores <= min_upper_bound)]
    if len(bounded_scores) > count:
        is_eligible = is_eligible & (
            scores >= np.partition(bounded_scores, -count)[-count]
        )
    return np.flatnonzero(is_eligible)


def _first(scores: np.ndarray, indices: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` highest-scoring of the given ``indices``, breaking ties by earliest position."""
    if len(indices) > count:
        candidate_scores = scores[indices]
        indices = indices[
            candidate_scores >= np.partition(candidate_scores, -count)[-count]
        ]
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
