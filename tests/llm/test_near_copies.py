"""Tests that the Chosen Path similarity join matches a brute-force all-pairs comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nameloom.llm.chosen_path import _extend_paths, runs_for_recall
from nameloom.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from nameloom.llm.shingles import Shingler, sketch_matrix
from tests.llm.samples import (
    TextGenerator,
    assert_clashing_columns_preserved,
    make_df,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.plans import collect_stage_metrics


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if not words:
        return {"".join((text or "").split())}
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def find_near_duplicates_brute_force(rows, threshold=0.8):
    shingles = [get_shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (overlap := len(shingles[a] & shingles[b])) / (
            len(shingles[a]) + len(shingles[b]) - overlap
        ) >= threshold:
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    cluster_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in clusters
    ]
    return [
        (row[0], cluster_id, len(members), degree)
        for row, cluster_id, members, degree in zip(
            rows, cluster_ids, clusters, degrees
        )
    ]


def numbered(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def make_varied_texts():
    """Generate unrelated texts, near-threshold pairs, a transitive chain, shared passages, and sparse and dense clusters."""
    generator = TextGenerator(5)
    texts = [generator.text(generator.chance.randint(3, 150)) for _ in range(120)]
    texts += [generator.edited(text, generator.chance.randint(0, 3)) for text in texts]
    texts += [numbered(6 * step, 104) for step in range(40)]
    passage = generator.text(60)
    sparse_template = generator.text(130)
    dense_template = generator.text(400)
    texts += [f"{passage} {generator.text(25)}" for _ in range(150)]
    texts += [
        generator.edited(sparse_template, generator.chance.randint(0, 4))
        for _ in range(130)
    ]
    return texts + [generator.edited(dense_template, 1) for _ in range(90)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(bucket_size=4, block_shingles=30_000),
        SimilarityConfig(threshold=0.5),
    ],
    ids=["deep", "loose"],
)
def test_clusters_and_degrees_match_brute_force(spark, similarity):
    texts = make_varied_texts()
    expected = find_near_duplicates_brute_force(
        list(enumerate(texts)), similarity.threshold
    )
    assert_rows_equal(
        jaccard_join(make_texts_df(spark, texts), similarity=similarity), expected
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    long_text = TextGenerator(1).text(150_000)
    texts = [
        None,
        "",
        " \n",
        "?!",
        "? !",
        "...",
        "Two words",
        "two, WORDS!",
        "words two",
        long_text,
        long_text + " more",
    ]
    texts += [numbered(0, 24), numbered(0, 20), numbered(100, 24), numbered(100, 19)]
    rows = [
        *enumerate(texts),
        (20, "twice over"),
        (20, "twice over"),
        (None, "twice over"),
        (None, "nameless"),
    ]
    rows += [(21, "one id"), (21, "for two texts")]
    documents = with_clashing_columns(make_df(spark, rows, "doc_id long, text string"))
    expected = find_near_duplicates_brute_force(rows)
    assert (12, 11, 2, 1) in expected and (14, 14, 1, 0) in expected
    assert_rows_equal(jaccard_join(documents), expected)
    deduplicated_df = drop_near_duplicates(documents)
    assert_clashing_columns_preserved(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (0, 3, 5, 6, 8, 9, 11, 13, 14, 20, None, 21, 21)],
    )


def test_dense_cluster_is_counted_without_skew_or_pairwise_shuffle(
    spark, like_a_cluster
):
    texts = [f"{numbered(0, 80)} serial{i}" for i in range(3000)]
    actual = []
    similarity = SimilarityConfig(block_shingles=200_000)
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            rows_of(jaccard_join(make_texts_df(spark, texts), similarity=similarity))
        ),
    )
    assert actual == [(doc_id, 0, 3000, 2999) for doc_id in range(3000)]
    assert max(sum(stage.rows_fetched) for stage in stages) < 100 * 3000


def test_small_intermediate_tables_do_not_use_all_shuffle_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "17",
        }
    )
    texts = [f"{numbered(0, 80)} serial{i}" for i in range(300)] + [
        numbered(500, 80)
    ] * 300
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(rows_of(jaccard_join(make_texts_df(spark, texts))))
    )
    assert actual == [(doc_id, doc_id // 300 * 300, 300, 299) for doc_id in range(600)]
    assert sum(len(stage.rows_fetched) == 17 for stage in stages) <= 20


def test_planned_runs_reach_target_recall_for_pairs_at_threshold():
    paired_texts = [
        numbered(start, size) for start in range(0, 200_000, 200) for size in (104, 84)
    ]
    sketches = Shingler(5).sketches(pa.array(paired_texts)).field("sketch")
    signatures = sketch_matrix(sketches)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.005)
    num_runs = runs_for_recall(0.8, 0.9, depth=3)
    roots = {
        "set_no": np.arange(2000),
        "sketch": sketches,
        "paths": [list(range(1, num_runs + 1))] * 2000,
    }
    (paths,) = _extend_paths(
        iter([pa.record_batch({**roots, "parent_size": np.zeros(2000)})]), 0.8
    )
    shares_path = (
        paths.to_pandas()
        .assign(pair=lambda pdf: pdf.set_no // 2)
        .groupby(["pair", "path"])
        .size()
        == 2
    )
    assert 0.9 <= shares_path.groupby("pair").any().mean() < 0.99
    assert (
        num_runs
        < runs_for_recall(0.8, 0.999, depth=3)
        < runs_for_recall(0.8, 0.999, depth=12)
    )


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert jaccard_join(make_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="recall"):
        runs_for_recall(0.8, 1.0, 3)
