"""Test that copied or paraphrased benchmark items are detected without false positives. All items are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nameloom.llm.decontamination import (
    BenchmarkIndex,
    MatchCriteria,
    find_benchmark_items,
    longest_common_subsequence,
    find_skipped_items,
)
from nameloom.llm.latent_space import (
    PROJECTED_SIZE,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from nameloom.llm.probe_index import WINDOW_WORDS, ProbeIndex
from nameloom.llm.words import WordTokenizer
from tests.llm.samples import (
    TextGenerator,
    assert_clashing_columns_preserved,
    make_df,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, collect_dicts

TEXT_GENERATOR = TextGenerator(7)
BENCHMARK_ITEMS = [
    TEXT_GENERATOR.text(size)
    for size in (12, 15, 20, 31, 33, 48, 60, 200)
    for _ in range(3)
]
CLEAN_TEXTS = [
    TEXT_GENERATOR.text(TEXT_GENERATOR.chance.randint(5, 400)) for _ in range(500)
]
BENCHMARK_SCHEMA = "item_id long, text string, answer string"
COSINE_DISABLED = MatchCriteria(min_cosine=1.1)
SCANNER = WordTokenizer()


def surround_with_random_text(passage: str) -> str:
    return f"{TEXT_GENERATOR.text(TEXT_GENERATOR.chance.randrange(90))} {passage} {TEXT_GENERATOR.text(TEXT_GENERATOR.chance.randrange(90))}"


@pytest.fixture(scope="module")
def space(spark):
    return fit_latent_space(make_texts_df(spark, CLEAN_TEXTS + BENCHMARK_ITEMS))


def find_matching_item_ids(spark, texts, items, **options) -> list[list]:
    result_df = find_benchmark_items(
        make_texts_df(spark, texts),
        make_df(spark, items, BENCHMARK_SCHEMA),
        answer="answer",
        **options,
    )
    return [
        [match["item_id"] for match in row["matches"]]
        for row in collect_dicts(result_df.orderBy("doc_id"))
    ]


def lcs_length_dp(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for position, right_token in enumerate(right):
            row.append(
                prev_row[position] + 1
                if left_token == right_token
                else max(prev_row[position + 1], row[-1])
            )
    return row[-1]


def contains_item_brute_force(text: str, item: str, space: LatentSpace) -> bool:
    """Apply the ``MatchCriteria`` rule to every sliding window of the text, bypassing candidate retrieval."""
    text_words = text.split()
    item_words = item.split()
    if any(
        f" {' '.join(item_words[start : start + 13])} " in f" {' '.join(text_words)} "
        for start in range(len(item_words) - 12)
    ):
        return True
    weights = space.weights(SCANNER.words([item])[0])
    window_size = max(3 * len(item_words), len(item_words) * 5 // 4 + 32)
    for window in (
        text_words[start : start + window_size] for start in range(len(text_words))
    ):
        if (
            weights[list(map(set(window).__contains__, item_words))].sum()
            >= weights.sum() / 2
        ):
            min_lcs_ratio = (
                0.3
                if f" {' '.join(item_words[-4:])} " in f" {' '.join(window)} "
                else 0.6
            )
            if lcs_length_dp(item_words, window) >= max(
                6, min_lcs_ratio * len(item_words)
            ):
                return True
    return False


def retrieve_pairs(
    space: LatentSpace, texts: list, criteria: MatchCriteria = MatchCriteria()
) -> set[tuple[int, int]]:
    """Return the (text index, item index) pairs matched by the benchmark index."""
    items = pa.table(
        {
            "item_id": range(len(BENCHMARK_ITEMS)),
            "text": BENCHMARK_ITEMS,
            "answer": [""] * len(BENCHMARK_ITEMS),
        }
    )
    matches_per_text = (
        BenchmarkIndex(items, space, criteria)
        .search(pa.array(texts, pa.string()))
        .to_pylist()
    )
    assert all(
        criteria.min_cosine <= match["cosine"] <= 1
        for matches in matches_per_text
        for match in matches
    )
    return {
        (text_idx, match["item_id"])
        for text_idx, matches in enumerate(matches_per_text)
        for match in matches
    }


def assert_recall(space: LatentSpace, texts: list[str], min_recall: float) -> None:
    """Assert that cosine retrieval alone reaches ``min_recall`` and that brute force confirms every match.

    ``texts`` must be derived from the benchmark items in round-robin order.
    """
    retrieved = retrieve_pairs(space, texts)
    expected = {
        (text_idx, text_idx % len(BENCHMARK_ITEMS)) for text_idx in range(len(texts))
    }
    ground_truth = {
        (text_idx, item_id)
        for text_idx, item_id in expected | retrieved
        if contains_item_brute_force(texts[text_idx], BENCHMARK_ITEMS[item_id], space)
    }
    assert len(ground_truth & expected) >= 0.95 * len(texts)
    assert retrieved <= ground_truth and len(retrieved & expected) >= min_recall * len(
        ground_truth & expected
    )
    assert not retrieve_pairs(space, texts, COSINE_DISABLED)


@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length_matches_dynamic_programming(left, right):
    assert longest_common_subsequence(left, right) == lcs_length_dp(left, right)


def test_randomized_svd_approximates_exact_svd(spark):
    fitted_space = fit_latent_space(
        make_texts_df(spark, CLEAN_TEXTS), rank=40, power_iterations=3
    )
    passages = Passages.cut(*WordTokenizer().words(CLEAN_TEXTS)).terms.reshape(-1, 32)
    matrix = LatentSpace(fitted_space.idf, np.ones(0), np.eye(PROJECTED_SIZE)).embed(
        passages
    )
    exact_singular_values = np.linalg.svd(matrix, compute_uv=False)[:40]
    assert fitted_space.singular_values == pytest.approx(exact_singular_values, rel=0.1)
    assert (
        np.square(matrix @ fitted_space.basis).sum()
        > 0.9 * np.square(exact_singular_values).sum()
    )


def test_detects_copies_without_false_positives_across_blocks(spark):
    texts = [
        surround_with_random_text(item.upper().replace(" ", ",\n "))
        for item in BENCHMARK_ITEMS
    ] + CLEAN_TEXTS
    expected = [[item_id] for item_id in range(len(BENCHMARK_ITEMS))] + [[]] * len(
        CLEAN_TEXTS
    )
    assert (
        find_matching_item_ids(
            spark, texts, list(enumerate(BENCHMARK_ITEMS)), block_chars=3000
        )
        == expected
    )


def test_duplicate_texts_get_each_match_once_across_blocks(
    spark, space, like_a_cluster
):
    texts = [None, "", CLEAN_TEXTS[0], *["\n".join(BENCHMARK_ITEMS)] * 40]
    matched_ids = find_matching_item_ids(
        spark, texts, list(enumerate(BENCHMARK_ITEMS)), space=space, block_chars=3000
    )
    assert matched_ids == [[]] * 3 + [list(range(len(BENCHMARK_ITEMS)))] * 40


@pytest.mark.parametrize("one_in", [5, 3])
def test_paraphrase_recall_is_at_least_95_percent(space, one_in):
    assert_recall(
        space,
        [
            surround_with_random_text(
                TEXT_GENERATOR.edited(item, len(item.split()) // one_in)
            )
            for item in BENCHMARK_ITEMS * 8
        ],
        0.95,
    )


@pytest.mark.parametrize("length", [13, 16, 20])
def test_detects_short_quotes_at_any_offset(space, length):
    generator = TextGenerator(length)
    item_ids = [*range(9, len(BENCHMARK_ITEMS))] * 32
    texts = []
    for text_idx, item_id in enumerate(item_ids):
        words = BENCHMARK_ITEMS[item_id].split()
        start = generator.chance.randint(0, len(words) - length)
        texts.append(
            " ".join(
                [
                    *generator.words(text_idx % 128),
                    *words[start : start + length],
                    *generator.words(text_idx % 41),
                ]
            )
        )
    assert retrieve_pairs(space, texts) >= set(
        enumerate(item_ids)
    ) and not retrieve_pairs(space, texts, COSINE_DISABLED)


def test_paraphrase_recall_with_filler_words_is_at_least_90_percent(space):
    generator, texts = TextGenerator(3), []
    # Build synthetic paraphrases: replace a third of each item's words and insert filler words in between.
    for item in BENCHMARK_ITEMS * 8:
        words = generator.edited(item, len(item.split()) // 3).split()
        padded_text = " ".join(
            f"{word} {generator.text(generator.chance.randrange(3))}" for word in words
        )
        texts.append(
            f"{generator.text(generator.chance.randrange(200))} {padded_text} {generator.text(generator.chance.randrange(90))}"
        )
    assert_recall(space, texts, 0.9)
    assert not retrieve_pairs(space, [None, "", "?!"])


def test_probe_index_has_high_recall_with_few_candidate_pairs(space, monkeypatch):
    generator = TextGenerator(11)
    candidate_counts = []
    items = [generator.text(40) for _ in range(400)]
    probes = SCANNER.words(items)
    windows = SCANNER.words([generator.edited(item, 8) for item in items[:40]])
    index = ProbeIndex(*probes, space)
    iter_candidates = index._meetings
    monkeypatch.setattr(
        index,
        "_meetings",
        lambda rows: (
            candidate_counts.append(len(batch[0])) or batch
            for batch in iter_candidates(rows)
        ),
    )
    retrieved = {
        pair
        for window_ids, probe_ids, _ in index.close_pairs(*windows, 0.9)
        for pair in zip(window_ids.tolist(), probe_ids.tolist())
    }

    def compute_unit_vectors(word_hashes: np.ndarray) -> np.ndarray:
        word_vectors = index._space.word_vectors(word_hashes).astype(np.float32)
        window_sums = np.lib.stride_tricks.sliding_window_view(
            word_vectors, WINDOW_WORDS, 0
        ).sum(axis=2)
        return (
            window_sums
            / np.linalg.norm(window_sums, axis=1, keepdims=True)
            * (np.arange(len(window_sums)) % 40 <= 36)[:, None]
        )

    cosines = compute_unit_vectors(windows[0]) @ compute_unit_vectors(probes[0]).T
    assert (
        all(cosines[pair] > 0.89 for pair in retrieved)
        and len(retrieved) > 0.95 * (cosines >= 0.9).sum() > 500
    )
    assert sum(candidate_counts) < cosines.size / 300


def test_short_items_are_reported_and_can_be_matched_verbatim(spark, space, caplog):
    items = [(1, BENCHMARK_ITEMS[0]), (2, "Who wrote Zorblat?"), (3, None), (4, "?!")]
    texts = ["So, WHO wrote zorblat.", "who wrote", "zorblat"]
    verbatim_criteria = MatchCriteria(short_items_verbatim=True)
    assert (
        find_matching_item_ids(spark, texts, items, space=space) == [[], [], []]
        and "3 benchmark items" in caplog.text
    )
    assert find_matching_item_ids(
        spark, texts, items, space=space, evidence=verbatim_criteria
    ) == [[2], [], []]
    assert_rows_equal(
        find_skipped_items(make_df(spark, items, BENCHMARK_SCHEMA)).drop("text"),
        [(2, 3), (3, 0), (4, 0)],
    )


def test_reordered_question_requires_answer_but_long_quote_does_not(spark, space):
    words = BENCHMARK_ITEMS[9].split()
    reordered = " ".join([*words[21:], *words[11:21], *words[:11]])
    quote = " ".join(BENCHMARK_ITEMS[-1].split()[50:85])
    texts = [
        surround_with_random_text(reordered),
        surround_with_random_text(f"{reordered} so it is 42 apples"),
        surround_with_random_text("42 apples"),
        surround_with_random_text(quote),
    ]
    items = [(1, BENCHMARK_ITEMS[9], "42 apples"), (2, BENCHMARK_ITEMS[-1], None)]
    assert find_matching_item_ids(spark, texts, items, space=space) == [
        [],
        [1],
        [],
        [2],
    ]


def test_handles_edge_case_rows(spark, space):
    item = BENCHMARK_ITEMS[4]
    filler = "spam " * 150_000
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        *[(3, f"{item} {item}")] * 2,
        (4, f"{filler}{item} {filler}"),
    ]
    items_df = make_df(
        spark,
        [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "spam spam")],
        BENCHMARK_SCHEMA,
    )
    result_df = find_benchmark_items(
        with_clashing_columns(make_df(spark, rows, "doc_id long, text string")),
        items_df,
        space=space,
    )
    assert_clashing_columns_preserved(result_df, "matches")
    expected = [
        (doc_id, bool(text), [None, 7] if text else []) for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "contaminated", "matches.item_id"), expected
    )


def test_handles_empty_and_tiny_inputs(spark):
    assert find_matching_item_ids(spark, [], []) == []
    assert find_matching_item_ids(spark, [BENCHMARK_ITEMS[0]], []) == [[]]
    assert find_matching_item_ids(
        spark,
        [surround_with_random_text(BENCHMARK_ITEMS[0]), CLEAN_TEXTS[0]],
        [(1, BENCHMARK_ITEMS[0])],
    ) == [[1], []]
