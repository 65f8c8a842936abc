"""Detect copied or paraphrased benchmark items in documents using latent semantic retrieval.

Each short window of a document or item is embedded in a latent space fitted to the whole corpus. The item windows
(probes) are indexed and matched to document windows by cosine similarity. The text around each similar window is then
verified against the full item, using the word-level longest common subsequence and the presence of the answer.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.functions.python import (
    make_arrow_udf,
    broadcast_object,
    register_pickle_by_value,
)
from nameloom.llm.arrays import expand_ranges_in_chunks
from nameloom.llm.frames import (
    ColumnOrName,
    hashable_columns,
    isolate_columns,
    null_to_empty,
    restore,
)
from nameloom.llm.latent_space import LatentSpace, fit_latent_space
from nameloom.llm.probe_index import WINDOW_WORDS, ProbeIndex
from nameloom.llm.shingles import ngram_hashes
from nameloom.llm.words import WordTokenizer, in_chunks
from nameloom.operators.joins import size_aware_join
from nameloom.sources.scratch import materialize

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

_MIN_SLACK_WORDS = 32
_WORD_BATCH_SIZE = 1 << 16
_MATCHES_SCHEMA = "array<struct<item_id: long, cosine: double, subsequence: double, coverage: double, has_answer: boolean>>"
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "subsequence": pa.float64(),
        "coverage": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a span of text to a benchmark item.

    A span is a candidate if the index finds a window in it whose cosine similarity to one of the item's probes is at
    least ``min_cosine``. Windows with identical words are always found, so verbatim quotes are never missed.

    A candidate matches if it shares ``min_run`` consecutive words with the item. Otherwise it must contain
    ``min_coverage`` of the item's words, weighted by rarity, and ``min_subsequence`` of them in order (or only
    ``min_subsequence_with_answer`` if it also contains the answer). A long span can contain a short item's common
    words in order by chance, so the match must fit within the maximum length of an edited copy: three times the
    item's length, and at least 32 words more than the item.

    Every match needs at least ``min_words`` words in order. Shorter items occur by chance and are skipped, unless
    ``short_items_verbatim`` enables exact matching for them.
    """

    min_cosine: float = 0.55
    min_run: int = 13
    min_coverage: float = 0.5
    min_subsequence: float = 0.6
    min_subsequence_with_answer: float = 0.3
    min_words: int = 6
    short_items_verbatim: bool = False

    def __post_init__(self):
        if min(self.min_words, self.min_run) < WINDOW_WORDS:
            raise ValueError(
                f"a match must have at least the {WINDOW_WORDS} words of a window"
            )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    text: ColumnOrName = "text",
    answer: ColumnOrName | None = None,
    *,
    evidence: MatchCriteria = MatchCriteria(),
    space: LatentSpace | None = None,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Add a ``matches`` array, sorted by item id, and a ``contaminated`` flag to each document.

    ``benchmark`` has a numeric ``item_id``, a ``text`` and an optional ``answer``; an item without an answer is
    assumed to end with it. Each match contains the item id, the best cosine similarity, the fractions of the item
    found in order (``subsequence``) and in any order (``coverage``), and ``has_answer``. If an item occurs more than
    once in a document, the most complete occurrence is reported.

    Items are broadcast in blocks of about ``block_chars`` characters, with one scan of the documents per block.
    With multiple blocks, only the matches are materialized, and they are joined back to the documents at the end.
    If ``space`` is not provided, it is fitted to all documents and items.

    Null and empty texts never match, on either side. A warning logs the number of items that ``find_skipped_items``
    returns. An empty benchmark flags no documents, and empty input gives empty output. Items that share an id,
    including null, produce a single match. Each document is evaluated in full and independently, even if it is a
    duplicate. Existing ``matches`` and ``contaminated`` columns are overwritten; all other columns are preserved.
    """
    if skipped_count := find_skipped_items(benchmark, evidence).count():
        log.warning(
            "%d benchmark items are too short to be searched for; unsearched_items lists them",
            skipped_count,
        )
    items_df = benchmark.select(
        F.col("item_id").cast("long"),
        null_to_empty("text").alias("text"),
        null_to_empty(F.lit(None) if answer is None else answer).alias("answer"),
    ).distinct()
    work_df = isolate_columns(documents, text=null_to_empty(text))
    space = space or fit_latent_space(
        work_df.select("text").union(items_df.select("text"))
    )
    # Each task's index grows with the block's word count, so count every word as at least ten characters.
    item_size = F.greatest(
        F.length("text") + F.length("answer") + 100, 10 * _word_count("text")
    )
    num_blocks = math.ceil(
        (items_df.select(item_size.alias("size")).select(F.sum("size")).first()[0] or 0)
        / block_chars
    )
    block_dfs = (
        items_df.where(F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id)
        for block_id in range(num_blocks)
    )
    search_cols = (
        _build_search_column(block_df, space, evidence) for block_df in block_dfs
    )
    if num_blocks > 1:
        work_df = _with_materialized_matches(work_df, search_cols)
    else:
        work_df = work_df.withColumn(
            "matches", next(search_cols, F.array().cast(_MATCHES_SCHEMA))
        )
    return restore(
        work_df,
        documents,
        {"contaminated": F.size("matches") > 0, "matches": F.sort_array("matches")},
    )


def find_skipped_items(
    benchmark: DataFrame, evidence: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the ``item_id``, ``text`` and word count (``words``) of items that are too short to search for."""
    word_counts_df = benchmark.select(
        "item_id", "text", _word_count("text").alias("words")
    )
    return word_counts_df.where(
        word_counts_df.words
        < (1 if evidence.short_items_verbatim else evidence.min_words)
    )


def longest_common_subsequence(first: Sequence, second: Sequence) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001)."""
    position_masks: dict = {}
    for position, symbol in enumerate(first):
        position_masks[symbol] = position_masks.get(symbol, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for symbol in second:
        if matched := unmatched & position_masks.get(symbol, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: np.ndarray
    answer: np.ndarray

    @property
    def slack(self) -> int:
        """Maximum distance, in words, that an edited copy of the item may extend beyond its expected position."""
        return _MIN_SLACK_WORDS + len(self.words) // 4

    @property
    def span(self) -> int:
        """Length of the candidate spans checked for this item. Spans start at a stride of ``slack`` words."""
        return len(self.words) + len(self.answer) + 3 * self.slack

    @property
    def room(self) -> int:
        """Maximum length, in words, of an edited copy of the item."""
        return max(3 * len(self.words), len(self.words) + self.slack)


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, evidence: MatchCriteria):
        self._space = space
        self._evidence = evidence
        self._scanner = WordTokenizer()
        self._items, self._short_items = [], {}
        texts, answers = (self._word_lists(items[name]) for name in ("text", "answer"))
        for item_id, words, answer in zip(items["item_id"].to_pylist(), texts, answers):
            if len(words) >= evidence.min_words:
                self._items.append(
                    _BenchmarkItem(
                        item_id, words, answer if len(answer) else words[-4:]
                    )
                )
            elif len(words) and evidence.short_items_verbatim:
                ids_by_hash = self._short_items.setdefault(len(words), {})
                ids_by_hash.setdefault(ngram_hashes(words, len(words))[0], []).append(
                    item_id
                )
        self._words = np.concatenate(
            [np.empty(0, np.uint64), *(item.words for item in self._items)]
        )
        self._bounds = np.cumsum([0, *(len(item.words) for item in self._items)])
        self._slacks, self._spans = (
            np.array([(item.slack, item.span) for item in self._items], int)
            .reshape(-1, 2)
            .T
        )
        self._probes = ProbeIndex(self._words, self._bounds, space)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        results = []
        for chunk in in_chunks(texts):
            words, offsets = self._scanner.words(chunk)
            best_matches: list[dict] = [{} for _ in chunk]
            for position, item_id, scores in chain(
                self._matches(words, offsets), self._short_matches(words, offsets)
            ):
                doc_matches = best_matches[offsets.searchsorted(position, "right") - 1]
                doc_matches[item_id] = max(scores, doc_matches.get(item_id, ()))
            results += [
                [
                    (item_id, cosine, *scores)
                    for item_id, (*scores, cosine) in by_item.items()
                ]
                for by_item in best_matches
            ]
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def check(
        self, item: _BenchmarkItem, span: np.ndarray
    ) -> tuple[float, float, bool] | None:
        """Return ``(subsequence, coverage, has_answer)`` if the span matches the item, otherwise ``None``."""
        criteria = self._evidence
        item_length = len(item.words)
        item_words = item.words.tolist()
        span_words = span.tolist()
        vocabulary = set(span_words)
        is_present = [word in vocabulary for word in item_words]
        if sum(is_present) < criteria.min_words:
            return None
        weights = self._space.weights(item.words)
        coverage = float(weights[is_present].sum() / weights.sum())
        is_quoted = sum(is_present) >= criteria.min_run and _has_common_ngram(
            item.words, span, criteria.min_run
        )
        if coverage < criteria.min_coverage and not is_quoted:
            return None
        lcs_length = longest_common_subsequence(item_words, span_words)
        has_answer = _has_common_ngram(item.answer, span, len(item.answer))
        min_ratio = (
            criteria.min_subsequence_with_answer
            if has_answer
            else criteria.min_subsequence
        )
        if (
            is_quoted
            or lcs_length >= criteria.min_words
            and lcs_length / item_length >= min_ratio
        ):
            return lcs_length / item_length, coverage, has_answer
        return None

    def _matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int | None, tuple]]:
        """Yield ``(position, item_id, (subsequence, coverage, has_answer, cosine))`` for each matching span."""
        item_indices, starts, ends, cosines = self._candidates(words, offsets)
        for candidate in self._plausible(words, item_indices, starts, ends):
            item = self._items[item_indices[candidate]]
            span = words[starts[candidate] : ends[candidate]]
            if (scores := self.check(item, span)) and self._is_compact(item, span):
                yield starts[candidate], item.item_id, (
                    *scores,
                    round(float(cosines[candidate]), 3),
                )

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the item indices, starts, ends and best cosines of spans containing a window similar to a probe."""
        batches = [(*np.empty((3, 0), int), np.empty(0))]
        for windows, probes, cosines in self._probes.close_pairs(
            words, offsets, self._evidence.min_cosine
        ):
            doc_indices = offsets.searchsorted(windows, "right") - 1
            item_indices = self._bounds.searchsorted(probes, "right") - 1
            # Estimate where the item starts in the document by aligning the probe with the window.
            item_starts = (
                windows - offsets[doc_indices] - (probes - self._bounds[item_indices])
            )
            slacks = self._slacks[item_indices]
            starts = (
                offsets[doc_indices] + np.maximum(item_starts // slacks - 1, 0) * slacks
            )
            batches.append(
                (
                    item_indices,
                    starts,
                    np.minimum(
                        starts + self._spans[item_indices], offsets[doc_indices + 1]
                    ),
                    cosines,
                )
            )
            if len(batches) > 64:
                batches = [_best_match_per_span(batches)]
        return _best_match_per_span(batches)

    def _plausible(
        self,
        words: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[int]:
        """Prefilter to candidates that contain, in any order, enough of the item's words or a long enough run of them."""
        criteria = self._evidence
        hash_mask = np.uint64(0xFFFFFFFF << 32)
        sorted_keys = np.sort(
            words & hash_mask | np.arange(len(words), dtype=np.uint64)
        )
        for candidates, word_indices in expand_ranges_in_chunks(
            self._bounds[item_indices], self._bounds[item_indices + 1], _WORD_BATCH_SIZE
        ):
            start_keys, end_keys = (
                self._words[word_indices] & hash_mask
                | bounds[candidates].astype(np.uint64)
                for bounds in (starts, ends)
            )
            next_keys = sorted_keys.take(
                sorted_keys.searchsorted(start_keys), mode="clip"
            )
            is_present = (start_keys <= next_keys) & (next_keys < end_keys)
            weights = self._space.weights(self._words[word_indices])
            positions = np.arange(len(is_present))
            group_ids = candidates - candidates[0]
            run_lengths = positions - np.maximum.accumulate(
                np.where(is_present, -1, positions)
            )
            meets_coverage = (
                np.bincount(group_ids, weights * (is_present - criteria.min_coverage))
                >= -1e-3
            )
            yield from candidates[0] + np.flatnonzero(
                meets_coverage
                | (np.bincount(group_ids, run_lengths >= criteria.min_run) > 0)
            )

    def _short_matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int | None, tuple]]:
        """Yield exact occurrences of items too short for retrieval, in the same format as ``_matches``."""
        for length, ids_by_hash in self._short_items.items():
            hashes = ngram_hashes(words, length)
            for position in np.flatnonzero(np.isin(hashes, list(ids_by_hash))):
                if (
                    position + length
                    <= offsets[offsets.searchsorted(position, "right")]
                ):
                    yield from (
                        (position, item_id, (1.0, 1.0, False, 1.0))
                        for item_id in ids_by_hash[hashes[position]]
                    )

    def _word_lists(self, texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        for words, offsets in map(self._scanner.words, in_chunks(texts)):
            yield from np.split(words, offsets[1:-1])

    def _is_compact(self, item: _BenchmarkItem, span: np.ndarray) -> bool:
        """Return whether some slice of the span, at most ``item.room`` words long, matches the item on its own."""
        item_vocabulary = set(item.words.tolist() + item.answer.tolist())
        starts = (
            position
            for position, word in enumerate(span.tolist())
            if word in item_vocabulary
        )
        return any(
            self.check(item, span[start : start + item.room]) for start in starts
        )


def _word_count(text: ColumnOrName) -> Column:
    def count_words(texts: pa.Array) -> pa.Array:
        tokenizer = WordTokenizer()
        return pa.array(
            np.concatenate(
                [np.diff(tokenizer.words(chunk)[1]) for chunk in in_chunks(texts)]
            )
        )

    return make_arrow_udf(count_words, "long")(null_to_empty(text))


def _best_match_per_span(
    batches: Sequence[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    item_indices, starts, _, cosines = columns = list(
        map(np.concatenate, zip(*batches))
    )
    order = np.argsort(-cosines)
    best_indices = order[
        np.unique((item_indices << 32 | starts)[order], return_index=True)[1]
    ]
    return tuple(values[best_indices] for values in columns)


def _build_search_column(
    items_df: DataFrame, space: LatentSpace, evidence: MatchCriteria
) -> Column:
    """Build the matches column for ``text``. Items are broadcast as raw text, and each task indexes them once."""
    get_index_args = broadcast_object(
        items_df.sparkSession, (items_df.toArrow(), space, evidence)
    )

    def search_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(BenchmarkIndex(*get_index_args()).search, batches)

    return make_arrow_udf(search_partition, _MATCHES_SCHEMA)("text")


def _with_materialized_matches(
    work_df: DataFrame, search_cols: Iterable[Column]
) -> DataFrame:
    """Add the combined ``matches`` of all searches. Each runs as a separate job, so a task holds one block at a time."""
    texts_df = work_df.select("text")
    digest = F.sha2("text", 256).alias("digest")

    def materialize_hits(search_col: Column) -> DataFrame:
        hits_df = texts_df.withColumn("found", search_col).where("size(found) > 0")
        return materialize(hits_df.select(digest, "found").dropDuplicates(["digest"]))

    hits_by_digest = reduce(
        DataFrame.union, map(materialize_hits, search_cols)
    ).groupBy("digest")
    matches_df = materialize(
        hits_by_digest.agg(F.flatten(F.collect_list("found")).alias("matches"))
    )
    row_bytes = 128 + 64 * F.size("matches")
    joined_df = size_aware_join(
        work_df.select("*", digest),
        matches_df,
        "digest",
        spread_by=hashable_columns(work_df),
        row_bytes=row_bytes,
    )
    return joined_df.withColumn(
        "matches", F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
    )


def _has_common_ngram(first: np.ndarray, second: np.ndarray, length: int) -> bool:
    return not set(ngram_hashes(first, length).tolist()).isdisjoint(
        ngram_hashes(second, length).tolist()
    )
