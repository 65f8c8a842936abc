"""Language identification by Bayesian fusion of the text, declared language, domain suffix and host.

    posterior ∝ P(text | language) · P(declared | language) · P(suffix | language) · P(language | host)

The text likelihood dominates for long texts. The other signals disambiguate short or ambiguous ones.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.functions.python import (
    make_arrow_udf,
    broadcast_object,
    register_pickle_by_value,
)
from nameloom.llm.addresses import host_suffix, registered_domain
from nameloom.llm.frames import (
    ColumnOrName,
    hashable_columns,
    isolate_columns,
    null_to_empty,
    restore,
)
from nameloom.llm.html_blocks import replace_oversized_charrefs
from nameloom.llm.totals import sum_over_partitions
from nameloom.llm.words import (
    SINGLE_CHAR_WORD_FLAG,
    WordTokenizer,
    iter_texts,
    in_chunks,
)
from nameloom.operators.joins import size_aware_join
from nameloom.sources.scratch import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Country-code TLDs whose sites are mostly written in one language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Trigrams are hashed into 2^16 buckets per language, or fewer if the model would otherwise exceed 2^24 parameters.
_BUCKET_BITS, _MODEL_BITS = 16, 24
# Weight of the uniform component mixed into each distribution, so no trigram or host gives a language zero probability.
_UNIFORM_PRIOR_WEIGHT = 0.01
_NON_PROSE_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style)[\s>].*?(?:</\1\s*>|\Z)
    | <(nav|aside|footer)[\s>](?:[^<]|<(?!/?\2[\s>]))*+</\2\s*>
    | <[a-z/!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)


@dataclass(frozen=True)
class LanguageIdModel:
    """Naive Bayes over hashed character trigrams: one row of ``log_probabilities`` per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        """The known languages, followed by a catch-all class with a uniform trigram distribution."""
        return (*self.languages, UNDETERMINED)

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-class log-likelihoods, shifted so the maximum is 0, or null if it has no letters."""
        tokenizer = WordTokenizer(digits=False)
        scores = []
        letter_counts = []
        num_buckets = self.log_probabilities.shape[1]
        for chunk in in_chunks(texts):
            trigrams, lengths = _hash_trigrams(tokenizer, chunk, num_buckets)
            offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
            sums = np.zeros((len(chunk), len(self.classes)))
            for class_index, log_probs in enumerate(self.log_probabilities):
                sums[lengths > 0, class_index] = np.add.reduceat(
                    log_probs.take(trigrams), offsets
                )
            sums[:, -1] = -math.log(num_buckets) * lengths
            # Each letter appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
            scores.append((sums - sums.max(axis=1, keepdims=True)) / 3)
            letter_counts.append(lengths)
        return pa.array(
            list(np.vstack(scores)),
            pa.list_(pa.float64()),
            mask=np.concatenate(letter_counts) == 0,
        )


def fit_language_id_model(
    labelled_df: DataFrame,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
    texts_per_language: int = 5_000,
    min_texts: int = 20,
) -> LanguageIdModel:
    """Fit the model by counting trigrams in a sample of about ``texts_per_language`` full texts per language.

    A tag becomes a class if it has at least ``min_texts`` texts or 1% of all texts. Rarer tags are ignored as label
    noise, so tag cardinality can be arbitrarily high. Rows with a null or empty text or language are dropped.
    Empty input produces a model with no languages.
    """
    examples = labelled_df.select(
        _primary_subtag(language).alias("language"), null_to_empty(text).alias("text")
    )
    examples = examples.where(
        (examples.language != UNDETERMINED) & (examples.text != "")
    )
    tag_counts = materialize(
        examples.groupBy("language").agg(F.count("*").alias("texts"))
    )
    min_count = min(
        min_texts, (tag_counts.select(F.sum("texts")).first()[0] or 0) / 100
    )
    class_sizes = dict(
        sorted(tag_counts.where(tag_counts.texts >= min_count).collect())
    )
    num_buckets = 1 << min(_BUCKET_BITS, _MODEL_BITS - len(class_sizes).bit_length())
    if not class_sizes:
        return LanguageIdModel((), np.empty((0, num_buckets), np.float32))
    sample = examples.select(
        (F.array_position(F.lit(list(class_sizes)), examples.language) - 1).alias(
            "label"
        ),
        "text",
    ).where(
        F.pmod(
            F.xxhash64("text"), F.get(F.lit(list(class_sizes.values())), F.col("label"))
        )
        < texts_per_language
    )
    shape = (len(class_sizes), num_buckets)
    counts = sum_over_partitions(sample, partial(_count_trigrams, shape=shape), shape)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageIdModel(
        tuple(class_sizes),
        np.log(
            (1 - _UNIFORM_PRIOR_WEIGHT) * frequencies
            + _UNIFORM_PRIOR_WEIGHT / num_buckets
        ).astype(np.float32),
    )


def identify_languages(
    df: DataFrame,
    model: LanguageIdModel,
    text: ColumnOrName = "text",
    host: ColumnOrName | None = None,
    declared: ColumnOrName | None = None,
    *,
    declared_odds: float = 20.0,
    suffix_odds: float = 5.0,
    smoothing: float = 10.0,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Add each row's most probable ``language``, its posterior as ``confidence``, and a ``kept`` flag.

    A ``declared`` tag such as ``en-GB`` multiplies its language's odds by ``declared_odds``, and a country-code
    TLD by ``suffix_odds``. The prior is a leave-one-out estimate from the host's other rows. It is smoothed
    hierarchically with a pseudo-count of ``smoothing`` rows: the host towards the rest of its registered domain,
    the domain towards the rest of its suffix, and the suffix towards the rest of the corpus. Texts are scored
    twice, once for the priors and once for the prediction, which is cheaper than materializing or shuffling them.

    A row is kept if its language is known to the model and its confidence is at least ``min_confidence``. Text that
    matches no known language is ``und``. Null, empty and letterless texts are ``und`` with confidence 0. A null tag
    is ignored, and rows with a null host are grouped as one host. Duplicate rows are all counted. Ties are broken
    alphabetically by language. Texts are not truncated, and empty input produces empty output. Input columns with
    the same names as the three output columns are overwritten, and all others are preserved.
    """
    classes = model.classes
    input_df = isolate_columns(
        df,
        text=null_to_empty(text),
        host=null_to_empty(F.lit(None) if host is None else host),
        declared=_primary_subtag(F.lit(None) if declared is None else declared),
    )
    get_model = broadcast_object(df.sparkSession, model)
    score_udf = make_arrow_udf(
        lambda texts: get_model().log_likelihoods(texts), "array<double>"
    )

    def with_votes(texts_df: DataFrame) -> DataFrame:
        scored = texts_df.withColumn("scores", score_udf("text")).withColumn(
            "likelihoods", F.transform("scores", F.exp)
        )
        return scored.withColumn("votes", _normalize_weights("likelihoods"))

    priors = materialize(_compute_host_priors(with_votes(input_df), classes, smoothing))
    row_bytes = _estimate_row_bytes("host", classes)
    predictions = with_votes(
        size_aware_join(
            input_df,
            priors,
            "host",
            spread_by=hashable_columns(input_df),
            row_bytes=row_bytes,
        )
    )
    declared_class = F.when(F.col("declared").isin(*classes), F.col("declared")).when(
        F.isnotnull("declared"), UNDETERMINED
    )

    def combine_evidence(likelihood: Column, class_index: Column) -> Column:
        class_name = F.lit(list(classes))[class_index]
        prior = (1 - _UNIFORM_PRIOR_WEIGHT) * F.col("prior")[
            class_index
        ] + _UNIFORM_PRIOR_WEIGHT / len(classes)
        tag_factor = F.when(class_name == declared_class, declared_odds).otherwise(1.0)
        return (
            likelihood
            * prior
            * tag_factor
            * F.when(class_name == F.col("suffix_language"), suffix_odds).otherwise(1.0)
        )

    top_class = F.element_at(
        F.lit(list(classes)),
        F.array_position("posterior", F.array_max("posterior")).cast("int"),
    )
    predictions = (
        predictions.withColumn("others", _subtract_clipped("host_votes", "votes"))
        .withColumn("prior", _normalize_weights("others"))
        .withColumn("fused", F.transform("likelihoods", combine_evidence))
        .withColumn("posterior", _normalize_weights("fused"))
        .withColumn("language", F.coalesce(top_class, F.lit(UNDETERMINED)))
        .withColumn("confidence", F.coalesce(F.array_max("posterior"), F.lit(0.0)))
    )
    is_kept = (predictions.language != UNDETERMINED) & (
        predictions.confidence >= min_confidence
    )
    return restore(
        predictions,
        df,
        {"language": "language", "confidence": "confidence", "kept": is_kept},
    )


def extract_declared_language(page: ColumnOrName) -> Column:
    """Extract the ``html`` element's language tag, falling back to the Content-Language meta tag, or null."""
    tag_regex = r"""\s*=\s*["']?\s*([a-z][\w-]*)"""
    patterns = (
        rf"(?i)<html\b[^<>]*?[\s:]lang{tag_regex}",
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{tag_regex}",
    )
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(null_to_empty(page), pattern, 1), F.lit(""))
            for pattern in patterns
        )
    )


def extract_prose(page: ColumnOrName) -> Column:
    """Strip markup, scripts, menus and footers from a page. Approximate, but sufficient for language identification."""

    def strip_markup(pages):
        stripped = (
            replace_oversized_charrefs(_NON_PROSE_PATTERN.sub(" ", text))
            for text in iter_texts(pages)
        )
        return pa.array(map(html.unescape, stripped), pa.string())

    return F.arrow_udf(strip_markup, "string")(null_to_empty(page))


def _compute_host_priors(
    votes_df: DataFrame, classes: Sequence[str], smoothing: float
) -> DataFrame:
    """Compute ``host_votes``, smoothed with pseudo-counts from parent levels, and ``suffix_language`` per ``host``."""
    vote_sums = F.array(
        *(F.sum(F.col("votes")[class_index]) for class_index in range(len(classes)))
    )
    hosts = materialize(
        votes_df.where("votes IS NOT NULL")
        .groupBy("host")
        .agg(vote_sums.alias("votes"))
        .withColumns(
            {"domain": registered_domain("host"), "suffix": host_suffix("host")}
        )
    )
    corpus_votes = [votes or 0.0 for votes in hosts.select(vote_sums).first()[0]]
    priors = hosts.withColumns(
        {
            "corpus_votes": F.lit(corpus_votes),
            "pseudo_votes": F.lit([1.0] * len(classes)),
        }
    )
    for level in ("domain", "suffix"):
        level_votes = materialize(
            hosts.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        )
        row_bytes = _estimate_row_bytes(level, classes)
        priors = size_aware_join(
            priors,
            level_votes,
            level,
            spread_by=["host"],
            row_bytes=row_bytes,
            counted=hosts,
        )
    # Subtract the child level's votes from its parent's before smoothing, to avoid double counting.
    for parent, child in (
        ("corpus_votes", "suffix_votes"),
        ("suffix_votes", "domain_votes"),
        ("domain_votes", "votes"),
    ):
        priors = priors.withColumn(
            "rest",
            F.zip_with(
                _subtract_clipped(parent, child), "pseudo_votes", lambda a, b: a + b
            ),
        )
        priors = priors.withColumn(
            "pseudo_votes", _normalize_weights("rest", smoothing)
        )
    entries = [
        part
        for language, codes in COUNTRY_SUFFIXES.items()
        for code in codes
        for part in (code, language)
    ]
    language_by_tld = F.create_map(*map(F.lit, entries))
    return priors.select(
        "host",
        F.zip_with(
            "votes", "pseudo_votes", lambda observed, pseudo: observed + pseudo
        ).alias("host_votes"),
        F.try_element_at(language_by_tld, F.substring_index("suffix", ".", -1)).alias(
            "suffix_language"
        ),
    )


def _estimate_row_bytes(key_col: str, classes: Sequence[str]) -> Column:
    return F.octet_length(key_col) + 8 * len(classes) + 64


def _normalize_weights(weights_col: str, scale: float = 1.0) -> Column:
    """Normalize an array column so that its elements sum to ``scale``."""
    return F.aggregate(
        weights_col,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(weights_col, lambda x: x * scale / total),
    )


def _subtract_clipped(left_col: str, right_col: str) -> Column:
    return F.zip_with(left_col, right_col, lambda a, b: F.greatest(a - b, F.lit(0.0)))


def _primary_subtag(tag: ColumnOrName) -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(null_to_empty(tag), r"^\s*([A-Za-z]+)", 1)), F.lit("")
    )


def _hash_trigrams(
    tokenizer: WordTokenizer, texts: Sequence[str], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and the number of letters in each text."""
    chars, offsets = tokenizer.characters(texts)
    center = chars[1:-1]
    # Scripts in which one character is a whole word have too many trigrams to learn, so hash those as unigrams.
    context = (
        chars[:-2] * np.uint32(0x85EBCA6B) + chars[2:] * np.uint32(0xC2B2AE35)
    ) * (center < SINGLE_CHAR_WORD_FLAG)
    hashed = ((context + center) * np.uint32(0x9E3779B1)) >> np.uint32(
        33 - num_buckets.bit_length()
    )
    letter_indices = np.flatnonzero(center != 0)
    return hashed.take(letter_indices).astype(np.intp), np.diff(
        np.searchsorted(letter_indices, offsets)
    )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    tokenizer = WordTokenizer(digits=False)
    counts = np.zeros(shape)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            for chunk in in_chunks(batch["text"].filter(labels == label)):
                counts[label] += np.bincount(
                    _hash_trigrams(tokenizer, chunk, shape[1])[0], minlength=shape[1]
                )
    return counts
