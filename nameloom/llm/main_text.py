"""Main-text extraction from web pages using a conditional random field (CRF) over their leaf blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.python import make_arrow_udf, register_pickle_by_value
from nameloom.llm.crf import LabelledSequence, CrfModel, fit_crf
from nameloom.llm.frames import (
    ColumnOrName,
    hash_sample,
    isolate_columns,
    null_to_empty,
    restore,
)
from nameloom.llm.html_blocks import JOINT_KINDS, Block, extract_leaf_blocks
from nameloom.llm.words import iter_texts
from nameloom.sources.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_SEPARATOR = "\n\n"

_BLOCKS_PER_SEQUENCE = 64
# Feature prefixes for elements whose class or id could indicate either boilerplate or content.
_AMBIGUOUS_FEATURES = ("hint", "chapter")
_SEQUENCES_SCHEMA = "features array<string>, joints array<long>, labels array<boolean>"


def extract_main_text(
    pages: DataFrame, model: CrfModel, html: ColumnOrName = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks that the model labels as content, in order and separated by blank lines.

    Each page is decoded as a single sequence. Null or empty HTML and pages without content produce an empty
    string, and blocks whose two labels tie are excluded. Duplicate rows are preserved, and empty input gives
    empty output. An existing ``text`` column is overwritten; all other columns are preserved.
    """

    def extract(page: str) -> str:
        blocks = extract_leaf_blocks(page)
        return _join_content_blocks(
            blocks,
            model.decode(
                [block.features for block in blocks], [block.joint for block in blocks]
            ),
        )

    extract_udf = make_arrow_udf(
        lambda batch: pa.array(map(extract, iter_texts(batch)), pa.string()), "string"
    )
    return restore(
        isolate_columns(pages, html=null_to_empty(html)),
        pages,
        {"text": extract_udf("html")},
    )


def fit_extractor(
    labelled_pages: DataFrame,
    html: ColumnOrName = "html",
    main_text: ColumnOrName = "main_text",
    max_sequences: int = 3_000,
) -> CrfModel:
    """Train the extractor on pages with a known ``main_text``, in the output format of ``extract_main_text``.

    Pages are parsed and labelled on the cluster, then split into sequences of up to 64 blocks. The model is
    fitted to a sample of at most ``max_sequences`` distinct sequences. Rows with null HTML or null main text
    are skipped. If there are no labelled blocks, the resulting model predicts no content.
    """
    pages = (
        labelled_pages.where(F.isnotnull(main_text))
        .select(null_to_empty(html), null_to_empty(main_text))
        .toDF("html", "text")
    )
    sequences_df = materialize(
        pages.mapInArrow(_build_labelled_sequences, _SEQUENCES_SCHEMA).distinct()
    )
    sample = (
        hash_sample(sequences_df, max_sequences, *sequences_df.columns)
        .orderBy(F.xxhash64(*sequences_df.columns))
        .take(max_sequences)
    )
    sequences = [
        LabelledSequence(
            [names.split("\t") for names in row.features], row.joints, row.labels
        )
        for row in sample
    ]
    return fit_crf(sequences, JOINT_KINDS)


def label_by_markup(
    pages: DataFrame, html: ColumnOrName = "html", sample_pages: int = 500
) -> DataFrame:
    """Derive labelled pages (``html``, ``main_text``) from the semantic markup of about ``sample_pages`` pages.

    A page qualifies if its headline is inside an ``article`` element that contains no ambiguous class or id.
    Its main text is that article, excluding any parts marked up as non-content.
    """
    sample = hash_sample(
        pages.select(null_to_empty(html).alias("html")), sample_pages, "html"
    ).distinct()
    article_udf = make_arrow_udf(
        lambda batch: pa.array(
            map(_extract_marked_article, iter_texts(batch)), pa.string()
        ),
        "string",
    )
    return sample.withColumn("main_text", article_udf("html")).where(
        "main_text IS NOT NULL"
    )


def _extract_marked_article(page: str) -> str | None:
    blocks = extract_leaf_blocks(page)
    features = [set(block.features) for block in blocks]
    if not any(
        {"in:article", "place:headline in story"} <= names for names in features
    ):
        return None
    if any(
        "in:article" in names
        and any(name.startswith(_AMBIGUOUS_FEATURES) for name in names)
        for names in features
    ):
        return None
    excluded_features = {
        "furniture",
        "in:inner article",
        "place:before outside",
        "place:after outside",
    }
    return _join_content_blocks(
        blocks,
        ["in:article" in names and not names & excluded_features for names in features],
    )


def _join_content_blocks(blocks: Sequence[Block], labels: Sequence[bool]) -> str:
    return BLOCK_SEPARATOR.join(block.text for block in compress(blocks, labels))


def _build_labelled_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, text in zip(iter_texts(batch["html"]), iter_texts(batch["text"])):
            blocks = extract_leaf_blocks(page)
            matcher = SequenceMatcher(
                None, [block.text for block in blocks], text.split(BLOCK_SEPARATOR)
            )
            labels = [False] * len(blocks)
            for start, _, size in matcher.get_matching_blocks():
                labels[start : start + size] = [True] * size
            spans = [
                slice(start, start + _BLOCKS_PER_SEQUENCE)
                for start in range(0, len(blocks), _BLOCKS_PER_SEQUENCE)
            ]
            if spans:
                yield pa.record_batch(
                    {
                        "features": [
                            [
                                "\t".join(sorted(block.features))
                                for block in blocks[span]
                            ]
                            for span in spans
                        ],
                        "joints": [
                            [block.joint for block in blocks[span]] for span in spans
                        ],
                        "labels": [labels[span] for span in spans],
                    }
                )
