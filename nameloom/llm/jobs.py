"""Jobs that apply the corpus operators to whole tables. Each takes a SparkSession and the input table directory."""

from __future__ import annotations

import logging
import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nameloom.llm import archiving, bpe, language, mixing
from nameloom.llm.addresses import url_host, url_path
from nameloom.llm.boilerplate import remove_boilerplate
from nameloom.llm.decontamination import find_benchmark_items
from nameloom.llm.exact_copies import mark_exact_duplicates
from nameloom.llm.hard_negatives import mine_hard_negatives
from nameloom.llm.main_text import extract_main_text, fit_extractor, label_by_markup
from nameloom.llm.near_copies import jaccard_join
from nameloom.llm.page_layouts import generate_synthetic_pages
from nameloom.llm.periodic_runs import find_periodic_runs, most_repetitive_run
from nameloom.llm.pseudonyms import pseudonymize
from nameloom.llm.reputation import ALLOW, BLOCK, Rule, filter_urls
from nameloom.llm.tables import read_table
from nameloom.llm.topics import assign_topics
from nameloom.llm.warc_source import write_warc
from nameloom.operators.joins import size_aware_join
from nameloom.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.nameloom.pseudonyms.secret"
_DEMO_KEY = "a public key that is only fit for trials"

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

MIX_TARGETS = {
    "topic": mixing.Tempered(0.9),
    "lang": mixing.Tempered(0.7),
    "source": mixing.Tempered(0.5),
}

VOCABULARY_FILE = "byte_bpe_50k.json"


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret configured under ``SECRET_CONFIG_KEY``."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, _DEMO_KEY)
    if secret == _DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    pseudonymized = pseudonymize(
        read_table(spark, sf_dir, "documents"), secret.encode()
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pseudonyms").alias("replaced_values"), "pseudonyms"
    )


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and page, using a model trained on the documents' language tags.

    For pages, the host and suffix come from the URL and the declared language from the markup. For documents,
    ``source`` is the host and ``lang`` is the declared language. Each row has either a ``doc_id`` or a ``page_id``.
    """
    documents = read_table(spark, sf_dir, "documents")
    pages = read_table(spark, sf_dir, "pages")
    model = language.fit_language_id_model(documents)
    document_languages = language.identify_languages(
        documents, model, "text", "source", "lang"
    )
    page_languages = language.identify_languages(
        pages,
        model,
        language.extract_prose("html"),
        url_host("url"),
        language.extract_declared_language("html"),
    )
    combined = document_languages.unionByName(page_languages, allowMissingColumns=True)
    return combined.select("doc_id", "page_id", "language", "confidence", "kept")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_duplicates(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide whether to fetch each page's URL, using ``URL_RULES`` and falling back to host reputation.

    A page counts as labelled if its path ends in the id of a labelled document, and as bad if that
    document is toxic or of low quality.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(?:/|\.html)?$", 1).try_cast(
        "long"
    )
    labels = read_table(spark, sf_dir, "labels")
    page_labels = size_aware_join(
        pages.withColumn("doc_id", doc_id),
        labels,
        "doc_id",
        spread_by=["page_id"],
        how="inner",
    )
    return filter_urls(
        pages, page_labels, URL_RULES, bad=F.expr("quality = 0 OR toxic = 1")
    ).drop("url")


def archived_pages(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Append all pages to the WARC archives in ``target``, then read the archives back and return their index."""
    target = target or new_scratch_path(spark, "archives")
    captured_at = datetime.now(UTC).replace(microsecond=0)
    write_warc(
        archiving.build_warc_records(read_table(spark, sf_dir, "pages"), captured_at),
        target,
    )
    return archiving.read_archive_index(spark, target)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the boilerplate lines that occur frequently within its source."""
    return remove_boilerplate(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", "removed_lines"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or paraphrased."""
    flagged = find_benchmark_items(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "matches")


def page_texts(
    spark: SparkSession, sf_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of each page.

    The model is trained on pages whose markup identifies the article, on synthetic pages that render the same
    text in many other layouts, and on any ``labelled`` pages.
    """
    pages = read_table(spark, sf_dir, "pages")
    examples = label_by_markup(pages).unionByName(generate_synthetic_pages(pages))
    model = fit_extractor(
        examples
        if labelled is None
        else examples.unionByName(labelled.select(*examples.columns))
    )
    extracted = extract_main_text(pages, model)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability under ``draw_mix`` and whether it was sampled."""
    mixed = draw_mix(read_table(spark, sf_dir, "documents"), keep_texts=False)
    return mixed.select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "sampled"
    )


def draw_mix(documents: DataFrame, keep_texts: bool = True) -> DataFrame:
    """Sample half of ``documents`` by word count so that sources, languages and learned topics meet ``MIX_TARGETS``.

    If ``keep_texts`` is False, ``text`` is dropped and the rest is materialized, so words are counted only once.
    """
    # Count words before joining the topics, so the text is only shuffled when the caller needs it.
    with_counts = documents.withColumns(
        {"topic": F.lit(None), "tokens": mixing.word_count("text")}
    )
    with_topics = assign_topics(with_counts, within="lang")
    return mixing.mix_to_targets(
        with_topics if keep_texts else materialize(with_topics.drop("text")),
        MIX_TARGETS,
        "tokens",
    )


def tokenized_documents(
    spark: SparkSession, sf_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Encode each document as byte-level BPE token ids. Defaults to the vocabulary in ``TOKENIZER_DIR``."""
    documents = read_table(spark, sf_dir, "documents")
    return bpe.encode(documents, _load_vocabulary(vocabulary_file)).select(
        "doc_id", "token_ids"
    )


def token_digests(
    spark: SparkSession, sf_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, sf_dir, "documents")
    return bpe.encode(
        documents, _load_vocabulary(vocabulary_file), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repetition_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's number of periodic runs and its most repetitive run."""
    return summarize_runs(read_table(spark, sf_dir, "documents"))


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Return the run count, most repetitive run, and digests of all runs and of the collapsed text per ``doc_id``."""
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        find_periodic_runs(documents)
        .withColumn("most", most_repetitive_run("runs"))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "most.*",
            "1000 * most.length div most.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def training_triples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use every hundredth embedding as an anchor and return its nearest positives and their hard negatives."""
    return mine_triples(read_table(spark, sf_dir, "embeddings"))


def mine_triples(embeddings: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Mine hard negatives from all rows, using those whose ``vec_id`` is divisible by ``anchor_every`` as anchors."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % anchor_every == 0)


def _load_vocabulary(path: str | None) -> bpe.Vocabulary:
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return (
        bpe.Vocabulary.from_rank_file(file)
        if file.suffix == ".tiktoken"
        else bpe.Vocabulary.from_file(file)
    )


JOBS = {
    job.__name__: job
    for job in (
        pseudonymized_documents,
        identified_languages,
        exact_duplicates,
        url_verdicts,
        archived_pages,
        documents_without_boilerplate,
        near_duplicate_classes,
        benchmark_contamination,
        page_texts,
        training_mix,
        tokenized_documents,
        token_digests,
        repetition_report,
        training_triples,
    )
}
