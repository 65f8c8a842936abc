"""Build and query the label dictionary, which maps label hashes to their text.

The dictionary is keyed by the 32-byte binary hash and may be far larger than the tables joined to it, so joins
convert the other side's key and never use a broadcast hint on the dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions import abi
from nameloom.functions.hashing import hash_to_bytes, labelhash
from nameloom.functions.packing import unpacked_column_sql
from nameloom.operators.joins import lookup_join, bloom_prefilter
from nameloom.protocol import ADDR_REVERSE_NODE, CONTROLLER_KINDS

LABEL_SOURCE_KINDS = (*CONTROLLER_KINDS, "name_changed", "name_wrapped", "new_owner")


def build_label_dictionary(preimages: DataFrame) -> DataFrame:
    """Return one row per well-formed hash with non-empty text: the binary ``labelhash`` and its minimum ``label``."""
    return (
        preimages.where("text != ''")
        .select(hash_to_bytes("hashed").alias("labelhash"), "text")
        .where("labelhash IS NOT NULL")
        .groupBy("labelhash")
        .agg(F.min("text").alias("label"))
    )


def with_label(
    df: DataFrame, dictionary: DataFrame, output_col: str, unique: bool = False
) -> DataFrame:
    """Add the dictionary's label for each row's hex or packed ``labelhash`` as ``output_col``; null if unknown.

    If the hashes are ``unique`` there is no skew, and the join can reuse the dictionary's partitioning. Otherwise
    null hashes are replaced with a short, non-matching digest of the first column to avoid null-key skew.
    """
    fallback_key = F.lit(None) if unique else F.unhex(F.hex(F.xxhash64(df.columns[0])))
    keyed_df = df.withColumn(
        "_hash",
        F.coalesce(hash_to_bytes(unpacked_column_sql(df, "labelhash")), fallback_key),
    )
    labels = dictionary.selectExpr("labelhash AS _hash", f"label AS {output_col}")
    return (
        keyed_df.join(labels, "_hash", "left")
        if unique
        else lookup_join(keyed_df, labels, "_hash")
    ).drop("_hash")


def prefilter_dictionary(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Bloom-filter the dictionary scan to the ``labelhash`` values in a materialized ``df``, plus false positives."""
    hashes = df.where("labelhash IS NOT NULL").select(
        hash_to_bytes(unpacked_column_sql(df, "labelhash")).alias("labelhash")
    )
    return bloom_prefilter(dictionary, hashes, "labelhash")


def labels_in_use(new_owners: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return every label hash in the name tree with its ``node_count`` and, if known, its ``label``."""
    node_counts = (
        new_owners.where("node IS NOT NULL AND label IS NOT NULL")
        .groupBy(F.col("label").alias("labelhash"))
        .agg(F.count_distinct("node").alias("node_count"))
    )
    return with_label(node_counts, dictionary, "label", unique=True)


def filter_unknown_labels(used_labels: DataFrame) -> DataFrame:
    """Return the ``labels_in_use`` rows whose label is unknown."""
    return used_labels.where("label IS NULL").drop("label")


def hash_wordlist(wordlist: DataFrame) -> DataFrame:
    """Return each distinct, non-empty ``name`` in a word list as ``label``, with its ``labelhash``."""
    words = wordlist.where("name != ''").selectExpr("name AS label").distinct()
    return words.withColumn("labelhash", labelhash("label"))


def recover_labels(used_labels: DataFrame, wordlist: DataFrame) -> DataFrame:
    """Return the unknown ``labels_in_use`` rows whose hash matches a word in the word list."""
    matches = filter_unknown_labels(used_labels).join(
        hash_wordlist(wordlist), "labelhash"
    )
    return matches.select("labelhash", "label", "node_count")


def fill_unknown_labels(used_labels: DataFrame, wordlist: DataFrame) -> DataFrame:
    """Fill null labels in the ``labels_in_use`` rows with matches from the word list."""
    words = hash_wordlist(wordlist).withColumnRenamed("label", "word")
    return (
        used_labels.join(words, "labelhash", "left")
        .withColumn("label", F.coalesce("label", "word"))
        .drop("word")
    )


def extract_event_labels(events: DataFrame) -> DataFrame:
    """Extract a word list of the plaintext labels found in events.

    Controller events contain the purchased label, claimed names are split into labels, a wrapped name starts
    with its length-prefixed label, and the label of a reverse node is normally its owner's address.
    """
    wire_label_sql = "substring(wire_name, 5, 2 * cast(conv(substring(wire_name, 3, 2), 16, 10) AS int))"
    labels_sql = f"""
        CASE
            WHEN kind = 'name_changed' THEN split(name, '[.]')
            WHEN kind = 'name_wrapped' THEN array({abi.text(wire_label_sql)})
            WHEN kind = 'new_owner' AND node = '{ADDR_REVERSE_NODE}' THEN array(substring(owner, 3))
            ELSE array(name)
        END"""
    return events.selectExpr(f"explode({labels_sql}) AS name")


def audit_preimages(preimages: DataFrame) -> DataFrame:
    """Return the distinct invalid preimages, each with its first failed check and its row count."""
    problem = (
        F.when(F.isnull("hashed"), "no_hash")
        .when(hash_to_bytes("hashed").isNull(), "bad_hash")
        .when(F.expr("text IS NULL OR text = ''"), "no_text")
        .when(hash_to_bytes("hashed") != hash_to_bytes("actual"), "mismatch")
    )
    return (
        preimages.groupBy("hashed", "text")
        .agg(F.count("*").alias("row_count"))
        .withColumn("actual", labelhash("text"))
        .select("hashed", "text", problem.alias("problem"), "row_count")
        .where("problem IS NOT NULL")
    )
