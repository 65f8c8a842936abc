"""Jobs for the label dictionary, recovery of unknown labels, and word lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nameloom import defaults, protocol
from nameloom.functions.hashing import hash_to_hex
from nameloom.operators import expiry, guessing, labels, lookalikes
from nameloom.plans import derive, store
from nameloom.sources.chain import Inputs, open_source
from nameloom.sources.dataset import Dataset
from nameloom.sources.scratch import materialize


def load_label_dict(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Return the stored hash-to-label dictionary, loading it from the preimage list first if needed."""
    dictionary = store.load_dictionary(
        open_source(spark, inputs), Dataset(spark, target)
    )
    return dictionary.select(hash_to_hex("labelhash").alias("labelhash"), "label")


def recover_labels(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Recover unknown labels by hashing the word list, append them to the stored dictionary and return them."""
    source = open_source(spark, inputs)
    dataset = Dataset(spark, target)
    used_labels = labels.labels_in_use(
        derive.events(source, "new_owner"), store.load_dictionary(source, dataset)
    )
    return store.append_labels(
        labels.recover_labels(used_labels, source.table("wordlist")), dataset
    )


def harvest_labels(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Recover unknown labels from plaintext event fields, append them to the stored dictionary and return them."""
    source = open_source(spark, inputs)
    dataset = Dataset(spark, target)
    used_labels = labels.labels_in_use(
        derive.events(source, "new_owner"), store.load_dictionary(source, dataset)
    )
    event_labels = labels.extract_event_labels(
        derive.events(source, *labels.LABEL_SOURCE_KINDS)
    )
    return store.append_labels(
        labels.recover_labels(used_labels, event_labels), dataset
    )


def guess_unknown_labels(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    min_probability: float = 5e-8,
) -> DataFrame:
    """Recover labels missing from the dictionary and word list by hashing candidates from a spelling model.

    The full dictionary and word list get 10% of the training weight. Labels in use get 90%, since they are most
    similar to the unknown ones. Every candidate with at least ``min_probability`` is tried, so a lower threshold
    recovers more labels. Recovered labels are appended to the stored dictionary and returned.
    """

    def build_weighted_examples(
        known_labels: DataFrame, total_weight: float
    ) -> DataFrame:
        # Exclude reverse node labels: they are hex addresses and carry no signal about spelling.
        training_labels = materialize(
            known_labels.select("label")
            .where("label NOT RLIKE '^[0-9a-f]{40}$'")
            .distinct()
        )
        return training_labels.withColumn(
            "weight", F.lit(total_weight / max(training_labels.count(), 1))
        )

    source = open_source(spark, inputs)
    dataset = Dataset(spark, target)
    dictionary = store.load_dictionary(source, dataset)
    wordlist = source.table("wordlist")
    used_labels = labels.labels_in_use(derive.events(source, "new_owner"), dictionary)
    used_labels = materialize(labels.fill_unknown_labels(used_labels, wordlist))
    examples = build_weighted_examples(used_labels, 0.9).union(
        build_weighted_examples(dictionary.select("label").union(wordlist), 0.1)
    )
    recovered_labels = guessing.guess_labels(
        labels.filter_unknown_labels(used_labels), examples, min_probability
    )
    return store.append_labels(
        recovered_labels.select("labelhash", "label", "node_count", "probability"),
        dataset,
    )


def preimage_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the preimage entries that are incomplete, malformed or do not match their hash."""
    return labels.audit_preimages(open_source(spark, inputs).table("preimages"))


def word_availability(
    spark: SparkSession, inputs: Inputs, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Report whether each name in the word list is registered, in its grace period or available."""
    source = open_source(spark, inputs)
    expiries = expiry.expiries(derive.ledger_events(source))
    return expiry.word_availability(source.table("wordlist"), expiries, as_of)


def lookalike_labels(
    spark: SparkSession, inputs: Inputs, min_length: int = 5
) -> DataFrame:
    """Find pairs of registered names that are one edit apart, to detect typosquatting."""
    events = derive.events(open_source(spark, inputs), *protocol.CONTROLLER_KINDS)
    return lookalikes.find_lookalike_pairs(
        events.selectExpr("name AS label"), min_length
    )
