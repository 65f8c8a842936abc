"""Tests for the label dictionary, label recovery and lookalike detection."""

import random
from itertools import combinations, product

import pytest

from nameloom.operators.guessing import generate_candidate_labels
from nameloom.operators.lookalikes import find_lookalike_pairs
from nameloom.plans import tables, words
from nameloom.sources.dataset import Dataset
from tests.support.chain import wallet
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.hashes import label_hash, compute_namehash
from tests.support.model.money import is_one_edit_apart


def make_labels_df(spark, labels):
    return spark.createDataFrame(
        [(label, 1.0) for label in labels], "label string, weight double"
    )


def test_populated_dictionary_stores_binary_hashes_and_is_not_reloaded(
    spark, chain, run, tmp_path
):
    assert run(words.load_label_dict, target=str(tmp_path)).isEmpty()
    chain.create("alice.eth")
    run(words.load_label_dict, target=str(tmp_path))
    chain.create("bob.eth")
    assert_rows_equal(
        run(words.load_label_dict, target=str(tmp_path)),
        [(label_hash("alice"), "alice")],
    )
    stored_row = Dataset(spark, str(tmp_path)).read(tables.LABEL_DICT).first()
    assert stored_row.labelhash == bytes.fromhex(label_hash("alice")[2:])


def test_recovered_labels_are_inserted_into_dictionary_once(chain, run, tmp_path):
    chain.create("alice.eth")
    chain.create("bob.eth", known=False)
    chain.create("bob.alice.eth", known=False)
    chain.create("carol.eth", known=False)
    for name in ["alice", "bob", "bob", "Carol", None]:
        chain.add("wordlist", name=name)
    assert_rows_equal(
        run(words.recover_labels, target=str(tmp_path)), [(label_hash("bob"), "bob", 2)]
    )
    assert run(words.recover_labels, target=str(tmp_path)).isEmpty()
    assert_rows_equal(
        run(words.load_label_dict, target=str(tmp_path)).select("label"),
        [("alice",), ("bob",)],
    )


def test_labels_are_extracted_from_all_events_containing_plaintext(chain, run):
    expected_labels = ["bought", "claimed", "wrapped", wallet(1)[2:]]
    for name in [
        "bought.eth",
        "claimed.eth",
        "wrapped.eth",
        "secret.eth",
        f"{wallet(1)[2:]}.addr.reverse",
    ]:
        chain.create(name, known=False)
    chain.register("bought", "2030-01-01")
    chain.emit("name_changed", compute_namehash("eth"), "www.claimed.eth")
    chain.emit(
        "name_wrapped",
        compute_namehash("wrapped.eth"),
        b"\x07wrapped\x03eth\0",
        wallet(1),
        0,
        0,
    )
    assert_rows_equal(
        run(words.harvest_labels).select("label"),
        [(label,) for label in expected_labels],
    )


def test_guessing_recovers_held_out_labels_missing_from_wordlist(chain, run):
    rng = random.Random(4)
    vocabulary = [
        "".join(letters)
        for letters in product("bdfgk", "aeiou", "lmnrs", "aeiou", ["", "n", "s"])
    ]
    labels = rng.sample(vocabulary, 330) + [
        f"{number:03}" for number in rng.sample(range(1000), 110)
    ]
    rng.shuffle(labels)
    # Add two groups of patterned labels, long and non-ASCII, and hold out the first label of each as well.
    long_labels = [
        f"{vowel}{'x' * 20}{digit}" for vowel, digit in product("aeio", "123")
    ]
    cyrillic_labels = ["".join(letters) for letters in product("бвг", "аоу", "лмн")]
    labels = [
        labels[0],
        long_labels[0],
        cyrillic_labels[0],
        *labels[1:],
        *long_labels[1:],
        *cyrillic_labels[1:],
    ]
    wordlist_label, *held_out = labels[:43]
    for i, label in enumerate([*labels, "é😀", "x" * 500]):
        chain.create(f"{label}.eth", known=i > 42)
    chain.create("qqq-7wzx.eth", known=False)
    chain.add("wordlist", name=wordlist_label)
    recovered = dict(
        rows_of(run(words.guess_unknown_labels).select("label", "labelhash"))
    )
    assert recovered == {label: label_hash(label) for label in held_out}


@pytest.mark.parametrize("minimum", [0.001, 0.05, 0.3])
def test_generates_exactly_the_candidates_above_minimum_probability(spark, minimum):
    known_df = make_labels_df(spark, ["ba", "be", "bo", "da", "7", "", None])
    first_probs = {"b": 3 / 4, "d": 1 / 4}
    second_probs = {"a": 1 / 2, "e": 1 / 4, "o": 1 / 4}
    label_probs = {"7": 1 / 5} | {
        a + b: 4 / 5 * first_probs[a] * second_probs[b]
        for a, b in product(first_probs, second_probs)
    }
    expected = [
        (label, probability)
        for label, probability in label_probs.items()
        if probability >= minimum * 0.99
    ]
    assert_rows_equal(generate_candidate_labels(known_df, minimum * 0.99), expected)


def test_candidate_generation_supports_long_labels_and_large_alphabets(spark):
    assert_rows_equal(
        generate_candidate_labels(make_labels_df(spark, ["x" * 400]), 0.9),
        [("x" * 400, 1.0)],
    )
    ideographs = [chr(0x4E00 + i) for i in range(1500)]
    assert_rows_equal(
        generate_candidate_labels(make_labels_df(spark, ideographs), 1e-4),
        [(char, 1 / 1500) for char in ideographs],
    )


def test_lookalike_pairs_match_brute_force(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(6)
    labels = {"".join(rng.choices("ab😀\0", k=rng.randrange(7))) for _ in range(700)}
    long_label = "".join(rng.choices("xyz", k=50_000))
    labels |= {
        long_label,
        long_label[:-1],
        long_label[:777] + "é" + long_label[778:],
        "é" + long_label + "é",
        "q" * 3000,
        "q" * 3001,
    }
    pairs = [
        pair for pair in combinations(sorted(labels), 2) if is_one_edit_apart(*pair)
    ]
    expected = [(a, b, "replace" if len(a) == len(b) else "insert") for a, b in pairs]
    assert_rows_equal(
        find_lookalike_pairs(make_labels_df(spark, [*labels, *labels, None])), expected
    )
