"""Tests for Keccak, labelhash and namehash."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nameloom import protocol
from nameloom.functions import keccak
from nameloom.functions.hashing import (
    child_node,
    hash_to_bytes,
    hash_to_hex,
    labelhash,
    name_node,
    reverse_node,
)
from tests.support import hashes

# Published Keccak-256 test vectors, plus one input on each side of the block boundary.
DIGESTS = {
    "": "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
    "eth": "0x4f5b812789fc606be1b3b16908db13fc7a9adf7ca72641f84d75b47069d3d7f0",
    "alice": "0x9c0257114eb9399a2985f8e75dad7600c5d89fe3824ffa99ec1c3eb8bf3b0501",
    "é": "0xe9076b2429006c3cfc23780a3ab7db373ff2200f3ee9a6c58ef84bd1c9118372",
    "a" * 135: "0x34367dc248bbd832f4e3e69dfaac2f92638bd0bbd18f2912ba4ef454919cf446",
    "a" * 136: "0xa6c4d403279fe3e0af03729caada8374b5ca54d8065329a3ebcaeb4b60aa386e",
}
ALICE_NODE = "0x787192fc5378cc32aa956ddfdedbf26b24e8d78e40109add0eea2c1a012c3dec"
PAY_ALICE_NODE = "0x7bbe70941695e8c724dc2218cb6e63928a3e35606b30716622b1fcd52a9836f2"


def apply(spark, column, texts) -> dict:
    return dict(
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", column)
        .collect()
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.binary(max_size=450), max_size=20))
def test_keccak_with_sha3_padding_matches_hashlib(messages):
    digests = keccak.keccak_digests(pa.array(messages, pa.binary()), domain=0x06)
    assert list(map(bytes, digests)) == [
        hashlib.sha3_256(message).digest() for message in messages
    ]


def test_keccak_handles_sliced_batches_spanning_multiple_chunks():
    messages = [bytes([i % 251]) * (i % 290) for i in range(2500)]
    digests = keccak.keccak_digests(pa.array(messages).slice(7), domain=0x06)
    assert list(map(bytes, digests)) == [
        hashlib.sha3_256(message).digest() for message in messages[7:]
    ]


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_known_label_hashes_and_nodes(spark, configure, large_types):
    configure({"spark.sql.execution.arrow.useLargeVarTypes": large_types})
    assert apply(spark, labelhash("text"), [*DIGESTS, None]) == DIGESTS | {None: None}
    nodes = {
        "alice.eth": ALICE_NODE,
        "ALICE.Eth": ALICE_NODE,
        "pay.alice.eth": PAY_ALICE_NODE,
        None: None,
    }
    assert apply(spark, name_node("text"), nodes) == nodes


def test_reference_keccak_matches_known_digests():
    assert {label: hashes.label_hash(label) for label in DIGESTS} == DIGESTS


def test_protocol_constants_match_computed_hashes():
    nodes = [protocol.ETH_NODE, protocol.REVERSE_NODE, protocol.ADDR_REVERSE_NODE]
    assert nodes == [
        hashes.compute_namehash(name) for name in ("eth", "reverse", "addr.reverse")
    ]
    assert hashes.keccak(b"setName(bytes32,string)").startswith(
        protocol.SET_NAME_SELECTOR
    )


def test_name_node_returns_null_for_names_with_empty_labels(spark):
    assert set(
        apply(spark, name_node("text"), ["", ".", ".eth", "eth.", "a..eth"]).values()
    ) == {None}


def test_name_node_lowercases_only_ascii_and_does_not_trim(spark):
    names = [
        "É.eth",
        "é.eth",
        "é.eth ",
        "İ.eth",
        "a\0.eth",
        "x." * 60 + "eth",
        "y" * 5000 + ".eth",
    ]
    assert apply(spark, name_node("text"), names) == {
        name: hashes.compute_namehash(name) for name in names
    }


def test_child_node_normalizes_hex_and_returns_null_for_invalid_hashes(spark):
    digest = DIGESTS["alice"][2:]
    valid = ["0x" + digest, digest, digest.upper()]
    invalid = [None, "", "0x" + digest[2:], "0x" + "z" * 64]
    nodes = apply(spark, child_node(f"'{protocol.ETH_NODE}'", "text"), valid + invalid)
    assert nodes == dict.fromkeys(valid, ALICE_NODE) | dict.fromkeys(invalid)


def test_reverse_node(spark):
    expected = {
        "0x"
        + "a" * 40: "0x06459f2fda481fcedadd455b708462e1e005597d527362e993b3ddc874ee5877"
    }
    assert apply(spark, reverse_node("text"), expected) == expected


def test_hashes_round_trip_through_binary(spark):
    binary_df = spark.createDataFrame(
        [(ALICE_NODE[2:].upper(),)], "text string"
    ).select(hash_to_bytes("text").alias("raw"))
    assert binary_df.select(hash_to_hex("raw")).first()[0] == ALICE_NODE
