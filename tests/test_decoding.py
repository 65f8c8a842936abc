"""Tests for log extraction and decoding. Malformed payloads are intentional."""

import random
import time
from datetime import timedelta
from decimal import Decimal
from functools import reduce

import pytest

from nameloom.cli import main
from nameloom.operators import content
from nameloom.operators.content import with_content_pointer
from nameloom.plans import decoding, derive, ingestion
from nameloom.sources.chain import ChainSource
from nameloom.streaming.replay import stream_ingest
from tests.support.chain import LEGACY, RESOLVER, START_TIME, STRANGER, wallet, word
from tests.support.compare import assert_rows_equal, collect_dicts
from tests.support.hashes import ROOT_NODE
from tests.support.model import ReferenceModel

# Encoded by hand to catch bugs shared by the test encoder and the decoder.
REGISTERED_V4 = (
    "0x"
    "0000000000000000000000000000000000000000000000000000000000000080"
    "000000000000000000000000000000000000000000000000002386f26fc10000"
    "0000000000000000000000000000000000000000000000056bc75e2d63100000"
    "0000000000000000000000000000000000000000000000000000000067748580"
    "0000000000000000000000000000000000000000000000000000000000000005"
    "616c696365000000000000000000000000000000000000000000000000000000"
)


def collect_in_log_order(df, column: str) -> list:
    return [row[column] for row in collect_dicts(df.orderBy("log_index"))]


def test_extracts_only_tracked_contracts_from_their_start_time(chain, run):
    chain.go_to(START_TIME - timedelta(seconds=1)).emit("new_ttl", ROOT_NODE, 1)
    chain.go_to(START_TIME).emit("new_ttl", ROOT_NODE, 2)
    chain.emit("new_ttl", ROOT_NODE, 3, address=STRANGER)
    chain.emit("new_ttl", ROOT_NODE, 4, address=LEGACY)
    assert collect_in_log_order(run(ingestion.extract_raw_logs), "family") == [
        "registry",
        "legacy_registrar",
    ]
    assert collect_in_log_order(run(decoding.decode_registry_events), "ttl") == [2]


def test_decodes_hand_encoded_registration_with_premium_over_64_bits(chain, run):
    chain.emit("registered_v4", "", ROOT_NODE, wallet(7), 0, 0, 0, data=REGISTERED_V4)
    decoded_df = run(decoding.decode_controller_events).select(
        "name", "owner", "premium", "cost", "expires"
    )
    assert_rows_equal(
        decoded_df,
        [
            (
                "alice",
                wallet(7),
                Decimal(10**20),
                Decimal(100_010_000_000_000_000_000),
                1735689600,
            )
        ],
    )


def test_numbers_are_exact_in_range_and_null_on_overflow(chain, run):
    for cost, expires in [
        (10**38 - 1, 2**63 - 1),
        (10**38, 2**63),
        (2**256 - 1, 2**256 - 1),
    ]:
        chain.emit("controller_renewed", "a", ROOT_NODE, cost, expires)
    chain.emit("registered_v4", "a", ROOT_NODE, wallet(1), 10**38 - 1, 1, 0)
    decoded_df = run(decoding.decode_controller_events)
    assert collect_in_log_order(decoded_df, "cost") == [
        Decimal(10**38 - 1),
        None,
        None,
        None,
    ]
    assert collect_in_log_order(decoded_df, "expires") == [2**63 - 1, None, None, 0]


def test_abi_offsets_are_resolved_and_bounds_checked(chain, run):
    expected_by_payload = {
        word(64) + word(9) + word(2) + "6869": "hi",
        word(33) + "00" + word(2) + "6869": "hi",
        word(32) + word(0): "",
        word(32) + word(3) + "6869": None,
        word(32) + word(2**255) + "6869": None,
        word(2**64 + 32) + word(2) + "6869": None,
        word(2**31) + word(2) + "6869": None,
        word(32): None,
        "": None,
    }
    for payload in expected_by_payload:
        chain.emit("name_changed", ROOT_NODE, "", data="0x" + payload)
    assert collect_in_log_order(run(decoding.decode_resolver_events), "name") == list(
        expected_by_payload.values()
    )


def test_decodes_utf8_and_strips_nul_bytes_only_from_text_records(chain, run):
    raw = b"\xc3\xa9\0\xe2\x82|\xff" + b"x" * 100_000
    chain.emit("name_changed", ROOT_NODE, raw)
    chain.set_text(ROOT_NODE, "key", raw)
    texts_df = run(decoding.decode_resolver_events).selectExpr(
        "log_index", "coalesce(name, text_value) AS text"
    )
    assert collect_in_log_order(texts_df, "text") == [
        "é\0\ufffd|\ufffd" + "x" * 100_000,
        "é\ufffd|\ufffd" + "x" * 100_000,
    ]


def test_arrays_preserve_order_and_may_be_empty(chain, run):
    chain.emit("transfer_batch", wallet(1), wallet(2), wallet(3), [9, 1], [])
    chain.emit("transfer_batch", wallet(1), wallet(2), wallet(3), [], [5, 2**63, 0])
    decoded_df = run(decoding.decode_wrapper_events)
    assert collect_in_log_order(decoded_df, "token_ids") == [[word(9), word(1)], []]
    assert collect_in_log_order(decoded_df, "amounts") == [[], [5, None, 0]]


def test_new_event_kind_requires_only_a_catalog_row(spark, chain, tmp_path):
    chain.define(
        "legacy_registrar",
        "bid's",
        "Bid *who:address *stage:uint8 expires:string seal:bytes4 by:address[]",
    )
    chain.define("legacy_registrar", "paused", "Paused")
    chain.emit("bid's", wallet(1), 3, "never", 0xAB << 248, [wallet(2)])
    chain.emit("paused")
    chain.register("alice", "2030-01-01")
    input_dir = chain.write(tmp_path)
    fields_df = decoding.decode_by_catalog(spark, input_dir)
    assert_rows_equal(fields_df, ReferenceModel(input_dir).decode_by_catalog())
    assert_rows_equal(
        fields_df.where("param_name = 'by'").select("param_value"),
        [("0x" + word(wallet(2)),)],
    )
    assert_rows_equal(
        stream_ingest(spark, input_dir).select("kind"),
        [("bid's",), ("paused",), ("registered_v3",)],
    )


def test_standard_catalog_matches_sample_tables(spark, sample_tables, tmp_path):
    assert main(["catalog", "--output", f"{tmp_path}/catalog"], spark) == 0
    sample_df = spark.read.parquet(f"{sample_tables}/sf0.001/event_catalog.parquet")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/catalog").select(*sample_df.columns), sample_df
    )


def test_missing_layout_error_includes_event_kind(spark, chain, tmp_path):
    with pytest.raises(ValueError, match="no layout for bid"):
        derive.events(ChainSource(spark, chain.write(tmp_path)), "bid")


def test_set_name_calls_keeps_only_complete_successful_calls_to_old_resolvers(
    chain, run
):
    chain.call_set_name(ROOT_NODE, b"kept\0.eth")
    chain.call_set_name(ROOT_NODE, "failed.eth", error="Reverted")
    chain.call_set_name(ROOT_NODE, "modern.eth", to=RESOLVER)
    chain.call_set_name(ROOT_NODE, b"\0")
    truncated_call = chain.call_set_name(ROOT_NODE, "c" * 40)["action"]
    truncated_call["input"] = truncated_call["input"][:-64]
    assert_rows_equal(
        run(ingestion.set_name_calls).select("node", "domain_name"),
        [(ROOT_NODE, "kept.eth")],
    )


def test_quarantine_stores_full_logs_with_first_validation_error(
    spark, chain, run, tmp_path
):
    chain.emit("name_changed", ROOT_NODE, "a", topics=None)
    chain.emit("name_changed", ROOT_NODE, "a", topics=[ROOT_NODE])
    chain.emit("name_changed", ROOT_NODE, "a", data=None)["topics"].pop()
    chain.emit("name_changed", ROOT_NODE, "a", data="0x00")
    chain.emit(
        "address_changed", ROOT_NODE, 0, b"", data="0x" + word(2**63) + word(999)
    )
    chain.add("chain_logs", **chain.emit("address_changed", ROOT_NODE, 2**63, b""))
    chain.emit("name_changed", ROOT_NODE, b"\xff")["topics"].append(ROOT_NODE)
    chain.emit("name_changed", ROOT_NODE, "a", address=LEGACY)
    problems = collect_in_log_order(
        run(decoding.malformed_log_audit, target=str(tmp_path)), "problem"
    )
    assert problems == [
        "no_topics",
        "unknown_topic",
        "missing_topic",
        "short_data",
        "bad_offset",
        "overflow",
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_in_log_order(quarantine_df, "data") == [
        log["data"] for log in chain.tables["chain_logs"][:6]
    ]


def test_decodes_content_pointers_for_every_network(spark):
    foobar_hex = b"foobar".hex()
    expected = [
        ("0xe301abcd", "ipfs", "1220abcd"),
        ("0xe38100abcd", "ipfs", "1220abcd"),
        ("0xe401abcd", "swarm", "abcd"),
        ("0xf2020000" + b"Hello World!".hex(), "ipns", "k51q2NEpo7TZRRrLZSi2U"),
        ("0xf20200", "ipns", "k51q"),
        ("0xe501" + "fbff" + "ff" * 59, "skynet", "-" + "_" * 80 + "w"),
        ("0xb803" + foobar_hex[:8], "arweave", "Zm9vYg"),
        ("0xbc031f207e7fc3a9" + foobar_hex, "onion", " ~foobar"),
        ("0xbd03" + foobar_hex, "onion3", "mzxw6ytboi.onion"),
        ("0x011220ff", "ipfs", "baaejcb7y"),
        ("0x011220", "unknown_1", "0x011220"),
        ("0x" + "ff" * 10, "unknown_7fffffffffffffff", "0x" + "ff" * 10),
        ("0x", None, None),
        (None, None, None),
    ]
    records_df = spark.createDataFrame([row[:1] for row in expected], "hash string")
    assert_rows_equal(
        with_content_pointer(records_df).select(
            "hash", "content_type", "decoded_contenthash"
        ),
        expected,
    )


def test_base58_encodes_large_input_correctly_within_time_limit():
    digits = random.Random(1).choices(range(58), k=89_000)
    number = 1
    for start in range(0, len(digits), 500):
        number = number * 58**500 + reduce(
            lambda acc, digit: acc * 58 + digit, digits[start : start + 500]
        )
    start_time = time.process_time()
    encoded = content._encode_base58(number.to_bytes(65_536))
    assert time.process_time() - start_time < 1
    assert encoded == "".join(content._BASE58_ALPHABET[digit] for digit in [1, *digits])
