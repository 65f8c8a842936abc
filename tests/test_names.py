"""Tests for the registry, name hierarchy, resolver records and name resolution."""

import json

from nameloom.operators import registry
from nameloom.plans import derive, lookups, nodes, resolvers
from nameloom.protocol import NODE_KINDS
from nameloom.sources.chain import ChainSource
from nameloom.sources.scratch import materialize
from tests.support.chain import OLD_RESOLVER, RESOLVER, wallet
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.hashes import (
    ROOT_NODE,
    ZERO_ADDRESS,
    compute_namehash,
    compute_reverse_node,
)
from tests.support.model import ReferenceModel

ALICE_NODE = compute_namehash("alice.eth")


def test_new_owner_events_can_be_keyed_by_child_or_parent(spark, chain, tmp_path):
    eth_node = chain.create("eth", wallet(1))
    alice_node = chain.create("alice.eth", wallet(2))
    events = derive.events(ChainSource(spark, chain.write(tmp_path)), *NODE_KINDS)

    def get_owners(key):
        return registry.current_owners(
            registry.node_state(registry.node_events(events, key))
        ).select("node", "owner")

    assert_rows_equal(
        get_owners("child"), [(eth_node, wallet(1)), (alice_node, wallet(2))]
    )
    assert_rows_equal(
        get_owners("parent"), [(ROOT_NODE, wallet(1)), (eth_node, wallet(2))]
    )


def test_registry_builds_full_names_up_to_max_ancestors(spark, chain, tmp_path):
    names = [
        "alice.eth",
        "a.alice.eth",
        "b.a.alice.eth",
        "c.b.a.alice.eth",
        "d.c.b.a.alice.eth",
    ]
    for name in names:
        chain.create(name)
    named_nodes = materialize(
        derive.named_nodes(ChainSource(spark, chain.write(tmp_path)))
    )
    assert_rows_equal(
        registry.build_registry(named_nodes).select("name"),
        [(name,) for name in [*names[:4], "d"]],
    )
    assert_rows_equal(
        registry.build_registry(named_nodes, max_ancestors=4).select("name"),
        [(name,) for name in names],
    )


def test_unknown_labels_display_as_truncated_hashes(chain, run):
    chain.create("alice.eth", known=False)
    chain.create("pay.alice.eth")
    chain.create("alice.pay.alice.eth", known=False)
    chain.create("tip.alice.pay.alice.eth")
    expected_names = [
        "[9c025711...].eth",
        "pay.[9c025711...].eth",
        "[9c025711...]",
        "tip",
    ]
    assert_rows_equal(
        run(nodes.registry_table).select("name"), [(name,) for name in expected_names]
    )


def test_tree_traversals_have_no_depth_limit(spark, chain, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chain.register("deep", "2025-05-01")
    chain.create("eth")
    chain.create("lost.nowhere")
    name = "deep.eth"
    for depth in range(70):
        chain.create(name, known=depth % 9 > 0)
        chain.create(f"leaf.{name}")
        name = f"n{depth}.{name}"
    source_dir = chain.write(tmp_path)
    for job in (nodes.full_names, nodes.subtree_sizes, nodes.subname_status):
        assert_rows_equal(
            job(spark, source_dir), getattr(ReferenceModel(source_dir), job.__name__)()
        )


def test_latest_log_is_selected_regardless_of_row_order(chain, run):
    chain.emit("addr_changed", ALICE_NODE, wallet(2), log_index=9)
    chain.emit("addr_changed", ALICE_NODE, wallet(1), log_index=8)
    chain.go_to("2020-01-01").emit("addr_changed", ALICE_NODE, wallet(3), log_index=99)
    assert_rows_equal(
        run(resolvers.resolver_eth_addresses).select("addr"), [(wallet(2),)]
    )


def test_event_overrides_call_with_same_timestamp_but_not_later_call(chain, run):
    chain.emit("name_changed", ALICE_NODE, "by event", address=OLD_RESOLVER)
    chain.call_set_name(ALICE_NODE, "by call")
    assert_rows_equal(
        run(resolvers.resolver_reverse_names).select("reverse_name"), [("by event",)]
    )
    chain.go_to("2021-01-02").call_set_name(ALICE_NODE, "by later call")
    assert_rows_equal(
        run(resolvers.resolver_reverse_names).select("reverse_name"),
        [("by later call",)],
    )


def test_coin_types_sort_numerically_and_exclude_cleared_addresses(chain, run):
    for coin_type, address in [
        (501, b"\x01"),
        (60, b"\x02"),
        (0, b"\x03"),
        (7, b"\x04"),
        (7, b""),
    ]:
        chain.emit("address_changed", ALICE_NODE, coin_type, address)
    coin_addresses = run(resolvers.resolver_coin_addresses).select(
        "addresses_json", "supported_cointypes"
    )
    assert_rows_equal(
        coin_addresses, [('{"0":"0x03","60":"0x02","501":"0x01"}', "0,60,501")]
    )


def test_legacy_text_event_keeps_key_and_clears_value(chain, run):
    chain.set_text(ALICE_NODE, "url", "https://alice.example")
    chain.set_text(ALICE_NODE, "url", None)
    assert_rows_equal(
        run(resolvers.resolver_text_records).select("text_records"), [([("url", "")],)]
    )


def test_resolutions_use_only_current_resolver_and_encode_texts_as_valid_json(
    chain, run
):
    special_chars_text = 'say "hi"\\\n\x01é'
    chain.create("alice.eth")
    chain.emit("addr_changed", ALICE_NODE, wallet(9), address=OLD_RESOLVER)
    chain.emit("new_resolver", ALICE_NODE, RESOLVER)
    assert run(lookups.resolutions_table).isEmpty()
    chain.set_text(ALICE_NODE, "motto", special_chars_text)
    ((name, addr, texts),) = rows_of(
        run(lookups.resolutions_table).select("name", "addr", "texts")
    )
    assert (name, addr, json.loads(texts)) == (
        "alice.eth",
        None,
        [{"key": "motto", "value": special_chars_text}],
    )


def test_version_change_excludes_earlier_texts_from_live_records_only(chain, run):
    chain.emit("new_resolver", ALICE_NODE, RESOLVER)
    chain.set_text(ALICE_NODE, "old", "1")
    chain.emit("version_changed", ALICE_NODE, 1)
    chain.set_text(ALICE_NODE, "new", "2")
    assert_rows_equal(run(resolvers.live_text_records).select("text_key"), [("new",)])
    assert_rows_equal(run(resolvers.resolvers_table).select("texts"), [("new,old",)])


def test_reverse_record_requires_matching_forward_resolution(chain, run):
    chain.emit("addr_changed", ALICE_NODE, wallet(1))
    chain.emit("name_changed", compute_reverse_node(wallet(1)), "Alice.eth")
    chain.emit("name_changed", compute_reverse_node(wallet(2)), "alice.eth")
    assert_rows_equal(run(lookups.reverse_records_table), [(wallet(1), "Alice.eth")])
    assert_rows_equal(
        run(lookups.reverse_claim_audit).select("status"),
        [("verified",), ("other_address",)],
    )
    chain.emit("addr_changed", ALICE_NODE, ZERO_ADDRESS)
    assert run(lookups.reverse_records_table).isEmpty()
