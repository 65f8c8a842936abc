"""Tests for resolving user-entered names to wallet addresses."""

from string import ascii_letters

from nameloom.plans.lookups import resolve_names
from tests.support.chain import OLD_RESOLVER, RESOLVER, STRANGER, wallet
from tests.support.compare import assert_rows_equal
from tests.support.hashes import ZERO_ADDRESS, compute_namehash


def test_resolve_names_returns_address_or_first_failure_reason(chain, run):
    for letter in ascii_letters:
        char_properties = {"script": "latin", "is_mark": False, "right_to_left": False}
        chain.add(
            "name_characters",
            code_point=ord(letter),
            mapped_to=letter.lower(),
            **char_properties
        )

    def emit_resolution_events(
        name: str, resolver: str, *addresses: str, emitter: str = RESOLVER
    ) -> None:
        chain.emit("new_resolver", compute_namehash(name), resolver)
        for address in addresses:
            chain.emit("addr_changed", compute_namehash(name), address, address=emitter)

    chain.create("owned.eth", known=False)
    emit_resolution_events("alice.eth", RESOLVER, wallet(1), wallet(2))
    emit_resolution_events("a.b.c.d.e.eth", RESOLVER, wallet(3))
    emit_resolution_events("dropped.eth", ZERO_ADDRESS, wallet(4))
    emit_resolution_events("foreign.eth", STRANGER, wallet(5), emitter=STRANGER)
    emit_resolution_events("moved.eth", OLD_RESOLVER, wallet(6))
    emit_resolution_events("cleared.eth", RESOLVER, wallet(7), ZERO_ADDRESS)
    chain.tables["chain_logs"] *= 2
    expected_by_name = {
        "alice.eth": (RESOLVER, wallet(2), "resolved"),
        "ALICE.eth": (RESOLVER, wallet(2), "resolved"),
        "a.b.c.d.e.eth": (RESOLVER, wallet(3), "resolved"),
        "pay.alice.eth": (None, None, "unknown_name"),
        "owned.eth": (None, None, "no_resolver"),
        "dropped.eth": (None, None, "no_resolver"),
        "foreign.eth": (STRANGER, None, "untracked_resolver"),
        "moved.eth": (OLD_RESOLVER, None, "no_address"),
        "cleared.eth": (RESOLVER, None, "no_address"),
    }
    for name in [*expected_by_name, *expected_by_name, "no good.eth", None]:
        chain.add("typed_names", name=name)
    expected = [
        (name, compute_namehash(name.lower()), *resolution)
        for name, resolution in expected_by_name.items()
    ]
    assert_rows_equal(
        run(resolve_names),
        [*expected, ("no good.eth", None, None, None, "invalid_name")],
    )
