"""Generate a small, fully synthetic fuzzed chain that exercises the edge cases the table schemas allow.

Small pools of names, wallets and timestamps make ties and overwrites common. Timestamps fall on the boundaries
the jobs use, and about a third of the logs are deliberately corrupted, duplicated, late or from the wrong contract.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from tests.support.chain import (
    CONTRACTS,
    OLD_RESOLVER,
    RESOLVER,
    START_TIME,
    STRANGER,
    ChainBuilder,
    at,
    wallet,
    word,
)
from tests.support.hashes import (
    ROOT_NODE,
    ZERO_ADDRESS,
    label_hash,
    compute_namehash,
    compute_reverse_node,
)

_BOUNDARY_DATES = "2019-06-01 2020-03-01 2022-07-01 2023-07-01 2024-01-01 2025-04-02 2025-06-29 2025-07-01".split()
_LABELS = [
    *"abc four alice alicf alce aalice laice bobby bobbby 12345 123456 a.b x.eth Upper eth é😀ß é😀ßßß é😃ßßß".split(),
    *("two words", "l" * 300, "l" * 299 + "m", ""),
]
_TEXTS = [
    "",
    "for sale",
    "url",
    "notice",
    "URL",
    "a,b",
    'q"\\\n\t',
    "é😀",
    "\uffff",
    b"\xff\xe2\x82",
    b"u\0rl",
    b"\0",
]
_CONTENT_HASH_PREFIXES = (
    "e301 f202 e401 e501 b803 bc03 bd03 011220 0112 e38100 e3 00 90b2ca05".split()
    + ["ff" * 12, ""]
)
_NUMBERS = [0, 1, 2, 60, 501, 2**63 - 1, 2**63, 2**256 - 1]
_AMOUNTS = [
    0,
    10**15,
    3 * 10**16,
    10**18,
    25 * 10**18,
    2**64,
    6 * 10**37,
    10**38 - 1,
    10**38,
]


def generate_fuzzed_chain(seed: int, log_count: int = 2500) -> ChainBuilder:
    rng, chain = random.Random(seed), ChainBuilder()
    pick = rng.choice
    base_times = [
        START_TIME,
        *map(at, _BOUNDARY_DATES),
        *(START_TIME + timedelta(hours=rng.randrange(57_000)) for _ in range(25)),
    ]
    timestamps = [
        base + timedelta(seconds=offset)
        for base in base_times
        for offset in (-12, 0, 3600, 7201)
    ]
    wallets = [ZERO_ADDRESS, *map(wallet, range(1, 12))]
    labels = _LABELS + [f"name{i * 37}" for i in range(40)]
    names = [
        "eth",
        "reverse",
        "addr.reverse",
        "x.orphan",
        *(f"{label}.eth" for label in labels[:34] if label),
    ]
    for _ in range(50):
        names.append(
            f"{pick(['pay', 'dev', 'a', 'hidden', 'eth'])}.{pick(names[-3:] + [pick(names)])}"
        )
    names += [f"{address[2:]}.addr.reverse" for address in wallets]
    claimed_names = [
        *names[4:16],
        "ALICE.eth",
        "a..eth",
        "alice.eth ",
        "",
        b"alice.eth\0",
        b"\xc3.eth",
    ]

    def generate_param_value(kind: str, param_name: str, abi_type: str):
        if param_name in ("node", "token_id"):
            use_reverse_node = kind == "name_changed" and rng.random() < 0.7
            return (
                compute_reverse_node(pick(wallets))
                if use_reverse_node
                else compute_namehash(pick(names[: pick([12, len(names)])]))
            )
        if param_name == "resolver":
            return pick(
                [RESOLVER, RESOLVER, RESOLVER, OLD_RESOLVER, STRANGER, ZERO_ADDRESS]
            )
        if kind == "registrar_transfer" and abi_type == "address":
            return pick([*wallets, RESOLVER, *map(wallet, range(100, 200))])
        if abi_type == "address":
            return pick(wallets[: pick([3, len(wallets)])])
        choices = {
            "labelhash": [label_hash(pick(labels))],
            "name": claimed_names if kind == "name_changed" else labels,
            "indexed_key": range(4),
            "text_key": _TEXTS,
            "text_value": _TEXTS,
            "hash": [
                bytes.fromhex(pick(_CONTENT_HASH_PREFIXES))
                + pick([b"", b"\0\0", b"\0ab", rng.randbytes(70)])
            ],
            "new_address": [b"", bytes(20), bytes(21), rng.randbytes(25)],
            "wire_name": [b"", b"\x06hidden\x03eth\0", b"\x09ab"],
            "token_ids": [
                [compute_namehash(pick(names)) for _ in range(rng.randrange(4))]
            ],
            "amounts": [rng.choices(_NUMBERS, k=rng.randrange(4))],
            "expires": [int(pick(timestamps).timestamp())] * 40
            + [0, 253402300799, 253402300800, 2**63],
            **dict.fromkeys(
                ["cost", "base_cost", "premium"], _AMOUNTS[:6] * 6 + _AMOUNTS[6:]
            ),
            **dict.fromkeys(["is_authorised", "approved"], [0, 1, 1, 2, 257]),
        }
        return pick(choices.get(param_name, _NUMBERS))

    kinds = [
        *chain.layouts,
        *["new_owner", "text_changed_v4", "addr_changed", "registered_v3"] * 2,
    ]
    positions = rng.sample(
        [(tx, index) for tx in range(log_count // 4) for index in range(6)], log_count
    )
    for tx_index, log_index in positions:
        kind = pick(kinds)
        layout = chain.layouts[kind]
        values = [
            generate_param_value(kind, param["name"], param["abi_type"])
            for param in layout["params"]
        ]
        if kind == "new_owner":
            label, _, parent = pick(
                [pick(names), names[tx_index % len(names)]]
            ).partition(".")
            values[:2] = compute_namehash(parent) or ROOT_NODE, label_hash(label)
        log = chain.go_to(timestamps[tx_index % len(timestamps)]).emit(
            kind,
            *values,
            transaction_hash="0x" + word(tx_index),
            log_index=log_index,
            address=pick(
                [
                    address
                    for address, family in CONTRACTS.items()
                    if family == layout["family"]
                ]
            ),
        )
        if rng.random() < 0.3:
            _corrupt_log(log, rng)
        if rng.random() < 0.1:
            chain.add("chain_logs", **log)

    _add_matching_records(chain, names[4:10], wallets[1:])
    _add_other_tables(chain, rng, timestamps, wallets, claimed_names, log_count // 4)
    for label in {*labels, "pay", "dev", "a", "x", "reverse", "addr", "hidden"} - {
        "hidden",
        "alce",
        "bobby",
    }:
        digest = label_hash(label)[2:]
        chain.add(
            "preimages",
            hashed=["0x" + digest, digest, digest.upper()][len(label) % 3],
            text=label,
        )
    digest = label_hash("abc")[2:]
    for hashed in [
        None,
        "",
        "0x",
        digest,
        "0x0x" + digest,
        "0X" + digest,
        digest + "\n",
        digest[1:],
        "g" * 64,
    ]:
        for text in [None, "", "abd", "abd"]:
            chain.add("preimages", hashed=hashed, text=text)
    for name in [None, "", "hidden", "hidden", "Bobby", " alce", "free", *labels[5:]]:
        chain.add("wordlist", name=name)
    for rows in chain.tables.values():
        rng.shuffle(rows)
    return chain


def _corrupt_log(log: dict, rng: random.Random) -> None:
    data, topics = log["data"], log["topics"]
    offset = 2 + 64 * rng.randrange(max(1, len(data) // 64))
    corrupt_word = word(
        rng.choice([0, 1, 33, 64, 2**31 - 1, 2**32, 2**64 + 32, 2**256 - 1])
    )
    mutations = [
        {
            "topics": rng.choice(
                [
                    None,
                    [],
                    topics[:-1],
                    topics[:1],
                    [*topics, ROOT_NODE],
                    [ROOT_NODE, *topics[1:]],
                ]
            )
        },
        {"data": rng.choice([None, "0x", data + "ab" * 40])},
        {"data": data[: 2 * rng.randint(1, len(data) // 2)]},
        {"data": data[:offset] + corrupt_word + data[offset + 64 :]},
        {"address": rng.choice([STRANGER, *CONTRACTS])},
        {"loaded_at": log["loaded_at"] + timedelta(days=rng.choice([1, 400, 900]))},
    ]
    log.update(rng.choice(mutations))


def _add_matching_records(
    chain: ChainBuilder, names: list[str], wallets: list[str]
) -> None:
    """Add pairs that rarely occur at random: matching reverse and forward records, and both events of a sale."""
    chain.go_to("2020-01-01").register("lapsed", "2021-01-01")
    for node in map(chain.create, ["lapsed.eth", "shop.lapsed.eth"]):
        chain.emit("new_resolver", node, RESOLVER)
        chain.emit("addr_changed", node, wallets[0])
    chain.emit("new_resolver", chain.create("elsewhere.eth"), STRANGER)
    chain.emit(
        "addr_changed", compute_namehash("elsewhere.eth"), wallets[1], address=STRANGER
    )
    chain.go_to("2025-07-02")
    for i, (name, owner) in enumerate(zip(names, wallets)):
        chain.emit("addr_changed", compute_namehash(name), owner)
        chain.emit(
            "name_changed", compute_reverse_node(owner), name.upper() if i % 2 else name
        )
        chain.emit(
            "new_resolver", compute_namehash(name), OLD_RESOLVER if i == 4 else RESOLVER
        )
        chain.emit(
            "new_resolver",
            compute_reverse_node(owner),
            OLD_RESOLVER if i == 5 else RESOLVER,
        )
        sale_tx = {
            "transaction_hash": chain.register(name, "2026-01-01")["transaction_hash"]
        }
        for _ in range(1 + i // 4):
            expires = int(at("2026-01-01").timestamp()) + i % 2
            chain.emit(
                "registrar_registered", label_hash(name), owner, expires, **sale_tx
            )


def _add_other_tables(
    chain: ChainBuilder,
    rng: random.Random,
    timestamps,
    wallets,
    claimed_names,
    tx_count: int,
) -> None:
    pick = rng.choice
    for tx_index in range(tx_count):
        chain.go_to(timestamps[tx_index % len(timestamps)])
        if rng.random() < 0.8:
            chain.add(
                "chain_txs",
                transaction_hash="0x" + word(tx_index),
                from_address=pick(wallets),
                to_address=pick([None, STRANGER, *wallets[:3], *CONTRACTS]),
                value_wei=Decimal(pick(_AMOUNTS[:-1])),
                gas_used=pick([None, 0, 21_000, 250_000, 2**40]),
                gas_price=pick([None, 10**9, 4 * 10**10, 2**62]),
            )
    for _ in range(150):
        chain.go_to(pick(timestamps))
        node = pick(
            [compute_reverse_node(pick(wallets)), "0x" + word(rng.randrange(20))]
        )
        trace = chain.call_set_name(
            node, pick(claimed_names), pick([None, *CONTRACTS, *[OLD_RESOLVER] * 20])
        )
        calldata = trace["action"]["input"]
        trace["action"]["input"] = pick(
            [calldata] * 8
            + [
                None,
                calldata[:-64],
                calldata[:100],
                "0x" + calldata[4:],
                calldata + "00",
            ]
        )
        mutations = [
            {"error": "Reverted"},
            {"trace_type": "create"},
            {"action": None},
            {"transaction_hash": None},
        ]
        trace.update(pick([{}] * 10 + mutations))
        chain.tables["chain_traces"] += [trace] * pick([0, 0, 0, 1])
    for _ in range(120):
        chain.go_to(pick([ts for ts in timestamps if ts >= at("2020-03-01")]))
        fuzzed_reserve = pick(
            [
                None,
                "",
                "0",
                "00",
                "-5",
                "1e9",
                " 7",
                "7\n",
                "٧",
                "9" * 38,
                "9" * 39,
                "007",
            ]
        )
        mutations = [
            {"reserve0": fuzzed_reserve},
            {"reserve1": fuzzed_reserve},
            {"contract_address": STRANGER},
        ]
        tick = chain.tick(rng.randrange(100, 5000), **pick([{}] * 8 + mutations))
        chain.tables["pool_syncs"] += [tick] * pick([0, 0, 1])
    for day in sorted({ts.date() for ts in timestamps}):
        if rng.random() < 0.8:
            chain.add(
                "daily_prices",
                price_date=day,
                eth_usd=pick([None, 1234.5, 99.0, 3000.25]),
            )
