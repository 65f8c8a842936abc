"""Build small blockchain tables for tests. All test addresses, hashes and names are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nameloom.defaults import PRICE_POOL
from nameloom.sources.standard_events import STANDARD_EVENTS, build_catalog_row
from tests.support.hashes import ROOT_NODE, keccak, label_hash, compute_namehash

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_BLOCK_FIELDS = {"block_number": _LONG, "block_timestamp": _TIME}
_PARAM_TYPE = pa.struct({"name": _TEXT, "abi_type": _TEXT, "is_indexed": pa.bool_()})
TABLE_SCHEMAS = {
    "chain_logs": {
        **_BLOCK_FIELDS,
        **dict.fromkeys(["block_hash", "transaction_hash", "address", "data"], _TEXT),
        **{
            "transaction_index": _LONG,
            "log_index": _LONG,
            "topics": pa.list_(_TEXT),
            "loaded_at": _TIME,
        },
    },
    "chain_traces": {
        **_BLOCK_FIELDS,
        **dict.fromkeys(["transaction_hash", "trace_type", "error"], _TEXT),
        "action": pa.struct({"to_address": _TEXT, "input": _TEXT}),
    },
    "chain_txs": {
        **_BLOCK_FIELDS,
        **dict.fromkeys(["transaction_hash", "from_address", "to_address"], _TEXT),
        **{"value_wei": pa.decimal128(38, 0), "gas_used": _LONG, "gas_price": _LONG},
    },
    "pool_syncs": {
        **_BLOCK_FIELDS,
        **dict.fromkeys(["contract_address", "reserve0", "reserve1"], _TEXT),
        "log_index": _LONG,
    },
    "preimages": {"hashed": _TEXT, "text": _TEXT},
    "wordlist": {"name": _TEXT},
    "typed_names": {"name": _TEXT},
    "name_characters": {
        **{"code_point": _LONG, "mapped_to": _TEXT, "script": _TEXT},
        **dict.fromkeys(["is_mark", "right_to_left"], pa.bool_()),
    },
    "name_emoji": {"emoji": _TEXT},
    "name_confusables": {"code_point": _LONG, "looks_like": _TEXT},
    "daily_prices": {"price_date": pa.date32(), "eth_usd": pa.float64()},
    "tracked_contracts": {
        "address": _TEXT,
        "family": _TEXT,
        "start_time": _TIME,
        "mine_calls": pa.bool_(),
    },
    "event_catalog": {
        **dict.fromkeys(["kind", "family", "event_name", "signature", "topic0"], _TEXT),
        "params": pa.list_(_PARAM_TYPE),
    },
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_seconds(text: str) -> int:
    return int(at(text).timestamp())


def wallet(number: int) -> str:
    return f"0x{0xA << 156 | number:040x}"


(
    REGISTRY,
    OLD_REGISTRY,
    RESOLVER,
    OLD_RESOLVER,
    REGISTRAR,
    LEGACY,
    CONTROLLER,
    WRAPPER,
    STRANGER,
) = (f"0x{0xC << 156 | number:040x}" for number in range(9))
CONTRACTS = {
    REGISTRY: "registry",
    OLD_REGISTRY: "registry",
    RESOLVER: "resolver",
    OLD_RESOLVER: "resolver",
    REGISTRAR: "registrar",
    LEGACY: "legacy_registrar",
    CONTROLLER: "controller",
    WRAPPER: "wrapper",
}
START_TIME = at("2019-01-01")


def word(value: int | str) -> str:
    return value[2:].rjust(64, "0") if isinstance(value, str) else f"{value:064x}"


def encode(abi_types: list[str], values: list) -> str:
    """ABI-encode values as hex without a 0x prefix. Strings may be passed as text or raw bytes."""
    head, tail = "", ""
    for abi_type, value in zip(abi_types, values):
        if abi_type not in ("string", "bytes") and not abi_type.endswith("[]"):
            head += word(value)
            continue
        head += word(32 * len(abi_types) + len(tail) // 2)
        items = value.encode() if isinstance(value, str) else value
        body = "".join(map(word, items)) if abi_type.endswith("[]") else items.hex()
        tail += word(len(items)) + body + "0" * (-len(body) % 64)
    return head + tail


class ChainBuilder:
    """Build input tables as lists of rows. New rows use the current timestamp, set with ``go_to``."""

    def __init__(self):
        self.tables = {name: [] for name in TABLE_SCHEMAS}
        self.layouts = {}
        self.now = at("2021-01-01")
        for address, family in CONTRACTS.items():
            mine_calls = address == OLD_RESOLVER
            self.add(
                "tracked_contracts",
                address=address,
                family=family,
                start_time=START_TIME,
                mine_calls=mine_calls,
            )
        for family, events in STANDARD_EVENTS.items():
            for kind, declaration in events.items():
                self.define(family, kind, declaration)

    def define(self, family: str, kind: str, declaration: str) -> None:
        row = build_catalog_row(family, kind, declaration)
        self.layouts[kind] = self.add(
            "event_catalog", **row, topic0=keccak(row["signature"].encode())
        )

    def go_to(self, timestamp: str | datetime) -> ChainBuilder:
        self.now = at(timestamp) if isinstance(timestamp, str) else timestamp
        return self

    def add(self, table: str, **row) -> dict:
        """Append a row and return it so the caller can modify it in place."""
        if "block_number" in TABLE_SCHEMAS[table]:
            row = {
                "block_number": int(self.now.timestamp()) // 12,
                "block_timestamp": self.now,
                **row,
            }
        self.tables[table].append(row)
        return row

    def emit(self, kind: str, *values, **overrides) -> dict:
        """Append an event log with the given field values, in a new transaction unless ``transaction_hash`` is set."""
        event_abi = self.layouts[kind]
        log_index = len(self.tables["chain_logs"])
        fields = list(zip(event_abi["params"], values, strict=True))
        non_indexed = [
            (param["abi_type"], value)
            for param, value in fields
            if not param["is_indexed"]
        ]
        row = {
            "block_hash": "0x" + word(int(self.now.timestamp())),
            "transaction_hash": "0x" + word(log_index + 1),
            "transaction_index": log_index,
            "log_index": log_index,
            "address": next(
                address
                for address, family in CONTRACTS.items()
                if family == event_abi["family"]
            ),
            "data": "0x"
            + encode(
                [abi_type for abi_type, _ in non_indexed],
                [value for _, value in non_indexed],
            ),
            "topics": [
                event_abi["topic0"],
                *("0x" + word(value) for param, value in fields if param["is_indexed"]),
            ],
            "loaded_at": self.now + timedelta(minutes=1),
        }
        return self.add("chain_logs", **{**row, **overrides})

    def create(
        self, name: str, owner: str = wallet(1), known: bool = True, **overrides
    ) -> str:
        """Emit a ``new_owner`` event creating a dotted name under its parent, and return its namehash."""
        label, _, parent = name.partition(".")
        self.emit(
            "new_owner",
            compute_namehash(parent) or ROOT_NODE,
            label_hash(label),
            owner,
            **overrides,
        )
        if known:
            self.add("preimages", hashed=label_hash(label), text=label)
        return compute_namehash(name)

    def set_text(
        self, node: str, key: str, value: str | bytes | None, **overrides
    ) -> dict:
        """Set a text record. If ``value`` is None, emit the legacy event, which has no value field."""
        if value is None:
            return self.emit("text_changed_v3", node, label_hash(key), key, **overrides)
        return self.emit(
            "text_changed_v4", node, label_hash(key), key, value, **overrides
        )

    def register(
        self,
        label: str,
        expiry: str,
        wei: int = 10**18,
        owner: str = wallet(1),
        **overrides,
    ) -> dict:
        return self.emit(
            "registered_v3",
            label,
            label_hash(label),
            owner,
            wei,
            to_epoch_seconds(expiry),
            **overrides,
        )

    def renew(self, label: str, expiry: str, wei: int = 10**18, **overrides) -> dict:
        return self.emit(
            "controller_renewed",
            label,
            label_hash(label),
            wei,
            to_epoch_seconds(expiry),
            **overrides,
        )

    def call_set_name(
        self, node: str, name: str | bytes, to: str = OLD_RESOLVER, **overrides
    ) -> dict:
        action = {
            "to_address": to,
            "input": "0x77372213" + encode(["bytes32", "string"], [node, name]),
        }
        tx_hash = "0x" + word(2**200 + len(self.tables["chain_traces"]))
        row = {
            "transaction_hash": tx_hash,
            "trace_type": "call",
            "error": None,
            "action": action,
        }
        return self.add("chain_traces", **{**row, **overrides})

    def tick(self, eth_usd: int, **overrides) -> dict:
        """Append a price pool sync whose reserves imply the given ETH/USD price."""
        reserves = {"reserve0": str(eth_usd * 10**6), "reserve1": str(10**18)}
        row = {
            "log_index": len(self.tables["pool_syncs"]),
            "contract_address": PRICE_POOL,
            **reserves,
        }
        return self.add("pool_syncs", **{**row, **overrides})

    def write(self, output_dir: Path) -> str:
        """Write the tables to a directory as Parquet files and return its path."""
        output_dir.mkdir(parents=True, exist_ok=True)
        for name in TABLE_SCHEMAS:
            write_rows(name, self.tables[name], output_dir / f"{name}.parquet")
        return str(output_dir)


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table])), path)
