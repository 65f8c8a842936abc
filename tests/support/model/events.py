"""Base layer of the reference model: input tables, tracked logs and event decoding."""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property

import pyarrow.parquet as pq

from tests.support.chain import TABLE_SCHEMAS
from tests.support.hashes import label_hash

AS_OF = datetime(2025, 7, 1, tzinfo=UTC)
GRACE_PERIOD = timedelta(days=90)
ENVELOPE_COLUMNS = (
    "transaction_hash log_index block_number block_timestamp block_hash address kind"
)


class Row(dict):
    """A dict-backed row with attribute access that returns None for missing columns."""

    __getattr__ = dict.get

    def take(self, columns: str) -> tuple:
        return tuple(self.get(column) for column in columns.split())


def group_by_key(rows, key_columns: str) -> dict[tuple, list]:
    """Group rows by key, preserving input order. Rows with a null key column are dropped."""
    groups = defaultdict(list)
    for row in rows:
        if None not in (key := row.take(key_columns)):
            groups[key].append(row)
    return groups


def latest_by_key(rows, key_columns: str) -> dict[tuple, Row]:
    return {key: group[-1] for key, group in group_by_key(rows, key_columns).items()}


def drop_nulls(values) -> list:
    return [value for value in values if value is not None]


def bare(hex_text: str | None) -> str | None:
    return hex_text and hex_text[2:]


def _read_bytes(data: bytes, start: int, size: int) -> bytes | None:
    return data[start : start + size] if start + size <= len(data) else None


def _read_length_prefixed(data: bytes, start: int, item_size: int = 1) -> bytes | None:
    length = _read_bytes(data, start, 32)
    return length and _read_bytes(data, start + 32, item_size * int.from_bytes(length))


def locate_fields(log: Row, params: list[dict]):
    """Yield each field's ABI parameter, topic or head word, and raw value (the content if dynamic, else that word)."""
    topics = iter(log.topics[1:])
    data = bytes.fromhex(bare(log.data) or "")
    offset = 0
    for param in map(Row, params):
        if param.is_indexed:
            head = (topic := next(topics, None)) and bytes.fromhex(topic[2:])
            yield param, head, head
            continue
        head = raw = _read_bytes(data, offset, 32)
        offset += 32
        if head and (
            param.abi_type in ("string", "bytes") or param.abi_type.endswith("[]")
        ):
            raw = _read_length_prefixed(
                data, int.from_bytes(head), 32 if param.abi_type.endswith("[]") else 1
            )
        yield param, head, raw


def decode_as_text(param: Row, raw: bytes) -> str:
    if param.abi_type == "address":
        return "0x" + raw[-20:].hex()
    if not param.is_indexed:
        if param.abi_type.endswith("[]"):
            return ",".join(
                "0x" + raw[start : start + 32].hex() for start in range(0, len(raw), 32)
            )
        if param.abi_type == "bool":
            return str(raw[-1] == 1).lower()
        if param.abi_type == "string":
            return raw.decode(errors="replace")
        if "int" in param.abi_type and int.from_bytes(raw) < 10**38:
            return str(int.from_bytes(raw))
    return "0x" + raw.hex()


def decode_typed_value(param: Row, raw: bytes):
    text = decode_as_text(param, raw)
    if param.is_indexed:
        return text
    if param.name == "token_id":
        return "0x" + raw.hex()
    if param.abi_type.endswith("[]"):
        items = text.split(",") if text else []
        return (
            items
            if param.name == "token_ids"
            else [_null_on_overflow(int(item, 16), 2**63) for item in items]
        )
    if "int" in param.abi_type:
        return _null_on_overflow(
            int.from_bytes(raw),
            10**38 if param.name in ("cost", "base_cost", "premium") else 2**63,
        )
    if param.abi_type == "bool":
        return text == "true"
    return text.replace("\0", "") if param.name in ("text_key", "text_value") else text


def _null_on_overflow(value: int, limit: int) -> int | None:
    return value if value < limit else None


def total_cost(event: Row) -> int | None:
    if event.kind != "registered_v4":
        return event.cost
    return (
        None
        if None in (event.base_cost, event.premium)
        else _null_on_overflow(event.base_cost + event.premium, 10**38)
    )


def decode_content_hash(content_hash: str | None) -> tuple:
    """Decode a content hash into its raw hex, content type and human-readable form."""
    if not (raw_hex := bare(content_hash)):
        return None, None, None
    data = bytes.fromhex(raw_hex)
    varint_size = next(
        (index + 1 for index, byte in enumerate(data[:9]) if byte < 128), 9
    )
    codec = sum(
        byte % 128 * 128**index for index, byte in enumerate(data[:varint_size])
    )
    payload = data[varint_size:]
    base58_alphabet = [
        c for c in map(chr, range(128)) if c.isalnum() and c not in "0IOl"
    ]
    payload_int = int.from_bytes(payload)
    exponents = range(2 * len(payload), -1, -1)
    base58 = "".join(
        base58_alphabet[payload_int // 58**exp % 58]
        for exp in exponents
        if 58**exp <= payload_int
    )
    base64url = base64.urlsafe_b64encode(payload).decode().strip("=")
    if data.startswith(b"\x01\x12\x20") and len(data) > 3:
        return (
            raw_hex,
            "ipfs",
            "ba" + base64.b32encode(data).decode().lower().strip("="),
        )
    decoded_by_codec = {
        0xE3: ("ipfs", "1220" + payload.hex()),
        0xE4: ("swarm", payload.hex()),
        0xE5: ("skynet", base64url),
        0x172: ("ipns", "k51q" + base58),
        0x1B8: ("arweave", base64url),
        0x1BC: ("onion", "".join(chr(byte) for byte in payload if 32 <= byte <= 126)),
        0x1BD: (
            "onion3",
            base64.b32encode(payload).decode().lower().strip("=") + ".onion",
        ),
    }
    return raw_hex, *decoded_by_codec.get(codec, (f"unknown_{codec:x}", content_hash))


class Events:
    def __init__(self, input_dir: str, logs: list[Row] | None = None):
        self.folder = input_dir
        self.tables = {
            name: list(
                map(Row, pq.read_table(f"{input_dir}/{name}.parquet").to_pylist())
            )
            for name in TABLE_SCHEMAS
        }
        self.logs = self.tables["chain_logs"] if logs is None else logs
        self.contracts = {
            contract.address: contract for contract in self.tables["tracked_contracts"]
        }
        self.layouts = {
            event_abi.take("family topic0"): event_abi
            for event_abi in self.tables["event_catalog"]
        }

    @cached_property
    def tracked(self) -> list[Row]:
        """Tracked logs in event order, including duplicates. Recognized events include their kind and decoded fields."""
        rows = []
        for log in self.logs:
            contract = self.contracts.get(log.address)
            if contract and log.block_timestamp >= contract.start_time:
                row = Row(log, family=contract.family)
                if event_abi := log.topics and self.layouts.get(
                    (row.family, log.topics[0])
                ):
                    row.update(
                        kind=event_abi.kind,
                        event_name=event_abi.event_name,
                        located=[*locate_fields(log, event_abi.params)],
                    )
                    row.update(
                        {
                            param.name: decode_typed_value(param, raw)
                            for param, _, raw in row.located
                            if raw is not None
                        }
                    )
                rows.append(row)
        return sorted(
            rows, key=lambda row: row.take("block_timestamp log_index transaction_hash")
        )

    @cached_property
    def unique(self) -> list[Row]:
        return list(latest_by_key(self.tracked, "transaction_hash log_index").values())

    def events(self, kinds: str) -> list[Row]:
        return [event for event in self.unique if event.kind in kinds.split()]

    def _family(self, family: str) -> list[Row]:
        return [
            event for event in self.tracked if event.kind and event.family == family
        ]

    @cached_property
    def dictionary(self) -> dict[str, str]:
        texts_by_hash = defaultdict(list)
        for row in self.tables["preimages"]:
            if row.text and re.fullmatch("(0x)?[0-9a-fA-F]{64}", row.hashed or ""):
                texts_by_hash["0x" + row.hashed[-64:].lower()].append(row.text)
        return {
            labelhash: min(candidates)
            for labelhash, candidates in texts_by_hash.items()
        }

    def load_label_dict(self):
        return list(self.dictionary.items())

    def preimage_audit(self):
        def find_issue(hashed, text):
            if hashed is None:
                return "no_hash"
            if not re.fullmatch("(0x)?[0-9a-fA-F]{64}", hashed):
                return "bad_hash"
            if not text:
                return "no_text"
            return "mismatch" if label_hash(text)[2:] != hashed[-64:].lower() else None

        counts = Counter(row.take("hashed text") for row in self.tables["preimages"])
        return [
            (*entry, find_issue(*entry), count)
            for entry, count in counts.items()
            if find_issue(*entry)
        ]

    def extract_raw_logs(self):
        block_columns = "block_hash block_number block_timestamp"
        position_columns = "transaction_hash transaction_index log_index"
        return [
            log.take(f"family {block_columns} {position_columns} address data topics")
            for log in self.tracked
        ]

    def _traces(self):
        for trace in self.tables["chain_traces"]:
            row = Row(trace, **(trace.action or {}))
            yield row, self.contracts.get(row.to_address, Row())

    def controller_traces(self):
        columns = "block_number block_timestamp transaction_hash trace_type error to_address input"
        return [
            trace.take(columns)
            for trace, contract in self._traces()
            if contract.family == "controller"
        ]

    def set_name_calls(self):
        rows = []
        for trace, contract in self._traces():
            is_eligible = (
                trace.trace_type == "call"
                and trace.error is None
                and contract.mine_calls
            )
            if is_eligible and (trace.input or "").startswith("0x77372213"):
                arguments = bytes.fromhex(trace.input[10:])
                if (
                    name := (_read_length_prefixed(arguments, 64) or b"")
                    .decode(errors="replace")
                    .replace("\0", "")
                ):
                    metadata = trace.take(
                        "block_number block_timestamp transaction_hash to_address"
                    )
                    rows.append(
                        (
                            *metadata,
                            "0x" + arguments[:32].hex(),
                            name,
                            "historical_trace",
                        )
                    )
        return rows

    def decode_registry_events(self):
        return [
            event.take(f"{ENVELOPE_COLUMNS} node label owner resolver ttl")
            for event in self._family("registry")
        ]

    def decode_registrar_events(self):
        fields = "labelhash owner expires from_address to_address"
        return [
            event.take(f"{ENVELOPE_COLUMNS} {fields}")
            for event in self._family("registrar")
        ]

    def decode_resolver_events(self):
        fields = (
            "node addr coin_type new_address raw name x y abi_content_type new_version indexed_key text_key "
            "text_value interface_id implementer owner target is_authorised"
        )
        return [
            Row(
                event, raw=bare(event.hash) or None, x=bare(event.x), y=bare(event.y)
            ).take(f"{ENVELOPE_COLUMNS} {fields}")
            for event in self._family("resolver")
        ]

    def decode_controller_events(self):
        versions = {
            "registered_v3": "v3",
            "registered_v4": "v4",
            "controller_renewed": "both",
        }
        fields = "version name labelhash owner cost base_cost premium expires"
        return [
            Row(event, version=versions[event.kind], cost=total_cost(event)).take(
                f"{ENVELOPE_COLUMNS} {fields}"
            )
            for event in self._family("controller")
        ]

    def decode_wrapper_events(self):
        fields = "node wire_name owner fuses expiry operator from_address to_address id amount ids amounts approved"
        return [
            Row(
                event,
                id=bare(event.token_id),
                ids=event.token_ids and [*map(bare, event.token_ids)],
            ).take(f"{ENVELOPE_COLUMNS} {fields}")
            for event in self._family("wrapper")
        ]

    def decode_by_catalog(self):
        return [
            (
                event.transaction_hash,
                event.log_index,
                param.name,
                event.family,
                event.kind,
                value,
            )
            for event in self.unique
            for param, _, raw in event.located or []
            for value in [None if raw is None else decode_as_text(param, raw)]
        ]

    def content_pointers(self):
        events = self.events("contenthash_changed")
        return [
            event.take("transaction_hash log_index address node")
            + decode_content_hash(event.hash)
            for event in events
        ]

    def malformed_log_audit(self):
        def find_issue(log):
            fields = log.located or []
            checks = {
                "no_topics": not log.topics,
                "unknown_topic": not log.kind,
                "missing_topic": any(
                    param.is_indexed and head is None for param, head, _ in fields
                ),
                "short_data": any(head is None for _, head, _ in fields),
                "bad_offset": any(raw is None for _, _, raw in fields),
                "overflow": any(log.get(param.name) is None for param, _, _ in fields),
            }
            return next((issue for issue, failed in checks.items() if failed), None)

        audited_logs = [
            log
            for log in self.unique
            if log.family in {family for family, _ in self.layouts}
        ]
        columns = "transaction_hash log_index address family kind"
        return [
            (*log.take(columns), find_issue(log))
            for log in audited_logs
            if find_issue(log)
        ]

    def registrar_reconciliation(self):
        rows = []
        actions = {"registered": "registrar_registered registered_v3 registered_v4"}
        for action, kinds in (
            actions | {"renewed": "registrar_renewed controller_renewed"}
        ).items():
            for key, events in group_by_key(
                self.events(kinds), "transaction_hash labelhash"
            ).items():
                family_expiries = [
                    [e.expires for e in events if e.family == family]
                    for family in ("registrar", "controller")
                ]
                counts, max_expiries = [*map(len, family_expiries)], [
                    max(drop_nulls(expiries), default=None)
                    for expiries in family_expiries
                ]
                checks = {
                    "registrar_only": not counts[1],
                    "controller_only": not counts[0],
                    "count_differs": counts[0] != counts[1],
                    "expiry_differs": max_expiries[0] != max_expiries[1],
                }
                rows += [
                    (*key, action, *counts, *max_expiries, issue)
                    for issue, failed in checks.items()
                    if failed
                ][:1]
        return rows

    def wrapped_names(self):
        transfers = [
            Row(event, node=node)
            for event in self.events("transfer_single transfer_batch")
            for node in event.token_ids or [event.token_id]
            if event.to_address
        ]
        fuse_events = latest_by_key(
            self.events("name_wrapped fuses_set"), "address node"
        )
        expiry_events = latest_by_key(
            self.events("name_wrapped expiry_extended"), "address node"
        )
        return [
            (
                *key,
                transfer.to_address,
                transfer.block_timestamp,
                fuse_events.get(key, Row()).fuses,
                expiry_events.get(key, Row()).expiry,
            )
            for key, transfer in latest_by_key(transfers, "address node").items()
            if int(transfer.to_address, 16)
        ]
