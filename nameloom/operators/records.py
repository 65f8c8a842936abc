"""Derive each node's current records on each resolver contract from resolver events.

``latest_writes`` reduces events of any mix of kinds to the latest write per record in a single shuffle.
The other operators build on that result. Cleared records are filtered out only afterwards, so an older
value is never resurrected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.functions.sqltext import in_list
from nameloom.operators.content import with_content_pointer
from nameloom.operators.filters import filter_without_pushdown
from nameloom.operators.ordering import (
    Materializer,
    last_event_per_key,
    get_latest_events,
    provenance_exprs,
)
from nameloom.protocol import TEXT_KINDS, ZERO_ADDRESS

# The node comes first because of its high cardinality; most rows share a handful of contract addresses.
RESOLVER_NODE_KEY = ("node", "address")

# Key columns that identify a record within a node and event name, and the columns that hold its value.
_RECORD_KEYS = (
    "text_key",
    "coin_type",
    "abi_content_type",
    "interface_id",
    "owner",
    "target",
)
_RECORD_VALUES = (
    *("name", "addr", "new_address", "text_value", "hash", "contenthash"),
    *("x", "y", "implementer", "is_authorised"),
)

# The legacy text event has a key but no value, so the value defaults to an empty string.
TEXT_VALUE = "if(kind = 'text_changed_v3', '', text_value)"
IS_TEXT_RECORD = (
    f"{in_list('kind', TEXT_KINDS)} AND text_key != '' AND {TEXT_VALUE} IS NOT NULL"
)
_IS_COIN_ADDRESS = f"kind = 'address_changed' AND coin_type IS NOT NULL AND new_address NOT IN ('0x', '{ZERO_ADDRESS}')"
_TEXT_RECORD = f"struct(text_key AS key, {TEXT_VALUE} AS value)"
_COIN_ADDRESS = "struct(coin_type, new_address)"


def latest_writes(
    events: DataFrame, calls: DataFrame | None = None, stage: Materializer | None = None
) -> DataFrame:
    """Return the latest write per record from resolver events and, optionally, recovered ``set_name_calls``.

    Calls have no log index, so an event with the same timestamp takes precedence. See ``last_event_per_key``
    for ``stage``.
    """
    writes = events.where("node IS NOT NULL")
    if "name" in writes.columns:
        writes = filter_without_pushdown(
            writes, "kind != 'name_changed' OR name IS NOT NULL"
        )
    if "hash" in writes.columns:
        writes = writes.withColumn(
            "contenthash", F.expr("if(kind = 'contenthash_changed', data, NULL)")
        )
    if calls is not None:
        call_events = calls.selectExpr(
            "* EXCEPT (resolver_address, domain_name, source)",
            "resolver_address AS address",
            "domain_name AS name",
            "'name_changed' AS kind",
            "'NameChanged' AS event_name",
        )
        writes = writes.unionByName(call_events, allowMissingColumns=True)
    key_cols, value_cols = (
        [column for column in columns if column in writes.columns]
        for columns in (_RECORD_KEYS, _RECORD_VALUES)
    )
    # Read the keys from the aggregated struct. Filters on grouping keys would be pushed down to the scan,
    # decoding the keys a second time and preventing shuffle reuse between consumers of the result.
    latest = last_event_per_key(
        writes,
        [*RESOLVER_NODE_KEY, "event_name", *key_cols],
        [*value_cols, "block_number", "kind", *key_cols],
        stage,
    )
    return latest.select(*RESOLVER_NODE_KEY, "last.*")


def eth_addresses(writes: DataFrame) -> DataFrame:
    """Return each node's ETH address record, including unset and undecodable values."""
    return _select_record_kind(writes, "addr_changed", "addr")


def contenthashes(writes: DataFrame) -> DataFrame:
    """Return each node's content hash record without decoding it."""
    return _select_record_kind(writes, "contenthash_changed", "contenthash")


def reverse_names(writes: DataFrame) -> DataFrame:
    """Return each node's reverse name, which is empty if the record was cleared."""
    return _select_record_kind(writes, "name_changed", "name AS reverse_name")


def pubkeys(writes: DataFrame) -> DataFrame:
    """Return each node's public key coordinates as 64 hex digits each."""
    coordinates = ("substring(x, 3) AS pubkey_x", "substring(y, 3) AS pubkey_y")
    return _select_record_kind(writes, "pubkey_changed", *coordinates)


def abis(writes: DataFrame) -> DataFrame:
    """Return the ABI content types each node has published, and when each was last updated."""
    abi_writes = writes.where("kind = 'abi_changed' AND abi_content_type IS NOT NULL")
    element_sql = (
        "struct(abi_content_type, block_timestamp, block_number, transaction_hash)"
    )
    return _collect_records(abi_writes, element_sql, "abi_types")


def interfaces(writes: DataFrame) -> DataFrame:
    """Return the interfaces each node implements, with their implementers."""
    interface_writes = writes.where(
        f"kind = 'interface_changed' AND interface_id IS NOT NULL AND implementer != '{ZERO_ADDRESS}'"
    )
    return _collect_records(
        interface_writes, "struct(interface_id, implementer)", "interfaces"
    )


def authorizations(writes: DataFrame) -> DataFrame:
    """Return the addresses each owner has authorized to edit a node's records."""
    active_grants = writes.where(
        "kind = 'authorisation_changed' AND owner IS NOT NULL AND target IS NOT NULL AND is_authorised"
    )
    return _collect_records(active_grants, "target", "authorized_targets", "owner")


def text_records(writes: DataFrame) -> DataFrame:
    """Return each node's text records, sorted by key."""
    return _collect_records(
        writes.where(IS_TEXT_RECORD), _TEXT_RECORD, "text_records"
    ).selectExpr(
        "address",
        "node",
        "text_records",
        "array_join(text_records.key, ',') AS text_keys_csv",
        "bigint(size(text_records)) AS text_record_count",
        "last_updated_timestamp",
    )


def text_keys(events: DataFrame, stage: Materializer | None = None) -> DataFrame:
    """Return all text keys each node has ever set, deduplicated by indexed hash. Takes events, not latest writes."""
    text_events = events.where(
        f"{in_list('kind', TEXT_KINDS)} AND node IS NOT NULL AND indexed_key IS NOT NULL"
    )
    events_with_key = filter_without_pushdown(text_events, "text_key IS NOT NULL")
    latest_keys = get_latest_events(
        events_with_key,
        [*RESOLVER_NODE_KEY, "indexed_key"],
        ["text_key", "block_number"],
        stage,
    ).where("text_key != ''")
    return _collect_records(latest_keys, "text_key", "text_keys").selectExpr(
        "address",
        "node",
        "text_keys",
        "array_join(text_keys, ',') AS text_keys_csv",
        "bigint(size(text_keys)) AS text_keys_count",
        "last_updated_timestamp",
    )


def coin_addresses(writes: DataFrame) -> DataFrame:
    """Return each node's addresses for all coins, sorted numerically by coin type."""
    return _collect_records(
        writes.where(_IS_COIN_ADDRESS), _COIN_ADDRESS, "addresses_array"
    ).selectExpr(
        "address",
        "node",
        "addresses_array",
        "to_json(map_from_entries(addresses_array)) AS addresses_json",
        "array_join(cast(addresses_array.coin_type AS array<string>), ',') AS supported_cointypes",
        "bigint(size(addresses_array)) AS address_count",
        "last_updated_timestamp",
    )


def forward_records(writes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per node and contract with its ``addr``, ``text_records`` and coin ``addresses``.

    All record kinds are collected in a single aggregation to avoid joins. ``extra_aggs`` are added to it.
    """
    return writes.groupBy(*RESOLVER_NODE_KEY).agg(
        F.max("addr").alias("addr"),
        F.expr(f"{_sorted_list_sql(_TEXT_RECORD, IS_TEXT_RECORD)} AS text_records"),
        F.expr(
            f"to_json(map_from_entries({_sorted_list_sql(_COIN_ADDRESS, _IS_COIN_ADDRESS)})) AS addresses"
        ),
        *extra_aggs,
    )


def has_forward_record() -> Column:
    """Return whether a ``forward_records`` or ``resolvers`` row has an address, text or coin record."""
    return F.expr("addr IS NOT NULL OR size(text_records) > 0 OR addresses != '{}'")


def resolvers(writes: DataFrame) -> DataFrame:
    """Build the resolvers table: the current records of every node and contract pair that has any."""
    scalar_record_aggs = (
        F.max(column).alias(column) for column in ("contenthash", "hash", "name")
    )
    profiles = forward_records(writes, *scalar_record_aggs).where(
        has_forward_record() | F.expr("contenthash IS NOT NULL OR name IS NOT NULL")
    )
    return with_content_pointer(profiles).selectExpr(
        "address",
        "node",
        "addr",
        "text_records",
        "array_join(text_records.key, ',') AS texts",
        "addresses",
        "contenthash",
        "raw_contenthash",
        "decoded_contenthash",
        "content_type",
        "name AS reverse_name",
    )


def _select_record_kind(writes: DataFrame, kind: str, *value_exprs: str) -> DataFrame:
    return writes.where(f"kind = '{kind}'").selectExpr(
        "address", "node", *value_exprs, *provenance_exprs()
    )


def _collect_records(
    writes: DataFrame, element_sql: str, name: str, *extra_key_cols: str
) -> DataFrame:
    return (
        writes.groupBy(*RESOLVER_NODE_KEY, *extra_key_cols)
        .agg(
            F.expr(f"{_sorted_list_sql(element_sql)} AS {name}"),
            F.expr("max(block_timestamp) AS last_updated_timestamp"),
            F.expr("max(block_number) AS last_updated_block"),
        )
        .selectExpr("address", "* EXCEPT (address)")
    )


def _sorted_list_sql(element_sql: str, where: str = "true") -> str:
    return f"sort_array(collect_list({element_sql}) FILTER (WHERE {where}))"
