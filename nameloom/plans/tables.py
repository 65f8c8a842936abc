"""Table definitions for a stored dataset.

Raw logs are partitioned by contract family, and decoded events by kind. This lets readers prune partitions,
while each table is still written in a single pass over its input.
"""

from nameloom.sources.versions import Table

CHECKPOINT = Table("checkpoint", "One row that records how far the refresh has come.")
CONTRACTS = Table(
    "tracked_contracts",
    "The tracked contracts, with the resolvers that were taken on later.",
)
LABEL_DICT = Table(
    "label_dict", "The text of every known label, by its 32-byte hash.", appendable=True
)

RAW_LOGS = Table(
    "raw_logs", "The logs of the tracked contracts.", ("family",), appendable=True
)
SET_NAME_CALLS = Table(
    "set_name_calls", "Reverse names set on old resolvers that emit no event."
)
CONTROLLER_TRACES = Table(
    "controller_traces", "The traces of calls to the controllers."
)
INTERACTIONS = Table(
    "contract_interactions", "The transactions sent to tracked contracts."
)
QUARANTINE = Table(
    "quarantine", "Tracked logs that cannot be fully decoded, with the reason."
)

DECODED_REGISTRY = Table("decoded_registry", "Typed registry events.", ("kind",))
DECODED_RESOLVER = Table("decoded_resolver", "Typed resolver events.", ("kind",))
DECODED_CONTROLLER = Table("decoded_controller", "Typed controller events.", ("kind",))
DECODED_REGISTRAR = Table(
    "decoded_registrar", "Typed registrar events.", ("kind",), appendable=True
)
DECODED_WRAPPER = Table("decoded_wrapper", "Typed wrapper events.", ("kind",))
DECODED_BY_FAMILY = {
    "registry": DECODED_REGISTRY,
    "resolver": DECODED_RESOLVER,
    "controller": DECODED_CONTROLLER,
    "registrar": DECODED_REGISTRAR,
    "wrapper": DECODED_WRAPPER,
}

# Tables in which each row comes from a single block.
BLOCK_LEVEL_TABLES = (
    RAW_LOGS,
    SET_NAME_CALLS,
    CONTROLLER_TRACES,
    INTERACTIONS,
    QUARANTINE,
    *DECODED_BY_FAMILY.values(),
)

REGISTRY_STATE = Table(
    "registry_state", "Each node's creation, last owner, last resolver and short name."
)
RESOLVER_STATE = Table(
    "resolver_state", "The last write to every record of every node."
)

NAME_HIERARCHY = Table("name_hierarchy", "The name tree.")
REGISTRY_ACTIVITY = Table("registry_activity", "Owner and resolver changes per node.")
RESOLVER_ACTIVITY = Table("resolver_activity", "Record edits per resolver and node.")
TEXT_RECORDS = Table("resolver_text_records", "Text records per resolver and node.")
TEXT_KEYS = Table("resolver_text_keys", "Text keys per resolver and node.")
COIN_ADDRESSES = Table(
    "resolver_coin_addresses", "Coin addresses per resolver and node."
)
ABIS = Table("resolver_abis", "Interface description formats per resolver and node.")
INTERFACES = Table(
    "resolver_interfaces", "Implemented interfaces per resolver and node."
)
AUTHORIZATIONS = Table(
    "resolver_authorizations", "Allowed editors per resolver, node and owner."
)

REGISTRY = Table("registry", "Every node with its owner, resolver and readable name.")
RESOLVERS = Table("resolvers", "All current records of each node on each resolver.")
RESOLUTIONS = Table(
    "resolutions", "What each name resolves to on its current resolver."
)
REVERSE_RECORDS = Table(
    "reverse_records", "The names that wallets claim and that resolve back to them."
)
REGISTRATION_PERIODS = Table(
    "registration_periods", "Registrations, renewals and migrations with prices."
)
OUTPUTS = (REGISTRY, RESOLVERS, RESOLUTIONS, REVERSE_RECORDS, REGISTRATION_PERIODS)
OUTPUT_KEYS = {
    REGISTRY: ("node",),
    RESOLVERS: ("address", "node"),
    RESOLUTIONS: ("node",),
    REVERSE_RECORDS: ("address", "name"),
    REGISTRATION_PERIODS: ("transaction_hash", "log_index"),
}

RESOLVERS_CLUSTERED = Table(
    "resolvers_clustered", "The resolvers table, sorted by resolver and node."
)
RESOLVER_STATS = Table(
    "resolver_stats", "How many resolver rows hold each kind of record."
)
