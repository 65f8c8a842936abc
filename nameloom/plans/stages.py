"""Pipeline stages that build a stored dataset.

Each stage reads only from the source and stored tables and writes its results to stored tables, so any scheduler
can run it independently and retry it after a failure. Hashes are stored as strings and packed into binary for
the shuffles within a stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from nameloom import defaults, protocol
from nameloom.functions.hashing import child_node
from nameloom.functions.packing import ADDRESS_COLUMNS, packed, unpack_columns
from nameloom.functions.sqltext import in_list
from nameloom.operators import (
    activity,
    decode,
    families,
    labels,
    records,
    registrations,
    resolution,
)
from nameloom.operators import registry as registry_operators
from nameloom.operators.ordering import flag_possible_duplicates
from nameloom.plans import derive, published, store, tables
from nameloom.plans.steps import run_together
from nameloom.sources.chain import ChainSource
from nameloom.sources.dataset import RUN_COLUMN, Dataset

OUTPUT_SCHEMAS = {
    tables.REGISTRY: (
        "node string, labelhash string, parent_node string, owner string, resolver string, name string"
    ),
    tables.RESOLVERS: (
        "address string, node string, addr string, text_records array<struct<key: string, value: string>>, "
        "texts string, addresses string, contenthash string, raw_contenthash string, "
        "decoded_contenthash string, content_type string, reverse_name string"
    ),
    tables.RESOLUTIONS: "node string, name string, addr string, texts string, addresses string",
    tables.REVERSE_RECORDS: "address string, name string",
    tables.REGISTRATION_PERIODS: (
        "transaction_hash string, log_index bigint, labelhash string, label string, event string, "
        "event_timestamp timestamp, start_time timestamp, end_time timestamp, cost double, "
        "duration_years double, base_cost_usd_per_year double, base_cost_usd double, eth_usd_rate double, "
        "premium double, premium_usd double"
    ),
}


@dataclass(frozen=True)
class Run:
    """Shared inputs and settings for the stages. A ``full`` run overwrites the tables that a refresh appends to."""

    source: ChainSource
    dataset: Dataset
    full: bool = False
    price_pool: str = defaults.PRICE_POOL
    as_of: datetime = defaults.AS_OF

    def decoded(self, kinds: Sequence[str]) -> DataFrame:
        """Decode events of the given kinds from the stored raw logs, dropping the raw payload for storage."""
        logs = self.dataset.read(tables.RAW_LOGS).drop(RUN_COLUMN)
        return decode.drop_payload(decode.decode(logs, self.source.layouts(*kinds)))

    def node_events(self) -> DataFrame:
        """Return the stored owner and resolver changes, keyed by the affected node."""
        events = self.dataset.read(tables.DECODED_REGISTRY).where(
            in_list("kind", protocol.NODE_KINDS)
        )
        return registry_operators.node_events(events)

    def ledger_events(self) -> DataFrame:
        """Return the union of the stored controller and registrar events."""
        controller, registrar = map(
            self.dataset.read, (tables.DECODED_CONTROLLER, tables.DECODED_REGISTRAR)
        )
        return controller.unionByName(registrar, allowMissingColumns=True)


def setup(run: Run) -> None:
    """Create the empty output tables and load the label dictionary if the dataset has no labels yet."""
    if not run.dataset.has_rows(tables.LABEL_DICT):
        for table, schema in OUTPUT_SCHEMAS.items():
            run.dataset.create(table, schema)
        run.dataset.replace(tables.LABEL_DICT, derive.dictionary(run.source))


def call_mining(run: Run) -> None:
    """Extract reverse names from call traces. A refresh skips this because the legacy resolvers are retired."""
    run.dataset.replace(tables.SET_NAME_CALLS, derive.set_name_calls(run.source))


def extraction(run: Run) -> None:
    """Overwrite the raw logs on a full run; otherwise append new logs."""
    if run.full:
        store.replace_raw_logs(run.source, run.dataset)
    else:
        store.append_raw_logs(run.source, run.dataset)


def registrar_decoding(run: Run) -> None:
    """Overwrite the decoded registrar events on a full run; otherwise append new events."""
    events = run.decoded(protocol.REGISTRAR_KINDS)
    if run.full:
        run.dataset.replace(tables.DECODED_REGISTRAR, events)
    else:
        store.append_registrar_events(events, run.dataset)


def controller_decoding(run: Run) -> None:
    """Decode all controller events, adding their version and total cost."""
    run.dataset.replace(
        tables.DECODED_CONTROLLER,
        families.with_totals(run.decoded(protocol.CONTROLLER_KINDS)),
    )


def resolver_decoding(run: Run) -> None:
    """Decode all resolver events."""
    run.dataset.replace(tables.DECODED_RESOLVER, run.decoded(protocol.RESOLVER_KINDS))


def registry_decoding(run: Run) -> None:
    """Decode all registry events and precompute the child node hash for downstream stages."""
    events = run.decoded(protocol.REGISTRY_KINDS)
    run.dataset.replace(
        tables.DECODED_REGISTRY,
        events.withColumn("child_node", child_node("node", "label")),
    )


def resolver_state(run: Run) -> None:
    """Store the latest write to each record, sorted by kind so that filters on kind can skip Parquet pages."""
    events, calls = map(
        run.dataset.read, (tables.DECODED_RESOLVER, tables.SET_NAME_CALLS)
    )
    writes = unpack_columns(
        records.latest_writes(
            packed(events, *ADDRESS_COLUMNS), packed(calls), run.dataset.stage
        )
    )
    run.dataset.replace(tables.RESOLVER_STATE, writes.sortWithinPartitions("kind"))


def registry_state(run: Run) -> None:
    """Store each node's creation, latest owner and latest resolver, with its label from the dictionary."""
    events = run.node_events()
    state = registry_operators.node_state(packed(events, *ADDRESS_COLUMNS))
    named_nodes = registry_operators.named_nodes(
        state, labels.prefilter_dictionary(events, run.dataset.read(tables.LABEL_DICT))
    )
    run.dataset.replace(tables.REGISTRY_STATE, named_nodes)


def resolver_collections(run: Run) -> None:
    """Aggregate each node's records into lists and summarise its edit activity."""
    events, writes = map(
        run.dataset.read, (tables.DECODED_RESOLVER, tables.RESOLVER_STATE)
    )
    flagged_events = flag_possible_duplicates(events, run.dataset.stage)
    store.replace_tables(
        run.dataset,
        {
            tables.RESOLVER_ACTIVITY: unpack_columns(
                activity.resolver_activity(packed(flagged_events))
            ),
            tables.TEXT_KEYS: unpack_columns(
                records.text_keys(packed(events), run.dataset.stage)
            ),
            tables.TEXT_RECORDS: unpack_columns(records.text_records(packed(writes))),
            tables.COIN_ADDRESSES: unpack_columns(
                records.coin_addresses(packed(writes))
            ),
            tables.ABIS: records.abis(writes),
            tables.INTERFACES: records.interfaces(writes),
            tables.AUTHORIZATIONS: records.authorizations(writes),
        },
    )


def registry_collections(run: Run) -> None:
    """Build the name hierarchy table and summarise each node's changes."""
    flagged_events = flag_possible_duplicates(run.node_events(), run.dataset.stage)
    store.replace_tables(
        run.dataset,
        {
            tables.REGISTRY_ACTIVITY: unpack_columns(
                activity.registry_activity(packed(flagged_events, *ADDRESS_COLUMNS))
            ),
            tables.NAME_HIERARCHY: registry_operators.build_hierarchy(
                run.dataset.read(tables.REGISTRY_STATE)
            ),
        },
    )


def resolvers(run: Run) -> None:
    """Build the resolvers table, its clustered copy and its statistics."""
    resolvers_df = unpack_columns(
        records.resolvers(packed(run.dataset.read(tables.RESOLVER_STATE), "addr"))
    )
    store.replace_resolvers(
        resolvers_df,
        run.dataset,
        run.as_of,
        [tables.RESOLVERS_CLUSTERED, tables.RESOLVER_STATS],
    )


def registry(run: Run) -> None:
    """Build the registry table."""
    nodes = packed(run.dataset.read(tables.REGISTRY_STATE))
    run.dataset.replace(
        tables.REGISTRY, unpack_columns(registry_operators.build_registry(nodes))
    )


def registration_periods(run: Run) -> None:
    """Build the registration periods table."""
    events = flag_possible_duplicates(
        run.ledger_events().where(in_list("kind", protocol.LEDGER_KINDS)),
        run.dataset.stage,
    )
    periods = registrations.periods(
        run.dataset.stage(registrations.ledger_entries(packed(events))),
        run.dataset.read(tables.LABEL_DICT),
        derive.pool_prices(run.source, run.price_pool),
        run.dataset.stage,
    )
    store.replace_periods(periods, run.dataset)


def reverse_records(run: Run) -> None:
    """Build the reverse records table."""
    validated_records = resolution.reverse_records(
        run.dataset.read(tables.RESOLVER_STATE)
    )
    run.dataset.replace(tables.REVERSE_RECORDS, validated_records)


def resolutions(run: Run) -> None:
    """Build the resolutions table. As the final stage, this also publishes the views over the output tables."""
    nodes, node_records = map(run.dataset.read, (tables.REGISTRY, tables.RESOLVERS))
    resolutions_df = resolution.build_resolutions(
        packed(nodes), packed(node_records, "addr")
    )
    run.dataset.replace(tables.RESOLUTIONS, unpack_columns(resolutions_df))
    published.publish_views(run.dataset, run.as_of)


Stage = Callable[[Run], None]

# Tiers are listed in dependency order. Stages within a tier are independent of each other.
PREPARATION_TIER: tuple[Stage, ...] = (setup, call_mining)
REFRESH_TIERS: tuple[tuple[Stage, ...], ...] = (
    (extraction,),
    (registrar_decoding, controller_decoding, resolver_decoding, registry_decoding),
    (resolver_state, registry_state),
    (
        resolver_collections,
        registry_collections,
        resolvers,
        registry,
        registration_periods,
        reverse_records,
    ),
    (resolutions,),
)
REBUILD_TIERS = (PREPARATION_TIER + REFRESH_TIERS[0], *REFRESH_TIERS[1:])
STAGES: dict[str, Stage] = {
    stage.__name__: stage for tier in REBUILD_TIERS for stage in tier
}
PREPARATION_STAGE_NAMES = tuple(stage.__name__ for stage in PREPARATION_TIER)
REFRESH_STAGE_NAMES = tuple(stage.__name__ for tier in REFRESH_TIERS for stage in tier)


def run_stages(run: Run, stage_names: Sequence[str]) -> None:
    """Run the named stages in dependency order. Raises ``StepFailed`` for the first one that fails."""
    if unknown_stages := sorted(set(stage_names) - set(STAGES)):
        raise ValueError(
            f"unknown stage {', '.join(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    run = replace(run, source=store.with_stored_contracts(run.source, run.dataset))
    for tier in REBUILD_TIERS:
        selected_stages = {
            stage.__name__: partial(stage, run)
            for stage in tier
            if stage.__name__ in stage_names
        }
        run_together(run.dataset.spark, selected_stages)
