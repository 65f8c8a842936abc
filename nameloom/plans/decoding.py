"""Jobs that decode logs and run data quality checks on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nameloom import protocol
from nameloom.operators import decode, families, quality
from nameloom.operators.content import with_content_pointer
from nameloom.operators.ordering import LOG_KEY, deduplicate_logs
from nameloom.plans import derive, tables
from nameloom.sources.chain import Inputs, open_source
from nameloom.sources.dataset import Dataset, Table


def decode_registry_events(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the registry's owner, resolver and TTL events by kind."""
    published = _store_decoded(
        spark, inputs, target, tables.DECODED_REGISTRY, protocol.REGISTRY_KINDS
    )
    return families.registry_events(published)


def decode_resolver_events(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the resolvers' address, text, content hash, name, public key, interface and authorization events by kind."""
    published = _store_decoded(
        spark, inputs, target, tables.DECODED_RESOLVER, protocol.RESOLVER_KINDS
    )
    return families.resolver_events(published)


def decode_controller_events(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the registrations and renewals of all controller versions by kind, with exact costs."""
    events = decode.drop_payload(
        derive.events(open_source(spark, inputs), *protocol.CONTROLLER_KINDS)
    )
    published = Dataset(spark, target).publish(
        tables.DECODED_CONTROLLER, families.with_totals(events)
    )
    return families.controller_events(published)


def decode_registrar_events(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the registrar's migrations, registrations, renewals and token transfers by kind."""
    published = _store_decoded(
        spark, inputs, target, tables.DECODED_REGISTRAR, protocol.REGISTRAR_KINDS
    )
    return families.registrar_events(published)


def decode_wrapper_events(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the wrapper's wraps, unwraps, fuse and expiry changes, transfers and approvals by kind."""
    published = _store_decoded(
        spark, inputs, target, tables.DECODED_WRAPPER, protocol.WRAPPER_KINDS
    )
    return families.wrapper_events(published)


def decode_by_catalog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode every event field to a string using only the catalog, so new event kinds need no code changes."""
    source = open_source(spark, inputs)
    events = decode.select_matching_logs(derive.tracked_logs(source), source.layouts())
    fields = decode.parameters(
        deduplicate_logs(events, "family", "kind", "data", "topics"), source.layouts()
    )
    return fields.select(*LOG_KEY, "param_name", "family", "kind", "param_value")


def content_pointers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every content hash ever set, with its storage network and decoded value."""
    events = derive.events(open_source(spark, inputs), "contenthash_changed")
    pointers = with_content_pointer(deduplicate_logs(events, "address", "node", "hash"))
    return pointers.select(
        *LOG_KEY,
        "address",
        "node",
        "raw_contenthash",
        "content_type",
        "decoded_contenthash",
    )


def malformed_log_audit(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Quarantine the tracked logs that cannot be fully decoded, and return them with the failure reason."""
    source = open_source(spark, inputs)
    malformed_logs = quality.find_malformed_logs(
        derive.tracked_logs(source), source.layouts()
    )
    published = Dataset(spark, target).publish(tables.QUARANTINE, malformed_logs)
    return published.select(*LOG_KEY, "address", "family", "kind", "problem")


def registrar_reconciliation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the registrations and renewals that do not match between the controllers and the registrar."""
    kinds = (*protocol.CONTROLLER_KINDS, "registrar_registered", "registrar_renewed")
    return quality.reconcile_registrar(
        derive.events(open_source(spark, inputs), *kinds)
    )


def _store_decoded(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None,
    table: Table,
    kinds: Sequence[str],
) -> DataFrame:
    events = derive.events(open_source(spark, inputs), *kinds)
    return Dataset(spark, target).publish(table, decode.drop_payload(events))
