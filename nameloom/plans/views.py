"""Temporary views that expose a built dataset to SQL users."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from nameloom import defaults
from nameloom.operators import expiry, records, registry, resolution
from nameloom.operators.decode import ENVELOPE_COLUMNS
from nameloom.plans import tables
from nameloom.plans.stages import Run
from nameloom.sources.catalog import distinct_families
from nameloom.sources.chain import LOG_COLUMNS, ChainSource
from nameloom.sources.dataset import Dataset


def register_views(
    source: ChainSource, dataset: Dataset, as_of: datetime = defaults.AS_OF
) -> list[str]:
    """Register the stored tables, log views and derived views as temporary views and return their sorted names."""
    table_views = {table.name: dataset.read(table) for table in dataset.tables()}
    views = (
        table_views | log_views(source, dataset) | derived_views(source, dataset, as_of)
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def log_views(source: ChainSource, dataset: Dataset) -> dict[str, DataFrame]:
    """Build a ``raw_<family>`` view of each family's logs and a ``decoded_<kind>`` view of each kind's fields.

    Each view reads only its own partition.
    """
    raw_logs = dataset.read(tables.RAW_LOGS)
    views = {
        f"raw_{family}": raw_logs.where(raw_logs.family == family).select(*LOG_COLUMNS)
        for family in distinct_families(source.contracts())
    }
    events_by_family = {
        family: dataset.read(table)
        for family, table in tables.DECODED_BY_FAMILY.items()
        if dataset.exists(table)
    }
    for layout in source.layouts():
        if (events := events_by_family.get(layout.family)) is not None:
            derived_columns = (
                ["cost", "version"] if layout.family == "controller" else []
            )
            columns = dict.fromkeys(
                [*(field.name for field in layout.fields), *derived_columns]
            )
            views[f"decoded_{layout.kind}"] = events.where(
                events.kind == layout.kind
            ).select(*ENVELOPE_COLUMNS, *columns)
    return views


def derived_views(
    source: ChainSource, dataset: Dataset, as_of: datetime
) -> dict[str, DataFrame]:
    """Build the views of current record values, resolver summaries and active names."""
    nodes, writes = map(dataset.read, (tables.REGISTRY_STATE, tables.RESOLVER_STATE))
    resolvers, dictionary = map(dataset.read, (tables.RESOLVERS, tables.LABEL_DICT))
    active_names = expiry.active_names(
        Run(source, dataset).ledger_events(), dictionary, as_of
    )
    return {
        "registry_owners": registry.current_owners(nodes),
        "registry_resolvers": registry.current_resolvers(nodes),
        "registry_first_labels": registry.node_creations(nodes),
        "resolver_eth_addresses": records.eth_addresses(writes),
        "resolver_contenthashes": records.contenthashes(writes),
        "resolver_reverse_names": records.reverse_names(writes),
        "resolver_pubkeys": records.pubkeys(writes),
        "reverse_claims_unvalidated": resolution.unvalidated_claims(writes),
        "resolvers_extended": resolution.extended_resolvers(resolvers, nodes),
        "nonempty_resolvers": resolution.nonempty_resolvers(resolvers),
        "active_names": active_names,
        "active_registry": resolution.active_registry(
            dataset.read(tables.REGISTRY), active_names
        ),
        "active_resolutions": resolution.active_resolutions(
            dataset.read(tables.RESOLUTIONS), active_names
        ),
    }
