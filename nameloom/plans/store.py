"""Helpers for writing dataset tables, shared by pipeline stages and standalone jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.hashing import hash_to_bytes
from nameloom.functions.packing import packed, unpack_columns
from nameloom.operators import incremental, resolution
from nameloom.plans import derive, tables
from nameloom.plans.steps import run_together
from nameloom.sources.chain import LOG_COLUMNS, LOG_SCHEMA, ChainSource
from nameloom.sources.dataset import Dataset
from nameloom.sources.scratch import materialize
from nameloom.sources.versions import Table

_RAW_LOG_SORT_COLUMNS = ("family", "block_number", "log_index")


def replace_tables(dataset: Dataset, dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite multiple tables concurrently."""
    writes = {
        table.name: partial(dataset.replace, table, df)
        for table, df in dfs_by_table.items()
    }
    run_together(dataset.spark, writes)


def load_dictionary(source: ChainSource, dataset: Dataset) -> DataFrame:
    """Return the stored label dictionary, loading it from the source first if it is missing or empty."""
    if not dataset.has_rows(tables.LABEL_DICT):
        dataset.replace(tables.LABEL_DICT, derive.dictionary(source))
    return dataset.read(tables.LABEL_DICT)


def append_labels(new_labels: DataFrame, dataset: Dataset) -> DataFrame:
    """Append labels to the dictionary and return them. Expects labels not yet stored, with a hex ``labelhash``."""
    new_labels = materialize(new_labels)
    dataset.append(
        tables.LABEL_DICT,
        new_labels.withColumn("labelhash", hash_to_bytes("labelhash")),
    )
    return new_labels


def with_stored_contracts(source: ChainSource, dataset: Dataset) -> ChainSource:
    """Return the source extended with any additional contracts onboarded in the dataset."""
    if not dataset.exists(tables.CONTRACTS):
        return source
    return source.with_contracts(dataset.read(tables.CONTRACTS))


def replace_raw_logs(source: ChainSource, dataset: Dataset) -> None:
    """Reload all tracked logs in a single scan of the chain, sorted by family, block number and log index."""
    # Duplicates tie on every column. Adding the input partition ID to the sort key spreads them over tasks to limit skew.
    logs = derive.tracked_logs(source).select(
        "family", *LOG_COLUMNS, F.spark_partition_id().alias("split")
    )
    sorted_logs = dataset.stage(packed(logs, "data")).orderBy(
        *_RAW_LOG_SORT_COLUMNS, "split"
    )
    dataset.replace(tables.RAW_LOGS, unpack_columns(sorted_logs.drop("split")))


def append_raw_logs(source: ChainSource, dataset: Dataset) -> None:
    """Append the tracked logs that are newer than the stored logs' high-water marks.

    The new marks are saved in the version metadata, so the stored logs are only scanned after another kind of write.
    """
    dataset.create(tables.RAW_LOGS, f"family string, {LOG_SCHEMA}")
    version = dataset.version(tables.RAW_LOGS)
    marks = version.notes or incremental.high_water_marks(dataset.rows_of(version))
    new_logs = incremental.filter_logs_after_marks(
        source.logs(), source.tracked(), marks
    ).sortWithinPartitions(*_RAW_LOG_SORT_COLUMNS)
    dataset.append(
        version, new_logs, notes=partial(incremental.high_water_marks, earlier=marks)
    )


def with_stored_raw_logs(source: ChainSource, dataset: Dataset) -> ChainSource:
    """Return a source backed by the stored raw logs, where a job's address filter skips other families' files."""
    return with_stored_contracts(source, dataset).with_logs(
        dataset.read(tables.RAW_LOGS).select(*LOG_COLUMNS)
    )


def append_registrar_events(events: DataFrame, dataset: Dataset) -> None:
    """Append decoded registrar events newer than their kind's high-water mark, excluding any already stored."""
    dataset.create(tables.DECODED_REGISTRAR, events.schema)
    version = dataset.version(tables.DECODED_REGISTRAR)
    stored_events = dataset.rows_of(version)
    new_events = incremental.filter_events_after_marks(events, stored_events)
    dataset.append(version, incremental.exclude_stored_logs(new_events, stored_events))


def replace_periods(periods: DataFrame, dataset: Dataset) -> None:
    """Overwrite the registration periods table, sorted in event order. The input may be packed or unpacked."""
    sorted_periods = packed(periods).orderBy(
        "event_timestamp", "log_index", "transaction_hash"
    )
    dataset.replace(tables.REGISTRATION_PERIODS, unpack_columns(sorted_periods))


def replace_resolvers(
    df: DataFrame,
    dataset: Dataset,
    as_of: datetime,
    required_tables: Sequence[Table] = (),
) -> None:
    """Overwrite the resolvers table, then rebuild its clustered copy and statistics.

    Each derived table is written only if it is listed in ``required_tables`` or already exists.
    """
    stored_resolvers = dataset.publish(tables.RESOLVERS, df)
    derived = {
        tables.RESOLVERS_CLUSTERED: stored_resolvers.orderBy("address", "node"),
        tables.RESOLVER_STATS: resolution.resolver_stats(
            packed(stored_resolvers), as_of
        ),
    }
    replace_tables(
        dataset,
        {
            table: derived[table]
            for table in derived
            if table in required_tables or dataset.exists(table)
        },
    )


def ensure_checkpoint(dataset: Dataset) -> None:
    """Create the checkpoint table if it is missing, and seed it with a row of zeros if it is empty."""
    initial_checkpoint = incremental.initial_checkpoint(dataset.spark)
    dataset.create(tables.CHECKPOINT, initial_checkpoint.schema)
    if not dataset.has_rows(tables.CHECKPOINT):
        dataset.replace(tables.CHECKPOINT, initial_checkpoint)


def advance_checkpoint(logs: DataFrame, dataset: Dataset) -> None:
    """Upsert the checkpoint row, given all tracked logs processed so far. Only resolver logs are used."""
    dataset.update(
        tables.CHECKPOINT,
        partial(incremental.progress, logs.where("family = 'resolver'")),
    )
