"""Jobs that ingest the service's logs, calls and transactions into a dataset."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nameloom import defaults, protocol
from nameloom.operators import decode, extract, incremental
from nameloom.operators.ordering import LOG_KEY
from nameloom.plans import derive, maintenance, store, tables
from nameloom.sources.chain import LOG_COLUMNS, Inputs, open_source
from nameloom.sources.dataset import RUN_COLUMN, Dataset
from nameloom.sources.scratch import materialize_report


def extract_raw_logs(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the logs of the tracked contracts by family, including malformed and duplicate logs."""
    dataset = Dataset(spark, target)
    store.replace_raw_logs(open_source(spark, inputs), dataset)
    return dataset.read(tables.RAW_LOGS).select("family", *LOG_COLUMNS)


def extract_logs_incremental(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    earlier_runs: Sequence[datetime] = defaults.EARLIER_REFRESHES,
) -> DataFrame:
    """Incrementally append raw logs past each family's high-water marks, and return each with its ingestion run.

    Each timestamp in ``earlier_runs`` is the arrival-time cutoff for one run. A final run has no cutoff.
    """
    dataset = Dataset(spark, target)
    for source_snapshot in open_source(spark, inputs).history(
        earlier_runs, by="loaded_at"
    ):
        store.append_raw_logs(source_snapshot, dataset)
    return dataset.read(tables.RAW_LOGS).select(
        "family", *LOG_KEY, "block_number", "block_timestamp", RUN_COLUMN
    )


def late_log_backfill(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    earlier_runs: Sequence[datetime] = defaults.EARLIER_REFRESHES,
) -> DataFrame:
    """Extract logs incrementally, then backfill and return the late-arriving logs that those runs missed."""
    source = open_source(spark, inputs)
    dataset = Dataset(spark, target)
    for source_snapshot in source.history(earlier_runs, by="loaded_at"):
        store.append_raw_logs(source_snapshot, dataset)
    late_logs = maintenance.backfill(source, dataset)
    return late_logs.select(
        *LOG_KEY, "family", "block_number", "block_timestamp", "loaded_at"
    )


def registrar_events_append(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    earlier_runs: Sequence[datetime] = defaults.EARLIER_REFRESHES,
) -> DataFrame:
    """Incrementally append registrar events, and return the stored migrations, registrations and renewals.

    Each timestamp in ``earlier_runs`` is the arrival-time cutoff for one run. A final run has no cutoff.
    """
    dataset = Dataset(spark, target)
    for source_snapshot in open_source(spark, inputs).history(
        earlier_runs, by="loaded_at"
    ):
        events = decode.drop_payload(
            derive.events(source_snapshot, *protocol.REGISTRAR_KINDS)
        )
        store.append_registrar_events(
            events.where(events.kind.isin(*protocol.REGISTRATION_PERIOD_KINDS)), dataset
        )
    stored_events = dataset.read(tables.DECODED_REGISTRAR)
    period_events = stored_events.where(
        stored_events.kind.isin(*protocol.REGISTRATION_PERIOD_KINDS)
    )
    return period_events.select(
        "kind", *LOG_KEY, "block_timestamp", "labelhash", "owner", "expires", RUN_COLUMN
    )


def ingest_checkpoint(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    earlier_runs: Sequence[datetime] = defaults.EARLIER_REFRESHES,
) -> DataFrame:
    """Advance the single-row checkpoint on each run, and return its state at the start and after each run.

    Each timestamp in ``earlier_runs`` is the exclusive block-time cutoff for one run. A final run has no cutoff.
    """
    dataset = Dataset(spark, target)

    def snapshot_checkpoint(run_no: int) -> DataFrame:
        return materialize_report(
            dataset.read(tables.CHECKPOINT).selectExpr(
                f"{run_no} AS run_no", "* EXCEPT (last_updated)"
            )
        )

    store.ensure_checkpoint(dataset)
    checkpoints = [snapshot_checkpoint(0)]
    for source_snapshot in open_source(spark, inputs).history(earlier_runs):
        store.advance_checkpoint(
            derive.tracked_logs(source_snapshot, "resolver"), dataset
        )
        checkpoints.append(snapshot_checkpoint(len(checkpoints)))
    return reduce(DataFrame.union, checkpoints)


def ingest_lag(
    spark: SparkSession,
    inputs: Inputs,
    last_refresh: datetime = defaults.LAST_REFRESH,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Compute the ingestion lag, in blocks, of a dataset last refreshed at ``last_refresh``."""
    source = open_source(spark, inputs)
    processed_logs = derive.tracked_logs(source.before(last_refresh), "resolver")
    checkpoint = processed_logs.selectExpr("block_number AS last_processed_block")
    return incremental.compute_block_lag(source.logs(), checkpoint, as_of)


def set_name_calls(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the reverse names set by legacy resolver calls that emitted no event."""
    calls = derive.set_name_calls(open_source(spark, inputs))
    return Dataset(spark, target).publish(tables.SET_NAME_CALLS, calls)


def controller_traces(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write the execution traces of all calls to the registration controllers."""
    source = open_source(spark, inputs)
    traces = extract.filter_contract_traces(
        source.table("chain_traces"), source.contracts("controller")
    )
    return Dataset(spark, target).publish(tables.CONTROLLER_TRACES, traces)


def contract_interactions(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write all transactions sent to the tracked contracts, for use in cost and gas analysis."""
    transactions = derive.interactions(open_source(spark, inputs))
    interactions = transactions.selectExpr(
        "transaction_hash", "family", "* EXCEPT (transaction_hash, family)"
    )
    return Dataset(spark, target).publish(tables.INTERACTIONS, interactions)
