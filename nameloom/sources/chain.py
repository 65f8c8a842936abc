"""The input tables and their declared schemas."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nameloom.sources.catalog import (
    Contract,
    EventLayout,
    contracts_to_df,
    read_contracts,
    read_event_layouts,
)

LOG_SCHEMA = (
    "block_hash string, block_number bigint, block_timestamp timestamp, transaction_hash string, "
    "transaction_index bigint, log_index bigint, address string, data string, topics array<string>"
)
LOG_COLUMNS = tuple(column.split()[0] for column in LOG_SCHEMA.split(", "))

SCHEMAS = {
    "chain_logs": f"{LOG_SCHEMA}, loaded_at timestamp",
    "chain_traces": (
        "block_number bigint, block_timestamp timestamp, transaction_hash string, trace_type string, "
        "error string, action struct<to_address: string, input: string>"
    ),
    "chain_txs": (
        "transaction_hash string, block_number bigint, block_timestamp timestamp, from_address string, "
        "to_address string, value_wei decimal(38,0), gas_used bigint, gas_price bigint"
    ),
    "pool_syncs": (
        "block_timestamp timestamp, block_number bigint, log_index bigint, contract_address string, "
        "reserve0 string, reserve1 string"
    ),
    "preimages": "hashed string, text string",
    "wordlist": "name string",
    "typed_names": "name string",
    "name_characters": "code_point bigint, mapped_to string, script string, is_mark boolean, right_to_left boolean",
    "name_emoji": "emoji string",
    "name_confusables": "code_point bigint, looks_like string",
    "daily_prices": "price_date date, eth_usd double",
    "tracked_contracts": "address string, family string, start_time timestamp, mine_calls boolean",
    "event_catalog": (
        "kind string, family string, event_name string, topic0 string, "
        "params array<struct<name: string, abi_type: string, is_indexed: boolean>>"
    ),
}


class ChainSource:
    """Reader for the input tables in a directory, each a Parquet file or directory named ``<table>.parquet``.

    The two configuration tables are loaded lazily and cached. ``onboarded`` is an optional stored table of
    additional resolver contracts and has no size limit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.onboarded: DataFrame | None = None
        self._logs: DataFrame | None = None
        self._contracts = cache(lambda: read_contracts(self.table("tracked_contracts")))
        self._layouts = cache(lambda: read_event_layouts(self.table("event_catalog")))

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def logs(self) -> DataFrame:
        """Return all logs available to this source, without filtering by contract."""
        return self.table("chain_logs") if self._logs is None else self._logs

    def with_logs(self, logs: DataFrame) -> ChainSource:
        """Return a copy backed by the given logs, such as a dataset's raw logs, to avoid a full chain scan."""
        new_source = copy.copy(self)
        new_source._logs = logs
        return new_source

    def with_contracts(self, contracts_df: DataFrame) -> ChainSource:
        """Return a copy that also tracks the resolvers in ``contracts_df``. Configured addresses take precedence."""
        new_source = copy.copy(self)
        configured_addresses = [contract.address for contract in self.contracts()]
        new_source.onboarded = contracts_df.where(
            (contracts_df.family == "resolver")
            & ~contracts_df.address.isin(configured_addresses)
        )
        return new_source

    def before(self, cutoff: datetime, by: str = "block_timestamp") -> ChainSource:
        """Return a snapshot of this source with only the logs whose ``by`` column is earlier than ``cutoff``."""
        return self.with_logs(self.logs().where(F.col(by) < F.lit(cutoff)))

    def history(
        self, cutoffs: Sequence[datetime], by: str = "block_timestamp"
    ) -> list[ChainSource]:
        """Return a snapshot for each of ``cutoffs``, followed by the current source."""
        return [*(self.before(cutoff, by) for cutoff in cutoffs), self]

    def contracts(self, *families: str) -> list[Contract]:
        """Return the contracts configured in the source itself, optionally filtered by family."""
        return [
            contract
            for contract in self._contracts()
            if not families or contract.family in families
        ]

    def contract_table(self, *families: str) -> DataFrame:
        """Return the union of the configured and onboarded contracts, optionally filtered by family."""
        configured_df = contracts_to_df(self.spark, self.contracts(*families))
        return (
            configured_df.unionByName(self.onboarded)
            if self._has_onboarded(families)
            else configured_df
        )

    def tracked(self, *families: str) -> list[Contract] | DataFrame:
        """Return the tracked contracts as a list for predicate pushdown, or as a DataFrame if onboarded ones apply."""
        return (
            self.contract_table(*families)
            if self._has_onboarded(families)
            else self.contracts(*families)
        )

    def layouts(self, *kinds: str) -> list[EventLayout]:
        """Return the layouts for the given event kinds, or all layouts if none are given."""
        layouts = self._layouts()
        if missing := [kind for kind in kinds if kind not in layouts]:
            raise ValueError(
                f"the event catalog has no layout for {', '.join(missing)}"
            )
        return [layouts[kind] for kind in kinds or layouts]

    def _has_onboarded(self, families: Sequence[str]) -> bool:
        return self.onboarded is not None and (not families or "resolver" in families)


Inputs = str | ChainSource


def open_source(spark: SparkSession, inputs: Inputs) -> ChainSource:
    """Return ``inputs`` if it is already a ``ChainSource``; otherwise create one for that directory."""
    return inputs if isinstance(inputs, ChainSource) else ChainSource(spark, inputs)
