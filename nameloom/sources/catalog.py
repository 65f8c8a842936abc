"""Configuration tables for tracked contracts and their event layouts.

Both are collected to the driver, subject to a size limit, and used as literals. This avoids joins and lets
predicate pushdown skip Parquet row groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from nameloom.sources.scratch import collect_bounded


@dataclass(frozen=True)
class Contract:
    """A contract whose logs are tracked from ``start_micros`` (microseconds since the Unix epoch) onwards."""

    address: str
    family: str
    start_micros: int
    mine_calls: bool = False


@dataclass(frozen=True)
class EventField:
    """An event parameter. ``slot`` is its topic index if indexed, otherwise its word index in the log data."""

    name: str
    abi_type: str
    indexed: bool
    slot: int

    @property
    def shape(self) -> str:
        """How the field is decoded: address, topic, list, string, bytes, bool, number or word."""
        if self.abi_type == "address":
            return "address"
        if self.indexed:
            return "topic"
        if self.abi_type.endswith("[]"):
            return "list"
        if self.abi_type in ("string", "bytes", "bool"):
            return self.abi_type
        return "number" if self.abi_type.startswith(("uint", "int")) else "word"

    @property
    def dynamic(self) -> bool:
        """Whether the field's ABI word holds an offset to its content."""
        return self.shape in ("list", "string", "bytes")


@dataclass(frozen=True)
class EventLayout:
    """The ABI layout of one event kind, matching logs from ``family`` whose first topic is ``topic0``."""

    kind: str
    family: str
    event_name: str
    topic0: str
    fields: tuple[EventField, ...]


def distinct_families(entries: Iterable[Contract | EventLayout]) -> list[str]:
    """Return the sorted, distinct families of the given contracts or layouts."""
    return sorted({entry.family for entry in entries})


def read_contracts(df: DataFrame) -> list[Contract]:
    """Collect the tracked contracts table into a list sorted by address."""
    contracts_df = df.selectExpr(
        "address", "family", "unix_micros(start_time)", "mine_calls"
    )
    return [
        Contract(*row)
        for row in sorted(collect_bounded(contracts_df, "tracked contracts"))
    ]


def contracts_to_df(spark: SparkSession, contracts: Iterable[Contract]) -> DataFrame:
    """Convert contracts to a DataFrame with the tracked contracts schema."""
    schema = pa.schema(
        {
            "address": "string",
            "family": "string",
            "start_micros": "int64",
            "mine_calls": "bool",
        }
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, contracts)), schema)
    )
    return df.selectExpr(
        "address",
        "family",
        "timestamp_micros(start_micros) AS start_time",
        "mine_calls",
    )


def read_event_layouts(df: DataFrame) -> dict[str, EventLayout]:
    """Collect the event catalog into layouts keyed by event kind."""
    rows = sorted(collect_bounded(df, "event layouts"), key=lambda row: row.kind)
    return {
        row.kind: EventLayout(
            row.kind,
            row.family,
            row.event_name,
            row.topic0,
            _assign_field_slots(row.params),
        )
        for row in rows
    }


def _assign_field_slots(params: Iterable[Row]) -> tuple[EventField, ...]:
    topic_slots, data_slots = count(1), count(0)
    return tuple(
        EventField(
            param.name,
            param.abi_type,
            param.is_indexed,
            next(topic_slots if param.is_indexed else data_slots),
        )
        for param in params
    )
