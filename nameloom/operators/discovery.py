"""Discover resolver contracts that are used by names but are not yet tracked.

Anyone can deploy a resolver, so the set is unbounded and is kept in DataFrames rather than collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.sqltext import in_list
from nameloom.operators.joins import bloom_prefilter, size_aware_join
from nameloom.operators.ordering import LOG_KEY
from nameloom.protocol import ZERO_ADDRESS
from nameloom.sources.catalog import EventLayout
from nameloom.sources.scratch import materialize


def get_untracked_resolver_logs(
    logs: DataFrame, new_resolver_events: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Return all logs from addresses that are referenced by a ``new_resolver`` event but are not in ``tracked``."""
    resolvers = (
        new_resolver_events.where(f"resolver != '{ZERO_ADDRESS}'")
        .selectExpr("resolver AS address")
        .distinct()
    )
    untracked = materialize(resolvers.join(tracked, "address", "left_anti"))
    return size_aware_join(
        bloom_prefilter(logs, untracked, "address"),
        untracked,
        "address",
        spread_by=LOG_KEY,
        how="inner",
    )


def find_active_resolvers(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Return the contracts that have emitted a resolver event, each tracked from its first log of any kind."""
    is_resolver_event = in_list(
        "get(topics, 0)",
        [layout.topic0 for layout in layouts if layout.family == "resolver"],
    )
    return (
        logs.groupBy("address")
        .agg(
            F.min("block_timestamp").alias("start_time"),
            F.expr(f"bool_or({is_resolver_event}) AS works"),
        )
        .where("works")
        .selectExpr(
            "address", "'resolver' AS family", "start_time", "false AS mine_calls"
        )
    )
