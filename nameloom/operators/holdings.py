"""Compute the ownership of name tokens."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.times import expiry_time, is_unreleased
from nameloom.operators.joins import lookup_join
from nameloom.operators.ordering import last_event
from nameloom.protocol import ZERO_ADDRESS


def token_holders(events: DataFrame, as_of: datetime) -> DataFrame:
    """Rank wallets by the number of unreleased names they hold, using ledger events and registrar transfers.

    Ranks are computed from a histogram of name counts to avoid sorting all holders in one task. With ``n`` names
    there are fewer than ``sqrt(2n)`` distinct counts, so the unpartitioned window is always small.
    """
    holdings = (
        events.where("labelhash IS NOT NULL")
        .groupBy("labelhash")
        .agg(
            F.max(expiry_time("expires")).alias("expires_at"),
            last_event("to_address", where="kind = 'registrar_transfer'")[
                "to_address"
            ].alias("holder"),
        )
        .where(is_unreleased("expires_at", as_of) & (F.col("holder") != ZERO_ADDRESS))
        .groupBy("holder")
        .agg(F.count("*").alias("names"))
    )
    ranks = (
        holdings.groupBy("names")
        .agg(F.count("*").alias("holders"))
        .selectExpr(
            "names",
            "names / sum(names * holders) OVER () AS share",
            "1 + sum(holders) OVER (ORDER BY names DESC) - holders AS holder_rank",
        )
    )
    return lookup_join(holdings, ranks, "names").select(
        "holder", "names", "share", "holder_rank"
    )


def wrapped_names(events: DataFrame) -> DataFrame:
    """Return the holder, fuses and expiry of every currently wrapped name, per wrapper contract."""
    node_events = events.withColumn(
        "node", F.expr("explode(coalesce(token_ids, array(coalesce(token_id, node))))")
    )
    return (
        node_events.where("node IS NOT NULL")
        .groupBy("node", "address")
        .agg(
            last_event("to_address", where="to_address IS NOT NULL").alias("move"),
            last_event("fuses", where="kind IN ('name_wrapped', 'fuses_set')").alias(
                "fusing"
            ),
            last_event(
                "expiry", where="kind IN ('name_wrapped', 'expiry_extended')"
            ).alias("term"),
        )
        .where(f"move.to_address != '{ZERO_ADDRESS}'")
        .selectExpr(
            "address",
            "node",
            "move.to_address AS holder",
            "move.block_timestamp AS held_since",
            "fusing.fuses",
            "term.expiry",
        )
    )
