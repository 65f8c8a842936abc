"""Search and summarise text records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nameloom.operators.joins import lookup_join
from nameloom.operators.ordering import event_struct_sql
from nameloom.operators.records import RESOLVER_NODE_KEY, IS_TEXT_RECORD


def text_value(key: str) -> Column:
    """Return the value of ``key`` in a row's ``text_records``, or null if the key is missing."""
    return F.get(F.filter("text_records", lambda record: record["key"] == key), 0)[
        "value"
    ]


def has_text_record(key: str, value: str | None = None) -> Column:
    """Check whether a row's ``text_records`` contain ``key`` and, if given, its ``value`` matches. Never null."""
    return (
        text_value(key).isNotNull()
        if value is None
        else text_value(key).eqNullSafe(value)
    )


def live_text_records(writes: DataFrame, current_resolvers: DataFrame) -> DataFrame:
    """Return the text records visible to clients: on the node's current resolver, not empty and not invalidated.

    A version change invalidates all earlier records of its node on that contract. ``writes`` are the latest
    writes for the text event kinds and ``version_changed``.
    """
    version_changes = writes.where("kind = 'version_changed'").selectExpr(
        *RESOLVER_NODE_KEY, f"{event_struct_sql()} AS wipe"
    )
    resolver_lookup = current_resolvers.selectExpr("node", "resolver AS address").join(
        version_changes, list(RESOLVER_NODE_KEY), "left"
    )
    nonempty_records = writes.where(
        f"{IS_TEXT_RECORD} AND text_value IS DISTINCT FROM ''"
    )
    return (
        lookup_join(nonempty_records, resolver_lookup, *RESOLVER_NODE_KEY, how="inner")
        .where(f"wipe IS NULL OR wipe < {event_struct_sql()}")
        .selectExpr(
            "node",
            "text_key",
            "address AS resolver",
            "text_value",
            "block_timestamp AS updated_at",
        )
    )


def text_key_usage(writes: DataFrame) -> DataFrame:
    """Compute the record, node and distinct value counts and the most frequent value for each text key.

    Records are heavily skewed towards a few keys, so they are pre-aggregated by key and value.
    """
    records = writes.where(IS_TEXT_RECORD).selectExpr(
        "text_key", "node", "nullif(text_value, '') AS value"
    )
    value_stats = (
        records.groupBy("text_key", "value")
        .agg(F.count("*").alias("uses"))
        .groupBy("text_key")
        .agg(
            F.expr("sum(uses) AS records"),
            F.expr("sum(if(value IS NULL, 0, uses)) AS filled"),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                "(min(struct(-uses, value)) FILTER (WHERE value IS NOT NULL)).value AS top_value"
            ),
        )
    )
    node_counts = records.groupBy("text_key").agg(
        F.count_distinct("node").alias("nodes")
    )
    return value_stats.join(node_counts, "text_key").select(
        "text_key", "records", "nodes", "filled", "distinct_values", "top_value"
    )
