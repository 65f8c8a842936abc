"""Skew-resistant window operations over each key's ordered events.

A window partitioned by the key alone would send a hot key's entire history to one task. Instead, rows are
range-partitioned by (key, event order) into similarly sized *chunks*. Windows run per key and chunk, and
aggregates over the key's other chunks are joined in as *carries*. Only keys that span a chunk boundary
have a carry, so there are at most two per chunk regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nameloom.functions.sqltext import in_list
from nameloom.operators.ordering import EVENT_ORDER, event_struct_sql
from nameloom.session import get_shuffle_partitions
from nameloom.sources.scratch import collect_bounded, materialize

CHUNK_COLUMN = "_chunk"


@dataclass(frozen=True)
class CrossChunkAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a SQL expression over a key's preceding chunks (following, if ``later``)."""

    aggregate: Callable[[Column | str], Column]
    expression: str
    later: bool = False


class ChunkedEvents:
    """Deduplicated events, range-partitioned into chunks by a non-null string ``key`` and event order.

    ``rows`` is materialized because range boundaries are sampled and would differ between evaluations.
    ``window`` orders a key's events within a single chunk.
    """

    def __init__(self, events: DataFrame, key: str):
        self.key = key
        partitioned = events.repartitionByRange(key, *EVENT_ORDER)
        self.rows = materialize(
            partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id())
        )
        self.window = Window.partitionBy(key, CHUNK_COLUMN).orderBy(*EVENT_ORDER)
        key_bounds = self.rows.groupBy(CHUNK_COLUMN).agg(
            F.min(key).alias("first"), F.max(key).alias("last")
        )
        sorted_bounds = sorted(
            collect_bounded(
                key_bounds, "chunks", get_shuffle_partitions(events.sparkSession)
            )
        )
        self._straddling = sorted(
            {
                left.last
                for left, right in pairwise(sorted_bounds)
                if left.last == right.first
            }
        )

    def with_carries(self, df: DataFrame, **carries: CrossChunkAggregate) -> DataFrame:
        """Add one column per cross-chunk aggregate to ``df``, which must be ``self.rows`` or derived from it.

        A column is null where the key has no rows in the chunks being aggregated.
        """
        chunk_aggregates = (
            df.where(in_list(self.key, self._straddling))
            .groupBy(self.key, CHUNK_COLUMN)
            .agg(
                *(
                    carry.aggregate(F.expr(carry.expression)).alias(name)
                    for name, carry in carries.items()
                )
            )
        )
        carry_values = chunk_aggregates.withColumns(
            {
                name: carry.aggregate(name).over(self._other_chunks(carry))
                for name, carry in carries.items()
            }
        )
        return df.join(F.broadcast(carry_values), [self.key, CHUNK_COLUMN], "left")

    def with_last(
        self, df: DataFrame, output_col: str, *value_cols: str, where: str
    ) -> DataFrame:
        """Forward-fill a struct of ``value_cols`` from the key's latest event matching ``where``; null if none yet."""
        event_sql = f"if({where}, {event_struct_sql(*value_cols)}, NULL)"
        last_in_chunk = F.max(F.expr(event_sql)).over(
            self.window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self.with_carries(
            df, **{output_col: CrossChunkAggregate(F.max, event_sql)}
        ).withColumn(output_col, F.coalesce(last_in_chunk, output_col))

    def with_previous(
        self, df: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        """Add ``output_col`` as the lag of ``value_col`` across chunks; null for the key's first event."""
        previous_in_chunk = F.lag(F.expr(event_struct_sql(value_col))).over(self.window)
        df_with_carry = self.with_carries(
            df, **{output_col: CrossChunkAggregate(F.max, event_struct_sql(value_col))}
        )
        return df_with_carry.withColumn(
            output_col, F.coalesce(previous_in_chunk, output_col)[value_col]
        )

    def versions(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return the events that change a key's ``value_col``, with ``version_no``, ``valid_from`` and ``valid_to``.

        The initial value is null, versions are numbered from 1, and the current version has a null ``valid_to``.
        """
        changes = self.with_previous(df, "previous", value_col).where(
            f"{value_col} IS DISTINCT FROM previous"
        )
        carries = {
            "earlier": CrossChunkAggregate(F.sum, "1"),
            "next_from": CrossChunkAggregate(F.min, "block_timestamp", later=True),
        }
        return self.with_carries(changes, **carries).select(
            *df.columns,
            (F.row_number().over(self.window) + F.expr("coalesce(earlier, 0)")).alias(
                "version_no"
            ),
            F.col("block_timestamp").alias("valid_from"),
            F.coalesce(F.lead("block_timestamp").over(self.window), "next_from").alias(
                "valid_to"
            ),
        )

    def _other_chunks(self, carry: CrossChunkAggregate) -> WindowSpec:
        chunk_window = Window.partitionBy(self.key).orderBy(
            F.desc(CHUNK_COLUMN) if carry.later else F.asc(CHUNK_COLUMN)
        )
        return chunk_window.rowsBetween(Window.unboundedPreceding, -1)
