"""Build each name's address history and attribute payments to its current and stale addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.times import MICROS_PER_DAY, period_number
from nameloom.operators.intervals import (
    merge_aggregates,
    aggregate_since,
    aggregate_within_intervals,
)
from nameloom.operators.joins import bloom_prefilter, salted_join, size_aware_join
from nameloom.operators.ordering import EVENT_ORDER, deduplicate_logs
from nameloom.operators.sequences import ChunkedEvents
from nameloom.protocol import WEI_PER_ETH, ZERO_ADDRESS
from nameloom.sources.scratch import materialize

# Payments are pre-aggregated by time bucket (``slot``) and joined to spans by period (``era``), a whole number of buckets.
_BUCKET_MICROS = 30 * MICROS_PER_DAY
_COHORT_PERIOD_MICROS = 6 * _BUCKET_MICROS
# An address with more spans than this is treated as shared. Otherwise its payments are joined directly to each span.
_SPAN_COUNT_THRESHOLD = 8
# Aggregate functions for merging partial payment totals.
_PAYMENT_AGGREGATIONS = {"payments": F.sum, "wei": F.sum, "first": F.min, "last": F.max}
_OUTPUT_EXPRS = (
    "payments",
    "payers",
    f"wei / {WEI_PER_ETH} AS received_eth",
    "first AS first_paid_at",
    "last AS last_paid_at",
)


def address_history(events: DataFrame) -> DataFrame:
    """Return each node's address versions, numbered from 1, with their ``cause`` and validity interval.

    Expects ``new_resolver`` and ``addr_changed`` events. A node resolves to the address stored on its current
    resolver, even if it was written before the registry assigned that resolver. Unset addresses are null.
    """
    contract = F.expr("if(kind = 'new_resolver', resolver, address) AS contract")
    deduplicated = deduplicate_logs(
        events.where("node IS NOT NULL"),
        "block_timestamp",
        "node",
        "kind",
        "addr",
        contract,
    )
    # A resolver change inherits the last address written on the new resolver contract.
    events_by_record = ChunkedEvents(
        deduplicated.withColumn("record", F.concat_ws("/", "node", "contract")),
        "record",
    )
    events_with_addr = events_by_record.with_last(
        events_by_record.rows, "written", "addr", where="kind = 'addr_changed'"
    ).selectExpr(
        *EVENT_ORDER,
        "node",
        "kind AS cause",
        "contract",
        f"if(contract = '{ZERO_ADDRESS}', NULL, nullif(written.addr, '{ZERO_ADDRESS}')) AS addr",
    )
    # A write is effective only while its contract is the node's active resolver.
    events_by_node = ChunkedEvents(events_with_addr, "node")
    events_with_resolver = events_by_node.with_last(
        events_by_node.rows, "named", "contract", where="cause = 'new_resolver'"
    )
    versions = events_by_node.versions(
        materialize(
            events_with_resolver.where("contract <=> named.contract").drop("named")
        ),
        "addr",
    )
    return versions.select(
        "node", "version_no", "addr", "cause", "valid_from", "valid_to"
    )


def payments_by_name(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate, per node of a materialized ``address_history``, the payments to its address at the time.

    A payment counts in full for every name sharing the address. To avoid join fan-out, names are grouped into a
    *cohort* when their spans on shared addresses differ only in the start of the first and the end of the last.
    Payments are joined once per cohort, then aggregated over each name's own interval. Payments to the name's
    unshared addresses are added to those totals without double-counting payers.
    """
    address_spans = _filter_address_spans(history).select(
        "node", "addr", "valid_from", "valid_to"
    )
    shared_flags = address_spans.groupBy("addr").agg(
        (F.count("*") > _SPAN_COUNT_THRESHOLD).alias("shared")
    )
    spans = materialize(
        salted_join(
            address_spans, shared_flags, "addr", spread_by=["node", "valid_from"]
        )
    )
    members = materialize(_cohort_members(spans.where("shared")))
    spans = materialize(salted_join(spans, members, "node", spread_by=["valid_from"]))
    spans_to_join = spans.where("NOT shared").unionByName(
        _cohort_spans(spans.where("shared")), allowMissingColumns=True
    )
    matched_payments = materialize(
        _join_sums_to_spans(_sum_payments_by_bucket(transactions, spans), spans_to_join)
    )

    shared_payments = matched_payments.where("shared").select(
        "cohort", "payer", "time", *_PAYMENT_AGGREGATIONS
    )
    member_intervals = members.selectExpr(
        "node", "cohort", "start AS valid_from", "stop AS valid_to"
    )
    shared_totals = aggregate_within_intervals(
        member_intervals,
        shared_payments,
        "cohort",
        _PAYMENT_AGGREGATIONS,
        "payer",
        "payers",
    )

    shared_payment_times = shared_payments.withColumn("paid_shared", F.col("time"))
    unshared_payments = aggregate_since(
        matched_payments.where("NOT shared"),
        "start",
        shared_payment_times,
        ["cohort", "payer"],
        {"paid_shared": F.min},
    )
    is_already_counted = (
        "paid_shared IS NOT NULL AND (stop IS NULL OR paid_shared < stop)"
    )
    new_payer_count = F.expr(
        f"count(DISTINCT if({is_already_counted}, NULL, payer)) AS payers"
    )
    unshared_totals = unshared_payments.groupBy("node").agg(
        new_payer_count, *merge_aggregates(_PAYMENT_AGGREGATIONS)
    )
    totals = (
        unshared_totals.union(shared_totals.select(*unshared_totals.columns))
        .groupBy("node")
        .agg(*merge_aggregates(_PAYMENT_AGGREGATIONS | {"payers": F.sum}))
    )
    return totals.where("payments > 0").selectExpr("node", *_OUTPUT_EXPRS)


def stray_payments(
    history: DataFrame, transactions: DataFrame, window_days: int
) -> DataFrame:
    """Aggregate, per closed version of a materialized ``address_history``, later payments to its old address.

    Payments count for ``window_days`` days after the version ends, or until the name resolves to that address
    again if that is sooner. Zero-length versions and versions with no such payments are omitted.
    """
    address_spans = _filter_address_spans(history)
    closed_versions = address_spans.where("valid_to IS NOT NULL").selectExpr(
        "node", "version_no", "addr", "valid_to AS valid_from"
    )
    span_starts = address_spans.selectExpr(
        "node", "addr", "valid_from AS time", "valid_from AS valid_to"
    )
    window_end = F.timestamp_micros(
        F.unix_micros("valid_from") + window_days * MICROS_PER_DAY
    )
    stale_intervals = aggregate_since(
        closed_versions,
        "valid_from",
        span_starts,
        ["node", "addr"],
        {"valid_to": F.min},
    )
    stale_intervals = materialize(
        stale_intervals.withColumn("valid_to", F.least("valid_to", window_end))
    )
    payment_sums = _sum_payments_by_bucket(transactions, stale_intervals).selectExpr(
        "addr", "payer", "first AS time", *_PAYMENT_AGGREGATIONS
    )
    return (
        aggregate_within_intervals(
            stale_intervals,
            payment_sums,
            "addr",
            _PAYMENT_AGGREGATIONS,
            "payer",
            "payers",
        )
        .where("payments > 0")
        .selectExpr(
            "node",
            "version_no",
            "addr AS old_addr",
            "valid_from AS left_at",
            *_OUTPUT_EXPRS,
        )
    )


def _filter_address_spans(history: DataFrame) -> DataFrame:
    return history.where("addr IS NOT NULL AND valid_to IS DISTINCT FROM valid_from")


def _cohort_members(spans: DataFrame) -> DataFrame:
    """Return each node's ``cohort``, the ``start`` of its first span and the ``stop`` of its last (null if open)."""

    def digest_sql(chunk_index: int, exprs: str) -> str:
        return f"cast(conv(substring(sha2(concat_ws('/', {exprs}), 256), {16 * chunk_index + 1}, 16), 16, 10) AS decimal(20))"

    start = "min(valid_from)"
    stop = "max_by(valid_to, valid_from)"
    last_addr = "max_by(addr, valid_from)"
    # Fingerprint the spans by summing their digests, since one node may have too many to collect.
    digest_sums = (
        f"sum({digest_sql(chunk_index, 'unix_micros(valid_from)')}) - {digest_sql(chunk_index, f'unix_micros({start})')}"
        f" + sum({digest_sql(chunk_index, 'addr, unix_micros(valid_to)')})"
        f" - {digest_sql(chunk_index, f'{last_addr}, unix_micros({stop})')} + {digest_sql(chunk_index, last_addr)}"
        for chunk_index in range(2)
    )
    cohort_expr = f"unhex(md5(concat_ws('/', {', '.join(digest_sums)}))) AS cohort"
    return spans.groupBy("node").agg(
        *map(F.expr, [cohort_expr, f"{start} AS start", f"{stop} AS stop"])
    )


def _cohort_spans(spans: DataFrame) -> DataFrame:
    """Merge the spans of each cohort's members into spans that cover them all."""
    latest_end = F.expr(
        "if(bool_or(valid_to IS NULL), NULL, max(valid_to)) AS valid_to"
    )
    return (
        spans.groupBy(
            "shared",
            "cohort",
            "addr",
            F.expr("nullif(valid_from, start) AS common_start"),
        )
        .agg(F.min("valid_from").alias("valid_from"), latest_end)
        .drop("common_start")
    )


def _sum_payments_by_bucket(transactions: DataFrame, spans: DataFrame) -> DataFrame:
    """Materialize payment sums by address, payer and bucket, or by timestamp in buckets with a span boundary."""
    payments = transactions.where(
        "value_wei > 0 AND to_address IS NOT NULL"
    ).selectExpr(
        "to_address AS addr",
        "from_address AS payer",
        "block_timestamp AS time",
        "double(value_wei) AS wei",
    )
    boundaries = spans.select(
        "addr",
        F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias("time"),
    )
    bucket = period_number("time", _BUCKET_MICROS).alias("slot")
    boundary_buckets = materialize(
        boundaries.select("addr", bucket, F.lit(True).alias("changes")).distinct()
    )
    candidate_payments = bloom_prefilter(payments, spans, "addr").select("*", bucket)
    return materialize(
        size_aware_join(
            candidate_payments,
            boundary_buckets,
            "addr",
            "slot",
            spread_by=["payer", "time"],
            row_bytes=128,
        )
        .groupBy("addr", "payer", "slot", F.expr("if(changes, time, NULL) AS moment"))
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS payments",
                    "sum(wei) AS wei",
                    "min(time) AS first",
                    "max(time) AS last",
                ],
            )
        )
        .withColumn("era", period_number("first", _COHORT_PERIOD_MICROS))
    )


def _join_sums_to_spans(payment_sums: DataFrame, spans: DataFrame) -> DataFrame:
    """Range join each payment sum to every span of its address that contains it."""
    first_period, last_period = (
        period_number(boundary_col, _COHORT_PERIOD_MICROS)
        for boundary_col in ("valid_from", "valid_to")
    )
    last_payment_period = F.lit(payment_sums.select(F.max("era")).first()[0]).cast(
        "long"
    )
    span_periods = F.sequence(
        first_period,
        F.greatest(first_period, F.least(last_period, last_payment_period)),
    )
    return (
        salted_join(
            payment_sums,
            spans.withColumn("era", F.explode(span_periods)),
            "addr",
            "era",
            spread_by=["payer", "first"],
        )
        .where("first >= valid_from AND (valid_to IS NULL OR first < valid_to)")
        .selectExpr(
            "node",
            "shared",
            "cohort",
            "start",
            "stop",
            "payer",
            "first AS time",
            *_PAYMENT_AGGREGATIONS,
        )
    )
