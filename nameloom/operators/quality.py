"""Data quality checks for logs: malformed records, cross-contract reconciliation and hot key detection."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions import abi
from nameloom.functions.sqltext import any_of, case_when, literal, in_list
from nameloom.functions.times import utc_date
from nameloom.operators.decode import (
    TOKEN_ID_FIELDS,
    WEI_FIELDS,
    classify_logs,
    dynamic_content_sql,
    field_head_sql,
)
from nameloom.operators.filters import filter_without_pushdown
from nameloom.operators.ordering import LOG_KEY, deduplicate_logs
from nameloom.sources.catalog import EventField, EventLayout, distinct_families

# Field-level problem codes in order of precedence, most fundamental first.
_FIELD_PROBLEMS = ("missing_topic", "short_data", "bad_offset", "overflow")


def find_malformed_logs(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Return the tracked logs that cannot be fully decoded, deduplicated, with all columns and the first ``problem``.

    Families with no layout are skipped. Only malformed logs are shuffled.
    """
    checks_by_problem = {problem: defaultdict(list) for problem in _FIELD_PROBLEMS}
    for layout in layouts:
        for field in layout.fields:
            for problem, condition in _field_checks(field):
                checks_by_problem[problem][condition].append(layout.kind)

    problem_by_condition = {
        "get(topics, 0) IS NULL": "'no_topics'",
        "kind IS NULL": "'unknown_topic'",
    }
    for problem, kinds_by_condition in checks_by_problem.items():
        has_problem = any_of(
            f"{in_list('kind', kinds)} AND {condition}"
            for condition, kinds in kinds_by_condition.items()
        )
        problem_by_condition[has_problem] = literal(problem)
    classified_logs = classify_logs(
        logs.where(in_list("family", distinct_families(layouts))), layouts
    )
    checked_logs = classified_logs.withColumn(
        "problem", F.expr(case_when(problem_by_condition))
    )
    return filter_without_pushdown(checked_logs, "problem IS NOT NULL").dropDuplicates(
        list(LOG_KEY)
    )


def reconcile_registrar(events: DataFrame) -> DataFrame:
    """Return the transactions whose controller and registrar events do not match for a registration or renewal."""
    families = ("registrar", "controller")
    action = F.expr(
        "if(kind IN ('registrar_renewed', 'controller_renewed'), 'renewed', 'registered') AS action"
    )
    problem_sql = """
        CASE
            WHEN controller_events = 0 THEN 'registrar_only'
            WHEN registrar_events = 0 THEN 'controller_only'
            WHEN registrar_events != controller_events THEN 'count_differs'
            WHEN registrar_expires IS DISTINCT FROM controller_expires THEN 'expiry_differs'
        END"""
    return (
        deduplicate_logs(
            events.where("labelhash IS NOT NULL"),
            "labelhash",
            action,
            "family",
            "expires",
        )
        .groupBy("transaction_hash", "labelhash", "action")
        .agg(
            *(
                F.expr(f"count_if(family = '{family}') AS {family}_events")
                for family in families
            ),
            *(
                F.expr(
                    f"max(expires) FILTER (WHERE family = '{family}') AS {family}_expires"
                )
                for family in families
            ),
        )
        .withColumn("problem", F.expr(problem_sql))
        .where("problem IS NOT NULL")
    )


def find_hot_nodes(resolver_events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find nodes with at least ``min_share`` of a year's resolver events, using one small top-k sketch per year.

    The estimation error is below a tenth of ``min_share``, so a threshold at 75% of it includes every node
    that reaches ``min_share`` and excludes every node below half of it.
    """
    threshold = 0.75 * min_share
    top_k_sql = f"approx_top_k(node, {int(2 / min_share)}, {int(100 / min_share)})"
    return (
        resolver_events.where("node IS NOT NULL")
        .groupBy(F.year(utc_date("block_timestamp")).alias("year"))
        .agg(F.count("*").alias("year_events"), F.expr(f"{top_k_sql} AS busiest"))
        .selectExpr("year", "inline(busiest) AS (node, est_events)", "year_events")
        .where(F.col("est_events") >= F.col("year_events") * threshold)
    )


def _field_checks(field: EventField) -> Iterator[tuple[str, str]]:
    """Yield a (problem code, SQL failure condition) pair for each check that applies to the field."""
    head_sql = field_head_sql(field)
    yield "missing_topic" if field.indexed else "short_data", f"{head_sql} IS NULL"
    if field.dynamic:
        yield "bad_offset", f"{dynamic_content_sql(field)} IS NULL"
    elif field.shape == "number" and field.name not in TOKEN_ID_FIELDS:
        fits_type = abi.fits_decimal if field.name in WEI_FIELDS else abi.fits_long
        yield "overflow", f"NOT {fits_type(head_sql)}"
