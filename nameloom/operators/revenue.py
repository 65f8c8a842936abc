"""Accrual-basis revenue recognition: each payment is recognized over the term it covers.

Individual payments are never exploded by month. They are pre-aggregated by payment, start and end month, and only
those aggregates are exploded. Every figure is a sum of non-negative terms, which avoids floating-point cancellation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nameloom.functions.times import MICROS_PER_DAY, utc_month
from nameloom.operators.prices import with_eth_usd_rate
from nameloom.operators.sequences import ChunkedEvents
from nameloom.sources.scratch import materialize


def paid_terms(entries: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ledger entries with a positive ``cost``, adding ``eth_usd_rate`` and term ``begins`` and ``ends``.

    A renewal starts at the end time of the name's previous entry, paid or not, if that is later than the payment.
    A term whose end is unknown, or not after its start, becomes a zero-length term at the payment timestamp.
    """
    chunks = ChunkedEvents(entries.drop("name", "base_cost", "premium"), "labelhash")
    term_start = F.expr(
        "greatest(block_timestamp, if(event = 'renewed', previous_end, NULL))"
    )
    terms = (
        chunks.with_previous(chunks.rows, "previous_end", "end_time")
        .where("cost > 0")
        .withColumn("begins", term_start)
        .selectExpr(
            "block_timestamp",
            "cost",
            "if(end_time > begins, begins, block_timestamp) AS begins",
            "if(end_time > begins, end_time, block_timestamp) AS ends",
        )
    )
    return with_eth_usd_rate(materialize(terms), prices, "block_timestamp")


def recognize_revenue_by_month(terms: DataFrame) -> DataFrame:
    """Compute paid, earned and deferred revenue for every month from the first payment to the last.

    ``terms`` is the materialized output of ``paid_terms``. Each cost is recognized straight-line over its term
    and converted to USD at the rate at payment time, if one is available.
    """
    last_payment_month = F.lit(
        terms.select(F.max(utc_month("block_timestamp"))).first()[0]
    ).cast("date")
    # Clamp all dates after the reporting period to a single month to bound the number of groups.
    overflow_month = F.add_months(last_payment_month, 1)
    terms_with_months = terms.withColumns(
        {
            "paid": utc_month("block_timestamp"),
            "first": F.least(utc_month("begins"), overflow_month),
            "last": F.least(utc_month("ends"), overflow_month),
            "micros": F.expr("unix_micros(ends) - unix_micros(begins)"),
        }
    )
    # Fraction of the cost recognized in the first month, per day of the intermediate months, and in the last month.
    shares = {
        "head": f"if(first = last, 1, ({_day_start_micros('add_months(first, 1)')} - unix_micros(begins)) / micros)",
        "daily": f"if(first = last, 0, {MICROS_PER_DAY} / micros)",
        "tail": f"if(first = last, 0, (unix_micros(ends) - {_day_start_micros('last')}) / micros)",
    }
    amounts = {"eth": "cost", "usd": "cost * coalesce(eth_usd_rate, 0)"}
    agg_exprs = [
        f"sum({amounts[currency]} * {shares[part]}) AS {part}_{currency}"
        for currency in amounts
        for part in shares
    ]
    totals = terms_with_months.groupBy("paid", "first", "last").agg(
        *map(F.expr, ["sum(cost) AS cost", *agg_exprs])
    )

    def earned_sql(currency: str) -> str:
        return f"""
            sum(CASE
                WHEN month = first THEN head_{currency}
                WHEN month = last THEN tail_{currency}
                WHEN month BETWEEN first AND last THEN daily_{currency} * day(last_day(month))
                ELSE 0
            END) AS earned_{currency}"""

    deferred_sql = """
        sum(CASE
            WHEN month < first THEN cost
            WHEN month < last THEN tail_eth + daily_eth * datediff(last, add_months(month, 1))
            ELSE 0
        END) AS deferred_eth"""
    return (
        totals.withColumn(
            "month",
            F.explode(
                F.sequence("paid", last_payment_month, F.expr("INTERVAL 1 MONTH"))
            ),
        )
        .groupBy("month")
        .agg(
            *map(
                F.expr,
                [
                    "sum(if(month = paid, cost, 0)) AS paid_eth",
                    *map(earned_sql, amounts),
                    deferred_sql,
                ],
            )
        )
    )


def _day_start_micros(date_sql: str) -> str:
    return f"unix_date({date_sql}) * {MICROS_PER_DAY}"
