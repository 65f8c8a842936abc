"""Filter on decoded text without slowing down the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``where``, but block predicate pushdown. Use for expensive columns, such as decoded strings.

    Catalyst would inline the column expressions into a plain filter and merge it with the scan filter. The
    columns would be computed twice, and the scan filter, which runs on every log in the chain, would fall out
    of whole-stage codegen. The optimiser does not move a generator that emits zero or one rows.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")
