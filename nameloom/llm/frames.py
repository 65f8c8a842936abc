"""DataFrame helpers, mainly for avoiding name collisions between input columns and an operator's internal columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string and replace nulls with the empty string."""
    return F.coalesce(column(text).cast("string"), F.lit(""))


def placeholder_names(df: DataFrame) -> list[str]:
    """Return the placeholder names that ``isolate_columns`` assigns to the columns of ``df``."""
    return [f"own_{position}" for position in range(len(df.columns))]


def isolate_columns(df: DataFrame, /, **inputs: ColumnOrName) -> DataFrame:
    """Rename the columns of ``df`` to placeholders and append the operator's named ``inputs``."""
    return df.select("*", *inputs.values()).toDF(*placeholder_names(df), *inputs)


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can hash, for distributing rows across tasks when there is no known id."""
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def restore(
    work_df: DataFrame,
    original_df: DataFrame,
    results: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Restore the columns renamed by ``isolate_columns(original_df)``, adding or overwriting those in ``results``."""
    result_cols = {
        name.lower(): column(value).alias(name)
        for name, value in (results or {}).items()
    }
    restored_cols = [
        result_cols.pop(name.lower(), F.col(placeholder).alias(name))
        for name, placeholder in zip(
            original_df.columns, placeholder_names(original_df)
        )
    ]
    return work_df.select(*restored_cols, *result_cols.values())


def hash_sample(df: DataFrame, sample_size: int, *keys: ColumnOrName) -> DataFrame:
    """Sample about ``sample_size`` rows deterministically by hashing ``keys``, without a shuffle."""
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(max(df.count(), 1))) < sample_size)
