"""Find all pairs of labels at edit distance 1 without a cross join.

Two labels differ by a substitution if and only if they are equal once that position is masked, and by an
insertion if and only if deleting one character of the longer gives the shorter. Each label gets a 64-bit
signature for each of these variants, and candidate pairs come from an equi-join on the signature. Apart from
hash collisions, which a final exact check removes, every match is a result row. Labels that share a masked
signature differ in only that character, so their number is bounded by the alphabet size, not the table size.

A signature is the sum of one hash per character and position. All of a label's signatures are derived from
prefix sums, and only numbers are shuffled, so the cost is linear in the length of the labels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from nameloom.functions.python import make_arrow_udf, register_pickle_by_value
from nameloom.operators.filters import filter_without_pushdown
from nameloom.sources.scratch import materialize

register_pickle_by_value(__name__)

# Sentinel for a masked character: one past the maximum Unicode code point.
_WILDCARD_CODE_POINT = 0x110000


def find_lookalike_pairs(labels: DataFrame, min_length: int = 0) -> DataFrame:
    """Return every pair of distinct ``label`` values at edit distance 1, smaller first, with the edit type.

    Labels shorter than ``min_length`` are excluded, as nearly all short labels resemble others.
    """
    eligible_labels = filter_without_pushdown(
        labels.select("label"), f"length(label) >= {min_length}"
    )
    labels = materialize(
        eligible_labels.distinct().withColumn("id", F.xxhash64("label"))
    )
    signatures_df = materialize(labels.select("id", _signatures("label").alias("of")))
    masked_sigs = signatures_df.selectExpr("id", "explode(of.blanked) AS signature")
    deletion_sigs = signatures_df.selectExpr(
        "id", "explode(array_distinct(of.shortened)) AS signature"
    )
    full_sigs = signatures_df.selectExpr("id AS other_id", "of.whole AS signature")

    substitution_pairs = masked_sigs.join(
        masked_sigs.withColumnRenamed("id", "other_id"), "signature"
    ).where("id < other_id")
    return (
        substitution_pairs.unionByName(deletion_sigs.join(full_sigs, "signature"))
        .join(labels, "id")
        .join(labels.toDF("other", "other_id"), "other_id")
        .where("levenshtein(label, other, 1) = 1")
        .selectExpr(
            "least(label, other) AS label_a",
            "greatest(label, other) AS label_b",
            "if(length(label) = length(other), 'replace', 'insert') AS edit",
        )
        .distinct()
    )


def _signature_batch(labels: pa.Array) -> pa.Array:
    lengths = pc.utf8_length(labels).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    starts = np.repeat(offsets[:-1], lengths)
    ends = np.repeat(offsets[1:], lengths)
    code_points = np.frombuffer(
        "".join(labels.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    positions = np.arange(len(code_points)) - starts

    def hash_prefix_sums(char_positions: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(pd.util.hash_array(char_positions << 32 | code_points)),
            ]
        )

    # Positions start at 2 so that no hash input is zero, which would hash to zero.
    sums = hash_prefix_sums(positions + 2)
    shifted_sums = hash_prefix_sums(positions + 1)
    prefix_sigs = sums[:-1] - sums[starts]
    masked_sigs = (
        prefix_sigs
        + pd.util.hash_array((positions + 2) << 32 | _WILDCARD_CODE_POINT)
        + sums[ends]
        - sums[1:]
    )
    deletion_sigs = prefix_sigs + shifted_sums[ends] - shifted_sums[1:]
    full_sigs = np.diff(sums[offsets])
    sig_lists = [
        pa.ListArray.from_arrays(offsets, values.view(np.int64))
        for values in (masked_sigs, deletion_sigs)
    ]
    return pa.StructArray.from_arrays(
        [full_sigs.view(np.int64), *sig_lists], ["whole", "blanked", "shortened"]
    )


_signatures = make_arrow_udf(
    _signature_batch,
    StructType()
    .add("whole", LongType())
    .add("blanked", ArrayType(LongType()))
    .add("shortened", ArrayType(LongType())),
)
