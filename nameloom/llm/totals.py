"""Distributed element-wise summation of fixed-size arrays, such as the counts and matrices used to fit models."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nameloom.functions.python import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_SIZE = 1024
_SCHEMA = "start long, numbers binary"


def sum_over_partitions(
    df: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the sum of ``aggregate_fn(batches)`` over all partitions of ``df``.

    Each task's array is split into blocks that are summed on the executors, so the driver collects a single
    array of ``shape`` regardless of the number of tasks.
    """
    total = np.zeros(math.prod(shape))
    offsets = list(range(0, len(total), _BLOCK_SIZE))

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = aggregate_fn(batches).astype(np.float64).ravel()
        yield pa.record_batch(
            {
                "start": offsets,
                "numbers": [values[i : i + _BLOCK_SIZE].tobytes() for i in offsets],
            }
        )

    for offset, block in (
        df.mapInArrow(compute_blocks, _SCHEMA)
        .groupBy("start")
        .applyInArrow(_sum_blocks, _SCHEMA)
        .collect()
    ):
        total[offset : offset + _BLOCK_SIZE] = np.frombuffer(block)
    return total.reshape(shape)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        offset = batch["start"][:1]
        total = total + sum(
            np.frombuffer(block) for block in batch["numbers"].to_pylist()
        )
    yield pa.record_batch({"start": offset, "numbers": [total.tobytes()]})
