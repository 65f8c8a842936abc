"""Helpers for shipping Python functions and objects to executors."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value with each task, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def broadcast_object[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size, such as a model, and return a function that loads it inside a task.

    Uses cloudpickle because a plain broadcast would pickle the object's class by reference instead of by value.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def make_arrow_udf(
    func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per batch, with one Arrow array per argument.

    ``func`` must be pure. The UDF is marked non-deterministic only because Catalyst would otherwise
    inline it into every filter on its result, including inferred join filters, and evaluate it twice.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()
