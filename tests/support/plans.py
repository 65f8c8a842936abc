"""Helpers for inspecting executed query plans and stage metrics."""

import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


class StageMetrics(NamedTuple):
    """A stage's input row count, shuffle records read per task, and shuffle bytes written."""

    rows_read: int
    rows_fetched: list[int]
    bytes_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run the action and return per-stage metrics aggregated from the session's task metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    stages = []
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = scala_sc.statusStore().taskList(stage_id, 0, 10_000)
        metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        rows_read = sum(task.inputMetrics().recordsRead() for task in metrics)
        bytes_shuffled = sum(
            task.shuffleWriteMetrics().bytesWritten() for task in metrics
        )
        stages.append(
            StageMetrics(
                rows_read,
                [task.shuffleReadMetrics().recordsRead() for task in metrics],
                bytes_shuffled,
            )
        )
    return stages
