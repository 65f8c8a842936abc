"""Run a test module's jobs concurrently, since query planning dominates the runtime on tiny tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

from nameloom.jobs import JOBS
from tests.support.compare import collect_dicts


class JobResult(NamedTuple):
    types: dict[str, str]
    rows: list[dict]


def start_selected_jobs(request, spark, input_dir: str) -> Iterator[dict[str, Future]]:
    """Yield ``JobResult`` futures keyed by each selected test's ``name`` parameter. Use in a module-scoped fixture."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    job_names = [test.callspec.params["name"] for test in tests]

    def run_job(name: str) -> JobResult:
        result_df = JOBS[name](spark, input_dir)
        return JobResult(dict(result_df.dtypes), collect_dicts(result_df))

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)}
    pool.shutdown(cancel_futures=True)
