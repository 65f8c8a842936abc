"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nameloom.plans import (
    builds,
    decoding,
    holders,
    ingestion,
    lookups,
    nodes,
    resolvers,
    terms,
    words,
)
from nameloom.streaming import replay

JOB_MODULES = (
    builds,
    ingestion,
    decoding,
    words,
    nodes,
    resolvers,
    lookups,
    terms,
    holders,
    replay,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
