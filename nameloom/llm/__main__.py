"""Run one corpus job on a directory of input tables and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nameloom.llm.jobs import JOBS
from nameloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs_help = "\n".join(
        f"  {name:30} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "nameloom.llm",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--source", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting as KEY=VALUE"
    )
    options = parser.parse_args(argv)
    spark = spark or build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    JOBS[options.job](spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
