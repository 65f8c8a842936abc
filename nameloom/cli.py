"""Build, refresh and query the tables of an on-chain name service."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from nameloom import defaults
from nameloom.jobs import JOBS
from nameloom.plans import backups, maintenance, store, tables, views
from nameloom.plans.stages import STAGES, Run, run_stages
from nameloom.plans.steps import StepFailed
from nameloom.session import build_session
from nameloom.sources.chain import ChainSource
from nameloom.sources.dataset import Dataset, Retention
from nameloom.sources.standard_events import event_catalog
from nameloom.sources.versions import MissingTable, WriteConflict
from nameloom.streaming.feed import Feed
from nameloom.streaming.jobs import STREAMS

log = logging.getLogger("nameloom")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command is _jobs:
        return _jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(
            spark or build_session(options.master, dict(options.conf)), options
        )
    except (StepFailed, MissingTable, WriteConflict, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _jobs() -> int:
    """List the jobs that `run` accepts."""
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job on the source tables."""
    job, inputs = JOBS[options.job], options.source
    if options.logs_from:
        if "inputs" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} streams the source's own files and cannot take --logs-from"
            )
        inputs = store.with_stored_raw_logs(
            ChainSource(spark, options.source), Dataset(spark, options.logs_from)
        )
    _write_or_show(
        job(
            spark,
            inputs,
            **_select_job_options(job, options, "target", "as_of", "price_pool"),
        ),
        options,
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the whole dataset from the source."""
    maintenance.rebuild(
        *_open_source_and_dataset(spark, options),
        dry_run=options.dry_run,
        skip_setup=options.skip_setup,
        from_stage=options.from_stage,
        retention=_build_retention_policy(options),
        as_of=options.as_of,
        price_pool=options.price_pool,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append new logs, rebuild what derives from them and move the checkpoint."""
    maintenance.refresh(
        *_open_source_and_dataset(spark, options),
        dry_run=options.dry_run,
        force_full=options.force_full,
        retention=_build_retention_policy(options),
        as_of=options.as_of,
        price_pool=options.price_pool,
    )


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one stage alone, as a scheduler does."""
    run_stages(
        Run(
            *_open_source_and_dataset(spark, options),
            price_pool=options.price_pool,
            as_of=options.as_of,
        ),
        [options.stage],
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace just the output tables, straight from the source."""
    chosen = _select_job_options(
        maintenance.publish_outputs, options, "from_table", "as_of", "price_pool"
    )
    maintenance.publish_outputs(*_open_source_and_dataset(spark, options), **chosen)


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Withdraw the blocks after a chain reorganisation, and list the output rows that change."""
    chosen = _select_job_options(
        maintenance.roll_back, options, "fork_time", "as_of", "price_pool"
    )
    _write_or_show(
        maintenance.roll_back(*_open_source_and_dataset(spark, options), **chosen),
        options,
    )


def _onboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Track the resolver contracts that names use but the dataset misses, and list them."""
    _write_or_show(
        maintenance.onboard(*_open_source_and_dataset(spark, options), options.as_of),
        options,
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check that the stored costs, the clustered resolvers and the statistics are current."""
    _write_or_show(maintenance.audit(Dataset(spark, options.target)), options)


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """End all but the newest versions, and print the paths that nothing needs any more, for your clean-up."""
    for unused in maintenance.clean_up(
        Dataset(spark, options.target),
        _build_retention_policy(options),
        dry_run=options.dry_run,
    ):
        print(unused.path)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Insert the logs that arrived too late for a refresh."""
    log.info(
        "inserted %d late logs",
        maintenance.backfill(*_open_source_and_dataset(spark, options)).count(),
    )


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the size of every table, and how far the checkpoint lies behind the source."""
    source, dataset = _open_source_and_dataset(spark, options)
    stored = dataset.tables()
    maintenance.table_sizes(dataset, stored).show(len(stored), truncate=False)
    maintenance.lag(source, dataset, options.as_of).show()


def _backup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy every table of a dataset and compare the row counts."""
    counts = backups.back_up(
        Dataset(spark, options.dataset), Dataset(spark, options.backup)
    )
    _write_or_show(counts, options)


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a dataset back from its backup alone. A refresh then catches up with the chain."""
    _write_or_show(
        backups.restore(Dataset(spark, options.backup), Dataset(spark, options.target)),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query a built dataset's tables and views."""
    views.register_views(*_open_source_and_dataset(spark, options), options.as_of)
    _write_or_show(spark.sql(options.query), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from log files as they arrive."""
    source, dataset = _open_source_and_dataset(spark, options)
    source = store.with_stored_contracts(source, dataset)
    folder = options.logs or source.path("chain_logs")
    feed = Feed(
        source,
        dataset,
        folder,
        options.files_per_batch,
        options.every,
        _build_retention_policy(options),
    )
    job = STREAMS[options.job]
    job(feed, **_select_job_options(job, options, "price_pool")).awaitTermination()


def _catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Make the event catalog of the standard contracts."""
    _write_or_show(event_catalog(spark), options)


def _open_source_and_dataset(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[ChainSource, Dataset]:
    return ChainSource(spark, options.source), Dataset(spark, options.target)


def _build_retention_policy(options: argparse.Namespace) -> Retention | None:
    return (
        None
        if options.keep is None
        else Retention(options.keep, timedelta(hours=options.grace_hours))
    )


def _select_job_options(
    job: Callable, options: argparse.Namespace, *names: str
) -> dict:
    """Those of the named options that the job has a parameter for."""
    return {
        name: getattr(options, name)
        for name in names
        if name in inspect.signature(job).parameters
    }


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=70)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nameloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--source", required=True, help="folder of the input tables")
    source.add_argument(
        "--as-of",
        type=_utc_time,
        default=datetime.now(UTC),
        help="ISO time; default: now",
    )
    source.add_argument(
        "--price-pool",
        default=defaults.PRICE_POOL,
        help="pool that gives the price of ETH",
    )
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("--target", required=True, help="folder of the dataset")
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    result.add_argument(
        "--show", type=int, default=50, help="rows to print when there is no --output"
    )
    dry_run = argparse.ArgumentParser(add_help=False)
    dry_run.add_argument(
        "--dry-run", action="store_true", help="validate or list, but change nothing"
    )

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    def retention(required: bool = False) -> argparse.ArgumentParser:
        shared = argparse.ArgumentParser(add_help=False)
        shared.add_argument(
            "--keep",
            type=int,
            required=required,
            help="expire all but this many versions of a table",
        )
        shared.add_argument(
            "--grace-hours",
            type=float,
            default=0,
            help="also keep versions replaced this recently",
        )
        return shared

    rebuild = add(_rebuild, source, target, dry_run, retention())
    rebuild.add_argument(
        "--skip-setup", action="store_true", help="do not check or load the dictionary"
    )
    rebuild.add_argument(
        "--from-stage",
        choices=STAGES,
        default="setup",
        help="go on from a failed stage",
    )
    refresh = add(_refresh, source, target, dry_run, retention())
    refresh.add_argument(
        "--force-full", action="store_true", help="extract all logs anew"
    )
    add(_stage, source, target).add_argument("stage", choices=STAGES)
    publish = add(_publish, source, target)
    publish.add_argument(
        "--from-table",
        choices=[table.name for table in tables.OUTPUTS],
        default="resolvers",
    )
    add(_backfill, source, target)
    rollback = add(_rollback, source, target, result)
    rollback.add_argument(
        "--fork-time",
        type=_utc_time,
        required=True,
        help="ISO time of the first withdrawn block",
    )
    add(_onboard, source, target, result)
    add(_audit, target, result)
    add(_expire, target, dry_run, retention(required=True))
    add(_status, source, target)
    backup = add(_backup, result)
    backup.add_argument("--dataset", required=True, help="folder to copy from")
    backup.add_argument("--backup", required=True, help="folder to copy to")
    add(_restore, target, result).add_argument(
        "--backup", required=True, help="folder to copy from"
    )
    add(_sql, source, target, result).add_argument("query")
    stream = add(_stream, source, target, retention())
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--logs",
        help="folder in which log files arrive; default: the source's log table",
    )
    stream.add_argument(
        "--every",
        help="trigger interval, such as '1 minute'; default: catch up and stop",
    )
    stream.add_argument("--files-per-batch", type=int, help="default: all new files")
    add(_catalog, result)
    add(_jobs)
    run = add(_run, source, result)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--target",
        help="dataset folder for jobs that store tables; default: scratch space",
    )
    run.add_argument(
        "--logs-from",
        help="dataset whose raw logs a report reads instead of the whole chain",
    )
    return parser
