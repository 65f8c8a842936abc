"""A streaming log source and a sink that writes each micro-batch exactly once.

Jobs use neither Spark's state store nor watermarks. All job state is kept in the target table, so late-arriving
logs are always processed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nameloom.operators import decode, extract, incremental
from nameloom.operators.ordering import LOG_KEY
from nameloom.sources.catalog import distinct_families
from nameloom.sources.chain import SCHEMAS, ChainSource
from nameloom.sources.dataset import Dataset, Retention
from nameloom.sources.files import HadoopFolder
from nameloom.sources.versions import Table

# Takes a micro-batch and its run number and returns the rows to append.
BatchTransform = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A stream of Parquet log files arriving in ``folder``, and the dataset they are written to.

    ``source`` supplies the other input tables. A job processes at most ``files_per_batch`` files per micro-batch,
    triggered every ``interval``; without an interval it stops once caught up. If ``retention`` is set, each batch
    expires older versions, which deletes the directories that this run has written and since compacted.
    """

    source: ChainSource
    dataset: Dataset
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    retention: Retention | None = None

    def tracked_logs(self, *families: str) -> DataFrame:
        """Return a stream of tracked logs for the given families, or for all families by default."""
        reader = self.source.spark.readStream.schema(SCHEMAS["chain_logs"])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark ignores files a week older than the newest, which could skip restored or copied files.
        logs_df = reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
            self.folder
        )
        return extract.tracked_logs(logs_df, self.source.tracked(*families))

    def events(self, *kinds: str) -> DataFrame:
        """Return a stream of decoded events of the given kinds, or of all kinds by default."""
        layouts = self.source.layouts(*kinds)
        return decode.decode(self.tracked_logs(*distinct_families(layouts)), layouts)

    def new_to(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the micro-batch and exclude logs already stored in the table."""
        new_logs_df = (
            incremental.exclude_stored_logs(batch_df, self.dataset.read(table))
            if self.dataset.exists(table)
            else batch_df
        )
        return new_logs_df.dropDuplicates(list(LOG_KEY))

    def store(
        self, stream_df: DataFrame, transforms: Mapping[Table, BatchTransform]
    ) -> StreamingQuery:
        """Apply the transforms to each micro-batch in order, appending each result to its table as run ``batch_id + 1``.

        Appends are idempotent: a batch replayed after a crash skips any runs that are already committed.
        """
        stream_name = next(iter(transforms)).name
        empty_df = self.source.spark.createDataFrame([], stream_df.schema).limit(0)
        for table, transform in transforms.items():
            self.dataset.create(table, transform(empty_df, 0).schema)
            if self.dataset.last_run(table) and not self.dataset.folder.exists(
                f"_streams/{stream_name}"
            ):
                raise ValueError(
                    f"{table.name} has rows but its stream has no checkpoint; use a new target"
                )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                for table, transform in transforms.items():
                    self.dataset.append(
                        table, transform(batch_df, batch_id + 1), batch_id + 1
                    )
                    if self.retention:
                        self.dataset.expire(table, self.retention)
            finally:
                batch_df.unpersist()

        return self.start(stream_df.writeStream.foreachBatch(append_batch), stream_name)

    def start(self, writer: DataStreamWriter, stream_name: str) -> StreamingQuery:
        """Start a query with this feed's trigger, using the dataset's checkpoint for ``stream_name``.

        Checkpoints track files by path, so a different source directory is rejected to avoid reprocessing logs.
        """
        marker_path = f"_streams/{stream_name}.source"
        source_uri = HadoopFolder(self.source.spark, self.folder).uri()
        if not self.dataset.folder.exists(marker_path):
            self.dataset.folder.publish_text(marker_path, source_uri)
        elif (recorded_uri := self.dataset.folder.read_text(marker_path)) != source_uri:
            raise ValueError(
                f"the stream {stream_name} follows {recorded_uri}; use a new target for {source_uri}"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.dataset.root}/_streams/{stream_name}")
            .start()
        )
