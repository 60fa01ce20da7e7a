"""The file source, trigger configuration and sinks shared by the streaming jobs."""

import os
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimloom.sources import filesystem
from claimloom.sources.filesystem import Location
from claimloom.sources.tables import COMPACT_AFTER, Table
from claimloom.workspace import scratch_scope, materialize

# State grows with the member count and never expires, so store it in RocksDB, off the heap.
# Values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_PARTITION_COLUMN = "event_day"


@dataclass(frozen=True)
class Schedule:
    """A job's checkpoint location and trigger interval, such as `every="5 minutes"`.

    Without `every`, the job processes all available data and stops. A backlog is split into
    micro-batches of `batch_bytes`, which limits the work lost if the job is interrupted.
    """

    checkpoint: Location
    every: str | None = None
    batch_bytes: int = 256 * 2**30

    def read(self, spark: SparkSession, location: Location, schema: str) -> DataFrame:
        """Read a directory of incoming Parquet files, or a single Parquet file, as a stream."""
        reader = spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        if filesystem.is_file(spark, location):
            # The file source only accepts directories and glob patterns.
            folder, _, name = filesystem.qualify_path(spark, location).rpartition("/")
            return reader.parquet(f"{folder}/{{{name}}}")
        return reader.parquet(os.fspath(location))

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        """Start a query with its own checkpoint and the `STATE_STORE_SETTINGS`."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _use_rocksdb_state_store(spark):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoint}/{name}"
            )

    def for_each_batch(
        self, stream: DataFrame, name: str, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query that calls `handler` with the new or updated rows of each micro-batch."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return self.start(stream.sparkSession, writer, name)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


class EventLog(Table):
    """An append-only table that deduplicates events, no matter how late a duplicate arrives.

    New events are anti-joined against the table itself, which avoids unbounded streaming state.
    Duplicates have the same `time_column` value and the table is partitioned by day, so a batch
    reads only the partitions for its own days. Any of those days that has reached `compact_after`
    directories is compacted into one as part of the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        keys: Sequence[str],
        time_column: str,
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(spark, location)
        self.keys = keys
        self.time = time_column
        self.compact_after = compact_after

    @scratch_scope()
    def add(self, events: DataFrame) -> None:
        """Append the events that are not already in the log. `events` must be unique by key."""
        day = F.coalesce(
            F.col(self.time).cast("date").cast("string"), F.lit("none")
        ).alias(_PARTITION_COLUMN)
        live_paths, paths_to_compact = self.versions.live(), set()
        reader = self.spark.read.schema(events.schema)
        if live_paths:
            events = materialize(events)
            batch_days = {row[0] for row in events.select(day).distinct().collect()}
            scan_paths = [
                path for path in live_paths if _parse_partition_day(path) in batch_days
            ]
            paths_per_day = Counter(map(_parse_partition_day, scan_paths))
            paths_to_compact = {
                p
                for p in scan_paths
                if paths_per_day[_parse_partition_day(p)] >= self.compact_after
            }
            if scan_paths:
                key = F.struct(*self.keys)
                existing_keys = reader.parquet(*scan_paths).select(key.alias("_seen"))
                events = events.join(existing_keys, key == F.col("_seen"), "anti")
            if paths_to_compact:
                events = events.unionByName(reader.parquet(*paths_to_compact))

        version_dir = self.versions.begin()
        events.select("*", day).hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(version_dir)
        names = filesystem.list_names(self.spark, version_dir)
        paths = [path for path in live_paths if path not in paths_to_compact]
        paths += [
            f"{version_dir}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        if not paths:
            # Write an empty Parquet file so readers can infer the schema.
            paths = [f"{version_dir}/{_PARTITION_COLUMN}=none"]
            events.limit(0).write.parquet(paths[0])
        self.versions.commit(*paths)


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `STATE_STORE_SETTINGS` that the session has not set.

    A query copies the session config on start, so the settings are only needed until then.
    """
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
