"""Parquet tables with atomic overwrites and upserts.

Spark's overwrite mode deletes a table before writing the new data, so a failed job loses the table.
Here each write goes to a new directory and is published by a small commit file. Versions are never
deleted; `superseded` lists those a retention job may remove. Concurrent writes to the same table
are not supported.
"""

import json
import os
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.versions import get_latest_records
from claimloom.sources import filesystem
from claimloom.sources.filesystem import Location
from claimloom.workspace import run_concurrently

# Maximum number of versions to merge on read before an upsert triggers compaction.
COMPACT_AFTER = 16

# Marks a plain Parquet directory as written by this library.
_METADATA_FOLDER = "_claimloom"
_UPSERT = "_upsert"


def load_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Load the input table `<name>.parquet` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: Location, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


class VersionLog:
    """Sequential commit log that tracks which version directories of a table are live."""

    def __init__(self, spark: SparkSession, location: Location):
        self._spark = spark
        self._root = f"{location}/_versions"
        self._commits = f"{location}/_commits"
        self._seen = 0

    def live(self) -> list[str]:
        """Return the version directories currently visible to readers."""
        if not (commit_id := self._last_commit()):
            return []
        commit = json.loads(
            filesystem.read_text(self._spark, self._commit_file(commit_id))
        )
        pending = "switch" in commit and not filesystem.exists(
            self._spark, commit["switch"]
        )
        return [
            f"{self._root}/{name}" for name in commit["before" if pending else "live"]
        ]

    def superseded(self) -> list[str]:
        """Return the replaced and abandoned version directories, which no new reader will open."""
        last_id = self._last_commit()
        in_use = {name.partition("/")[0] for name in self._relative(self.live())}
        names = filesystem.list_names(self._spark, self._root)
        return [
            f"{self._root}/{n}"
            for n in names
            if int(n[:10]) <= last_id and n not in in_use
        ]

    def begin(self) -> str:
        """Return the path for a new version, which is not visible to readers until committed."""
        return f"{self._root}/{self._last_commit() + 1:010d}-{uuid.uuid4().hex[:8]}"

    def commit(self, *paths: str, switch: str | None = None) -> None:
        """Commit `paths` as the complete set of live versions.

        If `switch` is given, the commit takes effect only once that marker file exists.
        """
        commit = {"live": self._relative(paths)}
        if switch:
            commit |= {"switch": switch, "before": self._relative(self.live())}
        temp_path = self.new_name("draft")
        filesystem.write_text(self._spark, temp_path, json.dumps(commit))
        filesystem.rename(
            self._spark, temp_path, self._commit_file(self._last_commit() + 1)
        )

    def new_name(self, prefix: str) -> str:
        """Return a unique, fully qualified path in the commit directory."""
        return filesystem.qualify_path(
            self._spark, f"{self._commits}/{prefix}-{uuid.uuid4().hex}"
        )

    @contextmanager
    def writing(self, replaces: bool = True) -> Iterator[str]:
        """Yield a new version path and commit it if the block succeeds.

        Existing versions stay live only if `replaces` is false.
        """
        path = self.begin()
        yield path
        self.commit(*([] if replaces else self.live()), path)

    def _last_commit(self) -> int:
        """Find the latest commit ID by exponential search, which relies on consecutive IDs."""

        def is_missing(commit_id: int) -> bool:
            return not filesystem.exists(self._spark, self._commit_file(commit_id))

        low, step = self._seen, 1
        while not is_missing(low + step):
            low, step = low + step, 2 * step
        self._seen = low + bisect_left(range(low + 1, low + step), True, key=is_missing)
        return self._seen

    def _commit_file(self, commit_id: int) -> str:
        return f"{self._commits}/{commit_id:010d}.json"

    def _relative(self, paths: Sequence[str]) -> list[str]:
        return [path.removeprefix(f"{self._root}/") for path in paths]


class Table:
    """A Parquet table with atomic writes.

    A versioned table can be overwritten during reads, but is accessible only through this class. A
    plain table is a standard Parquet directory for any reader, overwritten by a directory swap.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.location = os.fspath(location)
        self.versions = VersionLog(spark, location)
        self._beside = f"{self.location.rstrip('/')}.versions"
        self._next = f"{self._beside}/next"

    def exists(self) -> bool:
        """Return whether the table has at least one completed write."""
        return bool(self.versions.live()) or self._is_plain()

    def read(self) -> DataFrame:
        """Read the current rows, falling back to plain Parquet if there are no live versions."""
        if paths := self.versions.live():
            return self.spark.read.parquet(*paths)
        return self.spark.read.parquet(self._plain_folder())

    def replace(
        self, df: DataFrame, plain: bool = False, take_over: bool = False
    ) -> DataFrame:
        """Overwrite the table with `df`, which may derive from it, and read the result back.

        `plain` permanently converts the table to plain Parquet; its previous contents are archived
        in `<location>.versions`. Files not written by this library raise an error, unless
        `take_over` allows treating them as a plain table.
        """
        if filesystem.is_folder(self.spark, f"{self.location}/_spark_metadata"):
            raise ValueError(
                f"a version would hide what a stream appends to {self.location}"
            )
        if not (take_over or self.exists() or self._is_vacant()):
            raise FileExistsError(
                f"{self.location} holds files that this library did not write"
            )
        if plain or take_over or self._is_plain():
            staging_path = f"{self._beside}/draft-{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            filesystem.write_text(self.spark, f"{staging_path}/{_METADATA_FOLDER}", "")
            # The first call recovers any swap left incomplete by an interrupted job.
            self._finish_swap()
            filesystem.rename(self.spark, staging_path, self._next)
            self._finish_swap()
            path = self.location
        else:
            with self.versions.writing() as path:
                df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, df: DataFrame) -> None:
        """Append `df` as a new version, keeping the existing versions live."""
        with self.versions.writing(replaces=False) as path:
            df.write.parquet(path)

    def require_versioned(self) -> None:
        """Raise if a version would shadow plain files that external readers would still see."""
        if not self._is_vacant():
            raise FileExistsError(
                f"{self.location} holds plain files, and cannot take versions"
            )

    def _is_plain(self) -> bool:
        return filesystem.exists(
            self.spark, f"{self._plain_folder()}/{_METADATA_FOLDER}"
        )

    def _plain_folder(self) -> str:
        """Return the staged directory if a swap is pending, otherwise the table location."""
        return (
            self._next if filesystem.exists(self.spark, self._next) else self.location
        )

    def _is_vacant(self) -> bool:
        names = filesystem.list_names(self.spark, self.location)
        all_hidden = all(name.startswith(("_", ".")) for name in names)
        return all_hidden and not filesystem.is_file(self.spark, self.location)

    def _finish_swap(self) -> None:
        if filesystem.exists(self.spark, self._next):
            if filesystem.exists(self.spark, self.location):
                archive_path = f"{self._beside}/superseded-{uuid.uuid4().hex}"
                filesystem.rename(self.spark, self.location, archive_path)
            filesystem.rename(self.spark, self._next, self.location)


class KeyedTable(Table):
    """A merge-on-read table that keeps the row with the greatest `order_by` for each key.

    Upserts only append and reads deduplicate, so a late or replayed upsert never overwrites newer
    data. Ties go to the later upsert. The table is compacted every `compact_after` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        keys: Sequence[str],
        order_by: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(spark, location)
        self.keys = keys
        self.order_by = order_by
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        paths = self.versions.live()
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.location}")
        base_df = self.spark.read.parquet(paths[0])
        if len(paths) == 1:
            return base_df
        version_dfs = [
            self.spark.read.schema(base_df.schema)
            .parquet(path)
            .withColumn(_UPSERT, F.lit(index))
            for index, path in enumerate(paths)
        ]
        union_df = reduce(DataFrame.unionByName, version_dfs)
        return get_latest_records(union_df, self.keys, [*self.order_by, _UPSERT]).drop(
            _UPSERT
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key."""
        self.append(df)
        if len(self.versions.live()) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the latest records sorted by key, for shuffle-free reads and data skipping."""
        if len(self.versions.live()) > 1:
            self.replace(self.read().sortWithinPartitions(*self.keys))


class Snapshots:
    """Snapshots stored as one table per date, so that each date can be written independently."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.location = location

    def table(self, snapshot_date: date | str) -> Table:
        """Return the table for a snapshot date."""
        return Table(self.spark, f"{self.location}/{snapshot_date}")

    def read(self) -> DataFrame:
        """Read all committed snapshots."""
        days = filesystem.list_names(self.spark, self.location)
        paths = [path for day in days for path in self.table(day).versions.live()]
        if not paths:
            raise FileNotFoundError(f"nothing has been written to {self.location}")
        return self.spark.read.parquet(*paths)


def replace_atomically(table_dfs: Mapping[Table, DataFrame]) -> None:
    """Overwrite multiple versioned tables atomically using a shared commit marker file."""
    first_table = next(iter(table_dfs))
    for table in table_dfs:
        table.require_versioned()
    paths = {table: table.versions.begin() for table in table_dfs}
    writes = [
        partial(df.write.parquet, paths[table]) for table, df in table_dfs.items()
    ]
    run_concurrently(first_table.spark, writes)
    marker_path = first_table.versions.new_name("switch")
    for table, path in paths.items():
        table.versions.commit(path, switch=marker_path)
    filesystem.write_text(first_table.spark, marker_path, "")
