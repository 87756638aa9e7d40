"""Parquet tables with idempotent writes that are safe to interrupt and retry.

Each write atomically commits one directory. Writing a directory that already exists is a no-op,
which turns Structured Streaming's at-least-once batches into exactly-once output.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from txnrisk.frames import create_small_df
from txnrisk.sources import filesystem
from txnrisk.sources.tables import read_parquet_or_empty, stream_parquet

_REWRITE_PREFIX = "rewrite-"
_REWRITE_MANIFEST_FILE = "_absorbed.json"


@dataclass(frozen=True)
class _BatchNameSet:
    """A set of batch names that stores consecutive numeric batch IDs compactly as ranges."""

    ranges: Sequence[Sequence[int]] = ()
    others: Sequence[str] = ()

    def __contains__(self, name: str) -> bool:
        if name.isdecimal():
            return any(start <= int(name) <= end for start, end in self.ranges)
        return name in self.others

    def including(self, names: Sequence[str]) -> Self:
        new_ranges = [[int(name)] * 2 for name in names if name.isdecimal()]
        merged_ranges: list[list[int]] = []
        for start, end in sorted([*self.ranges, *new_ranges]):
            if merged_ranges and start == merged_ranges[-1][1] + 1:
                merged_ranges[-1][1] = end
            else:
                merged_ranges.append([start, end])
        return _BatchNameSet(
            merged_ranges, [*self.others, *(n for n in names if not n.isdecimal())]
        )


class BatchTable:
    """A table of appended batches, read as the union of its ``batch=<name>`` directories.

    A rewrite commits another batch directory with a manifest of the batches it supersedes. Once it
    is committed, those batches are excluded from reads and cannot be added again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        rows_per_file: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.rows_per_file = rows_per_file
        self._folders = filesystem.TableDirectoryManager(spark, path)

    def add(self, name: int | str, df: DataFrame) -> bool:
        """Append a batch, creating the table if needed. Return False if already committed."""
        batch_dir = f"batch={name}"
        if (
            filesystem.exists(self.spark, f"{self.path}/{batch_dir}")
            or str(name) in self._absorbed()
        ):
            return False
        with self._folders.creating(batch_dir) as staging:
            self._write(df, staging.path)
        return True

    def add_new(self, df: DataFrame) -> None:
        """Append a batch under a unique generated name."""
        self.add(f"new-{uuid.uuid4().hex}", df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the table and replace all active batches with a single new one.

        If interrupted, readers see either the old or the new data, and the rewrite can be rerun.
        """
        superseded = self._absorbed()
        if active_batches := [name for name in self._names() if name not in superseded]:
            superseded = superseded.including(active_batches)
            with self._folders.creating(
                f"batch={_REWRITE_PREFIX}{self._rewrites() + 1}"
            ) as staging:
                self._write(transform(self._read_batches(active_batches)), staging.path)
                manifest = json.dumps(asdict(superseded)).encode()
                filesystem.write_bytes(
                    self.spark, f"{staging.path}/{_REWRITE_MANIFEST_FILE}", manifest
                )
        for name in self._names():
            if name in superseded:
                self._folders.retire(f"batch={name}")

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""
        if not self._rewrites():
            return read_parquet_or_empty(self.spark, self.path, self.schema).drop(
                "batch"
            )
        superseded = self._absorbed()
        return self._read_batches(
            name for name in self._names() if name not in superseded
        )

    def stream(self, files_per_batch: int | None = None, **options: bool) -> DataFrame:
        """Stream existing and new rows without partition columns. Rewritten rows are re-emitted."""
        df = stream_parquet(
            self.spark,
            self.path,
            self.schema,
            files_per_batch,
            recursiveFileLookup=True,
            **options,
        )
        return df.drop(*self.partition_by)

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file or 0)
        writer.parquet(path, partitionBy=self.partition_by or None)

    def _names(self) -> list[str]:
        return filesystem.list_suffixes(self.spark, self.path, "batch=")

    def _rewrites(self) -> int:
        rewrite_ids = filesystem.list_suffixes(
            self.spark, self.path, f"batch={_REWRITE_PREFIX}"
        )
        return max(map(int, rewrite_ids), default=0)

    def _absorbed(self) -> _BatchNameSet:
        if not (rewrite_id := self._rewrites()):
            return _BatchNameSet()
        manifest_path = (
            f"{self.path}/batch={_REWRITE_PREFIX}{rewrite_id}/{_REWRITE_MANIFEST_FILE}"
        )
        return _BatchNameSet(
            **json.loads(filesystem.read_bytes(self.spark, manifest_path))
        )

    def _read_batches(self, names: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/batch={name}" for name in names)).drop(
            "batch"
        )


class BucketedTable:
    """A table that merges each batch by rewriting only the affected buckets.

    A bucket's current data is in the ``batch=<n>/bucket=<b>`` directory with the highest n. Older
    versions are retired as soon as that directory is committed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: Column):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._bucket = bucket.alias("bucket")
        self._folders = filesystem.TableDirectoryManager(spark, path)

    def merge(
        self, batch_id: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge a batch into its buckets using ``combine``, skipping batches already merged."""
        committed_ids = filesystem.list_partition_numbers(
            self.spark, self.path, "batch"
        )
        if not committed_ids:
            self._write(batch_id, df)
        elif batch_id > committed_ids[-1]:
            try:
                affected_buckets = (
                    df.persist().select(self._bucket).distinct().collect()
                )
                self._write(
                    batch_id,
                    combine(df.union(self.read({b for (b,) in affected_buckets}))),
                )
            finally:
                df.unpersist()
        self._retire_superseded()

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """Read the latest version of the given buckets, or of all buckets by default."""
        latest_batch_by_bucket = {
            bucket: batch_id
            for batch_id, batch_buckets in self._contents().items()
            for bucket in batch_buckets
        }
        bucket_paths = [
            f"{self.path}/batch={batch_id}/bucket={bucket}"
            for bucket, batch_id in latest_batch_by_bucket.items()
            if buckets is None or bucket in buckets
        ]
        if not bucket_paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*bucket_paths)

    def _write(self, batch_id: int, df: DataFrame) -> None:
        with self._folders.creating(f"batch={batch_id}") as staging:
            bucketed_df = df.select("*", self._bucket).hint("rebalance", "bucket")
            bucketed_df.write.parquet(staging.path, partitionBy="bucket")

    def _contents(self) -> dict[int, list[int]]:
        """Map each batch ID to the buckets in its directory, oldest batch first."""
        return {
            batch_id: filesystem.list_partition_numbers(
                self.spark, f"{self.path}/batch={batch_id}", "bucket"
            )
            for batch_id in filesystem.list_partition_numbers(
                self.spark, self.path, "batch"
            )
        }

    def _retire_superseded(self) -> None:
        *older_batches, (_, latest_buckets) = self._contents().items()
        newer_buckets = set(latest_buckets)
        for batch_id, buckets in reversed(older_batches):
            if newer_buckets.issuperset(buckets):
                self._folders.retire(f"batch={batch_id}")
            else:
                for bucket in newer_buckets.intersection(buckets):
                    self._folders.retire(f"batch={batch_id}", f"bucket={bucket}")
            newer_buckets.update(buckets)


class SnapshotTable:
    """A table of full snapshots, where the latest ``version=<n>`` directory is the current one.

    The latest ``keep`` versions written by this instance are retained for in-progress readers.
    Versions from previous runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = 10):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._keep = keep
        self._written: deque[filesystem.ManagedDirectory] = deque()

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been published."""
        return max(
            filesystem.list_partition_numbers(self.spark, self.path, "version"),
            default=-1,
        )

    def folder(self, version: int) -> str:
        """Return the directory path of the given version."""
        return f"{self.path}/version={version}"

    def publish(self, df: DataFrame, version: int | None = None) -> bool:
        """Publish ``df`` as a new snapshot. Return False if ``version`` or a later one exists."""
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return False
        with filesystem.creating(self.spark, self.folder(version)) as snapshot_dir:
            df.write.parquet(snapshot_dir.path)
        self._written.append(snapshot_dir)
        if len(self._written) > self._keep:
            self._written.popleft().remove()
        return True

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot, by default the latest, which is empty if nothing has been published."""
        version = self.version() if version is None else version
        if version < 0:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder(version))
