"""Parquet tables written incrementally in numbered batches.

Batch writes are atomic, and rewriting a batch replaces it. This provides exactly-once output
for jobs that replay their last batch after a restart, as Structured Streaming does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from listingloom.operators.keys import last_per_key
from listingloom.sinks.buckets import BucketSpec, find_bucket_folders
from listingloom.sinks.tables import replace_table
from listingloom.storage import Folder


@dataclass(frozen=True)
class BatchTable:
    """A table that reads as the union of all its batches."""

    folder: Folder
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def next_batch(self) -> int:
        return max(self._numbers("batch"), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the given batch and return the stored rows."""
        batch_df = df.select(*self.columns, lit(batch_id).cast("bigint").alias("batch"))
        return replace_table(batch_df, self._part("batch", batch_id)).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batch ids less than ``before``."""
        return self._scan(
            [
                self._part("batch", batch_id)
                for batch_id in self._numbers("batch", before)
            ]
        ).drop("batch")

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        return self.folder.spark.read.schema(f"{self.schema}, batch bigint").parquet(
            *[folder.path for folder in folders]
        )

    def _numbers(self, prefix: str, before: int | None = None) -> list[int]:
        batch_ids = [
            int(name.removeprefix(f"{prefix}-"))
            for name in self.folder.names()
            if name.startswith(f"{prefix}-")
        ]
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _part(self, prefix: str, batch_id: int) -> Folder:
        return self.folder / f"{prefix}-{batch_id:09d}"


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A merge-on-read table with one row per ``key``, chosen by ``pick`` using ``order`` (default: latest batch).

    Each batch writes only its own rows, so write cost is independent of table size. Recently updated
    key buckets are periodically compacted into a snapshot. Reads merge the latest snapshot of each
    required bucket with the subsequent batches. ``buckets`` must not change for an existing table.
    """

    key: Sequence[str]
    order: Sequence[str] = ("batch",)
    pick: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] = last_per_key
    batches_per_snapshot: int = 32
    buckets: int = 1024

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key using the table's ``pick`` and ``order``."""
        return self.pick(df, self.key, self.order)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df`` as the given batch. Keys must be unique within ``df``."""
        stored_df = super().write(df, batch_id)
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            # Ignore and overwrite any snapshot left by a previous attempt at this batch.
            snapshot_ids = self._numbers("snapshot", batch_id)
            bucket_spec = BucketSpec(self.key, self.buckets)
            recent_batches = self._batches_after(snapshot_ids, batch_id + 1)
            folders = recent_batches + self._newest_buckets(
                snapshot_ids, bucket_spec.touched_by(self._scan(recent_batches))
            )
            bucket_spec.write(
                self.winners(self._scan(folders)), self._part("snapshot", batch_id)
            )
        return stored_df

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch ids less than ``before`` and to the keys in ``only``."""
        snapshot_ids = self._numbers("snapshot", before)
        recent_batches = self._batches_after(snapshot_ids, before)
        can_prune = only is not None and snapshot_ids
        bucket_ids = (
            BucketSpec(self.key, self.buckets).touched_by(only)
            if can_prune
            else set(range(self.buckets))
        )
        stored_df = self._scan(
            recent_batches + self._newest_buckets(snapshot_ids, bucket_ids)
        )
        df = (
            stored_df
            if only is None
            else stored_df.join(
                only.select(*self.key).distinct(), list(self.key), "left_semi"
            )
        )
        return (
            self.winners(df) if len(recent_batches) + bool(snapshot_ids) > 1 else df
        ).select(self.columns)

    def _batches_after(
        self, snapshot_ids: Sequence[int], before: int | None
    ) -> list[Folder]:
        latest_snapshot_id = max(snapshot_ids, default=-1)
        return [
            self._part("batch", batch_id)
            for batch_id in self._numbers("batch", before)
            if batch_id > latest_snapshot_id
        ]

    def _newest_buckets(
        self, snapshot_ids: Sequence[int], bucket_ids: set[int]
    ) -> list[Folder]:
        bucket_folders: dict[int, Folder] = {}
        for snapshot_id in reversed(snapshot_ids):
            if missing_ids := bucket_ids - bucket_folders.keys():
                bucket_folders |= find_bucket_folders(
                    self._part("snapshot", snapshot_id), missing_ids
                )
        return list(bucket_folders.values())
