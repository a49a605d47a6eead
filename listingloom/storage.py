"""Shared storage utilities: scratch space, lineage truncation and staged output commits."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from listingloom.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
# Minimum on-disk input size that justifies a separate task.
_MIN_TASK_BYTES = 64 * 2**10


class Folder:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self.spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self._location.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._location).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Intended for small files."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        target.parent.create()
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Cannot move {self.path} to {target.path}.")


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared folder configured by ``spark.checkpoint.dir``, setting the checkpoint directory if needed.

    Only a local session may fall back to a temporary folder, because remote executors could not access it.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get(CHECKPOINT_SETTING, None)
        if not root and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="listingloom-"))
    return spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the shared root."""
    return Folder(
        spark, f"{get_shared_root(spark)}/listingloom/{prefix}-{uuid.uuid4().hex}"
    )


def output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at ``out_dir``, defaulting to a unique scratch path."""
    return Folder(spark, out_dir) if out_dir else scratch_folder(spark, "output")


def temporary_folder(spark: SparkSession) -> Folder:
    """Create a scratch folder that is deleted when the application exits."""
    folder = scratch_folder(spark, "step")
    folder.create()
    folder._files.deleteOnExit(folder._location)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table that survives executor loss and is deleted on application exit."""
    folder = temporary_folder(df.sparkSession)
    df.write.mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC so that executors can delete the shuffle files of materialized steps.

    Spark cleans up a shuffle once its plan is garbage collected, but only triggers GC itself every 30 minutes.
    """
    spark._jvm.System.gc()


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving partitions and order. Use instead of :func:`materialize` for data reread in full."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across the cores before expensive per-row work, but only if the source tables are small.

    Spark sizes tasks by bytes, so it would process such input on a single core. Larger input is not shuffled.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(cores, input_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < cores * _MIN_SPLIT_BYTES
        else df
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the source tables' on-disk size from plan statistics. Unknown sizes default to a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        int(str(table.stats().sizeInBytes()))
        for table in tables
        if table.nodeName() != "LocalRelation"
    )


def resolve_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-qualified URI to a PyArrow file system and path for use in a Python task."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


@contextmanager
def work_folder(parent: Folder) -> Iterator[Folder]:
    """Yield a new hidden folder under ``parent`` and delete it on exit."""
    folder = parent / f"_work-{uuid.uuid4().hex}"
    folder.create()
    try:
        yield folder
    finally:
        folder._files.delete(folder._location, True)


@contextmanager
def task_file(uri: str, attempts: str, name: str) -> Iterator[NativeFile]:
    """Yield an output stream for a task, and commit the file as ``name`` under ``uri`` once it is complete.

    The file is staged in the ``attempts`` subfolder. A retried task overwrites the output of its earlier attempt.
    """
    fs, folder = resolve_task_filesystem(uri)
    attempt_path = f"{folder}/{attempts}/{uuid.uuid4().hex}"
    with fs.open_output_stream(attempt_path) as stream:
        yield stream
    fs.move(attempt_path, f"{folder}/{name}")


@contextmanager
def staged(target: Folder) -> Iterator[Folder]:
    """Yield a staging path that replaces ``target`` if the block succeeds."""
    with staged_together(target.parent, [target.name]) as staging:
        yield staging / target.name


@contextmanager
def staged_together(parent: Folder, names: Sequence[str]) -> Iterator[Folder]:
    """Yield a staging folder for the outputs in ``names``, which replace those in ``parent`` if the block succeeds.

    Partially written output is never published, and a failed move rolls back the earlier ones. Previous output is
    backed up under ``_replaced`` to allow recovery from a bad run, a mistyped path or a crash between two moves.
    """
    with work_folder(parent) as staging:
        yield staging
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        backups = [
            (parent / name, parent / f"_replaced/{name}-{version}")
            for name in names
            if (parent / name).exists()
        ]
        with ExitStack() as rollback:
            for source, target in [
                *backups,
                *((staging / name, parent / name) for name in names),
            ]:
                source.move_to(target)
                rollback.callback(target.move_to, source)
            rollback.pop_all()
