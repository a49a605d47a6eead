"""Read input tables as Parquet file streams."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from listingloom.operators.keys import deduplicate_locally
from listingloom.sinks.tables import replace_table
from listingloom.sources.tables import SCHEMAS, read_table, table_columns, table_path
from listingloom.storage import Folder

_BYTES_PER_REPLAY_FILE = 256 * 2**10
_MAX_FILES_PER_CORE = 4


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that land in ``folder``, using the declared schema of ``table``."""
    stream = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    return stream.select(table_columns(table))


def replay_table(data_dir: str, table: str, out: Folder, num_batches: int) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches, or more if the batches would be too large.

    A folder is streamed in place, so later runs process only new files. A single-file table cannot be
    split into batches, so each version of it is first repartitioned into files under ``out``.
    """
    spark = out.spark
    source = Folder(out.spark, table_path(data_dir, table))
    cores = spark.sparkContext.defaultParallelism
    if source.is_file():
        landing = (
            out / f"replayed/{table}/version={source.modified_millis()}-{source.size()}"
        )
        if not landing.exists():
            tasks_per_batch = min(
                cores, ceil(source.size() / num_batches / _BYTES_PER_REPLAY_FILE)
            )
            replace_table(
                read_table(spark, data_dir, table).repartition(
                    num_batches * tasks_per_batch
                ),
                landing,
            )
        source = landing.parent
    # Count the files without transferring the file list from the JVM to Python.
    num_files = len(
        spark.read.schema(SCHEMAS[table]).parquet(source.path)._jdf.inputFiles()
    )
    files_per_batch = min(ceil(num_files / num_batches), cores * _MAX_FILES_PER_CORE)
    return read_file_stream(spark, source.path, table, max(files_per_batch, 1))


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate the stream by ``key_cols`` across all micro-batches.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task, so deduplicate within each task first.
    """
    return deduplicate_locally(stream, key_cols).dropDuplicates(list(key_cols))
