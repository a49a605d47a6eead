"""Idempotent writers for Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from listingloom.storage import Folder, staged, staged_together


def replace_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Atomically overwrite the table with ``df`` and return the stored table."""
    with staged(folder) as staging_dir:
        df.write.parquet(staging_dir.path)
    return read_with_schema_of(df, folder)


def replace_tables(out: Folder, **tables: DataFrame) -> list[DataFrame]:
    """Overwrite several tables under ``out``, committing only after all are staged, and return the stored tables."""
    with staged_together(out, list(tables)) as staging_dir:
        for name, df in tables.items():
            df.write.parquet((staging_dir / name).path)
    return [read_with_schema_of(df, out / name) for name, df in tables.items()]


def append_new(df: DataFrame, folder: Folder, key_cols: Sequence[str]) -> DataFrame:
    """Append rows whose key is not yet in the table, so rerunning or resuming a load adds no duplicates."""
    new_df = (
        df.join(read_with_schema_of(df, folder), list(key_cols), "left_anti")
        if folder.exists()
        else df
    )
    new_df.select(df.columns).write.mode("append").parquet(folder.path)
    return read_with_schema_of(df, folder)


def read_with_schema_of(df: DataFrame, folder: Folder) -> DataFrame:
    """Read the table in ``folder`` using the schema of ``df``."""
    return folder.spark.read.schema(df.schema).parquet(folder.path)
