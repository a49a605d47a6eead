"""Tables partitioned by a hash bucket of their key, so that key lookups scan only the matching buckets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from listingloom.storage import Folder, staged


class BucketSpec(NamedTuple):
    """Hash partitioning on ``key`` into ``count`` buckets."""

    key: Sequence[str]
    count: int

    def write(self, df: DataFrame, folder: Folder) -> None:
        with staged(folder) as staging_dir:
            bucketed_df = df.withColumn("bucket", self._number()).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.partitionBy("bucket").parquet(staging_dir.path)

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the ids of the buckets that may contain the keys in ``df``."""
        return (
            {row[0] for row in df.select(self._number()).distinct().collect()}
            if self.count > 1
            else {0}
        )

    def _number(self) -> Column:
        return pmod(xxhash64(*self.key), lit(self.count))


def find_bucket_folders(folder: Folder, bucket_ids: set[int]) -> dict[int, Folder]:
    """Map each requested bucket id to its folder, omitting buckets with no data."""
    existing_ids = {
        int(name.removeprefix("bucket="))
        for name in folder.names()
        if name.startswith("bucket=")
    }
    return {
        bucket_id: folder / f"bucket={bucket_id}"
        for bucket_id in sorted(existing_ids & bucket_ids)
    }
