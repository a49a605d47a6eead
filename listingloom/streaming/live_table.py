"""Base class for streaming tables with a storage folder, a checkpoint and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listingloom.sinks.tables import read_with_schema_of
from listingloom.storage import Folder, work_folder


class LiveTable(ABC):
    """A persisted table that is updated incrementally from one or more streams.

    Rows may be duplicated, out of order or arbitrarily late, and none may be lost. Tables therefore
    set no watermark, and their results do not depend on micro-batch boundaries.
    """

    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the stream of rows that :meth:`apply` writes."""

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark can replay the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of its last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval ``every`` (e.g. "1 minute"), or ``availableNow`` if unset."""
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()

    @contextmanager
    def _held(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize part of a micro-batch for the duration of the block.

        Stateful operators then run once no matter how often the rows are reused. Downstream queries also get
        adaptive query execution and accurate size statistics, which are unavailable inside a stateful stream.
        """
        with work_folder(self.folder) as temp_folder:
            df.write.parquet((temp_folder / "rows").path)
            yield read_with_schema_of(df, temp_folder / "rows")
