"""Base class for streaming jobs with exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwatch.sources.table import Table


class StreamJob(ABC):
    """Incrementally updates `table`, stored under `folder`, from a stream.

    Spark may replay the last micro-batch after a restart. The batch ID is committed atomically
    with the batch's rows, so an already committed batch is detected and skipped.
    """

    def __init__(self, folder: str, table: Table) -> None:
        self.folder = folder
        self.table = table

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table, committing `batch_id` as its progress."""

    def read(self) -> DataFrame:
        """Return the result as of the last applied micro-batch."""
        return self.table.read()

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping it if already committed."""
        if batch_id > self.table.progress("batch_id", -1):
            self.apply(batch, batch_id)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "30 seconds", or with `availableNow` if none is given."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(self.apply_once).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream).awaitTermination()
        if not self.table.exists():
            self.apply(stream.sparkSession.createDataFrame([], stream.schema), -1)
        return self.read()
