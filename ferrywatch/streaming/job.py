"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ferrywatch.config import DEFAULT_THRESHOLDS, Thresholds
from ferrywatch.sources.extracts import ExtractFolder, InputFolder, open_folder


@dataclass
class StreamJob(ABC):
    """A streaming job that applies each micro-batch to stored tables as one load.

    Files arrive out of order, so a watermark would drop rows, and without one Spark's state store would
    grow unbounded. Jobs keep their state in tables instead, and each micro-batch adds only its own rows.
    On restart, Spark replays the unfinished micro-batch with the same batch ID. Table writes are
    idempotent per ID, which gives exactly-once results.

    The tables and the checkpoint share one directory and must stay in sync. Use a new one to start over.
    """

    spark: SparkSession
    path: str
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    @abstractmethod
    def open(self, extracts: ExtractFolder) -> DataFrame:
        """Run any setup and return the source stream. Filter and select here for pushdown and column pruning."""

    @abstractmethod
    def apply(self, load: int, rows: DataFrame) -> None:
        """Apply one micro-batch to the tables. ``load`` is the micro-batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, input_dir: InputFolder, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, it stops after processing all available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_df = self.open(open_folder(self.spark, input_dir))
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_id, batch_df)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.path}/_progress"
        )

    def catch_up(self, input_dir: InputFolder) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(input_dir).awaitTermination()
        return self.result()

    def keep_up(self, input_dir: InputFolder, interval: str) -> None:
        """Process new data at a trigger interval such as '5 minutes' until the job is stopped."""
        self.start(input_dir, interval).awaitTermination()
