"""Base class for streaming jobs that update a directory of tables exactly once per micro-batch.

State is kept in tables rather than in the state store, because arbitrarily late messages must be processed, so no
watermark could bound it. Micro-batch N reads only the output of earlier batches and writes only its own
partitions. Spark replays a micro-batch with the same rows after a failure, so no data is lost or duplicated.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triplemill import folders

# Batch ID of the initial snapshot, stored before the stream started. Micro-batches are numbered after it.
BASE_BATCH = 0


class MaintainedTables(ABC):
    """Incrementally maintained tables under ``path``, together with their streaming checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def _take_micro_batch(self, batch_df: DataFrame, epoch_id: int) -> None:
        with folders.scratch_scope(self.spark):
            self.apply(batch_df, BASE_BATCH + 1 + epoch_id)

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, resuming from any checkpoint. Keyword arguments go to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.foreachBatch(self._take_micro_batch)
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data, stop the query, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
