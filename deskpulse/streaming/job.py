"""Base class for streaming jobs, covering checkpoints, triggers, and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskpulse.storage.outputs import OutputFolder


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one output directory, which no other job may use.

    Table writes use the micro-batch ID. When Spark replays a batch after a restart, the replay
    supersedes the earlier attempt, so no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, output: OutputFolder):
        self.output = output

    @abstractmethod
    def plan(self, *sources: DataFrame) -> DataFrame:
        """Transform the sources into the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last committed micro-batch."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up unless ``every`` sets an interval (``"5 minutes"``)."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.plan(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.output.path("checkpoint"))
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process the files that have arrived since the last run and return the result table."""
        self.start(*sources).awaitTermination()
        return self.result()
