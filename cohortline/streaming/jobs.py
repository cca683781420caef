"""Helpers for starting a streaming job and reading its output table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamingJob(NamedTuple):
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for a job started without a trigger interval to finish, and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint in ``output_dir``.

    With a trigger ``interval`` such as "10 seconds" it keeps running; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
