"""Start, drain and stop a group of streaming queries."""

import datetime as dt
import math
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicksieve.functions.dates import format_interval
from clicksieve.session import session_settings
from clicksieve.sources.replay import Replay

# Default configs for a job's queries, applied only where the session has not set a value.
_STREAM_DEFAULTS = {
    # Keep state on disk rather than on the heap, and upload only the changelog on commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A micro-batch is cached only briefly, and compressing it takes longer than all its reads.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_POLL_SECONDS = 1.0

# Prevents jobs in different threads from applying and restoring these configs concurrently.
_STARTING = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries that run concurrently, each with its own checkpoint.

    Attributes:
        result: Callable that reads the output written so far.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def together_with(self, *writers: DataStreamWriter) -> "StreamJob":
        """Return a copy of this job with additional queries, such as a reject sink."""
        return StreamJob(self.spark, [*self.writers, *writers], self.result)

    def run(
        self,
        timeout: dt.timedelta | None = None,
        trigger_interval: dt.timedelta | None = None,
    ) -> bool:
        """Resume from the checkpoints, process all available messages, and stop.

        If one query fails, the others are stopped and its error is raised.

        Args:
            timeout: Maximum run time. Unprocessed messages are left for the next run.
            trigger_interval: If set, keep running and poll for new messages at this interval.

        Returns:
            True if the job stopped after processing all messages, False if it timed out.
        """
        trigger = (
            {"processingTime": format_interval(trigger_interval)}
            if trigger_interval
            else {"availableNow": True}
        )
        deadline = (
            math.inf if timeout is None else time.monotonic() + timeout.total_seconds()
        )
        queries = []
        try:
            # Each query copies the session config when it starts.
            with _STARTING, session_settings(
                self.spark, _get_unset_defaults(self.spark)
            ):
                for writer in self.writers:
                    queries.append(writer.trigger(**trigger).start())
            return _await_queries(queries, deadline)
        finally:
            for query in queries:
                query.stop()

    def drain(self, *replays: Replay) -> DataFrame:
        """Run the job once, or once per delivery of its input replays, and return the result."""
        steps = (
            zip(*(replay.deliveries() for replay in replays), strict=True)
            if replays
            else [()]
        )
        for _ in steps:
            self.run()
        return self.result()


def _get_unset_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = _STREAM_DEFAULTS.items()
    return {
        name: value for name, value in defaults if spark.conf.get(name, None) is None
    }


def _await_queries(queries: Sequence[StreamingQuery], deadline: float) -> bool:
    while True:
        active_queries = [query for query in queries if query.isActive]
        remaining_seconds = deadline - time.monotonic()
        for query in queries:
            if error := query.exception():
                raise error
        if not active_queries or remaining_seconds < 0.001:
            return not active_queries
        active_queries[0].awaitTermination(min(remaining_seconds, _POLL_SECONDS))
