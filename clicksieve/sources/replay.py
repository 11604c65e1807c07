"""Replay stored rows as a stream, in time order.

A plain file stream reads archived files in arbitrary order, which breaks jobs that expire state
or depend on the previous message. A replay partitions the archive by time period in one pass and
then releases one period at a time.
"""

import datetime as dt
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from clicksieve.operators.skew import estimate_size_bytes
from clicksieve.scratch import new_scratch_path
from clicksieve.session import session_settings
from clicksieve.sources import filesystem
from clicksieve.sources.files import DELIVERY_BYTES

MIN_DELIVERIES = 3

# Keeping a file writer open per period saves each task from buffering and sorting all its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def compute_delivery_boundaries(
    df: DataFrame, time: str, num_deliveries: int | None = None
) -> list[dt.date]:
    """Return ascending `time` boundaries that split `df` into deliveries of roughly equal size.

    By default, the number of deliveries is derived from the estimated size of `df`.
    """
    count = num_deliveries or max(
        MIN_DELIVERIES, math.ceil(estimate_size_bytes(df) / DELIVERY_BYTES)
    )
    if count == 1:
        return []
    quantiles = [i / count for i in range(1, count)]
    return sorted(
        set(df.agg(percentile_approx(time, quantiles, 10 * count)).first()[0] or [])
    )


class Replay:
    """Replays `df` as a stream, releasing one period per iteration of `deliveries`.

    Build a job on `stream` and run it once per iteration:

        replay = Replay(messages)
        job = SomeJob(replay.stream, folder)
        for _ in replay.deliveries():
            job.run()

    Args:
        time: The date or timestamp column used to assign rows to periods.
        cuts: The values of `time` at which a new delivery starts. Defaults to the result of
            `compute_delivery_boundaries`.
    """

    def __init__(
        self,
        df: DataFrame,
        time: str = "msg_time",
        cuts: Sequence[dt.date] | None = None,
    ):
        self._spark = df.sparkSession
        self._folder = new_scratch_path(self._spark, "replay")
        self.cuts = (
            compute_delivery_boundaries(df, time) if cuts is None else list(cuts)
        )

        period = when(col(time).isNull(), 0)
        for index, upper_bound in enumerate(self.cuts):
            period = period.when(col(time) < upper_bound, index)
        with_period_df = df.withColumn("period", period.otherwise(len(self.cuts)))
        with session_settings(self._spark, _CONCURRENT_WRITER_SETTINGS):
            with_period_df.write.partitionBy("period").parquet(self._held)

        filesystem.make_folder(self._spark, self._released)
        reader = self._spark.readStream.schema(df.schema)
        self.stream = reader.parquet(self._released, recursiveFileLookup=True)

    def deliveries(self) -> Iterator[int]:
        """Release the periods in order, yielding each one's 1-based number once it is published."""
        for period in range(len(self.cuts) + 1):
            staging_path = f"{self._held}/period={period}"
            if filesystem.exists(self._spark, staging_path):
                filesystem.publish_folder(
                    self._spark, staging_path, f"{self._released}/{period}"
                )
            yield period + 1

    @property
    def _held(self) -> str:
        return f"{self._folder}/held"

    @property
    def _released(self) -> str:
        return f"{self._folder}/released"
