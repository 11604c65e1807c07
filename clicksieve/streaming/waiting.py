"""Buffer clicks until their item arrives or a timeout expires, and record each outcome."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from clicksieve.datasets import CLICKS, ITEMS, Dataset
from clicksieve.functions.dates import add_duration
from clicksieve.operators.cleansing import clean
from clicksieve.operators.joins import join_lookup, new_rows
from clicksieve.operators.keys import valid_rows
from clicksieve.operators.messages import (
    BY_POSITION,
    EITHER,
    ENVELOPE_COLUMNS,
    POSITION_COLUMNS,
    Encoding,
)
from clicksieve.scratch import new_scratch_path
from clicksieve.sources.inputs import read_input
from clicksieve.sources.replay import Replay
from clicksieve.sources.tables import FolderTable
from clicksieve.streaming.job import StreamJob
from clicksieve.streaming.sinks import delivery_sink
from clicksieve.streaming.timing import max_time_literal

_CLICK_SCHEMA = "msg_partition bigint, msg_offset bigint, item_id string"


class ClickItemMatcher:
    """Matches click messages to items, assigning each a status: `ready`, `waited` or `timed_out`.

    A click is resolved and evicted from the buffer once its item is known or the watermark passes
    its deadline. The watermark is the latest `msg_time` across both topics minus `max_lag`, which
    is how far the item topic may lag behind the click topic.

    Attributes:
        job: Runs the matching; its result is the `outcomes` table.
        outcomes: One row per resolved click, with `listed_at` if the item arrived by the deadline.
        waiting: Buffer of unresolved clicks.
    """

    def __init__(
        self,
        click_messages: DataFrame,
        item_messages: DataFrame,
        folder: str,
        max_wait: dt.timedelta = dt.timedelta(hours=6),
        max_lag: dt.timedelta = dt.timedelta(),
        encoding: Encoding = EITHER,
    ):
        spark = click_messages.sparkSession
        outcome_schema = f"{_CLICK_SCHEMA}, listed_at timestamp, status string"
        waiting_schema = f"{_CLICK_SCHEMA}, msg_time timestamp"
        self.outcomes = FolderTable(spark, f"{folder}/outcomes", outcome_schema)
        self.waiting = FolderTable(spark, f"{folder}/waiting", waiting_schema)
        self._items = FolderTable(
            spark, f"{folder}/items", "item_id string, listed_at timestamp"
        )
        self._deadline = add_duration("msg_time", max_wait)
        self._max_lag = max_lag

        clicks = _extract_item_references(click_messages, CLICKS, encoding)
        combined_df = clicks.union(
            _extract_item_references(item_messages, ITEMS, encoding)
        )
        writer = delivery_sink(
            combined_df, self._decide, f"{folder}/checkpoints/outcomes"
        )
        self.job = StreamJob(spark, [writer], self.outcomes.read)

    def close(self) -> None:
        """Time out all pending clicks. Call only once both topics have permanently ended."""
        unmatched_df = self.waiting.read().withColumn(
            "listed_at", lit(None).cast("timestamp")
        )
        self.outcomes.append(self._outcome(unmatched_df), "close")
        self.waiting.replace(self.waiting.read().limit(0), "close")

    def _decide(self, batch_df: DataFrame, delivery_name: str) -> None:
        grouped_items = batch_df.filter(col("dataset") == ITEMS.name).groupBy("item_id")
        listings_df = grouped_items.agg(F.min("msg_time").alias("listed_at"))
        self._items.append(
            new_rows(listings_df, self._items.read(), ITEMS.keys), delivery_name
        )

        pending_df = self.waiting.read()
        clicks = pending_df.union(
            batch_df.filter(col("dataset") == CLICKS.name).select(*pending_df.columns)
        )
        joined_df = join_lookup(clicks, self._items.read(), ITEMS.keys, "left")
        watermark = add_duration(max_time_literal(batch_df, "msg_time"), -self._max_lag)
        is_expired = coalesce(self._deadline < watermark, lit(False))
        is_resolved = col("listed_at").isNotNull() | is_expired
        self.outcomes.append(
            self._outcome(joined_df.filter(is_resolved)), delivery_name
        )
        self.waiting.replace(
            joined_df.filter(~is_resolved).select(*pending_df.columns), delivery_name
        )

    def _outcome(self, clicks: DataFrame) -> DataFrame:
        listed_at = col("listed_at")
        is_within_deadline = listed_at <= self._deadline
        status = (
            when(listed_at <= col("msg_time"), "ready")
            .when(is_within_deadline, "waited")
            .otherwise("timed_out")
        )
        return clicks.select(
            *POSITION_COLUMNS,
            "item_id",
            when(is_within_deadline, listed_at).alias("listed_at"),
            status.alias("status"),
        )


def stream_click_item_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored topics through `ClickItemMatcher` and return each click's outcome."""
    click_replay = Replay(read_input(spark, sf_dir, "click_topic"))
    item_replay = Replay(
        read_input(spark, sf_dir, "item_topic"), cuts=click_replay.cuts
    )
    folder = new_scratch_path(spark, "item-wait")
    matcher = ClickItemMatcher(
        click_replay.stream, item_replay.stream, folder, encoding=BY_POSITION
    )
    matcher.job.drain(click_replay, item_replay)
    matcher.close()
    return matcher.outcomes.read()


def _extract_item_references(
    messages: DataFrame, dataset: Dataset, encoding: Encoding
) -> DataFrame:
    cleaned_df = clean(
        encoding.unpack(messages, dataset.columns, ENVELOPE_COLUMNS), dataset
    )
    dataset_col = lit(dataset.name).alias("dataset")
    return valid_rows(cleaned_df, ITEMS.keys).select(
        dataset_col, *ENVELOPE_COLUMNS, "item_id"
    )
