"""Sessionize the click stream into visits, allowing late clicks to extend or merge them.

Spark's session window would send all of a crawler's clicks to one task, hold its items in one
state row and not emit open visits. Instead, clicks are reduced to *activity*, one row per visitor,
time slot and item, and every step is a regular aggregation or join.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from clicksieve.datasets import CLICKS
from clicksieve.functions.dates import add_duration
from clicksieve.operators.cleansing import clean
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.keys import valid_rows
from clicksieve.operators.messages import BY_POSITION, EITHER, Encoding
from clicksieve.operators.visits import (
    INACTIVITY_TIMEOUT,
    assign_visit_numbers,
    get_time_slot,
)
from clicksieve.scratch import cached, new_scratch_path
from clicksieve.sources.inputs import stream_input
from clicksieve.sources.tables import FolderTable
from clicksieve.streaming.job import StreamJob
from clicksieve.streaming.sinks import delivery_sink
from clicksieve.streaming.timing import min_time_literal, with_timely_flag

_SLOT_KEYS = ["visitor_id", "slot"]
_ACTIVITY_COLUMNS = [*_SLOT_KEYS, "item_id", "first_at", "last_at"]
_VISIT_COLUMNS = ["visitor_id", "started_at", "ended_at", "item_count"]
_CHANGE_SCHEMA = "visitor_id string, started_at timestamp, ended_at timestamp, item_count bigint, sign bigint"


class IncrementalVisits:
    """Maintains each visitor's visits under `folder`, with exact results in any arrival order.

    A micro-batch affects only its own visitors, and only visits ending no more than the inactivity
    timeout before their first new click. Those are retracted and recomputed from the archived
    activity. Both tables are read with a lower time bound, so scans can skip older files.

    Attributes:
        changes: Changelog of visits. A row with `sign` -1 retracts an earlier one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inactivity_timeout: dt.timedelta = INACTIVITY_TIMEOUT,
    ):
        self._max_pause = inactivity_timeout
        self._archive = FolderTable(spark, f"{folder}/activity")
        self.changes = FolderTable(spark, f"{folder}/visits", _CHANGE_SCHEMA)

    def read(self) -> DataFrame:
        """Return all visits, including those that are still open."""
        return _compute_net_changes(self.changes.read()).select(*_VISIT_COLUMNS)

    def add(self, clicks: DataFrame, delivery_name: str) -> None:
        """Update visits from cleaned clicks. Replaying the latest delivery is idempotent."""
        event_time = col("event_timestamp")
        join_keys = ["visitor_id"]
        slot = get_time_slot("event_timestamp", self._max_pause)
        new_activity_df = clicks.select(
            "visitor_id", slot, "item_id", event_time, event_time
        ).toDF(*_ACTIVITY_COLUMNS)
        self._archive.append(new_activity_df, delivery_name)

        def is_within_timeout(start: Column | str) -> Column:
            return col("ended_at") >= add_duration(start, -self._max_pause)

        first_clicks_df = new_activity_df.groupBy("visitor_id").agg(
            F.min("first_at").alias("since")
        )
        recent_df = self.changes.read().filter(
            is_within_timeout(min_time_literal(new_activity_df, "first_at"))
        )
        retracted_df = _compute_net_changes(
            join_lookup(recent_df, first_clicks_df, join_keys).filter(
                is_within_timeout("since")
            )
        )
        start_times = first_clicks_df.union(
            retracted_df.select("visitor_id", "started_at")
        ).groupBy("visitor_id")
        with cached(start_times.agg(F.min("since").alias("since"))) as start_times:
            history_df = self._archive.read().filter(
                col("first_at") >= min_time_literal(start_times, "since")
            )
            affected_df = join_lookup(history_df, start_times, join_keys).filter(
                col("first_at") >= col("since")
            )
            sessionized_df = _assign_visit_bounds(affected_df, self._max_pause)
            recomputed_df = _aggregate_visits(sessionized_df).withColumn(
                "sign", _sign_literal(1)
            )
            self.changes.append(
                recomputed_df.union(retracted_df.withColumn("sign", _sign_literal(-1))),
                delivery_name,
            )


def visits_job(
    messages: DataFrame, folder: str, encoding: Encoding = EITHER
) -> StreamJob:
    """Build a job that updates `IncrementalVisits` from timely clicks with a visitor and an item."""
    visits = IncrementalVisits(messages.sparkSession, folder)
    cleaned_df = clean(encoding.unpack(messages, CLICKS.columns, ["msg_time"]), CLICKS)
    valid_df = with_timely_flag(
        valid_rows(cleaned_df, ["visitor_id", "item_id"])
    ).filter("timely")
    clicks = valid_df.select("visitor_id", "item_id", "event_timestamp")
    writer = delivery_sink(clicks, visits.add, f"{folder}/checkpoints/visits")
    return StreamJob(messages.sparkSession, [writer], visits.read)


def stream_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `visits_job` on the stored click topic and return the visits."""
    messages = stream_input(spark, sf_dir, "click_topic")
    return visits_job(messages, new_scratch_path(spark, "visits"), BY_POSITION).drain()


def _assign_visit_bounds(
    activity_df: DataFrame, inactivity_timeout: dt.timedelta
) -> DataFrame:
    """Return one row per visitor, slot and item, with its visit's `started_at` and `ended_at`."""
    item_activity_df = activity_df.groupBy(*_SLOT_KEYS, "item_id").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    slots_df = activity_df.groupBy(*_SLOT_KEYS).agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at")
    )
    visit_window = Window.partitionBy("visitor_id", "visit_number")
    visit_bounds_df = assign_visit_numbers(slots_df, inactivity_timeout).select(
        *_SLOT_KEYS,
        F.min("started_at").over(visit_window).alias("started_at"),
        F.max("ended_at").over(visit_window).alias("ended_at"),
    )
    return join_lookup(
        item_activity_df, visit_bounds_df, _SLOT_KEYS, key_source=activity_df
    )


def _aggregate_visits(sessionized_df: DataFrame) -> DataFrame:
    visits = sessionized_df.groupBy("visitor_id", "started_at", "ended_at")
    return visits.agg(count_distinct("item_id").alias("item_count"))


def _sign_literal(value: int) -> Column:
    return lit(value).cast("bigint")


def _compute_net_changes(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy(*_VISIT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
