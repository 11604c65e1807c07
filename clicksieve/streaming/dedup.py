"""Deduplicate the click topic, either globally or within a time window."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicksieve.datasets import CLICKS
from clicksieve.operators.cleansing import get_accepted_rows
from clicksieve.operators.dedup import keep_any, keep_first
from clicksieve.operators.joins import new_rows
from clicksieve.operators.messages import (
    BY_POSITION,
    EITHER,
    ENVELOPE_COLUMNS,
    POSITION_COLUMNS,
    Encoding,
)
from clicksieve.plans.cleansing import get_first_clicks
from clicksieve.scratch import new_scratch_path
from clicksieve.sources.inputs import read_input, stream_input
from clicksieve.sources.replay import Replay
from clicksieve.sources.tables import FolderTable
from clicksieve.streaming.job import StreamJob
from clicksieve.streaming.landing import folder_job
from clicksieve.streaming.sinks import delivery_sink, reject_sink
from clicksieve.streaming.timing import build_time_range_filter


def cleansing_job(
    messages: DataFrame, folder: str, encoding: Encoding = EITHER
) -> StreamJob:
    """Build a job that writes the first-seen cleaned click per session and item, and all rejects."""
    raw_df = encoding.unpack(messages, CLICKS.columns)
    job = folder_job(
        keep_any(get_accepted_rows(raw_df, CLICKS), CLICKS.keys), folder, "parquet"
    )
    return job.together_with(reject_sink(raw_df, CLICKS, folder))


def expiring_dedup_job(
    messages: DataFrame,
    folder: str,
    dedup_window: dt.timedelta = dt.timedelta(hours=1),
    encoding: Encoding = EITHER,
) -> StreamJob:
    """Build a job that writes message positions and keys, deduplicated within `dedup_window`.

    The output table is the job's only state, and each micro-batch reads only the rows near its
    own `msg_time`. Older keys expire and can be written again, and no message is dropped as late.
    """
    spark = messages.sparkSession
    valid_df = get_accepted_rows(
        encoding.unpack(messages, CLICKS.columns, ENVELOPE_COLUMNS), CLICKS
    )
    keys_df = valid_df.select(*ENVELOPE_COLUMNS, *CLICKS.keys)
    table = FolderTable(spark, f"{folder}/rows", keys_df.schema)

    def write_batch(batch_df: DataFrame, delivery_name: str) -> None:
        existing_df = table.read().filter(
            build_time_range_filter(batch_df, "msg_time", dedup_window)
        )
        deduped_df = keep_first(batch_df, CLICKS.keys, ["msg_time", *POSITION_COLUMNS])
        new_df = deduped_df.join(existing_df, list(CLICKS.keys), "anti")
        table.append(new_df.select(*batch_df.columns), delivery_name)

    return StreamJob(
        spark,
        [delivery_sink(keys_df, write_batch, f"{folder}/checkpoints/rows")],
        table.read,
    )


def backfill_job(
    click_log: DataFrame, messages: DataFrame, folder: str, encoding: Encoding = EITHER
) -> StreamJob:
    """Eagerly run a one-time backfill from files and return a job that appends the topic's new keys.

    The `origin` column records the source of each row: `file` or `topic`.
    """
    spark = messages.sparkSession
    table = FolderTable(spark, f"{folder}/clicks")
    table.append(
        get_first_clicks(click_log).withColumn("origin", lit("file")), "backfill"
    )
    backfilled_df = table.read_delivery("backfill")

    def write_batch(batch_df: DataFrame, delivery_name: str) -> None:
        new_df = new_rows(batch_df, backfilled_df, CLICKS.keys)
        table.append(new_df.withColumn("origin", lit("topic")), delivery_name)

    clicks = keep_any(
        get_accepted_rows(encoding.unpack(messages, CLICKS.columns), CLICKS),
        CLICKS.keys,
    )
    writer = delivery_sink(clicks, write_batch, f"{folder}/checkpoints/clicks")
    return StreamJob(spark, [writer], table.read)


def stream_cleanse_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored click topic through `cleansing_job`, restarting for each delivery."""
    replay = Replay(read_input(spark, sf_dir, "click_topic"))
    folder = new_scratch_path(spark, "cleanse-stream")
    return cleansing_job(replay.stream, folder, BY_POSITION).drain(replay)


def stream_dedup_expiring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored click topic through `expiring_dedup_job`, restarting for each delivery."""
    replay = Replay(read_input(spark, sf_dir, "click_topic"))
    folder = new_scratch_path(spark, "expiring")
    return expiring_dedup_job(replay.stream, folder, encoding=BY_POSITION).drain(replay)


def backfill_files_then_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one cleaned click per session and item, preferring the stored files over the topic."""
    click_log = read_input(spark, sf_dir, "click_log")
    messages = stream_input(spark, sf_dir, "click_topic")
    return backfill_job(
        click_log, messages, new_scratch_path(spark, "backfill"), BY_POSITION
    ).drain()
