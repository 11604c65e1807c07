"""Topic health reports: offset gaps and message arrival delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from clicksieve.datasets import CLICKS, ITEMS
from clicksieve.functions.dates import utc_date
from clicksieve.operators.cleansing import clean
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.messages import ENVELOPE_COLUMNS, unpack_delimited
from clicksieve.operators.ordered import value_at, with_previous, with_running_total
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_input


def find_offset_gaps(messages_df: DataFrame, block_bits: int = 12) -> DataFrame:
    """Find missing offset ranges between consecutive messages of each `dataset` and partition.

    Sorting a whole topic partition would run in a single task. Since offsets are unique, they are
    counted in blocks of 2**`block_bits` instead. Gaps between blocks are derived from each block's
    min and max offsets, and only blocks with fewer messages than their offset range are sorted.
    """
    partition_cols = ["dataset", "msg_partition"]
    block_cols = [*partition_cols, "block"]
    block_number = shiftright("msg_offset", block_bits)
    offsets_df = messages_df.select(
        "dataset", *ENVELOPE_COLUMNS, block_number.alias("block")
    )
    block_stats_df = offsets_df.groupBy(*block_cols).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("msg_offset"),
        min_by("msg_time", "msg_offset").alias("msg_time"),
        F.max("msg_offset").alias("last_offset"),
        max_by("msg_time", "msg_offset").alias("last_time"),
    )
    blocks_df = materialize(block_stats_df, "offset-blocks")
    inter_block_df = with_previous(
        blocks_df, partition_cols, ["block"], ["last_offset", "last_time"]
    )

    incomplete_df = blocks_df.filter(
        col("last_offset") - col("msg_offset") >= col("messages")
    )
    position = struct(
        col("msg_offset").alias("last_offset"), col("msg_time").alias("last_time")
    )
    intra_block_df = join_lookup(
        offsets_df, incomplete_df.select(*block_cols), block_cols, "semi"
    ).withColumn(
        "previous",
        lag(position).over(Window.partitionBy(*block_cols).orderBy("msg_offset")),
    )

    gaps_df = intra_block_df.unionByName(
        inter_block_df.select(*intra_block_df.columns)
    ).select(
        *partition_cols,
        (col("previous.last_offset") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        (col("msg_offset") - col("previous.last_offset") - 1).alias("missing"),
        col("previous.last_time").alias("time_before"),
        col("msg_time").alias("time_after"),
    )
    return gaps_df.filter(col("missing") > 0)


def compute_arrival_delays(click_topic_df: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from click event to message publication, per arrival date.

    The exact median and 99th percentile exclude messages with a null or negative delay.
    """
    dated_df = click_topic_df.withColumn("arrival_date", utc_date("msg_time"))
    clicks_df = clean(
        unpack_delimited(dated_df, CLICKS.columns, ["arrival_date", "msg_time"]), CLICKS
    )
    delay_seconds = unix_seconds("msg_time") - unix_seconds("event_timestamp")
    histogram_df = clicks_df.groupBy(
        "arrival_date", delay_seconds.alias("delay")
    ).count()

    delay = col("delay")
    conditions = {
        "messages": lit(True),
        "untimed": delay.isNull(),
        "early": delay < 0,
        "over_hour": delay > 3600,
        "over_day": delay > 86400,
    }
    weights = {
        name: when(cond, col("count")).otherwise(0) for name, cond in conditions.items()
    }
    valid_count = when(delay >= 0, col("count")).otherwise(0)
    cumulative_df = with_running_total(
        histogram_df, ["arrival_date"], ["delay"], valid_count, dated_df
    )
    return cumulative_df.groupBy("arrival_date").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items()),
        value_at("delay", ceil(col("total") / 2)).alias("median_delay"),
        value_at("delay", ceil(col("total") * 99 / 100)).alias("p99_delay"),
    )


def topic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `find_offset_gaps` on the stored click and item topics."""
    clicks_df = read_input(spark, sf_dir, "click_topic").withColumn(
        "dataset", lit(CLICKS.name)
    )
    items_df = read_input(spark, sf_dir, "item_topic").withColumn(
        "dataset", lit(ITEMS.name)
    )
    return find_offset_gaps(clicks_df.union(items_df))


def arrival_delay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `compute_arrival_delays` on the stored click topic."""
    return compute_arrival_delays(read_input(spark, sf_dir, "click_topic"))
