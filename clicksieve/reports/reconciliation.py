"""Reconciliation reports that compare two copies of the same data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from clicksieve.datasets import CLICKS, ITEMS, Dataset
from clicksieve.functions.dates import utc_date
from clicksieve.operators.cleansing import clean
from clicksieve.operators.keys import valid_rows
from clicksieve.operators.messages import (
    PAYLOAD_COLUMN,
    pack_delimited,
    unpack_delimited,
)
from clicksieve.operators.reconcile import compare_counts, diff_tables
from clicksieve.plans.cleansing import get_first_clicks
from clicksieve.sources.inputs import read_input


def compute_round_trip_losses(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the values per column that change in a round trip through delimited messages."""
    packed_df = raw_df.select(
        struct(*dataset.columns).alias("source"),
        pack_delimited(dataset.columns).alias(PAYLOAD_COLUMN),
    )
    column_metrics = [
        struct(
            lit(dataset.name).alias("dataset"),
            lit(name).alias("column_name"),
            count("source").alias("source_rows"),
            count("*").alias("sink_rows"),
            count(f"source.{name}").alias("source_filled"),
            count(name).alias("sink_filled"),
            count_if(~col(name).eqNullSafe(col(f"source.{name}"))).alias("changed"),
        )
        for name in dataset.columns
    ]
    unpacked_df = unpack_delimited(packed_df, dataset.columns, keep=["source"])
    return unpacked_df.agg(array(*column_metrics).alias("columns")).select(
        inline("columns")
    )


def compute_channel_overlap(
    click_log_df: DataFrame, click_topic_df: DataFrame
) -> DataFrame:
    """Count the click ids per day that appear only in files, only in the topic, or in both.

    Each id is assigned the UTC date of its earliest timestamp in either channel, or a null date
    if it has no timestamp.
    """
    file_df = click_log_df.select(*CLICKS.columns, lit(True).alias("by_file"))
    topic_df = unpack_delimited(click_topic_df, CLICKS.columns).withColumn(
        "by_file", lit(False)
    )
    ids_df = (
        valid_rows(clean(file_df.union(topic_df), CLICKS), ["id"])
        .groupBy("id")
        .agg(
            utc_date(F.min("event_timestamp")).alias("event_date"),
            bool_and("by_file").alias("file_only"),
            bool_and(~col("by_file")).alias("topic_only"),
        )
    )
    return ids_df.groupBy("event_date").agg(
        count_if("file_only").alias("file_only"),
        count_if("topic_only").alias("topic_only"),
        count_if(~col("file_only") & ~col("topic_only")).alias("in_both"),
    )


def diff_staging_production(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows whose counts differ between staging and production, labelled by `side`."""
    staged_df = read_input(spark, sf_dir, "staged_clicks").drop("load_date")
    side = (
        when(col("prod_copies") == 0, "staging_only")
        .when(col("staged_copies") == 0, "production_only")
        .otherwise("both")
    )
    return (
        diff_tables(staged_df, read_input(spark, sf_dir, "prod_clicks"))
        .withColumnsRenamed(
            {"left_copies": "staged_copies", "right_copies": "prod_copies"}
        )
        .withColumn("side", side)
    )


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the click log's row and per-column non-null counts before and after cleansing."""
    click_log_df = read_input(spark, sf_dir, "click_log")
    return compare_counts(
        click_log_df.select(*CLICKS.columns), get_first_clicks(click_log_df)
    )


def reconcile_message_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `compute_round_trip_losses` on the stored click log and item catalog."""
    click_losses_df = compute_round_trip_losses(
        read_input(spark, sf_dir, "click_log"), CLICKS
    )
    return click_losses_df.union(
        compute_round_trip_losses(read_input(spark, sf_dir, "item_catalog"), ITEMS)
    )


def reconcile_files_with_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `compute_channel_overlap` on the stored click log and click topic."""
    click_log_df = read_input(spark, sf_dir, "click_log")
    return compute_channel_overlap(
        click_log_df, read_input(spark, sf_dir, "click_topic")
    )
