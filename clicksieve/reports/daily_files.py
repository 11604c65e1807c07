"""Reports on each daily file: data quality, row outcomes and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    lower,
    sequence,
    trim,
    try_divide,
    when,
)

from clicksieve.datasets import CLICKS, ITEMS, Dataset
from clicksieve.functions.text import is_null_like
from clicksieve.operators.cleansing import get_accepted_rows, clean, get_rejected_rows
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.keys import has_null_key
from clicksieve.operators.quality import duplicate_report
from clicksieve.sources.inputs import read_input


def compute_file_quality(click_log_df: DataFrame) -> DataFrame:
    """Count invalid ids, missing or unparseable timestamps, and duplicate valid keys per file."""
    has_time_text = coalesce(trim("event_timestamp") != "", lit(False))
    clicks_df = clean(click_log_df.withColumn("has_time_text", has_time_text), CLICKS)
    parse_failed = col("has_time_text") & col("event_timestamp").isNull()
    metrics_df = clicks_df.groupBy("file_date").agg(
        count("*").alias("raw_rows"),
        count_if(has_null_key(["id"])).alias("bad_ids"),
        count_if(has_null_key(["session_id"])).alias("bad_sessions"),
        count_if(has_null_key(["visitor_id"])).alias("bad_visitors"),
        count_if(has_null_key(["item_id"])).alias("bad_items"),
        count_if(~col("has_time_text")).alias("missing_times"),
        count_if(parse_failed).alias("unparsed_times"),
    )
    # Count duplicates separately so that only the key columns are shuffled.
    duplicates_df = duplicate_report(
        get_accepted_rows(click_log_df, CLICKS), CLICKS.keys, by=["file_date"]
    )
    return metrics_df.join(
        duplicates_df.select("file_date", "surplus_rows"), "file_date", "left"
    ).fillna(0)


def count_reject_reasons(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each file's rejected rows by `key_column` and `reason`.

    The reasons are `missing`, `blank`, `null_word` and `inside_id`. `inside_id` marks ids that
    only contain a null-like token as a substring, so they may be false positives. A row is counted
    once per invalid key column.
    """
    key = col("key")
    reason = (
        when(key.isNull(), "missing")
        .when(key == "", "blank")
        .when(is_null_like(key, whole_value=True), "null_word")
        .otherwise("inside_id")
    )
    keys_df = get_rejected_rows(raw_df, dataset).unpivot(
        "file_date", list(dataset.keys), "key_column", "key"
    )
    by_reason = keys_df.filter(is_null_like(key)).groupBy(
        lit(dataset.name).alias("dataset"),
        "file_date",
        "key_column",
        reason.alias("reason"),
    )
    return by_reason.agg(count("*").alias("rejected"), F.min(key).alias("example"))


def count_row_outcomes(
    click_log_df: DataFrame, item_catalog_df: DataFrame
) -> DataFrame:
    """Break down each file's `raw_rows` into `rejected`, `repeats`, `unmatched` and `enriched`.

    Each deduplicated row is attributed to the earliest file that contains its key.
    """
    by_file = clean(click_log_df, CLICKS).groupBy("file_date")
    totals_df = by_file.agg(
        count("*").alias("raw_rows"),
        count_if(has_null_key(CLICKS.keys)).alias("rejected"),
    )
    valid_df = get_accepted_rows(click_log_df, CLICKS)
    deduped_df = valid_df.groupBy(*CLICKS.keys).agg(
        F.min("file_date").alias("file_date")
    )
    item_ids_df = (
        get_accepted_rows(item_catalog_df, ITEMS)
        .select("item_id", lit(True).alias("listed"))
        .distinct()
    )
    outcomes_df = (
        join_lookup(deduped_df, item_ids_df, ITEMS.keys, "left", key_source=valid_df)
        .groupBy("file_date")
        .agg(count("*").alias("kept"), count("listed").alias("enriched"))
    )
    return (
        totals_df.join(outcomes_df, "file_date", "left")
        .fillna(0)
        .select(
            "file_date",
            "raw_rows",
            "rejected",
            (col("raw_rows") - col("rejected") - col("kept")).alias("repeats"),
            (col("kept") - col("enriched")).alias("unmatched"),
            "enriched",
        )
    )


def compute_file_drift(click_log_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each file with a baseline of the preceding `baseline_days` calendar days.

    `volume_ratio` is the file's row count divided by the mean row count of the baseline files.
    `source_shift` is the total variation distance between the traffic source distributions of the
    file and the baseline. Both are null if there is no baseline.
    """
    source = lower(trim("redirection_source")).alias("source")
    source_counts_df = _count_with_baseline(
        click_log_df.select("file_date", source), baseline_days
    )
    daily_df = _count_with_baseline(
        click_log_df.select("file_date"), baseline_days
    ).filter(col("raw_rows") > 0)

    distribution_df = source_counts_df.select(
        "file_date", col("raw_rows").alias("now"), col("baseline_rows").alias("before")
    )
    share_change = col("now") / col("raw_rows") - try_divide("before", "baseline_rows")
    volume_ratio = try_divide(
        col("raw_rows") * col("baseline_files"), col("baseline_rows")
    )
    # Safe to broadcast: `daily_df` has one row per calendar day, regardless of file size.
    return (
        distribution_df.join(broadcast(daily_df), "file_date")
        .groupBy(
            "file_date", "raw_rows", "baseline_rows", volume_ratio.alias("volume_ratio")
        )
        .agg((F.sum(F.abs(share_change)) / 2).alias("source_shift"))
    )


def raw_file_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `compute_file_quality` on the stored click log."""
    return compute_file_quality(read_input(spark, sf_dir, "click_log"))


def reject_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `count_reject_reasons` on the stored click log and item catalog."""
    click_reasons_df = count_reject_reasons(
        read_input(spark, sf_dir, "click_log"), CLICKS
    )
    return click_reasons_df.union(
        count_reject_reasons(read_input(spark, sf_dir, "item_catalog"), ITEMS)
    )


def load_row_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `count_row_outcomes` on the stored click log and item catalog."""
    click_log_df = read_input(spark, sf_dir, "click_log")
    return count_row_outcomes(click_log_df, read_input(spark, sf_dir, "item_catalog"))


def daily_file_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `compute_file_drift` on the stored click log with a trailing seven-day baseline."""
    return compute_file_drift(read_input(spark, sf_dir, "click_log"))


def _count_with_baseline(df: DataFrame, baseline_days: int) -> DataFrame:
    """Count rows grouped by all columns, for each `file_date` and the preceding `baseline_days`."""
    group_cols = [name for name in df.columns if name != "file_date"]
    in_baseline = col("age") > 0
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("file_date", "age").alias("file_date"), *group_cols)
        .agg(
            F.sum(when(in_baseline, 0).otherwise(col("count"))).alias("raw_rows"),
            F.sum(when(in_baseline, col("count")).otherwise(0)).alias("baseline_rows"),
            count_if(in_baseline).alias("baseline_files"),
        )
    )
