"""Column profiling and hot key detection for raw data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    struct,
    trim,
    when,
)

from clicksieve.datasets import CLICKS, ITEMS, Dataset
from clicksieve.functions.text import normalize_text, is_null_like
from clicksieve.operators.skew import frequent_values
from clicksieve.sources.inputs import read_in_small_tasks, read_input


def profile_columns(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute exact null, blank, padded and distinct counts and the top value for each column.

    Map-side aggregation collapses equal values first, so a frequent value does not cause skew.
    """
    # A zero-weight row of nulls keeps every column in the report when the input is empty.
    placeholder_df = raw_df.sparkSession.range(1).select(lit(0).alias("copies"))
    value_counts_df = (
        raw_df.select(*dataset.columns, lit(1).alias("copies"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .unpivot("copies", list(dataset.columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    value, trimmed = col("value"), trim("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("copies")).alias("rarity"), value))
    )
    return value_counts_df.groupBy(
        lit(dataset.name).alias("dataset"), "column_name"
    ).agg(
        F.sum("copies").alias("total_rows"),
        count_rows_where(value.isNull()).alias("null_values"),
        count_rows_where(trimmed == "").alias("blank_values"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_values"),
        count(value).alias("distinct_raw"),
        count_distinct(normalize_text(value)).alias("distinct_clean"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def find_hot_keys(click_log_df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the valid values of an id column that account for at least `min_share` of all rows.

    Only sketches are shuffled. Their error is under 5% of `min_share` and the threshold is set
    to 90% of `min_share`, so there are no false negatives.
    """
    key = normalize_text(column)
    counts_df = frequent_values(
        click_log_df, when(~is_null_like(key), key), math.ceil(40 / min_share)
    )
    threshold = 0.9 * min_share * click_log_df.agg(count("*")).scalar()
    return counts_df.filter(
        col("value").isNotNull() & (col("estimated_rows") >= threshold)
    ).select(
        lit(column).alias("key_column"),
        col("value").alias("key_value"),
        "estimated_rows",
    )


def profile_raw_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `profile_columns` on the stored click log and item catalog."""
    click_profile_df = profile_columns(
        read_in_small_tasks(spark, sf_dir, "click_log"), CLICKS
    )
    return click_profile_df.union(
        profile_columns(read_in_small_tasks(spark, sf_dir, "item_catalog"), ITEMS)
    )


def approx_hot_keys(
    spark: SparkSession, sf_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the item, visitor and session ids that would skew a shuffle of the stored click log."""
    click_log_df = read_input(spark, sf_dir, "click_log")
    items_df, visitors_df, sessions_df = (
        find_hot_keys(click_log_df, name, min_share)
        for name in ("item_id", "visitor_id", "session_id")
    )
    return items_df.union(visitors_df).union(sessions_df)
