"""Reports on duplicate keys and whether their rows have conflicting values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clicksieve.datasets import CLICKS, ITEMS
from clicksieve.operators.cleansing import get_accepted_rows
from clicksieve.operators.skew import aggregate_by_key
from clicksieve.sources.inputs import read_input


def find_duplicate_clicks(click_log_df: DataFrame) -> DataFrame:
    """Return click keys with multiple rows. If `variants` is 1, the rows are exact duplicates."""

    def summarize_by_key(df: DataFrame) -> DataFrame:
        variants_df = df.groupBy(*CLICKS.columns).count()
        return variants_df.groupBy(*CLICKS.keys).agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            F.min("event_timestamp").alias("first_time"),
            F.max("event_timestamp").alias("last_time"),
        )

    clicks_df = get_accepted_rows(click_log_df, CLICKS)
    return aggregate_by_key(clicks_df, CLICKS.keys, summarize_by_key, clicks_df).filter(
        col("copies") > 1
    )


def find_conflicting_listings(item_catalog_df: DataFrame) -> DataFrame:
    """Return items whose cleaned listings conflict, flagging the columns that differ."""
    variants_df = (
        get_accepted_rows(item_catalog_df, ITEMS).groupBy(*ITEMS.columns).count()
    )
    item_stats_df = variants_df.groupBy(*ITEMS.keys).agg(
        F.sum("count").alias("listings"),
        count("*").alias("variants"),
        _has_multiple_values("item_price").alias("price_differs"),
        _has_multiple_values("product_type").alias("type_differs"),
        _has_multiple_values("department_name").alias("department_differs"),
        F.min("item_price").alias("min_price"),
        F.max("item_price").alias("max_price"),
    )
    return item_stats_df.filter(col("variants") > 1)


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `find_duplicate_clicks` on the stored click log."""
    return find_duplicate_clicks(read_input(spark, sf_dir, "click_log"))


def catalog_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `find_conflicting_listings` on the stored item catalog."""
    return find_conflicting_listings(read_input(spark, sf_dir, "item_catalog"))


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple values, including null, without a distinct count."""
    non_null_count = count(column)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(column) != F.max(column))
    )
