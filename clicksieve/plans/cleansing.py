"""Batch cleansing of raw clicks and listings: deduplicate by key and quarantine rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve.datasets import CLICKS, ITEMS, Dataset
from clicksieve.functions.ordering import ascending_nulls_last
from clicksieve.functions.parsing import parse_click_id, pushdown_barrier
from clicksieve.operators.cleansing import get_accepted_rows, clean
from clicksieve.operators.dedup import keep_first, keep_latest
from clicksieve.operators.keys import valid_rows
from clicksieve.plans.rejects import RejectFolder
from clicksieve.scratch import new_scratch_path
from clicksieve.sources.inputs import read_input


def click_order(*leading_cols: str) -> list[Column]:
    """Return the sort order used to select the first of several cleaned clicks.

    Sorts by any `leading_cols`, then by numeric click ID, since IDs increase over time and are
    more granular than minute-level timestamps. Ties are broken by the attribute columns in
    ascending order, so the result does not depend on input row order.
    """
    return ascending_nulls_last(
        *leading_cols, parse_click_id(col("id")), *CLICKS.attributes
    )


def get_valid_clicks(click_log_df: DataFrame) -> DataFrame:
    """Return cleaned clicks with a valid key, without `file_date`. Duplicates are kept."""
    return get_accepted_rows(click_log_df.select(*CLICKS.columns), CLICKS)


def get_first_clicks(click_log_df: DataFrame) -> DataFrame:
    """Return the first valid click per session and item."""
    return keep_first(get_valid_clicks(click_log_df), CLICKS.keys, click_order())


def get_timestamped_clicks(click_log_df: DataFrame, *id_cols: str) -> DataFrame:
    """Return cleaned clicks with a non-null timestamp and valid `id_cols`. Duplicates are kept."""
    clicks_df = valid_rows(clean(click_log_df, CLICKS), id_cols)
    event_time = col("event_timestamp")
    return clicks_df.withColumn("event_timestamp", pushdown_barrier(event_time)).filter(
        event_time.isNotNull()
    )


def get_first_listings(catalog_df: DataFrame) -> DataFrame:
    """Return each item's earliest cleaned listing by `file_date`, retaining that column."""
    order_by = ascending_nulls_last("file_date", *ITEMS.attributes)
    return keep_first(get_accepted_rows(catalog_df, ITEMS), ITEMS.keys, order_by)


def get_latest_listings(catalog_df: DataFrame) -> DataFrame:
    """Return each item's latest cleaned listing by `file_date`, retaining that column."""
    return keep_latest(get_accepted_rows(catalog_df, ITEMS), ITEMS.keys, "file_date")


def get_daily_listings(catalog_df: DataFrame) -> DataFrame:
    """Return one cleaned listing per item and `file_date`."""
    order_by = ascending_nulls_last(*ITEMS.attributes)
    return keep_first(
        get_accepted_rows(catalog_df, ITEMS), [*ITEMS.keys, "file_date"], order_by
    )


def clean_catalog(catalog_df: DataFrame) -> DataFrame:
    """Return the catalogue used to enrich clicks: `get_first_listings` without `file_date`."""
    return get_first_listings(catalog_df).select(*ITEMS.columns)


def quarantine(
    raw_df: DataFrame,
    dataset: Dataset,
    folder: str,
    delivery: str | None = None,
    file_format: str = "orc",
) -> None:
    """Write the rejected rows of `raw_df`, cleaned and flagged. Idempotent if `delivery` is set.

    Rows are written to `<folder>/rejects/<dataset>` in `file_format`, partitioned by `delivery`.
    """
    path = f"{folder}/rejects/{dataset.name}"
    RejectFolder(raw_df.sparkSession, dataset, path, file_format).add(raw_df, delivery)


def cleanse_clicks(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the first click per session and item, and quarantine rejected rows.

    Rejects are written under `folder`, which defaults to a scratch directory.
    """
    click_log_df = read_input(spark, sf_dir, "click_log")
    quarantine(
        click_log_df, CLICKS, folder or new_scratch_path(spark, "cleanse-clicks")
    )
    return get_first_clicks(click_log_df)


def cleanse_items(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the first listing per item, and quarantine rejected rows.

    Rejects are written under `folder`, which defaults to a scratch directory.
    """
    catalog_df = read_input(spark, sf_dir, "item_catalog")
    quarantine(catalog_df, ITEMS, folder or new_scratch_path(spark, "cleanse-items"))
    return clean_catalog(catalog_df)
