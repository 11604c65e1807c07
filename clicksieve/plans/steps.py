"""Standalone cleansing steps that can be run individually on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.datasets import CLICKS, ITEMS
from clicksieve.operators import columns
from clicksieve.operators.cleansing import clean
from clicksieve.operators.dedup import keep_any, keep_latest
from clicksieve.operators.keys import NULL_FLAG, has_null_key, rejected_rows, valid_rows
from clicksieve.operators.messages import pack_delimited, unpack_delimited
from clicksieve.sources.inputs import read_in_small_tasks, read_input


def cast_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast listing prices to decimal, flagging unparseable values in `cast_failed`."""
    item_catalog_df = read_input(spark, sf_dir, "item_catalog")
    return columns.cast(
        item_catalog_df, {"item_price": "decimal(12,2)"}, failure_flag="cast_failed"
    )


def parse_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse click timestamps, flagging unparseable values in `cast_failed`."""
    return columns.cast(
        _read_raw_clicks(spark, sf_dir), CLICKS.types, failure_flag="cast_failed"
    )


def trim_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the click log's string columns."""
    return columns.trim(read_input(spark, sf_dir, "click_log"))


def upper_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uppercase the click log's string columns."""
    return columns.upper(read_input(spark, sf_dir, "click_log"))


def lower_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowercase the click log's device and traffic source columns."""
    return columns.lower(read_input(spark, sf_dir, "click_log"), CLICKS.lower_case)


def flag_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag raw clicks with null-like keys, by both substring and whole-value matching."""
    flags = {
        NULL_FLAG: has_null_key(CLICKS.keys),
        "whole_value_flag": has_null_key(CLICKS.keys, whole_value=True),
    }
    return _read_raw_clicks(spark, sf_dir).withColumns(flags)


def drop_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clicks whose raw session and item ids are valid."""
    return valid_rows(read_input(spark, sf_dir, "click_log"), CLICKS.keys)


def quarantine_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag and return the clicks that `drop_null_keys` rejects."""
    return rejected_rows(read_input(spark, sf_dir, "click_log"), CLICKS.keys)


def pack_delimited_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add `value`, each click serialized in the comma-delimited format existing consumers expect."""
    return _read_raw_clicks(spark, sf_dir).withColumn(
        "value", pack_delimited(CLICKS.columns)
    )


def unpack_delimited_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split stored click messages into columns by position, without correcting shifted fields."""
    return unpack_delimited(read_input(spark, sf_dir, "click_topic"), CLICKS.columns)


def distinct_click_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct raw clicks across all files."""
    return keep_any(
        read_in_small_tasks(spark, sf_dir, "click_log").select(*CLICKS.columns)
    )


def dedup_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep one arbitrary, complete listing per raw item id, treating null as a key value."""
    return keep_any(read_in_small_tasks(spark, sf_dir, "item_catalog"), ITEMS.keys)


def latest_click_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest cleaned click per session and item, without filtering invalid keys."""
    return keep_latest(
        clean(_read_raw_clicks(spark, sf_dir), CLICKS), CLICKS.keys, "event_timestamp"
    )


def _read_raw_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "click_log").select(*CLICKS.columns)
