"""Tests for deduplication by key."""

import pytest
from pyspark.sql.functions import col, when

from clicksieve.operators.dedup import (
    mode_per_key,
    keep_any,
    keep_latest,
    deduplicate_within_batches,
)
from clicksieve.plans.cleansing import get_first_clicks
from clicksieve.plans.steps import dedup_by_key
from clicksieve.sources.inputs import SCHEMAS
from tests.build import click, day, make_df
from tests.compare import assert_one_row_per_key, assert_rows, fetch_sql_rows


def test_keep_latest_sorts_nulls_last_and_breaks_ties_by_value(spark):
    rows = [("a", None, "x"), ("a", 1, "z"), ("a", 1, None), ("a", 1, "y")]
    rows += [(None, 1, "p"), (None, 2, "q")]
    latest_df = keep_latest(
        make_df(spark, "key string, time int, value string", rows), ["key"], "time"
    )
    assert_rows(latest_df, [("a", 1, "y"), (None, 2, "q")])


def test_get_first_clicks_orders_ids_numerically(spark):
    click_ids = ["10", "009", "tmp-1", None, "1" + "0" * 18]
    clicks_df = make_df(
        spark, SCHEMAS["click_log"], [(*click(n, "s", " i"), day(0)) for n in click_ids]
    )
    assert_rows(
        get_first_clicks(clicks_df).select("id", "session_id", "item_id"),
        [("009", "S", "I")],
    )


def test_dedup_by_key_keeps_one_intact_row_per_key(spark, shop):
    candidates = fetch_sql_rows(shop, "SELECT * FROM item_catalog")
    assert_one_row_per_key(dedup_by_key(spark, shop), ["item_id"], candidates)


@pytest.mark.parametrize("keys", [[], ["nowhere"]])
def test_keep_any_rejects_empty_or_unknown_keys(spark, keys):
    with pytest.raises(ValueError):
        keep_any(spark.range(1), keys)


def test_batch_deduplication_preserves_keys_and_reduces_duplicates(spark):
    id_col = col("id")
    df = spark.range(60_000, numPartitions=2).select(
        when(id_col % 3 > 0, id_col).alias("key")
    )
    deduped_df = deduplicate_within_batches(df, ["key"])
    assert deduped_df.distinct().count() == 40_001
    assert deduped_df.filter("key IS NULL").count() <= 6


def test_mode_per_key_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, None),
        (1, None),
        (2, "z"),
        (2, "z"),
        (2, "a"),
        (3, None),
    ]
    modes_df = mode_per_key(
        make_df(spark, "key int, value string", rows), ["key"], "value"
    )
    assert_rows(modes_df, [(1, "a", 1), (2, "z", 2)])
