"""Tests for deduplication across batches."""

import pytest
from pyspark.sql.functions import col

from clicksieve.operators.skew import get_shuffle_partitions, estimate_sort_partitions
from clicksieve.plans.seen import SeenKeyStore
from tests.build import make_df
from tests.compare import assert_rows

SCHEMA = "key string, is_exempt boolean"


def test_deduplicates_across_batches_except_exempt_rows(spark, as_if_huge, folder):
    exempt_rows = [("a", True), (None, True)] * 2
    for batch_id, keys, new_keys in [
        ("one", "aab", "ab"),
        ("two", "abcc", "c"),
        ("three", "c", ""),
    ]:
        df = make_df(spark, SCHEMA, [*exempt_rows, *((key, False) for key in keys)])
        with SeenKeyStore(spark, folder, ["key"]).unseen(
            df, batch_id, col("is_exempt")
        ) as unseen_df:
            assert_rows(unseen_df, [*exempt_rows, *((key, False) for key in new_keys)])


def test_failed_batch_does_not_mark_keys_as_seen(spark, folder):
    store = SeenKeyStore(spark, folder, ["key"])
    df = make_df(spark, SCHEMA, [("a", False)])
    with pytest.raises(OSError), store.unseen(df, "first", col("is_exempt")):
        raise OSError("stopped")
    with store.unseen(df, "first", col("is_exempt")) as unseen_df:
        assert_rows(unseen_df, [("a", False)])


def test_sort_partitions_increase_only_for_known_large_inputs(spark):
    small_df = spark.range(10)
    unknown_size_df = spark.createDataFrame([("a", "b")], "a string, b string")
    assert (
        estimate_sort_partitions(small_df)
        == estimate_sort_partitions(unknown_size_df.select("a"))
        == get_shuffle_partitions(small_df)
    )
    assert estimate_sort_partitions(
        spark.range(2**31)
    ) == 2 * estimate_sort_partitions(spark.range(2**30))
