"""Test that every join strategy returns the same result as a plain Spark join."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from clicksieve.operators import skew
from clicksieve.operators.dedup import keep_first
from clicksieve.operators.joins import (
    join_as_of,
    deduplicate_and_join,
    join_lookup,
    prefilter_by_keys,
    new_rows,
)
from clicksieve.operators.skew import HotKeys, estimate_size_bytes
from clicksieve.session import session_settings
from tests.build import make_df
from tests.compare import assert_rows, get_physical_plan, collect_rows

JOIN_TYPES = ["inner", "left", "right", "full_outer", "left_semi", "anti"]
NO_BROADCAST_OR_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def assert_matches_plain_join(spark, how):
    facts_df = make_df(
        spark, "n int, key int", [(0, 1)] * 20 + [(1, 2), (2, 3), (3, None), (4, 9)] * 3
    )
    lookup_rows = [
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, "n"),
        *((key, "x") for key in range(10, 500)),
    ]
    lookup_df = make_df(spark, "key bigint, value string", lookup_rows)
    joined_df = join_lookup(facts_df, lookup_df, ["key"], how)
    expected_df = facts_df.join(lookup_df, ["key"], how)
    assert joined_df.columns == expected_df.columns
    assert_rows(joined_df, collect_rows(expected_df))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_lookup_matches_plain_join(spark, how):
    assert_matches_plain_join(spark, how)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_fact_table_with_large_lookup_matches_plain_join(spark, how):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert_matches_plain_join(spark, how)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    assert_matches_plain_join(spark, how)


def test_join_lookup_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="cross"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "cross")


def test_lookup_is_broadcast_only_within_threshold(spark):
    facts_df = spark.range(10**6)
    lookup_df = spark.range(1000)
    for margin_bytes, is_broadcast in [(0, True), (-1, False)]:
        threshold = str(estimate_size_bytes(lookup_df) + margin_bytes)
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            plan = get_physical_plan(join_lookup(facts_df, lookup_df, ["id"]))
            assert ("BroadcastExchange" in plan) == is_broadcast


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark):
    key_col = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("id")
    facts_df = spark.range(200_000, numPartitions=32).select(key_col)
    with session_settings(
        spark, {**NO_BROADCAST_OR_AQE_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    ):
        assert len(HotKeys.measure(facts_df, ["id"]).ways) == 1
        joined_df = join_lookup(facts_df, spark.range(200_000), ["id"])
        counts_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes = [size for _, size in collect_rows(counts_df)]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_deduplication_and_join_share_one_shuffle(spark, how):
    id_col = col("id")
    item_col = (
        when(id_col % 2 == 0, 0).otherwise(nullif(id_col % 101, lit(7))).alias("item")
    )
    facts_df = spark.range(30_000).select(
        "id", (id_col % 5000).alias("session"), item_col
    )
    lookup_df = spark.range(0, 200, 2).select(
        id_col.alias("item"), (-id_col).alias("price")
    )
    dedup_args = ["session", "item"], [id_col.desc()]
    with session_settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        joined_df = deduplicate_and_join(
            facts_df, *dedup_args, lookup_df, ["item"], how
        )
        assert_rows(
            joined_df,
            collect_rows(
                keep_first(facts_df, *dedup_args).join(lookup_df, ["item"], how)
            ),
        )
        assert "_salt" in get_physical_plan(
            joined_df
        ) and "hashpartitioning(session" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("sessions", [1, 5000])
def test_join_key_and_dedup_key_skew_are_measured_in_one_scan(spark, sessions):
    id_col = col("id")
    facts_df = spark.range(30_000).withColumns(
        {"session": id_col % sessions, "item": id_col % 2}
    )
    lookup_df = spark.range(2).select(id_col.alias("item"))
    dedup_args = ["session", "item"], [id_col.desc()]
    with session_settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        with mock.patch.object(
            skew, "frequent_values", wraps=skew.frequent_values
        ) as scan_spy:
            joined_df = deduplicate_and_join(facts_df, *dedup_args, lookup_df, ["item"])
        assert_rows(
            joined_df,
            collect_rows(keep_first(facts_df, *dedup_args).join(lookup_df, "item")),
        )
    assert scan_spy.call_count == 1 and "_salt" in get_physical_plan(joined_df)


def test_history_is_prefiltered_before_shuffle_for_large_batch(spark):
    history_df = spark.range(1_000_000)
    batch_df = spark.range(990_000, 1_010_000).select(col("id").cast("int"))
    with session_settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        assert (
            10_000 <= prefilter_by_keys(history_df, batch_df, ["id"]).count() < 10_100
        )
        assert_rows(
            new_rows(batch_df, history_df, ["id"]), zip(range(1_000_000, 1_010_000))
        )


def test_prefilter_is_not_broadcast_when_history_and_batch_sizes_are_similar(spark):
    history_df = spark.range(30_000)
    batch_df = spark.range(10_000, 30_005)
    with session_settings(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        new_df = new_rows(batch_df, history_df, ["id"])
        assert "Broadcast" not in get_physical_plan(new_df)
        assert_rows(new_df, zip(range(30_000, 30_005)))


def test_uniform_or_empty_input_has_no_hot_keys(spark):
    assert not HotKeys.measure(spark.range(100_000), ["id"])
    assert not HotKeys.measure(spark.range(0), ["id"])


def test_as_of_join_selects_latest_effective_version(spark, as_if_huge):
    events = [("a", t) for t in (None, 0, 1, 4, 5, 9)]
    facts_df = make_df(spark, "key string, t int", [*events, ("b", 3)])
    versions_df = make_df(
        spark, "key string, since int, price int", [("a", 1, 10), ("a", 5, None)]
    )
    assert_rows(
        join_as_of(facts_df, versions_df, ["key"], "t", "since"),
        [
            ("a", None, None, None),
            ("a", 0, None, None),
            ("a", 1, 1, 10),
            ("a", 4, 1, 10),
            ("a", 5, 5, None),
            ("a", 9, 5, None),
            ("b", 3, None, None),
        ],
    )
