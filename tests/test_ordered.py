"""Test that skew-aware window operators match standard Spark window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, nullif, struct, when

from clicksieve.operators.ordered import (
    with_position,
    with_previous,
    with_running_total,
)
from clicksieve.operators.skew import HotKeys
from tests.compare import assert_rows, collect_rows

ORDER = ["time", "id"]


def ordered_window():
    return Window.partitionBy("key").orderBy(*ORDER)


@pytest.fixture
def rows(spark):
    """Return skewed rows with many tied times: a third share one key and a third have a null key."""
    id_col = col("id")
    key = when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col % 500)
    skewed_df = spark.range(36_000).select(
        "id",
        key.alias("key"),
        nullif(id_col % 4, lit(2)).alias("time"),
        nullif(id_col % 7, lit(0)).alias("value"),
    )
    assert len(HotKeys.measure(skewed_df, ["key"]).ways) == 2
    return skewed_df


def test_with_previous_matches_lag(rows):
    expected_df = rows.withColumn(
        "previous", lag(struct("value")).over(ordered_window())
    )
    actual_df = with_previous(rows, ["key"], ORDER, ["value"])
    columns = ["id", col("previous").isNull(), "previous.value"]
    assert_rows(actual_df.select(*columns), collect_rows(expected_df.select(*columns)))


def test_with_running_total_matches_window_sum(rows):
    total = F.sum("id")
    expected_df = rows.select(
        "*", total.over(ordered_window()), total.over(Window.partitionBy("key"))
    )
    assert_rows(
        with_running_total(rows, ["key"], ORDER, col("id")), collect_rows(expected_df)
    )


def test_with_position_assigns_global_row_numbers(spark):
    df = spark.range(1000).select((-col("id")).alias("value"))
    assert_rows(
        with_position(df, [], ["value"]), [(n - 1000, n) for n in range(1, 1001)]
    )
    assert_rows(with_position(df.limit(0), [], ["value"]), [])
