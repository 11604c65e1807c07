"""Ordered window calculations that avoid sorting a hot key in a single task.

Non-hot keys use a regular window. Rows with hot keys are range-partitioned into slices, the
window runs within each slice, and one summary row per slice propagates results across slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from clicksieve.operators.skew import HotKeys, estimate_task_count
from clicksieve.scratch import materialize

_SLICE = "_slice"
_SLICES_PER_PARTITION = 2


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row (null for its first row).

    The `order_by` columns sort ascending and must uniquely identify rows within a key.
    `key_source` is a cheaper DataFrame to detect hot keys on, such as `df` before aggregation.
    """
    payload = struct(*columns)
    non_hot_df, sliced_df = _slice_hot_keys(df, keys, order_by, key_source)
    result_df = non_hot_df.withColumn(
        "previous", lag(payload).over(_window(keys, order_by))
    )
    if sliced_df is None:
        return result_df

    last_payload = max_by(payload, struct(*order_by)).alias("last")
    boundaries_df = (
        sliced_df.groupBy(_SLICE)
        .agg(last_payload)
        .select(_SLICE, lag("last").over(_cross_slice_window()).alias("_carried"))
    )
    previous = coalesce(lag(payload).over(_window([_SLICE], order_by)), "_carried")
    # Safe to broadcast: one row per slice, bounded by shuffle partitions rather than data size.
    joined_df = sliced_df.join(broadcast(boundaries_df), _SLICE)
    return result_df.unionByName(
        joined_df.select(*df.columns, previous.alias("previous"))
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add `running`, the cumulative sum of `weight` through the current row, and the key's `total`.

    If `keys` is empty, the sums cover the whole table. See `with_previous` for `key_source`.
    """

    def running_sum(partition_by: Sequence[str]) -> Column:
        frame = _window(partition_by, order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return F.sum(weight).over(frame)

    non_hot_df, sliced_df = _slice_hot_keys(df, keys, order_by, key_source)
    total = F.sum(weight).over(Window.partitionBy(*keys))
    result_df = non_hot_df.withColumns({"running": running_sum(keys), "total": total})
    if sliced_df is None:
        return result_df

    slices_window = _cross_slice_window()
    key_window = slices_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(_SLICE)
        .agg(F.sum(weight).alias("own"))
        .select(
            _SLICE,
            (F.sum("own").over(slices_window) - col("own")).alias("_before"),
            F.sum("own").over(key_window).alias("total"),
        )
    )
    # Safe to broadcast: one row per slice, as in `with_previous`.
    joined_df = sliced_df.join(broadcast(offsets_df), _SLICE)
    running_total = (col("_before") + running_sum([_SLICE])).alias("running")
    return result_df.unionByName(joined_df.select(*df.columns, running_total, "total"))


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number per key, or across the table if `keys` is empty."""
    numbered_df = with_running_total(df, keys, order_by, lit(1))
    return numbered_df.withColumnRenamed("running", "position").drop("total")


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate for exact quantiles: the value at a 1-based `position` within its key.

    Apply it to the output of `with_running_total` over the counts per distinct value.
    """
    return F.min(when(position.between(1, col("running")), col(value_col)))


def _slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    key_source: DataFrame | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-hot rows and range-partitioned hot rows (None if no key is hot)."""
    is_hot = lit(True)
    if keys:
        hot_keys = HotKeys.measure(df if key_source is None else key_source, keys)
        if not hot_keys:
            return df, None
        is_hot = hot_keys.matches
    num_slices = _SLICES_PER_PARTITION * estimate_task_count(df)
    partitioned_df = df.filter(is_hot).repartitionByRange(num_slices, *keys, *order_by)
    key = struct(*keys) if keys else lit(0)
    slice_id = struct(key.alias("key"), spark_partition_id().alias("number"))
    # Materialise the slices because range boundaries can change between evaluations.
    return df.filter(~is_hot), materialize(
        partitioned_df.withColumn(_SLICE, slice_id), "slices"
    )


def _window(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def _cross_slice_window() -> WindowSpec:
    return _window([f"{_SLICE}.key"], [f"{_SLICE}.number"])
