"""Allowed lateness for clicks, and time filters that limit the history a micro-batch scans."""

import datetime as dt
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from clicksieve.functions.dates import period_index, add_duration
from clicksieve.functions.parsing import pushdown_barrier

# Maximum delay between a click's event time and its publish time. This is a data validity
# rule: it affects results, and does so independently of arrival order.
MAX_CLICK_DELAY = dt.timedelta(hours=24)

_HOUR = dt.timedelta(hours=1)
_MAX_GAPS = 32


def with_timely_flag(clicks: DataFrame) -> DataFrame:
    """Add `timely`: whether a cleaned click occurred at most `MAX_CLICK_DELAY` before `msg_time`."""
    event_time = col("event_timestamp")
    is_timely = event_time.between(
        add_duration("msg_time", -MAX_CLICK_DELAY), col("msg_time")
    )
    parsed_df = clicks.withColumn("event_timestamp", pushdown_barrier(event_time))
    return parsed_df.withColumn("timely", coalesce(is_timely, lit(False)))


def build_time_range_filter(
    df: DataFrame, time_col: str, margin: dt.timedelta = dt.timedelta()
) -> Column:
    """Build a predicate on `time_col` covering at least every hour in `df`, padded by `margin`.

    The predicate is a few eagerly computed literal ranges, so history scans can skip other files.
    It replaces a watermark: a late record adds one more range instead of being dropped.
    """
    hours_df = (
        df.select(period_index(time_col, _HOUR).alias("hour")).dropna().distinct()
    )
    hours = sorted(hour for (hour,) in hours_df.collect())
    gaps = sorted(
        (pair for pair in pairwise(hours) if pair[1] > pair[0] + 1),
        key=_negative_gap_width,
    )
    bounds = sorted(
        [*hours[:1], *(hour for gap in gaps[:_MAX_GAPS] for hour in gap), *hours[-1:]]
    )

    def to_timestamp_literal(since_epoch: dt.timedelta) -> Column:
        return timestamp_micros(lit(since_epoch // dt.timedelta(microseconds=1)))

    range_filters = (
        (col(time_col) >= to_timestamp_literal(first_hour * _HOUR - margin))
        & (col(time_col) < to_timestamp_literal((last_hour + 1) * _HOUR + margin))
        for first_hour, last_hour in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, range_filters, lit(False))


def min_time_literal(df: DataFrame, time_col: str) -> Column:
    """Eagerly compute the minimum of `time_col` as a literal, or null if `df` is empty."""
    return _collect_timestamp_literal(df, F.min(time_col))


def max_time_literal(df: DataFrame, time_col: str) -> Column:
    """Eagerly compute the maximum of `time_col` as a literal, or null if `df` is empty."""
    return _collect_timestamp_literal(df, F.max(time_col))


def _collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    micros = df.agg(unix_micros(agg_expr)).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))


def _negative_gap_width(gap: tuple[int, int]) -> int:
    return gap[0] - gap[1]
