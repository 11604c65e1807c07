"""Sessionise clicks into visits by inactivity timeout, without sorting each visitor's clicks.

Time is bucketed into slots as long as the timeout. No gap within a slot can exceed the timeout,
so a visit is a sequence of whole slots: clicks are aggregated per visitor and slot, and only the
slots are sorted. The slots per visitor are bounded by the time range, not by click volume.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from clicksieve.functions.dates import period_index, add_duration

# The maximum gap between consecutive clicks in the same visit.
INACTIVITY_TIMEOUT = dt.timedelta(minutes=30)


def get_time_slot(timestamp_col: str, max_gap: dt.timedelta) -> Column:
    """Return the index of the time bucket containing the timestamp, aliased as `slot`."""
    return period_index(timestamp_col, max_gap).alias("slot")


def assign_visit_numbers(slots_df: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Add a 1-based `visit_number` to rows of `visitor_id`, `slot`, `started_at` and `ended_at`."""
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    is_same_visit = col("started_at") <= add_duration(
        lag("ended_at").over(visitor_window), max_gap
    )
    return (
        slots_df.withColumn("opens", when(is_same_visit, 0).otherwise(1))
        .withColumn("visit_number", F.sum("opens").over(visitor_window).cast("int"))
        .drop("opens")
    )
