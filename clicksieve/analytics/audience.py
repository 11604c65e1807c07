"""Active visitor counts and cohort retention.

Clicks are first deduplicated to one row per visitor and day or week, so crawlers do not skew
later stages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    when,
)

from clicksieve.functions.dates import utc_date, week_start
from clicksieve.plans.cleansing import get_timestamped_clicks
from clicksieve.scratch import new_scratch_path
from clicksieve.sources.inputs import read_input
from clicksieve.sources.tables import FolderTable

# 2**14 registers: about 8 KB per day and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_cohort_retention(click_log: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of a visitor's first click."""
    week = week_start("day").alias("week")
    weeks = _visitor_days(click_log).select("visitor_id", week).distinct()
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_week"))
    return (
        weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("visitor_id"))
        )
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("visitors"))
        .withColumn("retention", col("visitors") / cohort_size)
    )


def count_active_visitors(
    click_log: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct visitors in trailing windows of `periods` days, per day with clicks.

    A visitor is counted once per window, via their latest active day in it. Each active day thus
    covers every day until the visitor's next one, which avoids a distinct count per window.
    """
    next_day = lead("day").over(Window.partitionBy("visitor_id").orderBy("day"))
    days_covered = least(datediff(next_day, "day"), lit(max(periods)))
    daily_counts = (
        _visitor_days(click_log)
        .distinct()
        .select("day", days_covered.alias("reach"))
        .groupBy("day", "reach")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
    )
    totals = (
        F.sum(when(col("age") < days, col("count"))).alias(f"visitors_{days}d")
        for days in periods
    )
    return (
        daily_counts.groupBy(date_add("day", "age").alias("event_date"))
        .agg(*totals, (F.min("age") == 0).alias("has_clicks"))
        .filter("has_clicks")
        .drop("has_clicks")
    )


def build_daily_sketches(click_log: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog `sketch` of visitor ids for each `day`."""
    sketch = hll_sketch_agg("visitor_id", _HLL_LG_CONFIG_K)
    return _visitor_days(click_log).groupBy("day").agg(sketch.alias("sketch"))


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct visitors. A day may have multiple sketches."""
    periods = {"day": col("day"), "week": week_start("day")}
    visitors = hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
    rollup = sketches.agg(
        lit("all").alias("grain"),
        lit(None).cast("date").alias("period_start"),
        visitors,
    )
    for grain, start in periods.items():
        rollup = rollup.union(sketches.groupBy(lit(grain), start).agg(visitors))
    return rollup


def weekly_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly cohort retention from the stored click log."""
    return compute_cohort_retention(read_input(spark, sf_dir, "click_log"))


def rolling_active_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active visitors in the stored click log."""
    return count_active_visitors(read_input(spark, sf_dir, "click_log"))


def approx_visitors_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily visitor sketches, then roll them up without rescanning the click log."""
    table = FolderTable(spark, new_scratch_path(spark, "visitor-sketches"))
    table.replace(build_daily_sketches(read_input(spark, sf_dir, "click_log")))
    return roll_up_sketches(table.read())


def _visitor_days(click_log: DataFrame) -> DataFrame:
    day = utc_date("event_timestamp").alias("day")
    return get_timestamped_clicks(click_log, "visitor_id").select("visitor_id", day)
