"""Visitor analytics: profiles, sessionization, crawler detection and identity stitching."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    struct,
    timestamp_seconds,
)

from clicksieve.datasets import CLICKS
from clicksieve.functions.dates import period_index
from clicksieve.functions.parsing import finite_or_null
from clicksieve.operators.cleansing import clean
from clicksieve.operators.dedup import mode_per_key
from clicksieve.operators.graph import component_roots
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.keys import valid_rows
from clicksieve.operators.ordered import value_at, with_running_total
from clicksieve.operators.skew import aggregate_by_key
from clicksieve.operators.visits import (
    INACTIVITY_TIMEOUT,
    assign_visit_numbers,
    get_time_slot,
)
from clicksieve.plans.cleansing import get_timestamped_clicks
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_input


def profile_visitors(views: DataFrame) -> DataFrame:
    """Compute each production visitor's activity, most viewed department and exact median price."""
    activity = views.groupBy("visitor_id").agg(
        count("*").alias("views"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("item_id").alias("viewed_items"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    top_departments = mode_per_key(views, ["visitor_id"], "department_name").select(
        "visitor_id", col("department_name").alias("top_department")
    )

    priced_views = views.filter(finite_or_null(col("item_price")).isNotNull())
    prices = priced_views.groupBy(
        "visitor_id", col("item_price").cast("double").alias("price")
    ).count()
    midpoint = (col("total") + 1) / 2
    median = (
        value_at("price", floor(midpoint)) + value_at("price", ceil(midpoint))
    ) / 2
    medians = (
        with_running_total(
            prices, ["visitor_id"], ["price"], col("count"), key_source=views
        )
        .groupBy("visitor_id")
        .agg(median.alias("median_price"))
    )
    return activity.join(top_departments, "visitor_id", "left").join(
        medians, "visitor_id", "left"
    )


def sessionize_clicks(
    click_log: DataFrame, max_gap: dt.timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Split each visitor's distinct clicks into visits at gaps over `max_gap`, across sessions."""
    clicks = get_timestamped_clicks(click_log, "visitor_id").select(
        "visitor_id", "id", "event_timestamp"
    )

    def summarise(df: DataFrame) -> DataFrame:
        by_slot = df.distinct().groupBy(
            "visitor_id", get_time_slot("event_timestamp", max_gap)
        )
        slots = by_slot.agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("click_count"),
        )
        visits = assign_visit_numbers(slots, max_gap).groupBy(
            "visitor_id", "visit_number"
        )
        return visits.agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("click_count").alias("click_count"),
        )

    return aggregate_by_key(clicks, ["visitor_id"], summarise, clean(click_log, CLICKS))


def find_crawlers(
    click_log: DataFrame, min_items: int = 30, minutes: int = 5
) -> DataFrame:
    """Find visitors who viewed at least `min_items` distinct items in a window of `minutes`.

    A window's click count is an upper bound on its item count. Clicks are therefore counted per
    minute first, and the distinct count runs only on the few windows with enough clicks.
    """
    minute = period_index("event_timestamp", dt.timedelta(minutes=1)).alias("minute")
    id_cols = ["visitor_id", "item_id"]
    clicks = get_timestamped_clicks(click_log, *id_cols).select(*id_cols, minute)
    window = (
        Window.partitionBy("visitor_id").orderBy("minute").rangeBetween(0, minutes - 1)
    )
    candidates = (
        clicks.groupBy("visitor_id", "minute")
        .count()
        .withColumn("period_clicks", F.sum("count").over(window))
        .filter(col("period_clicks") >= min_items)
        .select(
            "visitor_id",
            col("minute").alias("start"),
            explode(sequence("minute", col("minute") + minutes - 1)).alias("minute"),
        )
    )
    peak = F.max(struct("items", (-col("start")).alias("earliness")))
    return (
        join_lookup(
            clicks, materialize(candidates, "busy-minutes"), ["visitor_id", "minute"]
        )
        .groupBy("visitor_id", "start")
        .agg(count_distinct("item_id").alias("items"))
        .filter(col("items") >= min_items)
        .groupBy("visitor_id")
        .agg(
            peak["items"].alias("peak_items"),
            timestamp_seconds(peak["earliness"] * -60).alias("peak_start"),
        )
    )


def stitch_identities(click_log: DataFrame) -> DataFrame:
    """Map visitor ids linked by shared sessions, directly or transitively, to their minimum id."""
    id_cols = ["session_id", "visitor_id"]
    session_visitors = materialize(
        valid_rows(clean(click_log, CLICKS), id_cols).select(*id_cols).distinct(),
        "seen",
    )
    # Link each visitor to the session's minimum visitor id to avoid generating all pairs.
    shared_sessions = (
        session_visitors.groupBy("session_id")
        .agg(F.min("visitor_id").alias("target"), count("*").alias("visitors"))
        .filter(col("visitors") > 1)
    )
    edges = join_lookup(session_visitors, shared_sessions, ["session_id"])
    roots = component_roots(edges.select(col("visitor_id").alias("source"), "target"))

    members = roots.toDF("visitor_id", "person_id")
    sizes = members.groupBy("person_id").agg((count("*") + 1).alias("person_size"))
    linked = join_lookup(members, sizes, ["person_id"]).unionByName(
        sizes.withColumn("visitor_id", col("person_id"))
    )
    all_visitors = (
        session_visitors.select("visitor_id")
        .distinct()
        .join(linked, "visitor_id", "left")
    )
    return all_visitors.select(
        "visitor_id",
        coalesce("person_id", "visitor_id").alias("person_id"),
        coalesce("person_size", lit(1)).alias("person_size"),
    )


def visitor_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build visitor profiles from the production table."""
    return profile_visitors(read_input(spark, sf_dir, "prod_clicks"))


def visits_by_inactivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the stored click log with a 30-minute inactivity timeout."""
    return sessionize_clicks(read_input(spark, sf_dir, "click_log"))


def crawler_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find visitors in the stored click log who viewed 30 or more items within five minutes."""
    return find_crawlers(read_input(spark, sf_dir, "click_log"))


def stitch_visitor_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stitch visitor identities in the stored click log."""
    return stitch_identities(read_input(spark, sf_dir, "click_log"))
