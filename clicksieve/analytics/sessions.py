"""Session analytics: landing sources, session depth and transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from clicksieve.datasets import CLICKS
from clicksieve.functions.ordering import sort_key
from clicksieve.functions.parsing import parse_click_id
from clicksieve.operators.cleansing import get_accepted_rows
from clicksieve.operators.ordered import with_previous
from clicksieve.operators.skew import aggregate_by_key
from clicksieve.plans.cleansing import get_timestamped_clicks
from clicksieve.sources.inputs import read_input

_HASH_RANGE = 2**53


def summarise_sessions(click_log: DataFrame) -> DataFrame:
    """Return each raw session's time range, distinct click and item counts and entry/exit items."""
    clicks = get_timestamped_clicks(click_log, *CLICKS.keys).select(
        *CLICKS.keys, "id", "event_timestamp"
    )
    order_key = sort_key(
        time=col("event_timestamp"),
        number=parse_click_id(col("id")),
        item=col("item_id"),
    )
    first, last = F.min(order_key), F.max(order_key)

    def summarise(df: DataFrame) -> DataFrame:
        sessions = df.distinct().groupBy("session_id")
        return sessions.agg(
            first["time"].alias("started_at"),
            last["time"].alias("ended_at"),
            count("*").alias("click_count"),
            count_distinct("item_id").alias("item_count"),
            first["item"].alias("entry_item"),
            last["item"].alias("exit_item"),
        )

    return aggregate_by_key(
        clicks, ["session_id"], summarise, get_accepted_rows(click_log, CLICKS)
    )


def get_landing_views(views: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each production session's view count and its first view's timestamp and `columns`."""
    order_key = sort_key(
        **{name: col(name) for name in ("event_timestamp", "item_id", *columns)}
    )
    return views.groupBy("session_id").agg(
        count("*").alias("views"),
        *(F.min(order_key)[name].alias(name) for name in ("event_timestamp", *columns)),
    )


def compute_source_quality(views: DataFrame) -> DataFrame:
    """Compute session count, bounces, bounce rate and mean session depth per landing source."""
    bounces = count_if(col("views") == 1)
    sources = get_landing_views(views, ["redirection_source"]).groupBy(
        "redirection_source"
    )
    return sources.agg(
        count("*").alias("sessions"),
        bounces.alias("bounces"),
        (bounces / count("*")).alias("bounce_rate"),
        avg("views").alias("mean_items"),
    )


def count_transitions(
    views: DataFrame,
    column: str,
    order_by: Sequence[str] = ("event_timestamp", "item_id"),
) -> DataFrame:
    """Count transitions of `column` between consecutive timestamped views in a session.

    The result has `source`, `target` and `weight` columns. The `order_by` columns must uniquely
    identify a view within its session.
    """
    required_cols = dict.fromkeys(["session_id", *order_by, column])
    timestamped_views = views.filter(col("event_timestamp").isNotNull()).select(
        *required_cols
    )
    return (
        with_previous(timestamped_views, ["session_id"], order_by, [column])
        .filter(col("previous").isNotNull())
        .groupBy(col("previous")[column].alias("source"), col(column).alias("target"))
        .agg(count("*").alias("weight"))
    )


def count_department_transitions(views: DataFrame) -> DataFrame:
    """Count department-to-department transitions and their `share` of the source's total."""
    transitions = count_transitions(views, "department_name").toDF(
        "from_department", "to_department", "moves"
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_department"))
    return transitions.withColumn("share", col("moves") / outgoing_total)


def sample_sessions(views: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of sessions without a shuffle, keeping all rows of each sampled session.

    Sampling is based on a hash of the session id, so it is deterministic across tables and runs,
    and a higher rate returns a superset of a lower one.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must lie between 0 and 1, not {rate}")
    session_hash = pmod(xxhash64(lit(seed), "session_id"), lit(_HASH_RANGE))
    return views.filter(session_hash < int(rate * _HASH_RANGE))


def session_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the sessions in the stored click log."""
    return summarise_sessions(read_input(spark, sf_dir, "click_log"))


def landing_source_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute traffic source quality metrics from the production table."""
    return compute_source_quality(read_input(spark, sf_dir, "prod_clicks"))


def department_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count department transitions in the production table."""
    return count_department_transitions(read_input(spark, sf_dir, "prod_clicks"))


def sample_whole_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of complete sessions from the production table."""
    return sample_sessions(read_input(spark, sf_dir, "prod_clicks"), 0.1)
