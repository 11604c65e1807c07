"""Item affinity based on co-occurrence within sessions. All three analyses are exact."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    element_at,
    explode,
    reverse,
    size,
    sort_array,
    when,
)

from clicksieve.datasets import CLICKS
from clicksieve.operators.baskets import Baskets
from clicksieve.operators.cleansing import get_accepted_rows
from clicksieve.operators.joins import join_lookup
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_in_small_tasks


def top_coviewed_items(
    views: DataFrame, top: int = 5, min_shared: int = 2, **tuning: int
) -> DataFrame:
    """Return each item's `top` co-viewed items with at least `min_shared` shared sessions.

    `views` must contain distinct (session, item) pairs. `tuning` is passed to `Baskets` and does
    not affect the results.
    """
    ranked = Baskets(views, min_shared, **tuning).partners(min_shared, top=top)
    return ranked.select("item_id", "item_rank", "other_item_id", "shared_sessions")


def find_similar_item_pairs(
    views: DataFrame, min_similarity: float = 0.2, min_sessions: int = 5, **tuning: int
) -> DataFrame:
    """Return item pairs whose session sets have a Jaccard similarity >= `min_similarity`."""
    pairs = Baskets(views, min_sessions, **tuning).partners(
        min_similarity=min_similarity
    )
    return pairs.select("item_id", "other_item_id", "similarity")


def mine_frequent_itemsets(
    views: DataFrame, min_sessions: int, **tuning: int
) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_sessions` sessions.

    Itemsets are extended one item at a time, as in Apriori. Items are ordered by ascending
    frequency, so a hot item is never the join key for the session lookup. MLlib's FP-growth is
    unsuitable: it needs one row per session, and its recursion depth grows with session length.
    """
    pairs = Baskets(views, min_sessions, **tuning).partners(min_sessions)
    item_ids = array("item_id", "other_item_id")
    is_less_frequent = col("sessions") <= col("other_sessions")
    ordered_ids = when(is_less_frequent, item_ids).otherwise(reverse(item_ids))
    pairs = pairs.select(
        ordered_ids.alias("items"), col("shared_sessions").alias("sessions")
    )
    itemsets = level = pairs = materialize(pairs, "sets")

    while not (
        candidates := materialize(_generate_candidates(level, pairs), "candidates")
    ).isEmpty():
        support_counts = _count_support(candidates, views.select(*CLICKS.keys))
        level = materialize(
            support_counts.filter(col("sessions") >= min_sessions), "sets"
        )
        itemsets = itemsets.union(level)
    return itemsets.select(
        sort_array("items").alias("item_ids"),
        size("items").alias("set_size"),
        "sessions",
    )


def coviewed_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five co-viewed items for each item in the stored click log."""
    views = get_accepted_rows(
        read_in_small_tasks(spark, sf_dir, "click_log"), CLICKS
    ).select(*CLICKS.keys)
    return top_coviewed_items(materialize(views.distinct(), "views"))


def approx_similar_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find similar item pairs in the production table, among items with at least five sessions."""
    return find_similar_item_pairs(read_in_small_tasks(spark, sf_dir, "prod_clicks"))


def frequent_item_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine the production table for itemsets in at least 10 sessions and 0.01% of all sessions."""
    views = read_in_small_tasks(spark, sf_dir, "prod_clicks")
    session_count = views.select("session_id").distinct().count()
    return mine_frequent_itemsets(views, max(10, math.ceil(session_count / 10_000)))


def _generate_candidates(level: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset by one item that is frequent with both its last item and its prefix."""
    last = element_at("items", -1)
    prefix = F.slice("items", 1, size("items") - 1)
    itemsets = level.select(prefix.alias("stem"), last.alias("last"))
    successors = pairs.select(col("items")[0].alias("last"), last.alias("next"))
    extended = join_lookup(itemsets, successors, ["last"])
    candidates = extended.join(itemsets.toDF("stem", "next"), ["stem", "next"], "semi")
    return candidates.select(concat("stem", array("last", "next")).alias("items"))


def _count_support(candidates: DataFrame, views: DataFrame) -> DataFrame:
    """Count the sessions containing each candidate, probing only those with its rarest item."""
    by_rarest_item = candidates.withColumn("item_id", col("items")[0])
    other_items = explode(F.slice("items", 2, size("items"))).alias("item_id")
    probes = join_lookup(views, by_rarest_item, ["item_id"]).select(
        "items", "session_id", other_items
    )
    return (
        probes.join(views, ["session_id", "item_id"], "semi")
        .groupBy("items", "session_id")
        .count()
        .filter(col("count") == size("items") - 1)
        .groupBy("items")
        .agg(count("*").alias("sessions"))
    )
