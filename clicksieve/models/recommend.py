"""Recommend items that a visitor has not seen yet.

The model is a mixture of global popularity and popularity within each product type, weighted by
the visitor's affinity for that type. Both components rank items by popularity, so a visitor's
best unseen items are near the top of a few rankings. This gives exact top-k results without
scoring every visitor-item pair.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    unix_micros,
)

from clicksieve.functions.dates import utc_midnight
from clicksieve.operators.dedup import top_per_key
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.ordered import with_position
from clicksieve.operators.skew import aggregate_by_key
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_input

# Candidate mixture weights for the global popularity component.
_GLOBAL_POPULARITY_WEIGHTS = (0.25, 0.5, 0.75)
# Training fraction of the chronological train/validation split used to select the weight.
_TRAIN_FRACTION = 0.75
# Added to a visitor's item count to shrink affinities estimated from only one or two items.
_PRIOR_ITEMS = 2
_PAGE_SIZE = 32


def recommend(
    views: DataFrame, top: int = 10, shop_weight: float | None = None
) -> DataFrame:
    """Return each visitor's `top` unseen items by `score`, or all of them if there are fewer.

    `shop_weight` is the mixture weight of global popularity; by default `fit_global_weight` tunes it.
    """
    weight = fit_global_weight(views, top) if shop_weight is None else shop_weight
    return _rank_candidates(views, top, [weight]).select(
        "visitor_id", "item_rank", "item_id", "score"
    )


def fit_global_weight(views: DataFrame, top: int = 10) -> float:
    """Select the global popularity weight with the best visitor hit rate on held-out later views."""
    event_time = unix_micros("event_timestamp")
    cutoff = views.agg(percentile_approx(event_time, _TRAIN_FRACTION)).first()[0] or 0
    holdout = materialize(
        views.filter(event_time > cutoff).select("visitor_id", "item_id").distinct(),
        "later",
    )
    # Only visitors in the holdout set can have a hit.
    holdout_visitors = holdout.select("visitor_id").distinct()
    recommendations = _rank_candidates(
        views.filter(event_time <= cutoff),
        top,
        _GLOBAL_POPULARITY_WEIGHTS,
        holdout_visitors,
    )
    hits = recommendations.join(holdout, holdout.columns, "semi")
    visitors_with_hits = dict(
        hits.groupBy("weight").agg(count_distinct("visitor_id")).collect()
    )
    return max(
        _GLOBAL_POPULARITY_WEIGHTS,
        key=lambda weight: (visitors_with_hits.get(weight, 0), weight),
    )


def _rank_candidates(
    views: DataFrame,
    top: int,
    weights: Sequence[float],
    target_visitors: DataFrame | None = None,
) -> DataFrame:
    """Rank recommendations for each `weight` from all `views`, optionally for `target_visitors` only.

    Candidates are shuffled once, by visitor, before being exploded into one row per weight.
    """
    seen = materialize(views.select("visitor_id", "item_id").distinct(), "seen")
    items = _item_shares(views, seen.count())
    if target_visitors is not None:
        seen = materialize(
            join_lookup(seen, target_visitors, ["visitor_id"], "semi"), "seen"
        )
    visitors = seen.groupBy("visitor_id").agg(count("*").alias("items_seen"))
    visitors = materialize(visitors, "visitors")
    affinities = (
        join_lookup(seen, items, ["item_id"])
        .groupBy("visitor_id", "product_type")
        .agg(count("*").alias("seen_of_type"))
    )
    affinity = col("seen_of_type") / (col("items_seen") + _PRIOR_ITEMS)
    affinities = join_lookup(affinities, visitors, ["visitor_id"], key_source=seen)
    affinities = materialize(
        affinities.withColumn("liking", affinity).drop("items_seen"), "tastes"
    )

    keys = ["visitor_id", "item_id"]
    score_cols = ["shop_share", "liking", "type_share"]
    global_candidates = _join_popular_items(
        visitors, items, [], "items_seen", top
    ).select(*keys, "shop_share")
    type_candidates = _join_popular_items(
        affinities, items, ["product_type"], "seen_of_type", top
    )
    # Union in the seen items, so one aggregation both deduplicates candidates and flags seen ones.
    candidates = (
        type_candidates.select(*keys, *score_cols)
        .unionByName(global_candidates, allowMissingColumns=True)
        .unionByName(seen.withColumn("is_seen", lit(True)), allowMissingColumns=True)
    )
    global_score = col("weight") * col("shop_share")
    mixture_score = global_score + (1 - col("weight")) * col("liking") * col(
        "type_share"
    )

    def rank_unseen_items(df: DataFrame) -> DataFrame:
        unseen = (
            df.groupBy(*keys)
            .agg(*(F.max(name).alias(name) for name in (*score_cols, "is_seen")))
            .filter(col("is_seen").isNull())
            .withColumn("weight", explode(lit(list(weights))))
            .select(
                "weight", *keys, greatest(global_score, mixture_score).alias("score")
            )
        )
        order_by = [desc("score"), "item_id"]
        return top_per_key(unseen, ["visitor_id", "weight"], order_by, top, "item_rank")

    return aggregate_by_key(
        candidates, ["visitor_id"], rank_unseen_items, seen, growth=1 + len(weights)
    )


def recommend_items(
    spark: SparkSession, sf_dir: str, train_before: dt.date = dt.date(2025, 11, 9)
) -> DataFrame:
    """Recommend ten items per visitor, training on production views before `train_before`."""
    views = read_input(spark, sf_dir, "prod_clicks")
    return recommend(views.filter(col("event_timestamp") < utc_midnight(train_before)))


def _item_shares(views: DataFrame, total_interactions: int) -> DataFrame:
    """Return each item's type and its share of distinct visitor-item pairs, overall and per type."""
    items = views.groupBy("item_id").agg(
        count_distinct("visitor_id").alias("fans"),
        F.max(coalesce("product_type", lit(""))).alias("product_type"),
    )
    items = materialize(items, "items")
    type_totals = items.groupBy("product_type").agg(F.sum("fans").alias("type_fans"))
    shares = join_lookup(items, type_totals, ["product_type"]).select(
        "item_id",
        "product_type",
        (-col("fans")).alias("obscurity"),
        (col("fans") / total_interactions).alias("shop_share"),
        (col("fans") / col("type_fans")).alias("type_share"),
    )
    return materialize(shares, "shares")


def _join_popular_items(
    visitors: DataFrame,
    items: DataFrame,
    group_cols: list[str],
    seen_count_col: str,
    top: int,
) -> DataFrame:
    """Join each visitor row to enough of the most popular items to include `top` unseen ones.

    The ranking is paginated, so most rows join a single page, while a crawler's long candidate
    list is spread across tasks.
    """
    ranking = with_position(items, group_cols, ["obscurity", "item_id"])
    entry = struct("position", "item_id", "shop_share", "type_share")
    pages = ranking.groupBy(
        *group_cols, ceil(col("position") / _PAGE_SIZE).alias("page")
    )
    pages = materialize(
        pages.agg(sort_array(collect_list(entry)).alias("entries")), "ranking"
    )
    max_rank = col(seen_count_col) + top
    page_number = explode(sequence(lit(1), ceil(max_rank / _PAGE_SIZE)))
    joined = join_lookup(
        visitors.withColumn("page", page_number), pages, [*group_cols, "page"]
    )
    page_limit = least(max_rank - (col("page") - 1) * _PAGE_SIZE, lit(_PAGE_SIZE))
    return joined.select(
        *visitors.columns, inline(F.slice("entries", 1, page_limit.cast("int")))
    )
