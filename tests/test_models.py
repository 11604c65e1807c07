"""Test that models outperform simple baselines on held-out data and handle edge cases."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from clicksieve.datasets import ENRICHED_SCHEMA
from clicksieve.errors import EmptyInputError
from clicksieve.models import bounce, embeddings, forecast, recommend, segments
from clicksieve.sources.inputs import SCHEMAS, read_input
from tests.build import time_at, click, day, make_df, view
from tests.compare import assert_rows, collect_rows, fetch_sql_rows

FIRST_FILE_SQL = """
    SELECT *, item_id IN (
        SELECT item_id FROM file_listings
        WHERE file_date = (SELECT min(file_date) FROM item_catalog)
    )
    FROM first_listings
"""


def load_catalog(shop) -> pd.DataFrame:
    columns = ["item", "price", "type", "department", "old"]
    return pd.DataFrame(fetch_sql_rows(shop, FIRST_FILE_SQL), columns=columns)


def get_seen_items(shop, condition: str) -> dict[str, set]:
    seen = defaultdict(set)
    for visitor, item in fetch_sql_rows(
        shop, f"SELECT visitor_id, item_id FROM production WHERE {condition}"
    ):
        seen[visitor].add(item)
    return seen


def test_recommends_top_unseen_items_for_each_visitor(spark, shop):
    seen = get_seen_items(shop, "event_timestamp < '2025-11-09'")
    all_items = set().union(*seen.values())
    recommendations = defaultdict(list)
    for visitor, *entry in sorted(collect_rows(recommend.recommend_items(spark, shop))):
        recommendations[visitor].append(entry)
    assert set(recommendations) == {
        visitor for visitor in seen if seen[visitor] != all_items
    }
    for visitor, entries in recommendations.items():
        ranks, items, scores = zip(*entries)
        unseen = all_items - seen[visitor]
        assert ranks == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(set(items)) == len(items) and set(items) <= unseen
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


def test_recommendations_outperform_popularity_baseline(spark, large_shop):
    seen = get_seen_items(large_shop, "event_timestamp < '2025-11-09'")
    holdout = get_seen_items(large_shop, "event_timestamp >= '2025-11-09'")
    visitor_counts = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(
        visitor_counts, key=lambda item: (-visitor_counts[item], item)
    )
    baseline_hits = 0
    for visitor, seen_items in seen.items():
        unseen = (item for item in popular_items if item not in seen_items)
        baseline_hits += not holdout[visitor].isdisjoint(islice(unseen, 10))
    recommendations = collect_rows(recommend.recommend_items(spark, large_shop))
    hits = {
        visitor for visitor, _, item, _ in recommendations if item in holdout[visitor]
    }
    assert len(hits) > 1.04 * baseline_hits


def test_bounce_model_scores_every_holdout_session(spark, shop):
    predictions = bounce.predict_bounce(spark, shop)
    holdout_clause = "GROUP BY 1 HAVING min(event_timestamp) >= '2025-11-09'"
    expected = fetch_sql_rows(
        shop, f"SELECT session_id, count(*) = 1 FROM production {holdout_clause}"
    )
    assert_rows(predictions.select("session_id", "bounced"), expected)
    assert all(0 < probability < 1 for *_, probability in collect_rows(predictions))


def test_bounce_model_outperforms_observed_rate_baseline(spark, small_shop):
    predictions = bounce.predict_bounce(spark, small_shop).toPandas()

    def log_loss(probability) -> float:
        return -np.log(
            np.where(predictions.bounced, probability, 1 - probability)
        ).mean()

    assert log_loss(predictions.probability) < 0.97 * log_loss(
        predictions.bounced.mean()
    )


def test_bounce_model_smooths_probabilities_and_requires_training_data(spark):
    views = make_df(
        spark, ENRICHED_SCHEMA, [view("A", "I"), view("B", "I", time_at(days=2))]
    )
    ((_, _, probability),) = collect_rows(bounce.bounce_probabilities(views, day(1)))
    assert 0.5 < probability < 1
    with pytest.raises(EmptyInputError):
        bounce.bounce_probabilities(views, day(0))


def test_segments_are_compact_and_stable(spark, shop):
    segments_df = segments.segment_visitors(spark, shop)
    aggregates = "count(*), count(DISTINCT session_id), count(DISTINCT department_name)"
    expected = fetch_sql_rows(
        shop, f"SELECT visitor_id, {aggregates} FROM production GROUP BY 1"
    )
    assert_rows(segments_df.drop("segment"), expected)

    visitors = segments_df.toPandas()
    assert set(visitors.segment) == set(range(5))
    features = np.log(
        visitors[["views", "sessions", "departments"]].to_numpy() + [0, 0, 1]
    )
    centroids = np.array(
        [features[visitors.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == visitors.segment).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    views = make_df(
        spark, ENRICHED_SCHEMA, [view(name, "I", visitor=name) for name in "VW"]
    )
    assert_rows(segments.assign_segments(views), [("V", 1, 1, 1, 0), ("W", 1, 1, 1, 0)])


def test_forecast_covers_every_department_and_day(spark, shop):
    expected_sql = """
        SELECT department_name, DATE '2025-11-16' + ahead::INTEGER AS day,
               count(*) FILTER (event_timestamp::DATE = DATE '2025-11-16' + ahead::INTEGER)
        FROM production, range(7) days(ahead)
        WHERE department_name IS NOT NULL
        GROUP BY 1, 2 HAVING min(event_timestamp) < '2025-11-16'
    """
    forecast_df = forecast.forecast_department_traffic(spark, shop)
    assert_rows(forecast_df.drop("forecast_views"), fetch_sql_rows(shop, expected_sql))
    assert all(0 <= views < float("inf") for *_, views in collect_rows(forecast_df))


def test_forecast_outperforms_daily_mean_without_data_leakage(spark, large_shop):
    history_sql = "FROM production WHERE department_name IS NOT NULL AND event_timestamp < '2025-11-16'"
    day_count_sql = f"(SELECT count(DISTINCT event_timestamp::DATE) {history_sql})"
    daily_means_sql = (
        f"SELECT department_name, count(*) / {day_count_sql} {history_sql} GROUP BY 1"
    )
    daily_means = dict(fetch_sql_rows(large_shop, daily_means_sql))
    forecast_df = forecast.forecast_department_traffic(spark, large_shop)
    predictions = forecast_df.toPandas()
    baseline_error = (
        (predictions.department_name.map(daily_means) - predictions.actual_views)
        .abs()
        .sum()
    )
    assert (
        predictions.forecast_views - predictions.actual_views
    ).abs().sum() < 0.8 * baseline_error

    train_df = read_input(spark, large_shop, "prod_clicks").where(
        "event_timestamp < '2025-11-16'"
    )
    train_only_forecast_df = forecast.forecast_views(train_df, dt.date(2025, 11, 16))
    assert_rows(
        train_only_forecast_df.drop("actual_views"),
        collect_rows(forecast_df.drop("actual_views")),
    )


def test_nearest_embeddings_share_department_without_training_on_it(spark, small_shop):
    item_embeddings = (
        embeddings.learn_item_embeddings(spark, small_shop)
        .where("moves >= 8")
        .toPandas()
    )
    vectors = np.stack(item_embeddings.embedding)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    similarity = vectors @ vectors.T - 2 * np.eye(len(vectors))
    catalog = load_catalog(small_shop).set_index("item")
    departments = item_embeddings.item_id.map(catalog.department).to_numpy()
    assert np.mean(departments == departments[similarity.argmax(axis=1)]) > 0.7


def test_nearest_items_co_occur_in_sessions(spark, as_if_huge):
    sessions = ["abcd", "badc", "cadb", "wxyz", "ywzx", "zxwy", "qq"]
    rows = [
        (*click(step, session, item, time_at(minutes=step // 2)), day(0))
        for session in sessions
        for step, item in enumerate(session)
    ]
    invalid_rows = [
        (*click(None, None, "a"), day(0)),
        (*click(9, "abcd", "w", "never"), day(0)),
    ]
    embeddings_df = embeddings.embed_items(
        make_df(spark, SCHEMAS["click_log"], rows * 2 + invalid_rows)
    )
    assert {
        item
        for item, _ in collect_rows(
            embeddings.find_nearest_items(embeddings_df, "A", top=3)
        )
    } == set("BCD")
    assert_rows(embeddings.find_nearest_items(embeddings_df, "Q"), [])
