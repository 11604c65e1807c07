"""Test that sketches and samples stay within their error bounds relative to exact results."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from clicksieve.analytics.audience import (
    approx_visitors_rollup,
    build_daily_sketches,
    roll_up_sketches,
)
from clicksieve.analytics.prices import approx_price_quantiles
from clicksieve.analytics.sessions import sample_sessions, sample_whole_sessions
from clicksieve.reports.profiling import approx_hot_keys, find_hot_keys
from clicksieve.sources.inputs import read_input
from tests.compare import assert_rows, collect_rows, fetch_sql_rows

EXACT_VISITORS_SQL = """
    WITH days AS (
        SELECT visitor_id, event_timestamp::DATE AS day FROM file_clicks
        WHERE good_visitor AND event_timestamp IS NOT NULL
    )
    SELECT 'day', day, count(DISTINCT visitor_id) FROM days GROUP BY 2
    UNION ALL
    SELECT 'week', date_trunc('week', day)::DATE, count(DISTINCT visitor_id) FROM days GROUP BY 2
    UNION ALL
    SELECT 'all', NULL, count(DISTINCT visitor_id) FROM days
"""


def assert_close_to_exact_visitors(estimates_df, shop):
    exact = {
        (grain, start): count
        for grain, start, count in fetch_sql_rows(shop, EXACT_VISITORS_SQL)
    }
    estimated = {
        (grain, start): count for grain, start, count in collect_rows(estimates_df)
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_visitor_estimates_are_within_tolerance(spark, shop):
    assert_close_to_exact_visitors(approx_visitors_rollup(spark, shop), shop)


def test_sketches_from_separate_loads_are_mergeable(spark, large_shop):
    clicks_df = read_input(spark, large_shop, "click_log")
    is_early = col("file_date") < "2026-01-01"
    early_df, late_df = (
        build_daily_sketches(clicks_df.filter(cond)) for cond in (is_early, ~is_early)
    )
    assert_close_to_exact_visitors(
        roll_up_sketches(early_df.union(late_df)), large_shop
    )


def test_price_quantile_rank_error_is_within_one_percent(spark, shop):
    prices = defaultdict(list)
    for department, price in fetch_sql_rows(
        shop, "SELECT department_name, item_price FROM production"
    ):
        if price is not None and math.isfinite(price):
            prices[department].append(price)
    quantiles = collect_rows(approx_price_quantiles(spark, shop))
    assert Counter(row[:2] for row in quantiles) == Counter(
        product(prices, (5, 25, 50, 75, 95))
    )
    for department, percentile, count, price in quantiles:
        department_prices = np.array(prices[department])
        assert count == len(department_prices) and price in department_prices
        assert 100 * np.mean(department_prices < price) <= percentile + 1
        assert 100 * np.mean(department_prices <= price) >= percentile - 1


def test_all_hot_keys_are_detected_with_counts_within_tolerance(spark, shop):
    ((total,),) = fetch_sql_rows(shop, "SELECT count(*) FROM click_log")
    exact = {
        (f"{entity}_id", value): count
        for entity in ("item", "visitor", "session")
        for value, count in fetch_sql_rows(
            shop,
            f"SELECT {entity}_id, count(*) FROM file_clicks WHERE good_{entity} GROUP BY 1",
        )
    }
    estimated = {row[:2]: row[2] for row in collect_rows(approx_hot_keys(spark, shop))}
    assert {key for key, count in exact.items() if count >= 0.005 * total} <= set(
        estimated
    )
    for key, count in estimated.items():
        assert exact[key] >= 0.004 * total and abs(count - exact[key]) <= 0.001 * total


def test_hot_key_at_threshold_is_detected_in_high_cardinality_column(spark):
    id_col = col("id")
    frequent_keys = when(id_col % 200 == 0, "hot").when(id_col % 260 == 1, "warm")
    item_col = frequent_keys.otherwise(id_col.cast("string"))
    hot_keys_df = find_hot_keys(
        spark.range(10**6).select(item_col.alias("item_id")), "item_id", 0.005
    )
    assert collect_rows(hot_keys_df) == [
        ("item_id", "HOT", pytest.approx(5000, abs=1000))
    ]


def test_sampling_keeps_whole_sessions_and_higher_rate_yields_superset(spark, shop):
    views_df = read_input(spark, shop, "prod_clicks")
    all_rows = collect_rows(views_df)
    sample_df = sample_whole_sessions(spark, shop)
    session_ids = {row[4] for row in all_rows}
    sampled_ids = {row[4] for row in collect_rows(sample_df)}
    assert (
        abs(len(sampled_ids) - 0.1 * len(session_ids))
        <= 1.2 * math.sqrt(len(session_ids)) + 1
    )
    assert_rows(sample_df, [row for row in all_rows if row[4] in sampled_ids])
    assert sampled_ids < {
        row[4] for row in collect_rows(sample_sessions(views_df.repartition(3), 0.3))
    }
    assert_rows(sample_sessions(views_df, 1.0), all_rows)
