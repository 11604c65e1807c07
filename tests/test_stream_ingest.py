"""Tests for streaming deduplication and joins, which keep one arbitrary, intact row per key."""

import datetime as dt
import itertools
from collections import defaultdict

import pytest

from clicksieve.datasets import CLICKS, ITEMS
from clicksieve.operators.messages import unpack_delimited
from clicksieve.sources.inputs import SCHEMAS
from clicksieve.streaming import dedup
from clicksieve.streaming.sinks import read_stream_rejects
from tests.build import START, time_at, click, day, delete_last_commits, make_df
from tests.compare import (
    assert_one_row_per_key,
    assert_rows,
    collect_rows,
    fetch_sql_rows,
)

CLICK_COLUMNS = ", ".join(CLICKS.columns)
VALID_MESSAGES = "FROM topic_clicks WHERE good_session AND good_item"
LISTINGS = f"SELECT {', '.join(ITEMS.columns)} FROM topic_listings WHERE good_item"


def assert_enriches_the_topics(staged_df, shop, cutoff="9999-01-01"):
    """Assert one intact click per matched key, with the same intact listing for all of an item's clicks."""
    time_filter = f"AND msg_time < '{cutoff}'"
    clicks_sql = f"(SELECT {CLICK_COLUMNS} {VALID_MESSAGES} {time_filter})"
    listings_sql = f"({LISTINGS} {time_filter})"
    matched_clicks = fetch_sql_rows(
        shop, f"FROM {clicks_sql} SEMI JOIN {listings_sql} USING (item_id)"
    )
    matched_listings = fetch_sql_rows(
        shop, f"FROM {listings_sql} SEMI JOIN {clicks_sql} USING (item_id)"
    )
    assert_one_row_per_key(
        staged_df.select(*CLICKS.columns), CLICKS.keys, matched_clicks
    )
    assert_one_row_per_key(
        staged_df.select(*ITEMS.columns).distinct(), ITEMS.keys, matched_listings
    )


@pytest.fixture
def raw(clicks, items):
    raw_clicks = unpack_delimited(clicks.stream, CLICKS.columns)
    return raw_clicks, unpack_delimited(items.stream, ITEMS.columns)


def test_stream_cleansing_emits_each_key_once(spark, shop):
    candidates = fetch_sql_rows(shop, f"SELECT {CLICK_COLUMNS} {VALID_MESSAGES}")
    assert_one_row_per_key(
        dedup.stream_cleanse_clicks(spark, shop), CLICKS.keys, candidates
    )


def test_dedup_state_is_recovered_after_crash(spark, clicks, folder):
    clicks.send((START, click(1, "s", "a")), (START, "ping"))
    dedup.cleansing_job(clicks.stream, folder).run()
    delete_last_commits(folder)
    clicks.send(
        (time_at(days=-99), click(2, "S ", "A")),
        (time_at(days=-99), click(3, "s", "b")),
    )
    assert_rows(
        dedup.cleansing_job(clicks.stream, folder).drain().select("id"),
        [("1",), ("3",)],
    )
    assert_rows(read_stream_rejects(spark, CLICKS, folder).select("id"), [("PING",)])


def test_expiring_dedup_emits_every_key_and_repeats_only_after_an_hour(spark, shop):
    output_rows = collect_rows(dedup.stream_dedup_expiring(spark, shop))
    columns = "msg_partition, msg_offset, msg_time, session_id, item_id"
    input_rows = fetch_sql_rows(shop, f"SELECT {columns} {VALID_MESSAGES}")
    assert set(output_rows) <= set(input_rows)
    timestamps_by_key = defaultdict(list)
    for *_, timestamp, session, item in output_rows:
        timestamps_by_key[session, item].append(timestamp)
    assert set(timestamps_by_key) == {row[3:] for row in input_rows}
    for timestamps in timestamps_by_key.values():
        assert all(
            b - a >= dt.timedelta(hours=1)
            for a, b in itertools.pairwise(sorted(timestamps))
        )


def test_expiring_dedup_evicts_expired_keys_and_stores_late_events(clicks, folder):
    for minute, item in [(0, "a"), (59, "a"), (300, "b"), (301, "c"), (302, "a")]:
        clicks.send((time_at(minutes=minute), click(1, "s", item)))
        output_df = dedup.expiring_dedup_job(clicks.stream, folder).drain()
    assert_rows(output_df.select("msg_offset"), [(0,), (2,), (3,), (4,)])
    clicks.send(
        (START, click(1, "s", "straggler")), (time_at(minutes=-30), click(1, "s", "a"))
    )
    output_df = dedup.expiring_dedup_job(clicks.stream, folder).drain()
    assert_rows(output_df.select("msg_offset"), [(0,), (2,), (3,), (4,), (5,)])


def test_backfill_prefers_file_rows_over_topic_rows(spark, shop):
    candidates_sql = f"""
        SELECT {CLICK_COLUMNS}, if(file_date IS NULL, 'topic', 'file') AS origin
        FROM all_clicks WHERE good_session AND good_item
        QUALIFY origin = min(origin) OVER (PARTITION BY session_id, item_id)
    """
    loaded_df = dedup.backfill_files_then_topic(spark, shop)
    assert_one_row_per_key(loaded_df, CLICKS.keys, fetch_sql_rows(shop, candidates_sql))


def test_backfill_is_not_repeated_when_the_stream_resumes(spark, clicks, folder):
    click_log = make_df(spark, SCHEMAS["click_log"], [(*click(1, "s", "a"), day(0))])
    clicks.send((START, click(2, "s", "a")), (START, click(3, "s", "b")))
    dedup.backfill_job(click_log, clicks.stream, folder).run()
    delete_last_commits(folder)
    clicks.send((START, click(4, "s", "b")), (START, click(5, "s", "c")))
    loaded_df = dedup.backfill_job(click_log, clicks.stream, folder).drain()
    assert_rows(
        loaded_df.select("id", "origin"),
        [("1", "file"), ("3", "topic"), ("5", "topic")],
    )
