"""Tests for stateful streaming jobs, including recovery from a simulated crash after each batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_seconds
from clicksieve.sources.inputs import read_input
from clicksieve.sources.replay import Replay
from clicksieve.streaming import visits
from clicksieve.streaming.timing import build_time_range_filter
from clicksieve.streaming.waiting import ClickItemMatcher
from tests.build import START, time_at, click, delete_last_commits, make_df
from tests.compare import assert_rows


def drain_with_crashes(replay, build_job, folder):
    """Restart the job for each batch, forcing it to reprocess the previous batch."""
    for _ in replay.deliveries():
        result = build_job().drain()
        delete_last_commits(folder)
    return result


def shuffled_replay(spark, shop, topic):
    arrival_time = timestamp_seconds(pmod(F.hash("msg_offset"), lit(1000)))
    return Replay(
        read_input(spark, shop, topic).withColumn("arrival", arrival_time), "arrival"
    )


def test_time_range_filter_selects_only_hours_near_batch(spark):
    history_df = make_df(
        spark, "t timestamp", [(time_at(hours=hour),) for hour in range(100)]
    )
    batch_df = make_df(
        spark, "t timestamp", [(time_at(hours=10.5),), (time_at(hours=99),), (None,)]
    )
    filtered_df = history_df.filter(
        build_time_range_filter(batch_df, "t", dt.timedelta(hours=1))
    )
    assert_rows(filtered_df, [(time_at(hours=hour),) for hour in (9, 10, 11, 98, 99)])


def test_late_clicks_merge_and_reopen_visits(spark, clicks, folder):
    job = visits.visits_job(clicks.stream, folder)
    noon = time_at(hours=12)
    clicks.send(
        (noon, click(1, "s", "a", START)),
        (noon, click(2, "s", "a", time_at(minutes=60))),
    )
    assert_rows(
        job.drain(),
        [("V1", START, START, 1), ("V1", time_at(minutes=60), time_at(minutes=60), 1)],
    )
    clicks.send((noon, click(3, "", "b", time_at(minutes=30))))
    merged_visit = ("V1", START, time_at(minutes=60), 2)
    assert_rows(job.drain(), [merged_visit])

    later = time_at(days=3)
    clicks.send((later, click(4, "s", "c", later)))
    assert_rows(job.drain(), [merged_visit, ("V1", later, later, 1)])
    changes = visits.IncrementalVisits(spark, folder).changes
    assert_rows(
        changes.read_delivery(changes.deliveries()[-1]), [("V1", later, later, 1, 1)]
    )

    clicks.send((noon, click(5, "s", "a", time_at(minutes=90))))
    assert_rows(
        job.drain(), [("V1", START, time_at(minutes=90), 2), ("V1", later, later, 1)]
    )


def test_batch_updates_visits_only_for_affected_visitors(spark, folder):
    visit_store = visits.IncrementalVisits(spark, folder)
    schema = "visitor_id string, item_id string, event_timestamp timestamp"
    visit_store.add(
        make_df(spark, schema, [("A", "I", START), ("B", "I", START)]), "first"
    )
    visit_store.add(make_df(spark, schema, [("B", "J", time_at(minutes=5))]), "second")
    expected_changes = [
        ("B", START, START, 1, -1),
        ("B", START, time_at(minutes=5), 2, 1),
    ]
    assert_rows(visit_store.changes.read_delivery("second"), expected_changes)


def test_unmatched_click_is_buffered_until_timeout(clicks, items, folder):
    def run_and_crash() -> ClickItemMatcher:
        matcher = ClickItemMatcher(clicks.stream, items.stream, folder)
        matcher.job.run()
        delete_last_commits(folder)
        return matcher

    deadline = time_at(hours=6)
    items.send((START, "a"))
    clicks.send(*((START, click(1, "s", item)) for item in "abcd"))
    assert_rows(
        run_and_crash().waiting.read().select("item_id"), [("B",), ("C",), ("D",)]
    )
    clicks.send((deadline, click(1, "s", "e")))
    assert run_and_crash().waiting.read().count() == 4
    items.send((deadline, "b"), (deadline + dt.timedelta(microseconds=1), "c"))
    matcher = run_and_crash()
    assert_rows(matcher.waiting.read().select("item_id"), [("E",)])

    matcher.close()
    matcher.close()
    timed_out = [(item, None, "timed_out") for item in "CDE"]
    assert_rows(
        matcher.outcomes.read().select("item_id", "listed_at", "status"),
        [("A", START, "ready"), ("B", deadline, "waited"), *timed_out],
    )


def test_lagging_item_topic_does_not_time_out_clicks(clicks, items, folder):
    matcher = ClickItemMatcher(
        clicks.stream, items.stream, folder, max_lag=dt.timedelta(hours=3)
    )
    clicks.send((START, click(1, "s", "a")), (time_at(hours=8), click(2, "s", "b")))
    assert_rows(matcher.job.drain(), [])
    items.send((time_at(hours=5), "a"))
    assert_rows(matcher.job.drain().select("item_id", "status"), [("A", "waited")])
