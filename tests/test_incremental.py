"""Tests for batch jobs that maintain tables: reruns, rebatched input and interrupted runs."""

import datetime as dt

import pytest

from clicksieve.datasets import CLICKS, ITEMS
from clicksieve.operators.cleansing import get_rejected_rows
from clicksieve.plans.cleansing import cleanse_clicks, cleanse_items
from clicksieve.sources.inputs import read_input
from tests.build import START, time_at, click, day, make_df, view
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def feeds(spark, odd_shop):
    return read_input(spark, odd_shop, "click_log"), read_input(
        spark, odd_shop, "item_catalog"
    )


def january(day_of_month: int) -> dt.date:
    return dt.date(2026, 1, day_of_month)


def assert_rejects_stored_once(raw_df, dataset, folder):
    expected = collect_rows(get_rejected_rows(raw_df, dataset))
    assert expected
    stored_df = raw_df.sparkSession.read.orc(f"{folder}/rejects/{dataset.name}")
    assert_rows(stored_df.drop("delivery"), expected)


def test_cleansing_writes_rejected_rows(spark, odd_shop, feeds, folder):
    cleanse_clicks(spark, odd_shop, folder)
    cleanse_items(spark, odd_shop, folder)
    assert_rejects_stored_once(feeds[0], CLICKS, folder)
    assert_rejects_stored_once(feeds[1], ITEMS, folder)
