"""Tests for repairing messages with shifted fields. All malformed messages are synthetic."""

from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from clicksieve.datasets import CLICKS, ITEMS
from clicksieve.models.repair import repair_messages, repair_shifted_messages
from clicksieve.operators.messages import (
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    pack_delimited,
)
from clicksieve.sources.inputs import read_input
from tests.build import START, make_df
from tests.compare import assert_rows, collect_rows


def collect_repaired_rows(spark, dataset, texts) -> list[tuple]:
    """Return the repair status, `has_key` and column values for each message, in input order."""
    payloads = (None if text is None else text.encode() for text in texts)
    messages = [(offset, 0, START, payload) for offset, payload in enumerate(payloads)]
    rows = collect_rows(
        repair_messages(make_df(spark, MESSAGE_SCHEMA, messages), dataset)
    )
    return [row[3:] for row in sorted(rows, key=lambda row: row[2])]


def nullify_placeholders(row: tuple) -> tuple:
    placeholders = ("", "null", "(null)")
    return tuple(
        None if (field or "").strip().lower() in placeholders else field
        for field in row
    )


def test_repair_realigns_shifted_fields(spark):
    departments = ["Pots", "Toys"] * 60
    valid_messages = [
        f"AB{1000 + n},{n}.50,TT-{100 + n},{name}" for n, name in enumerate(departments)
    ]
    long_name = "Pots" + ", aisle" * 5000
    cases = {
        "AB1001,2.50,TT-101,Toys": ("intact", True, "AB1001", "2.50", "TT-101", "Toys"),
        "12.50,TT-101,Toys": ("repaired", False, None, "12.50", "TT-101", "Toys"),
        " ab1001,TT-101": ("repaired", True, " ab1001", None, "TT-101", None),
        "AB1001,2.50,TT-101,Pots, XL": (
            "repaired",
            True,
            "AB1001",
            "2.50",
            "TT-101",
            "Pots, XL",
        ),
        "AB1001,2.50,x,TT-101,Toys": (
            "repaired",
            True,
            "AB1001",
            "2.50,x",
            "TT-101",
            "Toys",
        ),
        f"AB1001,2.50,TT-101,{long_name}": (
            "repaired",
            True,
            "AB1001",
            "2.50",
            "TT-101",
            long_name,
        ),
        "AB1001": ("unreadable", True, "AB1001", None, None, None),
        "Pots": ("unreadable", False, None, None, None, "Pots"),
        "": ("unreadable", False, None, None, None, None),
        None: ("unreadable", False, None, None, None, None),
    }
    assert collect_repaired_rows(spark, ITEMS, [*cases, *valid_messages])[
        : len(cases)
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("table", "dataset"), [("click_log", CLICKS), ("item_catalog", ITEMS)]
)
def test_repair_recovers_rows_corrupted_by_serialization(
    spark, small_shop, table, dataset
):
    rows = collect_rows(read_input(spark, small_shop, table).select(*dataset.columns))
    texts = [",".join(field for field in row if field is not None) for row in rows]
    matches = defaultdict(list)
    for row, text, repaired in zip(
        rows, texts, collect_repaired_rows(spark, dataset, texts)
    ):
        if tuple(text.split(",")) == row:
            matches["undamaged"].append(repaired[2:] == row)
        elif nullify_placeholders(row) == row:
            matches["damaged"].append(repaired[2:] == row)
        else:
            # (None, "null") and ("null", None) serialize identically, so treat placeholders as null.
            expected = nullify_placeholders(row)
            matches["ambiguous"].append(nullify_placeholders(repaired[2:]) == expected)
    assert len(matches["damaged"]) > 100
    assert fmean(matches["undamaged"]) > 0.999
    assert fmean(matches["damaged"]) > 0.98
    assert fmean(matches["damaged"] + matches["ambiguous"]) > 0.98


def test_repair_preserves_every_message_and_its_payload(spark, shop):
    repaired_df = repair_shifted_messages(spark, shop)
    for topic, dataset in (("click_topic", CLICKS), ("item_topic", ITEMS)):
        messages = read_input(spark, shop, topic)
        dataset_df = repaired_df.filter(col("dataset") == dataset.name)
        assert_rows(
            dataset_df.select(*POSITION_COLUMNS),
            collect_rows(messages.select(*POSITION_COLUMNS)),
        )
        joined_df = dataset_df.join(messages, list(POSITION_COLUMNS))
        original_payload = col("msg_value").cast("string")
        assert joined_df.filter(
            pack_delimited(dataset.columns) != original_payload
        ).isEmpty()
