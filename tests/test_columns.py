"""Tests for casting, trimming, case normalization and null-like key detection."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from clicksieve.datasets import CLICKS, ITEMS, Dataset
from clicksieve.functions.dates import utc_date
from clicksieve.operators import columns
from clicksieve.operators.cleansing import get_accepted_rows, clean, get_rejected_rows
from clicksieve.operators.keys import has_null_key
from clicksieve.session import session_settings
from clicksieve.sources.inputs import read_input
from tests.build import make_df
from tests.compare import assert_rows, collect_rows

CONVERSIONS = {
    "timestamp": {
        "03/07/2021 9:05": dt.datetime(2021, 3, 7, 9, 5),
        " 03/07/2021 09:05 ": dt.datetime(2021, 3, 7, 9, 5),
        "03/14/2021 2:30": dt.datetime(2021, 3, 14, 2, 30),
        "02/29/2024 23:59": dt.datetime(2024, 2, 29, 23, 59),
        "12/31/1969 0:08": dt.datetime(1969, 12, 31, 0, 8),
        "12/30/9999 23:59": dt.datetime(9999, 12, 30, 23, 59),
        "3/7/2021 9:05": None,
        "13/07/2021 9:05": None,
        "02/29/2021 9:05": None,
        "03/07/2021 24:00": None,
        "03/07/2021 9:05:01": None,
        "03/07/2021 9:05\n": None,
        "": None,
    },
    "float": {
        " 1.5 ": 1.5,
        "2.5e+01": 25.0,
        "-1": -1.0,
        ".5": 0.5,
        "$4": None,
        "33,95": None,
        "NaN": None,
        "1e39": None,
        "1.5f": None,
        "\t1": None,
    },
    "decimal(12,2)": {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.00499999999999999999999": Decimal(0),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "1e-999999999": Decimal(0),
        "0e50": Decimal(0),
        "1e999999999": None,
    },
    "int": {" 7": 7, "1.5": None, "3000000000": None},
    "date": {"2021-03-07": dt.date(2021, 3, 7), "soon": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", CONVERSIONS)
def test_cast_converts_invalid_values_to_flagged_nulls(spark, type_name, ansi):
    cases = {**CONVERSIONS[type_name], None: None}
    df = make_df(spark, "text string, value string", [(text, text) for text in cases])
    settings = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, settings):
        assert_rows(
            columns.cast(df, {"value": type_name}, failure_flag="failed"),
            [
                (text, value, text is not None and value is None)
                for text, value in cases.items()
            ],
        )


@pytest.mark.parametrize(
    ("time_format", "text"),
    [
        ("yyyy-MM-dd'T'HH:mm'Z'", "2021-03-07T09:05Z"),
        ("yyyy-MM-dd HH:mmXXX", "2021-03-07 10:05+01:00"),
    ],
)
def test_cast_supports_custom_timestamp_formats(spark, time_format, text):
    df = columns.cast(
        make_df(spark, "t string", [(text,)]), {"t": "timestamp"}, time_format
    )
    assert_rows(df, [(dt.datetime(2021, 3, 7, 9, 5),)])


@pytest.mark.parametrize(
    "types", [{"nowhere": "int"}, {"a": "money"}, {"a": "decimal(50,2)"}]
)
def test_cast_rejects_unknown_columns_and_types(spark, types):
    with pytest.raises(ValueError, match="Unknown"):
        columns.cast(make_df(spark, "a string", []), types)


def test_string_transforms_skip_non_string_columns_unless_specified(spark):
    df = make_df(
        spark, "`a.b` string, n float", [(" \tÉa\u00a0 ", 2301.0), (None, None)]
    )
    assert_rows(columns.trim(df), [("\tÉa\u00a0", 2301.0), (None, None)])
    assert_rows(columns.upper(df), [(" \tÉA\u00a0 ", 2301.0), (None, None)])
    assert_rows(columns.lower(df, ["n"]), [(" \tÉa\u00a0 ", "2301.0"), (None, None)])


def test_has_null_key_detects_null_like_values(spark):
    cases = [
        (None, True, True),
        ("", True, True),
        ("null", True, True),
        ("NULL", True, True),
        ("ANNULLED", True, False),
        ("null\n", True, False),
        ("Null", False, False),
        (" ", False, False),
        ("\n", False, False),
    ]
    df = make_df(spark, "key string, number int", [(key, 1) for key, *_ in cases])
    keys = ["number", "key"]
    assert_rows(df.select("key", has_null_key(keys), has_null_key(keys, True)), cases)
    with pytest.raises(ValueError):
        has_null_key([])


def test_clean_normalizes_unicode_case_variants(spark):
    towns = Dataset("town", ("name",), keys=("name",), lower_case=("name",))
    df = make_df(spark, "name string", [("Straße",), (" STRASSE",)])
    assert_rows(clean(df, towns), [("strasse",), ("strasse",)])


@pytest.mark.parametrize(
    ("table", "dataset"), [("click_log", CLICKS), ("item_catalog", ITEMS)]
)
def test_clean_is_idempotent_and_preserves_all_rows(spark, odd_shop, table, dataset):
    raw_df = read_input(spark, odd_shop, table)
    cleaned = collect_rows(clean(raw_df, dataset))
    assert len(cleaned) == raw_df.count()
    assert_rows(clean(clean(raw_df, dataset), dataset), cleaned)
    assert_rows(
        get_accepted_rows(raw_df, dataset).union(
            get_rejected_rows(raw_df, dataset).drop("null_flag")
        ),
        cleaned,
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
        dt.datetime(2026, 1, 1),
    ]
    df = make_df(spark, "t timestamp", [(ts,) for ts in timestamps])
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert_rows(df.select(utc_date(col("t"))), [(ts.date(),) for ts in timestamps])
