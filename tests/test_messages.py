"""Tests for message serialization and deserialization."""

from hypothesis import example, given, settings
from hypothesis import strategies as st

from clicksieve.operators.messages import (
    pack_delimited,
    pack_json,
    unpack_delimited,
    unpack_json,
)
from tests.build import make_df
from tests.compare import assert_rows

NAMES = ["a", "b", "c"]
SCHEMA = "a string, b string, c string"
FIELD = st.none() | st.text() | st.text(',"\\\n\r\t {}:')


def test_pack_delimited_skips_nulls_and_does_not_escape(spark):
    df = make_df(
        spark, SCHEMA, [(None, "7", "x"), ("", "a,b", None), (None, None, None)]
    )
    assert_rows(df.select(pack_delimited(NAMES)), [("7,x",), (",a,b",), ("",)])


def test_unpack_delimited_maps_fields_by_position(spark):
    cases = {
        b"a,,": ("a", "", ""),
        b"a,b": ("a", "b", None),
        b'"a,b",c,d': ('"a', 'b"', "c"),
        b"": ("", None, None),
        None: (None, None, None),
    }
    messages_df = make_df(spark, "msg_value binary", [(payload,) for payload in cases])
    assert_rows(unpack_delimited(messages_df, NAMES), cases.values())


def test_separator_is_literal_unless_is_regex_is_set(spark):
    messages_df = make_df(spark, "text string", [("a|b;c",)])
    literal_df = unpack_delimited(messages_df, NAMES, payload="text", separator="|")
    regex_df = unpack_delimited(
        messages_df, NAMES, payload="text", separator="[|;]", is_regex=True
    )
    assert_rows(literal_df, [("a", "b;c", None)])
    assert_rows(regex_df, [("a", "b", "c")])


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=1))
@example([(None, None, None), ("", " ", "null")])
def test_json_round_trip_is_lossless(spark, rows):
    messages_df = make_df(spark, SCHEMA, rows).select(
        pack_json(NAMES).cast("binary").alias("msg_value")
    )
    assert_rows(unpack_json(messages_df, NAMES), rows)


def test_unpack_json_returns_null_fields_for_malformed_messages(spark):
    messages_df = make_df(spark, "msg_value binary", [(b"ping",), (b"",), (None,)])
    assert_rows(unpack_json(messages_df, NAMES), [(None, None, None)] * 3)
