"""Serialise rows to topic messages and deserialise them.

Two encodings are supported. Existing producers and consumers use the delimited encoding, which
skips nulls and does no escaping, so fields can shift position. The JSON encoding is lossless.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    from_json,
    get,
    lit,
    raise_error,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from clicksieve.functions.parsing import pushdown_barrier

PAYLOAD_COLUMN = "msg_value"
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ENVELOPE_COLUMNS = (*POSITION_COLUMNS, "msg_time")
MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, msg_time timestamp, msg_value binary"
)


def pack_delimited(columns: Sequence[str], separator: str = ",") -> Column:
    """Concatenate the columns with `separator`. Nulls are skipped along with their separator."""
    return concat_ws(separator, *columns)


def pack_json(columns: Sequence[str]) -> Column:
    """Serialise the columns as a JSON object. Strings round-trip exactly through `unpack_json`."""
    return to_json(struct(*columns))


def split_fields(
    message: Column, separator: str = ",", is_regex: bool = False
) -> Column:
    """Split a delimited message into an array of fields, including empty ones."""
    return split(
        message.cast("string"), separator if is_regex else re.escape(separator)
    )


def unpack_delimited(
    messages: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    *,
    payload: str = PAYLOAD_COLUMN,
    separator: str = ",",
    is_regex: bool = False,
) -> DataFrame:
    """Parse delimited messages into `columns` by position.

    Missing fields become null and extra fields are dropped. Only the input columns listed in
    `keep` are passed through.
    """
    fields = split_fields(col(payload), separator, is_regex)
    parsed_df = messages.select(*keep, pushdown_barrier(fields).alias("_fields"))
    return parsed_df.select(
        *keep, *(get("_fields", i).alias(name) for i, name in enumerate(columns))
    )


def unpack_json(
    messages: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    *,
    payload: str = PAYLOAD_COLUMN,
) -> DataFrame:
    """Parse JSON messages into string columns. Invalid JSON yields null for every field."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    fields = from_json(col(payload).cast("string"), schema)
    parsed_df = messages.select(*keep, pushdown_barrier(fields).alias("_fields"))
    return parsed_df.select(*keep, "_fields.*")


def unpack_either(
    messages: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each message as JSON if it starts like `pack_json` output, otherwise as delimited."""
    text = col(PAYLOAD_COLUMN).cast("string")
    schema = StructType([StructField(name, StringType()) for name in columns])
    json_fields = when(_is_json(columns), from_json(text, schema)).alias("named")
    delimited_fields = when(~_is_json(columns), split_fields(text)).alias("placed")
    parsed_df = messages.select(
        *keep, pushdown_barrier(struct(json_fields, delimited_fields)).alias("_fields")
    )
    values = (
        coalesce(col("_fields.named")[name], get("_fields.placed", i)).alias(name)
        for i, name in enumerate(columns)
    )
    return parsed_df.select(*keep, *values)


def _is_json(columns: Sequence[str]) -> Column:
    column_pattern = "|".join(map(re.escape, columns))
    return (
        col(PAYLOAD_COLUMN)
        .cast("string")
        .rlike(rf'\A\{{\s*(\}}\z|"({column_pattern})"\s*:)')
    )


def _has_all_fields(columns: Sequence[str]) -> Column:
    return array_size(split_fields(col(PAYLOAD_COLUMN))) == len(columns)


def _is_delimited(columns: Sequence[str]) -> Column:
    return ~col(PAYLOAD_COLUMN).cast("string").startswith("{") & _has_all_fields(
        columns
    )


class Encoding(NamedTuple):
    """A message serialisation format.

    Attributes:
        pack: Serialises the given columns into a message.
        read: Deserialises messages into those columns.
        is_intact: Whether a message has this encoding's structure; null for a null message.
        is_foreign: Whether a message clearly uses another encoding. None disables the check.
    """

    pack: Callable[[Sequence[str]], Column]
    read: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]
    is_intact: Callable[[Sequence[str]], Column]
    is_foreign: Callable[[Sequence[str]], Column] | None = None

    def unpack(
        self, messages: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Deserialise messages into string columns, preceded by the columns in `keep`.

        A message that matches `is_foreign` fails the whole delivery.
        """
        if self.is_foreign is not None:
            encoding_error = raise_error(
                lit("The topic has messages in another encoding")
            )
            validated_payload = when(
                self.is_foreign(columns), encoding_error
            ).otherwise(col(PAYLOAD_COLUMN))
            messages = messages.withColumn(PAYLOAD_COLUMN, validated_payload)
        return self.read(messages, columns, keep)


DELIMITED = Encoding(pack_delimited, unpack_delimited, _has_all_fields, _is_json)
JSON = Encoding(pack_json, unpack_json, _is_json, _is_delimited)
# For topics with unknown or mixed encodings.
EITHER = Encoding(
    pack_json,
    unpack_either,
    lambda columns: _is_json(columns) | _has_all_fields(columns),
)
# Splits every message on commas without validating its encoding.
BY_POSITION = DELIMITED._replace(is_foreign=None)
