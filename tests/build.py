"""Builders for small test inputs. All IDs, prices and messages in the tests are synthetic."""

import datetime as dt
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve.operators import skew
from clicksieve.operators.messages import MESSAGE_SCHEMA
from clicksieve.session import session_settings

START = dt.datetime(2026, 1, 5)


def require_data_folder(name: str) -> str:
    """Return the path of a test data directory, or skip the test if `TEST_DATA_DIR` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def time_at(**elapsed: float) -> dt.datetime:
    """Return the UTC timestamp at the given offset from `START`."""
    return START + dt.timedelta(**elapsed)


def day(number: int) -> dt.date:
    """Return the date `number` days after `START`."""
    return time_at(days=number).date()


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows, treating naive timestamps as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from rows, with size statistics available to the optimiser."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def click(number, session_id, item_id, event_time=START) -> tuple:
    """Build the seven string fields of a raw click."""
    time_str = (
        event_time.strftime("%m/%d/%Y %H:%M")
        if isinstance(event_time, dt.datetime)
        else event_time
    )
    return (
        None if number is None else str(number),
        time_str,
        "phone",
        session_id,
        "V1",
        item_id,
        "direct",
    )


def view(
    session_id,
    item_id,
    event_time=START,
    visitor="V1",
    price=1.0,
    kind="T",
    department="d",
    number="1",
):
    """Build the ten column values of an enriched click."""
    return (
        item_id,
        number,
        event_time,
        "phone",
        session_id,
        visitor,
        "direct",
        price,
        kind,
        department,
    )


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same columns that raises when the first one is evaluated."""
    col_name, type_name = df.dtypes[0]
    return df.repartition(2).withColumn(
        col_name, raise_error(lit("broken")).cast(type_name)
    )


@contextmanager
def awkward_session(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-data code paths, in a time zone far from UTC.

    Disables automatic broadcast joins and detects hot keys by their fraction of rows alone.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with mock.patch.object(skew, "MIN_HOT_ROWS", 2), session_settings(spark, settings):
        yield


# Maps each data directory fixture to the session context used to read it.
SHOP_SESSION_CONTEXTS = {"small_shop": nullcontext, "odd_shop": awkward_session}


class FakeTopic:
    """A file-backed topic that lets tests publish messages with explicit timestamps."""

    def __init__(self, spark: SparkSession, path: Path):
        path.mkdir()
        self._path, self._sent = path, 0
        self.stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(path))

    def send(self, *messages: tuple[dt.datetime, tuple | str | None]) -> None:
        """Publish `(timestamp, payload)` pairs. A payload may be a tuple of fields."""
        rows = []
        for offset, (msg_time, payload) in enumerate(messages, self._sent):
            text = ",".join(payload) if isinstance(payload, tuple) else payload
            rows.append((offset, 0, msg_time, None if text is None else text.encode()))
        pq.write_table(
            make_arrow_table(MESSAGE_SCHEMA, rows), self._path / f"{self._sent}.parquet"
        )
        self._sent += len(messages)


def delete_last_commits(folder: str) -> None:
    """Simulate a crash just before commit, so a job's queries replay their last micro-batch."""
    for commits_dir in Path(folder).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
