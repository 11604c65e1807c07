"""Tests for the raw click archive, using synthetic data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicksieve.datasets import CLICKS
from clicksieve.errors import EmptyInputError, MissingInputError
from clicksieve.plans.archive import ClickArchive
from clicksieve.session import session_settings
from tests.compare import assert_rows

HEADER = ",".join(CLICKS.columns) + "\r\n"
DAYS = {
    " 01/05/2026 23:59": dt.date(2026, 1, 5),
    "01/06/2026 0:00": dt.date(2026, 1, 6),
    "10/10/1582 9:00": dt.date(1582, 10, 10),
    "02/30/2026 9:00": None,
}
RECORDS = (
    "".join(f'7,{time}, Phöne ,,v\\,null,"a,\r\n""b""\r\n"\r\n' for time in DAYS) * 10
)
ROWS = [
    ("7", t, " Phöne ", None, "v\\", "null", 'a,\r\n"b"\r\n', DAYS[t]) for t in DAYS
] * 10


@pytest.fixture
def archive(spark, tmp_path, as_if_huge) -> ClickArchive:
    (tmp_path / "clicks.csv").write_bytes((HEADER + RECORDS).encode())
    return ClickArchive(spark, f"{tmp_path}/archive")


def test_archiving_split_file_is_lossless_and_idempotent(spark, archive, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "331"}):
        archive.add(f"{tmp_path}/clicks.csv")
    (tmp_path / "again.csv").write_bytes((HEADER + RECORDS).encode())
    (tmp_path / "other.csv").write_bytes((HEADER + ",,,,,,\r\n").encode())
    archive.add(f"{tmp_path}/again.csv")
    archive.add(f"{tmp_path}/other.csv")
    assert_rows(archive.read(), [*ROWS, (None,) * 8])


def test_read_day_prunes_other_partitions(archive, tmp_path):
    archive.add(f"{tmp_path}/clicks.csv", "first")
    # Add a corrupt file so that any scan of this partition fails.
    (
        tmp_path / "archive/delivery=first/event_date=2026-01-06/part-9.parquet"
    ).write_text("broken")
    for day in (dt.date(2026, 1, 5), None):
        assert_rows(archive.read_day(day), [row for row in ROWS if row[-1] == day])
    with pytest.raises(Exception, match="part-9.parquet"):
        archive.read().agg(F.max("id")).collect()


def test_missing_and_empty_files_raise_distinct_errors(archive, tmp_path):
    with pytest.raises(MissingInputError):
        archive.add(f"{tmp_path}/nowhere.csv")
    (tmp_path / "empty.csv").write_bytes(HEADER.encode())
    with pytest.raises(EmptyInputError):
        archive.add(f"{tmp_path}/empty.csv")
    assert_rows(archive.read(), [])
