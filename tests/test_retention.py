"""Tests for erasing inactive visitors. All visitor data is synthetic."""

from dataclasses import replace
from unittest import mock

import pytest

from clicksieve.plans.retention import erase_visitors
from clicksieve.sources.tables import FolderTable
from tests.build import time_at, day, make_df
from tests.compare import assert_rows

CUTOFF = day(10)
TIME_COLUMN_SCHEMAS = {
    "raw": "file_date date",
    "staging": "load_date date",
    "prod": "event_timestamp timestamp",
}
ERASED = {
    "raw": [(" old ", day(0))] * 30 + [("Gone", day(9))],
    "staging": [("OLD", day(9))],
    "prod": [("OLD", time_at(days=10, minutes=-1)), ("GONE", None)],
}
RETAINED = {
    "raw": [("back", day(0))] * 2
    + [(None, day(0))] * 30
    + [(" ", day(0)), ("(null)", day(0))],
    "staging": [("BACK", day(1)), ("\tOLD", day(10))],
    "prod": [("BACK", time_at(days=10)), ("UNTIMED", None)],
}


@pytest.fixture
def tables(spark, folder) -> list[FolderTable]:
    folder_tables = [
        FolderTable(spark, f"{folder}/{name}") for name in TIME_COLUMN_SCHEMAS
    ]
    for table, name in zip(folder_tables, TIME_COLUMN_SCHEMAS):
        table.replace(
            make_df(
                spark,
                f"visitor_id string, {TIME_COLUMN_SCHEMAS[name]}",
                ERASED[name] + RETAINED[name],
            )
        )
    return folder_tables


def assert_files_contain_only_retained_rows(tables):
    for table, retained_rows in zip(tables, RETAINED.values()):
        assert_rows(replace(table).read(), retained_rows)
        assert_rows(
            table.spark.read.parquet(table.path, recursiveFileLookup=True),
            retained_rows,
        )


def test_erasure_purges_all_versions_and_rerun_is_noop(tables, as_if_huge):
    assert erase_visitors(*tables, CUTOFF) == []
    assert_files_contain_only_retained_rows(tables)
    live_folders = [table.live_folders() for table in tables]
    assert erase_visitors(*tables, CUTOFF) == []
    assert [table.live_folders() for table in tables] == live_folders


@pytest.mark.parametrize("stopped_at", range(3))
def test_interrupted_erasure_completes_on_retry(tables, stopped_at):
    with mock.patch.object(
        tables[stopped_at], "replace", side_effect=OSError("stopped")
    ):
        with pytest.raises(OSError, match="stopped"):
            erase_visitors(*tables, CUTOFF)
    assert erase_visitors(*tables, CUTOFF) == []
    assert_files_contain_only_retained_rows(tables)


def test_versions_from_previous_runs_are_reported_but_not_modified(spark, tables):
    previous_versions = [table.live_folders()[0] for table in tables]
    assert erase_visitors(*map(replace, tables), CUTOFF) == sorted(previous_versions)
    assert_rows(tables[0].read(), RETAINED["raw"])
    assert_rows(
        spark.read.parquet(previous_versions[0]), ERASED["raw"] + RETAINED["raw"]
    )
    with pytest.raises(ValueError, match="in place"):
        erase_visitors(
            replace(tables[0], initial=tables[0].read()), *tables[1:], CUTOFF
        )
