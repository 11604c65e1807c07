"""Test that folder and database tables provide the same read and write guarantees."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from clicksieve.datasets import ENRICHED_SCHEMA
from clicksieve.errors import EmptyInputError, IncompleteWriteError, MissingInputError
from clicksieve.session import session_settings
from clicksieve.sources import filesystem, tables
from clicksieve.sources.database import URL_SETTING, Database, DatabaseTable
from clicksieve.sources.tables import FolderTable, MergedTable
from tests.build import time_at, make_failing_df, make_df, view
from tests.compare import assert_rows

EDGE_CASE_VIEWS = [
    view("S", " é ", time_at(microseconds=1), price=0.1, kind="", department=None),
    view("S", "x" * 40_000, None, price=None, kind="文具\n", department="'\""),
    view("T", "I", time_at(days=400), price=-3e38),
]


def make_numbers_df(spark, *values):
    return make_df(spark, "n bigint", [(value,) for value in values])


def test_replace_overwrites_table_and_round_trips_values(spark, new_table):
    table = new_table("t")
    df = make_df(spark, ENRICHED_SCHEMA, EDGE_CASE_VIEWS)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(make_numbers_df(spark, 1))
    table.replace(df)
    assert table.read().dtypes == df.dtypes
    assert table.read().exceptAll(df).isEmpty() and table.read().count() == 3


def test_append_is_idempotent_per_batch(spark, new_table):
    new_table("t").append(make_numbers_df(spark, 1, 1), "first")
    new_table("t").append(make_numbers_df(spark), "empty")
    new_table("t").append(make_numbers_df(spark, 2), "second")
    new_table("t").append(make_numbers_df(spark, 9), "first")
    assert_rows(new_table("t").read(), [(1,), (1,), (2,)])


def test_failed_write_raises_leaves_table_unchanged_and_can_be_retried(
    spark, new_table
):
    table = new_table("t")
    table.replace(make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="broken"):
        table.replace(make_failing_df(make_numbers_df(spark, 2)))
    with pytest.raises(Exception, match="broken"):
        table.append(make_failing_df(make_numbers_df(spark, 3)), "late")
    assert_rows(table.read(), [(1,)])
    table.append(make_numbers_df(spark, 3), "late")
    assert_rows(table.read(), [(1,), (3,)])


def test_snapshot_is_isolated_from_later_writes(spark, new_table):
    table = new_table("t")
    table.replace(make_numbers_df(spark, 1))
    snapshot = table.snapshot()
    table.append(make_numbers_df(spark, 2), "more")
    table.replace(make_numbers_df(spark, 3))
    assert_rows(snapshot, [(1,)])


@pytest.mark.parametrize("name", ["", "../up", "a.b", "x'y"])
def test_append_rejects_unsafe_batch_ids(spark, new_table, name):
    with pytest.raises(ValueError):
        new_table("t").append(make_numbers_df(spark, 1), name)


def test_folder_table_reads_initial_rows_until_replaced(spark, folder):
    table = FolderTable(spark, folder, initial=make_numbers_df(spark, 1))
    table.append(make_numbers_df(spark, 2), "more")
    assert_rows(table.read(), [(1,), (2,)])
    table.replace(make_numbers_df(spark, 3))
    assert_rows(table.read(), [(3,)])


def test_folder_table_ignores_uncommitted_files(spark, folder):
    table = FolderTable(spark, folder, "n bigint")
    table.append(make_numbers_df(spark, 1), "only")
    next(Path(folder).glob("*/*/_SUCCESS")).unlink()
    assert_rows(table.read(), [])
    table.append(make_numbers_df(spark, 1), "only")
    assert_rows(table.read(), [(1,)])


def test_upserts_replace_matching_keys_for_all_readers(spark, new_table, monkeypatch):
    monkeypatch.setattr(tables, "_MERGED_UPSERTS", 2)
    schema, expected = "value int, key bigint", {0: 0, 1: 0, 2: 0}
    new_table("t").replace(make_df(spark, schema, [(0, key) for key in expected]))
    for value, keys in enumerate([(1, 3), (3, 4), (0,)], 1):
        new_table("t").upsert(
            make_df(spark, schema, [(value, key) for key in keys]), ["key"]
        )
        expected |= dict.fromkeys(keys, value)
        assert_rows(new_table("t").read(), zip(expected.values(), expected))
    new_table("t").append(make_df(spark, schema, [(9, 0)]), "more")
    assert_rows(new_table("t").read(), [*zip(expected.values(), expected), (9, 0)])


def test_directory_listings_do_not_grow_with_batch_count(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "_MERGED_APPENDS", 3)
    table = FolderTable(spark, folder, initial=make_numbers_df(spark, -1))
    listed_dirs = []
    for value in range(21):
        with mock.patch.object(
            filesystem, "matching", wraps=filesystem.matching
        ) as mock_matching:
            table.append(make_numbers_df(spark, value), f"add-{value}")
            table.read()
        listed_dirs.append(
            {call.args[1].split("/")[-3] for call in mock_matching.call_args_list}
        )
    assert all(name.isdigit() for names in listed_dirs for name in names)
    assert (
        len(listed_dirs[20]) == len(listed_dirs[2]) and len(table.live_folders()) <= 5
    )

    reopened = FolderTable(spark, folder, initial=make_numbers_df(spark, -1))
    reopened.append(make_numbers_df(spark, 99), "add-1")
    assert_rows(reopened.read(), zip(range(-1, 21)))
    assert_rows(reopened.read_delivery("add-1"), [(1,)])


def test_merged_table_compacts_without_changing_its_rows(spark, folder):
    backing_table = FolderTable(spark, folder)
    merged_table = MergedTable(
        backing_table, lambda df: df.agg(F.sum("n").alias("n")), compact_after=2
    )
    for value in (1, 2, 4, 8, 2, 16):
        merged_table.upsert(make_numbers_df(spark, value), f"add-{value}")
        assert len(backing_table.live_folders()) <= 2
    assert_rows(merged_table.read(), [(31,)])


def test_database_distinguishes_missing_and_empty_tables(spark, database):
    table = DatabaseTable(database, "shop.t")
    with pytest.raises(MissingInputError):
        table.read_required()
    table.replace(make_numbers_df(spark, 1))
    table.replace(make_numbers_df(spark))
    with pytest.raises(EmptyInputError):
        table.read_required()


def test_unreachable_database_is_not_treated_as_missing_table(spark):
    table = DatabaseTable(
        Database(spark, "jdbc:derby:memory:never_created"), "t", schema="n int"
    )
    with pytest.raises(Exception, match="not found"):
        table.read()


def test_partitioned_jdbc_read_includes_null_partition_values(spark, database):
    table = DatabaseTable(database, "t", split_by="event_timestamp")
    table.replace(make_df(spark, ENRICHED_SCHEMA, EDGE_CASE_VIEWS))
    assert table.read().rdd.getNumPartitions() == 2
    assert table.read().count() == 3


@pytest.mark.parametrize("kind", ["timestamp", "date", "bigint", "double"])
def test_outliers_do_not_skew_jdbc_partitions(spark, database, kind):
    timestamps = [time_at(hours=hour) for hour in range(2_000)] + [
        time_at(days=-9_000),
        time_at(days=4_000),
        None,
    ]
    table = DatabaseTable(database, "t", split_by="v")
    table.replace(
        make_df(spark, "v timestamp", zip(timestamps)).select(col("v").cast(kind))
    )
    partition_sizes_df = (
        table.read().select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_sizes_df.collect()]
    assert len(sizes) == database.connections and sum(sizes) == len(timestamps)
    assert max(sizes) < 1.5 * len(timestamps) / database.connections


def test_append_does_not_copy_rows_within_database(spark, database):
    with mock.patch.object(
        Database, "execute", autospec=True, side_effect=Database.execute
    ) as mock_execute:
        DatabaseTable(database, "t").append(make_numbers_df(spark, 1, 2), "d")
    assert not any(
        "SELECT" in sql for call in mock_execute.call_args_list for sql in call.args[1:]
    )


@pytest.mark.parametrize("spoilt_loads", [1, 99])
def test_duplicates_from_task_retries_are_never_committed(
    spark, database, monkeypatch, spoilt_loads
):
    table = DatabaseTable(database, "t")
    table.replace(make_numbers_df(spark, 0))
    original_write = DatabaseTable._write
    write_targets = []

    def write_with_duplicates(self, df, name):
        write_targets.append(name)
        original_write(
            self,
            df.union(df.limit(1)) if len(write_targets) <= spoilt_loads else df,
            name,
        )

    monkeypatch.setattr(DatabaseTable, "_write", write_with_duplicates)
    if spoilt_loads == 1:
        table.append(make_numbers_df(spark, 1, 2), "d")
        assert_rows(table.read(), [(0,), (1,), (2,)])
    else:
        with pytest.raises(IncompleteWriteError):
            table.append(make_numbers_df(spark, 1, 2), "d")
        assert_rows(table.read(), [(0,)])
        with pytest.raises(IncompleteWriteError):
            table.replace(make_numbers_df(spark, 1, 2))
    assert database.first_row("SELECT COUNT(*) FROM t") == [str(table.read().count())]
    assert not any(map(database.has_table, set(write_targets) - {"t"}))


def test_database_uses_session_url_and_rejects_unsafe_table_names(spark, database):
    with session_settings(spark, {URL_SETTING: database.url}):
        assert Database.from_session(spark).url == database.url
    with pytest.raises(ValueError):
        DatabaseTable(database, "t; DROP TABLE u")
