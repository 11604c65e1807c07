"""Tests for data quality checks, table reconciliation and promotion to production."""

import pytest

from clicksieve.datasets import ENRICHED_SCHEMA
from clicksieve.errors import EmptyInputError
from clicksieve.operators.reconcile import compare_counts, diff_tables
from clicksieve.plans.promotion import promote, promote_snapshots
from clicksieve.sources.inputs import SCHEMAS
from clicksieve.sources.tables import FolderTable
from tests.build import day, make_df, view
from tests.compare import assert_rows

PRODUCTION_ROWS = [view("OLD", "I")]
SNAPSHOTS = {
    "sound": ([view("S", "I"), view("S", "J", visitor="Null", number=" ")], []),
    "empty": ([], ["emptiness"]),
    "blank visitor": ([view("S", "I", visitor="")], ["null"]),
    "repeated row": ([view("S", "I"), view("S", "I")], ["duplicate"]),
    "both": ([view(None, "I"), view(None, "I", price=2.0)], ["null", "duplicate"]),
}


def test_duplicates_are_ignored_only_in_set_comparison(spark):
    left = make_df(spark, "a string", [("x",), ("x",), (None,)])
    right = make_df(spark, "a string", [("x",), (None,)])
    assert_rows(diff_tables(left, right, as_sets=True), [])
    assert_rows(diff_tables(left, right), [("x", 2, 1)])
    assert_rows(compare_counts(left, right), [("a", 3, 2, 2, 1, False)])
    assert_rows(compare_counts(left, left), [("a", 3, 3, 2, 2, True)])


@pytest.mark.parametrize("case", SNAPSHOTS)
def test_only_valid_snapshot_replaces_production(spark, new_table, case):
    staged_rows, failed_checks = SNAPSHOTS[case]
    staging = new_table("staging")
    production = new_table("production")
    staging.replace(make_df(spark, ENRICHED_SCHEMA, staged_rows))
    production.replace(make_df(spark, ENRICHED_SCHEMA, PRODUCTION_ROWS))
    assert promote(staging, production).failed_checks == failed_checks
    assert_rows(production.read(), PRODUCTION_ROWS if failed_checks else staged_rows)


def test_validates_each_snapshot_and_promotes_latest_valid(spark, folder):
    snapshots = [[view("A", "I")], [view("B", "I")], [view("C", "I")] * 2]
    staged_rows = [
        (*row, day(offset)) for offset, rows in enumerate(snapshots) for row in rows
    ]
    staging = FolderTable(spark, f"{folder}/staging", SCHEMAS["staged_clicks"])
    production = FolderTable(spark, f"{folder}/production")
    with pytest.raises(EmptyInputError):
        promote_snapshots(staging, production)

    staging.replace(make_df(spark, SCHEMAS["staged_clicks"], staged_rows))
    results = promote_snapshots(staging, production)
    assert [results[day(offset)].passed for offset in range(3)] == [True, True, False]
    assert_rows(production.read(), snapshots[1])
