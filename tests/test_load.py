"""End-to-end tests for the load from CSV files to production, using synthetic data."""

import datetime as dt
from pathlib import Path

import pytest

from clicksieve import cli
from clicksieve.datasets import CLICKS, ENRICHED_SCHEMA, ITEMS
from clicksieve.errors import EmptyInputError, MissingInputError, UnfinishedIngestError
from clicksieve.operators.messages import DELIMITED
from clicksieve.plans.load import Load
from clicksieve.plans.promotion import purge_staging
from clicksieve.sources.database import DatabaseTable
from clicksieve.streaming.sinks import read_stream_rejects
from tests.build import make_df, view
from tests.compare import assert_rows

HEADER = (
    "id,event_timestamp,device_type,session_id,visitor_id,item_id,redirection_source\n"
)
CLICK_FILE = HEADER + (
    '1,11/15/2025 9:11,Phone, s1,v1,a1,"Ad, ""Winter""\nsale"\n'
    '1,11/15/2025 9:11,Phone,S1 ,v1,A1,"Ad, ""Winter""\nsale"\n'
    "2,soon,,s2,v2,a2,Direct\n"
    "3,11/15/2025 9:12,Phone, Null ,v3,a1,Direct\n"
    "4,11/15/2025 9:13,Phone,s4,v4,unlisted,Direct\n"
)
ITEM_FILE = (
    "department_name,item_id,item_price,product_type\n"
    '"Pots, Pans",A1,2.5,t1\n'
    "Garden,a2,on request,t2\n"
    "Garden,,7,t3\n"
)
CLICKED_AT = dt.datetime(2025, 11, 15, 9, 11)
ENRICHED = [
    (
        "A1",
        "1",
        CLICKED_AT,
        "phone",
        "S1",
        "V1",
        'ad, "winter"\nsale',
        2.5,
        "T1",
        "pots, pans",
    ),
    ("A2", "2", None, None, "S2", "V2", "direct", None, "T2", "garden"),
]


@pytest.fixture
def files(tmp_path) -> tuple[str, str]:
    (tmp_path / "clicks.csv").write_text(CLICK_FILE)
    (tmp_path / "items.csv").write_text(ITEM_FILE)
    return f"{tmp_path}/clicks.csv", f"{tmp_path}/items.csv"


@pytest.fixture
def load(spark, folder, new_table) -> Load:
    production = new_table("production")
    production.replace(make_df(spark, ENRICHED_SCHEMA, [view("OLD", "I")]))
    return Load.under(
        spark, folder, staging=new_table("staging"), production=production
    )


def test_load_writes_valid_rows_to_production_and_stores_rejects(spark, load, files):
    assert load.run(*files, "first").passed
    assert_rows(load.production.read(), ENRICHED)
    assert_rows(read_stream_rejects(spark, CLICKS, load.folder).select("id"), [("3",)])
    assert_rows(
        read_stream_rejects(spark, ITEMS, load.folder),
        [(None, 7.0, "T3", "garden", True)],
    )


def test_null_visitor_id_blocks_promotion_until_purged(load, files, new_table):
    Path(files[0]).write_text(CLICK_FILE + "5,11/15/2025 9:14,Phone,s5,,a1,Direct\n")
    assert load.run(*files, "first").failed_checks == ["null"]
    assert_rows(load.production.read(), [view("OLD", "I")])

    purge_staging(load.staging, new_table("incomplete"), "purge")
    assert_rows(new_table("incomplete").read().select("id"), [("5",)])
    assert load.run(*files, "second").passed
    assert_rows(load.production.read(), ENRICHED)


def test_corrected_click_is_promoted_after_purge(spark, folder, files):
    incomplete_row = "5,11/15/2025 9:14,Phone,s5,,a1,Direct\n"
    command = ["load", "--folder", folder, "--clicks", files[0], "--items", files[1]]
    command += [
        "--timeout",
        "300",
        "--reject-path",
        f"{folder}/bad",
        "--reject-format",
        "json",
    ]
    Path(files[0]).write_text(CLICK_FILE + incomplete_row)
    assert cli.main([*command, "--run-name", "first"]) == cli.EXIT_QUALITY_CHECK_FAILED
    assert_rows(spark.read.json(f"{folder}/bad/click").select("id"), [("3",)])

    assert cli.main(["purge", "--folder", folder]) == 0
    Path(files[0]).write_text(
        HEADER + incomplete_row + incomplete_row.replace(",,", ",v5,") * 2
    )
    assert cli.main([*command, "--run-name", "second"]) == 0
    production_df = Load.under(spark, folder).production.read()
    assert_rows(production_df.select("visitor_id"), [("V1",), ("V2",), ("V5",)])


def test_timed_out_run_promotes_nothing_until_resumed(spark, folder, files):
    load = Load.under(spark, folder)
    load.staging.append(
        make_df(spark, ENRICHED_SCHEMA, [view("EARLIER", "I")]), "earlier"
    )
    with pytest.raises(UnfinishedIngestError):
        load.run(*files, "first", timeout=dt.timedelta(0))
    assert_rows(load.production.read(), [])
    assert load.run(*files, "first").passed
    assert_rows(load.production.read(), [*ENRICHED, view("EARLIER", "I")])


def test_recovery_corrects_only_purged_clicks_and_is_idempotent(spark, folder, files):
    Path(files[0]).write_text(
        HEADER + "1,soon,Phone,s1,v1,a1,Ad\n5,soon,Phone,s5,null,a1,Ad\n"
    )
    load = Load.under(spark, folder, encoding=DELIMITED)
    load.publish_files(*files, "first")
    messages = [("1,soon,Phone,s1,other,a1,Ad",), ("5,soon,Phone,s5,v5,a1,Ad",)]
    for _ in range(2):
        assert load.recover(make_df(spark, "value string", messages), "first").passed
        assert_rows(load.production.read().select("visitor_id"), [("V1",), ("V5",)])
        assert_rows(load.purged.read().select("id", "visitor_id"), [("5", "NULL")])


def test_repeated_purge_deletes_only_quarantined_rows(spark, new_table):
    staging = new_table("staging")
    quarantine = new_table("incomplete")
    for session in ("S1", "S2"):
        staging.append(
            make_df(spark, ENRICHED_SCHEMA, [view(session, "I", visitor=None)]), session
        )
        purge_staging(staging, quarantine, "purge")
    assert_rows(quarantine.read().select("session_id"), [("S1",)])
    assert_rows(staging.read().select("session_id"), [("S2",)])


def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    load, files, monkeypatch
):
    original_append = type(load.staging).append

    def append_then_fail(table, df, delivery):
        original_append(table, df, delivery)
        if table is load.staging:
            raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(type(load.staging), "append", append_then_fail)
        with pytest.raises(Exception, match="stopped"):
            load.run(*files, "first")
    assert load.run(*files, "first").passed
    assert_rows(load.production.read(), ENRICHED)
    assert_rows(load.totals(), [(5, 3, 1, 1, 2)])


def test_nothing_is_published_unless_both_inputs_are_valid(spark, folder, files):
    load = Load.under(spark, folder)
    with pytest.raises(MissingInputError):
        load.run(files[0], f"{folder}/nowhere.csv", "first")
    with pytest.raises(ValueError, match="Unknown columns"):
        load.run(files[1], files[1], "first")
    Path(files[0]).write_text(HEADER)
    with pytest.raises(EmptyInputError):
        load.run(*files, "first")
    assert_rows(load.published(), [])


def test_delimited_encoding_shifts_fields_after_null(spark, folder, files):
    load = Load.under(spark, folder, encoding=DELIMITED)
    load.publish_files(*files, "first")
    items_df = load.published().filter("dataset = 'item'")
    assert_rows(items_df.select("item_id"), [("A1",), ("a2",), ("7",)])


def test_cli_exit_code_reflects_load_result(spark, folder, files, database, tmp_path):
    (tmp_path / "jdbc.properties").write_text(
        "# for Derby\npushDownPredicate = false\n"
    )
    command = [
        "load",
        "--folder",
        folder,
        "--clicks",
        files[0],
        "--jdbc-url",
        database.url,
    ]
    command += ["--jdbc-properties", f"{tmp_path}/jdbc.properties"]
    assert cli.main([*command, "--items", f"{folder}/nowhere"]) == cli.EXIT_BAD_INPUT
    assert cli.main([*command, "--items", files[1], "--run-name", "first"]) == 0
    Path(files[0]).write_text(HEADER + ",,,s9,v9,a1,\n")
    assert (
        cli.main([*command, "--items", files[1], "--run-name", "second"])
        == cli.EXIT_QUALITY_CHECK_FAILED
    )
    assert_rows(DatabaseTable(database, "prod").read(), ENRICHED)


def test_cli_runs_job_by_name(spark, odd_shop, folder):
    output_path = f"{folder}/counts"
    command = [
        "job",
        "reports.checks.row_count_guard",
        "--data",
        odd_shop,
        "--output",
        output_path,
    ]
    assert cli.main(command) == 0
    assert spark.read.parquet(output_path).count() == 6
    with pytest.raises(SystemExit):
        cli.main(["job", "reports.nothing", "--data", odd_shop])
