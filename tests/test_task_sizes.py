"""Test that partition counts scale with input size to keep per-task memory usage constant."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from clicksieve.analytics.affinity import approx_similar_items
from clicksieve.analytics.sessions import session_summaries
from clicksieve.analytics.traffic import traffic_by_day_device_source
from clicksieve.analytics.visitors import visits_by_inactivity
from clicksieve.operators.skew import get_shuffle_partitions
from clicksieve.plans.steps import distinct_click_rows
from clicksieve.reports.profiling import profile_raw_columns
from clicksieve.sources.inputs import SCHEMAS
from clicksieve.sources.replay import Replay
from tests import build
from tests.compare import assert_rows, get_physical_plan, collect_rows

PARTS, PART_BYTES = 8, 4 * 2**20


@pytest.fixture(scope="module")
def bulky_shop(tmp_path_factory) -> str:
    """Write large input files with few rows, padded with a column that no job reads."""
    folder = tmp_path_factory.mktemp("bulky-shop")
    keys = [(f"S{n}", item) for n in range(PARTS) for item in "AB"]
    tables = {
        "click_log": [(*build.click(1, *key), build.day(0)) for key in keys * 2],
        "item_catalog": [(item, "1", "T", "d", build.day(0)) for item in "AB"],
        "prod_clicks": [build.view(*key) for key in keys],
    }
    for name, rows in tables.items():
        padding = bytes(PARTS * PART_BYTES // len(rows))
        table = build.make_arrow_table(
            f"{SCHEMAS[name]}, pad binary", [(*row, padding) for row in rows]
        )
        path = folder / f"{name}.parquet"
        pq.write_table(
            table, path, row_group_size=1, compression="none", use_dictionary=False
        )
    return str(folder)


def get_max_shuffle_partitions(df: DataFrame) -> int:
    return max(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(df)
            ),
        )
    )


def test_traffic_cube_partitions_scale_with_input_size(spark, bulky_shop):
    cube = traffic_by_day_device_source(spark, bulky_shop)
    assert get_max_shuffle_partitions(cube) >= PARTS > get_shuffle_partitions(cube)
    assert_rows(
        cube.select("views", "sessions", "visitors"), [(2 * PARTS, PARTS, 1)] * 8
    )
    assert sorted(collect_rows(cube.select("rolled_up"))) == list(zip(range(8)))


def test_session_summary_partitions_scale_with_input_size(spark, bulky_shop):
    sessions = session_summaries(spark, bulky_shop)
    assert get_max_shuffle_partitions(sessions) >= PARTS
    summary = (build.START, build.START, 2, 2, "A", "B")
    assert_rows(sessions, [(f"S{n}", *summary) for n in range(PARTS)])


def test_item_similarity_partitions_scale_with_input_size(spark, bulky_shop):
    pairs = approx_similar_items(spark, bulky_shop)
    assert (
        get_shuffle_partitions(pairs) >= PARTS > get_shuffle_partitions(spark.range(1))
    )
    assert_rows(pairs, [("A", "B", 1.0)])


def test_column_profile_partitions_scale_with_input_size(spark, bulky_shop):
    profile = profile_raw_columns(spark, bulky_shop)
    assert get_max_shuffle_partitions(profile) >= PARTS
    assert (
        "click",
        "session_id",
        4 * PARTS,
        0,
        0,
        0,
        PARTS,
        PARTS,
        2,
        "S0",
        4,
    ) in collect_rows(profile)


def test_distinct_click_partitions_scale_with_input_size(spark, bulky_shop):
    clicks = distinct_click_rows(spark, bulky_shop)
    assert get_max_shuffle_partitions(clicks) >= PARTS
    assert_rows(
        clicks, [build.click(1, f"S{n}", item) for n in range(PARTS) for item in "AB"]
    )


def test_visit_partitions_scale_with_input_size(spark, bulky_shop):
    visits = visits_by_inactivity(spark, bulky_shop)
    assert get_max_shuffle_partitions(visits) >= PARTS
    assert_rows(visits, [("V1", 1, build.START, build.START, 1)])


def test_replay_uses_concurrent_file_writers_to_avoid_sorting(spark, monkeypatch):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def record_limit_and_write(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    days = [build.day(offset) for offset in range(3)]
    Replay(build.make_df(spark, "day date", list(zip(days))), "day", days[1:])
    assert min(writer_limits) > len(days)
    assert spark.conf.get(config_key) == "0"
