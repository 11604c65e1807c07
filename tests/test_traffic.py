"""Edge case tests for traffic dashboard metrics."""

from clicksieve.analytics.traffic import build_traffic_cube
from clicksieve.datasets import ENRICHED_SCHEMA
from tests.build import make_df
from tests.compare import assert_rows


def test_traffic_cube_returns_grand_total_for_empty_input(spark):
    assert_rows(
        build_traffic_cube(make_df(spark, ENRICHED_SCHEMA, [])),
        [(7, None, None, None, 0, 0, 0)],
    )
