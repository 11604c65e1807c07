"""Tests for recommending low-ranked items and the shuffles needed to find them."""

import re

from clicksieve.datasets import ENRICHED_SCHEMA
from clicksieve.models.recommend import recommend
from tests.build import make_df, view
from tests.compare import assert_rows, get_physical_plan


def test_candidates_are_shuffled_once_before_weighting(spark):
    seen = {"V0": range(70), "V1": range(63), "V2": range(31), "V3": range(1)}
    views = [
        view(visitor, f"I{item:02}", visitor=visitor)
        for visitor in seen
        for item in seen[visitor]
    ]
    recommendations = recommend(
        make_df(spark, ENRICHED_SCHEMA, views), top=2, shop_weight=0.5
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), ", get_physical_plan(recommendations)
    )
    assert [re.sub(r"#\d+", "", keys) for keys in shuffles] == ["visitor_id"]
    assert_rows(
        recommendations.drop("score"),
        [
            (visitor, n + 1, f"I{len(seen[visitor]) + n:02}")
            for visitor in ("V1", "V2", "V3")
            for n in (0, 1)
        ],
    )
