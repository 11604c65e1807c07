"""Test item embeddings against a dense NumPy reference and check their shuffle count."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, signum, xxhash64

from clicksieve.models import embeddings
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import SCHEMAS
from tests.build import click, day, make_df
from tests.compare import get_physical_plan, collect_rows


def test_embeddings_match_dense_reference_and_shuffle_only_hub_sums(
    spark, as_if_huge, monkeypatch
):
    num_items, num_dims, plans = 20, 4, []
    edges = [(0, item) for item in range(1, num_items)] + [
        (n, n + 1) for n in range(1, num_items - 1)
    ]
    clicks = [
        click(n, f"S{edge}", f"I{item}")
        for edge in edges
        for n, item in enumerate(edge)
    ]
    duplicated_clicks = clicks * 2 + clicks[:1] * 99
    clicks_df = make_df(
        spark, SCHEMAS["click_log"], [(*row, day(0)) for row in duplicated_clicks]
    )

    def materialize_spy(df, label):
        if label == "vectors":
            plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(embeddings, "materialize", materialize_spy)
    actual = dict(
        collect_rows(embeddings.embed_items(clicks_df, num_dims, steps=2).drop("moves"))
    )
    shuffle_pattern = r"Exchange hashpartitioning\(block#\d+, source"
    assert [len(re.findall(shuffle_pattern, plan)) for plan in plans] == [1, 1]

    weights = np.zeros((num_items, num_items))
    weights[tuple(zip(*edges))] = 1
    propagation_matrix = (weights + weights.T) / np.sqrt(
        (weights + weights.T).sum(axis=0)
    )
    propagation_matrix += np.diag(0.5 * np.linalg.norm(propagation_matrix, axis=1))
    items_df = make_df(
        spark, "item string", [(f"I{item}",) for item in range(num_items)]
    )
    signs = (signum(xxhash64("item", lit(dim))) for dim in range(num_dims))
    vectors = np.array(collect_rows(items_df.select(*signs)))
    for _ in range(2):
        vectors = propagation_matrix @ vectors
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.array([actual[f"I{item}"] for item in range(num_items)]) == pytest.approx(
        vectors, abs=1e-6
    )
