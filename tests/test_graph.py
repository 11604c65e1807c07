"""Test graph algorithms against Python reference implementations and graphs of known structure."""

import itertools
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from clicksieve.analytics.navigation import item_communities, rank_items_by_navigation
from clicksieve.operators import graph
from clicksieve.operators.graph import (
    to_undirected,
    communities,
    component_roots,
    page_rank,
)
from clicksieve.scratch import materialize
from tests.build import make_df
from tests.compare import assert_rows, get_physical_plan, collect_rows, fetch_sql_rows

EDGES_SCHEMA = "source int, target int, weight bigint"
TRANSITIONS_SQL = """
    SELECT item_id, lead(item_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, item_id)
    FROM production WHERE event_timestamp IS NOT NULL
"""


def solve_page_rank(nodes: list, edges: list[tuple]) -> dict:
    """Compute exact PageRank scores by solving the linear system for the stationary distribution."""
    num_nodes = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transition_matrix[node_index[source], node_index[target]] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(nodes, scores))


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1050, leaf) for leaf in range(1000, 1100)]
    edges = [*itertools.pairwise(chain), *star, *star, (2000, 2000)]
    assert_rows(
        component_roots(make_df(spark, "source int, target int", edges)),
        [(node, 0) for node in range(1, 300)]
        + [(node, 1000) for node in range(1001, 1100)],
    )


def test_page_rank_handles_rank_sinks_self_loops_and_dangling_and_isolated_nodes(spark):
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 3),
        (2, 3, 1),
        (4, 4, 2),
        (4, 2, 1),
        (6, 7, 1),
        (7, 6, 1),
    ]
    nodes_df = make_df(spark, "node int", [(node,) for node in range(8)])
    scores = dict(
        collect_rows(page_rank(nodes_df, make_df(spark, EDGES_SCHEMA, edges)))
    )
    assert scores == pytest.approx(solve_page_rank(list(range(8)), edges), rel=1e-6)


def test_page_rank_handles_empty_graph(spark):
    assert_rows(
        page_rank(make_df(spark, "node int", []), make_df(spark, EDGES_SCHEMA, [])), []
    )


def test_item_ranks_match_exact_page_rank(spark, shop):
    transitions = fetch_sql_rows(shop, TRANSITIONS_SQL)
    edges = [
        (source, target, 1) for source, target in transitions if target is not None
    ]
    expected = solve_page_rank(sorted({source for source, _ in transitions}), edges)
    assert dict(collect_rows(rank_items_by_navigation(spark, shop))) == pytest.approx(
        expected, rel=1e-5
    )


def test_communities_recover_planted_cliques(spark, as_if_huge):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    clique_edges = [
        (a, b, 5) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    ring = [(clique[0], (clique[0] + 7) % 30, 1) for clique in cliques]
    labels = dict(
        collect_rows(
            communities(
                to_undirected(make_df(spark, EDGES_SCHEMA, clique_edges + ring))
            )
        )
    )
    assert [len({labels[node] for node in clique}) for clique in cliques] == [1] * 5
    assert len(set(labels.values())) == 5


def test_communities_converge_only_when_modularity_gain_is_within_tolerance(spark):
    num_nodes = 600
    ring = [(node, (node + 1) % num_nodes, 1) for node in range(num_nodes)]
    labels = dict(
        collect_rows(
            communities(
                to_undirected(make_df(spark, EDGES_SCHEMA, ring)), tolerance=0.01
            )
        )
    )
    community_sizes = Counter(labels.values())
    gains = Counter()
    for a, b in ((labels[a], labels[b]) for a, b, _ in ring if labels[a] != labels[b]):
        gain = (
            1 / num_nodes - 2 * community_sizes[a] * community_sizes[b] / num_nodes**2
        )
        gains |= Counter({a: gain, b: gain})
    assert gains.total() <= 0.01


def test_page_rank_does_not_modify_session_settings(spark):
    nodes_df = make_df(spark, "node int", [(0,), (1,)])
    edges_df = make_df(spark, EDGES_SCHEMA, [(0, 1, 1)])
    with mock.patch.object(spark.conf, "set", side_effect=AssertionError):
        assert page_rank(nodes_df, edges_df).sparkSession is spark


def test_item_communities_improve_modularity_and_correlate_with_departments(
    spark, small_shop
):
    items_pdf = item_communities(spark, small_shop).toPandas()
    all_items = fetch_sql_rows(small_shop, "SELECT DISTINCT item_id FROM production")
    assert sorted(items_pdf.item_id) == sorted(item for (item,) in all_items)
    members = items_pdf.groupby("community_id").item_id
    assert (members.transform("min") == items_pdf.community_id).all()
    assert (members.transform("size") == items_pdf.community_size).all()

    def compute_modularity(labels: dict) -> float:
        edges = [
            (labels[a], labels[b])
            for a, b in fetch_sql_rows(small_shop, TRANSITIONS_SQL)
            if b is not None
        ]
        degrees = Counter(itertools.chain.from_iterable(edges))
        expected_fraction = sum(
            (degree / (2 * len(edges))) ** 2 for degree in degrees.values()
        )
        return sum(a == b for a, b in edges) / len(edges) - expected_fraction

    by_item = items_pdf.set_index("item_id").to_dict()
    assert compute_modularity(by_item["community_id"]) > compute_modularity(
        by_item["department_name"]
    )
    top_department_share = items_pdf.department_name.value_counts(normalize=True).max()
    assert (
        items_pdf.department_name == items_pdf.main_department
    ).mean() > 3 * top_department_share


def test_community_iterations_use_cached_integer_edges_without_sort_merge_join(
    spark, monkeypatch
):
    iterations = []

    def materialize_spy(df, label):
        if label == "labels":
            iterations.append((dict(df.dtypes)["community"], get_physical_plan(df)))
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges_df = make_df(
        spark, "source string, target string, weight long", [(*"ab", 1), (*"cd", 1)]
    )
    labels = dict(collect_rows(communities(to_undirected(edges_df))))
    assert labels["a"] == labels["b"] in "ab" and labels["c"] == labels["d"] in "cd"
    assert {dtype for dtype, _ in iterations} == {"bigint"}
    assert all(
        "InMemoryTableScan" in plan and "SortMergeJoin" not in plan
        for _, plan in iterations
    )
