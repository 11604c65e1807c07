"""Compare top-k inner product search against a brute-force reference."""

import math
import random

import pytest

from clicksieve.llm.top_k import quantise_embeddings, top_inner_products
from tests.build import make_df
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import make_df_with_colliding_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in set(queries):
        candidates = (row for row in vectors if row[0] != query_id)
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("slices, block_bytes", [(2, 2**25), (5, 1_200)])
def test_handles_ties_duplicates_and_mismatched_dimensions(spark, slices, block_bytes):
    rng = random.Random(1)
    rows = [(n, tuple(rng.randint(-3, 3) for _ in range(6))) for n in range(5_000)]
    rows += [(5_000 + n, (3, 3, 3, 3, 3, 3)) for n in range(2_500)]
    rows += [
        (-300, ()),
        (-600, (-5,)),
        (-900, (2**28 + 1,) * 8),
        (-1, (2**28 + 3,) * 7),
        rows[300],
    ]
    vectors = make_df_with_colliding_columns(spark, VECTORS_SCHEMA, rows)
    result = top_inner_products(
        vectors.filter("vec_id % 300 = 0"), vectors, 5, slices, block_bytes
    )
    assert_rows(
        result, brute_force_top_k([row for row in rows if row[0] % 300 == 0], rows, 5)
    )


def test_fewer_than_k_vectors(spark):
    rows = [(0, (1, 2)), (1, (-4, -4)), (2, (0, 1))]
    vectors = make_df(spark, VECTORS_SCHEMA, rows)
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert_rows(top_inner_products(vectors, vectors), brute_force_top_k(rows, rows, 5))
    assert top_inner_products(empty_df, vectors).isEmpty()
    assert top_inner_products(vectors, empty_df).isEmpty()


def test_quantise_drops_invalid_embeddings(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 0.0],
        [3e38],
    ]
    rows = [*enumerate(invalid_embeddings), (None, [1.0]), (8, [0.5, -0.001]), (9, [])]
    assert collect_rows(
        quantise_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    ) == [(8, (128, -1)), (9, ())]
