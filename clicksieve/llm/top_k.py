"""Exact top-k inner product search using the three-phase uniform threshold (Cao and Wang, 2004).

The dimensions are split into m slices. For each query, every slice has a list of partial scores,
distributed across the tasks that hold the vectors. A vector's score is its sum over the lists.

1. Each task selects the top k of each local list as candidates. The k-th best score among all
   candidates is the *cutoff*, a lower bound on the true k-th score.
2. The cutoffs are broadcast. A vector can reach a cutoff only if it scores at least cutoff / m on
   some list, so collecting those entries is sufficient. They also give each score an upper bound.
3. The remaining entries are looked up for vectors whose upper bound can reach the current top k.

Vectors are never shuffled, and each task emits at most k rows per query, even with ties.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, desc, floor, lit, size, transform

from clicksieve.llm.arrays import from_lists, concat_ranges, offsets_to_row_indices
from clicksieve.llm.corpus import iter_bounded_blocks, read_table
from clicksieve.operators.dedup import top_per_key
from clicksieve.scratch import ensure_materialised, new_scratch_path
from clicksieve.sources.tables import FolderTable

# DuckDB SQL equivalent of `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

_ENTRY_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

# Keeping squared norms below this limit ensures that no score or bound overflows 64 bits.
_MAX_SQUARE = 2**60
_MIN_SCORE = -2 * _MAX_SQUARE
_TILE_SIZE = 1024


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and the integer `vector` floor(scale * x) for each valid `embedding`.

    Drops rows with a null id or vector, a null or non-finite component, or a norm so large that
    scores could overflow.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARE)
    )
    vector = transform(scaled, lambda x: floor(x)).alias("vector")
    return valid_df.select(col("vec_id").cast("bigint"), vector)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    num_slices: int = 2,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Return up to `k` best vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs are rows from `quantise_embeddings`. Ties are broken by the smaller id, and vectors
    with the same id as the query are skipped. Shorter vectors are zero-padded. Duplicate vectors
    are ranked separately, duplicate queries count once, and different queries with the same id
    share a ranking.

    Queries are broadcast in blocks of at most `block_bytes`, with two passes for each block.
    """
    if k < 1 or num_slices < 1:
        raise ValueError("k and the number of slices must be at least 1")
    spark = vectors.sparkSession
    vectors = ensure_materialised(vectors.select("vec_id", "vector"), "vectors")
    queries = queries.select("vec_id", "vector").distinct()
    results = FolderTable(spark, new_scratch_path(spark, "top-k"), _RESULT_SCHEMA)
    sort_order = [desc("score"), "vec_id"]
    for block_id, block in enumerate(
        iter_bounded_blocks(queries, 8 * size("vector") + 8, block_bytes)
    ):
        search = _BlockSearch(block, k, num_slices)
        candidates = vectors.mapInArrow(search.nominate, _ENTRY_SCHEMA)
        ranked = top_per_key(candidates, ["query"], sort_order, k, "rank")
        kth_best = ranked.filter(col("rank") == k).toArrow()
        cutoffs = np.full(len(block), _MIN_SCORE)
        cutoffs[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()

        resolved = vectors.mapInArrow(partial(search.resolve, cutoffs), _ENTRY_SCHEMA)
        ranked = top_per_key(resolved, ["query_id"], sort_order, k, "rank")
        results.append(
            ranked.select("query_id", "rank", "vec_id", "score"), f"block-{block_id}"
        )
    ranked = top_per_key(
        results.read().drop("rank"), ["query_id"], sort_order, k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five inner product matches for each embedding whose id is a multiple of 50."""
    vectors = quantise_embeddings(read_table(spark, sf_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors)


class _PartialScoreLists(NamedTuple):
    """Task-local partial score lists.

    `partials` is indexed by slice, query and vector. `queries` holds the query indices.
    """

    queries: np.ndarray
    ids: np.ndarray
    partials: np.ndarray
    is_own: np.ndarray


class _TopKTracker:
    """Tracks a task's top `k` exact scores per query and the resulting lower bounds (`floors`)."""

    def __init__(self, k: int, lower_bounds: np.ndarray):
        self._k, self.floors = k, lower_bounds.copy()
        self._entries = np.empty((3, 0), np.int64)

    def offer(
        self, lists: _PartialScoreLists, rows: np.ndarray, columns: np.ndarray
    ) -> None:
        """Sum the partial scores of the given query-vector pairs and merge them into the top k."""
        scores = lists.partials[:, rows, columns].sum(axis=0)
        candidates = np.stack([lists.queries[rows], lists.ids[columns], scores])
        entries = np.hstack(
            [self._entries, candidates[:, scores >= self.floors[candidates[0]]]]
        )
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        ranks = (
            np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0]) + 1
        )
        self._entries = entries[:, ranks <= self._k]
        self.floors[entries[0, ranks == self._k]] = entries[2, ranks == self._k]

    def rows(self, query_ids: np.ndarray) -> pa.RecordBatch:
        queries, ids, scores = self._entries
        columns = {
            "query": queries,
            "query_id": query_ids[queries],
            "vec_id": ids,
            "score": scores,
        }
        return pa.record_batch(columns)


class _BlockSearch:
    """Runs the executor-side search phases for one block of queries."""

    def __init__(self, queries: pa.Table, k: int, num_slices: int):
        self._k, self._slices = k, num_slices
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = queries["vector"].combine_chunks()

    def nominate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase 1: yield the best candidates among the top k vectors of each local list."""
        tracker = _TopKTracker(self._k, np.full(len(self._ids), _MIN_SCORE))
        for lists in self._local_lists(batches):
            count = min(self._k, len(lists.ids))
            indices = np.argpartition(
                np.where(lists.is_own, _MIN_SCORE, lists.partials), -count
            )
            is_candidate = np.zeros_like(lists.is_own)
            np.put_along_axis(
                is_candidate, np.hstack(indices[..., -count:]), True, axis=1
            )
            tracker.offer(lists, *np.nonzero(is_candidate & ~lists.is_own))
        yield tracker.rows(self._ids)

    def resolve(
        self, cutoffs: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Phases 2 and 3: yield the top k among the vectors that can reach each query's cutoff."""
        tracker = _TopKTracker(self._k, cutoffs)
        for lists in self._local_lists(batches):
            thresholds = -(-cutoffs[lists.queries] // self._slices)
            meets_threshold = lists.partials >= thresholds[:, None]
            rows, columns = np.nonzero(meets_threshold.any(axis=0) & ~lists.is_own)
            is_known = meets_threshold[:, rows, columns]
            is_complete = is_known.all(axis=0)
            tracker.offer(lists, rows[is_complete], columns[is_complete])

            upper_bounds = np.where(
                is_known, lists.partials[:, rows, columns], thresholds[rows] - 1
            )
            needs_lookup = ~is_complete & (
                upper_bounds.sum(axis=0) >= tracker.floors[lists.queries[rows]]
            )
            tracker.offer(lists, rows[needs_lookup], columns[needs_lookup])
        yield tracker.rows(self._ids)

    def _local_lists(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_PartialScoreLists]:
        for batch in batches:
            for query_start in range(0, len(self._ids), _TILE_SIZE):
                query_indices = np.arange(
                    query_start, min(query_start + _TILE_SIZE, len(self._ids))
                )
                queries = _to_matrix(
                    self._vectors[query_start : query_start + _TILE_SIZE]
                )
                for vector_start in range(0, len(batch), _TILE_SIZE):
                    tile = batch[vector_start : vector_start + _TILE_SIZE]
                    ids = tile["vec_id"].to_numpy()
                    vectors = _to_matrix(tile["vector"])
                    partials = _partial_scores(queries, vectors, self._slices)
                    yield _PartialScoreLists(
                        query_indices,
                        ids,
                        partials,
                        self._ids[query_indices, None] == ids,
                    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()), np.int64)
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
        values.to_numpy()
    )
    return matrix


def _partial_scores(
    queries: np.ndarray, vectors: np.ndarray, num_slices: int
) -> np.ndarray:
    width = min(queries.shape[1], vectors.shape[1])
    score_bound = (
        width * int(abs(queries).max(initial=0)) * int(abs(vectors).max(initial=0))
    )
    # Floating-point matrix products are much faster, and exact as long as all sums are below 2**53.
    dtype = np.float64 if score_bound < 2**53 else np.int64
    left, right = (
        np.array_split(m[:, :width].astype(dtype), num_slices, 1)
        for m in (queries, vectors)
    )
    return np.stack([(q @ v.T).astype(np.int64) for q, v in zip(left, right)])
