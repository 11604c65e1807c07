"""An exact Jaccard self-join of documents on their word shingles.

Identical texts are deduplicated first. Filters with no false negatives then assign candidates to
tasks, where a T-occurrence search over their posting lists finds the similar pairs:

1. A text with too many shingles that occur in no other text cannot reach the threshold. Counting
   these unique shingles within one hash range prunes most of the corpus.
2. Each remaining *candidate* has all its shingles sorted by ascending document frequency. Similar
   texts must share a leading shingle (prefix filtering), so boilerplate generates no pairs.
3. The smallest node id in a shingle's posting list is its *blocking key*. A text is assigned to
   the blocks of its prefix shingles. These are few, since near-duplicates share posting lists.
4. A block too large for one task is split into tiles, and each task searches one or two tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clicksieve.functions.ordering import ascending_nulls_last
from clicksieve.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    from_lists,
    to_list_array,
    to_struct_array,
)
from clicksieve.llm.corpus import read_table, text_bytes, unpack_row, pack_row
from clicksieve.llm.divide_skip import InvertedIndex
from clicksieve.llm.words import Words, map_texts, shingles
from clicksieve.operators.dedup import keep_first
from clicksieve.operators.graph import component_roots
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.skew import estimate_task_count
from clicksieve.scratch import Store, materialize, ensure_materialised, working_tables

# DuckDB SQL equivalent of `near_duplicate_components`.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.doc_id, reached.other FROM reached JOIN links ON links.other = reached.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE doc_id = documents.doc_id) AS component_id
FROM documents
"""

# Per-text overhead, in shingles, that limits how many very short texts fit in one tile.
_TEXT_WEIGHT = 64


def with_components(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, tile_shingles: int = 2**17
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the connected component.

    A document's shingles are its distinct n-grams of `width` words, ASCII-lowercased and compared
    by 64-bit hash; a shorter text yields one shingle. Two documents are connected if their Jaccard
    similarity is at least `threshold`. Null and blank texts have no shingles and match nothing.
    All rows are preserved, including duplicates. Rows with a null id are matched like any other,
    and rows that share an id are matched only by text. A component whose ids are all null has a
    null `component_id`.

    Args:
        tile_shingles: Target mean tile size, in shingles. Does not affect the result.
    """
    docs = ensure_materialised(docs, "documents")
    components = _classes(docs, threshold, width, tile_shingles)
    joined = join_lookup(docs.select(pack_row(), _digest()), components, ["digest"])
    component_id = when(col("size") > 0, col("component_id")).otherwise(
        col("row.doc_id")
    )
    return unpack_row(joined, n_shingles=col("size"), component_id=component_id)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, tile_shingles: int = 2**17
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component; see `with_components`.

    Ties are broken arbitrarily. Null and blank texts are deduplicated only by id and text.
    """
    docs = ensure_materialised(docs, "documents")
    representatives = _classes(docs, threshold, width, tile_shingles).filter("is_first")
    # Joining on the id too avoids skew on hot texts. Wrapping it in an array makes it null-safe.
    join_keys = ["digest", "id"]
    representatives = representatives.select(
        "digest", array("component_id").alias("id"), "is_first"
    )
    keyed = docs.select(pack_row(), _digest(), array("doc_id").alias("id"))
    flagged = keyed.dropDuplicates(join_keys).join(representatives, join_keys, "left")
    is_blank = ~coalesce("row.text", lit("")).rlike(r"[^\x20\x09-\x0D]")
    return unpack_row(flagged.filter(col("is_first") | is_blank))


def similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, tile_shingles: int = 2**17
) -> DataFrame:
    """Return each similar pair of distinct texts once, as `doc_id`, `other_id` and `similarity`.

    Each text is identified by its smallest id; matching otherwise follows `with_components`.
    Unlike the components, this output is quadratic in the size of a near-duplicate cluster.
    """
    with working_tables(docs.sparkSession, "jaccard") as store:
        join = _SimilarityJoin(
            ensure_materialised(docs, "documents"),
            threshold,
            width,
            tile_shingles,
            store,
        )
        pairs = join.links()
        for side in ("one", "other"):
            ids = join.texts.select(
                col("node").alias(side), col("doc_id").alias(f"{side}_id")
            )
            pairs = join_lookup(store(pairs), ids, [side])
        ids = array_sort(array("one_id", "other_id"))
        doc_pairs = pairs.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )
        return materialize(doc_pairs, "pairs")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shingle count and near-duplicate component of every stored document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_components(docs).drop("text")


def _digest() -> Column:
    return unhex(md5(text_bytes())).alias("digest")


def _classes(
    docs: DataFrame, threshold: float, width: int, tile_shingles: int
) -> DataFrame:
    """Return the `size`, `component_id` and representative flag `is_first` per text `digest`."""
    with working_tables(docs.sparkSession, "jaccard") as store:
        join = _SimilarityJoin(docs, threshold, width, tile_shingles, store)
        roots = component_roots(join.spanning_edges())
        texts = join.texts.drop("shingles").join(roots, "node", "left")
        texts = store(texts.withColumn("root", coalesce("root", "node")))
        representatives = keep_first(
            texts, ["root"], ascending_nulls_last("doc_id", "digest")
        ).select(
            "root", col("doc_id").alias("component_id"), col("node").alias("first")
        )
        components = join_lookup(texts, representatives, ["root"]).select(
            "digest",
            "size",
            "component_id",
            (col("node") == col("first")).alias("is_first"),
        )
        return materialize(components, "classes")


class _SimilarityJoin:
    """Builds and holds the intermediate tables of one similarity join.

    Attributes:
        texts: Each distinct text's `node` id, `digest`, smallest `doc_id` and shingle set `size`.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        width: int,
        tile_shingles: int,
        store: Store,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError("The threshold must be in (0, 1] and the width at least 1")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._width = width
        self._tile_shingles = tile_shingles
        self._store = store
        numerator, denominator = self._threshold.as_integer_ratio()
        self._needed = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )

        docs = docs.select("doc_id", "text", _digest())
        # The hash range covers a third more of a text's shingles than a match may be missing.
        self.texts = self._distinct_texts(docs, min(1.0, (1 - threshold) * 4 / 3))
        self._sets = self._suspect_sets(docs)
        self._members = self._tiled(store(self._blocks()), at_least=2)

    def links(self) -> DataFrame:
        """Return all similar node pairs, with `one` < `other`, and their `similarity`."""
        cells = self._tile_pairs(self._members).filter(col("tile") <= col("other_tile"))
        schema = "one bigint, other bigint, similarity double"
        return self._search(
            cells, partial(_find_similarity_edges, self._threshold), schema
        ).distinct()

    def spanning_edges(self) -> DataFrame:
        """Return a sparse edge list with the same connected components as the similarity graph.

        Each tile is searched together with its block's `pivot`. Texts connected to the pivot need
        no further comparison with each other, so only the rest are compared with the other tiles.
        """
        members = self._members
        pivots = members.select("block", "tile", col("pivot").alias("node")).distinct()
        cells = (
            members.select(*pivots.columns)
            .union(pivots)
            .withColumn("other_tile", lit(0))
        )
        find_components = partial(_local_components, self._threshold)
        schema = "block bigint, source bigint, target bigint"
        edges = self._store(self._search(cells, find_components, schema))

        join_keys = ["block", "node", "pivot"]
        unmatched = members.filter(col("tiles") > 1).join(
            edges.toDF(*join_keys), join_keys, "anti"
        )
        unmatched = self._store(unmatched.select("block", "node", "size"))
        if unmatched.isEmpty():
            return edges
        return edges.union(
            self._search(
                self._tile_pairs(self._tiled(unmatched)), find_components, schema
            )
        )

    def _shingled(self, share: float) -> Column:
        result_type = "size bigint, shingles array<bigint>"
        return map_texts(partial(_shingle_sets, self._width, share), result_type).alias(
            "set"
        )

    def _distinct_texts(self, docs: DataFrame, share: float) -> DataFrame:
        """Build `texts`, keeping only the `shingles` in the lowest `share` of the hash range."""
        by_digest = docs.select("doc_id", "digest", self._shingled(share)).groupBy(
            "digest"
        )
        texts = by_digest.agg(
            F.min("doc_id").alias("doc_id"), first("set").alias("set")
        )
        # A retried task may assign different ids, but only one attempt's output is committed.
        node = monotonically_increasing_id().alias("node")
        return self._store(texts.select(node, "digest", "doc_id", "set.*"))

    def _suspect_sets(self, docs: DataFrame) -> DataFrame:
        """Return the `node`, `size` and all `shingles` of each candidate near-duplicate."""
        postings = self.texts.select("node", explode("shingles").alias("shingle"))
        shingle_stats = postings.groupBy("shingle").agg(*_list_summary("node"))
        unique_counts = shingle_stats.filter(col("texts") == 1).groupBy("node").count()
        text_stats = self.texts.drop("shingles").join(unique_counts, "node", "left")
        max_overlap = col("size") - zeroifnull("count")
        candidates = text_stats.filter(
            (col("size") > 0) & (max_overlap >= self._needed)
        )
        candidates = self._store(
            candidates.select("digest", "node", col("doc_id").alias("first_id"))
        )

        candidate_docs = join_lookup(docs, candidates, ["digest"])
        texts = candidate_docs.filter(col("doc_id").eqNullSafe(col("first_id")))
        shingle_sets = texts.dropDuplicates(["digest"]).select(
            "node", self._shingled(1.0)
        )
        return self._store(shingle_sets.select("node", "set.*"))

    def _blocks(self) -> DataFrame:
        """Assign candidates to the blocks of their prefix shingles: `block`, `node` and `size`."""
        postings = self._sets.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(*_list_summary("block"))
        shared = join_lookup(
            postings, self._store(shingle_stats.filter(col("texts") > 1)), ["shingle"]
        )
        # Shingles are ordered by document frequency and then by block, so group counts suffice.
        counts = shared.groupBy("node", "size", "texts", "block").count()
        frequency_window = Window.partitionBy("node").orderBy(
            desc("texts"), desc("block")
        )
        ranked = counts.withColumn("from_end", F.sum("count").over(frequency_window))
        in_prefix = ranked.filter(col("from_end") >= self._needed)
        return in_prefix.select("block", "node", "size").distinct()

    def _tiled(self, members: DataFrame, at_least: int = 1) -> DataFrame:
        """Hash-partition blocks, adding the `pivot`, number of `tiles` and each member's `tile`."""
        block_weight = F.sum(col("size") + _TEXT_WEIGHT)
        blocks = members.groupBy("block").agg(
            *_list_summary("pivot"),
            least(ceil(block_weight / self._tile_shingles), count("*")).alias("tiles"),
        )
        blocks = blocks.filter(col("texts") >= at_least).drop("texts")
        tile = pmod(xxhash64("node"), col("tiles"))
        return self._store(
            join_lookup(members, blocks, ["block"]).withColumn("tile", tile)
        )

    def _tile_pairs(self, probe_members: DataFrame) -> DataFrame:
        """Build the cells that pair each tile of `probe_members` with every tile of its block."""

        def replicate(members: DataFrame, other_side: DataFrame) -> DataFrame:
            tile_counts = other_side.select(
                "block", col("tiles").alias("others")
            ).distinct()
            other_tile = explode(sequence(lit(0), col("others") - 1)).alias(
                "other_tile"
            )
            return join_lookup(members, tile_counts, ["block"]).select("*", other_tile)

        left = replicate(probe_members, self._members).select(
            "block", "node", "tile", "other_tile"
        )
        right = replicate(self._members, probe_members).select(
            "block", "node", "other_tile", "tile"
        )
        return self._store(left.union(right))

    def _search(self, cells: DataFrame, search_fn: partial, schema: str) -> DataFrame:
        """Apply `search_fn` to one row per cell, holding its `block` and shingle `sets`."""
        cell_keys = ["block", "tile", "other_tile"]
        cells_by_node = cells.groupBy("node").agg(
            collect_set(struct(*cell_keys)).alias("cells")
        )
        exploded = self._sets.join(cells_by_node, "node").select(
            "node", "shingles", inline("cells")
        )
        # The search is expensive for its input size, so prevent coalescing of small partitions.
        repartitioned = exploded.repartition(
            estimate_task_count(self._sets), *cell_keys
        )
        shingle_sets = collect_list(struct("node", "shingles")).alias("sets")
        return (
            repartitioned.groupBy(*cell_keys)
            .agg(shingle_sets)
            .select("block", "sets")
            .mapInArrow(search_fn, schema)
        )


def _list_summary(min_node_alias: str) -> list[Column]:
    return [count("*").alias("texts"), F.min("node").alias(min_node_alias)]


def _shingle_sets(width: int, share: float, texts: pa.Array) -> pa.Array:
    words = Words.between_blanks(texts)
    hashes, offsets, _ = distinct_per_row(
        *shingles(words.hashes(), words.bounds, width)
    )
    in_range = hashes >> 32 < share * 2**32
    shingle_lists = to_list_array(
        hashes[in_range].view(np.int64), sizes_to_offsets(in_range)[offsets]
    )
    return to_struct_array(size=np.diff(offsets), shingles=shingle_lists)


def _build_cell_indexes(
    threshold: Fraction, cells: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, InvertedIndex]]:
    """Yield the node ids and inverted index of each cell."""
    shingle_sets, cell_offsets = from_lists(cells["sets"])
    hashes, offsets = from_lists(shingle_sets.field("shingles"))
    nodes = shingle_sets.field("node").to_numpy()
    hashes = hashes.to_numpy()
    for start, stop in zip(cell_offsets[:-1], cell_offsets[1:]):
        yield nodes[start:stop], InvertedIndex(
            hashes, offsets[start : stop + 1], threshold
        )


def _local_components(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in batches:
        edges = []
        for block, (nodes, index) in zip(
            cells["block"].to_numpy(), _build_cell_indexes(threshold, cells)
        ):
            labels = index.components()
            min_nodes = np.full_like(nodes, nodes.max())
            np.minimum.at(min_nodes, labels, nodes)
            edges.append([np.full_like(nodes, block), nodes, min_nodes[labels]])
        yield pa.record_batch(
            list(np.hstack(edges)), names=["block", "source", "target"]
        )


def _find_similarity_edges(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in batches:
        for nodes, index in _build_cell_indexes(threshold, cells):
            edges = np.fromiter(index.links(), np.dtype((np.float64, 3)))
            endpoints = np.sort(nodes[edges[:, :2].astype(int)])
            yield pa.record_batch(
                [*endpoints.T, edges[:, 2]], names=["one", "other", "similarity"]
            )
