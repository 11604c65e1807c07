"""Detect benchmark items in documents using MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. So, as in
LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition is probed with
the signatures of document windows that are no larger than its items.

For a single hash function, the probability that an item's minimum-hash shingle is in the document
equals the containment. If present, that shingle is also the minimum of its window at least half
of the time, regardless of its position. With 32 hash functions, the false negative rate at 75%
containment is one in three million. Every candidate is verified by computing its exact containment
in the whole document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from clicksieve.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    distinct_per_row,
    is_among,
    chunk_slices,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    splitmix64,
    to_list_array,
    to_struct_array,
)
from clicksieve.llm.corpus import iter_bounded_blocks, read_table, unpack_row, pack_row
from clicksieve.llm.words import Words, map_texts, shingles
from clicksieve.scratch import materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"

# Caps both the window size and the number of shingle signatures held in memory at once.
_CHUNK_SIZE = 2**12


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    num_hashes: int = 32,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Add `matches`: the `item_id` and `containment` of each benchmark item in the document.

    Containment is the fraction of an item's distinct shingles (`shingle_size` words each) found in
    the document, ignoring case and ASCII punctuation; it must be at least `threshold`. An item
    shorter than one shingle matches only a document of exactly those words. Documents and items
    that are null or have no words never match. Rows are evaluated independently, regardless of id.
    Duplicate items count once, and matches are sorted by `item_id`, nulls first.

    The corpus is not shuffled. The benchmark is broadcast in blocks of at most `block_bytes` of
    text, each of which requires one pass over the corpus.
    """
    items = benchmark.select(col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    df = docs.select(pack_row(), "text", array().cast(_MATCHES_TYPE).alias("matches"))
    blocks = iter_bounded_blocks(
        items.distinct(), octet_length("text") + 64, block_bytes
    )
    for block_index, block in enumerate(blocks):
        if block_index:
            df = materialize(df.drop("text"), "searched").select("*", "row.text")
        search = partial(ItemIndex(block, shingle_size, num_hashes).matches, threshold)
        df = df.withColumn(
            "matches", concat("matches", map_texts(search, _MATCHES_TYPE))
        )
    return unpack_row(df, matches=sort_array("matches"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that match a benchmark item, passing `options` to `with_benchmark_matches`."""
    matches_df = with_benchmark_matches(
        docs.select(pack_row(), "text"), benchmark, **options
    )
    return unpack_row(matches_df.filter(size("matches") == 0))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the matching benchmark items and maximum containment for each stored document."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_matches(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        col("matches.item_id").alias("item_ids"),
        zeroifnull(array_max("matches.containment")).alias("containment"),
    )


class ItemIndex:
    """An index of benchmark items' shingle sets and MinHash signatures, partitioned by size.

    Partition `n` holds the items with at least 2**n shingles and is probed by windows of size 2**n.
    """

    def __init__(self, items: pa.Table, shingle_size: int, num_hashes: int):
        self._ids = items["item_id"].combine_chunks()
        self._width = shingle_size
        seeds = np.arange(1, num_hashes + 1, dtype=np.uint64)
        self._multipliers = splitmix64(seeds).astype(np.uint32) | 1
        self._shingles, self._bounds, _ = distinct_per_row(
            *self._shingled(items["text"].combine_chunks())
        )
        non_empty = np.flatnonzero(np.diff(self._bounds))
        levels = np.log2(
            np.minimum(np.diff(self._bounds)[non_empty], _CHUNK_SIZE)
        ).astype(int)
        hashes = self._shingles.astype(np.uint32)
        mins = [
            np.minimum.reduceat(hashes * m, self._bounds[non_empty])
            for m in self._multipliers
        ]
        signatures = np.stack(mins, axis=1)
        self._partitions = {
            level: (
                non_empty[levels == level],
                HashIndex(signatures[levels == level].ravel()),
            )
            for level in set(levels.tolist())
        }

    def matches(self, threshold: float, texts: pa.Array) -> pa.Array:
        """Return, for each text, the items with a containment of at least `threshold`."""
        hashes, offsets = self._shingled(texts)
        rows, items = np.divmod(self._candidates(hashes, offsets), len(self._ids))
        scores = np.zeros(len(rows))
        for row in np.unique(rows):
            row_slice = slice(*np.searchsorted(rows, [row, row + 1]))
            starts = self._bounds[items[row_slice]]
            sizes = np.diff(self._bounds)[items[row_slice]]
            doc_shingles = np.sort(hashes[offsets[row] : offsets[row + 1]])
            is_present = is_among(
                self._shingles[concat_ranges(starts, sizes)], doc_shingles
            )
            scores[row_slice] = (
                row_sums(is_present.astype(int), sizes_to_offsets(sizes)) / sizes
            )
        hits = scores >= threshold
        matches = to_struct_array(
            item_id=self._ids.take(items[hits]), containment=scores[hits]
        )
        return to_list_array(
            matches, np.searchsorted(rows[hits], np.arange(len(texts) + 1))
        )

    def _shingled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.normalised(texts)
        return shingles(words.hashes(), words.bounds, self._width)

    def _candidates(self, hashes: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return (text, item) pairs that share any MinHash, encoded as text * num_items + item."""
        chunk_counts = -(-np.diff(row_offsets) // _CHUNK_SIZE)
        chunk_rows = offsets_to_row_indices(sizes_to_offsets(chunk_counts))
        chunks = np.append(
            concat_ranges(row_offsets[:-1], chunk_counts, _CHUNK_SIZE), len(hashes)
        )
        candidates = [np.empty(0, np.int64)]
        for batch in chunk_slices(np.diff(chunks), _CHUNK_SIZE):
            offsets = chunks[batch.start : batch.stop + 1]
            signatures = (
                hashes[offsets[0] : offsets[-1], None].astype(np.uint32)
                * self._multipliers
            )
            offsets = offsets - offsets[0]
            for level in range(max(self._partitions, default=-1) + 1):
                if level:
                    signatures, offsets = _merge_window_pairs(signatures, offsets)
                if level in self._partitions:
                    items, index = self._partitions[level]
                    windows, hits = (
                        np.array(index.find(signatures.ravel())) // signatures.shape[1]
                    )
                    rows = chunk_rows[batch][
                        np.searchsorted(offsets, windows, "right") - 1
                    ]
                    candidates.append(np.unique(rows * len(self._ids) + items[hits]))
        return np.unique(np.concatenate(candidates))


def _merge_window_pairs(
    signatures: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each row's windows pairwise; the signature of a union is the element-wise minimum."""
    counts = (np.diff(offsets) + 1) // 2
    left = concat_ranges(offsets[:-1], counts, 2)
    right = np.minimum(left + 1, np.repeat(offsets[1:] - 1, counts))
    return np.minimum(
        signatures.take(left, 0), signatures.take(right, 0)
    ), sizes_to_offsets(counts)
