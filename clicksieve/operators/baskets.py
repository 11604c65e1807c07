"""Compute exact item co-occurrence counts across sessions without shuffling item pairs.

Items are assigned numeric ids and hash-partitioned into *groups*. A session's basket is sent once
to each group that owns one of its items. Each group's task can then count co-occurrences locally,
one item at a time, and emit only the pairs that pass the caller's filters.

- Baskets are shuffled in chunks, which limits row size even for crawler sessions.
- Long sessions with identical items, such as daily crawls, are deduplicated and weighted.
- A hot item with too much work for one task is salted by session across dedicated groups.
  Only these groups emit partial counts, one per co-occurring item, which are then summed.

Counting time is proportional to the sum of the squared lengths of the distinct sessions.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from clicksieve.operators.dedup import top_per_key
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.skew import estimate_task_count
from clicksieve.parallel import run_concurrently
from clicksieve.scratch import materialize

_PAIR_SCHEMA = "item bigint, other bigint, shared_sessions bigint, both_sessions bigint"

# Number of basket entries a task processes at a time, to keep its intermediate arrays small.
_BLOCK_ENTRIES = 2**17


class Baskets:
    """Distinct `session_id` and `item_id` rows, prepared for co-occurrence counting.

    Args:
        min_sessions: Minimum support. Items that appear in fewer sessions are excluded.
        chunk_size: Mean number of items per chunk of a long basket.
        task_size: Approximate maximum number of basket entries per task.

    Attributes:
        items: Each `item_id`, its `sessions` count, and an order-preserving numeric id, `item`.
    """

    def __init__(
        self,
        views: DataFrame,
        min_sessions: int,
        chunk_size: int = 2048,
        task_size: int = 2**22,
    ):
        self._chunk_size = chunk_size
        self._task_size = task_size
        counts = views.groupBy("item_id").agg(count("*").alias("sessions"))
        frequent_items = counts.filter(col("sessions") >= min_sessions).orderBy(
            "item_id"
        )
        indexed_items = frequent_items.withColumn("item", monotonically_increasing_id())
        self.items, long_sessions = run_concurrently(
            views.sparkSession,
            lambda: materialize(indexed_items, "items"),
            lambda: _long_sessions(views, chunk_size // 16),
        )
        self._chunks = self._chunked(
            views.select("session_id", "item_id"), long_sessions
        )

    def partners(
        self, min_shared: int = 1, min_similarity: float = 0.0, top: int | None = None
    ) -> DataFrame:
        """Return co-occurring item pairs with their `shared_sessions` and Jaccard `similarity`.

        `sessions` and `other_sessions` are the session counts of `item_id` and `other_item_id`.
        Each pair appears once, smaller id first. If `top` is set, each item is instead returned
        with its most frequently co-occurring items, ranked by `item_rank`.
        """
        count_pairs = _make_cooccurrence_counter(min_shared, min_similarity, top)
        group_counts = (
            self.deliveries().groupBy("group").applyInArrow(count_pairs, _PAIR_SCHEMA)
        )
        shared_sessions = F.sum("shared_sessions")
        pairs = group_counts.groupBy("item", "other").agg(
            shared_sessions.alias("shared_sessions"),
            (shared_sessions / (F.max("both_sessions") - shared_sessions)).alias(
                "similarity"
            ),
        )
        pairs = pairs.filter(col("shared_sessions") >= min_shared)
        pairs = pairs.filter(col("similarity") >= min_similarity)
        if top is not None:
            order_by = [desc("shared_sessions"), "other"]
            pairs = top_per_key(pairs, ["item"], order_by, top, "item_rank")
        pairs = materialize(pairs, "pairs")
        other_items = self.items.toDF("other_item_id", "other_sessions", "other")
        joined = join_lookup(pairs, self.items, ["item"])
        return join_lookup(joined, other_items, ["other"], key_source=pairs).drop(
            "item", "other"
        )

    def deliveries(self) -> DataFrame:
        """Return the shuffled rows: a `group`, a chunk's `members` and the group's `own` items."""
        entries = self._chunks.select("session_id", "length", inline("members"))
        loads = entries.groupBy("item").agg(F.sum("length").alias("load"))
        num_salts = ceil(col("load") / self._task_size)
        unsalted_load, max_salts = loads.agg(
            F.sum(when(num_salts == 1, col("load"))), F.max(num_salts)
        ).first()
        num_groups = max(
            estimate_task_count(self._chunks),
            math.ceil((unsalted_load or 0) / self._task_size),
        )

        group = pmod(xxhash64("item"), lit(num_groups))
        is_salted = lit(False)
        if (max_salts or 0) > 1:
            hot_items = materialize(
                loads.filter(num_salts > 1).select("item", num_salts.alias("ways")),
                "heavy",
            )
            entries = join_lookup(entries, hot_items, ["item"], "left")
            is_salted = isnotnull("ways")
            salt = pmod(xxhash64("session_id"), col("ways"))
            group = when(is_salted, xxhash64("item", salt)).otherwise(group)
        owned_items = collect_list(
            struct("item", "sessions", is_salted.alias("is_spread"))
        )
        session_groups = entries.groupBy("session_id", group.alias("group")).agg(
            owned_items.alias("own")
        )
        routed_chunks = join_lookup(
            self._chunks.drop("length"), session_groups, ["session_id"]
        )
        return routed_chunks.drop("session_id").repartition(num_groups, "group")

    def _chunked(self, views: DataFrame, long_sessions: DataFrame) -> DataFrame:
        """Split baskets into chunks of `members`, each with `session_id`, `length` and `copies`."""
        indexed = join_lookup(views, self.items, ["item_id"])
        weighted = join_lookup(
            indexed, long_sessions, ["session_id"], "left", key_source=views
        )
        weighted = weighted.fillna(1, ["length", "copies"]).filter(col("copies") > 0)
        chunk_id = pmod(xxhash64("item"), ceil(col("length") / self._chunk_size))
        members = collect_list(struct("item", "sessions")).alias("members")
        chunks = weighted.groupBy("session_id", "length", "copies", chunk_id).agg(
            members
        )
        length = greatest("length", size("members")).alias("length")
        return materialize(
            chunks.select("session_id", length, "copies", "members"), "baskets"
        )


def _make_cooccurrence_counter(
    min_shared: int, min_similarity: float, top: int | None
) -> Callable:
    """Build an `applyInArrow` function that counts and filters one group's co-occurrences."""

    def count_pairs(table: pa.Table) -> pa.Table:
        sizes, owned_counts = (
            pc.list_value_length(table[name]).to_numpy() for name in ("members", "own")
        )
        copies = table["copies"].to_numpy()
        end_offsets = np.cumsum(sizes)
        other_items, other_sessions, codes = _encode_items(
            *pc.list_flatten(table["members"]).flatten()
        )
        items, sessions, is_salted = (
            c.to_numpy() for c in pc.list_flatten(table["own"]).flatten()
        )
        chunk_ids = np.repeat(np.arange(len(table)), owned_counts)
        sort_order = np.argsort(items)

        def gather_entries(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lengths = sizes[chunks]
            offsets = np.repeat(end_offsets[chunks] - np.cumsum(lengths), lengths)
            weights = np.repeat(copies[chunks].astype(float), lengths)
            return codes[offsets + np.arange(len(offsets))], weights

        def count_items(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cum_sizes = np.cumsum(sizes[chunks])
            if cum_sizes[-1] < len(other_items) // 8:
                entry_codes, weights = gather_entries(chunks)
                other_codes, entry_codes = np.unique(entry_codes, return_inverse=True)
                return other_codes, np.bincount(entry_codes, weights).astype(np.int64)
            totals = np.zeros(len(other_items))
            for block in np.split(
                chunks, np.flatnonzero(np.diff(cum_sizes // _BLOCK_ENTRIES)) + 1
            ):
                np.add.at(totals, *gather_entries(block))
            other_codes = np.flatnonzero(totals)
            return other_codes, totals[other_codes].astype(np.int64)

        results = []
        for positions in np.split(
            sort_order, np.flatnonzero(np.diff(items[sort_order])) + 1
        ):
            item, (other_codes, shared) = items[positions[0]], count_items(
                chunk_ids[positions]
            )
            ids = other_items[other_codes]
            session_sums = other_sessions[other_codes] + sessions[positions[0]]
            mask = ids > item if top is None else ids != item
            if not is_salted[positions[0]]:
                mask &= shared >= min_shared
                if min_similarity:
                    mask &= shared / (session_sums - shared) >= min_similarity
            selected = np.flatnonzero(mask)
            if top is not None and len(selected) > top and not is_salted[positions[0]]:
                selected = selected[
                    np.argpartition(selected - shared[selected] * len(ids), top)[:top]
                ]
            results.append(
                np.array(
                    [
                        np.full(len(selected), item),
                        ids[selected],
                        shared[selected],
                        session_sums[selected],
                    ]
                )
            )
        names = [column.split()[0] for column in _PAIR_SCHEMA.split(",")]
        return pa.table(list(np.hstack(results)), names=names)

    return count_pairs


def _encode_items(
    entries: pa.ChunkedArray, sessions: pa.ChunkedArray
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode `entries` as sorted distinct items, session counts and per-entry codes."""
    items = np.concatenate([chunk.to_numpy() for chunk in entries.chunks])
    items.sort()
    items = items[np.append(True, items[1:] != items[:-1])]
    item_sessions = np.empty(len(items), np.int64)
    codes = np.empty(len(entries), np.int32)
    for start in range(0, len(entries), _BLOCK_ENTRIES):
        block = slice(start, start + _BLOCK_ENTRIES)
        distinct, inverse = np.unique(entries[block].to_numpy(), return_inverse=True)
        codes[block] = np.searchsorted(items, distinct)[inverse]
        item_sessions[codes[block]] = sessions[block].to_numpy()
    return items, item_sessions, codes


def _long_sessions(views: DataFrame, length_threshold: int) -> DataFrame:
    """Return `session_id`, `length` and `copies` for sessions longer than `length_threshold`.

    Sessions with the same 128-bit item fingerprint are duplicates. One representative has the
    number of such sessions as its `copies`, and the others have 0.
    """
    fingerprint = (bit_xor(xxhash64(lit(seed), "item_id")) for seed in (1, 2))
    sessions = views.groupBy("session_id").agg(
        count("*").alias("length"), array(*fingerprint).alias("fingerprint")
    )
    long_sessions = materialize(
        sessions.filter(col("length") > length_threshold), "long-sessions"
    )
    duplicate_groups = long_sessions.groupBy("length", "fingerprint").agg(
        F.min("session_id").alias("first"), count("*").alias("alike")
    )
    copies = when(col("session_id") == col("first"), col("alike")).otherwise(0)
    weighted = join_lookup(
        long_sessions, duplicate_groups, ["length", "fingerprint"]
    ).withColumn("copies", copies)
    return materialize(
        weighted.select("session_id", "length", "copies"), "long-sessions"
    )
