"""Estimate data sizes and detect hot keys to choose skew-resistant join and window strategies."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

SALT = "_salt"

# A key with fewer rows than this cannot overload a task, regardless of its share of the data.
MIN_HOT_ROWS = 10_000

# Salts are hash-partitioned, so an even distribution needs many small salt buckets.
_SALTS_PER_PARTITION = 16

# Map-side sketches are merged in this many groups rather than in a single task.
_SKETCH_GROUPS = 512
_MAX_SKETCH_VALUES = 1_000_000
_MIN_SKETCH_TASKS = 16
_MIN_ROW_BYTES = 8

# On-disk size, which is several times smaller than the in-memory size.
_BYTES_PER_TASK = 8 * 2**20

# For tasks that hold all their rows in hash tables, which take about 50x the on-disk size.
_BYTES_PER_SMALL_TASK = 4 * 2**20
_MAX_SMALL_TASKS = 2**15
_UNKNOWN_BYTES = 2**63 - 1

# For tasks that sort their rows. An estimate above the maximum indicates an unknown size.
_BYTES_PER_SORT = 32 * 2**20
_MAX_PLAUSIBLE_BYTES = 2**50


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, or the measured size for stored or cached data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a partition count from data size and cores, capped at the shuffle partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(df),
        max(num_cores, estimate_size_bytes(df) // _BYTES_PER_TASK),
    )


def estimate_small_task_count(df: DataFrame, growth: int = 1) -> int:
    """Estimate the tasks needed to hold `df` in memory, regardless of the shuffle partition count.

    Uses the sizes of the plan's leaf relations, because join size estimates are far too high.

    Args:
        growth: The factor by which the computation expands the source rows.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    source_bytes = sum(size for size in leaf_sizes if size < _UNKNOWN_BYTES)
    return min(_MAX_SMALL_TASKS, 1 + growth * source_bytes // _BYTES_PER_SMALL_TASK)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, increased if `df` is known to need more for a sort."""
    size_bytes = estimate_size_bytes(df)
    required_partitions = (
        min(_MAX_SMALL_TASKS, size_bytes // _BYTES_PER_SORT)
        if size_bytes < _MAX_PLAUSIBLE_BYTES
        else 0
    )
    return max(get_shuffle_partitions(df), required_partitions)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return not df.isStreaming and estimate_size_bytes(df) <= threshold


def frequent_values(
    df: DataFrame, value: Column, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the row counts of the most frequent values in one pass, shuffling only sketches.

    Returns `value` and `estimated_rows`, accurate to about 1/`count` of the total row count.
    Null values are not counted; the row with a null `value` holds the exact total. With `by`,
    results are computed per group, and the number of groups should be small.
    """
    max_tracked = min(4 * count, _MAX_SKETCH_VALUES)
    top_k = call_function(
        "approx_top_k", value, lit(min(count, max_tracked)), lit(max_tracked)
    )
    total = struct(lit(None).alias("item"), F.count("*").alias("count"))
    return (
        df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy(*by, "_group")
        .agg(concat(top_k, array(total)).alias("entries"))
        .select(*by, inline("entries"))
        .groupBy(*by, col("item").alias("value"))
        .agg(F.sum("count").alias("estimated_rows"))
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys that each have more than half the rows of an average shuffle partition.

    There are at most two per partition. They only affect how work is distributed: results are
    the same whichever keys are listed. An instance is falsy when there are no hot keys.

    Attributes:
        fields: The key columns.
        ways: Maps each hot key's hash to its number of salts. The number scales with the key's
            share of rows, so the total is bounded by a fixed multiple of the partition count.
    """

    fields: tuple[StructField, ...]
    ways: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect the hot keys of `df` in a single scan of its key columns."""
        return cls.measure_each(df, [keys])[0]

    @classmethod
    def measure_each(
        cls, df: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list["HotKeys"]:
        """Detect the hot keys for several sets of key columns in a single scan."""
        num_partitions = get_shuffle_partitions(df)
        # A small input can only overload a few tasks, regardless of the shuffle partition count.
        max_hot_keys = estimate_size_bytes(df) // (_MIN_ROW_BYTES * MIN_HOT_ROWS)
        num_tasks = min(num_partitions, max(_MIN_SKETCH_TASKS, max_hot_keys))
        hashes = posexplode(array(*(xxhash64(*keys) for keys in key_sets)))
        hashed_df = df.select(hashes.alias("key_set", "hash"))
        counts_df = frequent_values(
            hashed_df, col("hash"), 8 * num_tasks, by=["key_set"]
        )
        top_counts = counts_df.orderBy(desc("estimated_rows")).take(
            len(key_sets) * (2 * num_partitions + 1)
        )

        def build_hot_keys(index: int, keys: Sequence[str]) -> "HotKeys":
            row_counts = {
                key: count for key_set, key, count in top_counts if key_set == index
            }
            rows_per_partition = max(
                row_counts.pop(None, 0) / num_partitions, MIN_HOT_ROWS / 2
            )
            salt_counts = {
                key: _SALTS_PER_PARTITION
                * 2 ** math.ceil(math.log2(1 + count / rows_per_partition))
                for key, count in row_counts.items()
                if count >= max(rows_per_partition / 2, MIN_HOT_ROWS)
            }
            return cls(tuple(df.schema[key] for key in keys), salt_counts)

        return [build_hot_keys(index, keys) for index, keys in enumerate(key_sets)]

    def __bool__(self) -> bool:
        return bool(self.ways)

    @property
    def matches(self) -> Column:
        """Whether a row's key is hot; never null."""
        return self._hash.isin(*self.ways)

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if any key is hot."""
        return [field.name for field in self.fields] + ([SALT] if self else [])

    def scatter(self, df: DataFrame, together: Sequence[str] = ()) -> DataFrame:
        """Salt the rows of each hot key. Salts are deterministic across task retries.

        Rows with equal values in the `together` columns get the same salt. If `together` is
        empty, the partition ID is part of the hash, so even identical rows are spread out.
        """
        if not self:
            return df
        hashable_cols = [
            name for name, type_name in df.dtypes if "map<" not in type_name
        ]
        hash_inputs = together or [spark_partition_id(), *hashable_cols]
        return df.withColumn(SALT, pmod(F.hash(*hash_inputs), self._salts))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        if not self:
            return df
        return df.withColumn(SALT, explode(sequence(lit(0), self._salts - 1)))

    @property
    def _hash(self) -> Column:
        return xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in self.fields)
        )

    @cached_property
    def _salts(self) -> Column:
        """The salt count for a row's key. Counts are powers of two, so few `isin` checks suffice."""
        salt_count = when(~self.matches, 1)
        for count in sorted(set(self.ways.values()), reverse=True):
            key_hashes = [
                key for key, num_salts in self.ways.items() if num_salts == count
            ]
            salt_count = salt_count.when(self._hash.isin(*key_hashes), count)
        return salt_count.otherwise(1)


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    key_source: DataFrame,
    growth: int = 1,
) -> DataFrame:
    """Run a chain of aggregations, each grouped by at least `keys`, with a single shuffle.

    Non-hot keys are repartitioned once, and every step reuses that partitioning. Keys that are
    hot in `key_source` are processed separately, with each step doing a map-side partial
    aggregation and shuffling by its own finer grouping keys.

    Larger tables get more partitions, not larger ones. See `estimate_small_task_count` for
    `growth`.
    """
    num_partitions = max(estimate_task_count(df), estimate_small_task_count(df, growth))
    hot_keys = HotKeys.measure(key_source, keys)
    if not hot_keys:
        return aggregate_fn(df.repartition(num_partitions, *keys))
    non_hot_df = df.filter(~hot_keys.matches).repartition(num_partitions, *keys)
    return aggregate_fn(non_hot_df).union(aggregate_fn(df.filter(hot_keys.matches)))
