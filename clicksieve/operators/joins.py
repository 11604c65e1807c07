"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lead,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from clicksieve.operators.dedup import keep_first
from clicksieve.operators.skew import SALT, HotKeys, fits_broadcast
from clicksieve.scratch import materialize
from clicksieve.sources.files import write_once

# Maps each join type to the equivalent join without the unmatched right-side rows.
_BASE_JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "leftouter": "left",
    "right": "inner",
    "rightouter": "inner",
    "full": "left",
    "fullouter": "left",
    "outer": "left",
    "semi": "semi",
    "leftsemi": "semi",
    "anti": "anti",
    "leftanti": "anti",
}

# Size of the broadcast Bloom filter in 64-bit words. It stays selective up to 30 million keys.
_BLOOM_FILTER_WORDS = 2**22

# The Bloom filter is only worth building above this ratio of history rows to delivery rows.
_PREFILTER_RATIO = 4


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    Equivalent to `fact_df.join(lookup_df, keys, how)`. The lookup is broadcast if it is within
    the session's broadcast threshold. Otherwise the hot keys of the fact table are salted and
    only their lookup rows are replicated.

    Args:
        how: inner, left, right, full, semi or anti, or any of Spark's aliases for them.
        key_source: A DataFrame with the same set of keys as `fact_df` that is cheaper to compute,
            such as the facts before deduplication. Used wherever only the keys are needed.
    """
    key_source = fact_df if key_source is None else key_source
    left_df, right_df, join_keys = _prepare_join_sides(
        fact_df, lookup_df, list(keys), key_source
    )
    joined_df = left_df.join(right_df, join_keys, _base_join_type(how)).drop(SALT)
    return _append_unmatched_lookup_rows(
        joined_df, lookup_df, key_source, list(keys), how
    )


def deduplicate_and_join(
    fact_df: DataFrame,
    dedup_keys: Sequence[str],
    order_by: Sequence[Column],
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Keep the first fact row per `dedup_keys`, then join as in `join_lookup`.

    `dedup_keys` must include the join `keys`. Both steps share one shuffle and sort, even if the
    lookup is too large to broadcast. A second shuffle is only needed when a deduplication key is
    itself hot, so that duplicates are reduced before the first shuffle. A single scan detects
    both kinds of hot keys.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return join_lookup(
            keep_first(fact_df, dedup_keys, order_by),
            lookup_df,
            keys,
            how,
            key_source=fact_df,
        )
    hot_keys, hot_dedup_keys = HotKeys.measure_each(fact_df, [keys, dedup_keys])
    if hot_dedup_keys:
        deduped_df = hot_keys.scatter(
            keep_first(fact_df, dedup_keys, order_by), together=dedup_keys
        )
    else:
        salted_df = hot_keys.scatter(fact_df, together=dedup_keys).repartition(
            *hot_keys.join_keys
        )
        deduped_df = keep_first(
            salted_df, list(dict.fromkeys([*hot_keys.join_keys, *dedup_keys])), order_by
        )
    joined_df = deduped_df.join(
        hot_keys.replicate(lookup_df), hot_keys.join_keys, _base_join_type(how)
    ).drop(SALT)
    return _append_unmatched_lookup_rows(joined_df, lookup_df, fact_df, keys, how)


def unmatched_rows(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a fact table that has many rows per key, no null keys and few unmatched rows.

    If the lookup is too large to broadcast, only the distinct fact keys are joined to it. The few
    missing keys are then used to filter the fact table, which avoids shuffling it.
    """
    lookup_keys_df = lookup_df.select(*keys).distinct()
    if fits_broadcast(lookup_keys_df):
        return join_lookup(fact_df, lookup_keys_df, keys, "anti").select(
            *fact_df.columns
        )
    missing_keys_df = new_rows(
        fact_df.select(*keys).distinct(), lookup_keys_df, keys, key_source=fact_df
    )
    missing_keys_df = materialize(missing_keys_df, "missing-keys")
    return join_lookup(fact_df, missing_keys_df, keys, "semi").select(*fact_df.columns)


def new_rows(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `df` not yet in `history_df`, anti-joining on keys unique on both sides.

    The number of history keys shuffled scales with `df`, not with the history. `key_source` is an
    optional DataFrame that is cheaper to compute and contains at least the keys of `df`.
    """
    existing_keys_df = prefilter_by_keys(
        history_df.select(*keys), df if key_source is None else key_source, keys
    )
    return df.join(existing_keys_df, list(keys), "anti").select(*df.columns)


def prefilter_by_keys(
    history_df: DataFrame, delivery_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter the history to the delivery's keys without shuffling it; false positives may remain.

    Broadcasts the delivery's keys if they fit, and a fixed-size Bloom filter otherwise. The
    history is returned unfiltered if it can be broadcast itself or is too small to benefit.
    """
    if fits_broadcast(history_df):
        return history_df
    if fits_broadcast(delivery_df):
        delivery_keys_df = broadcast(delivery_df.select(*keys).distinct())
        return history_df.join(delivery_keys_df, list(keys), "semi").select(
            *history_df.columns
        )
    if history_df.count() <= _PREFILTER_RATIO * delivery_df.count():
        return history_df
    typed_keys = (col(key).try_cast(history_df.schema[key].dataType) for key in keys)
    key_hash = xxhash64(*typed_keys)
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    bit_mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = delivery_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return history_df.join(broadcast(bloom_df), might_contain, "semi")


def join_as_of(
    fact_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    valid_from_col: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each fact row to the latest version of its key with `valid_from_col <= as_of_col`.

    Unmatched rows get nulls. Each key must have few versions, such as one per day, with distinct
    `valid_from_col` values. Skew in the fact table is handled as in `join_lookup`.
    """
    valid_to = lead(valid_from_col).over(
        Window.partitionBy(*keys).orderBy(valid_from_col)
    )
    intervals_df = versions_df.withColumn("_until", valid_to)
    key_source = fact_df if key_source is None else key_source
    left_df, right_df, join_keys = _prepare_join_sides(
        fact_df, intervals_df, list(keys), key_source
    )

    key_aliases = {key: f"_version_{key}" for key in join_keys}
    condition = [col(key) == col(alias) for key, alias in key_aliases.items()] + [
        col(valid_from_col) <= col(as_of_col),
        col("_until").isNull() | (col(as_of_col) < col("_until")),
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), condition, "left"
    )
    return joined_df.drop(SALT, "_until", *key_aliases.values())


def join_streams(
    fact_df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, checkpoint_dir: str
) -> DataFrame:
    """Inner-join two streams, keeping unmatched rows in Spark's state store indefinitely.

    `hot_keys` gives the key columns and the keys to salt, measured on a stored sample of the facts.
    Salting determines how state is partitioned, so the initial salt counts are persisted in
    `checkpoint_dir` and reused on every restart instead of newly measured ones.
    """
    spark = fact_df.sparkSession
    path = f"{checkpoint_dir}/hot-keys"
    salt_counts_df = spark.createDataFrame(
        list(hot_keys.ways.items()), "key bigint, ways int"
    )
    write_once(salt_counts_df.coalesce(1), path, "parquet")
    hot_keys = replace(
        hot_keys,
        ways=dict(spark.read.schema(salt_counts_df.schema).parquet(path).collect()),
    )
    salted_df = hot_keys.scatter(fact_df, together=fact_df.columns)
    return salted_df.join(hot_keys.replicate(lookup_df), hot_keys.join_keys).drop(SALT)


def _base_join_type(how: str) -> str:
    try:
        return _BASE_JOIN_TYPES[how.lower().replace("_", "")]
    except KeyError:
        raise ValueError(f"Unknown join type {how!r}") from None


def _append_unmatched_lookup_rows(
    joined_df: DataFrame,
    lookup_df: DataFrame,
    key_source: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    """Append a right or full join's unmatched lookup rows, which replication would duplicate."""
    if not how.lower().startswith(("right", "full", "outer")):
        return joined_df
    unmatched_df = lookup_df.join(key_source.select(*keys).distinct(), keys, "anti")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _prepare_join_sides(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], key_source: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Choose a join strategy by input size and return both prepared sides and the join keys."""
    if not keys:
        raise ValueError("At least one key column is needed")
    if fits_broadcast(lookup_df):
        return fact_df, broadcast(lookup_df), keys
    if fits_broadcast(fact_df):
        return fact_df, prefilter_by_keys(lookup_df, fact_df, keys), keys
    if key_source.isStreaming:
        return fact_df, lookup_df, keys
    hot_keys = HotKeys.measure(key_source, keys)
    return hot_keys.scatter(fact_df), hot_keys.replicate(lookup_df), hot_keys.join_keys
