"""Deduplicate rows and select the top N rows per key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, struct

from clicksieve.functions.ordering import ascending_nulls_last
from clicksieve.operators.columns import require_columns


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and ranked from 1 in `rank_col`.

    Spark plans this query with a partial `WindowGroupLimit`: every map task limits each key to
    `n` rows before the shuffle, so a hot key does not overload a single task.
    """
    _require_keys(df, keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null keys are treated as equal."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_latest(df: DataFrame, keys: Sequence[str], *recency_cols: str) -> DataFrame:
    """Return the latest row per key, ordered by `recency_cols` descending with nulls last.

    Ties are broken by the remaining columns in ascending order, so the result is deterministic.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *recency_cols)]
    return keep_first(
        df,
        keys,
        [*map(desc_nulls_last, recency_cols), *ascending_nulls_last(*tiebreakers)],
    )


def mode_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the non-null mode of `column` per key and its `count`; ties use the smallest value."""
    counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    mode = F.min(struct((-col("count")).alias("rarity"), column))
    return counts.groupBy(*keys).agg(
        mode[column].alias(column), F.max("count").alias("count")
    )


def keep_any(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return one arbitrary row per key, or the distinct rows if `keys` is omitted.

    A stream emits the first row it sees for each key and keeps the key in state indefinitely.
    """
    keys = list(df.columns if keys is None else keys)
    _require_keys(df, keys)
    return (
        deduplicate_within_batches(df, keys) if df.isStreaming else df
    ).dropDuplicates(keys)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle or any state.

    Streaming deduplication has no map-side step, so every row of a hot key would be shuffled to
    the task that owns its state. Running this first reduces that to one row per key and batch.
    """
    keys = list(keys)

    def take_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {key: batch[key] for key in keys} | {"_row": np.arange(len(batch))}
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(take_first_per_key, df.schema)


def _require_keys(df: DataFrame, keys: Sequence[str]) -> None:
    if not keys:
        raise ValueError("At least one key column is needed")
    require_columns(df, keys)
