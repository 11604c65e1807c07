"""Helpers for reading corpus tables and collecting size-bounded subsets into one process."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clicksieve.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def in_fold(fold: int, folds: int) -> Column:
    """Test whether the CRC-32 of the `doc_id` string modulo `folds` is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(packed_df: DataFrame, **extra: Column) -> DataFrame:
    """Expand the `row` struct and append the `extra` columns, replacing same-named fields."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra
    ]
    columns = {name: col("row")[name] for name in names} | extra
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))


def bounded_sample(
    df: DataFrame, limit: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most `limit` distinct rows by hash, independently of partitioning.

    A prefilter keeps about twice that many rows, so each task has only a few to sort.
    Pass an approximate `row_count` when an estimate is cheaper than counting the rows.
    """
    row_count = df.count() if row_count is None else row_count
    row_hash = xxhash64(*df.columns)
    sampled_df = df.filter(pmod(row_hash, lit(max(row_count, 1))) < 2 * limit)
    return sampled_df.distinct().orderBy(row_hash).limit(limit)


def iter_bounded_blocks(df: DataFrame, size: Column, limit: int) -> Iterator[pa.Table]:
    """Yield all rows as Arrow tables, each with a total `size` of at most `limit`.

    Only a single-row block can exceed the limit.
    """
    row_count, total_size = df.agg(count("*"), F.sum(size)).first()
    if row_count > 1 and total_size > limit:
        blocks_df = materialize(
            df.repartition(min(row_count, 2 * total_size // limit)), "blocks"
        )
        for file in sorted(blocks_df.inputFiles()):
            yield from iter_bounded_blocks(
                df.sparkSession.read.parquet(file), size, limit
            )
    elif row_count:
        yield df.toArrow()
