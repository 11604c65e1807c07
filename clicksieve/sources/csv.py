"""Read RFC 4180 CSV in parallel, including quoted values that contain line breaks.

Spark's built-in reader processes a multiline file in a single task and converts quoted CRLF to LF.
This module splits files on line boundaries like plain text. A first pass over multi-split files
determines which splits start inside a quoted value, so each task can join its own lines into
records. The rare records that span a split boundary are reassembled separately.
"""

import csv
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    from_csv,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from clicksieve.errors import EmptyInputError
from clicksieve.functions.parsing import pushdown_barrier
from clicksieve.operators.quality import require_rows
from clicksieve.parallel import run_concurrently
from clicksieve.session import create_isolated_session

# Matches a line that ends inside a quoted value. A quote within an unquoted value is a literal.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'
_SPLIT_KEYS = ["file", "start"]
_FRAGMENT_SCHEMA = "file long, start long, record string, is_header boolean, begun boolean, ended boolean"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_PARSER_OPTIONS = {"escape": '"', "lineSep": "\n"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header row and LF or CRLF line endings, skipping blank lines.

    If `schema` is omitted, column names come from the header and all columns are strings. A file
    with a mismatched header fails the job that reads it.

    Raises:
        EmptyInputError: The files contain no records.
    """
    lines_df = _read_lines(spark, path)
    first_lines, starts_in_quotes = run_concurrently(
        spark,
        lambda: lines_df.filter(col("start") == 0).select("file", "value").take(2),
        lambda: _resolve_split_quote_states(lines_df.filter("is_split")),
    )
    if not first_lines:
        raise EmptyInputError(f"{path} has no header")
    header, *data_lines = (
        line.value.removesuffix("\r")
        for line in first_lines
        if line.file == first_lines[0].file
    )
    if schema is None:
        column_names = next(csv.reader([header])) or [""]
        schema = StructType([StructField(name, StringType()) for name in column_names])
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)

    record = col("record")
    expected_header = ",".join(schema.names).replace('"', "").lower()
    header_matches = lower(translate(record, '"', "")) == expected_header
    error_message = concat(
        lit(f"A header does not conform to {schema.names}: "), record
    )
    is_data = when(~col("is_header"), record != "").when(
        ~header_matches, raise_error(error_message)
    )
    without_last_char = left(record, length(record) - 1)
    without_cr = when(record.endswith("\r"), without_last_char).otherwise(record)
    records_df = _assemble_records(lines_df, starts_in_quotes).withColumn(
        "record", pushdown_barrier(without_cr)
    )
    fields = from_csv(record, schema.toDDL(), _PARSER_OPTIONS)
    parsed_df = (
        records_df.filter(is_data)
        .select(pushdown_barrier(fields).alias("fields"))
        .select("fields.*")
    )
    return parsed_df if any(data_lines) else require_rows(parsed_df, path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file split and quote state.

    `if_outside` and `if_inside` indicate whether the line ends inside a quoted value, given that
    it starts outside or inside one, respectively.
    """
    # Pin the partition count so every pass gets the same splits, even if the executor count changes.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING) or str(
        spark.sparkContext.defaultParallelism
    )
    isolated_session = create_isolated_session(
        spark, {_MIN_PARTITIONS_SETTING: min_partitions}
    )
    line = col("value")
    metadata = col("_metadata")
    return isolated_session.read.text(path, lineSep="\n").select(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["file_block_start"].alias("start"),
        (metadata["file_block_length"] < metadata["file_size"]).alias("is_split"),
        line,
        (line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("if_outside"),
        (
            ~line.contains('"') | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("if_inside"),
    )


def _assemble_records(
    lines_df: DataFrame, starts_in_quotes: Mapping[tuple[int, int], bool]
) -> DataFrame:
    """Join lines into complete CSV records, returning `record` and `is_header` columns."""
    join_lines = _make_line_joiner(starts_in_quotes)
    is_complete = col("begun") & col("ended")
    records_df = (
        lines_df.mapInArrow(join_lines, _FRAGMENT_SCHEMA)
        .filter(is_complete)
        .select("record", "is_header")
    )

    crossed_boundaries = [
        pair for pair in pairwise(starts_in_quotes) if starts_in_quotes[pair[1]]
    ]
    if not crossed_boundaries:
        return records_df
    file_ids, offsets = zip(*(split for pair in crossed_boundaries for split in pair))
    adjacent_df = lines_df.filter(
        col("file").isin(*set(file_ids)) & col("start").isin(*set(offsets))
    )
    record_id = count_if("begun").over(
        Window.partitionBy("file").orderBy("start", "begun")
    )
    fragments_df = (
        adjacent_df.mapInArrow(join_lines, _FRAGMENT_SCHEMA)
        .filter(~is_complete)
        .withColumn("number", record_id)
    )
    sorted_fragments = sort_array(collect_list(struct("start", "record")))["record"]
    cross_split_df = fragments_df.groupBy("file", "number").agg(
        array_join(sorted_fragments, "\n").alias("record"),
        bool_or("is_header").alias("is_header"),
    )
    return records_df.union(cross_split_df.select(*records_df.columns))


def _resolve_split_quote_states(lines_df: DataFrame) -> dict[tuple[int, int], bool]:
    """Map each split, in order, to whether it starts inside a quoted value.

    Collects one row per split to the driver.
    """
    line_id = monotonically_increasing_id()
    resets_state = col("if_outside") == col("if_inside")
    toggles_state = col("if_outside") & ~col("if_inside")
    lines_by_split = lines_df.withColumn("number", line_id).groupBy(*_SPLIT_KEYS)
    splits_df = lines_by_split.agg(
        F.max(when(resets_state, struct("number", "if_outside"))).alias("settled"),
        collect_list(when(toggles_state, col("number"))).alias("flips"),
    )
    last_reset_id = coalesce("settled.number", lit(-1))
    toggles_since_reset = size(
        F.filter("flips", lambda toggle_id: toggle_id > last_reset_id)
    )
    summaries = splits_df.select(
        *_SPLIT_KEYS, "settled.if_outside", toggles_since_reset
    ).collect()
    starts_in_quotes, in_quotes = {}, False
    for file_id, offset, last_reset_state, toggle_count in sorted(
        summaries, key=lambda row: row[:2]
    ):
        starts_in_quotes[file_id, offset] = in_quotes = in_quotes and offset > 0
        in_quotes = (
            in_quotes if last_reset_state is None else last_reset_state
        ) ^ bool(toggle_count % 2)
    return starts_in_quotes


def _make_line_joiner(starts_in_quotes: Mapping[tuple[int, int], bool]) -> Callable:
    """Build a `mapInArrow` function that joins lines into records.

    A record that spans splits is emitted as fragments with `begun` or `ended` set to false.
    """
    unterminated_splits = {
        split
        for split, next_split in pairwise(starts_in_quotes)
        if starts_in_quotes[next_split]
    }

    def build_batch(
        split: tuple, records: pa.Array, is_first: bool, ended: bool
    ) -> pa.RecordBatch:
        first_record_mask = (np.arange(len(records)) == 0) & is_first
        count = len(records)
        columns = {
            name: np.full(count, value) for name, value in zip(_SPLIT_KEYS, split)
        }
        columns |= {"record": records, "is_header": first_record_mask & (split[1] == 0)}
        columns["begun"] = ~(first_record_mask & starts_in_quotes.get(split, False))
        return pa.record_batch(columns | {"ended": np.full(count, ended)})

    def join_split_lines(
        split: tuple[int, int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator:
        in_quotes = starts_in_quotes.get(split, False)
        is_first = True
        buffer = pa.array([], pa.string())
        for batch in batches:
            if_outside, if_inside = (
                np.array(batch[name]) for name in ("if_outside", "if_inside")
            )
            affects_state = if_outside | ~if_inside
            states = [in_quotes]
            for transitions in zip(
                if_outside[affects_state].tolist(), if_inside[affects_state].tolist()
            ):
                states.append(in_quotes := transitions[in_quotes])
            record_ends = (
                np.flatnonzero(~np.array(states)[np.cumsum(affects_state)])
                + 1
                + len(buffer)
            )
            offsets = np.append(0, record_ends)
            buffer = pa.concat_arrays([buffer, batch["value"]])
            if len(record_ends):
                records = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, buffer), "\n"
                )
                yield build_batch(split, records, is_first, ended=True)
                buffer, is_first = buffer[offsets[-1] :], False
        if len(buffer):
            remainder = pa.array(["\n".join(buffer.to_pylist())])
            yield build_batch(
                split, remainder, is_first, ended=split not in unterminated_splits
            )

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slice_by_split() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                boundaries = (
                    np.flatnonzero(np.diff(batch["file"]) | np.diff(batch["start"])) + 1
                )
                yield from (
                    batch[i:j] for i, j in pairwise([0, *boundaries, len(batch)])
                )

        for split, split_batches in groupby(
            slice_by_split(),
            lambda batch: tuple(batch[key][0].as_py() for key in _SPLIT_KEYS),
        ):
            yield from join_split_lines(split, split_batches)

    return join_lines
