"""Realign the shifted fields of delimited messages with their columns.

The publisher omits nulls and does not escape commas. Each field of a message therefore either
starts a later column or continues the previous one, and repairing the message means finding the
most likely alignment. Fields are scored by their *shape*, a character mask such as `SA99999999`
for a session id. Each column's shape distribution is learned from the topic itself, where most
messages are intact, and decoding runs once per distinct pattern (sequence of shapes) rather than
once per message.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    log1p,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    upper,
    when,
)

from clicksieve.datasets import CLICKS, ITEMS, Dataset
from clicksieve.functions.text import normalize_text, is_null_like
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.messages import PAYLOAD_COLUMN, POSITION_COLUMNS, split_fields
from clicksieve.operators.skew import estimate_task_count
from clicksieve.parallel import run_concurrently
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_input

# Log probabilities that a column is null and that its value continues after a comma.
_SKIP_SCORE = math.log(0.01)
_COMMA_SCORE = math.log(0.02)
# Smoothing probability for a shape that was never observed in a column.
_UNSEEN_PROBABILITY = 1e-5


def repair_messages(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per message, with its raw fields assigned to their most likely columns.

    `status` is `intact` if the fields map one-to-one to the columns, `repaired` if nulls were
    restored or comma-split values rejoined, and `unreadable` if fewer than half of the expected
    fields are present, as in malformed or truncated messages. The status is informational only:
    any fields present are still aligned. `has_key` indicates whether cleansing will accept the row.
    """
    num_columns = len(dataset.columns)
    text = coalesce(col(PAYLOAD_COLUMN).cast("string"), lit(""))
    parsed = messages.withColumns(
        {"fields": split_fields(text), "pattern": _message_pattern(text)}
    )
    patterns = materialize(parsed.groupBy("pattern").count(), "patterns")
    alignments = materialize(_decode_alignments(patterns, num_columns), "paths")

    fields, bounds = col("fields"), col("bounds")
    is_readable = 2 * size(fields) >= num_columns
    status = (
        when(~is_readable, "unreadable")
        .when(bounds == lit(list(range(num_columns + 1))), "intact")
        .otherwise("repaired")
    )
    values, has_text = {}, fields != lit([""])
    for col_idx, name in enumerate(dataset.columns):
        field_count = bounds[col_idx + 1] - bounds[col_idx]
        value = array_join(F.slice(fields, bounds[col_idx] + 1, field_count), ",")
        values[name] = when(has_text & (field_count > 0), value)

    aligned = join_lookup(
        parsed.select(*POSITION_COLUMNS, "fields", "pattern"), alignments, ["pattern"]
    )
    null_key_flags = array(*(is_null_like(normalize_text(key)) for key in dataset.keys))
    return aligned.withColumns(values).select(
        lit(dataset.name).alias("dataset"),
        *POSITION_COLUMNS,
        status.alias("status"),
        (~array_max(null_key_flags)).alias("has_key"),
        *dataset.columns,
    )


def repair_shifted_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair and union the stored click and item topics; columns a dataset lacks are null."""
    clicks, listings = run_concurrently(
        spark,
        lambda: repair_messages(read_input(spark, sf_dir, "click_topic"), CLICKS),
        lambda: repair_messages(read_input(spark, sf_dir, "item_topic"), ITEMS),
    )
    return clicks.unionByName(listings, allowMissingColumns=True)


def _message_pattern(message: Column) -> Column:
    """Remove spaces, mask digits as 9, and mask letters as A except at the start of a field."""
    digits_masked = translate(upper(message), "012345678 ", "999999999")
    return regexp_replace(digits_masked, r"(?<=[^,])\p{L}", "A")


def _decode_alignments(patterns: DataFrame, num_columns: int) -> DataFrame:
    """Compute the `bounds` of each `pattern`: the number of fields that precede each column."""
    shapes = split_fields(col("pattern"))
    is_example = size(shapes) >= num_columns
    num_examples = patterns.filter(is_example).agg(F.sum("count")).first()[0] or 1
    frequency = when(is_example, col("count") / num_examples).alias("share")
    fields = patterns.select(
        "pattern", frequency, posexplode(shapes).alias("place", "shape")
    )

    # The position just past the last column captures what follows a comma in that column.
    freqs = (
        F.sum(when(col("place") == pos, col("share"))) for pos in range(num_columns + 1)
    )
    # Leave one observation out, so that an outlier is not evidence for its own alignment.
    adjusted_freqs = (greatest(freq - 1 / num_examples, lit(0.0)) for freq in freqs)
    scores = array(*(log1p(freq / _UNSEEN_PROBABILITY) for freq in adjusted_freqs))
    shape_scores = materialize(
        fields.groupBy("shape").agg(scores.alias("scores")), "shapes"
    )

    ordered_scores = sort_array(collect_list(struct("place", "scores")))["scores"]
    return (
        join_lookup(fields, shape_scores, ["shape"])
        .repartition(estimate_task_count(fields), "pattern")
        .groupBy("pattern")
        .agg(_viterbi_bounds(ordered_scores, num_columns).alias("bounds"))
    )


def _viterbi_bounds(field_scores: Column, num_columns: int) -> Column:
    """Find the most likely bounds by Viterbi decoding, given each field's per-column scores.

    State `n` holds the `score` and `bounds` of the best alignment so far that has consumed `n`
    columns.
    """

    def make_state(score: Column, bounds: Column) -> Column:
        return struct(score.alias("score"), bounds.alias("bounds"))

    def add_score(state: Column, delta: Column | float) -> Column:
        return make_state(state["score"] + delta, state["bounds"])

    def assign_field(state: Column, col_idx: Column) -> Column:
        bounds = transform(
            state["bounds"], lambda bound, i: bound + (i > col_idx).cast("int")
        )
        return make_state(state["score"], bounds)

    zero_bounds = array_repeat(lit(0), num_columns + 1)
    unreachable = make_state(lit(-math.inf), zero_bounds)

    def advance_states(states: Column, scores: Column) -> Column:
        best_states = []
        for col_idx in range(num_columns):
            # Continuations of an inner column cannot be learned, so assume they resemble the column.
            continuation_score = _COMMA_SCORE + scores[col_idx] / 2
            if col_idx == num_columns - 1:
                continuation_score = when(
                    scores[num_columns] > 0, scores[num_columns]
                ).otherwise(_COMMA_SCORE)
            new_column_states = (
                add_score(states[n], scores[col_idx] + (col_idx - n) * _SKIP_SCORE)
                for n in range(col_idx + 1)
            )
            best_states.append(
                greatest(
                    add_score(states[col_idx + 1], continuation_score),
                    *new_column_states,
                )
            )
        return array_prepend(transform(array(*best_states), assign_field), unreachable)

    def select_best_bounds(states: Column) -> Column:
        final_states = (
            add_score(states[n], (num_columns - n) * _SKIP_SCORE)
            for n in range(num_columns + 1)
        )
        return greatest(*final_states)["bounds"]

    initial_states = array(
        make_state(lit(0.0), zero_bounds), *[unreachable] * num_columns
    )
    state_type = "array<struct<score: double, bounds: array<int>>>"
    return aggregate(
        field_scores,
        initial_states.cast(state_type),
        advance_states,
        select_best_bounds,
    )
