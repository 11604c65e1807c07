"""Segment words into SentencePiece pieces using joins and Viterbi decoding in pure Spark SQL.

A word's substrings are joined to the piece table, and the matches form the edges of its lattice.
The minimum-cost path through the lattice is the segmentation.

In a unigram model, a piece's cost is its negative log probability. A BPE model has merge ranks
instead, and summing those would not reproduce its tokens. For BPE, a piece's cost is therefore the
*list* of merges that build it, each keyed by rank and then position. Costs are added by merging the
sorted lists and compared lexicographically. BPE always applies the best available merge, so its
output has the smallest list in that order, and the same algorithm reproduces its tokens exactly.
"""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    first,
    flatten,
    floor,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from clicksieve.functions.parsing import pushdown_barrier

# SentencePiece's whitespace marker.
SPACE = "▁"

# Maximum length of a word to segment, in characters.
MAX_WORD_LENGTH = 512

# Penalty that SentencePiece's unigram model adds to the maximum piece cost for unknown characters.
_UNKNOWN_PENALTY = 10.0

# Each piece on a path is encoded as one integer, a *step*: `_FIRST_STEP + start * _MAX_PIECES + id`.
# `_FIRST_STEP` is greater than any merge key.
_FIRST_STEP = 2**30
_MAX_PIECES = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model. Its size is bounded by the model file, so it is safe to broadcast.

    Attributes:
        table: The `piece`, `id` and `cost` of every piece that text can be encoded to.
    """

    model: SentencePieceProcessor
    table: pa.Table

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `.model` file, defaulting to `piece_bpe_32k.model` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(test(i) for test in special_checks)
        ]
        costs = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        cost_type = pa.float64()
        if not _is_unigram(model):
            rank_by_cost = {
                cost: rank for rank, cost in enumerate(sorted(set(costs.values())))
            }
            ranks = {piece: rank_by_cost[cost] for piece, cost in costs.items()}
            costs = {piece: _bpe_merge_keys(piece, ranks) for piece in ranks}
            cost_type = pa.list_(pa.int32())
        schema = pa.schema({"piece": pa.string(), "id": pa.int32(), "cost": cost_type})
        table = pa.table([list(costs), ids, list(costs.values())], schema=schema)
        return cls(model, table.drop_null())

    @property
    def is_bpe(self) -> bool:
        """Whether this is a BPE model, whose costs are merge lists rather than scalars."""
        return pa.types.is_list(self.table["cost"].type)


def segment_words(
    words: DataFrame, vocabulary: Vocabulary, keys: Sequence[str] = ("word",)
) -> DataFrame:
    """Add the piece `ids` of each `word`, a normalised string of 1 to `MAX_WORD_LENGTH` characters.

    `keys` must uniquely identify each row; no shuffle is needed if the input is partitioned by
    them. Out-of-vocabulary characters fall back to byte pieces if available, or else the unknown
    piece. Ties between equal-cost paths go to the one with the smaller ids.
    """
    pieces = words.sparkSession.createDataFrame(vocabulary.table)
    max_piece_len = max(map(len, vocabulary.table["piece"].to_pylist()))
    start = col("start")
    end = col("end")
    length = F.length("word")
    non_key_columns = [name for name in words.columns if name not in keys]
    edges = (
        words.withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn(
            "end", explode(sequence(start + 1, least(start + max_piece_len, length)))
        )
        .withColumn("piece", substring("word", start + 1, end - start))
        .join(broadcast(pieces), "piece", "left")
        .filter(col("id").isNotNull() | (end == start + 1))
        .select(
            *keys,
            _edge(vocabulary, max_piece_len).alias("edge"),
            # Keep the non-key values only on each word's first edge.
            *(when(end == 1, col(name)).alias(name) for name in non_key_columns),
        )
    )
    lattices = edges.groupBy(*keys).agg(
        collect_list("edge").alias("edges"),
        *(first(name, ignorenulls=True).alias(name) for name in non_key_columns),
    )
    decoded_df = lattices.withColumn(
        "steps", pushdown_barrier(_viterbi(vocabulary.is_bpe))
    )
    return decoded_df.select(*words.columns, _ids(vocabulary.model).alias("ids"))


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _bpe_merge_keys(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the keys of the merges that build a piece, or None if BPE cannot produce it."""
    boundaries, keys = list(range(len(piece) + 1)), []
    while len(boundaries) > 2:
        pairs = (
            (piece[start:end], start) for start, end in zip(boundaries, boundaries[2:])
        )
        candidates = [
            ranks[text] * MAX_WORD_LENGTH + pos for text, pos in pairs if text in ranks
        ]
        if not candidates:
            return None
        keys.append(min(candidates))
        del boundaries[boundaries.index(keys[-1] % MAX_WORD_LENGTH) + 1]
    return keys


def _edge(vocabulary: Vocabulary, max_piece_len: int) -> Column:
    """Build a lattice edge: a piece's `start`, `end` and single-piece `path`.

    A unigram path is a struct of cost and steps. A BPE path is one sorted list of merges followed
    by steps, so that of two paths with a common prefix, the one with an extra merge sorts first.
    """
    start = col("start")
    piece_id = coalesce("id", lit(vocabulary.model.unk_id()))
    steps = array(_FIRST_STEP + start * _MAX_PIECES + piece_id)
    if vocabulary.is_bpe:
        # Unrolled so that Spark can use codegen; `transform` would be interpreted.
        merges = array(*(get("cost", i) + start for i in range(max_piece_len)))
        path = concat(F.slice(merges, 1, col("end") - start - 1), steps)
    else:
        unk_cost = max(vocabulary.table["cost"].to_pylist()) + _UNKNOWN_PENALTY
        path = struct(
            coalesce("cost", lit(unk_cost)).alias("cost"), steps.alias("steps")
        )
    return struct("start", "end", path.alias("path"))


def _viterbi(is_bpe: bool) -> Column:
    """Compute the minimum-cost path to each position in a word; return the final path's steps."""

    def extend_path(best_paths: Column, edge: Column) -> Column:
        prefix = get(best_paths, edge["start"])
        suffix = edge["path"]
        if is_bpe:
            path = concat(prefix, suffix)
            return when(edge["end"] - edge["start"] > 1, sort_array(path)).otherwise(
                path
            )
        steps = concat(prefix["steps"], suffix["steps"])
        return struct(
            (prefix["cost"] + suffix["cost"]).alias("cost"), steps.alias("steps")
        )

    def append_best_path(best_paths: Column, position: Column) -> Column:
        incoming_edges = F.filter("edges", lambda edge: edge["end"] == position)
        candidates = transform(
            incoming_edges, lambda edge: extend_path(best_paths, edge)
        )
        return concat(best_paths, array(array_min(candidates)))

    if is_bpe:
        empty_path = array().cast("array<int>")
    else:
        empty_path = struct(lit(0.0), array()).cast(
            "struct<cost: double, steps: array<int>>"
        )
    positions = sequence(lit(1), F.length("word"))
    final_path = element_at(
        aggregate(positions, array(empty_path), append_best_path), -1
    )
    return (
        F.filter(final_path, lambda key: key >= _FIRST_STEP)
        if is_bpe
        else final_path["steps"]
    )


def _ids(model: SentencePieceProcessor) -> Column:
    """Decode `steps` to piece ids, with byte fallback for unknown characters if supported."""
    ids = transform("steps", lambda step: step % _MAX_PIECES)
    first_byte_id = model["<0x00>"]
    if not model.is_byte(first_byte_id):
        return ids

    def decode_step(step: Column) -> Column:
        position = floor((step - _FIRST_STEP) / _MAX_PIECES).cast("int") + 1
        hex_bytes = regexp_extract_all(
            F.hex(substring("word", position, 1)), lit("(..)")
        )
        byte_ids = transform(
            hex_bytes, lambda x: conv(x, 16, 10).cast("int") + first_byte_id
        )
        piece_id = step % _MAX_PIECES
        return when(piece_id == model.unk_id(), byte_ids).otherwise(array(piece_id))

    has_unknown = array_contains(ids, model.unk_id())
    return when(has_unknown, flatten(transform("steps", decode_step))).otherwise(ids)
