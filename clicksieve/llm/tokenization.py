"""Encode documents to SentencePiece ids using the relational `lattice`, and decode them.

Text is split into *words* between characters that are never adjacent in any piece, so words can be
segmented independently. Shuffling every word would cost many times the size of the corpus, so each
block of documents is dictionary-encoded as its distinct words and a compressed code per occurrence:

1. Each block hash-partitions its distinct words into buckets (the `lane` column). A code combines
   a bucket and an index within it.
2. Each bucket deduplicates the words of many blocks, and each distinct word is segmented once.
3. The ids are joined back to the blocks, where they replace the codes.

To limit skew, a word is emitted once per block regardless of its frequency, and only a bounded
number of blocks share a set of buckets.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from clicksieve.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    chunk_slices,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from clicksieve.llm.corpus import read_table, unpack_row, pack_row
from clicksieve.llm.lattice import MAX_WORD_LENGTH, SPACE, Vocabulary, segment_words
from clicksieve.llm.words import text_chunk_slices
from clicksieve.operators.skew import estimate_size_bytes
from clicksieve.scratch import ensure_materialised

_LANES = 256
# Bytes of stored input per set of buckets and per word segmentation task.
_BYTES_PER_LANE_SET = 2**32
_BYTES_PER_TASK = 2**19

_PART_BYTES = 2**20
_PAIR_SLOTS = 2**20
_DECODED_IDS = 2**18

# Protobuf fields appended to a serialised model to override its `normalizer_spec`: an empty
# `precompiled_charsmap`, with `add_dummy_prefix` and `remove_extra_whitespaces` disabled.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = 2**25
) -> DataFrame:
    """Replace `text` with `ids`, the piece ids that SentencePiece produces for the whole text.

    `n_tokens` is the number of ids, and `round_trip` is true if decoding them reproduces the text
    exactly. A null text gives null ids and an empty text gives an empty list. Rows are encoded
    independently, regardless of their id. A run of more than `MAX_WORD_LENGTH` characters with no
    guaranteed boundary is split at the model's own piece boundaries before it enters the lattice,
    so its ids are also exact.

    Args:
        block_bytes: Target size of the text in a block. Does not affect the result.
    """
    docs = ensure_materialised(docs, "documents")
    rows = docs.select(struct("*").withField("text", lit(False)).alias("row"), "text")
    pack = partial(_pack_blocks, _PreTokenizer(vocabulary), block_bytes)
    # Both consumers of `parts` read all its columns, so Spark scans and shuffles it only once.
    parts = rows.mapInArrow(pack, "block bigint, part int, payload binary").repartition(
        "block"
    )

    size = estimate_size_bytes(docs)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    num_bucket_sets = max(1, math.ceil(size / _BYTES_PER_LANE_SET))
    num_partitions = min(num_bucket_sets * _LANES, max(cores, size // _BYTES_PER_TASK))
    bucket = pmod("block", lit(num_bucket_sets)) * _LANES + col("lane")
    words = (
        parts.mapInArrow(_word_lists, "block bigint, lane bigint, words array<string>")
        .withColumn("lane", bucket)
        .repartition(num_partitions, "lane")
        .select("lane", "block", posexplode("words").alias("place", "word"))
        .groupBy("word", "lane")
        .agg(collect_list(struct("block", "place")).alias("uses"))
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"]
    segmentations = (
        segment_words(words, vocabulary, ["word", "lane"])
        .select("lane", "ids", inline("uses"))
        .groupBy("block", "lane")
        .agg(ordered_ids.alias("words"))
        .select(
            "block",
            (col("lane") % _LANES).alias("lane"),
            flatten("words").alias("ids"),
            transform("words", lambda ids: F.size(ids).cast("smallint")).alias("sizes"),
        )
    )
    schema = rows.drop("text").schema.add("ids", ArrayType(IntegerType()))
    blocks = parts.groupBy("block").cogroup(segmentations.groupBy("block"))
    detokenizer = _Detokenizer(vocabulary.model)
    encoded = blocks.applyInArrow(
        lambda parts, segmentations: _unpack_block(parts, segmentations, detokenizer),
        schema.add("round_trip", "boolean"),
    )
    ids = col("ids")
    n_tokens = zeroifnull(array_size("ids"))
    return unpack_row(
        encoded, ids=ids, n_tokens=n_tokens, round_trip=col("round_trip")
    ).drop("text")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into `text`, the original text as normalised by the model.

    As in SentencePiece, the whitespace marker decodes to a space, control pieces to an empty
    string, and invalid UTF-8 to U+FFFD. A null `ids` array gives a null text; a null or
    out-of-vocabulary element is treated as the unknown piece.
    """
    detokenizer = _Detokenizer(vocabulary.model)
    text = arrow_udf(
        lambda ids: pa.array(detokenizer.texts(ids), pa.string()), "string"
    )("ids")
    return unpack_row(encoded.select(pack_row(), text.alias("text")), text=col("text"))


def tokenized_documents(
    spark: SparkSession, sf_dir: str, model: str | None = None
) -> DataFrame:
    """Return the piece ids of every stored document; `model` is passed to `Vocabulary.load`."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode(docs, Vocabulary.load(model))


class _PreTokenizer:
    """Normalises texts and splits them into words."""

    def __init__(self, vocabulary: Vocabulary):
        self._model = vocabulary.model
        pieces = vocabulary.table["piece"].to_pylist()
        pairs = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        # Hash collisions between pairs are harmless: they only make some words longer than needed.
        self._is_border = np.ones(_PAIR_SLOTS, bool)
        self._is_border[self._pair_slots("".join(pairs))[::2]] = False

    def words(self, texts: Sequence[str | None]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words and the offsets that delimit each text's words."""
        normalised = [self._model.normalize(text or "") for text in texts]
        joined = "".join(normalised)
        text_starts = sizes_to_offsets([len(text) for text in normalised])
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = self._is_border.take(self._pair_slots(joined))
        is_boundary[text_starts] = True
        splits = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(splits) > MAX_WORD_LENGTH):
            is_boundary[
                splits[run] + self._safe_cuts(joined[splits[run] : splits[run + 1]])
            ] = True
        # Only a run of unknown characters can still be too long, and it can be split anywhere.
        splits = np.flatnonzero(is_boundary)
        splits = np.append(
            concat_ranges(
                splits[:-1], -(-np.diff(splits) // MAX_WORD_LENGTH), MAX_WORD_LENGTH
            ),
            len(joined),
        )

        data = joined.encode() + b" "
        offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[splits]
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.string(), len(splits) - 1, buffers)
        return words, np.searchsorted(splits, text_starts)

    def _safe_cuts(self, run: str) -> np.ndarray:
        """Return piece boundaries at which to split a long run, about `MAX_WORD_LENGTH / 2` apart.

        No merge crosses such a boundary and the best path passes through it, so segmenting each
        side separately gives the same result as segmenting the whole run.
        """
        ends = np.cumsum(
            [self._width(piece) for piece in self._verbatim.encode(run, out_type=str)]
        )
        return ends[np.diff(ends // (MAX_WORD_LENGTH // 2), prepend=0) > 0]

    def _width(self, piece: str) -> int:
        """Return a piece's length in characters; for byte fallback, only the lead byte counts."""
        if self._model.is_byte(self._model.piece_to_id(piece)):
            return int(int(piece[1:-1], 16) & 0xC0 != 0x80)
        return len(piece)

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        """The model with normalisation disabled, for text that is already normalised."""
        return SentencePieceProcessor(
            model_proto=self._model.serialized_model_proto() + _IDENTITY_NORMALIZER_SPEC
        )

    @staticmethod
    def _pair_slots(text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        return (code_points[:-1] * 4099 + code_points[1:]) & (_PAIR_SLOTS - 1)


class _Detokenizer:
    """Decodes lists of piece ids into texts."""

    def __init__(self, model: SentencePieceProcessor):
        self._spellings = pa.array(
            [_decode_piece(model, i) for i in range(model.vocab_size())]
        )
        self._unknown = model.unk_id()
        self._prefix = b" " if model.normalize("a").startswith(SPACE) else b""

    def texts(self, id_lists: pa.Array) -> Iterator[str | None]:
        """Yield the decoded text of each list, or `None` for a null list."""
        for rows in chunk_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _DECODED_IDS
        ):
            ids, offsets = from_lists(id_lists[rows])
            ids = ids.fill_null(self._unknown).to_numpy()
            is_known = (ids >= 0) & (ids < len(self._spellings))
            pieces = self._spellings.take(np.where(is_known, ids, self._unknown))
            joined = pc.binary_join(to_list_array(pieces, offsets), b"").to_pylist()
            for data, is_null in zip(joined, id_lists[rows].is_null().to_pylist()):
                yield (
                    None
                    if is_null
                    else data.removeprefix(self._prefix).decode(errors="replace")
                )


def _digests(texts: Iterable[str | None]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh3_64_intdigest((t or "").encode()) for t in texts), np.uint64
    )


def _pack_blocks(
    pre_tokenizer: _PreTokenizer, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise blocks into rows of `block`, `part` and `payload`.

    Part 0 holds the words of each bucket, and the remaining parts hold the documents.
    """
    hasher = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
    for block in _blocks(pre_tokenizer, block_bytes, batches):
        _release_unused_memory()
        payloads = [_serialize_batch(part) for part in _dictionary_encode_block(block)]
        block.clear()
        _release_unused_memory()
        hasher.update(payloads[0])
        part_ids = np.arange(len(payloads), dtype=np.int32)
        block_ids = np.full(len(payloads), hasher.intdigest(), np.uint64).view(np.int64)
        yield pa.record_batch(
            {"block": block_ids, "part": part_ids, "payload": payloads}
        )


def _blocks(
    pre_tokenizer: _PreTokenizer, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield blocks as lists of parts, with `words` dictionary-encoded separately in each part."""
    block, size = [], 0
    for batch in batches:
        for part in (
            batch[rows] for rows in text_chunk_slices(batch["text"], _PART_BYTES)
        ):
            texts = part["text"].to_pylist()
            words, offsets = pre_tokenizer.words(texts)
            columns = {
                # Copy the column so that the batch holding the texts can be freed.
                "row": pa.concat_arrays([part["row"]]),
                "is_null": part["text"].is_null(),
                "digest": _digests(texts),
                "words": to_list_array(pc.dictionary_encode(words), offsets),
            }
            block.append(pa.record_batch(columns))
            if (size := size + part.nbytes) >= block_bytes:
                yield block
                block, size = [], 0
    if block:
        yield block


def _dictionary_encode_block(
    block: Sequence[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the dictionary (one row per bucket), then each part with words replaced by codes."""
    part_words = [part["words"].values for part in block]
    merged = pc.dictionary_encode(
        pa.concat_arrays([words.dictionary for words in part_words])
    )
    indices = merged.indices.to_numpy()
    distinct = merged.dictionary
    starts = sizes_to_offsets([len(words.dictionary) for words in part_words])
    counts = np.zeros(len(distinct))
    for words, start, stop in zip(part_words, starts, starts[1:]):
        counts[indices[start:stop]] += np.bincount(words.indices.to_numpy())
    strings = (
        w
        for chunk in text_chunk_slices(distinct, 2**22)
        for w in distinct[chunk].to_pylist()
    )
    buckets = (_digests(strings) % _LANES).astype(np.int16)
    order = np.lexsort((-counts, buckets))
    sizes = np.bincount(buckets, minlength=_LANES)
    yield pa.record_batch(
        {"words": to_list_array(distinct.take(order), sizes_to_offsets(sizes))}
    )

    codes = np.empty(len(distinct), "<u4")
    codes[order] = concat_ranges(0, sizes) * _LANES + buckets[order]
    for part, words, start in zip(block, part_words, starts):
        part_codes = codes[indices[start + words.indices.to_numpy()]]
        # Frequent words have small indices, so splitting into byte planes lets the high bytes
        # compress well.
        planes = to_struct_array(
            **{f"byte{k}": part_codes.view(np.uint8)[k::4] for k in range(4)}
        )
        code_lists = to_list_array(planes, part["words"].offsets.to_numpy())
        yield part.drop_columns("words").append_column("codes", code_lists)


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for header in batch.filter(pc.equal(batch["part"], 0)).to_pylist():
            keys = {
                "block": np.full(_LANES, header["block"]),
                "lane": np.arange(_LANES),
            }
            yield pa.record_batch(
                keys | {"words": _deserialize_batch(header["payload"])["words"]}
            )


def _unpack_block(
    parts: pa.Table, segmentations: pa.Table, detokenizer: _Detokenizer
) -> pa.Table:
    """Return `row`, `ids` and `round_trip` for each document in a block."""
    _release_unused_memory()
    payloads, segmentations = parts.sort_by("part")["payload"], segmentations.sort_by(
        "lane"
    )
    (ids, _), (sizes, _) = (
        from_lists(segmentations[name].combine_chunks()) for name in ("ids", "sizes")
    )
    _, bucket_offsets = from_lists(_deserialize_batch(payloads[0].as_py())["words"])
    if bucket_offsets[-1] != len(sizes):
        raise RuntimeError("The documents changed while they were being encoded")
    ids_by_word = to_list_array(ids, sizes_to_offsets(sizes.to_numpy()))

    encoded = []
    for part in (_deserialize_batch(payload.as_py()) for payload in payloads[1:]):
        planes, offsets = from_lists(part["codes"])
        codes = np.stack([plane.to_numpy() for plane in planes.flatten()], axis=1).view(
            "<u4"
        )[:, 0]
        words = ids_by_word.take(bucket_offsets[codes % _LANES] + codes // _LANES)
        id_lists = pa.ListArray.from_arrays(
            words.offsets.take(offsets), words.values, mask=part["is_null"]
        )
        round_trip = _digests(detokenizer.texts(id_lists)) == part["digest"].to_numpy()
        columns = {"row": part["row"], "ids": id_lists, "round_trip": round_trip}
        encoded.append(pa.record_batch(columns))
    return pa.Table.from_batches(encoded)


def _release_unused_memory() -> None:
    """Free unused Arrow memory; otherwise the pool keeps a block's worth until the worker exits."""
    pa.default_memory_pool().release_unused()


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload, options=options).read_next_batch()


def _decode_piece(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(SPACE, " ").encode()
