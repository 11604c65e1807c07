"""Executor-side steps of `repeats`: parse passages into phrases, search buckets, remove spans."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clicksieve.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    chunk_slices,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    to_list_array,
    to_struct_array,
)
from clicksieve.llm.suffix_array import (
    MAX_STRINGS,
    longest_previous_factors,
    minimizers,
    sort_suffixes,
)
from clicksieve.llm.words import text_chunk_slices

# Documents are keyed by id plus a `tag` derived from the text, since ids may be null or duplicated.
DOCUMENT_KEYS = ["doc", "tag"]
POSITION_KEYS = [*DOCUMENT_KEYS, "start"]
SPAN_SCHEMA = "doc bigint, tag bigint, start bigint, end bigint"
PHRASE_SCHEMA = f"{SPAN_SCHEMA}, origin bigint, bucket bigint, digest bigint"
DATA_SCHEMA = "doc bigint, tag bigint, start bigint, bucket bigint, is_crowded boolean, data binary"
REMOVAL_RESULT_TYPE = "kept binary, removed array<struct<start: bigint, end: bigint>>"

Batches = Iterator[pa.RecordBatch]

_PHRASES_PER_BATCH = 2**18
_SORTED_BYTES = 2**21


def parse(length: int, keep_first: bool, gram: int, passages: Batches) -> Batches:
    """Split passages into phrases using minimizers of `gram` bytes.

    Identical phrases processed together are deduplicated map-side, keeping the first. Repeats
    found this way are emitted as spans, which are rows with a null bucket.
    """
    for batch in passages:
        chunks, num_phrases = [], 0
        for chunk in _extract_phrases(batch["data"], length, gram):
            chunks.append(chunk)
            if (num_phrases := num_phrases + chunk.shape[1]) >= _PHRASES_PER_BATCH:
                yield from _combine(batch, np.hstack(chunks), keep_first)
                chunks, num_phrases = [], 0
        if chunks:
            yield from _combine(batch, np.hstack(chunks), keep_first)


def fetch(passages: Batches) -> Batches:
    """Explode each passage's `spans` into one row per span, including the span's bytes."""
    for batch in (
        batch[chunk] for batch in passages for chunk in text_chunk_slices(batch["data"])
    ):
        spans, offsets = from_lists(batch["spans"])
        rows, texts = offsets_to_row_indices(offsets), batch["data"].to_pylist()
        origins = batch["origin"].to_numpy()[rows]
        starts, ends = (
            spans.field(name).to_numpy() - origins for name in ("start", "end")
        )
        byte_ranges = zip(rows.tolist(), starts.tolist(), ends.tolist())
        columns = {name: batch[name].take(rows) for name in DOCUMENT_KEYS}
        columns |= {
            name: spans.field(name) for name in ("start", "bucket", "is_crowded")
        }
        yield pa.record_batch(
            columns | {"data": [texts[row][i:j] for row, i, j in byte_ranges]}
        )


def search(length: int, keep_first: bool, buckets: Batches) -> Batches:
    """Find repeated spans among each bucket's `phrases`; small buckets are sorted together."""
    for batch in buckets:
        phrases, offsets = from_lists(batch["phrases"])
        suffix_counts = pc.binary_length(phrases.field("data")).to_numpy() - length + 1
        for chunk in chunk_slices(
            row_sums(suffix_counts, offsets), _SORTED_BYTES // length
        ):
            chunk_phrases = phrases[offsets[chunk.start] : offsets[chunk.stop]]
            yield _find_repeats_in_phrases(
                pa.RecordBatch.from_struct_array(chunk_phrases), length, keep_first
            )


def remove_spans(texts: pa.Array, spans: pa.Array, align_to_chars: bool) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them; `kept` is null if a text has none."""
    spans, offsets = from_lists(spans)
    endpoints = np.stack(
        [spans.field("start").to_numpy(), spans.field("end").to_numpy()]
    )
    cleaned_texts = [None] * len(texts)
    span_counts = np.zeros(len(texts), int)
    removed_spans = []
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        text = texts[row].as_py()
        starts, ends = np.sort(endpoints[:, offsets[row] : offsets[row + 1]])
        is_group_start = np.append(True, starts[1:] > ends[:-1])
        merged = list(
            zip(
                starts[is_group_start].tolist(),
                ends[np.roll(is_group_start, -1)].tolist(),
            )
        )
        if align_to_chars:
            merged = [
                (
                    _align_to_char_boundary(text, i, 1),
                    _align_to_char_boundary(text, j, -1),
                )
                for i, j in merged
            ]
            merged = [(start, end) for start, end in merged if start < end]
        boundaries = [0, *(offset for span in merged for offset in span), len(text)]
        cleaned_texts[row] = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        span_counts[row] = len(merged)
        removed_spans += merged
    starts, ends = np.array(removed_spans, np.int64).reshape(-1, 2).T
    return to_struct_array(
        kept=pa.array(cleaned_texts, pa.binary()),
        removed=to_list_array(
            to_struct_array(start=starts, end=ends), sizes_to_offsets(span_counts)
        ),
    )


def _extract_phrases(
    passages: pa.Array, length: int, gram: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one column per phrase: passage index, start, end, bucket and digest.

    A passage is split into segments only when it is alone in its chunk, so its phrases do not
    depend on neighbouring passages.
    """
    for chunk in text_chunk_slices(passages, MAX_STRINGS):
        texts = passages[chunk].to_pylist()
        data = b"".join(texts)
        offsets = sizes_to_offsets([len(text) for text in texts])
        start_limits = np.maximum(offsets[:-1], offsets[1:] - length + 1)
        boundaries = np.append(offsets, start_limits)
        for base in range(0, len(data) - length + 1, MAX_STRINGS):
            segment = np.frombuffer(
                data[base : base + MAX_STRINGS + length - 1], np.uint8
            )
            anchors, hashes = minimizers(segment, length, gram)
            is_phrase_start = run_start_mask(anchors)
            is_phrase_start[
                boundaries[(boundaries > base) & (boundaries < base + len(anchors))]
                - base
            ] = True
            starts = np.flatnonzero(is_phrase_start) + base
            ends = np.append(starts[1:], base + len(anchors)) + length - 1
            rows = np.searchsorted(offsets, starts, "right") - 1
            rows, starts, ends = np.stack([rows, starts, ends])[
                :, starts < start_limits[rows]
            ]

            phrase_bytes = map(
                data.__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, phrase_bytes), np.uint64
            )
            keys = np.stack([hashes[anchors[starts - base]], digests]).view(np.int64)
            row_offsets = offsets[rows]
            yield np.stack(
                [rows + chunk.start, starts - row_offsets, ends - row_offsets, *keys]
            )


def _combine(
    passages: pa.RecordBatch, phrases: np.ndarray, keep_first: bool
) -> Batches:
    rows, starts, ends, buckets, digests = phrases
    doc_ids, tags, origins = (
        passages[name].to_numpy()[rows] for name in [*DOCUMENT_KEYS, "origin"]
    )
    starts, ends = starts + origins, ends + origins
    order = np.lexsort((starts, tags, doc_ids, buckets ^ digests))
    is_group_start = run_start_mask(buckets[order], digests[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    if keep_first:
        is_repeat = (
            (doc_ids != doc_ids[first_idx])
            | (tags != tags[first_idx])
            | (starts != starts[first_idx])
        )
    else:
        is_repeat = np.bincount(first_idx)[first_idx] > 1

    names = [*POSITION_KEYS, "end", "origin", "bucket", "digest"]
    columns = np.stack([doc_ids, tags, starts, ends, origins, buckets, digests])
    yield pa.record_batch(
        list(columns[:, first_idx == np.arange(len(first_idx))]), names=names
    )
    run_starts, run_ends = _flagged_runs(is_repeat, rows)
    nulls = [pa.nulls(len(run_starts), pa.int64())] * 3
    yield pa.record_batch(
        [*columns[:3, run_starts], ends[run_ends], *nulls], names=names
    )


def _find_repeats_in_phrases(
    phrases: pa.RecordBatch, length: int, keep_first: bool
) -> pa.RecordBatch:
    phrases = phrases.sort_by([(name, "ascending") for name in POSITION_KEYS])
    texts = phrases["data"].to_pylist()
    sizes = np.array([len(text) for text in texts])
    suffix_counts = sizes - length + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    positions, lcp = sort_suffixes(
        data, concat_ranges(sizes_to_offsets(sizes)[:-1], suffix_counts), length
    )

    match_lengths = longest_previous_factors(positions, lcp, length)
    if not keep_first:
        match_lengths = np.maximum(
            match_lengths, longest_previous_factors(-positions, lcp, length)
        )
    is_repeat = np.zeros(len(positions), bool)
    is_repeat[positions] = match_lengths >= length

    rows = offsets_to_row_indices(sizes_to_offsets(suffix_counts))
    starts = concat_ranges(phrases["start"].to_numpy(), suffix_counts)
    run_starts, run_ends = _flagged_runs(is_repeat, rows)
    doc_keys = phrases.select(DOCUMENT_KEYS).take(rows[run_starts]).columns
    return pa.record_batch(
        [*doc_keys, starts[run_starts], starts[run_ends] + length],
        names=[*POSITION_KEYS, "end"],
    )


def _flagged_runs(flags: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true flags within a row."""
    is_run_start = run_start_mask(flags, rows)
    return np.flatnonzero(is_run_start & flags), np.flatnonzero(
        np.roll(is_run_start, -1) & flags
    )


def _align_to_char_boundary(text: bytes, offset: int, step: int) -> int:
    """Move `offset` to the nearest UTF-8 character boundary in the direction of `step`."""
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += step
    return offset
