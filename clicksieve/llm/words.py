"""Vectorised 64-bit hashing of words and word n-grams over batches of texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from clicksieve.llm.arrays import (
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    row_sums,
    splitmix64,
)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15

_SPACE = ord(" ")
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_ALL_BYTES = [bytes([code]) for code in range(256)]
_WHITESPACE_TRANSLATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
_PUNCTUATION_TRANSLATION = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _ALL_BYTES
)

# Intermediate arrays are many times larger than the input, so process texts in chunks of this size.
_CHUNK_BYTES = 2**18
_BYTES_PER_ROW = 256


class Words:
    """A tokenised batch of texts. `bounds` holds per-text word offsets; null texts have no words."""

    def __init__(self, texts: pa.Array, translation: bytes):
        raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self._data = np.frombuffer(
            b" ".join([b"", *raw, b""]).translate(translation), np.uint8
        )
        word_boundaries = np.flatnonzero(np.diff(self._data != _SPACE)) + 1
        self._starts = word_boundaries[::2]
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in raw])
        )

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, lowercasing only A-Z."""
        return cls(texts, _WHITESPACE_TRANSLATION)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenise on ASCII whitespace and punctuation."""
        return cls(pc.utf8_lower(texts), _PUNCTUATION_TRANSLATION)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `max_bytes` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        windows = uint64_windows(self._data)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = windows[starts] & _LOW_BYTES.take(remaining_bytes, mode="clip")
            return splitmix64(blocks + remaining_bytes.astype(np.uint64) * MULTIPLIER)

        hashes = hash_blocks(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        tail_hashes = hash_blocks(
            concat_ranges(self._starts[long_words] + 8, extra_blocks, 8),
            concat_ranges(lengths[long_words] - 8, extra_blocks, -8),
        )
        hashes[long_words] += row_sums(tail_hashes, sizes_to_offsets(extra_blocks))
        return hashes


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of `width`-word shingles; a shorter non-empty text yields one."""
    counts = np.diff(offsets)
    starts = sizes_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hashes
    combined = padded[:-width]
    for shift in range(1, width):
        combined = combined * MULTIPLIER + padded[shift : shift - width]
    sizes = np.maximum(counts - width + 1, counts > 0)
    return splitmix64(combined[concat_ranges(starts[:-1], sizes)]), sizes_to_offsets(
        sizes
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def text_chunk_slices(texts: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split the array into size-limited chunks of whole texts."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, limit
    )


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one chunk at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    return arrow_udf(apply, result_type)("text")
