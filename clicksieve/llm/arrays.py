"""NumPy helpers for the work inside tasks.

Rows of varying length are held as flat values plus `bounds`: row `i` is
`values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """The bounds of rows of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the row that it is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: ArrayLike, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """`sizes[i]` numbers from each `starts[i]` upwards, end to end."""
    bounds = sizes_to_offsets(sizes) * step
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(0, bounds[-1], step)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row; zero for an empty one."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled])
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before in any column."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def chunk_slices(sizes: ArrayLike, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices of a total size up to `limit`, or of one larger row."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def distinct_per_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each row's distinct values in ascending order: values, bounds and how often each occurred."""
    values = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    heads = run_start_mask(values)
    heads[bounds[bounds < len(values)]] = True
    kept = np.flatnonzero(heads)
    return (
        values[kept],
        np.searchsorted(kept, bounds),
        np.diff(kept, append=len(values)),
    )


def is_among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted, non-empty array, by binary search."""
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def to_list_array(values: ArrayLike, bounds: np.ndarray) -> pa.ListArray:
    """Rows as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The values and bounds of an Arrow column; a null row is an empty one."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Columns of equal length as one Arrow column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers evenly, one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class HashIndex:
    """Finds hashes among fixed `keys`, quickly where most of them are absent."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._mask = 2 ** min(24, (32 * len(keys)).bit_length()) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[keys & self._mask] = True

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in `hashes`, ascending, and in the keys of all equal pairs."""
        likely = np.flatnonzero(
            self._occupied.take((hashes & self._mask).astype(np.intp))
        )
        first = np.searchsorted(self._keys, hashes[likely], "left")
        counts = np.searchsorted(self._keys, hashes[likely], "right") - first
        return np.repeat(likely, counts), self._order[concat_ranges(first, counts)]
