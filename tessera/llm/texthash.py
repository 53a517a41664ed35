"""Vectorised word and shingle hashes of Arrow text columns.

A word is a run of bytes other than space and the control characters 9-13, with A-Z
lower-cased.  Words are found and hashed for a whole slice of documents at once, straight from
the Arrow buffers, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


#: One random 64-bit value per byte; in the second table A-Z have the values of a-z.
_CASED_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES = _CASED_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the largest size asked for."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(table)
    return table[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective finaliser, so every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows holding about SLICE_BYTES each.

    Null texts count as empty.  A row is never cut: one longer than a slice gets its own.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def range_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, any_case: bool = True) -> np.ndarray:
    """Hash of the bytes from each start to its stop; equal bytes have equal hashes anywhere."""
    values = _BYTE_VALUES if any_case else _CASED_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_RADIX, len(data)), out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _power_table(_RADIX_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (stops - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, index of each row's first word followed by the number of words)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[row_starts] = inside[row_starts]
    ends = inside[:-1] & ~inside[1:]
    last_bytes = offsets[1:][offsets[1:] > 0] - 1
    ends[last_bytes] = inside[last_bytes]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return range_hashes(data, starts, stops), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every shingle of ``size`` consecutive words; a row with fewer words has
    its whole sequence as the only one, a row without words none.  Repeats are kept."""
    counts = np.diff(firsts)
    rows = np.repeat(np.arange(len(counts)), counts)
    rolled = np.zeros(len(words), np.uint64)
    position = np.arange(len(words)) - firsts[:-1][rows]
    left = counts[rows] - position
    for k in range(size):
        part = mix(words[k:] + np.uint64(k + 1))
        rolled[:len(words) - k] += np.where(left[:len(words) - k] > k, part, np.uint64(0))
    keep = (left >= size) | (position == 0)
    return mix(rolled[keep]), rows[keep]


def distinct_by_row(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(each row's distinct hashes in ascending order, offsets of the rows in them)."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(n_rows + 1))
