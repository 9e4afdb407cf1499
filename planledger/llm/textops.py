"""Whole-batch text work with numpy: words, hashes and shingles of Arrow text columns.

A word is a run of bytes that are neither a space nor one of the controls 9 to
13; A-Z count as a-z.  Everything works on UTF-8 bytes of many documents at
once, so the cost per document is small and no text is cut short.  Hashes are
64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer document is worked on alone.
SLICE_BYTES = 2_000_000
#: Longest run of bytes hashed as one sum; such sums can be equal for different runs of 1,024 bytes and more.
BLOCK_BYTES = 512

_random = np.random.default_rng(20240607)
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_FOLDED_CODE[_IS_SPACE] = 0
with np.errstate(over="ignore"):
    _PLACE = np.cumprod(np.full(65536, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, byte offsets of the rows) of consecutive rows; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + SLICE_BYTES, "right")) - 1)
        yield low, high, data[ends[low]: ends[high]], ends[low: high + 1] - ends[low]
        low = high


def _long_hashes(codes: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``segment_hashes`` where some segments are long: blocks are hashed, and their hashes summed by place.

    A block without any code, such as white space behind a word, adds nothing.
    """
    blocks = -(-length // BLOCK_BYTES)
    first = np.cumsum(blocks) - blocks
    number = np.arange(blocks.sum()) - np.repeat(first, blocks)
    found = segment_hashes(codes, np.repeat(starts, blocks) + number * BLOCK_BYTES)
    return np.add.reduceat(found * np.where(number == 0, np.uint64(1), _PLACE[number & 0xFFFF]), first)


def segment_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each segment that begins at ``starts`` (the first at 0 or later) and ends before the next."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = starts[0]
    length = np.diff(np.append(starts, len(codes)))
    if length.max() > BLOCK_BYTES:
        return _long_hashes(codes, starts, length)
    place = (np.arange(len(codes) - first) - np.repeat(starts - first, length)) & 0xFFFF
    return mix(np.add.reduceat(codes[first:] * _PLACE[place], starts - first))


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Case-sensitive hash of each piece of text that begins at ``starts``."""
    return segment_hashes(_BYTE_CODE[data], starts)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, start of each word, index of each document's first word and the end)."""
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    return segment_hashes(_FOLDED_CODE[data], starts), starts, np.searchsorted(starts, offsets)


def shingles(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words and their bounds by document; a shorter text is one run."""
    count = np.diff(bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - bounds[:-1], runs)
    stop = np.repeat(bounds[1:], runs)
    total = np.zeros(ends[-1], np.uint64)
    padded = np.append(word_hashes, np.zeros(size, np.uint64))
    for k in range(size):
        total = total * _STEP + np.where(at + k < stop, padded[at + k], np.uint64(k + 1))
    return mix(total), ends
