"""Vectorised word and shingle hashing over Arrow text columns.

Words are maximal runs of bytes outside ``\\x20`` and ``\\x09``-``\\x0D``, after lower-casing A-Z
only. Texts are handled in blocks of about half a megabyte, so a task's memory follows the block
and its longest text, not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_SHINGLE_FACTORS = _rng.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, bytes, offsets)``; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a block, and each text's first word position (one more entry at the end)."""
    global _powers
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    bounds = np.searchsorted(at, offsets)
    if not len(at):
        return np.empty(0, dtype=np.uint64), bounds
    spans = np.diff(np.append(at, len(data)))
    if spans.max() > len(_powers):
        _powers = np.multiply.accumulate(np.full(2 * int(spans.max()), _BASE, dtype=np.uint64))
    place = np.arange(at[0], len(data)) - np.repeat(at, spans)
    values = _BYTE_VALUES[LOWER[data[at[0] :]]] * _powers[place]
    values[~inside[at[0] :]] = 0
    return mix(np.add.reduceat(values, at - at[0])), bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes, and where each text's begin.

    A text with fewer words has its whole sequence as one shingle; a text without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < width))
    sums = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for j in range(width if len(sums) else 0):
        sums += words[j : j + len(sums)] * _SHINGLE_FACTORS[j]
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    out = np.empty(begin[-1], dtype=np.uint64)
    for i in np.flatnonzero(counts >= width):
        part = sums[bounds[i] : bounds[i + 1] - width + 1].copy()
        part.sort()
        out[begin[i] : begin[i + 1]] = part
    for i in short:
        own = words[bounds[i] : bounds[i + 1]]
        out[begin[i]] = (own * _SHINGLE_FACTORS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    keep = np.ones(len(out), dtype=bool)
    keep[1:] = out[1:] != out[:-1]
    keep[begin[:-1][begin[:-1] < len(out)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept[begin]
