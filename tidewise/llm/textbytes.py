"""Vectorised helpers over the UTF-8 bytes of many texts at once.

Tasks get texts as Arrow batches.  These functions view a batch as one byte
array with text boundaries, so that hashing words or byte windows is a handful of
numpy passes instead of a Python loop over characters.  Work is cut into runs of
whole texts of about ``RUN_BYTES``, which bounds the temporary arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    have = _powers[kind]
    if len(have) < n:
        factor = np.full(max(n, 2 * len(have)), _BASE if kind == "up" else _INVERSE, np.uint64)
        factor[0] = 1
        have = _powers[kind] = np.multiply.accumulate(factor)
    return have[:n]


def runs(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) for runs of whole texts; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def window_runs(column: pa.Array | pa.ChunkedArray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Like ``runs``, with the place in its text at which the first text of a run begins.

    A text longer than a run comes in pieces that overlap by ``length`` - 1 bytes: each window of ``length`` bytes
    lies in exactly one piece, and memory does not grow with the text.
    """
    for first, data, offsets in runs(column):
        if len(offsets) > 2 or len(data) <= RUN_BYTES + length:
            yield first, data, offsets, 0
            continue
        for start in range(0, len(data) - length + 1, RUN_BYTES):
            piece = data[start:start + RUN_BYTES + length - 1]
            yield first, piece, np.array([0, len(piece)]), start


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hash`` reads the hash of any byte span from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end] that do not depend on where the span lies."""
    return mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text index) of the runs of bytes other than ASCII white space, per text."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edge = np.diff(inside)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    joined = cut & (inside[:-1] == 1) & (inside[1:] == 1)
    starts = np.flatnonzero((edge == 1) | joined)
    ends = np.flatnonzero((edge == -1) | joined)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1
