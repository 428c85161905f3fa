"""Words and hashes of whole texts, worked out on Arrow buffers with numpy.

Texts stay UTF-8 bytes: a column of texts is one buffer with a bound per row, and word
classes are tables over byte values, so no Python string is made for a row or a word.
Every byte of a non-ASCII character is 0x80 or more, so a class that holds all of these
never cuts a character in two.

Hashes are 64-bit and depend only on the hashed bytes, so they agree between rows,
tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~SPACE
#: Digits, ASCII letters and all of non-ASCII text.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all bits (the splitmix64 finaliser)."""
    values = values + _ODD
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


#: A random value for each byte; in FOLDED, A to Z have those of a to z.
VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED = VALUES.copy()
FOLDED[0x41:0x5B] = VALUES[0x61:0x7B]

_up = _down = np.ones(1, np.uint64)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base, and of its inverse modulo 2**64."""
    global _up, _down
    if len(_up) < size:
        size = max(size, PIECE + 1)
        base = int(VALUES[0]) | 1
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _up, _down = tables
    return _up, _down


def pieces(texts: pa.Array, size: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, end row, bytes, and bounds of the rows.

    NULL counts as an empty text. A longer text makes a run of its own.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def spans(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes of one class other than 0, none across a row's bound.

    ``kind`` gives each byte value its class. Returns the runs' starts and ends in
    ``data``, and for each row the number of runs before it, with the total at the end.
    """
    of = kind[data]
    if not len(of):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    edge = np.empty(len(of) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(of[1:], of[:-1], out=edge[1:-1])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    inside = of[at[:-1]] != 0
    starts, ends = at[:-1][inside], at[1:][inside]
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = VALUES) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        end = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE, "right")))
        low, high = starts[first], ends[end - 1]
        up, down = _powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=sums[1:])
        a, b = starts[first:end] - low, ends[first:end] - low
        out[first:end] = (sums[b] - sums[a]) * down[a]
        first = end
    return mix(out)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive hashes, in their order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= _ODD
        total += hashes[k:k + count]
    return mix(total)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each span, from the counts that ``spans`` returns."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each row's list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def columns(**named: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow struct column from one array for each field."""
    return pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in named.values()], names=list(named))
