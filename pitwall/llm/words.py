"""Word positions and word hashes of Arrow text columns, in numpy.

A word is a run of characters other than the space and the control
characters tab, line feed, vertical tab, form feed and carriage return. The
functions work on the UTF-8 bytes of a whole column at once, so no Python
object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a regular expression for Spark SQL.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[ord("A"): ord("Z") + 1] = _BYTE_VALUE[ord("a"): ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    forward = np.full(length, _BASE)
    backward = np.full(length, _BASE_INVERSE)
    forward[0] = backward[0] = 1
    return np.cumprod(forward), np.cumprod(backward)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the offset at which each text starts
    (with the total length last). A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most_bytes: int = 1 << 20):
    """Start and length of runs of rows that hold about ``most_bytes`` of text each, to bound a task's memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield start, stop - start
        start = stop


def in_slices(function):
    """``function`` of a text column, applied to a few megabytes of text at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = [function(texts.slice(*part)) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else function(texts)

    return apply


@dataclass
class Words:
    """Words of a batch of texts, in order. ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def _blocks(data: np.ndarray, limit: int):
    """Ranges of at most ``limit`` bytes that end at a space (longer if a word is)."""
    start = 0
    while start < len(data):
        end = min(start + limit, len(data))
        while end < len(data):
            space = np.flatnonzero(_SPACE[data[end: end + limit]])
            if len(space):
                end += int(space[0])
                break
            end = min(end + limit, len(data))
        yield start, end
        start = end


def split_words(data: np.ndarray, offsets: np.ndarray, ignore_case: bool = False) -> Words:
    """Find and hash the words of texts given as ``utf8`` returns them.
    ``ignore_case`` makes A-Z equal to a-z in the hashes."""
    values = _BYTE_VALUE_LOWER if ignore_case else _BYTE_VALUE
    hashes, starts, ends = [], [], []
    for low, high in _blocks(data, _BLOCK_BYTES):
        part = data[low:high]
        gap = np.ones(len(part) + 1, dtype=bool)
        gap[:-1] = _SPACE[part]
        begins = ~gap[:-1]
        begins[1:] &= gap[:-2]
        cuts = offsets[np.searchsorted(offsets, low): np.searchsorted(offsets, high)] - low
        begins[cuts[cuts < len(part)]] = ~gap[cuts[cuts < len(part)]]
        begin = np.flatnonzero(begins)
        if not len(begin):
            continue
        stops = gap[1:].copy()
        stops[cuts[cuts > 0] - 1] = True
        stop = np.flatnonzero(stops & ~gap[:-1]) + 1
        forward, backward = _powers(max(_BLOCK_BYTES, len(part)))
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * forward[: len(part)], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * backward[begin]))
        starts.append(begin + low)
        ends.append(stop + low)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(join(hashes, np.uint64), start, join(ends, np.int64), np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for k in range(1, width):
        out = out * _BASE + hashes[k: k + count]
    return mix(out)
