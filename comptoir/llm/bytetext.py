"""Texts as flat byte arrays, so that numpy works on many documents at once.

Spark hands Arrow batches of binary text to the workers; ``slabs`` cuts a
batch into runs of whole documents of a few megabytes, which bounds the
memory of the vectorised steps whatever the batch or document size (a single
longer document makes a slab of its own).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Slab:
    """Documents ``rows`` of a batch: their bytes end to end, and where each begins."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a binary column; nulls have length zero."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def free_unused() -> None:
    """Give freed memory back to the system.

    Spark reuses Python workers, and an allocator keeps what one job has freed.  Without
    this an executor pays for the largest need of every job that it has run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slabs(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[Slab]:
    """The documents of a binary column in runs of about ``max_bytes``."""
    if len(column) == 0:
        return
    data, bounds = binary_buffers(column)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1
        end = min(max(end, at + 1), len(column))
        yield Slab(slice(at, end), data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at])
        at = end
    free_unused()


def squeezed(slab: Slab, folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slab's bytes mapped through the table ``folded``, whose zeros are
    separators, and each document's bounds in the result.  Every document begins
    with a separator, and runs of separators count as one."""
    n = len(slab.bounds) - 1
    symbols = np.zeros(len(slab.data) + n, np.uint8)
    body = np.ones(len(symbols), bool)
    heads = slab.bounds[:-1] + np.arange(n)
    body[heads] = False
    symbols[body] = folded[slab.data]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    keep[heads] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], kept_before[np.append(heads, len(symbols))]


def mixed(keys: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads keys that differ in few bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * MIX
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def word_spans(data: np.ndarray, bounds: np.ndarray,
               separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ``separators``, by default
    ASCII white space), and the index of each document's first word, closed by
    the number of words."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid[:-1]
    cuts = bounds[bounds < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as strings; they begin and end between characters."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    picked = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(picked)]).cast(pa.string())


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial prefix sums modulo 2^64, and the inverse powers that shift
    the hash of any substring to the origin."""
    base, inverse = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 1 << 64)
    with np.errstate(over="ignore"):
        powers = np.full(len(data) + 1, base, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        back = np.full(len(data) + 1, inverse, np.uint64)
        back[0] = 1
        np.cumprod(back, out=back)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return sums, back


def span_hashes(sums: np.ndarray, back: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes give equal hashes."""
    with np.errstate(over="ignore"):
        return mixed((sums[ends] - sums[starts]) * back[starts])
