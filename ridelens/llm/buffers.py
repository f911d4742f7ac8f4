"""Vectorised views of Arrow text columns, shared by the operators that read whole texts inside tasks.

Tasks get Arrow batches whose size in bytes is not bounded by their number of rows. `slices` cuts a batch into runs of
rows of a bounded total size, so that numpy temporaries stay small; a text beyond that bound comes alone.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each text in them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in runs of at most `size` bytes of text, or of one row."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    give_back_memory()


def give_back_memory() -> None:
    """Returns freed memory to the system.

    Allocators keep it for later, and a Python worker lives on between tasks, so that without this every worker holds on
    to what its most demanding task once needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {base: _powers(base, SLICE_BYTES + 1) for base in (_BASE, _BASE_INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _POWERS[base][:n] if n <= SLICE_BYTES + 1 else _powers(base, n)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span data[start:end], equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])


def word_spans(is_word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True that stay inside one text, and for each text the index of its first run.

    `at` holds the offsets of the texts; the last entry of the third result is the number of runs.
    """
    n = len(is_word)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    first = np.zeros(n + 1, bool)
    first[at] = True
    before = np.empty(n, bool)
    before[0], before[1:] = False, is_word[:-1]
    starts = np.flatnonzero(is_word & (~before | first[:n]))
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, is_word[1:]
    ends = np.flatnonzero(is_word & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def rolling_hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, Callable]:
    """The hash of every `width` consecutive bytes, and a function that hashes any spans (starts, ends)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    back = powers(_BASE_INVERSE, len(data) + 1)

    def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * back[starts])

    return mix((sums[width:] - sums[:-width]) * back[: len(data) + 1 - width]), spans
