"""Distinct words of Arrow text columns, so that per-word work is done once for all their occurrences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words between ASCII white space, the word number of every word of every text, and each text's offset.

    A null text has no words.
    """
    listed = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    at = listed.offsets.to_numpy().astype(np.int64)
    coded = listed.flatten().dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    at = at - at[0] if len(at) else np.zeros(1, np.int64)
    empty = np.flatnonzero(pc.equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False))
    if len(empty):  # before leading and after trailing white space
        real = codes != empty[0]
        at = np.append(0, np.cumsum(real))[at]
        codes = codes[real]
    return words, codes, at


def largest(values: np.ndarray, at: np.ndarray, otherwise: float) -> np.ndarray:
    """The largest of values[at[i]:at[i+1]] for each i."""
    out = np.full(len(at) - 1, otherwise, np.float64)
    full = np.diff(at) > 0
    if full.any():
        out[full] = np.maximum.reduceat(values, at[:-1][full])
    return out


def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of the rows values[at[i]:at[i+1]] for each i."""
    out = np.zeros((len(at) - 1, *values.shape[1:]), np.float64)
    full = np.diff(at) > 0
    if full.any():
        out[full] = np.add.reduceat(values, at[:-1][full], axis=0)
    return out
