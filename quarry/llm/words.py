"""Words of texts: native column expressions, and 64-bit word hashes for whole Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# All ASCII bytes but letters and digits; between them stand the terms of search and subword models.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]


def split_words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


class Words(NamedTuple):
    """Words of a batch in order: hash of the word in ASCII lower case, row, first and last byte."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[pa.Array]:
    """``texts`` without NULLs in consecutive parts of about ``size`` bytes, each text whole."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts on end, and where each text begins, with the end of the last."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the low and high bits of the result."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, n of each."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors)
    return _POWERS


def hashed_words(texts: pa.Array, separators: np.ndarray = _IS_SPACE) -> Words:
    """The words of a part given by ``slices``; ``separators`` marks the bytes that end a word."""
    data, offsets = text_bytes(texts)
    solid = ~separators[data]
    breaks = np.zeros(len(data) + 1, bool)  # before these bytes a text begins
    breaks[offsets] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | breaks[1:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Words(hashes, rows, starts, ends)


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rolling hash of each range of words; equal for equal words wherever they stand."""
    powers, inverses = _powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of ``size`` consecutive words, whatever texts they belong to."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(hashes, starts, starts + size)
