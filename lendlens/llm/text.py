"""Vectorised tokenising and hashing of Arrow text columns.

A slice of documents is handled as one byte array. Tokens are runs of bytes of
one class, and the 64-bit hash of any byte range comes from prefix sums, so no
Python object is made per word. Equal byte ranges hash alike wherever they
stand, in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(fold_case: bool) -> np.ndarray:
    values = np.arange(256, dtype=np.uint64)
    if fold_case:
        values[65:91] += np.uint64(32)
    return mix(values + np.uint64(1))


EXACT_CODES = _codes(False)
FOLDED_CODES = _codes(True)  # A-Z count as a-z

# Byte classes: 0 white space (space, tab to carriage return), 1 word bytes, 2 punctuation.
WORD_CLASSES = np.ones(256, dtype=np.uint8)
WORD_CLASSES[[32, 9, 10, 11, 12, 13]] = 0
PUNCTUATION_CLASSES = WORD_CLASSES.copy()
PUNCTUATION_CLASSES[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


class _Powers:
    """Powers of the hash step and of its inverse, grown when a longer slice comes."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            factors = np.full(max(n, SLICE_BYTES + 1), _STEP, dtype=np.uint64)
            factors[0] = 1
            cls.up = np.cumprod(factors)
            factors[1:] = np.uint64(_STEP_INVERSE)
            cls.down = np.cumprod(factors)
        return cls.up, cls.down


class Slice(NamedTuple):
    """Documents first..last-1 of a batch as one byte array; document i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Tokens(NamedTuple):
    """Byte ranges of tokens, and for each document the index of its first token (one entry more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def documents(self) -> np.ndarray:
        """The document of each token."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of whole documents of about max_bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        part = offsets[first: last + 1]
        yield Slice(first, last, data[part[0]: part[-1]], part - part[0])
        first = last


def tokens(part: Slice, classes: np.ndarray = WORD_CLASSES) -> Tokens:
    """Maximal runs of bytes of one class other than 0, never across documents."""
    kind = np.zeros(len(part.data) + 1, dtype=np.uint8)
    kind[:-1] = classes[part.data]
    turn = np.empty(len(kind), dtype=bool)
    turn[0] = True
    np.not_equal(kind[1:], kind[:-1], out=turn[1:])
    turn[part.offsets] = True
    cuts = np.flatnonzero(turn)
    inside = kind[cuts[:-1]] != 0
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    return Tokens(starts, ends, np.searchsorted(starts, part.offsets))


def prefix_sums(data: np.ndarray, codes: np.ndarray = EXACT_CODES) -> np.ndarray:
    """Prefix sums from which range_hashes takes the hash of any byte range."""
    up, _ = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[starts:ends], the same for equal bytes anywhere."""
    _, down = _Powers.to(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(part: Slice, fold_case: bool = True, classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, Tokens]:
    """The hash of every token of a slice, and the tokens."""
    found = tokens(part, classes)
    return range_hashes(prefix_sums(part.data, FOLDED_CODES if fold_case else EXACT_CODES), found.starts, found.ends), found


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n consecutive values; entry i covers i..i+n-1."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_STEP) + hashes[k: k + count]
    return mix(total)


def rolling_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """A quick hash of every run of width bytes; its high bits are well spread."""
    _, down = _Powers.to(len(sums))
    return (sums[width:] - sums[:-width]) * down[: len(sums) - width] * np.uint64(0xD6E8FEB86659FD93)
