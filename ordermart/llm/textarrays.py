"""Vectorised splitting and hashing of many texts at once, on their UTF-8 bytes.

A batch of texts is one byte buffer with offsets. Prefix sums of a polynomial in the
bytes give the 64-bit hash of any span by one subtraction, so words, lines and windows
of words are hashed without a Python loop. Letters A-Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters from tab to carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: A random number for every byte value.
_EXACT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]

_BASE = 0x9E3779B97F4A7C15
_OTHER_BASE = 0xC2B2AE3D27D4EB4F
_powers: dict[int, np.ndarray] = {}


def lowered(data: np.ndarray) -> np.ndarray:
    """A number for each byte, the same for both cases of a letter."""
    return _LOWER[data]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the high bits over the whole number; different inputs stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class SpanHashes:
    """Hashes of spans of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray, base: int = _BASE):
        self.inverse = pow(base, -1, 2**64)
        self.prefix = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scale = powers(self.inverse, len(self.prefix))
        return mixed((self.prefix[ends] - self.prefix[starts]) * scale[starts])

    def of_all(self, size: int) -> np.ndarray:
        """Hashes of the spans of `size` numbers from every place on that has so many behind it."""
        last = max(len(self.prefix) - size, 0)
        return mixed((self.prefix[size:] - self.prefix[:last]) * powers(self.inverse, last))


@dataclass
class Texts:
    """Some texts of a batch: their rows in it, one buffer, and where each text starts in that."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def slices(column: pa.Array, most: int = 1 << 20) -> Iterator[Texts]:
    """The texts of a column in groups of about `most` bytes; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words in order: byte range, text they belong to, and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def words(texts: Texts, lower: bool = True) -> Words:
    """Maximal runs of bytes other than white space."""
    inside = ~WHITE[texts.data]
    n = len(inside)
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    hashes = SpanHashes((_LOWER if lower else _EXACT)[texts.data]).of(start, end)
    return Words(start, end, np.searchsorted(texts.offsets, start, side="right") - 1, hashes)


@dataclass
class Lines:
    """Lines in order: byte range, text they belong to, and of the stripped line its length
    in characters, its hash, and a second hash that tells apart lines whose first ones collide."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    length: np.ndarray
    hash: np.ndarray
    check: np.ndarray


def lines(texts: Texts) -> Lines:
    """Pieces between line feeds; an empty text is one empty line."""
    data = texts.data
    feeds = np.flatnonzero(data == 10)
    owner = np.searchsorted(texts.offsets, feeds, side="right") - 1
    n = len(texts)
    # A text's first line comes before those that follow its line feeds.
    text = np.concatenate([np.arange(n), owner])
    start = np.concatenate([texts.offsets[:-1], feeds + 1])
    order = np.lexsort((np.concatenate([np.zeros(n, np.int8), np.ones(len(feeds), np.int8)]), start, text))
    text, start = text[order], start[order]
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    last = np.append(text[1:] != text[:-1], True)
    end[last] = texts.offsets[1:]
    solid = np.flatnonzero(~WHITE[data])
    a, b = np.searchsorted(solid, start), np.searchsorted(solid, end)
    full = b > a
    inner_start, inner_end = start.copy(), start.copy()
    inner_start[full], inner_end[full] = solid[a[full]], solid[b[full] - 1] + 1
    characters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    return Lines(start, end, text, characters[inner_end] - characters[inner_start],
                 SpanHashes(lowered(data)).of(inner_start, inner_end),
                 SpanHashes(lowered(data), _OTHER_BASE).of(inner_start, inner_end))
