"""Hashes of the words of whole text columns, computed a column at a time.

Texts stay in Arrow's buffers: word limits come from one look-up per byte, and
every hash is a difference of running sums (the Rabin-Karp identity), so the
cost is a few array passes per byte whatever the window length. Sums are taken
modulo 2**64 and mixed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.frombuffer(b"\x20\x09\x0a\x0b\x0c\x0d", np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def byte_values(separators: np.ndarray = _SPACE) -> np.ndarray:
    """A value for each byte; separators have 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[separators] = 0
    return values


class _Powers:
    """Powers of the base and of its inverse, kept for the longest slice so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def running(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`spans` takes the hash of any stretch of ``values``."""
    _, down = _POWERS.to(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * down[: len(values)], out=out[1:])
    return out


def spans(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each stretch [start, end): equal stretches have equal hashes."""
    up, _ = _POWERS.to(len(sums))
    return mix((sums[end] - sums[start]) * up[start])


@dataclass
class Words:
    """The words of consecutive texts. ``first`` has each text's first word and,
    at the end, the number of words; ``start`` and ``end`` are byte positions."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(data: np.ndarray, limits: np.ndarray, values: np.ndarray) -> Words:
    """Words of the texts that lie between consecutive ``limits`` of ``data``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(limits), np.int64), np.zeros(0, np.uint64))
    coded = values[data]
    inside = coded != 0
    inner = limits[(limits > 0) & (limits < len(data))]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[inner] = inside[inner]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[inner - 1] = inside[inner - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, limits), spans(running(coded), start, end))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, past row, bytes, limits) of slices of a string column; nulls are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        past = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, past, data[offsets[row] : offsets[past]], offsets[row : past + 1] - offsets[row]
        row = past


def starts_in_rows(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position) of ``size[r]`` consecutive positions from ``first[r]`` on, for every row r."""
    row = np.repeat(np.arange(len(size)), size)
    begun = np.cumsum(size) - size
    return row, np.arange(len(row)) - begun[row] + first[row]


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, hash) of every run of ``k`` words; a shorter text with words is one run."""
    count = words.count
    size = np.where(count == 0, 0, np.maximum(1, count - k + 1))
    row, start = starts_in_rows(words.first[:-1], size)
    return row, start, spans(running(words.hash), start, start + np.minimum(k, count)[row])
