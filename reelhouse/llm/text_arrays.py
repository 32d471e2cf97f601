"""Vectorized text helpers for functions that run on Arrow batches.

Texts stay in Arrow's UTF-8 buffers; words and their hashes come from numpy
passes over the bytes, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library may lack it
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def release() -> None:
    """Give freed memory back to the system: Python workers stay alive between stages and would keep it."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text (one row at least)."""
    release()
    if batch.num_rows == 0:
        return
    offsets = np.frombuffer(batch.column(column).buffers()[1], dtype=np.int32)
    offsets = offsets[batch.column(column).offset :][: batch.num_rows + 1].astype(np.int64)
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
    release()


def utf8(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other, and where each text starts and ends (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(2)
def _byte_values(fold: bool) -> np.ndarray:
    """A fixed random number per byte; with ``fold``, A-Z share those of a-z."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return values


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of ``[^\\x20\\x09-\\x0D]+``: first byte, end, and for each text its first word's number.

    The last array has one entry more than there are texts.
    """
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    first = np.zeros(len(raw) + 1, bool)
    first[1:] = inside[1:] & ~inside[:-1]
    first[0] = inside[0]
    cuts = offsets[:-1][offsets[:-1] < len(raw)]
    first[cuts] = inside[cuts]
    last = np.zeros(len(raw) + 1, bool)  # one past each word's last byte
    last[1:] = inside[:-1] & ~inside[1:]
    inner = cuts[cuts > 0]
    last[inner] |= inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, *ends: np.ndarray, fold: bool = True) -> list[np.ndarray]:
    """64-bit hashes of byte spans, for each array of ends; ``fold`` ignores the case of A-Z.

    A span's hash is a polynomial in its bytes' random values, taken from
    running sums, so spans of any number and length cost one pass.
    """
    size = 1 << max(10, int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_values(fold)[raw] * _powers(_ODD, size)[: len(raw)], out=sums[1:])
    back = _powers(_INVERSE, size)[starts]
    return [mix((sums[end] - sums[starts]) * back) for end in ends]


class Remembered:
    """A map from 64-bit hashes to numbers, looked up for whole arrays at once.

    It forgets everything when it is half full, so its memory is fixed.
    """

    def __init__(self, bits: int = 22):
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros(1 << bits, np.int64)
        self.size = 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is or would go."""
        mask = np.uint64(len(self.keys) - 1)
        slots = hashes & mask
        left = np.flatnonzero((self.keys[slots] != hashes) & (self.keys[slots] != 0))
        while len(left):
            slots[left] = (slots[left] + np.uint64(1)) & mask
            held = self.keys[slots[left]]
            left = left[(held != hashes[left]) & (held != 0)]
        return slots

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the hashes, and which of them are known."""
        slots = self._slots(hashes)
        return self.values[slots], self.keys[slots] == hashes

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Store new, distinct hashes."""
        if 2 * (self.size + len(hashes)) > len(self.keys):
            self.keys[:] = 0
            self.size = 0
        while len(hashes):
            slots = self._slots(hashes)
            self.keys[slots], self.values[slots] = hashes, values  # of several for one slot, the last stays
            lost = self.keys[slots] != hashes
            self.size += int((~lost).sum())
            hashes, values = hashes[lost], values[lost]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the positions ``start .. start + length`` of many ranges, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
