"""Word and shingle hashes of whole text columns, computed on Arrow buffers.

A word is a maximal run of bytes that are not separators; UTF-8 letters outside
ASCII are never separators, so working on bytes equals working on characters.
Each word gets a 64-bit hash that depends on its bytes only, so hashes can be
compared between tasks, tables and runs. Two different words share a hash with
a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240301)
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_MULTIPLIERS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Bytes that separate words: ASCII blanks, or everything but ASCII letters and digits.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

# Texts are worked through in pieces of about this many bytes, to bound memory.
PIECE_BYTES = 4 << 20


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_STEP = 1 << 18
_UP = _powers(_BASE, _STEP)
_DOWN = _powers(pow(_BASE, -1, 2**64), _STEP)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Words(NamedTuple):
    """Words of a text column: row ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and UTF-8 bytes of a string column; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces of about ``size`` bytes of text."""
    for batch in batches:
        offsets, _ = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def words_of(column: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """Every word of every row, with its hash and its place in the column's bytes."""
    offsets, data = text_bytes(column)
    inside = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, offsets)
    return Words(_hash_spans(data, starts, ends, _LOWER_VALUES if lower else _BYTE_VALUES),
                 first, starts, ends, data)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray) -> np.ndarray:
    """Polynomial hash of every byte span, from running sums over stretches of spans."""
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = int(np.searchsorted(ends, origin + _STEP, side="right"))
        if to <= at:  # one word longer than a stretch
            out[at] = _hash_long(values[data[origin:ends[at]]])
            at += 1
            continue
        sums = np.zeros(ends[to - 1] - origin + 1, np.uint64)
        np.cumsum(values[data[origin:ends[to - 1]]] * _UP[:len(sums) - 1], out=sums[1:])
        begin = starts[at:to] - origin
        out[at:to] = (sums[ends[at:to] - origin] - sums[begin]) * _DOWN[begin]
        at = to
    return mix(out)


def _hash_long(values: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(values), _STEP):
        part = values[at:at + _STEP]
        total += int((part * _UP[:len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, _STEP, 2**64) % 2**64
    return np.uint64(total % 2**64)


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, also across rows."""
    count = max(0, len(hashes) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total += hashes[i:i + count] * _MULTIPLIERS[i]
    return mix(total)


def row_grams(words: Words, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``length`` words within a row: their hashes and their first words.

    With ``short``, a row of fewer words but not none gives all its words as one run.
    """
    hashes = grams(words.hashes, length)
    counts = np.diff(words.first)
    keep = np.ones(len(hashes), bool)
    for back in range(1, length):
        last = words.first[1:][counts >= back] - back
        keep[last[last < len(keep)]] = False
    at = np.flatnonzero(keep)
    hashes = hashes[at]
    if short:
        rows = np.flatnonzero((counts > 0) & (counts < length))
        if len(rows):
            begin = words.first[rows]
            own = counts[rows].astype(np.uint64)
            total = own.copy()
            for i in range(length - 1):
                has = own > i
                total[has] += words.hashes[begin[has] + i] * _MULTIPLIERS[i]
            order = np.argsort(np.concatenate([at, begin]), kind="stable")
            at = np.concatenate([at, begin])[order]
            hashes = np.concatenate([hashes, mix(total)])[order]
    return hashes, at


def beginnings(words: Words, letters: int) -> np.ndarray:
    """Hash of the first ``letters`` characters of every word (of the whole word, if shorter), without case."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    first_bytes = np.flatnonzero((words.data & 0xC0) != 0x80)
    at = np.searchsorted(first_bytes, words.starts) + letters
    ends = np.append(first_bytes, len(words.data))[np.minimum(at, len(first_bytes))]
    return _hash_spans(words.data, words.starts, np.minimum(ends, words.ends), _LOWER_VALUES)
