"""Benchmark passages inside documents, found by winnowed fingerprints.

Both sides are reduced to fingerprints: of every window of consecutive five-word hashes
the smallest stays. Any ten words that a document shares with a test item hold such a
window, whose smallest hash is kept on both sides, so no shared run of ten words is
missed. Every common fingerprint is then extended word by word in both directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickflow.llm.words import NOT_ALPHANUMERIC, grams, pieces, words_of

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Test items held by a task at once; a larger benchmark is worked through in such parts.
PART_BYTES = 32 << 20


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with the words they share with test items (``item_id``, ``text``).

    Adds ``n_words``, ``hit_spans`` (word positions: start, end, start, end, ...; disjoint and
    ascending) and ``hit_items`` (ids as text, distinct). A word is a run of ASCII letters
    and digits or other characters above U+007F, with A-Z lower-cased. A word is hit when ten
    consecutive words around it also stand in an item; an item of fewer words must occur
    whole. Null and empty texts have no words; items without words never occur; an item with
    a null id marks words but is not listed. Repeated items count once. Empty tables give
    documents without hits. A document column named like a new one is replaced.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    new = ["n_words", "hit_spans", "hit_items"]
    docs = docs.drop(*new).select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<long>").alias("hit_spans"),
        F.array().cast("array<string>").alias("hit_items"))
    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema])
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()
        docs = docs.mapInArrow(_scan(_Index([r.id for r in own], [r.text for r in own])), schema)
    return docs


def n_hit(spans="hit_spans"):
    """Number of words in spans."""
    return F.aggregate(F.transform(spans, lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)),
                       F.lit(0).cast("long"), lambda total, at: total + at)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of a test item."""
    found = benchmark_overlaps(docs, items)
    return found.where(F.size("hit_spans") == 0).select(*docs.columns)


def winnow(hashes: np.ndarray, window: int = WINDOW_WORDS - GRAM_WORDS + 1) -> np.ndarray:
    """Positions of the hashes that are the smallest of some window of consecutive ones."""
    if len(hashes) < window:
        return np.arange(len(hashes))
    least = np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1) if window > 6 \
        else np.minimum.reduce([hashes[i:len(hashes) - window + 1 + i] for i in range(window)])
    kept = np.zeros(len(hashes), bool)
    for i in range(window):
        kept[i:i + len(least)] |= hashes[i:i + len(least)] == least
    return np.flatnonzero(kept)


class _Index:
    """Fingerprints of test items, by length of the hashed runs."""

    def __init__(self, ids: list[str | None], texts: list[str]):
        words = words_of(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.ids, self.words, self.first = ids, words.hashes, words.first
        tables: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for begin, end in zip(self.first[:-1], self.first[1:]):
            own = words.hashes[begin:end]
            if len(own) >= WINDOW_WORDS:
                runs = grams(own, GRAM_WORDS)
                at = winnow(runs)
                tables.setdefault(0, []).append((runs[at], at + begin))
            elif len(own):
                tables.setdefault(len(own), []).append((grams(own, len(own)), np.array([begin])))
        self.tables = {}
        for length, found in tables.items():
            hashes, at = (np.concatenate(c) for c in zip(*found))
            order = np.argsort(hashes, kind="stable")
            likely = np.zeros(1 << 20, bool)
            likely[hashes >> np.uint64(44)] = True
            self.tables[length] = hashes[order], at[order], likely

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Positions in the documents' words and in the items' words with equal fingerprints."""
        for length, (known, at, likely) in self.tables.items():
            runs = grams(hashes, length or GRAM_WORDS)
            own = np.arange(len(runs)) if length else winnow(runs)
            own = own[likely[runs[own] >> np.uint64(44)]]
            low = np.searchsorted(known, runs[own], "left")
            high = np.searchsorted(known, runs[own], "right")
            for i in np.flatnonzero(high > low):
                for j in range(low[i], high[i]):
                    yield int(own[i]), int(at[j])


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal leading values."""
    count, step, most = 0, 32, min(len(a), len(b))
    while count < most:
        other = np.flatnonzero(a[count:min(count + step, most)] != b[count:min(count + step, most)])
        if len(other):
            return count + int(other[0])
        count, step = min(count + step, most), step * 2
    return count


def _scan(index: _Index) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece.column("text"), NOT_ALPHANUMERIC, lower=True)
            spans = piece.column("hit_spans").to_pylist()
            items = piece.column("hit_items").to_pylist()
            reached: dict[tuple[int, int], int] = {}
            found: dict[int, list[tuple[int, int]]] = {}
            for at, other in sorted(index.hits(words.hashes)):
                if reached.get((row_shift := at - other, other_item := int(
                        np.searchsorted(index.first, other, "right")) - 1), -1) > at:
                    continue
                row = int(np.searchsorted(words.first, at, "right")) - 1
                low, high = int(words.first[row]), int(words.first[row + 1])
                first, last = int(index.first[other_item]), int(index.first[other_item + 1])
                right = _agreeing(words.hashes[at:high], index.words[other:last])
                left = _agreeing(words.hashes[low:at][::-1], index.words[first:other][::-1])
                reached[row_shift, other_item] = at + right
                if left + right >= min(WINDOW_WORDS, last - first):
                    found.setdefault(row, []).append((at - left - low, at + right - low))
                    items[row].append(index.ids[other_item])
            for row, more in found.items():
                spans[row] = _merged([*zip(spans[row][::2], spans[row][1::2]), *more])
                items[row] = sorted({i for i in items[row] if i is not None})
            columns = {"n_words": pa.array(np.diff(words.first), pa.int64()),
                       "hit_spans": pa.array(spans, pa.list_(pa.int64())),
                       "hit_items": pa.array(items, pa.list_(pa.string()))}
            names = piece.schema.names
            yield pa.RecordBatch.from_arrays(
                [columns[n] if i >= len(names) - 3 else piece.column(i) for i, n in enumerate(names)], names)
    return scan


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out
