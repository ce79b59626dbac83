"""Remove passages that an earlier document has too, with an FM-index for each shard.

A passage is a window of 13 consecutive words. Each window has an anchor, the smallest hash
of its four-word runs, so equal windows have equal anchors. Anchors that occur in one
document only are dropped first. The stretches of text around the others are dealt to shards
by anchor, which brings equal windows to the same shard. A shard indexes its different
stretches: suffix order, Burrows-Wheeler transform and a wavelet matrix over it. Backward
search then finds for every window all its occurrences, and whether an earlier document has one.

Work grows with the text, not with text times shards: no document visits a shard that can't
hold its windows. Words are known to the index by 32-bit hashes, of which all 13 must agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickflow.llm.blocks import dealt, gathered, held_by_several, part_count
from tickflow.llm.storage import stored
from tickflow.llm.words import Words, grams, pieces, words_of

WINDOW_WORDS = 13
ANCHOR_WORDS = 4


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, its other words joined by blanks.

    A word goes when it is in a window that also starts in a document with a smaller ``doc_id``;
    all windows are judged on the given texts. Words are runs of anything but ASCII blanks, taken as they are.
    Null and empty texts have no words. Rows with a null id neither lose words nor make
    others lose them; rows with the same id don't affect each other. Columns named like the
    new ones are replaced.
    """
    new = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*new, "_spans")
    spans = repeated_passages(docs).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash", "spans": "_spans"})
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    marked = docs.join(spans, same, "left").select(*docs.columns, "_spans")
    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema]).add(
        "n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return marked.mapInArrow(_cut, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Word positions to remove: ``doc_id``, ``text_hash`` and ``spans`` (arrays of start and end).

    A span may reach beyond the text's end; texts of fewer than 13 words lose nothing.
    """
    slim = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = part_count(docs.sparkSession)
    anchors = slim.mapInArrow(lambda b: _anchors(b, parts), "part int, anchor array<long>, doc_id array<long>")
    # A copy of a whole earlier text goes as a whole and needs no search.
    hashed = slim.select("doc_id", F.xxhash64("text").alias("text_hash"))
    earliest = hashed.groupBy("text_hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where(
        "least < most").select("text_hash", "least")
    copies = stored(hashed.join(earliest, "text_hash").where("doc_id > least").select("doc_id", "text_hash").distinct(),
                    "copies")
    repeated = stored(anchors.repartition("part").mapInArrow(_in_several_documents, "_id long, anchor long")
                      .groupBy("_id").agg(F.collect_set("anchor").alias("anchors"))
                      .join(copies.groupBy("doc_id").agg(F.collect_set("text_hash").alias("copies")),
                            F.col("_id") == F.col("doc_id"), "left").drop("doc_id"), "repeated-anchors")
    text_hash = F.xxhash64("text")
    stretches = slim.join(repeated, slim.doc_id == repeated._id).where(
        ~F.coalesce(F.array_contains("copies", text_hash), F.lit(False))).select(
        "doc_id", "text", text_hash.alias("text_hash"), "anchors").mapInArrow(
        _stretches, "anchor long, doc_id long, text_hash long, start long, words array<int>")
    found = stretches.repartition("anchor").mapInArrow(
        _search, "doc_id long, text_hash long, start long, end long")
    return stored(found.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")).unionByName(copies.withColumn(
            "spans", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("end"))))), "repeated-passages")


def _window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor in a row: the anchor, first window and last window."""
    runs = grams(words.hashes, ANCHOR_WORDS)
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    count = max(0, len(runs) - span + 1)
    least = runs[:count].copy()
    for i in range(1, span):
        np.minimum(least, runs[i:i + count], out=least)
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = np.flatnonzero(row[:count] == row[WINDOW_WORDS - 1:WINDOW_WORDS - 1 + count])
    least, row = least[inside], row[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1
    return least[first], inside[first], inside[last] if len(inside) else inside


def _anchors(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, size=8 << 20):
        words = words_of(piece.column("text"))
        anchor, first, _ = _window_anchors(words)
        ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
        if len(anchor):
            yield dealt(parts, ["anchor", "doc_id"], anchor, ids[np.searchsorted(words.first, first, "right") - 1])


def _in_several_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = gathered(batches)
    if columns is None:
        return
    anchor, ids = columns
    at, _ = held_by_several(anchor, ids)
    for i in range(0, len(at), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(ids[at[i:i + 100_000]]), pa.array(anchor[at[i:i + 100_000]])],
                                         ["_id", "anchor"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of all windows whose anchor is repeated."""
    for piece in pieces(batches, size=2 << 20):
        words = words_of(piece.column("text"))
        anchor, first, last = _window_anchors(words)
        row = np.searchsorted(words.first, first, "right") - 1
        lists = piece.column("anchors")
        known = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        own = np.isin(anchor, known)
        anchor, first, last, row = anchor[own], first[own], last[own], row[own]
        sizes = last - first + WINDOW_WORDS
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first, sizes)
        codes = (words.hashes[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        take = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), piece.column("doc_id").take(take), piece.column("text_hash").take(take),
             pa.array(first - words.first[row]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(codes))],
            ["anchor", "doc_id", "text_hash", "start", "words"])


class FMIndex:
    """Finds all places of short word sequences in a text of symbols from 0 to ``symbols`` - 1."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int = WINDOW_WORDS):
        self.order = _suffix_order(text, depth)
        before = text[self.order - 1]  # the first suffix is preceded by the text's end
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (before >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(ones) - int(ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])
        self.origin = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, counts, zeros in self.levels:
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & mask)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Range in suffix order of the places where ``text[start:start + length]`` occurs.

        ``text`` is the indexed one, so each sequence has one place at least. Where only that is left,
        the search ends early, with some range of one place.
        """
        symbol = text[starts + length - 1]
        low, high = self.below[symbol], self.below[symbol + 1]
        active = np.arange(len(starts))
        for i in reversed(range(length - 1)):
            active = active[high[active] - low[active] > 1]
            symbol = text[starts[active] + i]
            base = self.below[symbol] - self.origin[symbol]
            low[active] = base + self._descend(symbol, low[active])
            high[active] = base + self._descend(symbol, high[active])
        return low, high


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places sorted by the ``depth`` or more symbols that follow them, by doubling."""
    rank, length = text.astype(np.int64), 1
    while True:
        if length >= depth:
            return np.argsort(rank, kind="stable")
        later = np.zeros_like(rank)
        later[:-length or None] = rank[length:] + 1 if length < len(rank) else 0
        _, rank = np.unique(rank * (len(text) + int(text.max(initial=0)) + 2) + later, return_inverse=True)
        length *= 2


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    ids, hashes, start = (np.concatenate([b.column(c).to_numpy(zero_copy_only=False) for b in rows])
                          for c in ("doc_id", "text_hash", "start"))
    words = np.concatenate([b.column("words").flatten().to_numpy() for b in rows])
    sizes = np.concatenate([np.diff(b.column("words").offsets.to_numpy()) for b in rows])
    del rows
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    # Equal stretches are indexed once, for the smallest id among their documents.
    known: dict[bytes, int] = {}
    content = np.array([known.setdefault(words[a:b].tobytes(), len(known)) for a, b in zip(offsets, offsets[1:])])
    _, shown = np.unique(content, return_index=True)
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, content, ids)
    del known
    used, begin = sizes[shown], np.concatenate([[0], np.cumsum(sizes[shown] + 1)])
    target = np.arange(used.sum()) + np.repeat(np.arange(len(used)), used)
    source = np.arange(used.sum()) - np.repeat(np.cumsum(used) - used, used) + np.repeat(offsets[shown], used)
    vocabulary, symbol = np.unique(words[source], return_inverse=True)
    text = np.zeros(begin[-1], np.int64)  # 0 ends each stretch
    text[target] = symbol + 1
    index = FMIndex(text, len(vocabulary) + 1)
    windows = used - WINDOW_WORDS + 1
    owner = np.repeat(np.arange(len(used)), windows)
    starts = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + begin[owner]
    low, high = index.search(text, starts, WINDOW_WORDS)
    several = np.flatnonzero(high - low > 1)  # all others occur nowhere else
    low, high = low[several], high[several]
    holder = np.searchsorted(begin, index.order, "right") - 1
    edges, which = np.unique(low, return_inverse=True)
    bounds = np.stack([edges, np.zeros_like(edges)], axis=1)
    bounds[which, 1] = high
    smallest = np.minimum.reduceat(np.append(least[holder], np.iinfo(np.int64).max), bounds.ravel())[::2]
    covered = np.zeros(len(starts), bool)
    covered[several] = smallest[which] < least[owner[several]]
    # The documents with the smallest id lose the covered windows, all others the whole stretch.
    later = ids > least[content]
    first_of = np.concatenate([[0], np.cumsum(windows)])
    own = np.flatnonzero(~later)
    own = own[np.add.reduceat(np.append(covered, False), first_of[:-1])[content[own]] > 0] if len(own) else own
    out_row, out_start, out_end = [np.flatnonzero(later)], [start[later]], [start[later] + sizes[later]]
    for row in own:
        hit = covered[first_of[content[row]]:first_of[content[row] + 1]]
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
        out_row.append(np.full(len(edge) // 2, row))
        out_start.append(start[row] + edge[::2])
        out_end.append(start[row] + edge[1::2] + WINDOW_WORDS - 1)
    row, begin, end = (np.concatenate(c) for c in (out_row, out_start, out_end))
    for i in range(0, len(row), 100_000):
        some = slice(i, i + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[row[some]], hashes[row[some]], begin[some], end[some])],
                                         ["doc_id", "text_hash", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        counts, removed, kept = [], [], []
        for text, spans in zip(piece.column("text").to_pylist(), piece.column("_spans").to_pylist()):
            words, left, at = (text or "").encode().split(), [], 0
            for span in (spans or ()) if len(words) >= WINDOW_WORDS else ():
                left += words[at:span["start"]]
                at = max(at, span["end"])
            left += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays(
            [*piece.columns[:-1], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            [*piece.schema.names[:-1], "n_words", "n_removed", "kept_text"])
