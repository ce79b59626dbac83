"""The best documents for each item of a query set, ranked by shared terms.

Documents are read once for their terms that stand in any item, and once more to rank them.
Each task takes its documents block by block. For an item, bitmaps of the terms give each
document a mask of the item's terms that it has; documents with one mask form a group. The
best score that a mask allows is known from the block's strongest occurrence of each term, so
groups are scored from the most promising on, until no further group can reach the best
documents found so far. No document is left out that could belong to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import stored
from tickflow.llm.words import NOT_ALPHANUMERIC, pieces, words_of

# Items are ranked in rounds of so many, which bounds what a task holds of them.
ITEMS_PER_ROUND = 5000
# The lightest terms of an item beyond so many share the last bit of its masks.
MASK_BITS = 63
_LAST_ID = np.iinfo(np.int64).max


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = words_of(piece.column("text"), NOT_ALPHANUMERIC, lower=True)
        lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([piece.column("item_id"), lists], ["item_id", "terms"])


def _occurrences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms ``n`` of each document, and places in ``vocabulary`` and counts of those that it has."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece.column("text"), NOT_ALPHANUMERIC, lower=True)
            counts = np.diff(words.first)
            place = np.searchsorted(vocabulary, words.hashes)
            known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == words.hashes
            rows = np.repeat(np.arange(len(counts)), counts)[known]
            pairs, times = np.unique(rows * len(vocabulary) + place[known], return_counts=True)
            first = pa.array(np.searchsorted(pairs, np.arange(len(counts) + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(counts),
                 pa.ListArray.from_arrays(first, pa.array(pairs % len(vocabulary), pa.int32())),
                 pa.ListArray.from_arrays(first, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n long, terms array<int>, times array<int>")


class _Block:
    """Occurrences of a block of documents, by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int):
        ids, n, terms, times = batch.columns
        self.ids = ids.fill_null(_LAST_ID).to_numpy()
        penalty = 50 + 50 * n.to_numpy() * documents // length
        doc = np.repeat(np.arange(len(n)), np.diff(terms.offsets.to_numpy()))
        term, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        order = np.argsort(term, kind="stable")
        self.doc, times = doc[order], times[order]
        self.first = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.part = weights[term[order]] * (1000000000 * times // (1000 * times + 20 * penalty[self.doc]))

    def best(self, terms: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best documents for ``terms``, heaviest first, of at least score ``least``."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms]
        spans = [s for s in spans if s.stop > s.start]
        masks = np.zeros(len(self.ids), np.uint64)
        highest = np.zeros(MASK_BITS + 1, np.int64)
        for k, span in enumerate(spans):
            bit = min(k, MASK_BITS)
            masks[self.doc[span]] |= np.uint64(1 << bit)
            highest[bit] += self.part[span].max()
        groups, group = np.unique(masks, return_inverse=True)
        limit = np.zeros(len(groups), np.int64)
        for bit in range(min(len(spans), MASK_BITS + 1)):
            limit += np.where(groups >> np.uint64(bit) & np.uint64(1), highest[bit], 0)
        order = np.argsort(-limit[group], kind="stable")
        limits = limit[group][order]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, 4 * count
        while at < len(order) and limits[at] >= max(least, 1):
            to = np.searchsorted(-limits, -limits[min(at + step, len(order)) - 1], "right")  # whole groups
            chosen = np.sort(order[at:to])
            found = np.zeros(len(chosen), np.int64)
            for span in spans:
                place = np.searchsorted(self.doc[span], chosen)
                place[place == span.stop - span.start] = 0
                has = self.doc[span][place] == chosen
                found[has] += self.part[span][place[has]]
            ids, scores = _top(np.concatenate([ids, self.ids[chosen]]), np.concatenate([scores, found]), count)
            if len(ids) == count:
                least = max(least, scores[-1])
            at, step = to, 2 * step
        return ids, scores


def _top(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def _rank_round(docs: DataFrame, items: list, count: int) -> DataFrame:
    vocabulary, place = np.unique(np.concatenate([np.array(r.terms, np.int64) for r in items]).view(np.uint64),
                                  return_inverse=True)
    lists = np.split(place, np.cumsum([len(r.terms) for r in items])[:-1])
    found = stored(_occurrences(docs, vocabulary), "occurrences")
    documents, length = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for term, held in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = held
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    lists = [terms[np.argsort(-weights[terms], kind="stable")] for terms in lists]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(lists)
        for batch in batches:
            block = _Block(batch, weights, documents, max(length, 1))
            for k, terms in enumerate(lists):
                ids, scores = best[k]
                more = block.best(terms, count, scores[-1] if len(ids) == count else 1)
                best[k] = _top(np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]]), count)
        ids = np.concatenate([ids for ids, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]), pa.int32()),
             pa.array(ids, mask=ids == _LAST_ID), pa.array(np.concatenate([scores for _, scores in best]))],
            ["item", "doc_id", "score"])

    # First the best of some tasks each, so that an item's rows of all tasks don't meet in one.
    found = found.mapInArrow(search, "item int, doc_id long, score long").withColumn(
        "tasks", F.spark_partition_id() % 64)
    found = _ranked(_ranked(found, ["item", "tasks"], count), ["item"], count)
    names = docs.sparkSession.createDataFrame([(k, r.item_id) for k, r in enumerate(items)], "item int, item_id long")
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` best documents of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go by ascending id, null
    ids last. A document's score adds up, over the item's terms that it has, the term's weight (rare
    terms weigh more) times a share that grows with its occurrences and falls with the document's
    length. Terms are runs of letters and digits without the case of A to Z. Rows with one ``item_id``,
    null included, form one item. Items and texts without terms, and null texts, match nothing; each row
    of ``docs`` counts as a document, whatever its id. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_terms, "item_id long, terms array<long>")
    items = stored(items.select("item_id", F.explode("terms").alias("term")).distinct()
                   .groupBy("item_id").agg(F.collect_list("term").alias("terms")), "items")
    rounds = -(-items.count() // ITEMS_PER_ROUND)
    done = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for k in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == k).collect()
        if part:
            ranked = _rank_round(docs, part, count)
            done = ranked if rounds == 1 else done.unionByName(stored(ranked, "ranked"))
    return done
