"""Toxicity of texts from a factorization machine over hashed terms.

A text's terms are its words and the first letters of its words (so that inflected forms
count together), without case and each once. The machine adds a weight for every term and,
for every pair of terms, the product of their factors: it learns that two terms together
mean something that neither means alone, such as an insult next to the name of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickflow.llm.words import NOT_ALPHANUMERIC, beginnings, pieces, words_of

# The machine is fitted on at most so many labelled documents, picked by a hash of their ids.
FIT_DOCUMENTS = 6000
# Terms are hashed to so many numbers. Only those count whose share of toxic texts clearly differs from
# the average, by this log-likelihood ratio: about four texts of one kind where one in ten is toxic.
TERM_NUMBERS = 1 << 20
LEAST_EVIDENCE = 11.0
STEM_LETTERS = 4
FACTORS = 4
STEPS = 1500
BATCH = 64


def _terms(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every distinct term of every text, ordered by row.

    ``known`` gives the number of each hashed term, or -1 for terms to leave out.
    """
    words = words_of(column, NOT_ALPHANUMERIC, lower=True)
    rows = np.repeat(np.arange(len(column)), np.diff(words.first))
    stems = beginnings(words, STEM_LETTERS) ^ np.uint64(0x5555555555555555)
    terms = (np.concatenate([words.hashes, stems]) % np.uint64(TERM_NUMBERS)).astype(np.int64)
    rows = np.concatenate([rows, rows])
    if known is not None:
        terms = known[terms]
        rows, terms = rows[terms >= 0], terms[terms >= 0]
    pairs = np.unique(rows * TERM_NUMBERS + terms)
    return pairs // TERM_NUMBERS, pairs % TERM_NUMBERS


def _row_sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sums of ``values`` (one line for each term) over each row's terms."""
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
    ends = np.searchsorted(rows, np.arange(count + 1))
    return total[ends[1:]] - total[ends[:-1]]


def _evidence(terms: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """How clearly the texts with each term differ from all texts in their share of label 1 (log-likelihood ratio)."""
    total = np.bincount(terms, minlength=TERM_NUMBERS)
    ones = np.bincount(terms, labels, TERM_NUMBERS)
    own = ones / np.maximum(total, 1)
    part = lambda n, p, q: n * np.log(np.maximum(p, 1e-12) / q)
    return 2 * (part(ones, own, share) + part(total - ones, 1 - own, 1 - share))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class FactorMachine:
    """A bias, and for every known term its weight (first column) and factors."""

    def __init__(self, known: np.ndarray, bias: float, table: np.ndarray):
        self.known, self.bias, self.table = known, bias, table

    def margins(self, rows: np.ndarray, terms: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """What the terms of each row add up to, pairs included, and the sums of their factors."""
        own = self.table[terms]
        sums = _row_sums(np.concatenate([own, own[:, 1:] ** 2], axis=1), rows, count)
        factors = sums[:, 1:FACTORS + 1]
        return self.bias + sums[:, 0] + (factors ** 2 - sums[:, FACTORS + 1:]).sum(axis=1) / 2, factors

    @classmethod
    def fit(cls, rows: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> FactorMachine:
        """Maximise the penalised likelihood of ``labels`` (0 or 1), by small batches of rows."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        found = _evidence(terms, labels[rows], share) >= LEAST_EVIDENCE
        known = np.where(found, np.cumsum(found) - 1, -1)
        rows, terms = rows[found[terms]], known[terms[found[terms]]]
        rng = np.random.default_rng(11)
        table = rng.normal(0, 0.03, (int(found.sum()), FACTORS + 1))
        table[:, 0] = 0
        machine = cls(known, float(np.log(share / (1 - share))), table)
        mean, spread, step = np.zeros_like(table), np.zeros_like(table), 0
        first = np.searchsorted(rows, np.arange(len(labels) + 1))
        epochs = -(-STEPS * BATCH // max(len(labels), 1)) if len(terms) else 0
        for epoch in range(epochs):
            order = rng.permutation(len(labels))
            rate = 0.03 * (1 - epoch / epochs)
            for at in range(0, len(order), BATCH):
                batch = order[at:at + BATCH]
                counts = first[batch + 1] - first[batch]
                row = np.repeat(np.arange(len(batch)), counts)
                place = np.repeat(first[batch] - np.cumsum(counts) + counts, counts) + np.arange(len(row))
                term = terms[place]
                margin, factors = machine.margins(row, term, len(batch))
                miss = (labels[batch] - _chance(margin)) / len(batch)
                own = table[term]
                slope = np.concatenate([np.ones((len(term), 1)), factors[row] - own[:, 1:]], axis=1) * miss[row, None]
                gathered = np.stack([np.bincount(term, slope[:, k], len(table)) for k in range(FACTORS + 1)], axis=1)
                step += 1
                mean += 0.1 * (gathered - mean)
                spread += 0.01 * (gathered ** 2 - spread)
                table *= 1 - 0.01 * rate
                table += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-3)
                machine.bias += 3 * rate * miss.sum()
        return machine

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance of each text to be toxic; texts without known terms get the bias alone."""
        return _chance(self.margins(*_terms(column, self.known), len(column))[0])


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        rows, terms = _terms(piece.column("text"))
        first = np.searchsorted(rows, np.arange(piece.num_rows + 1))
        lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(terms, pa.int32()))
        yield pa.RecordBatch.from_arrays([piece.column("label"), lists], ["label", "terms"])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorMachine:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``FIT_DOCUMENTS`` labelled ids are used. Rows without id or label are ignored, and of
    several labels of an id the greatest counts. Without any labelled document every score is one half.
    """
    sample = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").select("label", "text")
            .mapInArrow(_term_lists, "label int, terms array<int>").toArrow())
    lists = rows.column("terms").combine_chunks()
    counts = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, int)
    return FactorMachine.fit(np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy().astype(np.int64),
                             rows.column("label").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, machine: FactorMachine) -> DataFrame:
    """``docs`` with ``toxicity``: 0 to 1, higher for texts likelier to be toxic.

    Only the text counts. Null, empty and blank texts get the score of a text without known
    terms. A column named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema]).add("toxicity", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(machine.scores(piece.column("text")))],
                                             [*piece.schema.names, "toxicity"])
    return docs.mapInArrow(score, schema)
