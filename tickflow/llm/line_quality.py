"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its own characters and words and those
of the lines before and after it, and neighbouring lines tend to share a label. The
document's score is the mean chance of its lines to be good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickflow.llm.words import pieces, text_bytes, words_of

# The field is fitted on at most so many labelled documents, picked by a hash of their ids.
FIT_DOCUMENTS = 3000
FIT_STEPS = 150

_LETTER = np.array([chr(b).isalpha() if b < 0x80 else True for b in range(256)])
_UPPER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
_SENTENCE = np.isin(np.arange(256), np.frombuffer(b" .,;:'\"()-?\t\r", np.uint8))
OWN_FEATURES = 8


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines that are not blank, and each row's first line."""
    offsets, data = text_bytes(column)
    words = words_of(column)
    if not len(words.hashes):
        return np.zeros((0, 3 * OWN_FEATURES + 1)), np.zeros(0), np.zeros(len(offsets), np.int64)
    breaks = np.flatnonzero(data == 0x0A) + 1
    begin = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks[breaks < len(data)]]))
    end = np.append(begin[1:], len(data))
    first_word = np.searchsorted(words.starts, np.append(begin, len(data)))
    full = np.diff(first_word) > 0
    begin, end, n_words = begin[full], end[full], np.diff(first_word)[full]
    line_word = np.append(first_word[:-1][full], first_word[-1])

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[end] - total[begin]) / np.maximum(of, 1)

    size = end - begin
    letters = share(_LETTER[data], np.ones(len(size)))
    again = np.zeros(len(words.hashes), bool)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    for lag in (1, 2, 3, 4):
        again[lag:] |= (words.hashes[lag:] == words.hashes[:-lag]) & (row[lag:] == row[:-lag])
    again_sum = np.concatenate([[0], np.cumsum(again, dtype=np.int64)])
    repeated = (again_sum[line_word[1:]] - again_sum[line_word[:-1]]) / n_words
    own = np.stack([
        share(~(_LETTER | _DIGIT | _SENTENCE)[data], size) * 5,
        share(_UPPER[data], letters), share(_DIGIT[data], size), repeated,
        np.minimum(size / n_words, 30) / 10, np.log1p(n_words) / 4,
        (n_words < 3).astype(float), letters / size], axis=1)
    first = np.searchsorted(begin, offsets)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts = first[:-1][first[:-1] < first[1:]]
    before[starts] = own[starts]
    after[first[1:][first[:-1] < first[1:]] - 1] = own[first[1:][first[:-1] < first[1:]] - 1]
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), size, first


class LineField:
    """Weights of the line features, and of a good or bad line following a good or bad one."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray, prior: float):
        self.weights, self.steps, self.prior = weights, steps, prior

    def marginals(self, features: np.ndarray, first: np.ndarray):
        """Chance of each line to be good, and of each pair of labels at each step of a chain."""
        own = features @ self.weights
        (t00, t01), (t10, t11) = self.steps
        forward, backward = own.copy(), np.zeros(len(own))
        counts = np.diff(first)
        rows = np.argsort(-counts, kind="stable")
        starts, counts = first[:-1][rows], counts[rows]
        longest = int(counts[0]) if len(counts) else 0
        active = np.searchsorted(-counts, -np.arange(longest + 1), "left")
        for t in range(1, longest):
            at = starts[:active[t]] + t
            m = forward[at - 1]
            forward[at] += np.logaddexp(m + t11, t01) - np.logaddexp(m + t10, t00)
        for t in range(longest - 1, 0, -1):
            at = starts[:active[t]] + t
            m = own[at] + backward[at]
            backward[at - 1] = np.logaddexp(m + t11, t10) - np.logaddexp(m + t01, t00)
        inner = np.ones(len(own), bool)
        inner[first[:-1][first[:-1] < len(own)]] = False
        at = np.flatnonzero(inner)
        a, b = forward[at - 1], own[at] + backward[at]
        pairs = np.stack([np.full(len(at), t00), b + t01, a + t10, a + b + t11], axis=1)
        pairs = np.exp(pairs - pairs.max(axis=1, keepdims=True))
        good = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        return good, pairs / pairs.sum(axis=1, keepdims=True)

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineField:
        """Maximise the penalised likelihood when every line has its document's label."""
        prior = float((labels.sum() + 1) / (len(labels) + 2))
        field = cls(np.zeros(features.shape[1]), np.zeros((2, 2)), prior)
        if not len(features):
            return field
        counts = np.diff(first)
        truth = np.repeat(labels, counts).astype(float)
        weight = 1 / np.repeat(np.maximum(counts, 1), counts)  # documents count alike
        inner = np.ones(len(truth), bool)
        inner[first[:-1][counts > 0]] = False
        seen = np.zeros((int(inner.sum()), 4))
        seen[np.arange(len(seen)), (truth[inner] * 3).astype(int)] = 1
        theta = np.zeros(features.shape[1] + 4)
        mean, spread = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, FIT_STEPS + 1):
            good, pairs = field.marginals(features, first)
            slope = np.concatenate([features.T @ ((truth - good) * weight),
                                    ((seen - pairs) * weight[inner, None]).sum(axis=0)]) / len(labels)
            slope -= 1e-4 * theta
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope ** 2
            theta += 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
            field = cls(theta[:-4], theta[-4:].reshape(2, 2), prior)
        return field

    def scores(self, column: pa.Array) -> np.ndarray:
        """Length-weighted mean chance of the lines of each text; texts without words get the prior."""
        features, size, first = _lines(column)
        good, _ = self.marginals(features, first)
        weighted = np.concatenate([[0], np.cumsum(good * size)])[first]
        total = np.concatenate([[0], np.cumsum(size)])[first]
        out = np.full(len(column), self.prior)
        full = np.diff(total) > 0
        out[full] = np.diff(weighted)[full] / np.diff(total)[full]
        return np.clip(out, 0, 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        features, _, first = _lines(piece.column("text"))
        flat = pa.ListArray.from_arrays(pa.array(first * features.shape[1], pa.int32()),
                                        pa.array(features.ravel(), pa.float32()))
        yield pa.RecordBatch.from_arrays([piece.column("label"), flat], ["label", "features"])


def fit_line_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``FIT_DOCUMENTS`` labelled ids are used; rows without id or label are ignored. Without
    any labelled document every score is one half.
    """
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
            .mapInArrow(_features, "label int, features array<float>").toArrow())
    features = rows.column("features").combine_chunks()
    width = 3 * OWN_FEATURES + 1
    counts = np.diff(features.offsets.to_numpy()) // width if len(features) else np.zeros(0, int)
    first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return LineField.fit(features.flatten().to_numpy().reshape(-1, width).astype(float), first,
                         rows.column("label").to_numpy().astype(float))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for better texts.

    Only the text counts. Null, empty and blank texts get the share of good documents among
    the labelled ones. A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema]).add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(field.scores(piece.column("text")))],
                                             [*piece.schema.names, "score"])
    return docs.mapInArrow(score, schema)
