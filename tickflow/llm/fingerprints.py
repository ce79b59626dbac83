"""Document fingerprints: one-permutation MinHash, in built-in column functions only.

Each shingle of five words is hashed once. The hash's high bits pick a bin, and each bin
keeps its smallest hash. An empty bin takes over the value of a filled one, found by the
bin's own random order of all bins, so that sparse texts stay comparable. Of every value
the low byte is stored. Two fingerprints agree in a bin with the chance that the texts'
shingles agree, plus 1/256 for equal bytes of different hashes, which is taken off.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 128
BIN_SHIFT = 57  # the highest 7 of 64 bits
SHINGLE_WORDS = 5
TRIES = 6
WORDS = r"[^\x20\x09-\x0D]+"
ROWS_TOGETHER = 4000
MOST_RANGES = 65_536
NO_ID = -2**63


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _search_orders() -> list[list[int]]:
    """For each bin, all bins in the random order in which it looks for a filled one."""
    return [random.Random(b).sample(range(BINS), BINS) for b in range(BINS)]


def _table(values: list[int], kind: str = "int") -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def fingerprint(text: str | Column) -> Column:
    """The stored byte of each bin, as ``256 * bin + byte`` in ascending order.

    Equal texts have equal fingerprints; null counts as empty.

    Words are runs of anything but ASCII blanks, lower-cased. A text of fewer than five words is
    one shingle, also one without words, which thus is like no other text but its equals.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(0))
    bin_of = lambda h: (F.shiftright(h, BIN_SHIFT) + BINS // 2).cast("int")  # ascends with the hash
    shingles = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
    # In sorted order the smallest hash of each bin comes first of its bin.
    least = lambda hashes: F.filter(hashes, lambda h, i: (i == 0) | (
        F.shiftrightunsigned(h.bitwiseXOR(F.get(hashes, i - 1)), BIN_SHIFT) != 0))

    def filled(values: Column) -> Column:
        def complete(bins: Column) -> Column:
            taken = lambda b: F.get(values, F.coalesce(*_first_tries(bins, b), _takeover(bins, b)) - 1)
            empty = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), bins)
            return F.sort_array(F.concat(F.transform(values, lambda v: bin_of(v) * 256 + _low_byte(v)),
                                         F.transform(empty, lambda b: b * 256 + _low_byte(taken(b)))))
        return _let(F.transform(values, bin_of), complete)

    return _let(_let(_let(words, shingles), lambda h: _let(F.sort_array(h), least)), filled)


def _place(bins: Column, b: Column) -> Column:
    """Place of a bin among the filled ones, from 1; null when it is empty."""
    return F.nullif(F.array_position(bins, b), F.lit(0)).cast("int")


def _first_tries(bins: Column, empty: Column) -> list[Column]:
    """Places of the first bins in the empty bin's search order; mostly one of them is filled."""
    tries = _table([other for order in _search_orders() for other in order[:TRIES]])
    return [_place(bins, F.get(tries, empty * TRIES + k)) for k in range(TRIES)]


def _takeover(bins: Column, empty: Column) -> Column:
    """Place of the filled bin that comes first in the empty bin's search order."""
    ranks = _table([order.index(other) for order in _search_orders() for other in range(BINS)])
    first = F.array_min(F.transform(bins, lambda b: F.get(ranks, empty * BINS + b) * BINS + b)) % BINS
    return _place(bins, first.cast("int"))


def _low_byte(value: Column) -> Column:
    return value.bitwiseAND(255).cast("int")


def packed(codes: str | Column) -> Column:
    """A fingerprint's bytes as hexadecimal text, two digits for each bin."""
    digits = F.split(F.lit(",".join(f"{b:02x}" for b in range(256))), ",")
    return F.array_join(F.transform(codes, lambda code: F.get(digits, code.bitwiseAND(255))), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1, from their fingerprints."""
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (F.size(F.array_intersect(a, b)) / BINS - chance) / (1 - chance))


def _reached(value: Column, limits: list[int]) -> Column:
    """How many of the ascending ``limits`` are at most ``value``, found by halving."""
    if not limits:
        return F.lit(0)
    table = _table(limits, "long")
    steps = [1 << k for k in reversed(range(len(limits).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= value, at + step).otherwise(at))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the next document by ``doc_id``; the first follows the last.

    Null ids come first; rows with the same id are ordered by a hash of their text. Ids are cut
    into ranges of about ``ROWS_TOGETHER`` rows, ``MOST_RANGES`` at most, beyond which ranges grow.
    Each range also gets the first row of the next. Columns of ``docs`` named like new ones are replaced.
    """
    count = min(docs.count() // ROWS_TOGETHER + 1, MOST_RANGES)
    shares = [i / count for i in range(1, count)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * count)).alias("b")).first().b if shares else None
    id_ = F.coalesce("doc_id", F.lit(NO_ID))
    found = _reached(id_, sorted(set(bounds or [])))
    least = {r.range: r.least for r in docs.groupBy(found.alias("range")).agg(F.min(id_).alias("least")).collect()}
    if not least:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    filled = sorted(least)
    before = dict(zip(filled, [filled[-1], *filled]))
    of_range = lambda values: F.get(_table([values.get(i, 0) for i in range(filled[-1] + 1)], "long"), found)
    ranged = docs.withColumns({"_range": found.cast("long"), "_copy": F.lit(0)})
    copies = docs.where(id_ == of_range(least)).withColumns({"_range": of_range(before), "_copy": F.lit(1)})
    order = Window.partitionBy("_range").orderBy("_copy", "doc_id", F.xxhash64("text"))
    return (ranged.unionByName(copies)
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("_copy = 0").drop("_range", "_copy"))
