"""Personal data in texts, and terms that give it away.

Addresses, card and phone numbers are found by their form. Another term may reveal such a
value too: a nickname, an employer. Counts over the whole corpus tell how strongly. If most
documents with a term also hold the value, wherever in the text, knowing the term is nearly
knowing the value, and the term is marked for removal in all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.storage import stored
from tickflow.llm.words import pieces, text_bytes, words_of

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# A term reveals a value when so many different texts hold both, when at least this share of all
# documents with the term do, and when the term tells at least so many bits about the value.
LEAST_TEXTS = 3
LEAST_SHARE = 0.5
LEAST_BITS = 6.0
SIEVE_BITS = 24  # of a term's hash, to pass over most other words


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (place in ``KINDS``) and end of all values found by their form, in this order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _terms(texts: pa.Array, spans: list[list[tuple[int, int, int]]]) -> tuple[np.ndarray, ...]:
    """Row, hash, start and end (in code points) of each word that touches none of its row's spans."""
    words, (offsets, data) = words_of(texts), text_bytes(texts)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    base = points[offsets]
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    start, end = points[words.starts], points[words.ends]
    taken = np.array([(at + a, at + b) for at, own in zip(base.tolist(), spans) for a, _, b in own], np.int64).reshape(-1, 2)
    reach = np.append(0, np.maximum.accumulate(taken[:, 1]))  # where the spans up to each one end
    free = reach[np.searchsorted(taken[:, 0], end)] <= start
    return row[free], words.hashes[free], (start - base[row])[free], (end - base[row])[free]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each text; if it has any, also its different values and terms."""
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    for piece in pieces(batches):
        texts = piece.column("text").to_pylist()
        spans = [personal_spans(text or "") for text in texts]
        holders = [i for i, own in enumerate(spans) if own]
        row, terms, _, _ = _terms(piece.column("text").take(pa.array(holders, pa.int64())), [spans[i] for i in holders])
        first = np.searchsorted(row, np.arange(len(holders) + 1))
        own_terms: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
        for n, i in enumerate(holders):
            own_terms[i] = np.unique(terms[first[n]:first[n + 1]]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), piece.column("text_hash"),
             pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in own] for own in spans], pa.list_(span)),
             pa.array([sorted({text[a:b] for a, _, b in own}) for text, own in zip(texts, spans)], pa.list_(pa.string())),
             pa.array(own_terms, pa.list_(pa.int64()))], ["doc_id", "text_hash", "spans", "values", "terms"])


def _sieve(terms: DataFrame) -> np.ndarray:
    """Bits that tell by a term's first ``SIEVE_BITS`` bits whether ``terms`` may have it.

    Its size is fixed. It only spares rows before a join with ``terms``, which decides.
    """
    place = F.shiftrightunsigned("term", 64 - SIEVE_BITS)
    rows = terms.groupBy(F.shiftright(place, 6).alias("slot")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(term, {64 - SIEVE_BITS}) & 63 as int))")).alias("bits")).toArrow()
    sieve = np.zeros(1 << SIEVE_BITS - 6, np.uint64)
    sieve[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return sieve


def _passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - SIEVE_BITS)
    return (sieve[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _term_documents(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``documents``: in how many of ``docs`` each of ``terms`` stands."""
    sieve = _sieve(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece.column("text"))
            row = np.repeat(np.arange(piece.num_rows), np.diff(words.first))
            kept = _passes(sieve, words.hashes)
            word, row = words.hashes[kept], row[kept]
            order = np.argsort(word, kind="stable")  # rows stay ascending within a word
            word, row = word[order], row[order]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
            found, counts = np.unique(word[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["term", "documents"])
    return (docs.select("text").mapInArrow(count, "term long, documents long").join(terms, "term", "left_semi")
            .groupBy("term").agg(F.sum("documents").alias("documents")))


def _occurrences(slim: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start`` and ``end`` of every place in ``slim`` where one of ``terms`` stands."""
    sieve = _sieve(terms)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece.column("text"))
            hits = np.flatnonzero(_passes(sieve, words.hashes))
            piece = piece.take(pa.array(np.unique(np.searchsorted(words.first, hits, "right") - 1)))
            row, term, start, end = _terms(piece.column("text"), [personal_spans(t) for t in piece.column("text").to_pylist()])
            kept = _passes(sieve, term)
            row = pa.array(row[kept])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(row), piece.column("text_hash").take(row), pa.array(term[kept].view(np.int64)),
                 pa.array(start[kept]), pa.array(end[kept])], ["doc_id", "text_hash", "term", "start", "end"])
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(find, f"doc_id {kind}, text_hash long, term long, start long, end long").join(
        terms, "term", "left_semi").drop("term")


def _revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Hashes of the terms that give some value away."""
    total = found.count()
    texts = stored(found.where(F.size("values") > 0).groupBy("text_hash").agg(
        F.any_value("values").alias("values"), F.any_value("terms").alias("terms"), F.count("*").alias("rows")), "value-texts")
    held = texts.select("text_hash", "rows", F.explode("values").alias("value"))
    # No term can reach the limits for the other values: it shares at most all their texts, and tells
    # at most log2(total / holders) bits. Values of the same texts have the same counts and form one group.
    values = held.groupBy("value").agg(F.count("*").alias("texts"), F.sum("rows").alias("holders"), F.bit_xor("text_hash").alias("group"))
    values = values.where((F.col("texts") >= LEAST_TEXTS) & (F.log2(total / F.col("holders")) >= LEAST_BITS))
    groups = held.join(values.select("value", "group", "holders"), "value").select("text_hash", "group", "holders").distinct()
    pairs = (texts.select("text_hash", "rows", "terms").join(groups, "text_hash")
             .select("group", "holders", "rows", F.explode("terms").alias("term"))
             .groupBy("group", "holders", "term").agg(F.count("*").alias("texts"), F.sum("rows").alias("both")))
    pairs = stored(pairs.where(F.col("texts") >= LEAST_TEXTS), "shared-terms")

    def reveals(documents: str):
        share = F.col("both") / F.col(documents)
        return (share >= LEAST_SHARE) & (F.log2(share * total / F.col("holders")) >= LEAST_BITS)
    # Documents with any value already show that common words reveal none; the others are counted everywhere.
    least = (texts.select("rows", F.explode("terms").alias("term")).join(pairs.select("term").distinct(), "term", "left_semi")
             .groupBy("term").agg(F.sum("rows").alias("least")))
    pairs = stored(pairs.join(least, "term").where(reveals("least")), "value-terms")
    return stored(pairs.join(_term_documents(docs, pairs.select("term").distinct()), "term")
                  .where(reveals("documents")).select("term").distinct(), "revealing-terms")


def disclosures(docs: DataFrame) -> DataFrame:
    """All spans to remove from ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``spans`` (found by form) and ``revealing`` (every place of a term
    that gives a value away), both arrays of start, kind and end in code points, ordered by start and kind.
    Null and empty texts have no spans; repeated rows stay and count as documents, but as one
    text; an empty table gives an empty result. Other columns are not read.
    """
    slim = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(slim.mapInArrow(
        _find, f"doc_id {kind}, text_hash long, spans array<struct<start:long,kind:int,end:long>>, "
               "values array<string>, terms array<long>"), "personal-data")
    marked = (_occurrences(slim, _revealing_terms(docs, found)).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end"))).alias("revealing"))
        .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    return (found.join(marked, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "text_hash", "spans",
                    F.coalesce("revealing", F.array().cast("array<struct<start:long,kind:int,end:long>>")).alias("revealing")))


def sanitized(docs: DataFrame) -> DataFrame:
    """``docs`` with every marked span replaced by its kind in brackets, as in ``[email]``."""
    marks = disclosures(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        F.array_sort(F.concat("spans", "revealing")).alias("_spans")).where(F.size("_spans") > 0).distinct()
    names = F.array(*map(F.lit, KINDS))
    step = lambda state, s: F.struct(
        F.when(s.start < state.at, state.done).otherwise(F.concat(
            state.done, F.substring(F.col("text"), (state.at + 1).cast("int"), (s.start - state.at).cast("int")),
            F.lit("["), F.get(names, s.kind), F.lit("]"))).alias("done"),
        F.greatest(state.at, s.end).alias("at"))
    clean = F.aggregate("_spans", F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")), step,
                        lambda state: F.concat(state.done, F.substring(
                            F.col("text"), (state.at + 1).cast("int"), F.char_length("text"))))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return (docs.join(marks, same, "left")
            .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns))
