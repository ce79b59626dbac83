"""Exact Jaccard self-join of documents on their five-word shingles.

Two documents link when their distinct shingles agree to at least 75 %. Candidates
come from a partition of the shingle universe. Linked sets of sizes ``s`` and ``t``
differ in at most ``s / 3`` shingles, so when the universe is cut into segments and a
set fills more than ``s / 3`` of them, it has at least one segment in common with
every partner, shingle for shingle.

* Sets are indexed by size band: every band has its own number of segments, picked
  for the fewest signatures. Sets near the upper end of a band also join the next.
* A set that fills too few segments also indexes every segment less one shingle; such
  a one-deletion neighbourhood outlasts a second difference.
* Each set keeps only as many signatures as the argument needs, those shared by the
  fewest sets first. Signatures that nobody shares count too, so most documents drop
  out here, and passages that thousands of documents quote are hardly ever joined on.
* Sets that share a signature are compared with its first set; only sets that this
  leaves in different components are compared with each other, in blocks inside a task.
  A group of thousands of near copies thus makes no table of pairs, and no link is lost.

Equal sets are one node from the start. Sets and signatures are known by 64-bit
hashes; the comparison itself is exact on the shingles' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.blocks import dealt, gathered, held_by_several, part_count
from tickflow.llm.components import connected_components
from tickflow.llm.storage import stored
from tickflow.llm.words import mix, pieces, row_grams, words_of

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SMALLEST = 3  # smaller sets only link with equal ones
COMPARED_TOGETHER = 4096  # sets compared with one set in the same task
BLOCK_SETS = 2048  # sets of a block that are compared with each other at once,
BLOCK_SHINGLES = 2_000_000  # and shingles in it


def similarity_groups(docs: DataFrame) -> DataFrame:
    """Component of every row of ``docs`` (``doc_id``, ``text``) under near-duplicate links.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component`` (the same long for
    all rows of a component) and ``component_id`` (its smallest ``doc_id``).
    Words are runs of anything but ASCII blanks, with A-Z lower-cased. A text of fewer
    than five words is one shingle. Null, empty and blank texts have no shingles and link
    with nothing: their ``component`` is null and ``component_id`` their own ``doc_id``.
    Repeated rows stay; null ids are ignored in ``component_id`` unless all are null.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sets = stored(docs.mapInArrow(_describe, _with_id(
        docs, "text_hash long, n_shingles long, set_id long")), "shingle-sets")
    shared = stored(_cheapest(_shared_signatures(docs)), "shared-signatures")
    first = stored(_first_pairs(shared), "first-pairs")
    nearest = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"))
    links = stored(_compared(docs, nearest, first), "links")
    roots = connected_components(links)
    rest = stored(_blocks_left(shared, roots), "blocks-left")
    if not rest.isEmpty():
        more = (_sets_at(docs, nearest, rest).repartition("with", "slot").sortWithinPartitions("with", "slot")
                .mapInArrow(_compare_blocks, "a long, b long"))
        roots = connected_components(links.unionByName(more))
    grouped = (nearest.join(roots, nearest.set_id == roots.node, "left")
               .select("set_id", F.coalesce("root", "set_id").alias("component"),
                       F.col("row.doc_id").alias("least")))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = stored(grouped.join(named, "component").select("set_id", "component", "component_id"),
                     "components")
    lone = F.col("n_shingles") == 0
    return (sets.join(grouped, "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles", "component",
                    F.when(lone, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``.

    Documents without words all stay. A repeated row (same id and text) is one document.
    """
    groups = similarity_groups(docs)
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    kept = (groups.where("component is not null").groupBy("component").agg(F.min(row).alias("row"))
            .select("row.doc_id", "row.text_hash")
            .unionByName(groups.where("component is null").select("doc_id", "text_hash").distinct())
            .select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash")))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = (F.col("_text_hash") == F.col("_kept_hash")) & F.col("doc_id").eqNullSafe(F.col("_kept_id"))
    return (hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"])
            .select(*docs.columns))


def _with_id(docs: DataFrame, rest: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {rest}"


def _sets(piece: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each row."""
    words = words_of(piece.column("text"), lower=True)
    shingles, at = row_grams(words, SHINGLE_WORDS, short=True)
    bounds = np.searchsorted(at, words.first)
    for i in range(piece.num_rows):
        yield np.unique(shingles[bounds[i]:bounds[i + 1]])


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))
               .view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sets = [(len(s), _set_id(s)) for s in _sets(piece)]
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), piece.column("text_hash"),
             pa.array([n for n, _ in sets], pa.int64()), pa.array([i for _, i in sets], pa.int64())],
            ["doc_id", "text_hash", "n_shingles", "set_id"])


@lru_cache(None)
def segments(largest: int) -> int:
    """Segments for a band of sets up to ``largest`` shingles: the fewest expected signatures.

    With ``m`` segments, about ``m * (1 - exp(-largest / m))`` are filled; a set that fills
    too few pays one more signature for each shingle.
    """
    def cost(m: int) -> float:
        empty = exp(-largest / m)
        filled, spread = m * (1 - empty), sqrt(m * empty * (1 - empty)) + 1e-9
        short = 1 / (1 + exp(1.7 * (filled - largest / 3 - 1) / spread))
        return filled + largest * short
    return min({max(1, round(largest / load)) for load in np.arange(0.5, 2.8, 0.05)}, key=cost)


def _segment_signatures(sets: list[np.ndarray], ids: np.ndarray, band: np.ndarray, next_band: int):
    """Signature, set id, size, spare segments and scheme of every segment of every set."""
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), sizes)
    count = np.array([segments(SMALLEST * 2 ** (int(b) + 1) - 1) for b in band], np.uint64)
    # Sorted shingles fall into ascending segments of the universe.
    segment = ((shingles >> np.uint64(32)) * count[row]) >> np.uint64(32)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (segment[1:] != segment[:-1])
    start = np.flatnonzero(new)
    values = mix(shingles ^ np.uint64(0xA5A5A5A5))
    place = mix(segment[start] + (band[row[start]].astype(np.uint64) << np.uint64(40)))
    total = np.add.reduceat(values, start) + place
    owner = row[start]
    spare = np.bincount(owner, minlength=len(sets)) - (sizes // 3 + 1)
    held = np.diff(np.append(start, len(row)))
    lesser = np.repeat((spare[owner] < 0) & (held > 1), held)
    less_one = np.repeat(total, held)[lesser] - values[lesser]
    owner = np.concatenate([owner, row[lesser]])
    signature = mix(np.concatenate([total, less_one]))
    return (signature, ids[owner], sizes[owner].astype(np.int32),
            (2 * spare[owner] + next_band).astype(np.int32))


def _signatures(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of signatures, one row for each part of the signature space and piece of text."""
    seen: set[int] = set()  # copies met in the same task are indexed once
    for piece in pieces(batches, size=8 << 20):
        sets, ids = [], []
        for shingles in _sets(piece):
            if len(shingles) >= SMALLEST and (one := _set_id(shingles)) not in seen:
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(one)
                sets.append(shingles)
                ids.append(one)
        if not sets:
            continue
        sizes = np.array([len(s) for s in sets])
        band = np.floor(np.log2(sizes / SMALLEST + 1e-12)).astype(np.int64)
        near = np.flatnonzero(4 * sizes // 3 >= SMALLEST * 2.0 ** (band + 1))
        ids = np.array(ids, np.int64)
        found = [_segment_signatures(sets, ids, band, 0)]
        if len(near):
            found.append(_segment_signatures([sets[i] for i in near], ids[near], band[near] + 1, 1))
        columns = [np.concatenate(c) for c in zip(*found)]
        yield dealt(parts, ["signature", "set_id", "size", "spare"], *columns)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures that at least two sets have, with the number of these sets."""
    columns = gathered(batches)
    if columns is None:
        return
    at, sets = held_by_several(*columns[:2])
    columns = [*(c[at] for c in columns), sets]
    for i in range(0, len(at), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[i:i + 100_000]) for c in columns],
                                         ["signature", "set_id", "size", "spare", "sets"])


def _shared_signatures(docs: DataFrame) -> DataFrame:
    parts = part_count(docs.sparkSession)
    blocks = docs.select("text").mapInArrow(
        lambda batches: _signatures(batches, parts), "part int, signature array<long>, set_id array<long>, size array<int>, spare array<int>")
    return blocks.repartition("part").mapInArrow(
        _together, "signature long, set_id long, size int, spare int, sets long")


def _cheapest(shared: DataFrame) -> DataFrame:
    """The signatures each set has to be joined on.

    A set needs ``size / 3 + 1`` of its segments. Those that no other set has come for
    free; of the shared ones, those with the fewest sets make up for the rest. All sets
    rank signatures alike, so two linked sets always keep a common one.
    """
    own = Window.partitionBy("set_id", "spare")
    ranked = shared.select("*", F.count("*").over(own).alias("_shared"),
                           F.row_number().over(own.orderBy("sets", "signature")).alias("_rank"))
    needed = F.col("_shared") - F.shiftright("spare", 1)
    return ranked.where(F.col("_rank") <= needed).select("signature", "set_id", "size")


def _first_pairs(shared: DataFrame) -> DataFrame:
    """Every set with the first set that has the same signature."""
    first = shared.groupBy("signature").agg(F.min(F.struct("set_id", "size")).alias("first"))
    return (shared.join(first, "signature")
            .where((F.col("first.set_id") != F.col("set_id"))
                   & _close(F.col("first.size"), F.col("size")))
            .select(F.col("first.set_id").alias("a"), F.col("set_id").alias("b")).distinct())


def _close(a, b):
    """Sizes of sets that can reach the similarity."""
    return 100 * F.least(a, b) >= SIMILARITY_PERCENT * F.greatest(a, b)


def _blocks_left(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Where sets must meet that have a common signature and are in different components.

    Sets that such signatures connect form a cluster. Its sets are dealt over blocks of bounded
    size; each set visits every pair of blocks that has its own, and so meets all others once.
    """
    placed = (shared.join(roots, shared.set_id == roots.node, "left")
              .select("signature", "set_id", "size", F.coalesce("root", "set_id").alias("root")))
    mixed = (placed.groupBy("signature").agg(F.count("*").alias("n"), F.min("set_id").alias("first"),
                                             F.min("root").alias("low"), F.max("root").alias("high"))
             .where("n > 2 and low <> high").select("signature", "first"))
    joined = placed.join(mixed, "signature").select(F.col("first").alias("a"), F.col("set_id").alias("b"))
    clusters = connected_components(joined).select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    members = placed.select("set_id", "size", "root").distinct().join(clusters, "set_id")
    blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "cluster").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set_id", F.struct(
                F.col("cluster").alias("with"),
                (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("slot"),
                (F.col("own") > F.col("other")).alias("partner"), "root").alias("role")))


def _compared(docs: DataFrame, nearest: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose sets reach the similarity.

    Every set travels once to each set it is compared with. Where one set has very many
    partners, they are dealt over several tasks, each with a copy of that set.
    """
    slots = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).cast("int").alias("slots"))
    dealt = pairs.join(slots, "a").select(
        F.col("b").alias("set_id"),
        F.struct(F.col("a").alias("with"), F.pmod(F.xxhash64("b"), F.col("slots")).cast("int").alias("slot"),
                 F.lit(True).alias("partner"), F.lit(0).cast("long").alias("root")).alias("role"))
    owners = slots.select(
        F.col("a").alias("set_id"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("slots") - 1), lambda slot: F.struct(
            F.col("a").alias("with"), slot.alias("slot"), F.lit(False).alias("partner"),
            F.lit(0).cast("long").alias("root")))).alias("role"))
    return (_sets_at(docs, nearest, dealt.unionByName(owners)).repartition("with", "slot")
            .sortWithinPartitions("with", "slot", "partner").mapInArrow(_compare, "a long, b long"))


def _sets_at(docs: DataFrame, nearest: DataFrame, roles: DataFrame) -> DataFrame:
    """The shingles of every set, once for each of its roles in a comparison."""
    roles = (roles.groupBy("set_id").agg(F.collect_list("role").alias("roles"))
             .join(nearest, "set_id")
             .select("set_id", "roles", F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash")))
    texts = docs.join(roles, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.select("text", "set_id", "roles").mapInArrow(
        _travelling, "with long, slot int, partner boolean, root long, set_id long, shingles array<long>")


def _travelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("with", pa.int64()), ("slot", pa.int32()), ("partner", pa.bool_()),
                        ("root", pa.int64()), ("set_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    for piece in pieces(batches, size=1 << 20):
        roles = piece.column("roles").to_pylist()
        for one, shingles, own in zip(piece.column("set_id").to_pylist(), _sets(piece), roles):
            per_batch = max(1, (1 << 20) // max(1, len(shingles)))
            for at in range(0, len(own), per_batch):
                some = own[at:at + per_batch]
                offsets = np.arange(len(some) + 1, dtype=np.int32) * len(shingles)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in some], schema.field(k).type) for k in ("with", "slot", "partner", "root")]
                    + [pa.array([one] * len(some), pa.int64()),
                       pa.ListArray.from_arrays(pa.array(offsets), pa.array(
                           np.tile(shingles.view(np.int64), len(some))))], schema=schema)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted: each set, then its partners."""
    own, one = np.zeros(0, np.uint64), None
    for batch in batches:
        lists = batch.column("shingles")
        offsets = lists.offsets.to_numpy()
        values = lists.values.to_numpy().view(np.uint64)
        a, b = [], []
        partners = batch.column("partner").to_pylist()
        ids = batch.column("set_id").to_pylist()
        for i, partner in enumerate(partners):
            shingles = values[offsets[i]:offsets[i + 1]]
            if not partner:
                own, one = shingles.copy(), ids[i]
                continue
            at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
            both = int((own[at] == shingles).sum())
            if 100 * both >= SIMILARITY_PERCENT * (len(own) + len(shingles) - both):
                a.append(one)
                b.append(ids[i])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between components among the sets that share ``with`` and ``slot``."""
    place, members = None, []
    for batch in batches:
        lists = batch.column("shingles")
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        rows = zip(*(batch.column(c).to_pylist() for c in ("with", "slot", "partner", "root", "set_id")))
        for i, (*now, partner, root, one) in enumerate(rows):
            if now != place:
                if members:
                    yield _links_within(members)
                place, members = now, []
            members.append((partner, root, one, values[offsets[i]:offsets[i + 1]].copy()))
    if members:
        yield _links_within(members)


def _links_within(members: list[tuple[bool, int, int, np.ndarray]]) -> pa.RecordBatch:
    """One link at most between each two components, from a list of the holders of each shingle."""
    partner, root, ids = (np.array(c) for c in list(zip(*members))[:3])
    sizes = np.array([len(m[3]) for m in members])
    _, shingle, held = np.unique(np.concatenate([m[3] for m in members]), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(members)), sizes)[np.argsort(shingle, kind="stable")]
    begin, at = np.cumsum(held) - held, np.concatenate([[0], np.cumsum(sizes)])
    two_blocks = partner.any()
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for i in np.flatnonzero(~partner):
        own = shingle[at[i]:at[i + 1]]
        own = own[held[own] > 1]
        counts = held[own]
        places = np.arange(counts.sum()) + np.repeat(begin[own] - (np.cumsum(counts) - counts), counts)
        both = np.bincount(holders[places], minlength=len(members))
        linked = (100 * both >= SIMILARITY_PERCENT * (sizes[i] + sizes - both)) & (root != root[i])
        for j in np.flatnonzero(linked & partner if two_blocks else linked):
            found.setdefault((root[i], root[j]), (int(ids[i]), int(ids[j])))
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found.values()], pa.int64()) for k in (0, 1)], ["a", "b"])
