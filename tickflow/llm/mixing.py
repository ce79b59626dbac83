"""Mix sources to target weights and deal the mix over output shards.

A source's documents are cut into blocks by a hash, which is also their random order. Each
source gives a fixed number of blocks, some of them repeatedly. A splitting tree divides
these quotas between the shards: at every node the left half draws its share without
replacement from all sources' blocks (multivariate hypergeometric), so every shard gets a
random and exact part of the mix, and no block copy is dealt twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
BLOCK_WORDS = 1_000_000
BLOCKS_PER_SHARD = 64  # at least, of each source
KEY_SPAN = 2**62
SHUFFLE_PARTS = 1024


def word_count(text: str | Column = "text") -> Column:
    """Runs of anything but ASCII blanks; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: list[float]) -> list[float]:
    """Share out the total by weight, no source above ``MOST_REPEATS`` times its size.

    What a source can't give is shared again by weight among those below their limit.
    """
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] >= MOST_REPEATS * sizes[i]}
        for i in full or open_:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else share * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (rows) for each shard (columns)."""
    if shards == 1:
        return blocks[:, None]
    left = shards // 2
    drawn = np.random.default_rng([seed, shards, int(blocks.sum())]).multivariate_hypergeometric(
        blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, 2 * seed + 1),
                           split_quotas(blocks - drawn, shards - left, 2 * seed + 2)], axis=1)


def mixing_plan(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``docs`` with what the mix takes of each: ``size``, ``source_size``, ``target``,
    ``copies`` and ``copy_shards`` (one shard for each copy).

    Sources sorted by code point, null last, weigh 1, 2, 3, 1, 2, 3, ... A source's copies come
    close to its target: the random draw stops before the target, and the document that fits the
    gap best fills it. Documents without words are never taken more often
    than their source's others. The plan depends on rows and ``seed`` only. One row for each
    source is gathered on the driver. Columns named like new ones are replaced.
    """
    new = ["size", "source_size", "target", "copies", "copy_shards"]
    key = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(KEY_SPAN))
    rows = docs.drop(*new).withColumns({"size": word_count(), "_key": key})
    # Sizes by fine ranges of the key tell in which range each source reaches its target.
    slim = stored(docs.select("source", word_count().alias("size"), key.alias("_key")), "mix-sizes")
    sources = slim.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = target_sizes([r["size"] for r in sources], [i % 3 + 1 for i in range(len(sources))])
    spans = sum(r["size"] for r in sources) // BLOCK_WORDS + 1
    blocks = max(spans, BLOCKS_PER_SHARD * shards)
    whole = [min(int(t // r["size"]), MOST_REPEATS) if r["size"] else 1 for r, t in zip(sources, targets)]
    rest = [max(0, round(t - w * r["size"])) if r["size"] else 0 for r, t, w in zip(sources, targets, whole)]
    spark = docs.sparkSession
    wanted = spark.createDataFrame([(r.source, n) for r, n in zip(sources, rest)], "_source string, _rest long")
    ends = {r.source: r for r in _last_taken(slim, wanted, spans)}
    end_blocks = [int(max(ends[r.source].key, 0) / (KEY_SPAN / blocks)) if r.source in ends else -1 for r in sources]
    quota = np.array([w * blocks + end + 1 for w, end in zip(whole, end_blocks)], np.int64)
    bounds = split_quotas(quota, shards, seed).cumsum(axis=1) if len(sources) else quota
    plan = spark.createDataFrame(
        [(r.source, r["size"], t, w, *((e.key, e.filler) if (e := ends.get(r.source)) else (-1, -1)), end, b.tolist())
         for r, t, w, end, b in zip(sources, targets, whole, end_blocks, bounds)],
        "_source string, source_size long, target double, _whole int, _last long, _filler long, _end long, _bounds array<long>")
    # The plan's rows are one for each source, so Spark broadcasts it where it is small.
    # A document that fills the gap before the target goes with the last block taken.
    number = lambda copy: copy * blocks + F.when(
        copy == F.col("_whole"), F.least(_block(blocks), F.col("_end"))).otherwise(_block(blocks))
    shard = lambda copy: F.size(F.filter("_bounds", lambda b: b <= number(copy)))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.col("_whole") + (
                (F.col("_key") <= F.col("_last")) | (F.col("_key") == F.col("_filler"))).cast("int"))
            .withColumn("copy_shards", F.when(F.col("copies") > 0, F.transform(
                F.sequence(F.lit(0), F.col("copies") - 1), shard)).otherwise(F.array().cast("array<int>")))
            .select(*[c for c in docs.columns if c not in new], *new))


def mixed(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs`` and ``mix_shard``, one row for each copy.

    Rows are in random order within their shard's tasks, so copies of a document don't stand together.
    Each shard is dealt over ``SHUFFLE_PARTS`` tasks at most.
    """
    plan = mixing_plan(docs, shards, seed)
    columns = [c for c in docs.columns if c != "mix_shard"]
    copies = plan.select(*columns, F.posexplode("copy_shards").alias("_copy", "mix_shard"))
    copies = copies.withColumn("_order", F.xxhash64(F.lit("order"), F.lit(seed), "doc_id", "text", "_copy"))
    return (copies.repartition("mix_shard", F.pmod("_order", F.lit(SHUFFLE_PARTS)))
            .sortWithinPartitions("mix_shard", "_order").select(*columns, "mix_shard"))


def _block(blocks: int) -> Column:
    return F.floor(F.col("_key") / F.lit(KEY_SPAN / blocks)).cast("long")


def _last_taken(slim: DataFrame, wanted: DataFrame, blocks: int) -> list:
    """For each source, the last key whose running size stays within ``_rest``,
    and the key of a later document that best fills what is then missing (-1: none).

    Running sizes of whole blocks find the block in which the source gets there; only its
    documents are then added up one by one.
    """
    slim = slim.where("size > 0").withColumn("_block", _block(blocks))
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = slim.groupBy("source", "_block").agg(F.sum("size").alias("_sum"))
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    last = (sums.join(wanted, F.col("source").eqNullSafe(F.col("_source")))
            .where("_before < _rest and _before + _sum >= _rest")
            .select(F.col("_source"), F.col("_block").alias("_at"), "_before", "_rest"))
    near = slim.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_at")))
    own = Window.partitionBy("source")
    near = near.withColumn("_running", F.col("_before") + F.sum("size").over(own.orderBy("_key")))
    fits = F.col("_running") <= F.col("_rest")
    gap = F.col("_rest") - F.coalesce(F.max(F.when(fits, F.col("_running"))).over(own), F.col("_before"))
    near = near.withColumns({"_gap": gap, "_fits": fits})
    miss = F.abs(F.col("size") - F.col("_gap"))
    filler = F.min(F.when(~F.col("_fits") & (miss < F.col("_gap")), F.struct(miss.alias("miss"), "_key")))
    return (near.groupBy("source")
            .agg(F.coalesce(F.max(F.when(F.col("_fits"), F.col("_key"))), F.min("_key") - 1).alias("key"),
                 F.coalesce(filler.getField("_key"), F.lit(-1)).alias("filler"))
            .collect())
