"""Move documents between shards so that sizes fit new capacities and few bytes move.

Each shard is a set of blocks. Old sizes and new capacities form a flow network: an arc
from a shard to itself costs nothing, an arc to another shard one per byte. The cheapest
flow says how many bytes go from which shard to which; whole blocks are then picked for it.
Equal texts share a block and so stay together, unless they are too many for one shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS_PER_SHARD = 512
# A block above this share of a shard is divided.
LARGEST_BLOCK = 1 / 64
PIECES_PER_BLOCK = 256
SLOT_ROWS = 50_000


def text_bytes_and_end(text="text"):
    """Bytes a document takes in a file: its UTF-8 text and one line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def cheapest_flow(sizes: Sequence[int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes to move between each two shards, as few as possible in all.

    What a shard can keep costs nothing and is sent first. All other arcs cost the same, so
    any way to send the surplus into free capacity is then cheapest.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the capacities are below the size of the data")
    size = lambda i: sizes[i] if i < len(sizes) else 0
    surplus = [max(0, size(i) - (capacities[i] if i < len(capacities) else 0)) for i in range(len(sizes))]
    free = [max(0, capacities[j] - size(j)) for j in range(len(capacities))]
    flow: dict[tuple[int, int], int] = {}
    j = 0
    for i, left in enumerate(surplus):
        while left:
            while not free[j]:
                j += 1
            sent = min(left, free[j])
            flow[i, j] = sent
            left -= sent
            free[j] -= sent
    return flow


def _moves(blocks: dict[int, list[tuple[int, str]]], flow: dict[tuple[int, int], int],
           capacities: Sequence[int]) -> dict[str, int]:
    """Blocks that make up the flow, the largest that fit first.

    What is then left in a shard without capacity goes where most room is.
    """
    moves: dict[str, int] = {}
    for (source, target), wanted in sorted(flow.items(), key=lambda x: (-x[1], x[0])):
        for size, block in sorted(blocks.get(source, []), reverse=True):
            if block not in moves and size <= wanted:
                moves[block] = target
                wanted -= size
    room = {shard: capacity for shard, capacity in enumerate(capacities) if capacity}
    left = []
    for source, own in blocks.items():
        for size, block in own:
            target = moves.get(block, source)
            if target in room:
                room[target] -= size
            else:
                left.append((size, block))
    for size, block in sorted(left, reverse=True):
        moves[block] = max(room, key=room.get)
        room[moves[block]] -= size
    return moves


def reshard(docs: DataFrame, shards: int, old_shard: str | None = None,
            capacities: Sequence[int] | None = None) -> DataFrame:
    """``docs`` with ``old_shard`` and ``shard``.

    ``old_shard`` names the column with the present shard (0, 1, ...); without it, or where it
    is null, rows are taken to lie where a hash of their text puts them. ``capacities`` are
    bytes for each new shard; without them all shards become equally large. Null texts have
    no bytes; repeated rows count each. Columns named ``old_shard`` or ``shard`` are replaced.
    The blocks' sizes are gathered on the driver: a fixed number for each shard.
    """
    hashed = F.pmod(F.crc32(F.coalesce("text", F.lit(""))), F.lit(shards)).cast("int")
    present = F.coalesce(F.col(old_shard).cast("int"), hashed) if old_shard else hashed
    text = F.xxhash64(F.lit("block"), "text")
    rows = docs.withColumns({"_old": present, "_size": text_bytes_and_end()})
    rows = rows.withColumn("_block", F.concat_ws("/", "_old", F.pmod(text, F.lit(BLOCKS_PER_SHARD))))
    sizes = rows.groupBy("_old", "_block").agg(F.sum("_size").alias("size")).collect()
    total = sum(r["size"] for r in sizes)
    capacities = capacities or [total // shards + (i < total % shards) for i in range(shards)]
    # Large blocks are cut between texts, and what is then still more than a shard also between equal texts.
    for largest, cut in ((LARGEST_BLOCK * max(capacities), ["text"]), (max(capacities), ["doc_id", "text"])):
        large = {r["_block"] for r in sizes if r["size"] > largest}
        if large:
            piece = F.pmod(F.xxhash64(F.lit("piece"), F.lit(len(cut)), *cut), F.lit(PIECES_PER_BLOCK))
            known, within = F.col("_block").isin(list(large)), F.col("_cut")
            rows = rows.withColumns({"_cut": known, "_block": F.when(known, F.concat_ws("/", "_block", piece))
                                     .otherwise(F.col("_block"))})
            sizes = [r for r in sizes if r["_block"] not in large] + rows.where(within).groupBy("_old", "_block").agg(
                F.sum("_size").alias("size")).collect()
    blocks: dict[int, list[tuple[int, str]]] = {}
    for r in sizes:
        blocks.setdefault(r["_old"], []).append((r["size"], r["_block"]))
    count = max([shards, *(s + 1 for s in blocks)])
    old = [sum(size for size, _ in blocks.get(s, [])) for s in range(count)]
    moves = _moves(blocks, cheapest_flow(old, capacities), capacities)
    target = docs.sparkSession.createDataFrame(list(moves.items()), "_block string, _target int")
    return (rows.join(F.broadcast(target), "_block", "left").drop("old_shard", "shard")
            .withColumns({"old_shard": F.col("_old"), "shard": F.coalesce("_target", "_old")})
            .select(*[c for c in docs.columns if c not in ("old_shard", "shard")], "old_shard", "shard"))


def with_slots(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``slot``: their place in their ``shard``, from 0 and without gaps.

    A shard is numbered in parts of about ``SLOT_ROWS`` rows, each after the last one's end.
    """
    parts = rows.count() // SLOT_ROWS + 1
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_part").agg(F.count("*").alias("_rows")).select(
        "shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(starts, ["shard", "_part"])
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))


def write_changed_shards(sharded: DataFrame, path: str) -> list[int]:
    """Write the shards that gain or lose rows below ``path``, one folder each.

    Shards that keep exactly their rows are left as they are. Returns the written shards.
    """
    moved = sharded.where("old_shard <> shard").select(F.explode(F.array("old_shard", "shard")).alias("s"))
    changed = sorted(r.s for r in moved.distinct().collect())
    sharded.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    return changed
