"""Sharding by minimax contiguous partition: shards of nearly equal bytes, equal texts together.

Texts are ordered by hash and fall into `GROUPS` atomic groups, so equal texts share a group.  The
group sizes, a table of fixed length, decide the cuts: a binary search finds the smallest capacity
with which a greedy pass over the groups needs no more shards than wanted, and the cuts are placed
within that capacity, close to equal shares.

Rows are numbered within a shard without gathering it: each group has its first slot, and a group
with very many rows is split by document id.

Defined results for odd input: a null text has no bytes and counts as equal to an empty one;
repeated rows get slots of their own; with fewer groups than shards some shards stay empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphload.llm.common import pack

GROUP_BITS = 18
GROUPS = 1 << GROUP_BITS
#: Rows that one task numbers; a larger group is split.
ROWS_A_TASK = 10_000
#: Most parts that large groups are split into, all together.
PARTS = 4096


def cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard, so that the largest shard is as small as contiguous shards allow."""
    before = np.concatenate([[0], np.cumsum(sizes)])

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(before, before[at] + capacity, side="right")) - 1
        return at == len(sizes)

    low, high = int(max(sizes.max(initial=0), -(-before[-1] // shards))), int(before[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    ahead = np.searchsorted(before, before + low, side="right") - 1
    # latest[j]: the first group from which the last j shards can hold the rest.
    latest = [len(sizes)]
    for _ in range(shards):
        latest.append(int(np.searchsorted(ahead, latest[-1])))
    starts = [0]
    for left in range(shards - 1, 0, -1):
        at = starts[-1]
        ideal = before[at] + (before[-1] - before[at]) / (left + 1)
        end = int(np.searchsorted(before, ideal))
        end -= end > at and ideal - before[end - 1] < before[end] - ideal
        starts.append(min(max(end, latest[left], at), int(ahead[at])))
    return np.array(starts)


def assign_shards(rows: DataFrame, group_hash: str, size: str, key: str, shards: int) -> DataFrame:
    """`rows` with `shard` and `slot`, the row's place in its shard counted from 0.

    `group_hash` is a 64-bit hash, equal for rows that must stay together; `size` is in bytes.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_group", F.shiftrightunsigned(group_hash, 64 - GROUP_BITS).cast("int"))
    # At most GROUPS rows, however large the input.
    tally = rows.groupBy("_group").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).toPandas()
    sizes, counts = np.zeros(GROUPS, np.int64), np.zeros(GROUPS, np.int64)
    sizes[tally["_group"]], counts[tally["_group"]] = tally["bytes"], tally["n"]
    starts = cuts(sizes, shards)
    shard_of = np.searchsorted(starts, np.arange(GROUPS), side="right") - 1
    before = np.cumsum(counts) - counts
    first = before - before[starts[shard_of]]

    parts = np.maximum(1, -(-counts // max(ROWS_A_TASK, int(counts.sum()) // PARTS)))
    split = {int(g): int(parts[g]) for g in np.flatnonzero(parts > 1)}
    held: dict[int, np.ndarray] = {}
    part = lambda n: F.pmod(F.xxhash64(key, F.lit("part")), n).cast("int")
    if split:
        large = F.broadcast(spark.createDataFrame(list(split.items()), "_group int, _parts int"))
        found = rows.join(large, "_group").groupBy("_group", part(F.col("_parts")).alias("part")).count().collect()
        for r in found:
            held.setdefault(r["_group"], np.zeros(split[r["_group"]], np.int64))[r["part"]] = r["count"]
    full = np.flatnonzero(counts)
    table = [
        (int(g), int(shard_of[g]), (first[g] + np.cumsum(held[g]) - held[g]).tolist() if g in held else [int(first[g])])
        for g in full.tolist()
    ]
    # One row per group: a fixed bound on what is broadcast.
    places = F.broadcast(spark.createDataFrame(table, "_group int, shard int, _firsts array<long>"))
    placed = rows.join(places, "_group").withColumn("_part", part(F.size("_firsts")))
    within = Window.partitionBy("_group", "_part").orderBy(group_hash, key, size)
    return placed.withColumn("slot", F.get("_firsts", F.col("_part")) + F.row_number().over(within) - 1).drop(
        "_group", "_part", "_firsts")


def size_of(text: str = "text", overhead: int = 16) -> Column:
    """Bytes a document takes in a shard: its UTF-8 text and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def text_hash(text: str = "text") -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def sharded(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with shard and slot; columns of those names are replaced."""
    packed = pack(docs, text).withColumns({"_key": F.col("_row")[doc_id], "_hash": text_hash(text), "_size": size_of(text)})
    placed = assign_shards(packed, "_hash", "_size", "_key", shards)
    kept = docs.drop("shard", "slot")
    return placed.select(*[F.col(text) if c == text else F.col("_row")[c].alias(c) for c in kept.columns], "shard", "slot")
