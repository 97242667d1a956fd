"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Each source's documents form a stream in seeded random order, cut into blocks of `BLOCK_WORDS`
words.  The mix as a whole has a number of blocks; Sainte-Laguë (award each block to the source
with the highest quotient target / (2 * awarded + 1)) turns the target weights into whole blocks
per source, for every output shard in turn.  A shard takes the next blocks of each source's stream,
which starts again from its first word once it is used up.  As the stream is in random order, the
blocks taken are a random sample, and at most one document of a source is cut.  A document on the
border of two shards goes whole to the one that takes its first word.

Sources, one row each, pass through the driver; documents do not.  Where a shard's share of a
source ends is looked up in a histogram of hash buckets, so only the documents of the few buckets
with such an end are sorted; all others lie before or after it as their bucket does.

Defined results for odd input: a null source is a source of its own, listed last; documents without
words are never taken; repeated rows are separate documents; an empty table gives an empty mix.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphload.llm.common import WORD, pack, staged, unpack

BLOCK_WORDS = 32
BUCKET_BITS = 16


class Mix(NamedTuple):
    """Weights repeat over the sources in code-point order; `share` of all words are to be taken,
    at most `most` times a source's own."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    most: float = 2.0
    shards: int = 8
    seed: int = 7


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def targets_of(sizes: list[int], mix: Mix) -> np.ndarray:
    """Words wanted of each source: shares by weight, where a source at its limit leaves the excess to the others."""
    size = np.array(sizes, float)
    weight = np.resize(np.array(mix.weights, float), len(size))
    limit = mix.most * size
    out, full = np.zeros(len(size)), size <= 0
    while not full.all():
        rest = mix.share * size.sum() - limit[full].sum()
        out = np.where(full, limit, weight * max(rest, 0) / weight[~full].sum())
        over = ~full & (out > limit)
        if not over.any():
            return out
        full |= over
    return limit


def apportion(targets: np.ndarray, blocks: int) -> np.ndarray:
    """Sainte-Laguë: `blocks` awarded one by one to the highest quotient; ties go to the earlier source."""
    if not targets.sum() or not blocks:
        return np.zeros(len(targets), np.int64)
    # Rounding the exact shares is off by a few blocks at most; the quotients settle those.
    got = np.floor(targets * (blocks / targets.sum()) + 0.5).astype(np.int64)
    short = blocks - int(got.sum())
    step = 1 if short > 0 else -1
    quotient = lambda i: -targets[i] / (2 * got[i] + 1) if short > 0 else (targets[i] / (2 * got[i] - 1) if got[i] else np.inf)
    heap = [(quotient(i), i * step) for i in range(len(targets)) if targets[i] > 0]
    heapq.heapify(heap)
    for _ in range(abs(short)):
        i = heap[0][1] * step
        got[i] += step
        heapq.heapreplace(heap, (quotient(i), i * step))
    return got


def plan(docs: DataFrame, source: str, size: str, bucket: Column, mix: Mix) -> DataFrame:
    """One row per source: its size, target, and where each shard's share of its repeated stream ends.

    An end has the whole passes before it, the words `rest` of the pass it lies in, the bucket that
    holds the word after it, and the words `before` that bucket.
    """
    tally = staged(docs.groupBy(F.col(source).alias("source"), bucket.alias("bucket")).agg(F.sum(size).alias("n")), "mix-tally")
    # One row per source, whatever the number of documents.
    rows = tally.groupBy("source").agg(F.sum("n").alias("n")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in rows]
    targets = targets_of(sizes, mix)
    blocks = round(float(targets.sum()) / BLOCK_WORDS)
    quotas = [apportion(targets, blocks * (j + 1) // mix.shards) for j in range(mix.shards)]
    listed = []
    for i, row in enumerate(rows):
        for shard, quota in enumerate(quotas):
            words = min(int(quota[i]) * BLOCK_WORDS, int(mix.most * sizes[i]))
            passes, rest = divmod(words, sizes[i]) if sizes[i] else (0, 0)
            listed.append((row["source"], sizes[i], float(targets[i]), shard, passes, rest))
    ends = docs.sparkSession.createDataFrame(listed, "source string, source_size long, target double, shard int, passes long, rest long")
    upto = Window.partitionBy("source").orderBy("bucket")
    found = (
        tally.withColumn("before", F.sum("n").over(upto) - F.col("n")).alias("t")
        .join(ends.alias("e"), F.expr("t.source <=> e.source AND t.before <= e.rest AND e.rest < t.before + t.n"))
        .select(F.col("e.source").alias("of"), F.col("shard").alias("at"), "bucket", "before")
    )
    # A source without words has no such bucket.
    return (
        ends.join(found, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at")), "left")
        .groupBy(F.col("source").alias("_source"), "source_size", "target")
        .agg(F.array_sort(F.collect_list(F.struct("shard", "passes", "rest", "bucket", "before"))).alias("_ends"))
    )


def take(docs: DataFrame, source: str, size: str, order: Column, mix: Mix = Mix()) -> DataFrame:
    """`docs` with source_size, target, taken (words the mix takes of the row) and mix_shards: the
    shard and the words of each time that the row is taken, in the order of the passes.

    `size` holds each row's words, `order` a 64-bit hash that shuffles the stream.
    """
    docs = docs.withColumn("_order", order)
    bucket = F.shiftrightunsigned("_order", 64 - BUCKET_BITS)
    sources = staged(plan(docs, source, size, bucket, mix), "mix-plan")
    joined = docs.withColumn("_bucket", bucket).join(sources, F.col(source).eqNullSafe(F.col("_source")))
    here = F.filter("_ends", lambda e: e["bucket"] == F.col("_bucket"))
    joined = joined.withColumn("_before", F.get(here, F.lit(0))["before"])
    # Words of the pass before the row; only buckets with an end in them need it.
    stream = Window.partitionBy("_source", "_bucket").orderBy("_order", size).rowsBetween(Window.unboundedPreceding, 0)
    placed = joined.where("_before IS NULL").withColumn("_place", F.lit(None).cast("long")).unionByName(
        joined.where("_before IS NOT NULL").withColumn("_place", F.col("_before") + F.sum(size).over(stream) - F.col(size)))
    last = F.element_at("_ends", -1)
    rest = F.when(last["bucket"] == F.col("_bucket"), F.least(F.greatest(last["rest"] - F.col("_place"), F.lit(0)), F.col(size))).when(
        last["bucket"] > F.col("_bucket"), F.col(size)).otherwise(0)

    def ended(e: Column, turn: Column) -> Column:
        """Whether the row's first word in pass `turn` comes after the end `e`."""
        inside = (e["bucket"] < F.col("_bucket")) | (e["bucket"] == F.col("_bucket")) & (e["rest"] <= F.col("_place"))
        return (e["passes"] < turn) | (e["passes"] == turn) & inside

    times = F.transform(F.sequence(F.lit(0).cast("long"), last["passes"]), lambda turn: F.struct(
        F.size(F.filter("_ends", lambda e: ended(e, turn))).alias("shard"),
        F.when(turn < last["passes"], F.col(size)).otherwise(rest).cast("long").alias("words")))
    return placed.withColumns({
        "taken": F.col(size) * last["passes"] + rest, "mix_shards": F.filter(times, lambda t: t["words"] > 0),
    }).drop("_order", "_bucket", "_source", "_ends", "_before", "_place")


def first_words(text: Column, count: Column) -> Column:
    """The text up to and with its `count`-th word, white space kept."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), F.lit(0)), F.lit(1), count), "")


def mixed(
    docs: DataFrame, mix: Mix = Mix(), doc_id: str = "doc_id", text: str = "text", source: str = "source", shard: str | None = None,
) -> DataFrame:
    """The mix itself: a row of `docs` for each time it is taken, cut where only its first words are.

    Columns are unchanged, except the text of a cut document; `shard` names a column to add, with the
    shard of the mix that the row belongs to.
    """
    packed = pack(docs, text).withColumns({"_source_of": F.col("_row")[source].cast("string"), "_size": n_words(text)})
    taken = take(packed, "_source_of", "_size", F.xxhash64(F.lit(mix.seed), F.col("_row")[doc_id], text), mix)
    rows = taken.withColumn("_time", F.explode("mix_shards"))
    words = F.col("_time")["words"]
    cut = rows.withColumn(text, F.when(words == F.col("_size"), F.col(text)).otherwise(first_words(F.col(text), words.cast("int"))))
    if shard is None:
        return unpack(cut, docs, text)
    return unpack(cut.withColumn("_row", F.col("_row").withField(shard, F.col("_time")["shard"])), docs.withColumn(shard, F.lit(0)), text)
