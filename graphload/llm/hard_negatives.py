"""Mines hard negatives: for an anchor and each of its nearest rows of the same label, rows of other labels
that score somewhat lower.

Scores are exact inner products of whole-number components.  They are worked out in a residue number
system: both matrices are taken modulo a few small primes and multiplied in single precision, where every
sum still is a whole number without rounding, and the signed score follows from its residues by Chinese
remaindering.

Anchors are compared with all rows in blocks of at most `ANCHORS_AT_ONCE`; only such a block and its
positives are held by the Spark driver and sent to the tasks.  Every task keeps the best few rows of each
anchor, so equal vectors, however many, gather nowhere.

Defined results for odd input: rows without id or label, without vector, or with a null or non-finite
component take no part; rows that share an id count as one, the smallest; a vector shorter than others goes
on with zeros; equal scores go by ascending id; an empty table, or one without anchors, gives no rows; other
columns are left out, whatever their names.  Vectors whose scores could pass about 2^49 are refused with a
ValueError.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphload.llm.common import staged

ANCHORS_AT_ONCE = 1 << 14
#: Components of anchors, over all of them, that are held at once.
COMPONENTS_AT_ONCE = 1 << 23
#: Scores, of rows by anchors, that a task works out at once.
SCORES_AT_ONCE = 1 << 21
#: Whole numbers up to here are exact in single precision.
EXACT_SINGLE = 1 << 24

RANKED = "anchor long, slot long, score long, id long"


def primes_for(width: int, bound: int) -> list[int]:
    """Primes whose residues, from -(p-1)/2 to (p-1)/2, multiply exactly over `width` components, and whose
    product exceeds every difference of two scores up to `bound`."""
    p = 2 * math.isqrt((EXACT_SINGLE - 1) // max(1, width)) + 1
    found, product = [], 1
    while product <= 2 * bound:
        if p < 3:
            raise ValueError("the vectors are too long for exact scores")
        if all(p % q for q in range(3, math.isqrt(p) + 1, 2)):
            found.append(p)
            product *= p
            if product >= 1 << 63:
                raise ValueError("scores could be too large for 64-bit arithmetic")
        p -= 2
    return found or [3]


def residues(components: np.ndarray, p: int) -> np.ndarray:
    """Components modulo p, nearest to zero, in single precision."""
    r = np.mod(components, p)
    return np.where(r > p // 2, r - p, r).astype(np.float32)


def products(rows: np.ndarray, anchors: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all `rows` with all anchors, given as their residues for each prime."""
    score, product = np.zeros((len(rows), len(anchors[0])), np.int64), 1
    for p, other in zip(primes, anchors):
        left = np.rint(residues(rows, p) @ other.T).astype(np.int64)
        # The next digit of the score, whose places are worth the products of the primes before.
        score += (left - score) % p * pow(product, -1, p) % p * product
        product *= p
    return np.where(score > product // 2, score - product, score)


def matrix(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, as whole numbers; short vectors go on with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    return out.astype(np.int64)


class Best:
    """The `keep` best rows of each of n slots so far: highest score, then smallest id."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.slot, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.last_score, self.last_id = np.full(slots, -(1 << 62)), np.full(slots, (1 << 63) - 1)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Takes scores of rows (down) by `slots` (across), where allowed."""
        floor = self.last_score[slots]
        row, column = np.nonzero(allowed & ((scores > floor) | ((scores == floor) & (ids[:, None] < self.last_id[slots]))))
        if not len(row):
            return
        slot = np.concatenate([self.slot, slots[column]])
        score, key = np.concatenate([self.score, scores[row, column]]), np.concatenate([self.id, ids[row]])
        order = np.lexsort((key, -score, slot))
        ranked = slot[order]
        order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < self.keep]
        self.slot, self.score, self.id = slot[order], score[order], key[order]
        full = np.flatnonzero(np.bincount(self.slot, minlength=len(self.last_score)) == self.keep)
        last = np.searchsorted(self.slot, full, side="right") - 1
        self.last_score[full], self.last_id[full] = self.score[last], self.id[last]


def scan(rows: DataFrame, shared, width: int, scale: int, primes: list[int], keep: int) -> DataFrame:
    """Each task's best rows for the shared anchors: of their own label, or, where positives are known, of
    other labels within each positive's window of scores."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, positives = shared.value
        n = len(ids)
        step = max(1, SCORES_AT_ONCE // max(1, n))
        best = Best(n if positives is None else positives[1].size, keep)
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                key, label = batch.column("id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False)
                vectors = matrix(batch.column("vector"), width, scale)
                if positives is None:
                    for same in np.intersect1d(label, labels):
                        own, rest = np.flatnonzero(labels == same), label == same
                        scores = products(vectors[rest], [a[own] for a in anchors], primes)
                        best.offer(own, scores, key[rest], key[rest][:, None] != ids[own])
                    continue
                scores, other = products(vectors, anchors, primes), label[:, None] != labels
                for place, (low, high) in enumerate(zip(*positives)):
                    best.offer(np.arange(n) + place * n, scores, key, other & (scores >= low) & (scores <= high))
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[best.slot % n]), pa.array(best.slot), pa.array(best.score), pa.array(best.id)], names=["anchor", "slot", "score", "id"])

    return rows.mapInArrow(compare, RANKED)


def ranked(found: DataFrame, keep: int) -> DataFrame:
    """The best of all tasks' best rows per slot, with their rank."""
    order = Window.partitionBy("slot").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256,
    key: str = "vec_id", label: str = "label", vector: str = "embedding", anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """Per anchor and positive, its hard negatives: anchor_id, positive_id, rank, negative_id and both scores.

    Components become floor(scale * x).  A negative's score lies between the two percentages `window` of
    its positive's score.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & sound).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = staged(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(scale * x.cast("double")), F.lit(2)))
    width, longest, n_anchors = rows.agg(F.max(F.size("vector")), F.max(square), F.count_if("anchor")).first()
    width, bound = width or 0, math.ceil((longest or 0) * (1 + 1e-9))
    primes = primes_for(width, bound)
    at_once = max(1, min(anchors_at_once, COMPONENTS_AT_ONCE // max(1, width)))
    blocks = max(1, math.ceil(n_anchors / at_once))
    share, result = rows.sparkSession.sparkContext.broadcast, []
    for block in range(blocks):
        taken = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "label", "vector").toArrow()
        ids, labels = taken.column("id").to_numpy(), taken.column("label").to_numpy()
        components = matrix(taken.column("vector").combine_chunks(), width, scale)
        anchors = [residues(components, p) for p in primes]
        near = ranked(scan(rows, share((ids, labels, anchors, None)), width, scale, primes, positives), positives).toArrow()
        # Windows of scores by place among the positives and anchor; an anchor with fewer positives has empty ones.
        low, high = np.ones((positives, len(ids)), np.int64), np.zeros((positives, len(ids)), np.int64)
        slot, place, score = (near.column(c).to_numpy() for c in ("slot", "rank", "score"))
        low[place - 1, slot], high[place - 1, slot] = -(-window[0] * score // 100), window[1] * score // 100
        known = rows.sparkSession.createDataFrame(near.select(["slot", "rank", "id", "score"])).select(
            (F.col("slot") + (F.col("rank") - 1) * len(ids)).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        hard = ranked(scan(rows, share((ids, labels, anchors, (low, high))), width, scale, primes, negatives), negatives)
        result.append(hard.join(known, "slot").select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
    return functools.reduce(DataFrame.unionByName, result)
