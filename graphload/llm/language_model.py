"""Text scores from a word bigram model smoothed by deleted interpolation.

The chance of a word after another is a mixture of the bigram's relative frequency and the word's
own smoothed frequency.  The mixture weight depends on how often the first word occurs: contexts
fall into buckets by frequency, and expectation-maximisation learns a weight per bucket from texts
whose counts were deleted before.

Counts are exact and cover all training texts.  Texts travel as batches of about `BATCH_TOKENS`
tokens.  A batch sends its distinct n-grams with their counts to shards of the hash space; each shard adds
up what it receives and answers every batch with totals in the same order.  Large corpora do so in steps
(`answers_to`).  So a frequent word costs one entry per batch, and neither vocabulary nor counts are gathered
in one place.  N-grams are known by 64-bit hashes.

Defined results for odd input: a null text counts as empty; an empty text is just its end token;
repeated rows count each time; without training texts every word is equally unlikely; texts of any length
are read whole; an empty table gives no rows; other columns are left out, whatever their names.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.llm.common import staged

BATCH_TOKENS = 2_000_000
SHARD_KEYS = 2_000_000
#: Pieces that a batch's n-grams are sent out in, at most.
FANOUT = 256
REMEMBERED = 1 << 20
#: What a text is used for.
TRAINS, SCORED_ONLY, WEIGHS = 0, 1, 2
#: Bins per unit of the natural logarithm, for the ratios that weights are learned from.
BINS = 8

BATCH = "batch string, role int, doc_ids array<long>, lengths array<long>, words binary, tokens binary"
BLOCK = "block string, grams int, keys binary, totals binary, deleted binary"
PIECE = "block string, grams int, part int, keys binary, totals binary, deleted binary"
ANSWER = "block string, grams int, part int, totals binary, deleted binary, known long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
END = xxhash.xxh64_intdigest(b"")


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, byte by byte of equal weight, so that leading zeros and small steps compress well."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def packed_sorted(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


class Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def batches_of(docs: DataFrame) -> DataFrame:
    """Texts (doc_id, text, role) as batches of tokens; every batch has one role."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, open_batches = Hashes(), {}

        def closed(role: int) -> pa.RecordBatch:
            ids, parts = open_batches.pop(role)
            words, tokens = np.unique(np.concatenate(parts), return_inverse=True)
            return pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]), pa.array([role], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(p) for p in parts]], pa.list_(pa.int64())), pa.array([packed_sorted(words)]), pa.array([packed(tokens)]),
            ], names=["batch", "role", "doc_ids", "lengths", "words", "tokens"])

        for batch in batches:
            for key, value, role in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = value.as_buffer().to_pybytes().lower().split() if value.is_valid else []
                ids, parts = open_batches.setdefault(role, ([], []))
                ids.append(key)
                part = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                parts.append(np.append(part, np.uint64(END)))
                if len(parts) % 64 == 0 and sum(map(len, parts)) >= BATCH_TOKENS or len(part) >= BATCH_TOKENS:
                    yield closed(role)
            if len(hashes) > REMEMBERED:
                hashes.clear()
        for role in list(open_batches):
            yield closed(role)

    return docs.select("doc_id", "text", "role").mapInArrow(build, BATCH)


def ngrams(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, token indexes, bigram hash of each token, word index before each token) of a batch."""
    words, tokens = unpacked_sorted(row["words"]), unpacked(row["tokens"]).astype(np.int64)
    before = np.concatenate([[np.searchsorted(words, np.uint64(END))], tokens[:-1]])
    mixed = words[before] * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + words[tokens]
    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return words, tokens, pairs ^ (pairs >> np.uint64(32)), before


def blocks_of(texts: DataFrame) -> DataFrame:
    """Two blocks of n-grams for each batch, words and bigrams: distinct keys in order, how often training
    texts hold each, and how much of that is to be deleted for learning weights."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens, pairs, _ = ngrams(row)
                for order, (keys, counts) in enumerate([(words, np.bincount(tokens, minlength=len(words))), np.unique(pairs, return_counts=True)], 1):
                    yield block_row(row["batch"], order, keys, counts * (row["role"] != SCORED_ONLY), counts * (row["role"] == WEIGHS))

    return texts.mapInArrow(count, BLOCK)


def block_row(block: str, grams: int, keys: np.ndarray, totals: np.ndarray, deleted: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([block]), pa.array([grams], pa.int32()), pa.array([packed_sorted(keys)]), pa.array([packed(totals)]), pa.array([packed(deleted)]),
    ], names=["block", "grams", "keys", "totals", "deleted"])


def cut(blocks: DataFrame, parts: int) -> DataFrame:
    """Blocks cut into pieces by `parts` equal ranges of the hash space; empty pieces are left out."""
    edges = np.array([(i << 64) // parts for i in range(parts)], np.uint64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, totals, deleted = unpacked_sorted(row["keys"]), unpacked(row["totals"]), unpacked(row["deleted"])
                at = np.append(np.searchsorted(keys, edges), len(keys))
                pieces = [(i, a, b) for i, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(pieces)), pa.array([row["grams"]] * len(pieces), pa.int32()),
                    pa.array([i for i, _, _ in pieces], pa.int32()), pa.array([packed_sorted(keys[a:b]) for _, a, b in pieces]),
                    *(pa.array([packed(n[a:b]) for _, a, b in pieces]) for n in (totals, deleted)),
                ], names=["block", "grams", "part", "keys", "totals", "deleted"])

    return blocks.mapInArrow(split, PIECE)


def added_up(pieces: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """(distinct keys, their totals, the deleted part of these, the place of each piece's keys among them)."""
    keys = [unpacked_sorted(r["keys"]) for r in pieces]
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    places = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
    sums = [np.zeros(len(known), np.int64) for _ in range(2)]
    for row, at in zip(pieces, places):
        for total, name in zip(sums, ("totals", "deleted")):
            total[at] += unpacked(row[name]).astype(np.int64)
    return known, *sums, places


def answers_of(pieces: list[dict], places: list[np.ndarray], totals: np.ndarray, deleted: np.ndarray, known: int) -> pa.Table:
    """What each piece is answered: totals in the order of its keys.  `known` is told once."""
    return pa.table({
        "block": [r["block"] for r in pieces], "grams": pa.array([r["grams"] for r in pieces], pa.int32()),
        "part": pa.array([r["part"] for r in pieces], pa.int32()), "totals": [packed(totals[at]) for at in places],
        "deleted": [packed(deleted[at]) for at in places], "known": pa.array([known] + [0] * (len(pieces) - 1), pa.int64())})


def answer(asked: pa.Table) -> pa.Table:
    """Totals over all blocks for each piece sent to one shard."""
    pieces = asked.to_pylist()
    _, totals, deleted, places = added_up(pieces)
    return answers_of(pieces, places, totals, deleted, int((totals > 0).sum()))


def merge(asked: pa.Table) -> pa.Table:
    pieces = asked.to_pylist()
    return pa.Table.from_batches([block_row(pieces[0]["bundle"], pieces[0]["grams"], *added_up(pieces)[:3])])


def hand_down(asked: pa.Table, answered: pa.Table) -> pa.Table:
    """Answers to a merged block, handed on to the pieces it was merged from."""
    pieces, parts = asked.to_pylist(), sorted(answered.to_pylist(), key=lambda a: a["part"])
    totals, deleted = (np.concatenate([unpacked(a[name]).astype(np.int64) for a in parts]) for name in ("totals", "deleted"))
    return answers_of(pieces, added_up(pieces)[3], totals, deleted, sum(a["known"] for a in parts))


def answers_to(blocks: DataFrame, n_blocks: int, shards: int, ranges: int = 1) -> DataFrame:
    """Totals of every block's keys over all blocks, in pieces: block, grams, part, totals, deleted, known.

    No block sends more than `FANOUT` pieces.  Where there are more shards, blocks are first cut into that
    many ranges, and up to as many blocks' pieces of one range are merged into a block, which asks on their
    behalf.  So the number of messages grows with the corpus, not with its square.
    """
    if shards <= ranges * FANOUT:
        return staged(cut(blocks, shards).groupBy("grams", "part").applyInArrow(answer, ANSWER), "ngram-counts")
    finer = ranges * FANOUT
    bundle = F.concat_ws("-", "grams", "part", F.pmod(F.xxhash64("block"), F.lit(math.ceil(n_blocks / finer))))
    pieces = staged(cut(blocks, finer).withColumn("bundle", bundle), "ngram-pieces")
    merged = pieces.groupBy("bundle").applyInArrow(merge, BLOCK)
    answered = answers_to(merged, n_blocks, shards, finer)
    return staged(pieces.groupBy("bundle").cogroup(answered.groupBy("block")).applyInArrow(hand_down, ANSWER), "ngram-counts")


def counted(row: dict, answers: pa.Table, deleted: bool):
    """Per token: count of its bigram, of the word before, of the word itself; without the deleted texts' part if asked."""
    _, tokens, pairs, before = ngrams(row)
    parts = {1: [], 2: []}
    for a in sorted(answers.to_pylist(), key=lambda a: a["part"]):
        n = unpacked(a["totals"]).astype(np.int64)
        parts[a["grams"]].append(n - unpacked(a["deleted"]).astype(np.int64) if deleted else n)
    words, bigrams = (np.concatenate(parts[i]) for i in (1, 2))
    return bigrams[np.unique(pairs, return_inverse=True)[1]], words[before], words[tokens]


def bucket_of(context: np.ndarray) -> np.ndarray:
    """Frequency bucket of a context: the bits of its count."""
    return np.frexp(context.astype(float))[1]


def learn_weights(texts: DataFrame, answers: DataFrame, n: int, v: int) -> np.ndarray:
    """Share of the bigram frequency in the mixture, by context bucket."""

    def ratios(left: pa.Table, right: pa.Table) -> pa.Table:
        pair, context, word = counted(left.to_pylist()[0], right, deleted=True)
        ok = context > 0
        ratio = (pair[ok] / context[ok]) * (n + 0.5 * (v + 1)) / (word[ok] + 0.5)
        bins = np.where(ratio > 0, np.round(np.log(np.maximum(ratio, 1e-300)) * BINS), -10**6).astype(np.int64)
        found, counts = np.unique(np.stack([bucket_of(context[ok]), bins]), axis=1, return_counts=True)
        return pa.table({"bucket": found[0], "bin": found[1], "n": counts.astype(np.int64)})

    rows = (
        texts.where(F.col("role") == WEIGHS).groupBy("batch").cogroup(answers.groupBy("block"))
        .applyInArrow(_if_both(ratios, "bucket long, bin long, n long"), "bucket long, bin long, n long")
        # At most 64 buckets of a few hundred bins, however large the corpus.
        .groupBy("bucket", "bin").agg(F.sum("n").alias("n")).toPandas()
    )
    weights = np.zeros(65)
    for bucket, part in rows.groupby("bucket"):
        ratio = np.where(part["bin"] > -10**6, np.exp(part["bin"] / BINS), 0.0)
        share = 0.5
        for _ in range(200):
            share = float(np.average(share * ratio / (share * ratio + 1 - share), weights=part["n"]))
            share = min(max(share, 1e-6), 1 - 1e-6)
        weights[int(bucket)] = share
    return weights


def _if_both(function, schema: str):
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    empty = pa.table({n: pa.array([], types[part.split()[1]]) for n, part in zip(names, schema.split(", "))})
    return lambda left, right: function(left, right) if left.num_rows and right.num_rows else empty


def score(docs: DataFrame, held_out: Column, weighing: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where `held_out` is false; among those, `weighing` marks the
    rows whose counts are deleted to learn the mixture weights.  Scores are base-10 logarithms.
    """
    role = F.when(held_out, SCORED_ONLY).when(weighing, WEIGHS).otherwise(TRAINS)
    texts = staged(batches_of(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), role.alias("role"))), "token-batches")
    tokens = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    sizes = {r["role"]: r["n"] for r in texts.groupBy("role").agg(tokens.alias("n")).collect()}
    n = sum(size for r, size in sizes.items() if r != SCORED_ONLY)
    shards = max(1, math.ceil(sum(sizes.values()) / SHARD_KEYS))
    answers = answers_to(blocks_of(texts), texts.count(), shards)
    v = answers.where("grams = 1").agg(F.sum("known")).first()[0] or 0
    weights = learn_weights(texts, answers, n - sizes.get(WEIGHS, 0), v)

    def rate(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        pair, context, word = counted(row, right, deleted=False)
        base = (word + 0.5) / (n + 0.5 * (v + 1))
        share = np.where(context > 0, weights[bucket_of(context)], 0.0)
        mixed = share * pair / np.maximum(context, 1) + (1 - share) * base
        ends = np.cumsum(row["lengths"])
        total = lambda x: np.add.reduceat(x, ends - row["lengths"])
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": [row["role"] == SCORED_ONLY] * len(ends),
            "n_tokens": pa.array(row["lengths"], pa.int64()), "n_known": total((word > 0).astype(np.int64)),
            "base_score": total(np.log10(base)), "score": total(np.log10(mixed))})

    scores = texts.groupBy("batch").cogroup(answers.groupBy("block")).applyInArrow(_if_both(rate, SCORES), SCORES)
    return scores.withColumn("train_tokens", F.lit(n).cast("long"))
