"""Near duplicates by SimHash fingerprints, found through Golay-code keys.

A fingerprint has a bit set where over half of a text's shingle hashes have it.  Fingerprints up to
two bits apart are linked, and linked texts form a group.

To find the links, a fingerprint's 64 bits are cut into three segments.  With two differing bits at
most, some segment agrees exactly while the next one (in a circle) differs in at most one bit; so
equal values of one segment plus a shared Golay key of the next bring every such pair together.
Pairs are then checked on all 64 bits.  A key that more than `PAIRED` fingerprints share is not
paired up: its fingerprints meet at the values one bit away instead, where at most 65 distinct
fingerprints can meet, so work stays in proportion to the rows and no link is lost.

Defined results for odd input: null and empty texts have fingerprint zero and are linked like any
other; repeated rows fall into one group; rows without an id take part, and a group's id is the
smallest id in it, null if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.llm import golay
from graphload.llm.common import pack, staged, unpack
from graphload.llm.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit, bits
PAIRED = 64
#: Shingles of one text whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    cuts = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in cuts), np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = SHINGLE_WORDS,
    seed: int = SEED, drop_text: bool = False,
) -> DataFrame:
    """`docs` with the fingerprint of each text as a signed 64-bit number."""
    kept = [f for f in docs.schema.fields if f.name != name and not (drop_text and f.name == text)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter(
                (fingerprint(v.as_buffer().to_pybytes() if v.is_valid else None, shingle, seed) for v in batch.column(text)),
                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(marks.view(np.int64))], names=[f.name for f in kept] + [name])

    return docs.mapInArrow(mark, T.StructType([*kept, T.StructField(name, T.LongType())]))


def _candidate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column(0).to_numpy(zero_copy_only=False)
        parts = [(marks.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << bits) - 1) for at, bits in SEGMENTS]
        found = []
        for i, exact in enumerate(parts):
            position, key = golay.keys(parts[(i + 1) % len(parts)])
            found.append((marks[position], (i << 34) | (exact[position] << 12) | key))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["fp", "key"])


def _one_bit_away(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    masks = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)])
    for batch in batches:
        marks = batch.column(0).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(marks, 65)), pa.array((marks.view(np.uint64)[:, None] ^ masks).ravel().view(np.int64))],
            names=["fp", "key"])


def links(marks: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most two bits apart; enough of them to connect every
    such pair, all of them outside keys shared by more than `PAIRED` fingerprints.

    `marks` has one column `fp` without repeats.
    """
    keyed = marks.mapInArrow(_candidate_keys, "fp bigint, key bigint")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = staged(keyed.join(shared, "key"), "fingerprint-keys")
    few = met.where(F.col("n") <= PAIRED)
    pairs = (
        few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS))
        .select("a", "b")
    )
    around = met.where(F.col("n") > PAIRED).select("fp").distinct().mapInArrow(_one_bit_away, "fp bigint, key bigint")
    # At most 65 distinct fingerprints lie within one bit of a value, and any two of them are linked.
    centres = around.groupBy("key").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    stars = centres.select("a", F.explode("fps").alias("b")).where("a < b")
    return pairs.union(stars).distinct()


def groups_of(marked: DataFrame, name: str = "fingerprint") -> DataFrame:
    """(fp, root): the group of every distinct fingerprint, named by one of its fingerprints."""
    marks = marked.select(F.col(name).alias("fp")).distinct()
    tied = connected_components(links(marks))
    return marks.join(tied, marks["fp"] == tied["node"], "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) for each row of `docs`.

    component_id is the smallest id reachable over links, the row's own included.
    """
    marked = staged(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), drop_text=True, **options), "fingerprints")
    first = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least"))
    rooted = first.join(groups_of(marked), "fp")
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fp", "component_id")
    return marked.join(named, marked["fingerprint"] == named["fp"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of `docs` for each near-duplicate group, the one with the smallest id, columns unchanged."""
    packed = pack(docs, text).withColumn("_at", F.monotonically_increasing_id())
    marked = staged(with_fingerprints(packed, text, "_mark", **options), "fingerprinted")
    id_of = F.col(text) if doc_id == text else F.col("_row")[doc_id]
    place = F.struct(id_of.isNull().alias("none"), id_of.alias("id"), F.col("_at").alias("at"))
    narrow = marked.select(F.col("_mark").alias("fp"), place.alias("place"))
    first = narrow.groupBy("fp").agg(F.min("place").alias("least"))
    rooted = first.join(groups_of(marked, "_mark"), "fp")
    best = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("best")), "root").select("fp", "best")
    extra = narrow.join(best, "fp").where(F.col("place") != F.col("best")).select(F.col("place")["at"].alias("_at"))
    return unpack(marked.join(extra, "_at", "left_anti"), docs, text)
