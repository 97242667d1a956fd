"""Packs documents' token ids into windows of one length with little padding.

Every document becomes its ids and an end id, cut only where it is longer than a window.  The pieces
are dealt into groups of about `GROUP_WINDOWS` windows, and each group is divided by multiway
differencing (Karmarkar and Karp): every piece starts as a partial partition of its own; the two with
the greatest difference between their fullest and emptiest window are merged again and again, the
fullest windows of one with the emptiest of the other.  The windows come out nearly equal.  If one of
them exceeds its capacity, the group is divided anew into more windows.

Defined results for odd input: a null or empty text is just the end id; repeated rows are packed each
for itself; rows without an id are packed too; an empty table gives no pieces; a text of any length is
cut into full windows and a rest; other columns of the documents are left out, whatever their names.
"""

from __future__ import annotations

import functools
import heapq
import math
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.llm.common import fresh, staged
from graphload.llm.token_records import Encoder

WINDOW = 4096
#: Windows a group is divided into, more or less: at most about one of them goes to padding.
GROUP_WINDOWS = 128
#: Share of a group's windows left free at the first try.
SPARE = 1 / 256
#: Pieces shorter than this share of a window are tied together before a group is divided.
TIED = 1 / 64
#: Token ids that a task gathers before it hands them on.
IDS_AT_ONCE = 1 << 20

#: Byte-level vocabularies write a byte that is no visible character as one from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class WordEncoder(Encoder):
    """Token ids of texts under a vocabulary that lower-cases and ends words: a word of letters goes
    to the merges directly, without the steps that find words in a text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.ends_words = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))

    def whole(self, text: str) -> bytes:
        word = text.strip(" \n")
        if self.ends_words and word.isalpha() and "Σ" not in word:
            lower = unicodedata.normalize("NFC", word).lower()
            if lower.isalpha():
                units = lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_LETTERS)
                return np.array([t.id for t in self.tokenizer.model.tokenize(units)], f"<u{self.width}").tobytes()
        return super().whole(text)


@functools.lru_cache(1)
def encoder_for(path: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, written under the shared checkpoint folder: doc_id, start (its
    document's ids before it), length, doc_tokens (its document's ids, the end id included) and ids.

    `tokenizer` is the path of a tokenizer file present on every executor.
    """
    kept = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        end = end_id.to_bytes(encoder.width, "little")

        def pieces(keys, payloads) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(payloads), f"<u{encoder.width}").astype(np.int32)
            sizes = np.array([len(p) // encoder.width for p in payloads], np.int64)
            cuts = -(-sizes // window)
            doc = np.repeat(np.arange(len(sizes)), cuts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * window
            length = np.minimum(sizes[doc] - start, window)
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays(keys).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc]),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), ids),
            ], names=["doc_id", "start", "length", "doc_tokens", "ids"])

        for batch in batches:
            first, payloads, held = 0, [], 0
            for i, value in enumerate(batch.column(1)):
                payloads.append(encoder.encode(value.as_py() or "") + end)
                held += len(payloads[-1])
                if held >= IDS_AT_ONCE * encoder.width or i == batch.num_rows - 1:
                    yield pieces([batch.column(0).slice(first, len(payloads))], payloads)
                    first, payloads, held = i + 1, [], 0

    schema = T.StructType([
        T.StructField("doc_id", kept.schema["doc_id"].dataType), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return staged(kept.mapInArrow(encode, schema), "token-pieces")


def differenced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size when all are divided into `windows` nearly equal sums.

    A partial partition holds its windows' sums, greatest first and less their minimum, and what is in
    each: a size's number, or that of a pair joined earlier.
    """
    partitions = []
    for i, size in enumerate(sizes.tolist()):
        sums, held = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], held[0] = size, i
        partitions.append((-size, i, sums, held))
    heapq.heapify(partitions)
    pairs: list[tuple[int, int]] = []
    while len(partitions) > 1:
        _, _, sums, held = heapq.heappop(partitions)
        _, number, others, theirs = heapq.heappop(partitions)
        others, theirs = others[::-1], theirs[::-1]
        both = np.flatnonzero((held >= 0) & (theirs >= 0))
        joined = np.maximum(held, theirs)
        joined[both] = len(sizes) + len(pairs) + np.arange(len(both))
        pairs += zip(held[both].tolist(), theirs[both].tolist())
        sums = sums + others
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(partitions, (-int(sums[0]), number, sums, joined[order]))
    window = np.zeros(len(sizes) + len(pairs), np.int64)
    for _, _, _, held in partitions:
        window[held[held >= 0]] = np.flatnonzero(held >= 0)
    for i in range(len(pairs) - 1, -1, -1):
        a, b = pairs[i]
        window[a] = window[b] = window[len(sizes) + i]
    return window[: len(sizes)]


def windows_of(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each length, so that no window holds more than `capacity`."""
    out = np.zeros(len(lengths), np.int64)
    full = lengths >= capacity
    out[full] = np.arange(full.sum())
    rest = np.flatnonzero(~full)
    if not len(rest):
        return out
    # Short pieces are tied into bundles, which keeps the number of merges in proportion to the ids.
    short = lengths[rest] < capacity * TIED
    bundle = np.where(short, (np.cumsum(lengths[rest] * short) / max(1, capacity * TIED)).astype(np.int64), -1 - np.arange(len(rest)))
    _, bundle = np.unique(bundle, return_inverse=True)
    sizes = np.bincount(bundle, lengths[rest]).astype(np.int64)
    windows = math.ceil(sizes.sum() * (1 + SPARE) / capacity)
    while True:
        found = differenced(sizes, windows)
        excess = np.maximum(np.bincount(found, sizes) - capacity, 0).sum()
        if not excess:
            out[rest] = full.sum() + found[bundle]
            return out
        windows += max(1, int(excess) // capacity)


def arrange(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """`pieces`, a written table, with the sequence_id of each one's window and its offset there.

    Only `length` is looked at; all other columns are carried along.  Columns named like the two
    added ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    total, = pieces.agg(F.sum("length")).first()
    groups = max(1, round((total or 0) / (window * GROUP_WINDOWS)))
    group, number = fresh(pieces, "group", "number")
    dealt = pieces.withColumn(number, F.monotonically_increasing_id()).withColumn(group, F.pmod(F.xxhash64(number), F.lit(groups)))

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by(number)
        lengths = table.column("length").to_numpy()
        held = windows_of(lengths, window)
        order = np.argsort(held, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(held[order], held[order])
        sequence = (table.column(group)[0].as_py() << 32) + held[order]
        return table.take(pa.array(order)).drop_columns([group, number]).append_column(
            "sequence_id", pa.array(sequence)).append_column("offset", pa.array(before - before[first]))

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.groupBy(group).applyInArrow(fill, schema)


def sequences(arranged: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """One row per window: sequence_id, its ids and n_tokens, how many of them are no padding.

    A window whose ids end at a power of two is left at that length.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = arranged.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))
    n = F.size("ids")
    even = F.bit_count(n) == 1
    return joined.select(
        "sequence_id", F.when(even, F.col("ids")).otherwise(F.concat("ids", F.array_repeat(F.lit(pad_id), F.lit(window) - n))).alias("ids"),
        n.cast("long").alias("n_tokens"))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """`pieces` with ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers, in place of the ids."""
    kept = [f for f in pieces.schema.fields if f.name not in ("ids", "ids_crc32")]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, at = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(crc, pa.int64())], names=[*(f.name for f in kept), "ids_crc32"])

    return pieces.mapInArrow(check, T.StructType([*kept, T.StructField("ids_crc32", T.LongType())]))
