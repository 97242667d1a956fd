"""Benchmark decontamination: find test items' word n-grams in training texts and remove them.

The n-grams of a block of test items become a sorted hash table that is broadcast; each task rolls
the same hash over its documents' words and checks every hit word by word.  The table's size is
bounded: items are taken in blocks of at most `ITEM_BYTES_PER_PASS` of text, and each further block
is one more pass over the documents.

Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters.  A window is 13
consecutive words of an item, or all its words if it has fewer.

Defined results for odd input: a null or empty text has no words and is never contaminated; an item
without words has no window; items without an id mark words but are not listed; repeated items
count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.llm.common import pack, unpack

WINDOW_WORDS = 13
ITEM_BYTES_PER_PASS = 32 << 20
#: Words that a task hashes at once.
WORDS_AT_ONCE = 1 << 20

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
STEP = np.uint64(0x9E3779B97F4A7C15)

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


def rolled(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` ids from each start."""
    h = np.zeros(len(starts), np.uint64)
    for j in range(length):
        h = (h ^ ids[starts + j].astype(np.uint64)) * STEP
        h ^= h >> np.uint64(29)
    return h


class ItemTable:
    """Windows of one block of items: by length, sorted hashes, the word ids, and whose they are."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.ids: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            seq = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            k = min(window, len(seq))
            for i in range(len(seq) - k + 1 if k else 0):
                found.setdefault(k, {}).setdefault(tuple(seq[i : i + k]), set()).update([item] if item is not None else [])
        self.by_length = {}
        for k, windows in found.items():
            ids = np.array(list(windows), np.int64).reshape(-1, k)
            hashes = rolled(ids.ravel(), np.arange(len(ids)) * k, k)
            order = np.argsort(hashes, kind="stable")
            owners = list(windows.values())
            self.by_length[k] = hashes[order], ids[order], [sorted(owners[i]) for i in order]

    def hits(self, ids: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """(start, end, items) of each window found in a stream of word ids; 0 is no item's word."""
        strange = np.concatenate([[0], np.cumsum(ids == 0)])
        for k, (hashes, windows, owners) in self.by_length.items():
            if len(ids) < k:
                continue
            starts = np.flatnonzero(strange[k:] == strange[:-k])
            h = rolled(ids, starts, k)
            at = np.searchsorted(hashes, h)
            # Windows that share a hash stand next to each other.
            while (live := at < len(hashes)).any():
                starts, h, at = starts[live], h[live], at[live]
                live = hashes[at] == h
                starts, h, at = starts[live], h[live], at[live]
                if not len(starts):
                    break
                same = (ids[starts[:, None] + np.arange(k)] == windows[at]).all(axis=1)
                for i, j in zip(starts[same].tolist(), at[same].tolist()):
                    yield i, i + k, owners[j]
                at = at + 1


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, drop_text: bool = False, bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """`docs` with n_words, hit_spans (word ranges inside item windows) and hit_items (sorted ids).

    drop_text leaves the text column out of the result.  Columns of `docs` with one of the added
    names are replaced.
    """
    added = ["n_words", "hit_spans", "hit_items"]
    size, = items.agg(F.sum(F.octet_length(F.col(item_text)))).first()
    blocks = max(1, math.ceil((size or 0) / bytes_per_pass))
    listed = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")).distinct()
    out = docs.drop(*[c for c in added if c != text])
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(ItemTable([(r["id"], r["text"] and bytes(r["text"])) for r in rows], window))
        kept = [f for f in out.schema.fields if f.name not in added and not (drop_text and f.name == text and block == blocks - 1)]
        schema = T.StructType(kept + [
            T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPANS),
            T.StructField("hit_items", T.ArrayType(T.StringType()))])
        out = out.mapInArrow(_scan(shared, text, [f.name for f in kept]), schema)
    return out


def _scan(shared, text: str, kept: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        get = table.ids.get
        for batch in batches:
            before = {c: batch.column(c).to_pylist() for c in ("hit_spans", "hit_items") if c in batch.schema.names}
            counts, spans, items = [], [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            stream: list[np.ndarray] = []
            starts: list[int] = []
            length = 0

            def flush():
                if not stream:
                    return
                first = len(counts) - len(starts)
                for start, end, owners in table.hits(np.concatenate(stream)):
                    doc = np.searchsorted(starts, start, side="right") - 1
                    spans[first + doc].append((start - starts[doc], end - starts[doc]))
                    items[first + doc].update(owners)

            for value in batch.column(text):
                words = words_of(value.as_buffer().to_pybytes() if value.is_valid else None)
                starts.append(length)
                counts.append(len(words))
                # A closing 0 keeps windows within one document.
                stream.append(np.fromiter(map(get, words, repeat(0)), np.int64, len(words)))
                stream.append(np.zeros(1, np.int64))
                length += len(words) + 1
                if length >= WORDS_AT_ONCE:
                    flush()
                    stream, starts, length = [], [], 0
            flush()
            if before:
                for i, (old, named) in enumerate(zip(before["hit_spans"], before["hit_items"])):
                    spans[i] += [(s["start"], s["end"]) for s in old]
                    items[i].update(named)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array(counts, pa.int64()), pa.array(list(map(merged, spans)), span),
                   pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                names=kept + ["n_words", "hit_spans", "hit_items"])

    return scan


def n_hit() -> Column:
    """Words of a scanned document that lie inside an item's window."""
    return F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])


def is_contaminated(share: int = 20) -> Column:
    """True where at least one word in `share` lies inside an item's window."""
    return (n_hit() > 0) & (share * n_hit() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: int = 20, **names) -> DataFrame:
    """The rows of `docs` that are not contaminated, with their columns unchanged."""
    text = names.get("text", "text")
    return unpack(find_items(pack(docs, text), items, **names).where(~is_contaminated(share)), docs, text)


def cut_hits(docs: DataFrame, items: DataFrame, **names) -> DataFrame:
    """`docs` with every passage of item words cut out of the text, from its first to its last letter."""
    text = names.get("text", "text")
    packed = pack(docs, text)
    found, columns = find_items(packed, items, **names), packed.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
                if spans:
                    texts[i] = without_words(texts[i], spans)
            arrays = [pa.array(texts, batch.column(text).type) if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return unpack(found.mapInArrow(cut, packed.schema), docs, text)


def without_words(text: str, spans: list[dict[str, int]]) -> str:
    raw = text.encode()
    folded = raw.translate(FOLD)
    edges, at = [], 0
    for word in folded.split():
        at = folded.index(word, at)
        edges.append((at, at + len(word)))
        at += len(word)
    out, done = [], 0
    for span in spans:
        out.append(raw[done : edges[span["start"]][0]])
        done = edges[span["end"] - 1][1]
    return b"".join([*out, raw[done:]]).decode()


def items_digest() -> Column:
    """SHA-256 of the found item ids, sorted as text and joined by commas."""
    return F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256)

