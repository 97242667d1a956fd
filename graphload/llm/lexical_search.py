"""Ranked lexical search: for every query item, the documents whose words match it best.

Documents are first reduced to what the items can ask for: how often each word of the items' vocabulary
occurs in them, and a length norm.  Documents that agree in both always get equal scores, so each such
class is scored once and its members, in order of their ids, share the result.  Copies, however many,
cost one score.

A word that df of N documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))); its tf occurrences in a
document with norm m count (10^9 tf) div (1000 tf + 12 m).  m is 75 plus 25 times the document's length
over the average length, rounded down.

The items go to every task as one table of bounded size: they are taken in blocks of at most
`ITEM_BYTES_PER_PASS` of text, and each further block is one more pass over the documents.

Defined results for odd input: a null or empty text has no words and is never found; repeated documents
are all ranked, those without an id after the others of their score; identical items count once; an item
without words, or an empty table on either side, gives no rows; texts of any length are read whole; other
columns of both tables are left out, whatever their names.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphload.llm.common import staged
from graphload.llm.decontaminate import words_of

ITEM_BYTES_PER_PASS = 4 << 20
#: Scores, of classes by items, that a task works out at once.
SCORES_AT_ONCE = 1 << 21
#: Whole numbers up to here are exact as doubles.
EXACT = 1 << 53
LAST_ID = (1 << 63) - 1


class ItemWords:
    """The words of one block of items: their numbers, and for each the items that hold it and how often."""

    def __init__(self, texts: list[bytes | None]):
        self.ids: dict[bytes, int] = {}
        held: list[tuple[int, int, int]] = []
        for item, text in enumerate(texts):
            held += ((self.ids.setdefault(w, len(self.ids)), item, n) for w, n in Counter(words_of(text)).items())
        table = np.array(sorted(held), np.int64).reshape(-1, 3)
        self.n_items = len(texts)
        self.items, self.times = table[:, 1], table[:, 2]
        self.first = np.searchsorted(table[:, 0], np.arange(len(self.ids) + 1))


def bags(docs: DataFrame, shared, doc_id: str, text: str) -> DataFrame:
    """Per document: n_words, and the numbers of the items' words it holds (terms) with their counts (times)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.ids.get
        for batch in batches:
            sizes, terms, times = [], [], []
            for value in batch.column(1):
                words = words_of(value.as_buffer().to_pybytes() if value.is_valid else None)
                sizes.append(len(words))
                ids = np.fromiter(map(get, words, repeat(-1)), np.int32, len(words))
                found, n = np.unique(ids[ids >= 0], return_counts=True)
                terms.append(found)
                times.append(n.astype(np.int32))
            ends = np.concatenate([[0], np.cumsum([len(t) for t in terms])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64())]
                + [pa.ListArray.from_arrays(ends, np.concatenate(x)) if x else pa.array([], pa.list_(pa.int32())) for x in (terms, times)],
                names=["doc_id", "n_words", "terms", "times"])

    return staged(
        docs.select(F.col(doc_id).cast("long"), text).mapInArrow(count, "doc_id long, n_words long, terms array<int>, times array<int>"),
        "word-bags")


def classes(counted: DataFrame, n_docs: int, n_words: int, members: int) -> DataFrame:
    """Documents with equal terms, times and norm m as one row, with the smallest `members` of their ids.

    A hash tells most classes apart; rows that share it still have to agree in everything.  Each task
    lets go of all but the smallest ids of a class before rows are exchanged.
    """
    norm = F.expr(f"75 + (25 * n_words * {n_docs}L) div {max(1, n_words)}L")
    key = ["hash", "m", "terms", "times"]
    rows = counted.where("size(terms) > 0").withColumn("m", norm).withColumn("hash", F.xxhash64("terms", "times", "m"))
    order = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("doc_id").asc_nulls_last()))
    # Members without an id stay in the list, as the last possible id.
    ids = F.array_sort(F.collect_list(F.coalesce("doc_id", F.lit(LAST_ID))))
    return rows.withColumn("place", order).where(F.col("place") <= members).groupBy(*key).agg(ids.alias("members"))


def best(item: np.ndarray, score: np.ndarray, first: np.ndarray, keep: int) -> np.ndarray:
    """Positions of each item's `keep` best entries: highest score, then smallest first id."""
    order = np.lexsort((first, -score, item))
    ranked = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < keep]


def scored(found: DataFrame, shared, weights: np.ndarray, keep: int) -> DataFrame:
    """Each task's `keep` best classes for every item: item, score, members."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: ItemWords = shared.value
        longest = np.bincount(words.items, words.times, words.n_items).max(initial=0)
        exact = longest * weights.max(initial=0) * 1e6 < EXACT
        floor = np.ones(words.n_items, np.int64)
        item, points, first = (np.empty(0, np.int64) for _ in range(3))
        members = pa.array([], pa.list_(pa.int64()))
        step = max(1, SCORES_AT_ONCE // max(1, words.n_items))
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                n, lists = batch.num_rows, batch.column("terms")
                row = np.repeat(np.arange(n), lists.value_lengths().to_numpy())
                term, tf = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
                part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * batch.column("m").to_numpy()[row]))
                # One entry for each item that holds a term of the class.
                many = words.first[term + 1] - words.first[term]
                at = np.repeat(words.first[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
                cell = np.repeat(row, many) * words.n_items + words.items[at]
                value = np.repeat(part, many) * words.times[at]
                if exact:
                    table = np.bincount(cell, value, n * words.n_items).astype(np.int64)
                else:
                    table = np.zeros(n * words.n_items, np.int64)
                    np.add.at(table, cell, value)
                rows, items = np.nonzero(table.reshape(n, -1) >= floor)
                if not len(rows):
                    continue
                ids = batch.column("members").cast(members.type)
                heads = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
                item, points = np.concatenate([item, items]), np.concatenate([points, table.reshape(n, -1)[rows, items]])
                first = np.concatenate([first, heads[rows]])
                kept = best(item, points, first, keep)
                members = pa.concat_arrays([members, ids.take(pa.array(rows))]).take(pa.array(kept))
                item, points, first = item[kept], points[kept], first[kept]
                # An item with enough classes takes no lower score any more.
                full = np.flatnonzero(np.bincount(item, minlength=words.n_items) == keep)
                floor[full] = points[np.searchsorted(item, full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(points), members], names=["item", "score", "members"])

    return found.select("terms", "times", "m", "members").mapInArrow(score, "item long, score long, members array<long>")


def search(
    docs: DataFrame, items: DataFrame, keep: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """item_id, rank, doc_id and score of each item's `keep` best documents; equal scores by ascending doc_id."""
    spark = docs.sparkSession
    size, = items.agg(F.sum(F.octet_length(F.col(item_text)))).first()
    blocks = max(1, math.ceil((size or 0) / bytes_per_pass))
    listed = items.select(F.col(item_id).alias("id"), F.col(item_text).cast("binary").alias("text")).distinct()
    id_type = listed.schema["id"].dataType
    found = []
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        words = ItemWords([r["text"] and bytes(r["text"]) for r in rows])
        shared = spark.sparkContext.broadcast(words)
        counted = bags(docs, shared, doc_id, text)
        n_docs, n_words = counted.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        # One number per word of the block.
        held = np.zeros(len(words.ids), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        top = scored(classes(counted, n_docs, n_words, keep), shared, weights, keep)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "member")
        ranked = top.select("item", "score", F.explode("members").alias("member")).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= keep)
        names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], f"item long, item_id {id_type.simpleString()}")
        found.append(ranked.join(names, "item").select(
            "item_id", "rank", F.when(F.col("member") < LAST_ID, F.col("member")).alias("doc_id"), "score"))
    return functools.reduce(DataFrame.unionByName, found)
