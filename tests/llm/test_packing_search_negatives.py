"""Window packing, ranked search and hard negatives against plain versions, on made-up rows and small tables."""

from __future__ import annotations

import collections
import math
import os
import re
import zlib

import numpy as np
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from graphload.llm import hard_negatives, jobs, lexical_search, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")


# ---------------------------------------------------------------------------
# Packing


def plain_pieces(rows, end_id, window):
    from tokenizers import Tokenizer

    tokenizer, out = Tokenizer.from_file(TOKENIZER), []
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        out += [(key, at, tuple(ids[at : at + window]), len(ids)) for at in range(0, len(ids), window)]
    return sorted(out, key=str)


@needs_tokenizer
def test_pieces_and_windows_hold_every_id_once(spark):
    odd = [None, "", " ", "\n\n", "a", "ΟΔΟΣ Σ ος", "don't STOP'S 's", "été ́x", "x<|endoftext|>y", "42 　 wide\tspace", "İstanbul ß ŒUVRE"]
    rows = [(i, t) for i, t in enumerate(odd)] + [(None, "no id"), (3, "same"), (3, "same"), (99, "long words here " * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit(7)).withColumn("ids", F.lit("x"))
    pieces = packing.token_pieces(docs, TOKENIZER, end_id=2, window=64)
    got = sorted(((r.doc_id, r.start, tuple(r.ids), r.doc_tokens) for r in pieces.collect()), key=str)
    assert got == plain_pieces(rows, 2, 64)
    arranged = packing.arrange(pieces, 64)
    held = collections.defaultdict(list)
    for r in arranged.collect():
        held[r.sequence_id].append((r.offset, r.length, r.ids))
    joined = {}
    for sequence, parts in held.items():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        joined[sequence] = [x for p in parts for x in p[2]]
        assert len(joined[sequence]) <= 64
    for r in packing.sequences(arranged, pad_id=0, window=64).collect():
        ids = joined.pop(r.sequence_id)
        assert r.n_tokens == len(ids) and r.ids[: len(ids)] == ids and not any(r.ids[len(ids):])
        assert len(r.ids) == 64 or len(r.ids) == len(ids) and len(ids).bit_count() == 1
    assert not joined
    assert packing.arrange(packing.token_pieces(docs.limit(0), TOKENIZER, 2)).count() == 0


@needs_tokenizer
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_packed_documents_match_plain_pieces(spark, folder):
    path = tables_dir(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    got = jobs.packed_windows(spark, path, TOKENIZER).collect()
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert sorted((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got) == sorted(
        (key, at, len(ids), crc(ids), n) for key, at, ids, n in plain_pieces(rows, 2, 4096))
    padding = 1 - sum(r.length for r in got) / (4096 * len({r.sequence_id for r in got}))
    assert padding < 0.05


def test_differencing_gives_near_equal_windows():
    rng = np.random.default_rng(5)
    for windows, n in ((1, 4), (7, 60), (50, 900)):
        sizes = rng.integers(1, 1000, n)
        sums = np.bincount(packing.differenced(sizes, windows), sizes, windows)
        assert sums.sum() == sizes.sum() and np.ptp(sums) <= sizes.max() / 5
    # The classic case: 8, 7, 6, 5, 4 leaves a difference of 2.
    assert sorted(np.bincount(packing.differenced(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]


def test_windows_stay_within_capacity():
    for lengths in ([60] * 100, [100] * 5, [1] * 5000, [33, 34, 33, 100, 1], [], [51] * 7):
        held = packing.windows_of(np.array(lengths, np.int64), 100)
        assert len(held) == len(lengths) and (not lengths or np.bincount(held, lengths).max() <= 100)


# ---------------------------------------------------------------------------
# Ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, keep=20):
    bags = [(key, collections.Counter(TERM.findall((text or "").translate(LOWER)))) for key, text in docs]
    bags = [(key, bag) for key, bag in bags if bag]
    n_docs, n_words = len(bags), sum(bag.total() for _, bag in bags)
    held = collections.Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in items:
        terms = TERM.findall((text or "").translate(LOWER))
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in set(terms)}
        scores = []
        for key, bag in bags:
            m = 100 - 25 + 25 * bag.total() * n_docs // n_words
            scores.append((-sum(weights[t] * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms), key))
        scores = sorted((s, math.inf if key is None else key) for s, key in scores if s < 0)[:keep]
        out += [(item, i + 1, None if key == math.inf else key, -s) for i, (s, key) in enumerate(scores)]
    return sorted(out, key=str)


@pytest.mark.parametrize("per_pass", [1 << 20, 60])
def test_search_on_odd_rows(spark, per_pass):
    texts = ["red fox, Red FOX", None, "", "...", "fox", "größe fox", "GRÖSSE fox", "blue " * 500 + "fox", "nothing here", "fox red_fox"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(50 - i, "same red text") for i in range(30)] + [(None, "same red text"), (4, "fox")]
    items = [(1, "red fox red"), (2, None), (3, "größe"), (4, "unknownword"), (5, "?!"), (6, "blue text fox")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).withColumn("terms", F.lit("x"))
    got = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), bytes_per_pass=per_pass)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_search(docs, items)
    assert lexical_search.search(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_matches_plain_version(spark, folder):
    path = tables_dir(folder)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{path}/{name}.parquet").select(key, "text").collect()]
    got = [tuple(r) for r in jobs.ranked_documents(spark, path).collect()]
    assert sorted(got, key=str) == plain_search(read("documents", "doc_id"), read("benchmark", "item_id"))


# ---------------------------------------------------------------------------
# Hard negatives


def plain_negatives(rows, is_anchor):
    sound = {}
    for key, label, vector in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            sound[key] = label, [math.floor(256 * x) for x in vector]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor in filter(is_anchor, sound):
        label, vector = sound[anchor]
        order = sorted((-score(vector, v), key, other) for key, (other, v) in sound.items() if key != anchor)
        for near, positive in [(-s, key) for s, key, other in order if other == label][:5]:
            hard = [(-s, key) for s, key, other in order if other != label and 50 * near <= -100 * s <= 95 * near][:3]
            out += [(anchor, positive, i + 1, key, near, s) for i, (s, key) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1 << 14, 3])
def test_negatives_on_odd_rows(spark, at_once):
    rng = np.random.default_rng(11)
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in rng.normal(0.3, 1.0, 5)]) for i in range(120)]
    rows += [(200 + i, i % 2, [1.0, 0.5, 0.25, 0.0, 1.0]) for i in range(60)]
    rows += [(300, None, [1.0] * 5), (301, 1, None), (302, 1, [1.0, None]), (303, 1, [float("nan")] * 5), (304, 2, [float("-inf")]),
             (310, 0, []), (320, 1, [2.0, 1.0]), (330, 2, [900.0] * 5), (340, 9, [1.0] * 5), (None, 1, [1.0] * 5)]
    frame = spark.createDataFrame(rows + rows[:5], "vec_id long, label int, embedding array<double>").withColumn("score", F.lit(0))
    got = hard_negatives.mine(frame.repartition(5), F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, lambda key: key % 10 == 0)
    assert hard_negatives.mine(frame.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine(frame, F.col("vec_id") == -1).count() == 0


def test_products_from_residues_are_exact():
    rng = np.random.default_rng(3)
    for width, top in ((1, 10), (64, 300), (700, 5000), (3, 1 << 22)):
        rows, anchors = rng.integers(-top, top + 1, (9, width)), rng.integers(-top, top + 1, (4, width))
        primes = hard_negatives.primes_for(width, width * top * top)
        assert (hard_negatives.products(rows, [hard_negatives.residues(anchors, p) for p in primes], primes) == rows @ anchors.T).all()
    with pytest.raises(ValueError):
        hard_negatives.primes_for(64, 1 << 61)


def test_negatives_match_plain_version(spark):
    vectors = spark.read.parquet(f"{tables_dir('odd')}/embeddings.parquet").select("vec_id", "label", "embedding")
    rows = [tuple(r) for r in vectors.collect()]
    got = hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, lambda key: key % 50 == 0)
