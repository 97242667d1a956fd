"""The corpus pipeline's result, and the passages and fingerprints its stages rely on, against plain versions."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import corpus_pipeline
import xxhash
from pyspark.sql import functions as F
from test_corpus_operators import WORD, sentence

from graphload.llm import decontaminate, near_duplicates


def test_pipeline_keeps_good_distinct_clean_texts(spark, tmp_path):
    """Made-up documents: good texts, copies, near-empty ones and benchmark passages."""
    pick = random.Random(41)
    good = [sentence(pick, pick.randint(80, 200)) for _ in range(120)]
    passage = sentence(pick, 30)
    leaked = [sentence(pick, 60) + " " + passage + " " + sentence(pick, 20) for _ in range(5)]
    texts = good + [good[3]] * 20 + leaked + ["too short", "", None] + [sentence(pick, 49)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 10 else None, len(t or ""), i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _ long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and out[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars", "_", "shard", "slot"}
    by_id = {r[0]: r for r in rows}
    # The mix cuts a text where its source has its share.
    assert all(r["text"] in by_id[r["doc_id"]][1] for r in out)
    assert all((r["lang"], r["source"], r["n_chars"], r["_"]) == by_id[r["doc_id"]][2:] for r in out)
    # Of the copies the first stays; a mix may take a text twice or leave it out.
    times = collections.Counter(r["doc_id"] for r in out)
    assert set(times) <= set(range(120)) and max(times.values()) <= 2 and len(times) >= 80
    slots = collections.defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(corpus_pipeline.SHARDS)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_hits_match_a_plain_search(spark):
    """Made-up texts over few words, so that items' windows turn up in many places."""
    pick = random.Random(43)
    some = lambda n: " ".join(pick.choice(["a", "B", "c9", "é", "d-e", "f\n"]) for _ in range(n))
    items = [(i, some(pick.choice([1, 2, 5, 13, 14, 16]))) for i in range(25)] + [(90, "..."), (91, None)]
    docs = [(i, some(pick.randint(0, 400))) for i in range(150)] + [(900, None)] + [(1000 + i, f"x {t} y {t}") for i, t in items]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = words(t)
        for j in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows[tuple(w[j : j + 13])].add(str(i))
    expected = {}
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if (owners := windows.get(tuple(w[j : j + n]))) is not None:
                    hit |= set(range(j, j + n))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = len(w), len(hit), digest, bool(hit) and 20 * len(hit) >= len(w)
    found = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = found.select("doc_id", "n_words", decontaminate.n_hit(), decontaminate.items_digest(), decontaminate.is_contaminated()).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected
    assert decontaminate.find_items(found.drop("n_words").limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_fingerprints_match_a_plain_vote(spark):
    pick = random.Random(47)
    texts = [sentence(pick, pick.randint(0, 60)) for _ in range(200)] + ["A b", "a B  c", None, "É é x　y z", "go " * 50]
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in texts[r["doc_id"]] or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        votes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        mark = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))
        assert r["fingerprint"] == f"{mark:016x}", texts[r["doc_id"]]
