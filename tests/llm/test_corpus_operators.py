"""Corpus operators against brute-force versions, on rows with nulls, copies, ties and long texts."""

from __future__ import annotations

import collections
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphload.llm import (
    decontaminate, golay, language_model, main_text, mixing, near_duplicates, private_data, quality_ranker, quality_rules,
    sharding, token_records,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, _row string, fingerprint string"


def sentence(pick: random.Random, n: int) -> str:
    common = "the of and to a in is that for on".split()
    words = [pick.choice(common) if pick.random() < 0.3 else "".join(pick.choices("abcdefgh", k=pick.randint(3, 7))) for _ in range(n)]
    return " ".join(words)


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text, source) with odd rows among ordinary ones."""
    pick = random.Random(5)
    rows = [(i, "\n".join(sentence(pick, pick.randint(10, 80)) for _ in range(4)), f"s{i % 4}") for i in range(80)]
    rows += [(100 + i, rows[3][1], "s0") for i in range(30)]
    rows += [(140 + i, rows[4][1].replace(" ", "  ", 1) + " end" * (i % 2), None) for i in range(5)]
    rows += [(150, None, "s1"), (151, "", "s1"), (152, " \n\t", None), (None, "no id here", "s2"), (153, sentence(pick, 40_000), "s3")]
    return rows + [rows[7], rows[7]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", s, len(t or ""), "x", "y", "z") for i, t, s in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)



def counted(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_quality_measures_match_a_plain_count(docs, texts):
    names = ["doc_id", "n_words", "n_symbols", "n_dup_lines", "n_repeat_words"]
    expected = collections.Counter()
    for i, text, _ in texts:
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected[i, len(words), 0, len(lines) - len(set(lines)), len(inside)] += 1
    assert counted(quality_rules.judge(docs).select(*names).collect()) == expected
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality_rules.judge(docs).where("kept").count()
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bytes_per_pass", [32 << 20, 200])
def test_item_words_are_found_whatever_the_number_of_passes(spark, docs, texts, bytes_per_pass):
    words = texts[10][1].split()
    items = [(1, " ".join(words[5:25])), (2, " ".join(words[20:34]).upper()), (3, "no id"), (4, None), (5, "!?"), (None, "here"), (1, " ".join(words[5:25]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_items(docs, table, bytes_per_pass=bytes_per_pass).collect()}
    assert found[10]["hit_items"] == ["1", "2"] and [tuple(s) for s in found[10]["hit_spans"]] == [(5, 34)]
    assert found[None]["hit_items"] == ["3"] and [tuple(s) for s in found[None]["hit_spans"]] == [(0, 3)]
    assert found[150]["n_words"] == 0
    clean = decontaminate.drop_contaminated(docs, table)
    assert clean.columns == docs.columns and {r[0] for r in docs.select("doc_id").collect()} - {r[0] for r in clean.select("doc_id").collect()} == {10, None}
    cut = decontaminate.cut_hits(docs, table).where("doc_id = 10").first()["text"].split()
    assert cut == words[:5] + words[34:]


def test_golay_keys_meet_within_two_bits():
    pick = np.random.default_rng(1)
    words = pick.integers(0, 1 << 23, 3000)
    near = words ^ (1 << pick.integers(0, 23, 3000)) ^ (1 << pick.integers(0, 23, 3000))
    a, b = ([set(k[p == i].tolist()) for i in range(3000)] for p, k in (golay.keys(words), golay.keys(near)))
    assert all(x & y for x, y in zip(a, b))


def components(marks: list[int]) -> dict[int, int]:
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    for i, a in enumerate(marks):
        for b in marks[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                root[find(a)] = find(b)
    return {m: find(m) for m in marks}


@pytest.mark.parametrize("paired", [64, 3])
def test_links_connect_every_close_pair_even_under_crowded_keys(spark, monkeypatch, paired):
    monkeypatch.setattr(near_duplicates, "PAIRED", paired)
    pick = np.random.default_rng(2)
    marks = set(pick.integers(-(1 << 63), 1 << 63, 200).tolist())
    for start in list(marks)[:20]:
        for _ in range(25):
            bits = pick.integers(0, 63, pick.integers(1, 4))
            start ^= int(np.bitwise_or.reduce(1 << bits)) if pick.random() < 0.5 else int(1 << bits[0])
            marks.add(start)
    marks = sorted(marks)
    got = {r["fp"]: r["root"] for r in near_duplicates.groups_of(spark.createDataFrame([(m,) for m in marks], "fingerprint long")).collect()}
    expected = components(marks)
    partition = lambda of: {frozenset(m for m in marks if of[m] == r) for r in set(of.values())}
    assert partition(got) == partition(expected)


def test_near_duplicates_keep_one_row_a_group(docs):
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == docs.count()
    assert {r["component_id"] for r in groups if r["doc_id"] is not None and 100 <= r["doc_id"] < 130} == {3}
    assert {r["fingerprint"] for r in groups if r["doc_id"] in (150, 151, 152)} == {"0" * 16}
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len({r["component_id"] for r in groups}) and 3 in ids and ids.count(7) == 1
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_apportionment_awards_blocks_by_highest_quotient():
    pick = np.random.default_rng(3)
    for _ in range(50):
        targets, blocks = pick.integers(0, 50, 6).astype(float), int(pick.integers(0, 40))
        got = [0] * 6
        for _ in range(blocks if targets.sum() else 0):
            got[max(range(6), key=lambda i: (targets[i] / (2 * got[i] + 1), -i))] += 1
        assert sorted(mixing.apportion(targets, blocks)) == sorted(got)


def test_mix_reaches_its_targets(docs):
    sized = docs.select("doc_id", "text", "source", mixing.n_words().alias("size"))
    rows = mixing.take(sized, "source", "size", F.xxhash64("doc_id", "text")).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS for s in target)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.n_words())).first()[0] == sum(taken.values())
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_each_shard_of_a_mix_takes_its_quota_of_every_source(spark):
    pick, mix = random.Random(4), mixing.Mix()
    rows = [(i, f"s{i % 3}" if i % 7 else None, pick.randint(0, 60), pick.getrandbits(63) * pick.choice((1, -1))) for i in range(3000)]
    # Half of the rows share one bucket of the stream.
    rows = [(i, s, n, o if i % 2 else (5 << 48) + i) for i, s, n, o in rows]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, place long")
    got = {r["doc_id"]: r for r in mixing.take(sized, "source", "size", F.col("place"), mix).collect()}
    names = ["s0", "s1", "s2", None]
    sizes = [sum(r[2] for r in rows if r[1] == s) for s in names]
    targets = mixing.targets_of(sizes, mix)
    blocks = round(float(targets.sum()) / mixing.BLOCK_WORDS)
    ends = [mixing.apportion(targets, blocks * (j + 1) // mix.shards) * mixing.BLOCK_WORDS for j in range(mix.shards)]
    assert max(t / n for t, n in zip(targets, sizes)) > 1.5
    for k, name in enumerate(names):
        upto = [min(int(e[k]), int(mix.most * sizes[k])) for e in ends]
        expected, words, at = collections.defaultdict(list), collections.Counter(), 0
        stream = sorted((r for r in rows if r[1] == name), key=lambda r: r[3] % (1 << 64))
        for i, _, n, _ in stream * 3:
            if n and at < upto[-1]:
                shard = sum(e <= at for e in upto)
                expected[i].append((shard, min(n, upto[-1] - at)))
                words[shard] += expected[i][-1][1]
            at += n
        assert all([tuple(t) for t in got[r[0]]["mix_shards"]] == expected[r[0]] for r in stream)
        assert all(abs(words[j] - (upto[j] - (upto[j - 1] if j else 0))) <= 60 for j in range(mix.shards))


def test_mixed_rows_name_their_shard(docs):
    rows = mixing.mixed(docs, shard="part")
    assert rows.columns == [*docs.columns, "part"]
    assert {r["part"] for r in rows.select("part").distinct().collect()} == set(range(mixing.Mix().shards))


def test_shards_are_minimax_and_keep_equal_texts_together(docs, texts):
    for sizes, shards in (([7, 2, 5, 10, 8], 2), ([1] * 9, 4), ([0, 0, 9], 3), ([5], 4), ([3, 1, 4, 1, 5, 9, 2, 6], 3)):
        starts = sharding.cuts(np.array(sizes), shards)
        loads = [sum(x) for x in np.split(np.array(sizes), starts[1:])]
        low = next(c for c in range(max(sizes), sum(sizes) + 1) if greedy(sizes, c) <= shards)
        assert len(starts) == shards and max(loads) == low
    rows = sharding.sharded(docs, 5).collect()
    place, slots = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        place[r["text"] or ""].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and all(len(s) == 1 for s in place.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(docs.limit(0), 5).count() == 0


def greedy(sizes, capacity):
    shards, load = 1, 0
    for s in sizes:
        shards, load = (shards + 1, s) if load + s > capacity else (shards, load + s)
    return shards


def test_large_groups_are_numbered_in_parts(docs, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_A_TASK", 4)
    slots = collections.defaultdict(list)
    for r in sharding.sharded(docs, 3).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_records_survive_the_round_trip_and_show_damage(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_records.write_records(docs, path)
    got = sorted(token_records.read_records(manifest).collect(), key=lambda r: r["start"])
    plain = token_records.Encoder(path)
    at = 0
    for row, (i, text, _) in zip(got, sorted(texts, key=lambda t: (t[0] is None, t[0] or 0)), strict=True):
        ids = np.frombuffer(plain.whole(text or ""), "<u2").astype("<u4").tobytes() + bytes(4)
        assert tuple(row) == (i, at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
    first = manifest.orderBy("part").first()
    store, _ = token_records.open_folder(first["folder"])
    index = np.frombuffer(store.open_input_stream(first["index"]).read(), token_records.INDEX)
    ids = token_records.read_one(first["folder"], first["records"], first["width"], int(index["offset"][-1]))
    assert len(ids) == index["n_tokens"][-1] and ids[-1] == 0
    import io

    framed = bytearray(token_records.frame(struct.pack("<3H", 1, 2, 3)))
    framed[13] ^= 1
    with pytest.raises(ValueError):
        token_records.read_frame(io.BytesIO(framed))
    assert token_records.read_records(token_records.write_records(docs.limit(0), path)).count() == 0


def test_language_model_counts_exactly_and_beats_single_words(docs, texts):
    out = (F.coalesce("doc_id", F.lit(0)) % 5) == 1
    rows = language_model.score(docs, out, (F.col("doc_id") % 5) == 2).collect()
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    counts = collections.Counter(w for i, t, _ in texts if (i or 0) % 5 != 1 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    expected = collections.Counter(
        (i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
         round(sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 4)) for i, t, _ in texts)
    assert counted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in rows) == expected
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score(docs.limit(0), out, ~out).count() == 0


def test_ranker_tells_held_out_texts_apart(spark, docs, texts):
    # Made-up poor texts: shouted words with marks.
    poor = [(1000 + i, re.sub(r"(\S+)", r"\1!!", t.upper()), s) for i, t, s in texts[:60]]
    both = docs.select("doc_id", "text").union(spark.createDataFrame([p[:2] for p in poor], "doc_id long, text string"))
    labels = spark.createDataFrame([(i, 1) for i in range(60)] + [(1000 + i, 0) for i in range(60)] + [(61, None)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in quality_ranker.rank(both, labels, F.col("doc_id") % 3 != 0).collect()}
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert all(rows[i]["predicted"] == 1 and rows[1000 + i]["predicted"] == 0 for i in range(0, 60, 3))
    assert quality_ranker.rank(both.limit(0), labels, F.lit(True)).count() == 0


def test_identifiers_by_form_and_by_context(spark):
    # Made-up identifiers.
    rows = [(i, f"note {i} call me at +1 (555) 010-{1000 + i} soon") for i in range(6)]
    rows += [(10, "please call me at 555-010-7777 today"), (11, "item 555-010-8888 sold"), (12, None), (13, ""),
             (14, "é a@b.c_d@e.f x@y 1.2.3.4 1.2.3.256 4111 1111 1111 1111 4111 1111 1111 1112"), (15, "a" * 200_000)]
    found = {r["doc_id"]: r for r in private_data.find(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", private_data.listed("base").alias("base"), private_data.listed("spans").alias("spans")).collect()}
    assert found[0]["base"] == "phone:18:35" == found[0]["spans"]
    assert (found[10]["base"], found[10]["spans"]) == ("", "phone:18:30")
    assert found[11]["spans"] == found[12]["spans"] == found[13]["spans"] == found[15]["spans"] == ""
    assert found[14]["base"] == "email:2:7,email:7:13,ip:18:25"


def test_page_text_without_furniture(spark):
    lead = "Subscribe now for all the latest offers"
    page = lambda body: f"<html><head><title>t</title></head><body>{body}</body></html>"
    rows = [
        (1, "http://a.example/1", page("<nav>menu</nav><article><h1>One &amp; <b>only</b></h1><p>x\n y<br>z<div class='ad-box'>buy<div>it</div></div><p>end</article><footer>f</footer>")),
        (2, "http://a.example/2", page(f"<p>{lead}</p><p>Unique words stand here alone today</p>")),
        (3, "http://a.example/3", page(f"<p>{lead}</p><p>Other text that nobody else has written</p>")),
        (4, None, None), (5, "http://a.example/5", ""), (6, "http://b.example/6", "<article><p>never closed <script>var a='</p>'"),
    ]
    got = {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "One & only\nx y z\nend", 2: "Unique words stand here alone today", 3: "Other text that nobody else has written", 4: "", 5: "", 6: "never closed"}


def test_text_of_unmarked_pages_keeps_what_few_pages_share(spark):
    # Made-up pages of one host, all without an article tag.
    pick = random.Random(8)
    menu, notice = "Home", "We use cookies to give you the best experience on all our pages"
    quote = sentence(pick, 30)
    own = [sentence(pick, 40) for _ in range(12)]
    texts = [[own[i]] + [quote] * (i < 2) for i in range(12)] + [[own[5]]]
    rows = [(i, f"http://a.example/{i}", "".join(f"<p>{b}</p>" for b in [menu, *blocks, notice])) for i, blocks in enumerate(texts)]
    # A host with one article under two addresses, the second with a line of its own.
    rows += [(20, "http://b.example/x", f"<p>{own[0]}</p>"), (21, "http://b.example/x?print", f"<p>{own[0]}</p><p>Printed today</p>")]
    got = {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join(blocks) for i, blocks in enumerate(texts)} | {20: own[0], 21: f"{own[0]}\nPrinted today"}


@pytest.mark.parametrize("page, text", [
    ("<div class='has-sidebar'><article><p>a</p></article></div>", "a"),
    ("<div class='layout sidebar'><article><p>a</p></article><p>b</p></div>", "a"),
    ("<form id=f><div style='display:none'><main><p>a</p></main></div></form>", "a"),
    ("<main><h1>t</h1><div class=widget><article>a</article></div></main>", "t\na"),
    ("<article><div class='overflow-hidden share-price'>a</div><p data-id='sidebar' title='not hidden'>b</p></article>", "a\nb"),
    ("<article>a<div hidden>x</div><div aria-hidden='true'>x</div><p style='color:red; display: none'>x</p></article>", "a"),
    ("<article>a<div class='cookie_notice'>x</div><div class='big sidebar'>x</div></article>", "a"),
    ("<article>a<section id=comments><article>x</article></section></article><div class=related><article>x</article></div>", "a"),
])
def test_furniture_goes_by_whole_names_and_never_takes_the_article(page, text):
    assert "\n".join(main_text.blocks_of(page)[0]) == text


@pytest.mark.parametrize("page, text", [
    ("<svg-icon></svg-icon><p>Real text</p>", "Real text"),
    ("<title-bar></title-bar><object-view>x</object-view><p>Real text</p>", "x\nReal text"),
    ("<article><svg class='i'/><p>Real text</p></article>", "Real text"),
    ("<article><svg viewBox='0'><path d='x'/></svg><svg/><p>Real text</p></article>", "Real text"),
    ("<main></main><div><p>Real text here</p></div>", "Real text here"),
    ("<article> </article><p>Real text here</p>", "Real text here"),
    ("<main><header><ul><li>Home</li></ul></header><p>Real text</p></main>", "Real text"),
    ("<article><header><h1>Title</h1></header><p>Real text</p></article>", "Title\nReal text"),
])
def test_text_survives_uncommon_markup(spark, page, text):
    rows = spark.createDataFrame([(1, "http://a.example/1", page)], "page_id long, url string, html string")
    assert main_text.extract(rows).first()["text"] == text


def test_arbitrary_articles_give_their_blocks(spark):
    """Made-up pages built from known blocks, with inline tags, references and furniture strewn in."""
    pick = random.Random(21)
    inline = ["<b>{}</b>", "{}", "<a href='/x>y'>{}</a>", "<span class='big'>{}</span>", "<!-- no -->{}", "{}<img src=x>", "&#65;{}", "{}&eacute;"]
    shown = ["{}", "{}", "{}", "{}", "{}", "{}", "A{}", "{}é"]
    noise = ["", "<nav><p>menu</p></nav>", "<div class='ad'>buy<div>now</div></div>", "<script>if (a < b) '</p>'</script>", "<form><input>x</form>",
             "<svg><text>x</text></svg>", "<aside>more</aside>", "<style>p{}</style>"]
    pages, expected = [], {}
    for i in range(60):
        body, blocks = "", []
        for _ in range(pick.randint(0, 6)):
            kinds = [pick.randrange(len(inline)) for _ in range(pick.randint(1, 5))]
            words = [sentence(pick, 1) for _ in kinds]
            tag, gap = pick.choice(["p", "h2", "li", "div", "blockquote"]), pick.choice([" ", "\n\t", "  "])
            body += f"{pick.choice(noise)}<{tag}>" + gap.join(inline[k].format(w) for k, w in zip(kinds, words)) + f"</{tag}>"
            blocks.append(" ".join(shown[k].format(w) for k, w in zip(kinds, words)))
        pages.append((i, f"http://a.example/{i}", f"<body>{pick.choice(noise)}<article>{body}</article><footer>f</footer></body>"))
        expected[i] = "\n".join(blocks)
    got = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == expected
    assert main_text.extract(got.withColumn("html", F.lit("")).limit(0)).count() == 0


def test_patterns_count_only_what_others_vouch_for(spark):
    # Made-up identifiers and part numbers.
    phones = [f"my phone +1 555 010 {1000 + i} ok" for i in range(3)]
    parts = [f"my phone 555-010-{2000 + i} sold" for i in range(8)]
    # "call me" is known from seeds; what it finds also stands after "ring us", which then finds one more.
    known = [f"do call me +1 555 020 {1000 + i} ok" for i in range(6)] + [f"do call me 555-020-{3000 + i} ok" for i in range(3)]
    second = [f"now ring us 555-020-{3000 + i} ok" for i in range(3)] + ["now ring us 555-020-9999 ok"]
    long = "x" * 90
    far = [f"{long} {long} +1 555 030 {1000 + i} ok" for i in range(4)] + [f"{long} {long} 555-030-9999 ok", f"{long}y {long} 555-030-9999 ok"]
    texts = phones + parts + known + second + far
    rows = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id long, text string, _row string, _ string")
    found = private_data.find(rows)
    assert found.columns == ["doc_id", "_row", "_", "base", "spans"]
    extra = {texts[r["doc_id"]] for r in found.collect() if len(r["spans"]) > len(r["base"])}
    assert extra == {*known[6:], *second, far[4]}
    assert private_data.find(rows.limit(0)).count() == 0


def test_base_identifiers_match_a_plain_search(spark):
    """Made-up texts of identifier characters against the four definitions, applied one after another."""
    pick = random.Random(17)
    bits = ["a", "b.c", "@", "x-y", ".", "com", "1", "22", "192.168", ".0.1", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "5500-0000-0000-0004",
            "+49 30 1234567", "300.1.1.1", "%", "_", "é", "\n", "0"]
    texts = ["".join(pick.choices(bits, k=pick.randint(1, 25))) for _ in range(1500)]

    def luhn(digits):
        return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    expected = {}
    for i, t in enumerate(texts):
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (form, ok)) in enumerate(forms.items()) for m in re.finditer(form, t) if ok(m[0])]
        expected[i] = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
    rows = private_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["base"] for r in rows.select("doc_id", private_data.listed("base").alias("base")).collect()} == expected


def test_verdicts_and_remaining_measures_match_a_plain_count(spark):
    pick = random.Random(9)
    russian = " ".join("".join(pick.choices("абвгдежзиклмнопрст", k=pick.randint(3, 9))) for _ in range(95))
    texts = [sentence(pick, n) + " #" * m for n in (10, 49, 50, 300) for m in (0, 3)] + ["go on now " * 40, russian, "", None, "<b>|x|</b> é ñ"]
    rows = quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        words = WORD.findall(texts[r["doc_id"]] or "")
        assert r["word_chars"] == sum(map(len, words)) and r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", texts[r["doc_id"]] or ""))
        if len(words) < 50 or 100 * r["n_repeat_words"] > 50 * len(words):
            assert not r["kept"]
    assert {r["doc_id"] for r in rows if r["kept"]} == {3, 4, 5, 6, 7, 9}


def test_stages_keep_columns_of_any_name(spark, texts):
    from graphload.llm.common import pack, unpack

    rows = spark.createDataFrame([(i, t, "a", "b", "c") for i, t, _ in texts], "doc_id long, text string, _ string, filler string, _at string")
    for kept in (quality_rules.keep_good(rows), near_duplicates.keep_one(rows), sharding.sharded(rows, 3).drop("shard", "slot"),
                 decontaminate.drop_contaminated(rows, spark.createDataFrame([(1, "none of this")], "item_id long, text string"))):
        assert kept.columns == rows.columns and {tuple(r)[2:] for r in kept.select(*rows.columns).distinct().collect()} == {("a", "b", "c")}
    assert unpack(pack(rows), rows).columns == rows.columns


def plain_model(texts, held, weighs):
    """Bigram scores by deleted interpolation, text by text: doc_id to score."""
    tokens = lambda t: (t or "").encode().lower().split() + [b"\n"]
    def counts(rows):
        words, pairs = collections.Counter(), collections.Counter()
        for t in rows:
            seq = tokens(t)
            words.update(seq)
            pairs.update(zip([b"\n", *seq], seq))
        return words, pairs
    words, pairs = counts(t for i, t in texts if not held(i))
    less_words, less_pairs = counts(t for i, t in texts if not held(i) and not weighs(i))
    n, less_n, v = words.total(), less_words.total(), len(words)
    ratios = collections.defaultdict(list)
    for t in (t for i, t in texts if weighs(i) and not held(i)):
        seq = tokens(t)
        for a, b in zip([b"\n", *seq], seq):
            if less_words[a]:
                ratios[less_words[a].bit_length()].append(less_pairs[a, b] / less_words[a] / ((less_words[b] + 0.5) / (less_n + 0.5 * (v + 1))))
    share = collections.defaultdict(float)
    for bucket, r in ratios.items():
        r, s = np.array(r), 0.5
        for _ in range(200):
            s = min(max(float(np.mean(s * r / (s * r + 1 - s))), 1e-6), 1 - 1e-6)
        share[bucket] = s
    out = collections.Counter()
    for i, t in texts:
        seq, score = tokens(t), 0.0
        for a, b in zip([b"\n", *seq], seq):
            base, w = (words[b] + 0.5) / (n + 0.5 * (v + 1)), share[words[a].bit_length()] if words[a] else 0.0
            score += np.log10(w * pairs[a, b] / max(words[a], 1) + (1 - w) * base)
        out[i] = score
    return out


@pytest.mark.parametrize("fanout, shard_keys", [(256, 2_000_000), (3, 400)])
def test_language_model_scores_match_a_plain_model(spark, monkeypatch, fanout, shard_keys):
    monkeypatch.setattr(language_model, "FANOUT", fanout)
    monkeypatch.setattr(language_model, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 64)
    pick = random.Random(31)
    texts = [(i, " ".join(pick.choice(["the cat", "a dog", "sat on", "the mat", "ran", "to a", "far", "house"]) for _ in range(pick.randint(0, 40)))) for i in range(300)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    got = language_model.score(rows, F.col("doc_id") % 5 == 1, F.col("doc_id") % 5 == 2).collect()
    expected = plain_model(texts, lambda i: i % 5 == 1, lambda i: i % 5 == 2)
    assert len(got) == len(texts)
    # Weights are learned from ratios put in bins, so scores differ a little.
    assert all(abs(r["score"] - expected[r["doc_id"]]) <= 0.01 * abs(expected[r["doc_id"]]) for r in got)


def test_messages_grow_with_the_corpus_not_its_square(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FANOUT", 4)
    numbers = lambda k, i: np.unique(np.random.default_rng(i).integers(0, 1 << 63, k).astype(np.uint64) * np.uint64(2))
    sent = []
    for n in (16, 32, 64):
        cuts, before = [], language_model.cut
        monkeypatch.setattr(language_model, "cut", lambda blocks, parts: cuts.append(before(blocks, parts)) or cuts[-1])
        rows = [language_model.block_row(str(i), 1, k := numbers(200, i), np.ones(len(k), np.int64), np.zeros(len(k), np.int64)).to_pylist()[0] for i in range(n)]
        blocks = spark.createDataFrame([tuple(r.values()) for r in rows], language_model.BLOCK)
        answers = language_model.answers_to(blocks, n, shards=n)
        assert answers.agg(F.sum("known")).first()[0] == len(np.unique(np.concatenate([numbers(200, i) for i in range(n)])))
        sent.append(sum(c.count() for c in cuts))
        monkeypatch.setattr(language_model, "cut", before)
    # Four times the blocks and shards: sixteen times the messages if every block wrote to every shard.
    assert sent[2] < 8 * sent[0]


def test_the_ranker_learns_from_every_labelled_text(spark):
    """Numbers made up for the test: the steps over groups of texts find what all pairs, listed, ask for."""
    pick = np.random.default_rng(5)
    good = pick.random(400) < 0.4
    x = pick.normal(size=(400, len(quality_ranker.FEATURES))) + good[:, None] * np.linspace(0, 0.6, len(quality_ranker.FEATURES))
    described = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "doc_id long, features array<double>")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    found = quality_ranker.fit(described, labels)

    scale = x.std(axis=0)
    pairs = ((x[good][:, None] - x[~good][None]) / scale).reshape(-1, x.shape[1])
    w = found.weights * scale
    slope = pairs.T @ (1 / (1 + np.exp(-pairs @ w)) - 1) / len(pairs) + 1e-3 * w
    assert np.abs(slope).max() < 1e-3
    # As many texts fall below the threshold as are poor.
    assert (1 / (1 + np.exp(-found.offset - x @ found.weights)) < quality_ranker.THRESHOLD).sum() == (~good).sum()
