"""Properties: quantifiers partition the invoices, reloads and upserts are idempotent, and the
strict parsers agree with independent Python implementations on generated text."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import random
import re
import tempfile

from conftest import tables_dir
from pyspark.sql import functions as F

from graphload.functions.parse import parse_date, parse_decimal_10_2, parse_float, parse_int64
from graphload.operators import mutate
from graphload.operators import traverse as tr
from graphload.plans import load, reads, reload
from graphload.sources import graph_store
from graphload.sources.dropped_files import load_invoice_lines, load_item_lines
from graphload.sources.tables import Tables


def test_some_and_none_partition_the_invoices(spark):
    g = reads.stored_graph(spark, tables_dir("odd"))
    pred = F.col("price") > 50
    some = {r["id"] for r in tr.with_neighbours(g.relation("BELONGS_TO"), pred, "some").collect()}
    none = {r["id"] for r in tr.with_neighbours(g.relation("BELONGS_TO"), pred, "none").collect()}
    every = {r["id"] for r in g.invoices.collect()}
    assert some.isdisjoint(none) and some | none == every


def test_skip_reload_twice_adds_nothing_more(spark):
    path = tables_dir("sf0.001")
    t = Tables(spark, path)
    base = tempfile.mkdtemp(prefix="run-") + "/base"
    load.run_load(spark, t.invoices, t.invoice_items, base)
    inv_lines, _ = load_invoice_lines(t.invoice_csv)
    item_lines, _ = load_item_lines(t.item_csv)
    first = tempfile.mkdtemp(prefix="run-") + "/first"
    second = tempfile.mkdtemp(prefix="run-") + "/second"
    once = reload.reload(spark, base, inv_lines, item_lines, "skip", first)
    twice = reload.reload(spark, first, inv_lines, item_lines, "skip", second)
    for name in once:
        assert spark.read.parquet(*once[name]).count() == spark.read.parquet(*twice[name]).count(), name
    assert graph_store.read_graph(spark, second).invoices.count() == graph_store.read_graph(spark, first).invoices.count()


def test_upsert_is_idempotent(spark):
    path = tables_dir("odd")
    inv = reads.stored_graph(spark, path, with_edges=False).invoices
    requests = Tables(spark, path).invoice_upserts.where(F.col("id").isNotNull()).dropDuplicates()
    once = mutate.upsert_nodes(inv, requests, "id", "seq", ["issued", "pos"]).drop("_created")
    twice = mutate.upsert_nodes(once, requests, "id", "seq", ["issued", "pos"]).drop("_created")
    cols = ["id", "issued", "pos"]
    assert sorted(map(tuple, once.select(*cols).collect()), key=str) == \
        sorted(map(tuple, twice.select(*cols).collect()), key=str)


# ---------------------------------------------------------------------------
# Strict parsing against plain Python, on generated text

_ALPHABET = "0123456789+-. \teE,aN/:"


def _strings(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = ["", " ", "NaN", "nan", "-0", "1e400", "99999999.995", "2024-02-29", "2023-02-29", "0001-01-01"]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3:
            s = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 22)))
            s = rng.choice(["", "+", "-", " ", "\t"]) + s + rng.choice(["", " ", ".", ".5", "e3", "x"])
        elif kind < 0.5:
            y, m, d = rng.randint(0, 9999), rng.randint(0, 13), rng.randint(0, 32)
            s = f"{y:04d}-{m:02d}-{d:02d}" + rng.choice(["", "", " ", "T00"])
        elif kind < 0.75:
            s = f"{rng.uniform(-2e8, 2e8):.{rng.randint(0, 5)}f}" + rng.choice(["", "", " ", "1"])
        else:
            s = "".join(rng.choice(_ALPHABET) for _ in range(rng.randint(0, 8)))
        out.append(s)
    return out


def _py_int(s):
    if not re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", s):
        return None
    v = int(s.strip(" \t"))
    return v if -(2**63) <= v < 2**63 else None


def _py_date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def _py_quantity(s):
    if not re.fullmatch(r"[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \t]*", s):
        return None
    v = decimal.Decimal(s.strip(" \t")).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) < 10**8 else None


def _py_float(s):
    if not re.fullmatch(r"[ \t]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])[ \t]*", s):
        return None
    v = float(s.strip(" \t"))
    return None if math.isinf(v) else v


def test_parsers_match_python(spark):
    texts = _strings(3, 4000)
    df = spark.createDataFrame([(t,) for t in texts], "t STRING").select(
        "t", parse_int64("t").alias("i"), parse_date("t").alias("d"),
        parse_decimal_10_2("t").alias("q"), parse_float("t").alias("f"),
    )
    for row in df.collect():
        t = row["t"]
        assert row["i"] == _py_int(t), t
        assert row["d"] == _py_date(t), t
        assert row["q"] == _py_quantity(t), t
        expected = _py_float(t)
        if expected is not None and math.isnan(expected):
            assert math.isnan(row["f"]), t
        else:
            assert row["f"] == expected, t
