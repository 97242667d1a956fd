"""Merged duplicates, split-out nodes and merged edits against plain versions."""

from __future__ import annotations

import collections
import math
import unicodedata

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T
from test_layers import loadable

from graphload.model import INVOICE_GRAPH, Graph
from graphload.plans import upkeep
from graphload.sources.dropped_files import load_invoice_lines, load_item_lines
from graphload.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_points_of_sale(spark, folder):
    path, groups = tables_dir(folder), collections.defaultdict(list)
    for r in Tables(spark, path).invoices.collect():
        code = unicodedata.normalize("NFKC", r["pos"] or "").upper().strip()
        if code:
            groups[code].append((r["pos"], r["issue_date"]))
    dates = {k: sorted(d for _, d in v if d) or [None] for k, v in groups.items()}
    expected = {(k, len({p for p, _ in v}), len(v), dates[k][0], dates[k][-1]) for k, v in groups.items()}
    assert {tuple(r) for r in upkeep.split_out_points_of_sale(spark, path).collect()} == expected


def test_merged_duplicates(spark):
    t = Tables(spark, path := tables_dir("sf0.001"))
    items = {r["id"]: (r["invoice_id"], r["price"], None if r["quantity"] is None else float(r["quantity"])) for r in t.invoice_items.collect()}
    nodes = collections.defaultdict(list)
    for k, v in loadable({r["id"]: (r["issue_date"], r["pos"]) for r in t.invoices.collect()}, items).items():
        nodes[k].append(v)
    for day in sorted({r["day"] for r in t.daily_invoice_csv.select("day").distinct().collect()}):
        lines, parts = collections.defaultdict(list), collections.defaultdict(list)
        for r in load_invoice_lines(t.daily_invoice_csv.where(F.col("day") == day))[0].collect():
            lines[r["id"]].append((r["issue_date"], r["pos"]))
        for r in load_item_lines(t.daily_item_csv.where(F.col("day") == day))[0].collect():
            parts[r["invoice_id"]].append((str(r["id"]), r["price"], r["quantity"]))
        for k, v in lines.items():
            if len(v) == 1 and parts.get(k) and all(p is not None and p == p and q is not None for _, p, q in parts[k]):
                nodes[str(k)].append((*v[0], parts[k]))
    expected = {}
    for k, versions in nodes.items():
        if len(versions) > 1:
            held = {}
            for *_, rows in versions:
                newest = {}
                for i, p, _ in rows:
                    newest[i] = max(p, newest.get(i, -math.inf))
                held |= newest
            expected[k] = (len(versions), *versions[-1][:2], len(held), sum(held.values()))
    got = {r["id"]: tuple(r)[1:] for r in upkeep.merge_duplicate_invoices(spark, path).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][:4] == v[:4] and math.isclose(got[k][4], v[4], rel_tol=1e-9) for k, v in expected.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_edits_of_both_sides(spark, folder):
    t = Tables(spark, path := tables_dir(folder))
    base = {str(r["id"]): (r["issue_date"], r["pos"]) for r in t.invoices.collect()}
    graph = base | {r["id"]: (r["issued"], r["pos"]) for r in t.invoice_upserts.where("id IS NOT NULL").orderBy("seq").collect()}
    days = {(r["file"], r["line"]): r["day"] for r in t.daily_invoice_csv.collect()}
    lines = collections.defaultdict(list)
    for r in load_invoice_lines(t.daily_invoice_csv.drop("day"))[0].collect():
        lines[days[r["file"], r["line"]], str(r["id"])].append((r["issue_date"], r["pos"]))
    source = dict(base)
    for (_, k), rows in sorted(lines.items()):
        if len(rows) == 1:
            source[k] = rows[0]
    expected = set()
    for k, old in base.items():
        row = []
        for b, g, s in zip(old, graph[k], source[k]):
            origin = ("both" if g == s else "conflict") if g != b and s != b else "graph" if g != b else "source" if s != b else "none"
            row += [g if g != b else s, origin]
        if {row[1], row[3]} != {"none"}:
            expected.add((k, *row))
    assert {tuple(r) for r in upkeep.sync_source_and_graph_edits(spark, path).collect()} == expected
    assert {r[i] for r in expected for i in (2, 4)} >= {"none", "graph", "source", "conflict"}


def test_merged_tables_come_from_stored_nodes(spark):
    """Duplicates are sorted out once, not for every table of the merged graph."""
    nodes = {"Invoice": [("0/7", ["Invoice"], "7", None, "P01", 0), ("1/7", ["Invoice"], "7", None, "P02", 1)],
             "InvoiceItem": [(f"{n}/1", ["InvoiceItem"], "1", "7", 2.0 + n, 1.0, None, n) for n in (0, 1)]}
    frame = lambda rows, kind, *more: spark.createDataFrame(rows, T.StructType([*kind.table_schema.fields, *more]))
    load = T.StructField("load", T.IntegerType())
    graph = Graph(
        INVOICE_GRAPH, {name: frame(rows, INVOICE_GRAPH.nodes[name], load) for name, rows in nodes.items()},
        {"BELONGS_TO": frame([("0/1", "0/7", None), ("1/1", "1/7", None)], INVOICE_GRAPH.edges["BELONGS_TO"])})
    merged = upkeep.merge_duplicates(graph.relation("BELONGS_TO"), "load", "price")
    assert [tuple(r) for r in merged.belongs_to.collect()] == [("1/1", "1/7", None)]
    assert [(r["id"], r["pos"]) for r in merged.invoices.collect()] == [("7", "P02")]
    for table in (merged.invoices, merged.items, merged.belongs_to):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
