"""Graphs kept as layers: reloads that write only what changed, and deliveries that are undone."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest
from conftest import norm, tables_dir
from pyspark.sql import functions as F
from test_brute_force import _replay_expected

from graphload.plans import deliveries, reload
from graphload.plans.load import run_load
from graphload.sources import graph_layers, graph_store
from graphload.sources.dropped_files import load_invoice_lines, load_item_lines
from graphload.sources.tables import SOURCE_SCHEMAS, Tables


def contents(graph):
    """What a graph holds, without surrogate ids: per invoice its fields and items."""
    out = {r["id"]: (r["issued"], r["pos"], []) for r in graph.invoices.collect()}
    linked = graph.belongs_to.join(graph.invoices.select(F.col("_nid").alias("dst"), "id"), "dst").join(
        graph.items.select(F.col("_nid").alias("src"), "itemId", "price", "quantity"), "src")
    for r in linked.collect():
        out[r["id"]][2].append((r["itemId"], r["price"], r["quantity"]))
    assert graph.items.count() == graph.belongs_to.count() == sum(len(v[2]) for v in out.values())
    return {k: (*v[:2], sorted(v[2])) for k, v in out.items()}


def loadable(invoices, items):
    """Per invoice id with items, none of them lacking a price or quantity, what a load writes."""
    held = collections.defaultdict(list)
    for key, (invoice, price, quantity) in items.items():
        held[invoice].append((str(key), price, quantity))
    sound = lambda rows: all(p is not None and p == p and q is not None for _, p, q in rows)
    return {str(k): (*invoices[k], sorted(rows)) for k, rows in held.items() if k in invoices and sound(rows)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reload_of_changes_equals_a_full_load(spark, folder, tmp_path):
    path = tables_dir(folder)
    t = Tables(spark, path)
    root = str(tmp_path)
    run_load(spark, t.invoices, t.invoice_items, f"{root}/base")
    snapshot = reload.corrected_snapshot(spark, path, f"{root}/snapshot")
    report = {r["id"]: tuple(r)[1:] for r in reload.reload_changes(spark, [f"{root}/base"], *snapshot, f"{root}/first").collect()}

    owner = {r["id"]: r["invoice_id"] for r in t.invoice_items.collect()}
    invoices = {r["id"]: (r["issue_date"], r["pos"]) for r in t.invoices.collect()}
    before, _, (after, _, _) = _replay_expected(path)
    old = loadable(invoices, {i: (owner[i], *v[:2]) for i, v in before.items()})
    last = {}
    for r in t.invoice_upserts.where("id IS NOT NULL").orderBy("seq").collect():
        last[r["id"]] = r["issued"], r["pos"]
    new = loadable({k: last.get(str(k), v) for k, v in invoices.items()}, {i: (owner[i], *v[:2]) for i, v in after.items()})
    expected = {k: ("removed", None, None, 0) for k in old.keys() - new.keys()}
    expected |= {k: ("changed" if k in old else "created", *v[:2], len(v[2])) for k, v in new.items() if old.get(k) != v}
    assert report == expected

    layers = graph_layers.published(spark, f"{root}/first/_layers")
    run_load(spark, *snapshot, f"{root}/full")
    full = contents(graph_store.read_graph(spark, f"{root}/full"))
    assert contents(graph_layers.read_layers(spark, layers)) == full == new
    written = graph_store.read_graph(spark, f"{root}/first").invoices
    assert {r["id"] for r in written.collect()} == {k for k, v in expected.items() if v[0] != "removed"}
    assert reload.reload_changes(spark, layers, *snapshot, f"{root}/second").count() == 0
    # And back again: the first state over three layers.
    reload.reload_changes(spark, layers, t.invoices, t.invoice_items, f"{root}/third")
    assert contents(graph_layers.read_layers(spark, [*layers, f"{root}/third"])) == old


@pytest.mark.parametrize("day", [dt.date(2025, 11, 7), dt.date(2025, 11, 12)])
def test_an_undone_delivery_leaves_no_trace(spark, day):
    path = tables_dir("sf0.001")
    t = Tables(spark, path)
    items = {r["id"]: (r["invoice_id"], r["price"], norm(r["quantity"])) for r in t.invoice_items.collect()}
    graph = {k: (v[0], v[1], len(v[2])) for k, v in loadable({r["id"]: (r["issue_date"], r["pos"]) for r in t.invoices.collect()}, items).items()}
    delivered = {}
    for d in sorted({r["day"] for r in t.daily_invoice_csv.select("day").distinct().collect()}):
        lines, parts = collections.defaultdict(list), collections.defaultdict(list)
        for r in load_invoice_lines(t.daily_invoice_csv.where(F.col("day") == d))[0].collect():
            lines[r["id"]].append((r["issue_date"], r["pos"]))
        for r in load_item_lines(t.daily_item_csv.where(F.col("day") == d))[0].collect():
            parts[r["invoice_id"]].append(r["price"] is not None and r["price"] == r["price"] and r["quantity"] is not None)
        delivered[d] = {str(k): (*v[0], len(parts[k])) for k, v in lines.items() if len(v) == 1 and parts.get(k) and all(parts[k])}
    after = dict(graph)
    for d, rows in delivered.items():
        after |= rows if d != day else {}
    later = {k for d, rows in delivered.items() if d > day for k in rows}
    expected = {k: ("kept" if k in later else "restored" if k in after else "removed", *after.get(k, (None, None, 0))) for k in delivered[day]}
    got = {r["id"]: tuple(r)[1:] for r in deliveries.delivery_rollback(spark, path, day).collect()}
    assert got == expected and {v[0] for v in got.values()} > {"removed"}


def test_a_day_without_delivery_gives_no_rows(spark):
    assert deliveries.delivery_rollback(spark, tables_dir("odd"), dt.date(2020, 1, 1)).count() == 0


def test_edges_of_a_load_come_from_its_stored_items(spark, tmp_path, monkeypatch):
    """The items are matched to accepted invoices once, not for the edges again."""
    plans, write = {}, graph_store.write_attempt

    def noted(df, folder):
        plans[folder.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, folder)

    monkeypatch.setattr(graph_store, "write_attempt", noted)
    invoices = spark.createDataFrame([(1, None, "P01"), (2, None, None)], SOURCE_SCHEMAS["invoices"])
    items = [(10, 1, 2.0, Decimal(1)), (11, 1, 3.0, Decimal(1)), (12, 2, None, Decimal(1)), (13, None, 1.0, Decimal(1))]
    run_load(spark, invoices, spark.createDataFrame(items, SOURCE_SCHEMAS["invoice_items"]), str(tmp_path / "graph"))
    assert "Join" in plans["InvoiceItem"] and "Join" not in plans["BELONGS_TO"]
    graph = graph_store.read_graph(spark, str(tmp_path / "graph"))
    assert sorted(map(tuple, graph.belongs_to.collect())) == [("10", "1", None), ("11", "1", None)]
