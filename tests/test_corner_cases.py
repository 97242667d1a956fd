"""Corner cases written by hand: parsing rules, a small worked example, skew paths, numbering."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import random
import tempfile

import pytest
from conftest import tables_dir

from pyspark.sql import functions as F

from graphload.functions.json_shape import is_complete_json
from graphload.functions.parse import parse_date, parse_decimal_10_2, parse_float, parse_int64
from graphload.operators import aggregate as ag
from graphload.operators import paging
from graphload.operators import traverse as tr
from graphload.operators.build import graph_from_tables, validate_extract
from graphload.plans import load, reads
from graphload.sources import graph_store
from graphload.sources.dropped_files import (
    INVOICE_FILE_HEADER, ITEM_FILE_HEADER, load_invoice_lines, load_item_lines, read_csv_text,
)
from graphload.sources.tables import SOURCE_SCHEMAS


def _one(spark, col, text):
    return spark.createDataFrame([(text,)], "t STRING").select(col(F.col("t")).alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("text,expected", [
    ("12", 12), (" 12 ", 12), ("+7", 7), ("-3", -3), ("007", 7),
    ("12.0", None), ("", None), ("abc", None), ("12a", None), ("99999999999999999999", None),
])
def test_parse_int(spark, text, expected):
    assert _one(spark, parse_int64, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29", dt.date(2024, 2, 29)), ("2024-02-30", None), ("2024", None), ("29/02/2024", None),
    ("2024-01-01 10:00", None), ("", None), ("2024-1-5", None),
])
def test_parse_date(spark, text, expected):
    assert _one(spark, parse_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.005", decimal.Decimal("1.01")), ("-1.005", decimal.Decimal("-1.01")), ("-0", decimal.Decimal("0.00")),
    (" 2.50 ", decimal.Decimal("2.50")), ("99999999.994", decimal.Decimal("99999999.99")),
    ("99999999.995", None), ("123456789.5", None), ("1e3", None), ("1,5", None), ("", None), ("NaN", None),
])
def test_parse_quantity(spark, text, expected):
    assert _one(spark, parse_decimal_10_2, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("12.3400001", 12.3400001), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("abc", None),
    ("1,5", None), ("", None), ("1e400", None),
])
def test_parse_float(spark, text, expected):
    assert _one(spark, parse_float, text) == expected


def test_parse_float_nan(spark):
    assert math.isnan(_one(spark, parse_float, "NaN"))
    assert _one(spark, lambda c: parse_float(c, allow_nan=False), "NaN") is None


def test_complete_json(spark):
    # Made-up request bodies for the test.
    bodies = ['{"a":1}', ' {"a":[1,2]} ', '{"a":1', '{"a":1} x', '{"a":1}{"b":2}', '', '[1]', 'NaN']
    got = [r[0] for r in spark.createDataFrame([(b,) for b in bodies], "b STRING")
           .select(is_complete_json("b")).collect()]
    assert got == [True, True, False, False, False, False, True, False]


# ---------------------------------------------------------------------------
# A worked example: three invoices and five items as CSV files, loaded by position.
# The rows are made up for the test.

SEED_INVOICES = "no,date,pos\n1,2024-01-10,P01\n2,2024-02-10,P01\n3,2024-03-10,P01"
SEED_ITEMS = "no,id,quantity,price\n1,1,2,1.5\n1,2,2,2.5\n2,3,7,1\n2,4,4,1\n3,5,1,1"


@pytest.fixture(scope="module")
def seed_graph(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, text in (("invoices", SEED_INVOICES), ("items", SEED_ITEMS)):
        os.makedirs(f"{folder}/{name}")
        with open(f"{folder}/{name}/part.csv", "w") as f:
            f.write(text)
    inv_lines, inv_files = load_invoice_lines(read_csv_text(spark, f"{folder}/invoices", INVOICE_FILE_HEADER))
    item_lines, item_files = load_item_lines(read_csv_text(spark, f"{folder}/items", ITEM_FILE_HEADER))
    assert [r["accepted"] for r in inv_files.collect() + item_files.collect()] == [True, True]
    invoices = inv_lines.select("id", "issue_date", "pos")
    items = item_lines.select("id", "invoice_id", "price", "quantity")
    root = tempfile.mkdtemp(prefix="run-")
    summary = load.run_load(spark, invoices, items, root).collect()[0]
    return summary, graph_store.read_graph(spark, root), folder


def test_seed_load_counts(seed_graph):
    summary, graph, _ = seed_graph
    assert tuple(summary) == (3, 3, 0, 5, 5)
    assert graph.invoices.count() == 3 and graph.items.count() == 5 and graph.belongs_to.count() == 5
    assert graph.items.where("total IS NOT NULL").count() == 0
    assert graph.belongs_to.where("date IS NOT NULL").count() == 0


def test_seed_positional_binding_swaps_price_and_quantity(seed_graph):
    _, graph, _ = seed_graph
    stats = {r["field"]: tuple(r)[1:] for r in ag.field_stats(graph.items, ["price", "quantity"]).collect()}
    assert stats["price"] == (1.0, 7.0, 3.2, 16.0)
    assert stats["quantity"] == (1.0, 2.5, 1.4, 7.0)


def test_seed_binding_by_header(spark, seed_graph):
    _, _, folder = seed_graph
    rows, _ = load_item_lines(read_csv_text(spark, f"{folder}/items", ITEM_FILE_HEADER), by_header=True)
    prices = sorted(r["price"] for r in rows.collect())
    assert prices == [1.0, 1.0, 1.0, 1.5, 2.5]


def test_seed_items_per_invoice(seed_graph):
    _, graph, _ = seed_graph
    got = {r["id"]: r["item_ids"] for r in tr.neighbour_lists(graph.relation("BELONGS_TO")).collect()}
    assert got == {"1": ["1", "2"], "2": ["3", "4"], "3": ["5"]}


@pytest.mark.parametrize("condition,expected", [
    ("price > 4", {"some": {"2"}, "single": {"2"}, "none": {"1", "3"}, "all": set()}),
    ("price >= 2", {"some": {"1", "2"}, "single": set(), "none": {"3"}, "all": {"1", "2"}}),
])
def test_seed_quantifiers(seed_graph, condition, expected):
    _, graph, _ = seed_graph
    pred = F.expr(condition)
    for q, ids in expected.items():
        assert {r["id"] for r in tr.with_neighbours(graph.relation("BELONGS_TO"), pred, q).collect()} == ids, q


def test_csv_reader_keeps_quoted_empty_apart_from_null(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up lines: a quoted empty pos, then an unquoted empty date and pos.
    with open(f"{folder}/part.csv", "w") as f:
        f.write('no,date,pos\n1,2024-01-10,""\n2,,\n')
    rows = sorted(tuple(r)[1:] for r in read_csv_text(spark, folder, INVOICE_FILE_HEADER).collect())
    assert rows == [(2, "1", "2024-01-10", ""), (3, "2", None, None)]


# ---------------------------------------------------------------------------
# Skew paths and numbering


@pytest.mark.parametrize("crowded", [100, 2, 0])
def test_sibling_counts_for_items_with_few_and_many_invoices(spark, monkeypatch, crowded):
    monkeypatch.setattr(tr, "CROWDED", crowded)
    links = {1: {1}, 2: {1}, 3: {1, 2, 3}, 4: {2, 3}, 5: set(range(1, 21)), 6: set(range(2, 22)), 7: {30}, 8: set()}
    everything = set().union(*links.values())
    g = graph_from_tables(
        spark.createDataFrame([(i, None, None) for i in everything], SOURCE_SCHEMAS["invoices"]),
        spark.createDataFrame([(i, None, None, None) for i in links], SOURCE_SCHEMAS["invoice_items"]),
        spark.createDataFrame([(i, v, None) for i, s in links.items() for v in s], SOURCE_SCHEMAS["belongs_to"]),
    )
    expected = {(str(i), len(s), sum(1 for j, t in links.items() if j != i and s & t)) for i, s in links.items()}
    assert {tuple(r) for r in tr.sibling_counts(g.relation("BELONGS_TO", "src")).collect()} == expected


def test_global_numbering_matches_sort(spark):
    rng = random.Random(7)
    keys = [("".join(rng.choice("0123456789abcÄ") for _ in range(rng.randint(0, 6))), i) for i in range(3000)]
    df = spark.createDataFrame(keys, "k STRING, i INT").repartition(7)
    got = sorted((r["position"], r["k"], r["i"]) for r in
                 paging.global_row_number(df, [F.col("k").asc(), F.col("i").asc()]).collect())
    ordered = sorted(keys, key=lambda x: (x[0].encode("utf-8"), x[1]))
    assert got == [(n + 1, k, i) for n, (k, i) in enumerate(ordered)]


def test_cursor_pages_concatenate_to_full_sort(spark):
    path = tables_dir("sf0.001")
    inv = reads.stored_graph(spark, path, with_edges=False).invoices
    order = [F.col("issued").asc_nulls_last(), F.col("id").asc()]
    pages, after = [], None
    while True:
        page = paging.cursor_page(inv, order, first=200, after=after).orderBy("position").collect()
        if not page:
            break
        pages += [r["id"] for r in page]
        after = page[-1]["cursor"]
        if not page[-1]["has_next"]:
            break
    full = [r["id"] for r in inv.orderBy(*order).collect()]
    assert pages == full


def test_fail_gate_raises_and_writes_nothing(spark):
    path = tables_dir("sf0.001")
    from graphload.sources.tables import Tables

    t = Tables(spark, path)
    checked = validate_extract(t.invoices, t.invoice_items)
    with pytest.raises(load.SchemaViolation):
        load.enforce(checked, "fail")


def test_restart_after_stop_publishes_one_complete_graph(spark):
    path = tables_dir("odd")
    from graphload.sources.tables import Tables

    t = Tables(spark, path)
    root = tempfile.mkdtemp(prefix="run-") + "/graph"
    with pytest.raises(graph_store.StopRequested):
        load.run_load(spark, t.invoices, t.invoice_items, root, stop_after="InvoiceItem")
    assert not graph_store.is_published(spark, root)
    first = load.run_load(spark, t.invoices, t.invoice_items, root).collect()
    again = load.run_load(spark, t.invoices, t.invoice_items, root).collect()
    clean_root = tempfile.mkdtemp(prefix="run-") + "/graph"
    clean = load.run_load(spark, t.invoices, t.invoice_items, clean_root).collect()
    assert first == again == clean
    g = graph_store.read_graph(spark, root)
    assert g.items.count() == g.items.select("_nid").distinct().count()


def test_edges_read_from_either_end_agree(spark):
    g = reads.stored_graph(spark, tables_dir("odd"))
    cols = ["itemId", "id", "date", "price", "pos"]
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    a = sorted(key(r) for r in tr.edge_rows(g.relation("BELONGS_TO"), ["itemId", "price"], ["id", "pos"]).select(*cols).collect())
    b = sorted(key(r) for r in tr.edge_rows(g.relation("BELONGS_TO", "src"), ["id", "pos"], ["itemId", "price"]).select(*cols).collect())
    assert a == b


def test_empty_input_gives_zeros_and_typed_tables(spark):
    from graphload.model import INVOICE_GRAPH
    from graphload.sources.tables import SOURCE_SCHEMAS

    invoices = spark.createDataFrame([], SOURCE_SCHEMAS["invoices"])
    items = spark.createDataFrame([], SOURCE_SCHEMAS["invoice_items"])
    root = tempfile.mkdtemp(prefix="run-") + "/graph"
    assert tuple(load.run_load(spark, invoices, items, root).collect()[0]) == (0, 0, 0, 0, 0)
    g = graph_store.read_graph(spark, root)
    for name, df in {**g.nodes, **g.edges}.items():
        expected = (INVOICE_GRAPH.nodes.get(name) or INVOICE_GRAPH.edges[name]).table_schema
        assert df.count() == 0 and df.columns == [f.name for f in expected.fields]


def test_hot_invoice_and_multi_invoice_items(spark):
    """Made-up graph: invoice 1 holds a third of the items, some items link to two or three
    invoices, one item links to none.  Sibling counts, quantifiers and statistics are
    checked against plain Python."""
    from graphload.sources.tables import SOURCE_SCHEMAS

    rng = random.Random(11)
    n_items, n_invoices = 900, 60
    invoices = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=i), f"P{i % 7:02d}") for i in range(1, n_invoices + 1)]
    items, edges = [], set()
    for item in range(1, n_items + 1):
        price = None if item % 97 == 0 else float("nan") if item % 89 == 0 else round(rng.uniform(-5, 200), 2)
        qty = None if item % 83 == 0 else decimal.Decimal(rng.randint(0, 40))
        home = 1 if item % 3 == 0 else rng.randint(2, n_invoices)
        items.append((item, home, price, qty))
        if item != 500:
            edges.add((item, home, None))
        if item % 50 == 0:
            edges.add((item, 1 if home != 1 else 2, dt.date(2025, 2, 1)))
        if item % 120 == 0:
            edges.add((item, rng.randint(2, n_invoices), None))
    g = graph_from_tables(
        spark.createDataFrame(invoices, SOURCE_SCHEMAS["invoices"]),
        spark.createDataFrame(items, SOURCE_SCHEMAS["invoice_items"]),
        spark.createDataFrame(sorted(edges, key=str), SOURCE_SCHEMAS["belongs_to"]),
    )
    by_item, by_invoice = {}, {}
    for it, inv, _ in edges:
        by_item.setdefault(it, set()).add(inv)
        by_invoice.setdefault(inv, set()).add(it)
    expected = {}
    for it, *_ in items:
        invs = by_item.get(it, set())
        union = set().union(*(by_invoice[i] for i in invs)) if invs else set()
        expected[str(it)] = (len(invs), len(union - {it}))
    got = {r["itemId"]: (r["invoices"], r["siblings"]) for r in tr.sibling_counts(g.relation("BELONGS_TO", "src")).collect()}
    assert got == expected

    qty = {it: q for it, _, _, q in items}
    some = {str(i) for i, members in by_invoice.items() if any(qty[m] is not None and qty[m] > 25 for m in members)}
    assert {r["id"] for r in tr.with_neighbours(g.relation("BELONGS_TO"), F.col("quantity") > 25, "some").collect()} == some
    stats = {r["id"]: r["count"] for r in ag.invoice_item_stats(g).collect()}
    assert stats == {str(i): len(by_invoice.get(i, ())) for i, *_ in invoices}


def test_half_written_table_is_never_published(spark):
    """A stop during a table write leaves an attempt folder without the success marker; the
    restart ignores it and publishes one complete copy."""
    from graphload.sources.tables import Tables

    t = Tables(spark, tables_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-") + "/graph"
    # A partial write: some rows of the item table, and no success marker.
    partial = f"{root}/InvoiceItem/attempt-partial"
    reads.stored_graph(spark, tables_dir("sf0.001"), with_edges=False).items.limit(10).write.parquet(partial)
    os.remove(f"{partial}/_SUCCESS")
    summary = load.run_load(spark, t.invoices, t.invoice_items, root).collect()[0]
    g = graph_store.read_graph(spark, root)
    assert g.items.count() == summary["items"]
    assert all("attempt-partial" not in p for p in graph_store.published_folders(spark, root)["InvoiceItem"])


def test_min_over_later_splits_a_hot_key(spark):
    """Made-up rows: key 'hot' holds most rows, so it spans several range partitions."""
    from graphload.operators.scans import min_over_later

    rng = random.Random(5)
    rows = [("hot", s, rng.randint(0, 10_000)) for s in range(3000)]
    rows += [(f"k{k}", s, rng.randint(0, 10_000)) for k in range(50) for s in range(rng.randint(1, 8))]
    df = spark.createDataFrame(rows, "k STRING, s BIGINT, v BIGINT").repartition(5)
    got = {(r["k"], r["s"]): r["m"] for r in min_over_later(df, "k", "s", "v", "m").collect()}
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((s, v))
    expected = {}
    for k, vals in by_key.items():
        vals.sort()
        best = None
        for s, v in reversed(vals):
            expected[(k, s)] = best
            best = v if best is None else min(best, v)
    assert got == expected


def test_last_known_splits_a_hot_key(spark):
    """Made-up rows: key 'hot' holds most rows; about a third carry a value."""
    from graphload.operators.scans import last_known

    rng = random.Random(9)
    rows = [("hot", s, rng.randint(0, 99) if rng.random() < 0.3 else None) for s in range(3000)]
    rows += [(f"k{k}", s, rng.randint(0, 99) if rng.random() < 0.5 else None)
             for k in range(40) for s in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "k STRING, s BIGINT, v BIGINT").repartition(5)
    got = {(r["k"], r["s"]): r["f"] for r in last_known(df, "k", "s", "v", "f").collect()}
    expected, last = {}, {}
    for k, s, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is not None:
            last[k] = v
        expected[(k, s)] = last.get(k)
    assert got == expected


def test_cursor_round_trip_and_first_page_flags(spark):
    for position in (1, 2, 100, 10_001):
        assert paging.position_of_cursor(paging.cursor_for_position(position)) == position
    inv = reads.stored_graph(spark, tables_dir("sf0.001"), with_edges=False).invoices
    first = paging.cursor_page(inv, [F.col("id").asc()], first=5, after=None).orderBy("position").collect()
    assert [r["position"] for r in first] == [1, 2, 3, 4, 5]
    assert not first[0]["has_previous"] and first[0]["has_next"]
    assert paging.position_of_cursor(first[-1]["cursor"]) == 5


def test_jdbc_extract_same_rows_for_any_number_of_ranges(spark):
    path = tables_dir("odd")

    def rows(n):
        df = load.jdbc_extract(spark, path, partitions=n)
        return sorted((r["id"], r["issue_date"], r["pos"], len(r["items"]["create"])) for r in df.collect())

    assert rows(1) == rows(7)


def test_unpublished_graph_is_refused(spark):
    root = tempfile.mkdtemp(prefix="run-") + "/graph"
    with pytest.raises(FileNotFoundError):
        graph_store.read_graph(spark, root)
    g = reads.stored_graph(spark, tables_dir("sf0.001"))
    with pytest.raises(graph_store.StopRequested):
        graph_store.write_graph(g, root, stop_after="InvoiceItem")
    with pytest.raises(FileNotFoundError):
        graph_store.read_graph(spark, root)


def test_text_after_a_json_value_makes_a_body_malformed(spark):
    from graphload.functions.json_shape import is_complete_json

    # Made-up bodies: the tails close the value's wrapping in several ways.
    bodies = {'{"a":1}': True, ' [1,2] ': True, '"x"': True, '{"a":1},0] junk': False, '{"a":1}]': False, '{"a":1},0]': False,
              '{"a":1}],[0': False, "1 2": False, "[],1": False, "": False}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_complete_json("body")).collect()
    assert dict(map(tuple, got)) == bodies


def test_payloads_with_text_after_the_body_are_malformed_everywhere(spark):
    from graphload.operators.payloads import validate
    from graphload.plans.checks import nodes_as_sent, payload_violations

    # A made-up request, once whole and once followed by text that would close an array.
    body = '{"id":"1","issued":null,"pos":null,"items":{"create":[{"node":{"itemId":"5","invoiceId":"1","price":1.5,"quantity":2}}]}}'
    sent = dt.datetime(2024, 1, 1)
    payloads = spark.createDataFrame([(1, sent, body), (2, sent, body + ",0] junk")], SOURCE_SCHEMAS["invoice_payloads"])
    assert [(r["key"], r["rule"]) for r in payload_violations(payloads).collect()] == [("2", "malformed")]
    assert {r["payload_id"]: r["valid"] for r in validate(payloads).collect()} == {1: True, 2: False}
    assert {r["payload_id"]: r["valid"] for r in validate(payloads, update=True).collect()} == {1: True, 2: False}
    assert nodes_as_sent(payloads).count() == 2


def test_numbers_are_rounded_once_and_end_with_the_text(spark):
    from graphload.functions.parse import parse_date, parse_decimal_10_2, parse_float, parse_int64

    texts = {"0.00" + "4" + "9" * 30: "0.00", "0.005": "0.01", "-1.0050": "-1.01", "5\n": None, "0" * 50 + "7.125": "7.13", "99999999.995": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal_10_2("t").cast("string")).collect()
    assert dict(map(tuple, rows)) == texts
    broken = spark.createDataFrame([("5\n", "2024-01-01\n")], "n string, d string")
    assert tuple(broken.select(parse_int64("n"), parse_float("n"), parse_date("d")).first()) == (None, None, None)


def test_items_that_share_two_hot_invoices_are_not_paired(spark):
    """100,000 items share two invoices and have a third each; every tenth shares that with another item."""
    n = 100_000
    ids = spark.range(n).select(F.col("id").alias("item_id"), F.explode(F.array(F.lit(-1), F.lit(-2), F.col("id") - F.when(F.col("id") % 10 == 1, 1).otherwise(0))).alias("invoice_id"))
    edges = ids.unionByName(spark.createDataFrame([(n, 0), (n + 1, -1)], "item_id long, invoice_id long")).withColumn("date", F.lit(None).cast("date"))
    keys = lambda name, column: edges.select(F.col(column).alias("id")).distinct().selectExpr("id", *[f"CAST(NULL AS {f.dataType.simpleString()}) {f.name}" for f in SOURCE_SCHEMAS[name].fields[1:]])
    g = graph_from_tables(keys("invoices", "invoice_id"), keys("invoice_items", "item_id"), edges)
    got = tr.sibling_counts(g.relation("BELONGS_TO", "src")).groupBy("invoices", "siblings").count().collect()
    # Items 0 and 1 reach the item that shares only invoice 0 as well.
    assert {(r["invoices"], r["siblings"]): r["count"] for r in got} == {(3, n): n - 2, (3, n + 1): 2, (1, 2): 1, (1, n): 1}
