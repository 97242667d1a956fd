"""Queries with no SQL statement of their result, checked against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os
import tempfile

import duckdb
import pytest
from brute_replay import replay
from conftest import tables_dir

from graphload.operators.build import graph_from_tables
from graphload.operators.scans import running_totals
from graphload.plans import changes, checks, deliveries, totals
from graphload.sources.tables import Tables
from graphload.streaming import jobs as streams


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def _replay_expected(folder):
    con = duckdb.connect()
    items = {r[0]: (r[1], float(r[2]) if r[2] is not None else None)
             for r in con.execute(f"SELECT id, price, quantity FROM '{folder}/invoice_items.parquet'").fetchall()}
    invoices = {r[0] for r in con.execute(f"SELECT id FROM '{folder}/invoices.parquet'").fetchall()}
    edges = [tuple(r) for r in con.execute(
        f"SELECT DISTINCT item_id, invoice_id, date FROM '{folder}/belongs_to.parquet' "
        f"WHERE item_id IN (SELECT id FROM '{folder}/invoice_items.parquet') "
        f"AND invoice_id IN (SELECT id FROM '{folder}/invoices.parquet')").fetchall()]
    cols = ["change_id", "item_id", "op", "value", "invoice_id", "edge_date", "seq"]
    log = [dict(zip(cols, r)) for r in con.execute(
        f"SELECT {', '.join(cols)} FROM '{folder}/item_changes.parquet'").fetchall()]
    return items, edges, replay(items, invoices, edges, log)


def _assert_state(expected, df):
    got = {int(r[0]): (r[1], r[2], r[3]) for r in df.collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert all(_same(x, y) for x, y in zip(v, got[k])), (k, v, got[k])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_sequential_replay(spark, folder):
    path = tables_dir(folder)
    _, _, (expected, _, _) = _replay_expected(path)
    _assert_state(expected, changes.apply_item_changes(spark, path))


def test_mutation_info_counts_set_differences(spark):
    path = tables_dir("sf0.001")
    items, edges, (after, edges_after, _) = _replay_expected(path)
    before_e = {(str(a), str(b), d) for a, b, d in edges}
    after_e = {(str(a), str(b), d) for a, b, d in edges_after}
    row = changes.mutation_info(spark, path).collect()[0]
    assert tuple(row) == (0, len(after_e - before_e), len(items) - len(after), len(before_e - after_e))


def test_change_stream_out_of_order_and_restart(spark):
    """Changes split into files by arrival time (not seq order) stream in several batches;
    a second run over the same checkpoint changes nothing."""
    path = tables_dir("sf0.001")
    _, _, (expected, _, statuses) = _replay_expected(path)
    rejected = sorted(change for change, status in statuses.items() if status == "rejected")
    src = tempfile.mkdtemp(prefix="run-")
    con = duckdb.connect()
    for part in range(4):
        con.execute(
            f"COPY (SELECT * FROM (SELECT *, ntile(4) OVER (ORDER BY received_at) AS part "
            f"FROM '{path}/item_changes.parquet') WHERE part = {part + 1}) "
            f"TO '{src}/item_changes_{part}.parquet' (FORMAT parquet)"
        )
    t = Tables(spark, path)
    graph = graph_from_tables(t.invoices, t.invoice_items, t.belongs_to)
    out = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        source = spark.readStream.schema(
            "change_id BIGINT, item_id BIGINT, op STRING, value DOUBLE, invoice_id BIGINT, edge_date DATE, "
            "seq BIGINT, received_at TIMESTAMP, part BIGINT"
        ).option("maxFilesPerTrigger", 1).parquet(src).drop("part")
        _assert_state(expected, streams.changes_stream(spark, source, graph, out, state_folders=2))
        assert sorted(r["change_id"] for r in streams.rejected_by_stream(spark, out).collect()) == rejected


def test_change_stream_of_few_items_changed_often(spark, tmp_path):
    """Made-up changes in random arrival order: most batches bring late changes, and changes of deleted items."""
    import random

    pick = random.Random(5)
    items = {i: (pick.choice([None, 1.5, 4.0]), 1.0) for i in range(1, 25)}
    links = [(i, 1 + i % 3, None) for i in items]
    ops = ["set_price", "add_price", "multiply_price", "divide_price", "set_quantity", "connect", "disconnect", "connect", "DELETE"]
    log = [{"change_id": 1000 - n, "item_id": pick.randint(1, 26), "op": "delete" if pick.random() < 0.04 else pick.choice(ops),
            "value": pick.choice([None, 0.0, 2.5, 3.0]), "invoice_id": pick.choice([None, 1, 2, 3, 4]), "edge_date": None, "seq": n}
           for n in range(1, 301)]
    expected, _, statuses = replay(items, {1, 2, 3}, links, log)
    graph = graph_from_tables(
        spark.createDataFrame([(i, None, "P01") for i in (1, 2, 3)], "id long, issue_date date, pos string"),
        spark.createDataFrame([(i, 1, p, q) for i, (p, q) in items.items()], "id long, invoice_id long, price double, quantity double"),
        spark.createDataFrame(links, "item_id long, invoice_id long, date date"))
    arrival = sorted(log, key=lambda c: c["seq"] + pick.choice([0, 0, 0, 90]))
    for n in range(5):
        rows = [(*c.values(), None) for c in arrival[60 * n: 60 * n + 60]]
        spark.createDataFrame(rows, streams.CHANGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"in/item_changes_{n}.parquet"))
    source = streams.read_stream(spark, str(tmp_path / "in"), "item_changes", files_per_batch=1)
    out = str(tmp_path / "out")
    _assert_state(expected, streams.changes_stream(spark, source, graph, out, state_folders=2))
    rejected = [r["change_id"] for r in streams.rejected_by_stream(spark, out).collect()]
    assert sorted(rejected) == sorted(c for c, status in statuses.items() if status == "rejected")


def _json_walk(folder):
    rows = duckdb.sql(f"SELECT payload_id, body FROM '{folder}/invoice_payloads.parquet'").fetchall()

    def strict(text):
        def pairs(ps):
            keys = [k for k, _ in ps]
            if len(set(keys)) != len(keys):
                raise ValueError("repeated key")
            return dict(ps)

        def no_constants(c):
            raise ValueError(c)

        return json.loads(text, object_pairs_hook=pairs, parse_constant=no_constants)

    parsed = {}
    for pid, body in rows:
        try:
            parsed[pid] = strict(body)
        except ValueError:
            parsed[pid] = ValueError
    return parsed


def _jtype(v):
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")


def _paths(v, path=""):
    if isinstance(v, dict):
        for k, c in v.items():
            p = k if not path else f"{path}.{k}"
            yield p, _jtype(c)
            yield from _paths(c, p)
    elif isinstance(v, list):
        for c in v:
            yield from _paths(c, path)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_shape_and_inference(spark, folder):
    path = tables_dir(folder)
    parsed = _json_walk(path)
    good = {k: v for k, v in parsed.items() if v is not ValueError}
    expected_shape = {("payload", str(k), "malformed", None, None) for k, v in parsed.items() if v is ValueError}
    declared = set(checks.DECLARED_PAYLOAD_PATHS)
    stats = {}
    for pid, v in good.items():
        seen = {}
        for p, t in _paths(v):
            seen.setdefault(p, set()).add(t)
            parent = p.rsplit(".", 1)[0] if "." in p else ""
            if p not in declared and (parent == "" or parent in declared):
                expected_shape.add(("payload", str(pid), "undeclared", p, None))
        for p, ts in seen.items():
            entry = stats.setdefault(p, [set(), 0])
            entry[0] |= ts
            entry[1] += 1
    got_shape = {tuple(r) for r in checks.check_payload_shape(spark, path).collect()}
    assert got_shape == expected_shape
    expected_inf = {(p, tuple(sorted(ts)), n, n == len(good)) for p, (ts, n) in stats.items()}
    got_inf = {(r[0], tuple(r[1]), r[2], r[3]) for r in checks.infer_payload_schema(spark, path).collect()}
    assert got_inf == expected_inf


def _text(x):
    return None if x is None else (x if isinstance(x, str) else json.dumps(x))


def _is_date(s):
    if not isinstance(s, str) or len(s) != 10 or s[4] != "-" or s[7] != "-":
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def _number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _valid_request(v, items_optional=False):
    """Whether a parsed body has the declared shape, by the stated rules."""
    if not (isinstance(v, dict) and set(v) <= {"id", "issued", "pos", "items"} and _text(v.get("id")) is not None
            and (v.get("issued") is None or _is_date(v.get("issued")))):
        return False
    if items_optional and v.get("items") is None:
        return True
    if not (isinstance(v.get("items"), dict) and set(v["items"]) <= {"create"} and isinstance(v["items"].get("create"), list)):
        return False
    for e in v["items"]["create"]:
        n = e.get("node") if isinstance(e, dict) else None
        if not (isinstance(e, dict) and set(e) <= {"node"} and isinstance(n, dict)
                and set(n) <= {"itemId", "invoiceId", "price", "quantity"}
                and _text(n.get("itemId")) is not None and _text(n.get("invoiceId")) is not None
                and _number(n.get("price")) and _number(n.get("quantity"))
                and _text(n.get("invoiceId")) == _text(v.get("id"))):
            return False
    return True


def _requests_in_order(folder):
    parsed = _json_walk(folder)
    rows = duckdb.execute(f"SELECT payload_id FROM '{folder}/invoice_payloads.parquet' ORDER BY sent_at, payload_id").fetchall()
    return [(r[0], parsed[r[0]]) for r in rows]


def _payload_expected(folder):
    """Status per request by the stated rules, judged one request at a time in send order."""
    known = {str(r[0]) for r in duckdb.execute(f"SELECT id FROM '{folder}/invoices.parquet'").fetchall()}
    out = {}
    for pid, v in _requests_in_order(folder):
        if not _valid_request(v):
            out[pid] = "rejected"
        elif _text(v["id"]) in known:
            out[pid] = "duplicate"
        else:
            known.add(_text(v["id"]))
            out[pid] = "loaded"
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requests_update_invoices_in_send_order(spark, folder):
    path = tables_dir(folder)
    invoices = {str(r[0]): [r[1], r[2], 0, 0] for r in duckdb.execute(f"SELECT id, issue_date, pos FROM '{path}/invoices.parquet'").fetchall()}
    items = {str(r[0]) for r in duckdb.execute(f"SELECT id FROM '{path}/invoice_items.parquet'").fetchall()}
    for _, v in _requests_in_order(path):
        if not _valid_request(v, items_optional=True) or _text(v["id"]) not in invoices:
            continue
        row = invoices[_text(v["id"])]
        row[2] += 1
        if "issued" in v:
            row[0] = v["issued"] and dt.date.fromisoformat(v["issued"])
        if "pos" in v:
            row[1] = _text(v["pos"])
        for e in (v.get("items") or {}).get("create", []):
            row[3] += _text(e["node"]["itemId"]) not in items
            items.add(_text(e["node"]["itemId"]))
    got = {r["id"]: list(r)[1:] for r in deliveries.update_invoices_with_items(spark, path).collect()}
    assert got == {k: v for k, v in invoices.items() if v[2]}


DECLARED = {
    "Invoice": {"id": ("string", True), "issued": ("string", False), "pos": ("string", False)},
    "InvoiceItem": {"itemId": ("string", True), "invoiceId": ("string", True), "price": ("number", True),
                    "quantity": ("number", True), "total": ("number", False)},
}


def _departures(bodies):
    found = collections.Counter()
    for v in bodies:
        if not isinstance(v, dict):
            continue
        nodes = [("Invoice", {k: x for k, x in v.items() if k != "items"})]
        items = v.get("items")
        create = items.get("create") if isinstance(items, dict) else None
        for e in create if isinstance(create, list) else []:
            if isinstance(e, dict) and isinstance(e.get("node"), dict):
                nodes.append(("InvoiceItem", e["node"]))
        for label, node in nodes:
            held = {k: x for k, x in node.items() if x is not None}
            for k, x in held.items():
                if k not in DECLARED[label]:
                    found[label, k, "undeclared"] += 1
                elif _jtype(x) != DECLARED[label][k][0]:
                    found[label, k, "type"] += 1
            for k, (_, required) in DECLARED[label].items():
                found[label, k, "required"] += required and k not in held
    return +found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schema_departures_of_stored_nodes(spark, folder):
    path = tables_dir(folder)
    got = {(r[0], r[1], r[2]): r[3] for r in checks.schema_drift_report(spark, path).collect()}
    assert got == _departures(v for _, v in _requests_in_order(path))


def test_schema_departures_of_odd_bodies(spark):
    # Bodies made up for this test.
    bodies = [
        '{"id":1,"a.b":true,"pos":null,"items":{"create":[{"node":{"itemId":"1","total":"x","x":{"y":1}}},{"node":3},7]}}',
        '{"id":"2","items":[1]}', '{"items":{"create":{"node":{}}},"":0}', "[1]", "3", "null", '{"id":"5"} tail', "{}",
    ]
    df = spark.createDataFrame([(b,) for b in [*bodies, '{"id":"1","id":"2"}', "", None]], "body string")
    got = {(r[0], r[1], r[2]): r[3] for r in checks.schema_departures(checks.nodes_as_sent(df)).collect()}
    assert got == _departures(json.loads(b) for b in bodies if "tail" not in b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_stream_statuses(spark, folder):
    path = tables_dir(folder)
    expected = _payload_expected(path)
    got = {r[0]: r[1] for r in streams.stream_payload_load(spark, path).collect()}
    assert got == expected


def test_stream_upserts_survive_restart(spark):
    path = tables_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "upserts")
    first = sorted(tuple(r) for r in streams.stream_upserts(spark, path, out).collect())
    again = sorted(tuple(r) for r in streams.stream_upserts(spark, path, out).collect())
    assert first == again


def test_build_object_keeps_null_keys(spark):
    path = tables_dir("odd")
    from graphload.plans import load

    rows = duckdb.sql(
        f"SELECT ii.id, i.id AS inv, ii.price, ii.quantity FROM '{path}/invoices.parquet' i "
        f"JOIN '{path}/invoice_items.parquet' ii ON i.id = ii.invoice_id"
    ).fetchall()
    expected = sorted((str(r[0]), str(r[1]), r[2], None if r[3] is None else float(r[3])) for r in rows)
    got = []
    for r in load.build_object(spark, path).collect():
        obj = json.loads(r["object"])
        assert set(obj) == {"node"} and set(obj["node"]) == {"itemId", "invoiceId", "price", "quantity"}
        n = obj["node"]
        assert n["itemId"] == r["itemId"]
        # Spark's JSON writer spells NaN as the string "NaN".
        price = float("nan") if n["price"] == "NaN" else n["price"]
        got.append((n["itemId"], n["invoiceId"], price, n["quantity"]))
    got.sort(key=lambda x: (x[0], x[1]))
    expected.sort(key=lambda x: (x[0], x[1]))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:2] == e[:2] and _same(g[2], e[2]) and _same(g[3], e[3]), (g, e)


def test_orphaned_items_after_changes(spark):
    path = tables_dir("sf0.001")
    _, _, (after, _, _) = _replay_expected(path)
    expected = {str(k) for k, (_, _, edges) in after.items() if edges == 0}
    assert {r["itemId"] for r in changes.orphaned_items_after_changes(spark, path).collect()} == expected


def test_graph_version_diff(spark):
    path = tables_dir("sf0.001")
    items, edges, (after, edges_after, _) = _replay_expected(path)
    changed = sum(1 for k, v in after.items() if not (_same(v[0], items[k][0]) and _same(v[1], items[k][1])))
    deleted = len(items) - len(after)
    before_e = {(str(a), str(b), d) for a, b, d in edges}
    after_e = {(str(a), str(b), d) for a, b, d in edges_after}
    got = {r["table"]: (r["added"], r["removed"]) for r in changes.graph_version_diff(spark, path).collect()}
    assert got == {
        "Invoice": (0, 0),
        "InvoiceItem": (changed, changed + deleted),
        "BELONGS_TO": (len(after_e - before_e), len(before_e - after_e)),
    }


def test_payload_stream_several_batches_and_restart(spark):
    path = tables_dir("sf0.001")
    expected = _payload_expected(path)
    src = tempfile.mkdtemp(prefix="run-")
    con = duckdb.connect()
    for part in range(3):
        con.execute(
            f"COPY (SELECT payload_id, sent_at, body FROM (SELECT *, ntile(3) OVER (ORDER BY sent_at, payload_id) AS p "
            f"FROM '{path}/invoice_payloads.parquet') WHERE p = {part + 1}) "
            f"TO '{src}/invoice_payloads_{part}.parquet' (FORMAT parquet)"
        )
    stored = Tables(spark, path).invoices.selectExpr("CAST(id AS STRING) AS id")
    out = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        source = streams.read_stream(spark, src, "invoice_payloads", files_per_batch=1)
        got = {r[0]: r[1] for r in streams.load_payloads_stream(spark, source, stored, out).collect()}
        assert got == expected


def test_rejected_changes_match_sequential_replay(spark):
    path = tables_dir("odd")
    _, _, (_, _, status) = _replay_expected(path)
    expected = {k for k, v in status.items() if v == "rejected"}
    got = {r["change_id"]: r["reason"] for r in changes.rejected_changes(spark, path).collect()}
    assert set(got) == expected
    assert set(got.values()) <= {"unknown_op", "missing_item", "deleted_item", "null_value", "zero_divisor",
                                 "price_not_a_number", "null_invoice", "missing_invoice"}


def test_item_change_history_matches_sequential_replay(spark):
    path = tables_dir("odd")
    con = duckdb.connect()
    items = {r[0]: (r[1], float(r[2]) if r[2] is not None else None)
             for r in con.execute(f"SELECT id, price, quantity FROM '{path}/invoice_items.parquet'").fetchall()}
    invoices = {r[0] for r in con.execute(f"SELECT id FROM '{path}/invoices.parquet'").fetchall()}
    cols = ["change_id", "item_id", "op", "value", "invoice_id", "edge_date", "seq"]
    log = sorted((dict(zip(cols, r)) for r in con.execute(
        f"SELECT {', '.join(cols)} FROM '{path}/item_changes.parquet'").fetchall()),
        key=lambda c: (c["seq"], c["change_id"]))
    expected, done = {}, []
    for c in log:
        done.append(c)
        if c["item_id"] not in items:
            continue
        state, _, status = replay({c["item_id"]: items[c["item_id"]]}, invoices, [],
                                  [d for d in done if d["item_id"] == c["item_id"]])
        after = state.get(c["item_id"])
        expected[c["change_id"]] = (status[c["change_id"]],
                                    None if after is None else after[0], None if after is None else after[1])
    got = {r["change_id"]: (r["status"], r["price"], r["quantity"])
           for r in changes.item_change_history(spark, path).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert v[0] == got[k][0] and _same(v[1], got[k][1]) and _same(v[2], got[k][2]), (k, v, got[k])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_invoice_totals_follow_a_sequential_replay(spark, folder):
    path = tables_dir(folder)
    con = duckdb.connect()
    ask = lambda sql: con.execute(sql.replace("@", path + "/")).fetchall()
    prices = dict(ask("SELECT id, price FROM '@invoice_items.parquet'"))
    invoices = {r[0] for r in ask("SELECT id FROM '@invoices.parquet'")}
    links = {i: set() for i in prices}
    held = {i: set() for i in invoices}
    for item, invoice in ask("SELECT item_id, invoice_id FROM '@belongs_to.parquet'"):
        if item in prices and invoice in invoices:
            links[item].add(invoice)
            held[invoice].add(item)
    status = _replay_expected(path)[2][2]
    expected = {}
    for seq, change, item, op, value, invoice in ask(
            "SELECT seq, change_id, item_id, op, value, invoice_id FROM '@item_changes.parquet' ORDER BY seq, change_id"):
        if status[change] == "rejected":
            continue
        touched = set(links[item])
        if op == "connect":
            links[item].add(invoice)
            held[invoice].add(item)
        elif op == "disconnect":
            links[item].discard(invoice)
            held[invoice].discard(item)
        elif op == "delete":
            for i in links.pop(item):
                held[i].discard(item)
        elif op != "set_quantity":
            now = prices[item]
            prices[item] = {"set_price": lambda: value, "add_price": lambda: now + value, "subtract_price": lambda: now - value,
                            "multiply_price": lambda: now * value, "divide_price": lambda: now / value}[op]()
        for i in touched | links.get(item, set()):
            known = [prices[x] for x in held[i] if prices[x] is not None and not math.isnan(prices[x])]
            expected[str(i), change] = (seq, len(held[i]), math.fsum(known))
    got = {(r["id"], r["change_id"]): (r["seq"], r["items"], r["price_total"]) for r in totals.invoice_totals_history(spark, path).collect()}
    assert got == expected


def test_changes_meet_the_links_that_hold_at_them(spark):
    """Made-up changes and links, most of them of one item."""
    import random

    pick = random.Random(3)
    made = [(1 if n % 4 else n % 7, n) for n in range(1, 201)]
    links = [(pick.choice([1, 1, 1, 4, 9]), n, since, pick.choice([None, since + 1, since + 60]))
             for n in range(60) for since in [pick.randint(0, 200)]]
    found = totals.changes_within(
        spark.createDataFrame(made, "item_id long, seq long"),
        spark.createDataFrame(links, "item_id long, invoice_id long, since long, until long"), part_rows=7)
    expected = [(i, seq, invoice) for i, seq in made for item, invoice, since, until in links
                if item == i and since <= seq and (until is None or seq <= until)]
    assert sorted((r["item_id"], r["seq"], r["invoice_id"]) for r in found.collect()) == sorted(expected)


def test_links_of_unchanged_items_are_left_out(spark):
    links = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "item_id long, invoice_id long")
    applied = spark.createDataFrame(
        [(1, 1, None, "set_price", 5), (2, 3, 8, "disconnect", 6)], "change_id long, item_id long, invoice_id long, op string, seq long")
    found = totals.link_stretches(links, applied).select("item_id", "invoice_id", "since", "until").collect()
    assert {tuple(r) for r in found} == {(1, 7, 0, None), (3, 8, 0, 6)}


def test_running_totals_keep_no_trace_of_values_taken_out(spark):
    rows = [("a", 1, 1, 0.1, None), ("a", 2, 1, 1e300, None), ("a", 3, 0, 0.2, 1e300), ("a", 4, 1, math.inf, math.nan),
            ("a", 5, -1, None, math.inf), ("b", 1, 1, 5e-324, None)] + [("c", i, 1, 0.1, None) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, at long, step int, added double, removed double").repartition(3)
    got = {(r["k"], r["at"]): (r["count"], r["total"]) for r in running_totals(df, "k", ["at"], "step", "added", "removed").collect()}
    assert [got["a", i] for i in range(1, 6)] == [(1, 0.1), (2, 1e300), (2, math.fsum([0.1, 0.2])), (3, math.inf), (2, math.fsum([0.1, 0.2]))]
    assert got["b", 1] == (1, 5e-324) and got["c", 299] == (300, math.fsum([0.1] * 300))


@pytest.mark.parametrize("batch", [1, 7, 5000])
def test_price_fold_equals_one_change_at_a_time(batch):
    """Made-up price histories, cut into batches of any size."""
    import random

    import pandas as pd

    from graphload.operators.changelog import PRICE_OPS, _fold_prices

    pick, rows, expected = random.Random(batch), [], []
    for item in range(300):
        start = price = pick.choice([None, math.nan, 1.5, -3.0, 1e308])
        for seq in range(pick.randint(1, 40) if item % 50 else 400):
            op, value = pick.choice(PRICE_OPS if pick.random() < 0.3 else PRICE_OPS[1:]), pick.choice([0.1, 3.0, -7.25, 1e200, math.inf])
            if op == "set_price":
                value = pick.choice([value, None, math.nan])
            rows.append((item, seq, op, value, value is None, start, start is None))
            ok = op == "set_price" or price is not None and not math.isnan(price)
            if ok:
                price = {"set_price": lambda: value, "add_price": lambda: price + value, "subtract_price": lambda: price - value,
                         "multiply_price": lambda: price * value, "divide_price": lambda: price / value}[op]()
            expected.append((item, seq, ok, price))
    frame = pd.DataFrame(rows, columns=["item_id", "seq", "op", "value", "value_null", "start", "start_null"]).astype({"value": "float64", "start": "float64"})
    got = pd.concat(_fold_prices(frame.iloc[i : i + batch] for i in range(0, len(frame), batch)))
    for row, (item, seq, ok, price) in zip(got.itertuples(index=False), expected, strict=True):
        assert (row.item_id, row.seq, row.applied) == (item, seq, ok)
        assert row.price is pd.NA if price is None else _same(float(row.price), float(price))
