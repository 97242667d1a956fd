"""Loads that stop and start again, tables held as folders, and values at the edge of their range."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import json
import math
import os

import pytest
from conftest import close, duck, norm, tables_dir
from pyspark.sql import functions as F

from graphload.functions.json_shape import field_paths, is_complete_json
from graphload.operators.aggregate import field_stats
from graphload.operators.infer import node_profile
from graphload.operators.mutate import create_neighbours
from graphload.plans import files as files_jobs
from graphload.plans import load, reload
from graphload.plans.reads import stored_graph
from graphload.session import scratch_dir
from graphload.sources import graph_store
from graphload.sources.tables import SOURCE_SCHEMAS, Tables
from graphload.streaming import jobs as streams
from graphload.streaming.batches import BatchLog


def nested_in_python(folder: str) -> list[tuple]:
    con = duck(folder)
    items = collections.defaultdict(list)
    for i, invoice, price, quantity in con.execute("SELECT id, invoice_id, price, quantity FROM invoice_items").fetchall():
        items[invoice].append((i, norm(price), norm(quantity)))
    return sorted(
        (i, str(day) if day else None, pos, tuple(sorted(items[i], key=lambda x: x[0])))
        for i, day, pos in con.execute("SELECT id, issue_date, pos FROM invoices").fetchall() if i is not None and items[i])


@pytest.mark.parametrize("job", [load.extract_invoices, load.jdbc_extract])
def test_extract_nests_items_under_their_invoice(spark, job):
    got = []
    for r in job(spark, tables_dir("sf0.001")).collect():
        nodes = [e["node"] for e in r["items"]["create"]]
        assert all(n["invoiceId"] == str(r["id"]) for n in nodes)
        got.append((int(r["id"]), r[1] and str(r[1]), r["pos"], tuple((int(n["itemId"]), norm(n["price"]), norm(n["quantity"])) for n in nodes)))
    expected = nested_in_python(tables_dir("sf0.001"))
    assert len(got) == len(expected)
    assert all(close(a, b) for a, b in zip(sorted(got), expected))


@pytest.mark.parametrize("table, job", [
    ("invoice_payloads", streams.stream_payload_load), ("invoice_upserts", streams.stream_upserts),
    ("item_changes", streams.stream_item_changes)])
def test_stream_reads_a_table_held_as_a_folder(spark, tmp_path, table, job):
    source = tables_dir("sf0.001")
    for name in ("invoices", "invoice_items", "belongs_to"):
        os.symlink(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(job(spark, str(tmp_path))) == rows(job(spark, source))


def test_restart_keeps_finished_tables_and_success_is_final(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    root = scratch_dir(spark, "restart-test")
    with pytest.raises(graph_store.StopRequested):
        load.run_load(spark, t.invoices, t.invoice_items, root, stop_after="Invoice")
    load.run_load(spark, t.invoices, t.invoice_items, root)
    local = root.removeprefix("file:")
    listing = lambda: sorted(glob.glob(f"{local}/**", recursive=True))
    before = listing()
    for name in ("Invoice", "InvoiceItem", "BELONGS_TO", "_checked", "_quarantine"):
        assert len(glob.glob(f"{local}/{name}/attempt-*")) == 1, name
    load.run_load(spark, t.invoices, t.invoice_items, root)
    assert listing() == before


def test_half_written_pointer_does_not_block_publishing(spark):
    root = scratch_dir(spark, "pointer-test")
    os.makedirs(f"{root.removeprefix('file:')}/_published-0123456789ab/_temporary")
    graph_store.write_pointer(spark, f"{root}/_published", {"Invoice": ["a"]})
    assert graph_store.read_pointer(spark, f"{root}/_published") == {"Invoice": ["a"]}


def test_json_walk_reaches_any_depth_and_keeps_dotted_keys(spark):
    deep: dict | int = 1
    for i in reversed(range(70)):
        deep = {f"k{i}": deep}
    bodies = [(1, json.dumps(deep)), (2, '{"a.b": [{"c": null}]}'), (3, '{"a": 1}] trailing'), (4, "{"), (5, None)]
    df = spark.createDataFrame(bodies, "id int, body string")
    assert {r["id"] for r in df.where(is_complete_json("body")).collect()} == {1, 2}
    found = field_paths(df, "body", ["id"]).collect()
    assert len([r for r in found if r["id"] == 1]) == 70
    assert sorted(tuple(r["keys"]) for r in found if r["id"] == 2) == [("a.b",), ("a.b", "c")]


def test_sums_hold_very_large_and_very_small_prices(spark):
    for price in (1e25, 1e-20):
        row = field_stats(spark.createDataFrame([(price,), (price,), (None,), (math.nan,)], "price double"), ["price"]).first()
        assert math.isclose(row["sum"], 2 * price) and math.isclose(row["average"], price)


def test_stored_copies_of_an_invoice_do_not_multiply_an_append(spark):
    lines = spark.createDataFrame([("f", 2, 5, None, "P01")], "file string, line long, id long, issue_date date, pos string")
    items = spark.createDataFrame([("f", 2, 5, 9, 1.0, 1.0)], "file string, line long, invoice_id long, id long, price double, quantity double")
    stored = spark.createDataFrame([("5",)] * 4, "id string")
    assert reload.snapshot_invoices(lines, items, stored).count() == 1


def test_requests_that_arrive_late_are_judged_in_send_order(spark, tmp_path):
    # Made-up requests: the one sent first comes in the second file.
    body = lambda pos, **more: json.dumps({"id": "90", "pos": pos, "items": {"create": [
        {"node": {"itemId": "1", "invoiceId": "90", "price": 1, "quantity": 2}}]}} | more)
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    stored = spark.createDataFrame([("7",)], "id string")
    schema = "payload_id long, sent_at timestamp, body string"
    day = lambda d: dt.datetime(2025, 1, d)
    arrivals = [
        [(1, day(3), body("late")), (3, day(1), body({"x": 1})), (4, day(1), body("P", id={"x": 1})), (5, day(4), body("P", id="7"))],
        [(2, day(2), body("early"))],
    ]
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(source / f"invoice_payloads_{n}.parquet"))
        stream = streams.read_stream(spark, str(source), "invoice_payloads")
        got = {r[0]: r[1] for r in streams.load_payloads_stream(spark, stream, stored, out).collect()}
    assert got == {1: "duplicate", 2: "loaded", 3: "rejected", 4: "rejected", 5: "rejected"}
    loaded = streams.loaded_graph(BatchLog(spark, f"{out}/batches"), stored)
    assert [(r["id"], r["pos"]) for r in loaded.invoices.collect()] == [("90", "early")]
    assert loaded.items.count() == loaded.belongs_to.count() == 1


def test_real_csv_files_seed_the_source_tables(spark, tmp_path):
    # Made-up files; the second invoice file has a date that does not exist.
    files = {
        "invoices/a.csv": "no,date,pos\n1,2024-01-10,P01\n2,,\n", "invoices/b.csv": "no,date,pos\n3,2024-02-30,P02\n",
        "items/c.csv": "no,id,quantity,price\n1,10,2.5,4\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    out = str(tmp_path / "out")
    report = files_jobs.load_csv_files(spark, str(tmp_path / "invoices"), str(tmp_path / "items"), out)
    got = {(os.path.basename(r["file"]), r["target"], r["accepted"], r["lines"]) for r in report.collect()}
    assert got == {("a.csv", "invoices", True, 2), ("b.csv", "invoices", False, 1), ("c.csv", "invoice_items", True, 1)}
    assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/invoices").select("id", "pos").collect()) == [(1, "P01"), (2, None)]
    assert [norm(r) for r in spark.read.parquet(f"{out}/invoice_items").collect()] == [(10, 1, 2.5, 4.0)]


def test_inference_reports_undeclared_properties_and_stored_labels(spark):
    g = stored_graph(spark, tables_dir("sf0.001"))
    odd = g.invoices.withColumn("currency", F.lit("EUR")).withColumn("_labels", F.array(F.lit("Invoice"), F.lit("Draft")))
    got = {(r["entity"], r["property"]) for r in node_profile(g.with_nodes("Invoice", odd)).collect()}
    assert ("Draft:Invoice", "currency") in got and ("InvoiceItem:PGInvoice", "price") in got


def test_an_update_can_create_items_under_matching_invoices(spark):
    g = stored_graph(spark, tables_dir("sf0.001"))
    hit, other = [g.invoices.where(c).first()["id"] for c in ("pos = 'P01'", "pos <> 'P01'")]
    new = spark.createDataFrame(
        [("new-1", hit, 1.0, 2.0, None), ("new-2", other, 1.0, 2.0, None)],
        "itemId string, invoiceId string, price double, quantity double, date date")
    changed = create_neighbours(g.relation("BELONGS_TO"), F.col("pos") == "P01", new, "invoiceId")
    assert [r["itemId"] for r in changed.items.where("itemId LIKE 'new%'").collect()] == ["new-1"]
    assert [(r["src"], r["dst"]) for r in changed.belongs_to.where("src LIKE 'new%'").collect()] == [("new-1", hit)]


def test_late_upserts_never_overwrite_newer_ones(spark, tmp_path):
    # Made-up requests: the second batch brings an older request for one key and a newer one for the other.
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    invoices = spark.createDataFrame([("1", None, "P01"), ("3", None, "P03")], "id string, issued date, pos string")
    batches = [[("1", None, "new", 9, None), ("2", None, "old", 1, None), (None, None, "none", 5, None)],
               [("1", None, "late", 4, None), ("2", None, None, 2, None)]]
    for n, rows in enumerate(batches):
        df = spark.createDataFrame(rows, SOURCE_SCHEMAS["invoice_upserts"])
        df.coalesce(1).write.parquet(str(source / f"invoice_upserts_{n}.parquet"))
        stream = streams.read_stream(spark, str(source), "invoice_upserts")
        got = {r["id"]: (r["pos"], r["created"]) for r in streams.upsert_stream(spark, stream, invoices, out).collect()}
    assert got == {"1": ("new", False), "2": (None, True), "3": ("P03", False)}
    assert BatchLog(spark, f"{out}/batches").read("rejected", SOURCE_SCHEMAS["invoice_upserts"]).count() == 1
