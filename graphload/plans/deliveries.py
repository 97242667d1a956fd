"""Deliveries into a graph that already holds invoices: dropped CSV files that create or replace
whole invoices, their undoing, and JSON requests that update invoices and add items to them."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.parse import id_text
from graphload.model import INVOICE, INVOICE_GRAPH, INVOICE_ITEM, Graph, labels_literal
from graphload.operators.build import LOADED_EDGES, graph_from_tables
from graphload.operators.payloads import validate
from graphload.plans.load import run_load
from graphload.session import checkpoint_root, scratch_dir
from graphload.sources import graph_layers, graph_store
from graphload.sources.dropped_files import (
    INVOICE_FILE_HEADER, ITEM_FILE_HEADER, load_invoice_lines, load_item_lines, read_csv_text,
)
from graphload.sources.tables import Tables


#: Daily deliveries written at the same time.
DELIVERIES_AT_ONCE = 4


def load_delivery(spark: SparkSession, invoice_files: str, item_files: str, graph: Graph, out_dir: str | None = None) -> DataFrame:
    """Load dropped invoice and item files into `graph`, creating new invoices and replacing
    delivered ones together with their items.

    Files are accepted or rejected whole.  An invoice is rejected, and the graph keeps what it has,
    if several accepted lines name it or one of its items lacks a price or quantity.  Writes the
    verdict on every file, the rejected invoices and the new graph; returns one row per delivered
    invoice with items: id, status, issued, pos, items written and old items removed.
    """
    out = out_dir or scratch_dir(spark, "delivery")
    checkpoint_root(spark)
    invoice_rows, invoice_verdicts = load_invoice_lines(read_csv_text(spark, invoice_files, INVOICE_FILE_HEADER).checkpoint())
    item_rows, item_verdicts = load_item_lines(read_csv_text(spark, item_files, ITEM_FILE_HEADER).checkpoint())
    invoice_verdicts.unionByName(item_verdicts).write.parquet(f"{out}/_files")
    invoice_rows, item_rows = invoice_rows.checkpoint(), item_rows.checkpoint()

    stored = graph.invoices.select(F.col("_nid").alias("_held"), F.col("id").alias("_key"))
    removed = graph.belongs_to.groupBy("dst").agg(F.count_distinct("src").alias("n"))
    judged = delivered_invoices(invoice_rows, item_rows).join(stored, F.col("id") == F.col("_key"), "left").join(
        removed, F.col("_held") == F.col("dst"), "left")
    ok = F.col("accepted")
    status = F.when(~ok, "rejected").when(F.col("_held").isNotNull(), "replaced").otherwise("created")
    judged.select(
        "id", status.alias("status"), F.when(ok, F.col("issued")).alias("issued"), F.when(ok, F.col("pos")).alias("pos"),
        F.when(ok, F.col("items")).otherwise(0).alias("items"), F.when(ok, F.coalesce("n", F.lit(0))).otherwise(0).alias("removed"),
        "lines", "lacking", "_held").write.parquet(f"{out}/_invoices")
    report = spark.read.parquet(f"{out}/_invoices")
    report.where("status = 'rejected'").select("id", "lines", "lacking").write.parquet(f"{out}/_quarantine")
    written = report.where("status <> 'rejected'")
    graph_store.write_graph(replaced(graph, written, item_rows), f"{out}/graph")
    return report.select("id", "status", "issued", "pos", "items", "removed")


def delivered_invoices(invoice_rows: DataFrame, item_rows: DataFrame) -> DataFrame:
    """One row per delivered invoice with items: id as text, issued, pos, items, lines, lacking (items
    without price or quantity) and accepted."""
    lacking = F.col("price").isNull() | F.isnan("price") | F.col("quantity").isNull()
    per_item = item_rows.where("invoice_id IS NOT NULL").groupBy("invoice_id").agg(
        F.count("*").alias("items"), F.count_if(lacking).alias("lacking"))
    delivered = invoice_rows.groupBy("id").agg(
        F.count("*").alias("lines"), F.first("issue_date").alias("issued"), F.first("pos").alias("pos"))
    return delivered.join(per_item, F.col("id") == F.col("invoice_id")).withColumns({
        "id": id_text("id"), "accepted": (F.col("lines") == 1) & (F.col("lacking") == 0)}).drop("invoice_id")


def delivered_graph(invoices: DataFrame, item_rows: DataFrame) -> Graph:
    """Nodes and edges of `invoices` (id, issued, pos) and their rows of `item_rows`.  A delivered item is
    known by its line, so it never meets a stored node's key."""
    items = item_rows.withColumns({"dst": id_text("invoice_id"), "src": F.concat_ws(":", "file", "line")}).join(
        invoices.select(F.col("id").alias("dst")), "dst", "left_semi")
    return Graph(INVOICE_GRAPH, {
        "Invoice": invoices.select(F.col("id").alias("_nid"), labels_literal(INVOICE).alias("_labels"), "id", "issued", "pos"),
        "InvoiceItem": items.select(
            F.col("src").alias("_nid"), labels_literal(INVOICE_ITEM).alias("_labels"), id_text("id").alias("itemId"), F.col("dst").alias("invoiceId"),
            "price", F.col("quantity").cast("double").alias("quantity"), F.lit(None).cast("double").alias("total")),
    }, {"BELONGS_TO": items.select("src", "dst", F.lit(None).cast("date").alias("date"))})


def replaced(graph: Graph, invoices: DataFrame, item_rows: DataFrame) -> Graph:
    """`graph` with `invoices` (id, issued, pos, _held: the node they replace, if any) and their
    rows of `item_rows` in place of the old nodes, items and edges."""
    old = invoices.select(F.col("_held").alias("dst")).where("dst IS NOT NULL")
    old_items = graph.belongs_to.join(old, "dst", "left_semi").select("src").distinct()
    new = delivered_graph(invoices, item_rows)
    return Graph(INVOICE_GRAPH, {
        "Invoice": graph.invoices.join(old.withColumnRenamed("dst", "_nid"), "_nid", "left_anti").unionByName(new.invoices),
        "InvoiceItem": graph.items.join(old_items.withColumnRenamed("src", "_nid"), "_nid", "left_anti").unionByName(new.items),
    }, {
        "BELONGS_TO": graph.belongs_to.join(old_items, "src", "left_anti").unionByName(new.belongs_to),
    })


def update_invoices_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply JSON requests to stored invoices in send order: set the fields they give and create the
    items they bring, an item id only once.

    Writes the rejected requests and the new graph; returns one row per updated invoice: its fields
    as they end up, the requests applied and the items created.
    """
    t = Tables(spark, tables_dir)
    graph = graph_from_tables(t.invoices, t.invoice_items)
    out = scratch_dir(spark, "invoice-updates")
    checkpoint_root(spark)
    held = graph.invoices.select("id", F.lit(True).alias("held"))
    requests = validate(t.invoice_payloads, update=True).join(held, "id", "left").checkpoint()
    reason = F.when(~F.col("valid"), "invalid").when(F.col("held").isNull(), "unknown_invoice")
    requests.withColumn("reason", reason).where("reason IS NOT NULL").select("payload_id", "sent_at", "body", "reason").write.parquet(f"{out}/_rejected")
    applied = requests.where("valid AND held")

    place = F.struct("sent_at", "payload_id")
    # The last request that gives a field decides it, with a null too.
    last = lambda name: F.max(F.when(F.array_contains("fields", name), F.struct(place.alias("at"), F.col(name).alias("value")))).alias(f"_{name}")
    changes = applied.groupBy("id").agg(F.count("*").alias("requests"), last("issued"), last("pos"))
    offered = applied.select("id", place.alias("at"), F.posexplode("items").alias("position", "item")).groupBy("item.itemId").agg(
        F.min_by(F.struct("id", "item"), F.struct("at", "position")).alias("first"))
    created = offered.join(graph.items.select("itemId"), "itemId", "left_anti").select("first.id", "first.item").checkpoint()
    settled = lambda name: F.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}")["value"]).otherwise(F.col(name)).alias(name)
    invoices = graph.invoices.join(changes, "id", "left").select("_nid", "_labels", "id", settled("issued"), settled("pos"), "requests").checkpoint()

    new_items = created.select(
        F.concat(F.lit("sent:"), F.col("item.itemId")).alias("_nid"), labels_literal(INVOICE_ITEM).alias("_labels"), "item.itemId",
        "item.invoiceId", "item.price", "item.quantity", F.lit(None).cast("double").alias("total"))
    new_edges = created.select(F.concat(F.lit("sent:"), F.col("item.itemId")).alias("src"), F.col("id").alias("dst"), F.lit(None).cast("date").alias("date"))
    graph_store.write_graph(Graph(
        INVOICE_GRAPH, {"Invoice": invoices.drop("requests"), "InvoiceItem": graph.items.unionByName(new_items)},
        {"BELONGS_TO": graph.belongs_to.unionByName(new_edges)}), f"{out}/graph")
    gained = created.groupBy("id").agg(F.count("*").alias("n"))
    return invoices.where("requests IS NOT NULL").join(gained, "id", "left").select(
        "id", "issued", "pos", "requests", F.coalesce("n", F.lit(0)).alias("created"))


def deliver_layer(spark: SparkSession, invoice_lines: DataFrame, item_lines: DataFrame, root: str) -> str:
    """Write one delivery of dropped lines as a layer at `root`, to be put over a graph: its accepted
    invoices with their items.  Rejected invoices are set aside."""
    checkpoint_root(spark)
    invoice_rows, item_rows = (load(lines)[0].checkpoint() for load, lines in ((load_invoice_lines, invoice_lines), (load_item_lines, item_lines)))
    delivered_invoices(invoice_rows, item_rows).write.parquet(f"{root}/_delivered")
    judged = spark.read.parquet(f"{root}/_delivered")
    judged.where("NOT accepted").select("id", "lines", "lacking").write.parquet(f"{root}/_quarantine")
    accepted = judged.where("accepted")
    return graph_layers.write_layer(delivered_graph(accepted, item_rows), accepted.select("id"), root, LOADED_EDGES)


def deliver_days(t: Tables, root: str) -> dict[dt.date, str]:
    """Write every day's delivery as a layer under `root`; the layers by day, in order.

    What a delivery accepts does not depend on the graph, so several are written at a time; their order is
    that of the layers."""
    def deliver(day: dt.date) -> str:
        lines = (df.where(F.col("day") == day).drop("day") for df in (t.daily_invoice_csv, t.daily_item_csv))
        return deliver_layer(t.spark, *lines, f"{root}/{day}")

    days = sorted(r["day"] for r in t.daily_invoice_csv.select("day").union(t.daily_item_csv.select("day")).distinct().collect())
    with ThreadPoolExecutor(DELIVERIES_AT_ONCE) as pool:
        return dict(zip(days, pool.map(deliver, days)))


def undo_delivery(spark: SparkSession, layers: list[str], undone: str, out: str) -> DataFrame:
    """Take the delivery `undone` out of a graph kept as `layers`, and write the resulting graph to `out`.

    What it replaced shows again, later deliveries stay.  Returns one row per invoice the delivery had
    created or replaced: id, status (kept, restored or removed), and issued, pos and items as they are now.
    """
    later = layers[layers.index(undone) + 1:]
    remaining = [layer for layer in layers if layer != undone]
    graph_store.write_graph(graph_layers.read_layers(spark, remaining), out)
    graph = graph_store.read_graph(spark, out)
    touched = graph_layers.decided(spark, [undone]).select("id")
    kept = graph_layers.decided(spark, later).select("id", F.lit(True).alias("kept")) if later else touched.limit(0).withColumn("kept", F.lit(True))
    now = graph.invoices.join(touched, "id", "left_semi").select("id", "issued", "pos", F.lit(True).alias("held"))
    items = graph.belongs_to.join(touched.withColumnRenamed("id", "dst"), "dst", "left_semi").groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("items"))
    status = F.when(F.col("kept"), "kept").when(F.col("held"), "restored").otherwise("removed")
    return touched.join(kept, "id", "left").join(now, "id", "left").join(items, "id", "left").select(
        "id", status.alias("status"), "issued", "pos", F.coalesce("items", F.lit(0)).alias("items"))


def delivery_rollback(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2025, 11, 7)) -> DataFrame:
    """Load all daily deliveries in order, each as a layer over the graph, then undo the one of `day`."""
    t = Tables(spark, tables_dir)
    root = scratch_dir(spark, "daily-deliveries")
    run_load(spark, t.invoices, t.invoice_items, f"{root}/base")
    layers = {None: f"{root}/base"} | deliver_days(t, root)
    if day not in layers:
        return spark.createDataFrame([], "id string, status string, issued date, pos string, items long")
    return undo_delivery(spark, list(layers.values()), layers[day], f"{root}/undone")
