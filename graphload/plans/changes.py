"""Change jobs over the stored graph: updates, links, deletes, creates, upserts, replay.

Jobs that change the graph write the changed tables to a new folder (never
over their input) and return a report read from what they computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.logic import is_true, num
from graphload.functions.parse import id_text
from graphload.model import INVOICE, INVOICE_GRAPH, INVOICE_ITEM, Graph, labels_literal
from graphload.operators import changelog, mutate
from graphload.plans.files import _item_lines_sql
from graphload.plans.graph_sql import with_graph
from graphload.plans.reads import stored_graph
from graphload.session import checkpoint_root, scratch_dir
from graphload.sources import graph_store
from graphload.sources.dropped_files import load_item_lines
from graphload.sources.tables import Tables


def _write(graph, name: str) -> dict[str, list[str]]:
    spark = next(iter(graph.nodes.values())).sparkSession
    return graph_store.write_graph(graph, scratch_dir(spark, name))


def _edge_report(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("itemId"), F.col("dst").alias("id"), "date")


def _request_links(t: Tables, op: str) -> DataFrame:
    """Change requests of one exact op, as item and invoice `_nid` text."""
    return t.item_changes.where(F.col("op") == op).select(
        "item_id", "invoice_id", "edge_date", "seq", id_text("item_id").alias("src"), id_text("invoice_id").alias("dst")
    )


# ---------------------------------------------------------------------------
# Field updates


def update_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices issued before 2024-02-01 get pos P99; invoices with empty pos lose issued."""
    inv = stored_graph(spark, tables_dir, with_edges=False).invoices
    updated = mutate.set_fields(inv, [
        (F.col("issued") < F.lit(dt.date(2024, 2, 1)), {"pos": F.lit("P99")}),
        (F.col("pos") == "", {"issued": F.lit(None).cast("date")}),
    ])
    return updated.select("id", "issued", "pos", F.col("_changed").alias("changed"))


INVOICE_FIELD_UPDATES_SQL = with_graph("""
SELECT id,
       CASE WHEN pos = '' THEN NULL ELSE issued END AS issued,
       CASE WHEN issued < DATE '2024-02-01' THEN 'P99' ELSE pos END AS pos,
       COALESCE(issued < DATE '2024-02-01' AND pos IS DISTINCT FROM 'P99', false)
         OR COALESCE(pos = '' AND issued IS NOT NULL, false) AS changed
FROM inv
""")


def update_math(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with quantity above 5 get price times 1.1; items with quantity 0 get price / 0."""
    items = stored_graph(spark, tables_dir, with_edges=False).items
    mul = mutate.arithmetic_update(items, F.col("quantity") > 5, "price", "multiply", F.lit(1.1))
    div = mutate.arithmetic_update(items, F.col("quantity") == 0, "price", "divide", F.lit(0.0))
    cols = ["itemId", "price", F.col("_status").alias("status")]
    return mul.select(F.lit("multiply").alias("test"), *cols).unionByName(
        div.select(F.lit("divide").alias("test"), *cols)
    )


ITEM_PRICE_ARITHMETIC_SQL = with_graph("""
SELECT 'multiply' AS test, itemId,
       CASE WHEN price IS NULL OR isnan(price) THEN price ELSE price * 1.1 END AS price,
       CASE WHEN price IS NULL OR isnan(price) THEN 'rejected' ELSE 'updated' END AS status
FROM it WHERE quantity > 5
UNION ALL
SELECT 'divide', itemId, price, 'rejected' FROM it WHERE quantity = 0
""")


def update_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of P05 invoices get date 2025-06-30; their items get total = price * quantity."""
    g = stored_graph(spark, tables_dir)
    pred = F.col("pos") == "P05"
    changed = mutate.update_neighbours(
        g.relation("BELONGS_TO"), pred, {"date": F.lit(dt.date(2025, 6, 30))}, {"total": F.col("price") * F.col("quantity")}
    )
    targets = changed.invoices.where(is_true(pred)).select(F.col("_nid").alias("dst"))
    edges = changed.belongs_to.join(targets, "dst", "left_semi")
    items = changed.items.select(F.col("_nid").alias("src"), "itemId", "total")
    return edges.join(items, "src").select("itemId", F.col("dst").alias("id"), "date", "total")


NESTED_UPDATE_SQL = with_graph("""
SELECT e.src AS itemId, e.dst AS id, DATE '2025-06-30' AS date, it.price * it.quantity AS total
FROM e JOIN inv ON inv.id = e.dst JOIN it ON it.itemId = e.src
WHERE inv.pos = 'P05'
""")


# ---------------------------------------------------------------------------
# Links


def _valid_links(g, t: Tables, op: str) -> DataFrame:
    req = _request_links(t, op).where(F.col("invoice_id").isNotNull())
    req = req.join(g.items.select(F.col("_nid").alias("src")), "src", "left_semi")
    return req.join(g.invoices.select(F.col("_nid").alias("dst")), "dst", "left_semi")


def connect_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply `connect` requests: per (item, invoice) the latest request replaces the pair's edges."""
    g, t = stored_graph(spark, tables_dir), Tables(spark, tables_dir)
    latest = mutate.latest_per(_valid_links(g, t, "connect"), ["src", "dst"], "seq", ["edge_date"])
    edges = mutate.connect(g.belongs_to, latest.withColumnRenamed("edge_date", "date"))
    return _edge_report(edges)


CONNECTED_EDGES_SQL = with_graph("""
, req AS (
    SELECT CAST(item_id AS VARCHAR) AS src, CAST(invoice_id AS VARCHAR) AS dst, max_by({'v': edge_date}, seq).v AS date
    FROM item_changes
    WHERE op = 'connect' AND invoice_id IS NOT NULL
      AND CAST(item_id AS VARCHAR) IN (SELECT itemId FROM it) AND CAST(invoice_id AS VARCHAR) IN (SELECT id FROM inv)
    GROUP BY 1, 2
)
SELECT src AS itemId, dst AS id, date FROM e WHERE (src, dst) NOT IN (SELECT (src, dst) FROM req)
UNION ALL SELECT src, dst, date FROM req
""")


def disconnect_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply `disconnect` requests: every edge between the item and the invoice is removed."""
    g, t = stored_graph(spark, tables_dir), Tables(spark, tables_dir)
    req = _request_links(t, "disconnect").where(F.col("invoice_id").isNotNull())
    return _edge_report(mutate.disconnect(g.belongs_to, req))


DISCONNECTED_EDGES_SQL = with_graph("""
SELECT src AS itemId, dst AS id, date FROM e
WHERE (src, dst) NOT IN (
    SELECT (CAST(item_id AS VARCHAR), CAST(invoice_id AS VARCHAR)) FROM item_changes
    WHERE op = 'disconnect' AND invoice_id IS NOT NULL
)
""")


def connect_or_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link items by `connect` requests, creating each missing invoice once; report created ones."""
    g, t = stored_graph(spark, tables_dir), Tables(spark, tables_dir)
    req = _request_links(t, "connect").where(F.col("invoice_id").isNotNull())
    req = req.join(g.items.select(F.col("_nid").alias("src")), "src", "left_semi")
    created = mutate.new_nodes(
        INVOICE, req.select(F.col("dst").alias("id")).join(g.invoices.select(F.col("_nid").alias("id")), "id", "left_anti")
    )
    graph = g.with_nodes("Invoice", g.invoices.unionByName(created))
    latest = mutate.latest_per(req, ["src", "dst"], "seq", ["edge_date"]).withColumnRenamed("edge_date", "date")
    edges = mutate.connect(graph.belongs_to, latest)
    graph = graph.with_edges("BELONGS_TO", edges)
    per_new = edges.join(created.select(F.col("_nid").alias("dst")), "dst", "left_semi").groupBy("dst").agg(
        F.count_distinct("src").alias("edges")
    )
    return created.select(F.col("_nid").alias("dst"), "id").join(per_new, "dst", "left").select(
        "id", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")
    )


CREATED_INVOICES_SQL = with_graph("""
SELECT CAST(invoice_id AS VARCHAR) AS id, count(DISTINCT item_id) AS edges
FROM item_changes
WHERE op = 'connect' AND invoice_id IS NOT NULL
  AND CAST(item_id AS VARCHAR) IN (SELECT itemId FROM it) AND CAST(invoice_id AS VARCHAR) NOT IN (SELECT id FROM inv)
GROUP BY 1
""")


def move_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move items to the invoice of their latest valid `connect`: drop all links, add one."""
    g, t = stored_graph(spark, tables_dir), Tables(spark, tables_dir)
    moves = mutate.latest_per(_valid_links(g, t, "connect"), ["src"], "seq", ["dst", "edge_date"])
    before = g.belongs_to.groupBy("src").agg(F.count("*").alias("removed"))
    edges = g.belongs_to.join(moves.select("src"), "src", "left_anti").unionByName(
        moves.select("src", "dst", F.col("edge_date").alias("date"))
    )
    _write(g.with_edges("BELONGS_TO", edges), "move")
    return moves.join(before, "src", "left").select(
        F.col("src").alias("itemId"), F.col("dst").alias("id"), F.col("edge_date").alias("date"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
    )


MOVED_ITEMS_SQL = with_graph("""
, mv AS (
    SELECT CAST(item_id AS VARCHAR) AS src, max_by({'v': CAST(invoice_id AS VARCHAR)}, seq).v AS dst,
           max_by({'v': edge_date}, seq).v AS date
    FROM item_changes
    WHERE op = 'connect' AND invoice_id IS NOT NULL
      AND CAST(item_id AS VARCHAR) IN (SELECT itemId FROM it) AND CAST(invoice_id AS VARCHAR) IN (SELECT id FROM inv)
    GROUP BY 1
)
SELECT mv.src AS itemId, mv.dst AS id, mv.date, (SELECT count(*) FROM e WHERE e.src = mv.src) AS removed FROM mv
""")


# ---------------------------------------------------------------------------
# Deletes


def delete_detach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete invoices issued before 2024-01-15 and their edges; report counts and orphans."""
    g = stored_graph(spark, tables_dir)
    doomed = g.invoices.where(is_true(F.col("issued") < F.lit(dt.date(2024, 1, 15)))).select("_nid")
    new_graph, removed = mutate.delete_nodes(g, {"Invoice": doomed})
    folders = _write(new_graph, "delete")
    kept_edges = spark.read.parquet(*folders["BELONGS_TO"])
    had = g.belongs_to.select("src").distinct()
    orphans = had.join(kept_edges.select("src").distinct(), "src", "left_anti")
    return (
        removed["Invoice"].agg(F.count("*").alias("invoices_deleted"))
        .crossJoin(removed["BELONGS_TO"].agg(F.count("*").alias("edges_deleted")))
        .crossJoin(orphans.agg(F.count("*").alias("orphaned_items")))
    )


DETACH_DELETE_COUNTS_SQL = with_graph("""
, d AS (SELECT id FROM inv WHERE issued < DATE '2024-01-15')
SELECT (SELECT count(*) FROM d) AS invoices_deleted,
       (SELECT count(*) FROM e WHERE dst IN (SELECT id FROM d)) AS edges_deleted,
       (SELECT count(DISTINCT src) FROM e WHERE src NOT IN (SELECT src FROM e WHERE dst NOT IN (SELECT id FROM d)))
         AS orphaned_items
""")


def delete_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete P09 invoices and their items priced above 50, with every edge touching them."""
    g = stored_graph(spark, tables_dir)
    # Read several times below.  Matched anew each time, they would also share a task's memory with the deletions.
    checkpoint_root(spark)
    g = g.with_edges("BELONGS_TO", g.belongs_to.checkpoint())
    doomed = g.invoices.where(is_true(F.col("pos") == "P09")).select("_nid")
    linked = g.belongs_to.join(doomed.withColumnRenamed("_nid", "dst"), "dst", "left_semi").select(
        F.col("src").alias("_nid")
    )
    doomed_items = g.items.join(linked, "_nid", "left_semi").where(is_true(num("price") > 50)).select("_nid").checkpoint()
    new_graph, removed = mutate.delete_nodes(g, {"Invoice": doomed, "InvoiceItem": doomed_items})
    _write(new_graph, "delete-nested")
    return (
        removed["Invoice"].agg(F.count("*").alias("invoices_deleted"))
        .crossJoin(removed["InvoiceItem"].agg(F.count("*").alias("items_deleted")))
        .crossJoin(removed["BELONGS_TO"].agg(F.count("*").alias("edges_deleted")))
    )


NESTED_DELETE_COUNTS_SQL = with_graph("""
, d AS (SELECT id FROM inv WHERE pos = 'P09'),
di AS (SELECT itemId FROM it WHERE nprice > 50 AND itemId IN (SELECT src FROM e WHERE dst IN (SELECT id FROM d)))
SELECT (SELECT count(*) FROM d) AS invoices_deleted,
       (SELECT count(*) FROM di) AS items_deleted,
       (SELECT count(*) FROM e WHERE dst IN (SELECT id FROM d) OR src IN (SELECT itemId FROM di)) AS edges_deleted
""")


# ---------------------------------------------------------------------------
# Creates and upserts


def create_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create items from dropped item lines, linking each to its invoice and creating a
    missing invoice once; rows with a null invoice, price or quantity or a NaN price are rejected."""
    g, t = stored_graph(spark, tables_dir, with_edges=False), Tables(spark, tables_dir)
    rows, _ = load_item_lines(t.item_csv)
    # The typed lines feed the new nodes, edges and the report: checkpoint them once.
    checkpoint_root(spark)
    rows = rows.withColumn("_inv", id_text("invoice_id")).checkpoint(eager=True)
    bad = F.col("invoice_id").isNull() | F.col("price").isNull() | F.isnan("price") | F.col("quantity").isNull()
    ok, rejected = rows.where(~bad), rows.where(bad)
    missing = ok.select(F.col("_inv").alias("id")).join(g.invoices.select(F.col("_nid").alias("id")), "id", "left_anti")
    new_invoices = mutate.new_nodes(INVOICE, missing)
    new_items = ok.select(
        F.concat_ws(":", F.col("file"), F.col("line").cast("string")).alias("_nid"),
        labels_literal(INVOICE_ITEM).alias("_labels"), id_text("id").alias("itemId"), F.col("_inv").alias("invoiceId"),
        F.col("price"), F.col("quantity").cast("double").alias("quantity"), F.lit(None).cast("double").alias("total"),
    )
    new_edges = ok.select(
        F.concat_ws(":", F.col("file"), F.col("line").cast("string")).alias("src"), F.col("_inv").alias("dst"),
        F.lit(None).cast("date").alias("date"),
    )
    _write(Graph(INVOICE_GRAPH, {"Invoice": new_invoices, "InvoiceItem": new_items}, {"BELONGS_TO": new_edges}),
           "create-items")
    flagged = ok.join(new_invoices.select(F.col("_nid").alias("_inv"), F.lit(True).alias("_new")), "_inv", "left")
    created = flagged.select(
        id_text("id").alias("itemId"), F.col("_inv").alias("id"),
        F.when(F.col("_new"), "created_with_invoice").otherwise("created").alias("status"),
    )
    return created.unionByName(rejected.select(
        id_text("id").alias("itemId"), F.col("_inv").alias("id"), F.lit("rejected").alias("status")
    ))


# Per typed item line: the created item, its invoice, and created, created_with_invoice or rejected.
CREATED_ITEMS_SQL = "WITH" + _item_lines_sql("quantity", "price") + """
, rows AS (SELECT * FROM mt WHERE file NOT IN (SELECT file FROM mt WHERE bad))
SELECT CAST(id AS VARCHAR) AS itemId, CAST(invoice_id AS VARCHAR) AS id,
       CASE WHEN invoice_id IS NULL OR price IS NULL OR isnan(price) OR quantity IS NULL THEN 'rejected'
            WHEN invoice_id IN (SELECT id FROM invoices) THEN 'created'
            ELSE 'created_with_invoice' END AS status
FROM rows
"""


def upsert_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply keyed upserts to Invoice nodes; the highest seq per key wins; null keys rejected."""
    g, t = stored_graph(spark, tables_dir, with_edges=False), Tables(spark, tables_dir)
    requests = t.invoice_upserts.dropDuplicates()
    rejected = requests.where(F.col("id").isNull())
    out = scratch_dir(spark, "upsert")
    rejected.write.parquet(f"{out}/rejected")
    nodes = mutate.upsert_nodes(g.invoices, requests.where(F.col("id").isNotNull()), "id", "seq", ["issued", "pos"])
    nodes.write.parquet(f"{out}/Invoice")
    return spark.read.parquet(f"{out}/Invoice").select("id", "issued", "pos", F.col("_created").alias("created"))


UPSERTED_INVOICES_SQL = with_graph("""
, r AS (
    SELECT id, max_by({'v': issued}, seq).v AS issued, max_by({'v': pos}, seq).v AS pos
    FROM (SELECT DISTINCT * FROM invoice_upserts) WHERE id IS NOT NULL GROUP BY id
)
SELECT COALESCE(inv.id, r.id) AS id,
       CASE WHEN r.id IS NOT NULL THEN r.issued ELSE inv.issued END AS issued,
       CASE WHEN r.id IS NOT NULL THEN r.pos ELSE inv.pos END AS pos,
       inv.id IS NULL AS created
FROM inv FULL OUTER JOIN r ON inv.id = r.id
""")


# ---------------------------------------------------------------------------
# Change-log replay


def replay_changes(spark: SparkSession, tables_dir: str, changes: DataFrame | None = None, prices: bool = True):
    t = Tables(spark, tables_dir)
    g = stored_graph(spark, tables_dir)
    return g, *changelog.replay(g, changes if changes is not None else t.item_changes, prices)


def item_state(graph) -> DataFrame:
    """Per item: itemId, price, quantity and its number of edges."""
    counts = graph.belongs_to.groupBy("src").agg(F.count("*").alias("edges"))
    return graph.items.join(counts.withColumnRenamed("src", "_nid"), "_nid", "left").select(
        "itemId", "price", "quantity", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")
    )


def apply_item_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the item change log in seq order; write the new graph and the rejected changes;
    return every remaining item's price, quantity and edge count."""
    _, new_graph, judged = replay_changes(spark, tables_dir)
    out = scratch_dir(spark, "replay")
    judged.where(F.col("status") == "rejected").write.parquet(f"{out}/_rejected")
    graph_store.write_graph(new_graph, out)
    return item_state(graph_store.read_graph(spark, out))


def mutation_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes and edges created and deleted by replaying the change log (an edge is its item,
    invoice and date)."""
    before, after, _ = replay_changes(spark, tables_dir, prices=False)
    key = ["src", "dst", "date"]

    def diff(a: DataFrame, b: DataFrame) -> DataFrame:
        cond = [a[c].eqNullSafe(b[c]) for c in key]
        return a.join(b, cond, "left_anti")

    nodes_b = before.items.select("_nid").unionByName(before.invoices.select(F.concat(F.lit("i:"), "_nid").alias("_nid")))
    nodes_a = after.items.select("_nid").unionByName(after.invoices.select(F.concat(F.lit("i:"), "_nid").alias("_nid")))
    eb, ea = before.belongs_to.select(*key).distinct(), after.belongs_to.select(*key).distinct()
    return (
        nodes_a.join(nodes_b, "_nid", "left_anti").agg(F.count("*").alias("nodes_created"))
        .crossJoin(diff(ea, eb).agg(F.count("*").alias("relationships_created")))
        .crossJoin(nodes_b.join(nodes_a, "_nid", "left_anti").agg(F.count("*").alias("nodes_deleted")))
        .crossJoin(diff(eb, ea).agg(F.count("*").alias("relationships_deleted")))
    )


def superseded_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of upserts: every distinct non-null-key request that a higher sequence number for
    the same key overrode, with the winning sequence number."""
    requests = Tables(spark, tables_dir).invoice_upserts.where(F.col("id").isNotNull()).dropDuplicates()
    winners = requests.groupBy("id").agg(F.max("seq").alias("winner_seq"))
    return requests.join(winners, "id").where(F.col("seq") < F.col("winner_seq")).select("id", "seq", "winner_seq")


SUPERSEDED_UPSERTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM invoice_upserts WHERE id IS NOT NULL),
w AS (SELECT id, max(seq) AS winner_seq FROM r GROUP BY id)
SELECT r.id, r.seq, w.winner_seq FROM r JOIN w ON r.id = w.id WHERE r.seq < w.winner_seq
"""


def orphaned_items_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that remain after replaying the change log but have no edge to any invoice, as a
    cardinality check of the new graph would report them."""
    _, new_graph, _ = replay_changes(spark, tables_dir, prices=False)
    linked = new_graph.belongs_to.select(F.col("src").alias("_nid"))
    return new_graph.items.join(linked, "_nid", "left_anti").select("itemId")


def graph_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added and removed per table between the stored graph and the graph after replaying
    the change log; an item whose price or quantity changed counts as one of each."""
    before, after, _ = replay_changes(spark, tables_dir)
    return mutate.graph_diff(before, after)


def late_upsert_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert requests that arrived after a request with a higher sequence number for the same
    key had already arrived, with how many seconds later.  Such a request never changes the
    node; the report shows how late the feed runs.  Balanced when one key holds many requests."""
    from graphload.operators.scans import min_over_later

    requests = (
        Tables(spark, tables_dir).invoice_upserts.where(F.col("id").isNotNull())
        .select("id", "seq", "received_at").distinct()
    )
    scanned = min_over_later(requests, "id", "seq", "received_at", "_first_newer")
    late = scanned.where(F.col("_first_newer") < F.col("received_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("_first_newer")) / 1e6
    return late.select("id", "seq", delay.alias("delay_seconds"))


LATE_UPSERTS_SQL = """
WITH r AS (SELECT DISTINCT id, seq, received_at FROM invoice_upserts WHERE id IS NOT NULL),
m AS (
    SELECT id, seq, received_at,
           min(received_at) OVER (PARTITION BY id ORDER BY seq DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS first_newer
    FROM r
)
SELECT id, seq, (epoch_us(received_at) - epoch_us(first_newer)) / 1e6 AS delay_seconds
FROM m WHERE first_newer < received_at
"""


def rejected_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change requests the replay rejects, with the reason: unknown_op, missing_item,
    deleted_item, null_value, zero_divisor, price_not_a_number, null_invoice or
    missing_invoice."""
    _, _, judged = replay_changes(spark, tables_dir)
    return judged.where(F.col("status") == "rejected").select("change_id", "item_id", "op", "reason")


def item_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item that exists before the changes, every change request in sequence order with
    its status and the item's price and quantity after it (null once the item is deleted).
    The values after each change are forward fills per item that stay balanced when one item
    holds many changes."""
    from graphload.operators.scans import last_known

    t = Tables(spark, tables_dir)
    g = stored_graph(spark, tables_dir)
    items = g.items.select(F.col("_nid").cast("bigint").alias("item_id"), "price", "quantity")
    invoices = g.invoices.select(F.col("_nid").cast("bigint").alias("invoice_id"))
    judged, folded = changelog.judge_changes(items, invoices, t.item_changes)
    judged = judged.join(items.select("item_id"), "item_id", "left_semi")
    applied = F.col("status") == "applied"
    rows = judged.join(folded.select("item_id", "seq", F.col("price").alias("_p"), "applied"), ["item_id", "seq"], "left")
    # The starting values stand before every change, at the lowest possible position.
    starts = items.select(
        "item_id", F.lit(-(2**63)).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("string").alias("op"), F.lit(None).cast("string").alias("status"),
        F.struct(F.col("price").alias("x")).alias("_pv"), F.struct(F.col("quantity").alias("x")).alias("_qv"),
    )
    steps = rows.select(
        "item_id", "seq", "change_id", "op", "status",
        F.when(applied & F.col("op").isin(*changelog.PRICE_OPS), F.struct(F.col("_p").alias("x"))).alias("_pv"),
        F.when(applied & (F.col("op") == "set_quantity"), F.struct(F.col("value").alias("x"))).alias("_qv"),
    )
    timeline = steps.unionByName(starts)
    filled = last_known(timeline, "item_id", "seq", "_pv", "_price")
    filled = last_known(filled, "item_id", "seq", "_qv", "_qty")
    gone = F.col("_deleted_at").isNotNull() & (F.col("seq") >= F.col("_deleted_at"))
    deleted_at = judged.groupBy("item_id").agg(F.max("_deleted_at").alias("_deleted_at"))
    return (
        filled.where(F.col("change_id").isNotNull())
        .join(deleted_at, "item_id", "left")
        .select(
            id_text("item_id").alias("itemId"), "seq", "change_id", "op", "status",
            F.when(gone, None).otherwise(F.col("_price.x")).alias("price"),
            F.when(gone, None).otherwise(F.col("_qty.x")).alias("quantity"),
        )
    )
