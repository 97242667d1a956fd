"""Daily reload of a full snapshot into a graph that already holds invoices.

The snapshot is the dropped invoice and item files: each typed invoice line
is one invoice holding the typed item lines that name its id.  Invoices
without items drop out and validation is the load's (null or NaN price, null
quantity reject the whole invoice).  A conflict is an accepted snapshot
invoice whose id is already in the graph or appears on more than one
snapshot line.  Policies:

* error:  any conflict leaves the graph unchanged and writes nothing;
* append: every accepted snapshot invoice is added, duplicate ids kept;
* skip:   only accepted invoices without conflict are added, so a retry
          of the same snapshot adds nothing more.

Added invoices, items and edges are written as new folders that extend the
stored graph's published folders; the stored tables are never copied.

`reload_changes` instead makes the graph equal to the snapshot, but writes
only invoices whose content differs from what the graph holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.parse import id_text
from graphload.model import INVOICE, INVOICE_GRAPH, INVOICE_ITEM, Graph, labels_literal
from graphload.operators import mutate
from graphload.operators.build import LOADED_EDGES, item_violations, load_tables, validate_extract
from graphload.plans.changes import replay_changes
from graphload.plans.load import enforce, quarantine_rows, run_load
from graphload.session import scratch_dir
from graphload.sources import graph_layers, graph_store
from graphload.sources.dropped_files import load_invoice_lines, load_item_lines
from graphload.sources.tables import Tables

POLICIES = ("error", "append", "skip")


class ConflictError(RuntimeError):
    """Raised by the `error` policy when the snapshot conflicts with the graph."""


def snapshot_invoices(invoice_lines: DataFrame, item_lines: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Per snapshot invoice line with items: its key, fields, item count, accepted, conflict.

    `stored_ids` holds the graph's invoice ids as text (`id`).
    """
    inv = invoice_lines.select(
        F.concat_ws(":", "file", F.col("line").cast("string")).alias("_line"),
        F.col("id").alias("_id"), "issue_date", "pos",
    )
    items = item_violations(item_lines).select(F.col("invoice_id").alias("_id"), "_violations")
    per_id = items.groupBy("_id").agg(F.count("*").alias("items"), F.sum("_violations").alias("violations"))
    lines_per_id = inv.groupBy("_id").agg(F.count("*").alias("_lines"))
    held = inv.join(per_id, "_id").join(lines_per_id, "_id")
    stored = stored_ids.select(F.col("id").alias("_text"), F.lit(True).alias("_stored")).distinct()
    held = held.withColumn("_text", id_text("_id")).join(stored, "_text", "left")
    accepted = F.col("violations") == 0
    conflict = accepted & (F.col("_stored").isNotNull() | (F.col("_lines") > 1))
    return held.select("_line", "_id", "issue_date", "pos", "items", accepted.alias("accepted"),
                       conflict.alias("conflict"))


def snapshot_graph(snapshot: DataFrame, item_lines: DataFrame, batch: str) -> Graph:
    """Nodes and edges of the chosen snapshot invoices.  Node surrogates carry the batch and
    source line, so duplicate ids from an append stay distinct nodes."""
    inv_nid = F.concat_ws("/", F.lit(batch), F.col("_line"))
    invoices = snapshot.select(
        inv_nid.alias("_nid"), labels_literal(INVOICE).alias("_labels"), id_text("_id").alias("id"),
        F.col("issue_date").alias("issued"), "pos",
    )
    items = item_lines.select(
        F.concat_ws(":", "file", F.col("line").cast("string")).alias("_item_line"),
        F.col("invoice_id").alias("_id"), "id", "price", "quantity",
    )
    held = snapshot.select("_line", "_id", inv_nid.alias("_inv_nid")).join(items, "_id")
    item_nid = F.concat_ws("/", F.col("_inv_nid"), F.col("_item_line"))
    item_nodes = held.select(
        item_nid.alias("_nid"), labels_literal(INVOICE_ITEM).alias("_labels"), id_text("id").alias("itemId"),
        id_text("_id").alias("invoiceId"), "price", F.col("quantity").cast("double").alias("quantity"),
        F.lit(None).cast("double").alias("total"),
    )
    edges = held.select(item_nid.alias("src"), F.col("_inv_nid").alias("dst"), F.lit(None).cast("date").alias("date"))
    return Graph(INVOICE_GRAPH, {"Invoice": invoices, "InvoiceItem": item_nodes}, {"BELONGS_TO": edges})


def reload(spark: SparkSession, graph_root: str, invoice_lines: DataFrame, item_lines: DataFrame,
           policy: str, out_root: str, judged: DataFrame | None = None) -> dict[str, list[str]]:
    """Reload a snapshot into the published graph at `graph_root` under a policy.

    Writes the extended graph under `out_root` and returns its folders; the
    `error` policy raises `ConflictError` and writes nothing on a conflict.
    `judged` may pass the snapshot's `snapshot_invoices` against this graph,
    when it is already computed.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    base = graph_store.published_folders(spark, graph_root)
    if judged is None:
        stored_ids = spark.read.parquet(*base["Invoice"]).select("id")
        judged = snapshot_invoices(invoice_lines, item_lines, stored_ids)
    snap = judged.where("accepted")
    if policy == "error" and not snap.where("conflict").isEmpty():
        raise ConflictError("snapshot invoices conflict with the graph; nothing was written")
    if policy == "skip":
        snap = snap.where(~F.col("conflict"))
    batch = out_root.rstrip("/").rsplit("/", 1)[-1]
    return graph_store.write_graph(snapshot_graph(snap, item_lines, batch), out_root, base=base)


def reload_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored invoices as a graph, then reload the dropped-file snapshot into it under
    each policy; one row per policy with the resulting counts and the conflicts."""
    t = Tables(spark, tables_dir)
    graph_root = scratch_dir(spark, "reload-base")
    run_load(spark, t.invoices, t.invoice_items, graph_root)
    # The typed snapshot and its verdicts feed every policy: checkpoint them once.
    inv_lines = load_invoice_lines(t.invoice_csv)[0].checkpoint(eager=True)
    item_lines = load_item_lines(t.item_csv)[0].checkpoint(eager=True)
    stored_ids = spark.read.parquet(*graph_store.published_folders(spark, graph_root)["Invoice"]).select("id")
    judged = snapshot_invoices(inv_lines, item_lines, stored_ids).checkpoint(eager=True)
    conflicts = judged.where("accepted").agg(F.count_if("conflict").alias("conflicts"))
    # The stored graph's counts are shared by every policy; each policy adds its own folders.
    base = graph_store.published_folders(spark, graph_root)
    tables = (("Invoice", "invoices"), ("InvoiceItem", "items"), ("BELONGS_TO", "edges"))
    base_counts = _counts(spark, {name: base[name] for name, _ in tables}, tables)
    rows = []
    for policy in POLICIES:
        out = scratch_dir(spark, f"reload-{policy}")
        try:
            folders = reload(spark, graph_root, inv_lines, item_lines, policy, out, judged=judged)
        except ConflictError:
            folders = base
        added = {name: [f for f in folders[name] if f not in base[name]] for name, _ in tables}
        delta = _counts(spark, added, tables)
        row = base_counts.alias("b").crossJoin(delta.alias("d")).crossJoin(conflicts).select(
            F.lit(policy).alias("policy"),
            *[(F.col(f"b.{col}") + F.col(f"d.{col}")).alias(col) for _, col in tables],
            "conflicts",
        )
        rows.append(row)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _reload_sql() -> str:
    from graphload.plans.files import _INVOICE_LINES, _item_lines_sql

    return "WITH" + _INVOICE_LINES + "," + _item_lines_sql("quantity", "price") + """
, inv_ok AS (SELECT * FROM it WHERE file NOT IN (SELECT file FROM it WHERE bad)),
items_ok AS (SELECT * FROM mt WHERE file NOT IN (SELECT file FROM mt WHERE bad)),
per_id AS (
    SELECT invoice_id AS id, count(*) AS n,
           count(*) FILTER (WHERE price IS NULL OR isnan(price)) + count(*) FILTER (WHERE quantity IS NULL) AS v
    FROM items_ok WHERE invoice_id IS NOT NULL GROUP BY 1
),
lines AS (SELECT id, count(*) AS k FROM inv_ok GROUP BY id),
g AS (
    SELECT i.id, count(*) AS n,
           count(*) FILTER (WHERE ii.price IS NULL OR isnan(ii.price)) + count(*) FILTER (WHERE ii.quantity IS NULL) AS v
    FROM invoices i JOIN invoice_items ii ON i.id = ii.invoice_id GROUP BY i.id
),
base AS (SELECT count(*) AS inv, COALESCE(sum(n), 0) AS items FROM g WHERE v = 0),
acc AS (
    SELECT inv_ok.id, per_id.n, (inv_ok.id IN (SELECT id FROM g WHERE v = 0) OR lines.k > 1) AS conflict
    FROM inv_ok JOIN per_id ON per_id.id = inv_ok.id JOIN lines ON lines.id = inv_ok.id
    WHERE per_id.v = 0
),
s AS (
    SELECT count(*) AS all_inv, COALESCE(sum(n), 0) AS all_items,
           count(*) FILTER (WHERE NOT conflict) AS ok_inv, COALESCE(sum(n) FILTER (WHERE NOT conflict), 0) AS ok_items,
           count(*) FILTER (WHERE conflict) AS conflicts
    FROM acc
)
SELECT 'error' AS policy,
       CAST(base.inv + CASE WHEN conflicts > 0 THEN 0 ELSE all_inv END AS BIGINT) AS invoices,
       CAST(base.items + CASE WHEN conflicts > 0 THEN 0 ELSE all_items END AS BIGINT) AS items,
       CAST(base.items + CASE WHEN conflicts > 0 THEN 0 ELSE all_items END AS BIGINT) AS edges,
       conflicts
FROM base, s
UNION ALL
SELECT 'append', CAST(base.inv + all_inv AS BIGINT), CAST(base.items + all_items AS BIGINT),
       CAST(base.items + all_items AS BIGINT), conflicts FROM base, s
UNION ALL
SELECT 'skip', CAST(base.inv + ok_inv AS BIGINT), CAST(base.items + ok_items AS BIGINT),
       CAST(base.items + ok_items AS BIGINT), conflicts FROM base, s
"""


# Per policy: graph counts after reloading the dropped-file snapshot, and the conflicts.
RELOAD_COUNTS_SQL = _reload_sql()


def _counts(spark: SparkSession, folders: dict[str, list[str]], tables) -> DataFrame:
    """One row: the row count of each table over its folders (0 when it has none)."""
    parts = []
    for name, col in tables:
        paths = folders.get(name, [])
        if paths:
            parts.append(spark.read.parquet(*paths).agg(F.count("*").alias(col)))
        else:
            parts.append(spark.range(1).select(F.lit(0).cast("bigint").alias(col)))
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


# ---------------------------------------------------------------------------
# Reload of what changed


def digests(graph: Graph) -> DataFrame:
    """(id, digest) per invoice of a loaded graph: its fields and, in any order, its items' ids, prices and
    quantities.  Items are summed up as hashes, so a hot invoice costs one partial row per task."""
    summed = lambda seed: F.sum(F.xxhash64(F.lit(seed), "itemId", "price", "quantity").cast("decimal(38,0)"))
    per = graph.items.groupBy(F.col("invoiceId").alias("id")).agg(F.count("*").alias("items"), summed(1).alias("a"), summed(2).alias("b"))
    content = F.to_json(F.struct("issued", "pos", "items", "a", "b"))
    return graph.invoices.join(per, "id").select("id", F.unhex(F.md5(content)).alias("digest"))


def stored_digests(spark: SparkSession, layers: list[str]) -> DataFrame:
    """The digests of a graph kept as layers.  Each layer keeps its own; a base without any gets them once."""
    each = []
    for layer in layers:
        folder = f"{layer}/_digest"
        done = graph_store.committed_attempt(spark, folder) or graph_store.write_attempt(digests(graph_store.read_graph(spark, layer)), folder)
        each.append(spark.read.schema("id string, digest binary").parquet(done))
    return graph_layers.latest(each, "id", graph_layers.decided(spark, layers[1:], 1) if len(layers) > 1 else None)


def reload_changes(spark: SparkSession, layers: list[str], invoices: DataFrame, invoice_items: DataFrame, out: str) -> DataFrame:
    """Make the graph kept as `layers` equal to what a full load of the snapshot would write, as one more
    layer at `out` that holds only changed and new invoices; publish the new list of layers there.

    Rejected invoices are set aside, and leave the graph if it held them.  Returns one row per invoice that
    differs: id, status (created, changed or removed), and issued, pos and items as they are now.
    """
    checked = spark.read.parquet(graph_store.write_attempt(validate_extract(invoices, invoice_items), f"{out}/_checked"))
    accepted, rejected = enforce(checked, "quarantine")
    graph_store.write_attempt(quarantine_rows(rejected, invoice_items), f"{out}/_quarantine")
    new = digests(load_tables(accepted, invoice_items)).withColumnRenamed("digest", "new")
    status = F.when(F.col("digest").isNull(), "created").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = stored_digests(spark, layers).join(new, "id", "full_outer").where(~F.col("digest").eqNullSafe(F.col("new")))
    changes = spark.read.parquet(graph_store.write_attempt(differing.select("id", status.alias("status"), "new"), f"{out}/_changes"))

    written = accepted.withColumn("_id", id_text("id")).join(changes.select(F.col("id").alias("_id")), "_id", "left_semi")
    graph_store.write_attempt(changes.where("new IS NOT NULL").select("id", F.col("new").alias("digest")), f"{out}/_digest")
    graph_layers.write_layer(load_tables(written, invoice_items), changes, out, LOADED_EDGES)
    graph_layers.publish(spark, [*layers, out], f"{out}/_layers")
    now = written.select(F.col("_id").alias("id"), F.col("issue_date").alias("issued"), "pos", "items")
    return changes.join(now, "id", "left").select("id", "status", "issued", "pos", F.coalesce("items", F.lit(0)).alias("items"))


def corrected_snapshot(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The source tables as the upsert requests and the item change log leave them, written to `out`: the
    same invoices with their new fields, and the remaining items with their new prices and quantities."""
    stored, changed, _ = replay_changes(spark, tables_dir)
    requests = Tables(spark, tables_dir).invoice_upserts.where("id IS NOT NULL").dropDuplicates()
    upserted = mutate.upsert_nodes(stored.invoices, requests, "id", "seq", ["issued", "pos"]).where("NOT _created")
    upserted.select(F.col("id").cast("bigint").alias("id"), F.col("issued").alias("issue_date"), "pos").write.parquet(f"{out}/invoices")
    changed.items.select(
        F.col("_nid").cast("bigint").alias("id"), F.col("invoiceId").cast("bigint").alias("invoice_id"), "price", "quantity",
    ).write.parquet(f"{out}/invoice_items")
    return spark.read.parquet(f"{out}/invoices"), spark.read.parquet(f"{out}/invoice_items")


def incremental_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the source tables, then reload them as later requests have corrected them."""
    t = Tables(spark, tables_dir)
    root = scratch_dir(spark, "incremental-reload")
    run_load(spark, t.invoices, t.invoice_items, f"{root}/base")
    return reload_changes(spark, [f"{root}/base"], *corrected_snapshot(spark, tables_dir, f"{root}/snapshot"), f"{root}/changes")
