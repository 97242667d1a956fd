"""Build graph node and edge tables.

* `graph_from_tables` views stored relational tables as a graph: one node per
  row, one edge per distinct stored edge row whose two ends exist.
* `split_nested` turns nested create records (an invoice holding
  `items.create[].node`) into node and edge tables.
* `validate_extract` finds the items that break the graph schema, so that the
  invoice, not the item, is the unit of rejection.

Node surrogates (`_nid`) are the business key text when the key is unique;
batch loads that may repeat keys prefix the batch and occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphload.functions.parse import id_text
from graphload.model import INVOICE, INVOICE_GRAPH, INVOICE_ITEM, Graph, labels_literal


def invoice_nodes_from_table(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        id_text("id").alias("_nid"),
        labels_literal(INVOICE).alias("_labels"),
        id_text("id").alias("id"),
        F.col("issue_date").alias("issued"),
        F.col("pos"),
    )


def item_nodes_from_table(invoice_items: DataFrame) -> DataFrame:
    return invoice_items.select(
        id_text("id").alias("_nid"),
        labels_literal(INVOICE_ITEM).alias("_labels"),
        id_text("id").alias("itemId"),
        id_text("invoice_id").alias("invoiceId"),
        F.col("price").cast("double").alias("price"),
        F.col("quantity").cast("double").alias("quantity"),
        F.lit(None).cast("double").alias("total"),
    )


#: Rows of one part when a table is spread: sorting and grouping them by ids as text takes about 150 MB.
PART_ROWS = 200_000


def spread(df: DataFrame, *key: str, rows: int | None = None) -> DataFrame:
    """`df` with the rows of one key together, in parts of about `PART_ROWS` rows, but in at least as many as
    `spark.sql.shuffle.partitions` says.

    Without a number, adaptive execution merges parts by their compressed size.  Ids compress so well that
    a task which sorts and groups a merged part needs over twenty times that size in memory.  Unless
    their number `rows` is given, the rows are counted, which for a stored table reads only its files' footers.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.count() if rows is None else rows
    return df.repartition(max(least, -(-rows // PART_ROWS)), *key)


def edges_from_table(belongs_to: DataFrame, invoices: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """Distinct stored edges whose item and invoice both exist, keyed by the ends' `_nid`.

    The items are matched last and repeated edges dropped after that, so rows leave spread by
    item, which keeps a hot invoice over many tasks and saves later joins on the item a shuffle.
    The items are what is spread, and the edges follow them: Spark moves a semi join below a
    repartition of its left side, which then has no effect.
    """
    edges = belongs_to.select(id_text("item_id").alias("src"), id_text("invoice_id").alias("dst"), "date")
    edges = edges.join(invoices.select(id_text("id").alias("dst")), "dst", "left_semi")
    edges = edges.join(spread(invoice_items.select(id_text("id").alias("src")), "src"), "src", "left_semi")
    return edges.select("src", "dst", "date").distinct()


def unmatched_edges_from_table(belongs_to: DataFrame) -> DataFrame:
    """Distinct stored edges, those without an item or an invoice included; spread by item."""
    edges = belongs_to.select(id_text("item_id").alias("src"), id_text("invoice_id").alias("dst"), "date")
    return spread(edges, "src").distinct()


def graph_from_tables(invoices: DataFrame, invoice_items: DataFrame, belongs_to: DataFrame | None = None, matched: bool = True) -> Graph:
    """The stored graph: Invoice and InvoiceItem nodes, BELONGS_TO edges with existing ends.

    Without `matched`, stored edges that lack an end stay.  A query that joins both ends of every edge
    drops them itself, so it need not look up each end twice.
    """
    nodes = {"Invoice": invoice_nodes_from_table(invoices), "InvoiceItem": item_nodes_from_table(invoice_items)}
    edges = {}
    if belongs_to is not None:
        edges["BELONGS_TO"] = edges_from_table(belongs_to, invoices, invoice_items) if matched else unmatched_edges_from_table(belongs_to)
    else:
        edges["BELONGS_TO"] = edges_from_item_reference(invoice_items, invoices)
    return Graph(INVOICE_GRAPH, nodes, edges)


def edges_from_item_reference(invoice_items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Edges implied by each item's invoice reference, where that invoice exists."""
    refs = invoice_items.where(F.col("invoice_id").isNotNull()).select(
        F.col("id").alias("item_id"), "invoice_id"
    )
    refs = refs.join(invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
    return refs.select(
        id_text("item_id").alias("src"), id_text("invoice_id").alias("dst"), F.lit(None).cast("date").alias("date")
    )


# ---------------------------------------------------------------------------
# Validation of extracted invoices against the node types


def item_violations(items: DataFrame, price: str = "price", quantity: str = "quantity") -> DataFrame:
    """Per item row, the number of required-field violations: null price, NaN price, null quantity."""
    p, q = F.col(price), F.col(quantity)
    bad = (
        F.when(p.isNull(), 1).otherwise(0)
        + F.when(p.isNotNull() & F.isnan(p), 1).otherwise(0)
        + F.when(q.isNull(), 1).otherwise(0)
    )
    return items.withColumn("_violations", bad)


def validate_extract(invoices: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """One row per extracted invoice (inner join): id, issue_date, pos, items, violations, accepted.

    The per-invoice violation count is a map-side-combined aggregation, so a
    hot invoice with many items costs one partial row per task, not a
    collected group.
    """
    per_invoice = (
        item_violations(invoice_items.where(F.col("invoice_id").isNotNull()))
        .groupBy("invoice_id")
        .agg(F.count("*").alias("items"), F.sum("_violations").alias("violations"))
    )
    return invoices.join(per_invoice, invoices["id"] == per_invoice["invoice_id"], "inner").select(
        invoices["id"], invoices["issue_date"], invoices["pos"], "items", "violations",
        (F.col("violations") == 0).alias("accepted"),
    )


def edges_of_items(item_nodes: DataFrame) -> DataFrame:
    """The edges of loaded items, each to the invoice that it names."""
    return item_nodes.select(F.col("_nid").alias("src"), F.col("invoiceId").alias("dst"), F.lit(None).cast("date").alias("date"))


#: The edges of a loaded graph follow from its stored items (see `write_graph`).
LOADED_EDGES = {"BELONGS_TO": ("InvoiceItem", edges_of_items)}


def load_tables(accepted: DataFrame, invoice_items: DataFrame) -> Graph:
    """Node and edge tables for accepted invoices (id, issue_date, pos) and their items.

    Items join the accepted invoice ids with a semi join; adaptive execution
    splits the hot invoice's partition or broadcasts the id list when it is
    measured small.
    """
    inv = accepted.select("id", "issue_date", "pos")
    items = invoice_items.join(
        inv.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi"
    )
    invoice_nodes = invoice_nodes_from_table(inv)
    item_nodes = item_nodes_from_table(items)
    return Graph(INVOICE_GRAPH, {"Invoice": invoice_nodes, "InvoiceItem": item_nodes}, {"BELONGS_TO": edges_of_items(item_nodes)})


# ---------------------------------------------------------------------------
# Nested create records to nodes and edges


def split_nested(records: DataFrame) -> Graph:
    """Split records `{id, issued, pos, items: {create: [{node}]}}` into nodes and edges.

    A node is known by its id.
    """
    base = records.withColumn("_inv_nid", id_text("id"))
    invoice_nodes = base.select(
        F.col("_inv_nid").alias("_nid"),
        labels_literal(INVOICE).alias("_labels"),
        F.col("id").cast("string").alias("id"),
        F.col("issued").cast("date").alias("issued"),
        F.col("pos"),
    )
    exploded = base.select(
        "_inv_nid", F.explode(F.col("items.create")).alias("_entry")
    )
    node = F.col("_entry.node")
    item_nid = node.getField("itemId")
    item_nodes = exploded.select(
        item_nid.alias("_nid"),
        labels_literal(INVOICE_ITEM).alias("_labels"),
        node.getField("itemId").cast("string").alias("itemId"),
        node.getField("invoiceId").cast("string").alias("invoiceId"),
        node.getField("price").cast("double").alias("price"),
        node.getField("quantity").cast("double").alias("quantity"),
        F.lit(None).cast("double").alias("total"),
    )
    edges = exploded.select(
        item_nid.alias("src"), F.col("_inv_nid").alias("dst"), F.lit(None).cast("date").alias("date")
    )
    return Graph(INVOICE_GRAPH, {"Invoice": invoice_nodes, "InvoiceItem": item_nodes}, {"BELONGS_TO": edges})


__all__ = [
    "graph_from_tables", "validate_extract", "load_tables", "split_nested",
    "invoice_nodes_from_table", "item_nodes_from_table", "edges_from_table",
]
