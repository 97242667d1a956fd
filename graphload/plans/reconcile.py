"""Jobs that hold the loaded graph against its source: what became of every row, and item links
repaired so that each item belongs to one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.parse import id_text
from graphload.operators.build import item_violations, spread
from graphload.session import checkpoint_root, scratch_dir
from graphload.sources.tables import Tables


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point of sale and outcome of the load (loaded, rejected, no_items, no_invoice), the
    invoices and items with that outcome and the items' price times quantity.

    Every source row is counted once, so the columns add up to the source tables.
    """
    t = Tables(spark, tables_dir)
    worth = F.when(~F.isnan("price"), F.col("price") * F.col("quantity").cast("double"))
    per_invoice = item_violations(t.invoice_items).groupBy("invoice_id").agg(
        F.count("*").alias("n"), F.sum("_violations").alias("violations"), F.sum(worth).alias("worth"))
    both = t.invoices.withColumn("_invoice", F.lit(1)).join(per_invoice, F.col("id") == F.col("invoice_id"), "full_outer")
    outcome = (
        F.when(F.col("_invoice").isNull(), "no_invoice").when(F.col("n").isNull(), "no_items")
        .when(F.col("violations") > 0, "rejected").otherwise("loaded")
    )
    return both.groupBy("pos", outcome.alias("outcome")).agg(
        F.count("_invoice").alias("invoices"), F.coalesce(F.sum("n"), F.lit(0)).alias("items"),
        F.coalesce(F.sum("worth"), F.lit(0.0)).alias("amount"))


# Invoices, items and money per point of sale and outcome of the load.
SOURCE_OUTCOMES_SQL = """
WITH bad AS (SELECT DISTINCT invoice_id FROM invoice_items WHERE price IS NULL OR isnan(price) OR quantity IS NULL),
o AS (
    SELECT id, pos, CASE WHEN id NOT IN (SELECT invoice_id FROM invoice_items WHERE invoice_id IS NOT NULL) THEN 'no_items'
                         WHEN EXISTS (SELECT 1 FROM bad WHERE invoice_id = id) THEN 'rejected' ELSE 'loaded' END AS outcome
    FROM invoices
),
x AS (
    SELECT pos, outcome, 1 AS invoice, 0 AS item, NULL AS price, NULL AS quantity FROM o
    UNION ALL
    SELECT o.pos, COALESCE(o.outcome, 'no_invoice'), 0, 1, i.price, i.quantity
    FROM invoice_items i LEFT JOIN o ON o.id = i.invoice_id
)
SELECT pos, outcome, CAST(sum(invoice) AS BIGINT) AS invoices, CAST(sum(item) AS BIGINT) AS items,
       COALESCE(sum(price * CAST(quantity AS DOUBLE)) FILTER (WHERE NOT isnan(price)), 0) AS amount
FROM x GROUP BY pos, outcome
"""


def owned_items(invoices: DataFrame, invoice_items: DataFrame, edges: DataFrame) -> DataFrame:
    """Per item, the invoice it belongs to and the state of its edges.

    The owner is the invoice the item refers to, if that exists, else the only one its edges lead
    to; without either it is null.  `date` is the latest of the item's edges to the owner, `before`
    its number of edges, `right` how many of them lead to the owner.
    """
    known = invoices.select(F.col("id").alias("invoice_id"), F.col("id").alias("_ref"))
    items = invoice_items.select("id", "invoice_id").join(known, "invoice_id", "left").select(F.col("id").alias("item_id"), "_ref")
    leads = F.col("invoice_id") == F.col("_ref")
    seen = items.join(edges, "item_id", "left").groupBy("item_id", "_ref").agg(
        F.count("invoice_id").alias("before"), F.min("invoice_id").alias("_least"), F.max("invoice_id").alias("_most"),
        F.count_if(leads).alias("_right"), F.max(F.when(leads, F.col("date"))).alias("_date"), F.max("date").alias("_latest"))
    refers = F.col("_ref").isNotNull()
    owner = F.coalesce("_ref", F.when(F.col("_least") == F.col("_most"), F.col("_least")))
    return seen.select(
        "item_id", owner.alias("owner"), F.when(refers, F.col("_date")).when(owner.isNotNull(), F.col("_latest")).alias("date"),
        "before", F.when(refers, F.col("_right")).otherwise(F.col("before")).alias("right"))


def repair_item_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave each item with one edge, to the invoice it belongs to; write the repaired edges and
    return the items whose edges changed and those whose invoice cannot be told."""
    t = Tables(spark, tables_dir)
    # Edges without an item meet none below.
    held = t.belongs_to.join(t.invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
    edges = spread(held.select("item_id", "invoice_id", "date"), "item_id", rows=t.belongs_to.count()).distinct()
    checkpoint_root(spark)
    owned = owned_items(t.invoices, t.invoice_items, edges).checkpoint()
    unresolved = F.col("owner").isNull()
    repaired = owned.where(~unresolved).select("item_id", F.col("owner").alias("invoice_id"), "date").unionByName(
        edges.join(owned.where(unresolved).select("item_id"), "item_id", "left_semi"))
    repaired.select(id_text("item_id").alias("src"), id_text("invoice_id").alias("dst"), "date").write.parquet(
        f"{scratch_dir(spark, 'repaired-links')}/BELONGS_TO")
    return owned.where(unresolved | (F.col("before") != 1) | (F.col("right") != 1)).select(
        id_text("item_id").alias("itemId"), F.when(unresolved, "unresolved").otherwise("repaired").alias("status"),
        id_text("owner").alias("id"), "date", "before")


# Items whose edges are repaired, and items that belong to no single invoice.
REPAIRED_LINKS_SQL = """
WITH e AS (
    SELECT DISTINCT item_id, invoice_id, date FROM belongs_to
    WHERE item_id IN (SELECT id FROM invoice_items) AND invoice_id IN (SELECT id FROM invoices)
),
one AS (SELECT item_id, min(invoice_id) AS invoice_id FROM e GROUP BY item_id HAVING count(DISTINCT invoice_id) = 1),
o AS (
    SELECT i.id AS item_id, COALESCE(v.id, one.invoice_id) AS owner
    FROM invoice_items i LEFT JOIN invoices v ON v.id = i.invoice_id LEFT JOIN one ON one.item_id = i.id
),
r AS (
    SELECT item_id, owner, (SELECT max(date) FROM e WHERE e.item_id = o.item_id AND e.invoice_id = o.owner) AS date,
           (SELECT count(*) FROM e WHERE e.item_id = o.item_id) AS before,
           (SELECT count(*) FROM e WHERE e.item_id = o.item_id AND e.invoice_id = o.owner) AS right_ones
    FROM o
)
SELECT CAST(item_id AS VARCHAR) AS itemId, CASE WHEN owner IS NULL THEN 'unresolved' ELSE 'repaired' END AS status,
       CAST(owner AS VARCHAR) AS id, date, before
FROM r WHERE owner IS NULL OR before <> 1 OR right_ones <> 1
"""
