"""Paging queries: sorted pages, cursor pages, per-invoice top-k, full cursor walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.logic import num_filter
from graphload.operators import paging as pg
from graphload.operators.traverse import edge_rows, links
from graphload.plans.graph_sql import with_graph
from graphload.plans.reads import stored_graph

_INVOICE_NODES_SQL = "WITH inv AS (SELECT CAST(id AS VARCHAR) AS id, issue_date AS issued, pos FROM invoices)\n"


def sort_limit_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices sorted by pos descending, issued, id as text; rows 101 to 150 with their rank."""
    inv = stored_graph(spark, tables_dir, with_edges=False).invoices
    order = [F.col("pos").desc_nulls_first(), F.col("issued").asc_nulls_last(), F.col("id").asc()]
    return pg.page(inv, order, offset=100, limit=50, position="rank", within_page=True).select("rank", "id", "pos", "issued")


INVOICE_SORTED_PAGE_SQL = _INVOICE_NODES_SQL + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY pos DESC NULLS FIRST, issued ASC NULLS LAST, id ASC) - 100 AS rank,
           id, pos, issued
    FROM inv
) WHERE rank BETWEEN 1 AND 50
"""


def cursor_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """25 invoices after the cursor of position 100, sorted by issued then id as text."""
    inv = stored_graph(spark, tables_dir, with_edges=False).invoices
    order = [F.col("issued").asc_nulls_last(), F.col("id").asc()]
    out = pg.cursor_page(inv, order, first=25, after=pg.cursor_for_position(100))
    return out.select("position", "id", "cursor", "total", "has_next", "has_previous")


INVOICE_CURSOR_PAGE_SQL = _INVOICE_NODES_SQL + """
, r AS (SELECT row_number() OVER (ORDER BY issued ASC NULLS LAST, id ASC) AS position, id FROM inv),
n AS (SELECT count(*) AS total FROM inv)
SELECT position, id, to_base64(encode('arrayconnection:' || CAST(position - 1 AS VARCHAR))) AS cursor,
       total, total > 125 AS has_next, true AS has_previous
FROM r, n WHERE position BETWEEN 101 AND 125
"""


def cursor_scan_all(spark: SparkSession, tables_dir: str, page_size: int = 10_000) -> DataFrame:
    """Every invoice with its page and position in a walk by id text, pages of 10,000.

    Following cursors page by page visits the rows of the full sort in order;
    the walk is computed as one distributed numbering instead of one job per
    page.
    """
    inv = stored_graph(spark, tables_dir, with_edges=False).invoices.select("id")
    numbered = pg.global_row_number(inv, [F.col("id").asc()])
    return numbered.select(
        "id", (F.floor((F.col("position") - 1) / page_size) + 1).cast("bigint").alias("page"), "position"
    )


INVOICE_FULL_WALK_SQL = _INVOICE_NODES_SQL + """
SELECT id, CAST((position - 1) // 10000 + 1 AS BIGINT) AS page, position
FROM (SELECT id, row_number() OVER (ORDER BY id) AS position FROM inv)
"""


def nested_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice, its items ranked 2 to 4 by price descending (nulls, then NaN, first)."""
    g = stored_graph(spark, tables_dir)
    items = links(g.relation("BELONGS_TO"), ["itemId", "price"])
    order = [F.col("price").desc_nulls_first(), F.col("itemId").asc()]
    top = pg.top_k_per_group(items, "dst", order, skip=1, keep=3)
    inv = g.invoices.select(F.col("_nid").alias("dst"), "id")
    return top.join(inv, "dst").select("id", F.col("rank").cast("bigint").alias("rank"), "itemId")


NESTED_ITEM_TOP_K_SQL = with_graph("""
SELECT id, rank, itemId FROM (
    SELECT inv.id, it.itemId,
           row_number() OVER (PARTITION BY inv.id ORDER BY it.price IS NULL DESC, isnan(it.price) DESC,
                              it.price DESC, it.itemId ASC) AS rank
    FROM inv JOIN p ON p.dst = inv.id JOIN it ON it.itemId = p.src
) WHERE rank BETWEEN 2 AND 4
""")


def nested_cursor_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice, its first 2 edges by date descending, price, itemId; with totals."""
    g = stored_graph(spark, tables_dir)
    rows = edge_rows(g.relation("BELONGS_TO"), ["itemId", "price"])
    order = [F.col("date").desc_nulls_first(), F.col("price").asc_nulls_last(), F.col("itemId").asc()]
    top = pg.top_k_per_group(rows, "dst", order, skip=0, keep=2, rank="position")
    totals = g.belongs_to.groupBy("dst").agg(F.count("*").alias("total"))
    inv = g.invoices.select(F.col("_nid").alias("dst"), "id")
    return top.join(totals, "dst").join(inv, "dst").select(
        "id", F.col("position").cast("bigint").alias("position"), "itemId", "date", "total",
        (F.col("total") > F.col("position")).alias("has_next"),
    )


NESTED_EDGE_PAGE_SQL = with_graph("""
, r AS (
    SELECT inv.id, it.itemId, e.date,
           row_number() OVER (PARTITION BY inv.id ORDER BY e.date DESC NULLS FIRST, it.price IS NULL,
                              isnan(it.price), it.price ASC, it.itemId ASC) AS position,
           count(*) OVER (PARTITION BY inv.id) AS total
    FROM inv JOIN e ON e.dst = inv.id JOIN it ON it.itemId = e.src
)
SELECT id, position, itemId, date, total, total > position AS has_next FROM r WHERE position <= 2
""")


def invoice_listing_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 invoices having an item priced above 100, newest first, with item counts,
    each one's three dearest items and the number of qualifying invoices."""
    g = stored_graph(spark, tables_dir)
    items = links(g.relation("BELONGS_TO"), ["itemId", "price"])
    expensive = items.where(num_filter("price", ">", 100)).select(F.col("dst").alias("_nid"))
    qualifying = g.invoices.join(expensive, "_nid", "left_semi")
    order = [F.col("issued").desc_nulls_first(), F.col("id").asc()]
    first = pg.page(qualifying.select("_nid", "id", "issued"), order, offset=0, limit=20)
    # The page holds at most 20 invoices: a proven bound, so it is broadcast into the item scan.
    page_ids = F.broadcast(first.select(F.col("_nid").alias("dst")))
    page_links = items.join(page_ids, "dst", "left_semi")
    counts = page_links.groupBy("dst").agg(F.count("*").alias("items"))
    top = pg.top_k_per_group(
        page_links, "dst", [F.col("price").desc_nulls_first(), F.col("itemId").asc()], skip=0, keep=3
    )
    top_items = top.groupBy("dst").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "itemId"))), lambda e: e.getField("itemId"))
        .alias("top_items")
    )
    total = qualifying.agg(F.count("*").alias("total"))
    return (
        first.join(counts, first["_nid"] == counts["dst"]).drop("dst")
        .join(top_items, first["_nid"] == top_items["dst"]).drop("dst")
        .crossJoin(total)
        .select(F.col("position").cast("bigint").alias("position"), "id", "issued", "items", "top_items", "total")
    )


INVOICE_LISTING_PAGE_SQL = with_graph("""
, q AS (SELECT DISTINCT p.dst AS id FROM p JOIN it ON it.itemId = p.src WHERE it.nprice > 100),
pg AS (
    SELECT inv.id, inv.issued, row_number() OVER (ORDER BY inv.issued DESC NULLS FIRST, inv.id ASC) AS position
    FROM inv WHERE inv.id IN (SELECT id FROM q)
),
ranked AS (
    SELECT p.dst AS id, it.itemId,
           row_number() OVER (PARTITION BY p.dst ORDER BY it.price IS NULL DESC, isnan(it.price) DESC,
                              it.price DESC, it.itemId ASC) AS r
    FROM p JOIN it ON it.itemId = p.src
)
SELECT pg.position, pg.id, pg.issued,
       (SELECT count(*) FROM p WHERE p.dst = pg.id) AS items,
       (SELECT list(itemId ORDER BY r) FROM ranked WHERE ranked.id = pg.id AND r <= 3) AS top_items,
       (SELECT count(*) FROM q) AS total
FROM pg WHERE pg.position <= 20
""")
