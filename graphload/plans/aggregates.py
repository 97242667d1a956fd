"""Aggregate queries over item nodes and over each side of BELONGS_TO.

Sums are exact decimal sums.  Spark converts a double to DECIMAL through its
shortest text form, so the reference SQL converts through text as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.logic import num
from graphload.operators import aggregate as ag
from graphload.operators.traverse import edge_pairs
from graphload.plans.graph_sql import with_graph
from graphload.plans.reads import stored_graph, tag_rows


def items_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item nodes counted under three filters: all, price above 4, price above 10^12."""
    items = stored_graph(spark, tables_dir, with_edges=False).items
    return ag.count_where(items, {"all": None, "price_gt_4": num("price") > 4, "price_gt_1e12": num("price") > 1e12})


ITEM_COUNTS_SQL = with_graph("""
SELECT 'all' AS filter, count(*) AS count FROM it
UNION ALL SELECT 'price_gt_4', count(*) FROM it WHERE nprice > 4
UNION ALL SELECT 'price_gt_1e12', count(*) FROM it WHERE nprice > 1e12
""")


def items_numeric_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, average and sum of item price, quantity and total."""
    items = stored_graph(spark, tables_dir, with_edges=False).items
    return ag.field_stats(items, ["price", "quantity", "total"])


ITEM_FIELD_STATS_SQL = with_graph("""
SELECT 'price' AS field, min(nprice) AS min, max(nprice) AS max, (CAST(sum(CAST(CAST(nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(nprice)) AS average,
       COALESCE(CAST(sum(CAST(CAST(nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0) AS sum FROM it
UNION ALL SELECT 'quantity', min(quantity), max(quantity), (CAST(sum(CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(quantity)), COALESCE(CAST(sum(CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0) FROM it
UNION ALL SELECT 'total', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(0 AS DOUBLE)
""")


def items_id_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest, longest, lexically smallest and largest itemId and invoiceId."""
    items = stored_graph(spark, tables_dir, with_edges=False).items
    return ag.string_stats(items, ["itemId", "invoiceId"])


ITEM_ID_STATS_SQL = with_graph("""
SELECT 'itemId' AS field,
       min_by(itemId, (length(itemId), itemId)) AS shortest,
       min_by(itemId, (-length(itemId), itemId)) AS longest,
       min(itemId) AS lex_min, max(itemId) AS lex_max
FROM it
UNION ALL
SELECT 'invoiceId',
       min_by(invoiceId, (length(invoiceId), invoiceId)),
       min_by(invoiceId, (-length(invoiceId), invoiceId)),
       min(invoiceId), max(invoiceId)
FROM it
""")


def invoice_items_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: item count, price statistics, quantity sum, shortest and longest itemId."""
    return ag.invoice_item_stats(stored_graph(spark, tables_dir, matched=False))


INVOICE_ITEM_STATS_SQL = with_graph("""
SELECT inv.id, count(it.itemId) AS count,
       min(it.nprice) AS price_min, max(it.nprice) AS price_max, (CAST(sum(CAST(CAST(it.nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(it.nprice)) AS price_avg,
       COALESCE(CAST(sum(CAST(CAST(it.nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0) AS price_sum, COALESCE(CAST(sum(CAST(CAST(it.quantity AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0) AS quantity_sum,
       min_by(it.itemId, (length(it.itemId), it.itemId)) AS shortest_item,
       min_by(it.itemId, (-length(it.itemId), it.itemId)) AS longest_item
FROM inv LEFT JOIN p ON p.dst = inv.id LEFT JOIN it ON it.itemId = p.src
GROUP BY inv.id
""")


def item_invoice_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: linked invoice count, shortest and longest id and pos among them."""
    return ag.item_invoice_stats(stored_graph(spark, tables_dir))


ITEM_INVOICE_STATS_SQL = with_graph("""
SELECT it.itemId, count(inv.id) AS invoices,
       min_by(inv.id, (length(inv.id), inv.id)) AS id_shortest,
       min_by(inv.id, (-length(inv.id), inv.id)) AS id_longest,
       min_by(inv.pos, (length(inv.pos), inv.pos)) FILTER (WHERE inv.pos IS NOT NULL) AS pos_shortest,
       min_by(inv.pos, (-length(inv.pos), inv.pos)) FILTER (WHERE inv.pos IS NOT NULL) AS pos_longest
FROM it LEFT JOIN p ON p.src = it.itemId LEFT JOIN inv ON inv.id = p.dst
GROUP BY it.itemId
""")


def filter_by_items_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices kept by item count (above 10, or zero), price sum above 1000, average below 1."""
    stats = ag.invoice_item_stats(stored_graph(spark, tables_dir, matched=False))
    tests = {
        "count_gt_10": F.col("count") > 10,
        "count_eq_0": F.col("count") == 0,
        "price_sum_gt_1000": F.col("price_sum") > 1000,
        "avg_price_lt_1": F.col("price_avg") < 1,
    }
    return tag_rows(stats, "id", tests, prefilter=False)


INVOICES_BY_ITEM_AGGREGATE_SQL = with_graph("""
, s AS (
    SELECT inv.id, count(it.itemId) AS n, COALESCE(CAST(sum(CAST(CAST(it.nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0) AS total, (CAST(sum(CAST(CAST(it.nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(it.nprice)) AS average
    FROM inv LEFT JOIN p ON p.dst = inv.id LEFT JOIN it ON it.itemId = p.src
    GROUP BY inv.id
)
SELECT 'count_gt_10' AS test, id FROM s WHERE n > 10
UNION ALL SELECT 'count_eq_0', id FROM s WHERE n = 0
UNION ALL SELECT 'price_sum_gt_1000', id FROM s WHERE total > 1000
UNION ALL SELECT 'avg_price_lt_1', id FROM s WHERE average < 1
""")


def filter_by_invoice_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose linked invoices' longest point-of-sale text exceeds 10 characters."""
    g = stored_graph(spark, tables_dir)
    inv = g.invoices.select(F.col("_nid").alias("dst"), "pos")
    per = edge_pairs(g.relation("BELONGS_TO")).join(inv, "dst").groupBy("src").agg(F.max(F.length("pos")).alias("_n"))
    keep = per.where(F.col("_n") > 10).select(F.col("src").alias("_nid"))
    return g.items.join(keep, "_nid", "left_semi").select("itemId")


ITEMS_BY_INVOICE_POS_LENGTH_SQL = with_graph("""
SELECT it.itemId FROM it JOIN p ON p.src = it.itemId JOIN inv ON inv.id = p.dst
GROUP BY it.itemId HAVING max(length(inv.pos)) > 10
""")


def items_agg_by_invoice_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and price statistics of the items linked to a P01 invoice."""
    return ag.items_of_matching_invoices_stats(stored_graph(spark, tables_dir), F.col("pos") == "P01")


ITEMS_OF_P01_INVOICES_STATS_SQL = with_graph("""
SELECT count(*) AS count, min(nprice) AS price_min, max(nprice) AS price_max, (CAST(sum(CAST(CAST(nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count(nprice)) AS price_avg,
       COALESCE(CAST(sum(CAST(CAST(nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0) AS price_sum, COALESCE(CAST(sum(CAST(CAST(quantity AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0) AS quantity_sum
FROM it WHERE itemId IN (SELECT p.src FROM p JOIN inv ON inv.id = p.dst WHERE inv.pos = 'P01')
""")


def pos_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing rollup of the stored graph: per point of sale and issue month (yyyy-MM, null
    when the invoice has no date), the invoices, the items linked to them (an item linked to
    two invoices counts under each) and the exact sum of those items' prices."""
    g = stored_graph(spark, tables_dir, matched=False)
    per_invoice = ag.invoice_item_stats(g)
    months = g.invoices.select("id", "pos", F.date_format("issued", "yyyy-MM").alias("month"))
    return months.join(per_invoice, "id").groupBy("pos", "month").agg(
        F.count("*").alias("invoices"),
        F.sum("count").cast("bigint").alias("items"),
        ag.total(F.col("price_sum")).alias("price_sum"),
    )


POS_MONTH_ROLLUP_SQL = with_graph("""
, per AS (
    SELECT inv.id, inv.pos, strftime(inv.issued, '%Y-%m') AS month, count(it.itemId) AS n,
           COALESCE(CAST(sum(CAST(CAST(it.nprice AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE), 0) AS s
    FROM inv LEFT JOIN p ON p.dst = inv.id LEFT JOIN it ON it.itemId = p.src
    GROUP BY inv.id, inv.pos, inv.issued
)
SELECT pos, month, count(*) AS invoices, CAST(sum(n) AS BIGINT) AS items,
       CAST(sum(CAST(CAST(s AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) AS price_sum
FROM per GROUP BY pos, month
""")
