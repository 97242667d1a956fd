"""Read queries over the stored invoice graph: filters, traversals, quantifiers.

Each job takes a folder of source tables, views them as the stored graph
(`graph_from_tables`) and returns a flat DataFrame.  The `*_SQL` constants
state the same results in DuckDB SQL over the source tables, for tests.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.logic import is_true, num, num_filter
from graphload.model import Graph
from graphload.operators import traverse as tr
from graphload.operators.build import graph_from_tables
from graphload.plans.graph_sql import with_graph
from graphload.sources.tables import Tables


def stored_graph(spark: SparkSession, tables_dir: str, with_edges: bool = True, matched: bool = True) -> Graph:
    """The graph held by the invoices, invoice_items and belongs_to tables.  Without `matched`, edges may
    lack an end, for queries that join both."""
    t = Tables(spark, tables_dir)
    return graph_from_tables(t.invoices, t.invoice_items, t.belongs_to if with_edges else None, matched)


def tag_rows(df: DataFrame, key: str, tests: dict[str, Column], prefilter: bool = True) -> DataFrame:
    """(test, key) for every row and test whose predicate is true, in one pass over `df`.

    With `prefilter`, rows passing no test are dropped first by the OR of all
    predicates, which the Parquet scan can use to skip data.
    """
    if prefilter:
        any_test = reduce(lambda a, b: a | b, tests.values())
        df = df.where(any_test)
    tags = F.array_compact(F.array(*[F.when(is_true(p), F.lit(name)) for name, p in tests.items()]))
    return df.select(F.explode(tags).alias("test"), F.col(key))


# ---------------------------------------------------------------------------
# Quantifiers over an invoice's items

# The item predicate of the quantifier queries: quantity above 25.
def _big_quantity() -> Column:
    return F.col("quantity") > 25


def filter_items_some(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with at least one item of quantity above 25."""
    g = stored_graph(spark, tables_dir, matched=False)
    return tr.with_neighbours(g.relation("BELONGS_TO"), _big_quantity(), "some").select("id")


def filter_items_none(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with no item of quantity above 25, childless invoices included."""
    g = stored_graph(spark, tables_dir, matched=False)
    return tr.with_neighbours(g.relation("BELONGS_TO"), _big_quantity(), "none").select("id")


def filter_items_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose items all have quantity above 25 (unknowns aside), with at least one."""
    g = stored_graph(spark, tables_dir, matched=False)
    return tr.with_neighbours(g.relation("BELONGS_TO"), _big_quantity(), "all").select("id")


def filter_items_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with exactly one item of quantity above 25."""
    g = stored_graph(spark, tables_dir, matched=False)
    return tr.with_neighbours(g.relation("BELONGS_TO"), _big_quantity(), "single").select("id")


_QUANT_STATS = """
q AS (
    SELECT inv.id,
           count(*) FILTER (WHERE it.quantity > 25) AS t,
           count(*) FILTER (WHERE NOT (it.quantity > 25)) AS f
    FROM inv LEFT JOIN p ON p.dst = inv.id LEFT JOIN it ON it.itemId = p.src
    GROUP BY inv.id
)
"""
INVOICES_WITH_SOME_BIG_QUANTITY_SQL = with_graph(f", {_QUANT_STATS.strip()} SELECT id FROM q WHERE t > 0")
INVOICES_WITH_NO_BIG_QUANTITY_SQL = with_graph(f", {_QUANT_STATS.strip()} SELECT id FROM q WHERE t = 0")
INVOICES_WITH_ONLY_BIG_QUANTITY_SQL = with_graph(f", {_QUANT_STATS.strip()} SELECT id FROM q WHERE t > 0 AND f = 0")
INVOICES_WITH_ONE_BIG_QUANTITY_SQL = with_graph(f", {_QUANT_STATS.strip()} SELECT id FROM q WHERE t = 1")


def filter_by_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items linked to an invoice at point of sale P01, and the items that are not."""
    g = stored_graph(spark, tables_dir)
    flagged = tr.has_neighbour_flag(g.relation("BELONGS_TO", "src"), F.col("pos") == "P01", "_hit")
    return tag_rows(flagged, "itemId", {"invoice": F.col("_hit"), "invoice_not": ~F.col("_hit")}, prefilter=False)


ITEMS_BY_P01_INVOICE_SQL = with_graph("""
, hit AS (SELECT DISTINCT p.src FROM p JOIN inv ON inv.id = p.dst WHERE inv.pos = 'P01')
SELECT 'invoice' AS test, itemId FROM it WHERE itemId IN (SELECT src FROM hit)
UNION ALL
SELECT 'invoice_not' AS test, itemId FROM it WHERE itemId NOT IN (SELECT src FROM hit)
""")


def filter_by_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice quantifiers over edges dated 2025 or later whose item price is above 4."""
    g = stored_graph(spark, tables_dir, matched=False)
    rows = tr.edge_rows(g.relation("BELONGS_TO"), ["price"])
    pred = (F.col("date") >= F.lit(dt.date(2025, 1, 1))) & (num("price") > 4)
    counts = tr.quantifier_counts(g.relation("BELONGS_TO"), pred, rows)
    t, f = F.col("_t"), F.col("_f")
    tests = {"some": t > 0, "none": t == 0, "all": (t > 0) & (f == 0), "single": t == 1}
    return tag_rows(counts, "id", tests, prefilter=False)


INVOICES_BY_EDGE_PREDICATE_SQL = with_graph("""
, q AS (
    SELECT inv.id,
           count(*) FILTER (WHERE e.date >= DATE '2025-01-01' AND it.nprice > 4) AS t,
           count(*) FILTER (WHERE NOT (e.date >= DATE '2025-01-01' AND it.nprice > 4)) AS f
    FROM inv LEFT JOIN e ON e.dst = inv.id LEFT JOIN it ON it.itemId = e.src
    GROUP BY inv.id
)
SELECT 'some' AS test, id FROM q WHERE t > 0
UNION ALL SELECT 'none', id FROM q WHERE t = 0
UNION ALL SELECT 'all', id FROM q WHERE t > 0 AND f = 0
UNION ALL SELECT 'single', id FROM q WHERE t = 1
""")


# ---------------------------------------------------------------------------
# Traversals


def traverse_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice: all linked item ids and those priced above 4, in numeric order."""
    g = stored_graph(spark, tables_dir)
    return tr.neighbour_lists(g.relation("BELONGS_TO"), num("price") > 4)


INVOICE_ITEM_LISTS_SQL = with_graph("""
SELECT inv.id,
       COALESCE(list(it.itemId ORDER BY CAST(it.itemId AS DECIMAL(38,0))) FILTER (WHERE it.itemId IS NOT NULL),
                CAST([] AS VARCHAR[])) AS item_ids,
       COALESCE(list(it.itemId ORDER BY CAST(it.itemId AS DECIMAL(38,0))) FILTER (WHERE it.nprice > 4),
                CAST([] AS VARCHAR[])) AS matching_ids
FROM inv LEFT JOIN p ON p.dst = inv.id LEFT JOIN it ON it.itemId = p.src
GROUP BY inv.id
""")


def traverse_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, each distinct linked invoice with its issued date and point of sale."""
    g = stored_graph(spark, tables_dir)
    return tr.neighbours(g.relation("BELONGS_TO", "src"), ["id", "issued", "pos"])


ITEM_TO_INVOICE_SQL = with_graph("""
SELECT it.itemId, inv.id, inv.issued, inv.pos
FROM it LEFT JOIN p ON p.src = it.itemId LEFT JOIN inv ON inv.id = p.dst
""")


def traverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge with its date, the item's price and the invoice's point of sale."""
    g = stored_graph(spark, tables_dir)
    return tr.edge_rows(g.relation("BELONGS_TO"), ["itemId", "price"], ["id", "pos"]).select(
        "itemId", "id", "date", "price", "pos"
    )


EDGES_WITH_ENDS_SQL = with_graph("""
SELECT it.itemId, inv.id, e.date, it.price, inv.pos
FROM e JOIN it ON it.itemId = e.src JOIN inv ON inv.id = e.dst
""")


def traverse_multi_hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: linked invoices, and distinct other items sharing any of them."""
    g = stored_graph(spark, tables_dir)
    return tr.sibling_counts(g.relation("BELONGS_TO", "src"))


ITEM_SIBLING_COUNTS_SQL = with_graph("""
, sib AS (
    SELECT a.src, count(DISTINCT b.src) FILTER (WHERE b.src <> a.src) AS siblings
    FROM p a JOIN p b ON a.dst = b.dst GROUP BY a.src
),
n AS (SELECT src, count(*) AS invoices FROM p GROUP BY src)
SELECT it.itemId, COALESCE(n.invoices, 0) AS invoices, COALESCE(sib.siblings, 0) AS siblings
FROM it LEFT JOIN n ON n.src = it.itemId LEFT JOIN sib ON sib.src = it.itemId
""")


# ---------------------------------------------------------------------------
# Node filters and projections


def filter_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices by equality, membership and null tests on pos, and their negations."""
    inv = stored_graph(spark, tables_dir, with_edges=False).invoices
    pos = F.col("pos")
    tests = {
        "eq": pos == "P03",
        "in": pos.isin("P05", "P10"),
        "not_eq": ~(pos == "P03"),
        "not_in": ~pos.isin("P05", "P10"),
        "is_null": pos.isNull(),
        "not_null": pos.isNotNull(),
    }
    return tag_rows(inv, "id", tests)


INVOICES_BY_POS_EQUALITY_SQL = with_graph("""
SELECT 'eq' AS test, id FROM inv WHERE pos = 'P03'
UNION ALL SELECT 'in', id FROM inv WHERE pos IN ('P05', 'P10')
UNION ALL SELECT 'not_eq', id FROM inv WHERE NOT (pos = 'P03')
UNION ALL SELECT 'not_in', id FROM inv WHERE NOT (pos IN ('P05', 'P10'))
UNION ALL SELECT 'is_null', id FROM inv WHERE pos IS NULL
UNION ALL SELECT 'not_null', id FROM inv WHERE pos IS NOT NULL
""")


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item and invoice nodes by ordering comparisons on price, quantity and issued."""
    g = stored_graph(spark, tables_dir, with_edges=False)
    items = g.items.select(F.col("itemId").alias("id"), "price", "quantity")
    inv = g.invoices
    # One pass per table; the OR of its tests reaches the scan as a pushed filter.
    item_tests = {
        "price_gt": num_filter("price", ">", 4),
        "price_lte": num_filter("price", "<=", 2),
        "quantity_lt": F.col("quantity") < 1,
    }
    invoice_tests = {
        "issued_gte": F.col("issued") >= F.lit(dt.date(2025, 1, 1)),
        "issued_lt": F.col("issued") < F.lit(dt.date(2024, 3, 1)),
    }
    return tag_rows(items, "id", item_tests).unionByName(tag_rows(inv, "id", invoice_tests))


NODES_BY_RANGE_SQL = with_graph("""
SELECT 'price_gt' AS test, itemId AS id FROM it WHERE nprice > 4
UNION ALL SELECT 'price_lte', itemId FROM it WHERE nprice <= 2
UNION ALL SELECT 'quantity_lt', itemId FROM it WHERE quantity < 1
UNION ALL SELECT 'issued_gte', id FROM inv WHERE issued >= DATE '2025-01-01'
UNION ALL SELECT 'issued_lt', id FROM inv WHERE issued < DATE '2024-03-01'
""")


def filter_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices by literal, case-sensitive text matching on pos and id, and negations."""
    inv = stored_graph(spark, tables_dir, with_edges=False).invoices
    pos, id_ = F.col("pos"), F.col("id")
    tests = {
        "contains": pos.contains("1"),
        "starts": pos.startswith("P1"),
        "ends": pos.endswith("0"),
        "not_contains": ~pos.contains("1"),
        "id_starts": id_.startswith("12"),
        "id_ends": id_.endswith("7"),
    }
    return tag_rows(inv, "id", tests)


INVOICES_BY_TEXT_MATCH_SQL = with_graph("""
SELECT 'contains' AS test, id FROM inv WHERE contains(pos, '1')
UNION ALL SELECT 'starts', id FROM inv WHERE starts_with(pos, 'P1')
UNION ALL SELECT 'ends', id FROM inv WHERE ends_with(pos, '0')
UNION ALL SELECT 'not_contains', id FROM inv WHERE NOT contains(pos, '1')
UNION ALL SELECT 'id_starts', id FROM inv WHERE starts_with(id, '12')
UNION ALL SELECT 'id_ends', id FROM inv WHERE ends_with(id, '7')
""")


def filter_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items by nested AND, OR and NOT, including a test through the item's invoice."""
    g = stored_graph(spark, tables_dir)
    price, qty = num("price"), num("quantity")
    and_not = (price > 100) | (qty >= 5)
    and_not = and_not & ~F.col("invoiceId").endswith("3")
    flagged = tr.has_neighbour_flag(g.relation("BELONGS_TO", "src"), F.col("pos") == "P02", "_p02")
    or_rel = (price < 1) | F.col("_p02")
    return tag_rows(flagged, "itemId", {"and_not": and_not, "or_rel": or_rel}, prefilter=False)


ITEMS_BY_BOOLEAN_SQL = with_graph("""
, p02 AS (SELECT DISTINCT p.src FROM p JOIN inv ON inv.id = p.dst WHERE inv.pos = 'P02')
SELECT 'and_not' AS test, itemId FROM it
WHERE (nprice > 100 OR quantity >= 5) AND NOT ends_with(invoiceId, '3')
UNION ALL
SELECT 'or_rel', itemId FROM it WHERE nprice < 1 OR itemId IN (SELECT src FROM p02)
""")


def scan_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes carrying each of the labels Invoice, InvoiceItem, PGInvoice and Missing."""
    g = stored_graph(spark, tables_dir, with_edges=False)
    labels = ["Invoice", "InvoiceItem", "PGInvoice", "Missing"]
    wanted = F.array(*[F.lit(x) for x in labels])
    nodes = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [df.select(F.lit(name).alias("node_type"), F.col(g.schema.nodes[name].key).alias("key"), "_labels")
         for name, df in g.nodes.items()],
    )
    return nodes.select(
        F.explode(F.array_intersect("_labels", wanted)).alias("label"), "node_type", "key"
    )


NODES_BY_LABEL_SQL = with_graph("""
SELECT 'Invoice' AS label, 'Invoice' AS node_type, id AS key FROM inv
UNION ALL SELECT 'InvoiceItem', 'InvoiceItem', itemId FROM it
UNION ALL SELECT 'PGInvoice', 'InvoiceItem', itemId FROM it
""")


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen item fields, including the deprecated, never-filled total."""
    g = stored_graph(spark, tables_dir, with_edges=False)
    return g.items.select("itemId", "invoiceId", "price", "quantity", "total")


ITEM_FIELDS_SQL = with_graph("""
SELECT itemId, invoiceId, price, quantity, CAST(NULL AS DOUBLE) AS total FROM it
""")
