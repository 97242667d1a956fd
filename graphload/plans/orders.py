"""Customers, orders and order lines as a graph of their own, under a second declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphload.functions.parse import id_text
from graphload.model import ORDER_GRAPH, Graph
from graphload.operators.aggregate import neighbour_stats
from graphload.operators.build import spread
from graphload.operators.gate import load_nodes
from graphload.operators.traverse import edge_rows, links, with_neighbours
from graphload.session import scratch_dir
from graphload.sources import graph_store
from graphload.sources.tables import Tables


def order_nodes(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> dict[str, DataFrame]:
    """The source rows as nodes that name their neighbours.  A line has no key of its own: its whole row
    identifies it, so identical rows are one line.

    Lines are the bulk of the graph and their ids stand in every table and lookup, so they are short: the
    lines of an order are numbered, by a hash of the row to give the same ids again after a restart.
    """
    rows = lineitem.select(
        id_text("l_orderkey").alias("orderId"), F.xxhash64(F.to_json(F.struct("*"))).alias("_row"), F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("price"))
    number = F.row_number().over(Window.partitionBy("orderId").orderBy("_row", "quantity", "price"))
    lines = spread(rows, "orderId").distinct().withColumn("_nid", F.concat_ws("-", "orderId", number)).drop("_row")
    return {
        "Customer": customer.select(id_text("c_custkey").alias("_nid"), id_text("c_custkey").alias("id"), F.col("c_name").alias("name")),
        "Order": orders.select(
            id_text("o_orderkey").alias("_nid"), id_text("o_orderkey").alias("id"), F.col("o_orderstatus").alias("status"),
            F.col("o_totalprice").alias("total"), F.to_date("o_orderdate").alias("ordered"), id_text("o_custkey").alias("PLACED_BY")),
        "OrderLine": lines.withColumn("PART_OF", F.col("orderId")),
    }


def load_orders(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_nodes(ORDER_GRAPH, order_nodes(t.customer, t.orders, t.lineitem), root)


def load_order_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the order tables into a graph; per node and edge type, how many were written and rejected."""
    return load_orders(spark, tables_dir, scratch_dir(spark, "order-graph"))


def archive_settled(graph: Graph, root: str) -> DataFrame:
    """Move customers that have orders, none of them open or of unknown status, to an archive, with their
    orders and lines.

    Writes `root`/graph and `root`/archive, which together hold what `graph` held; returns one row per
    archived customer.
    """
    spark = graph.nodes["Customer"].sparkSession
    closed = F.col("status").isNotNull() & (F.col("status") != "O")
    placed = graph.relation("PLACED_BY")
    stored = {}

    def split(name: str, rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
        """Write a table's rows apart by whether `ids` has their `key`; return those it has."""
        found = ids.select(F.col(ids.columns[0]).alias(key)).distinct().withColumn("archived", F.lit(True))
        stored[name] = graph_store.write_apart(rows.join(found, key, "left").fillna(False, ["archived"]), "archived", f"{root}/_tables/{name}")
        return spark.read.schema(rows.schema).parquet(stored[name][True])

    settled = with_neighbours(placed, closed, "all", edge_rows(placed, ["status"])).select("_nid")
    gone = split("Customer", graph.nodes["Customer"], "_nid", settled)
    # An order has one customer and a line one order, so an edge goes where the node it leads to goes.
    for edge, child in (("PLACED_BY", "Order"), ("PART_OF", "OrderLine")):
        gone = split(edge, graph.edges[edge], "dst", gone.select("_nid"))
        gone = split(child, graph.nodes[child], "_nid", gone.select("src"))
    for part, archived in (("graph", False), ("archive", True)):
        graph_store.write_pointer(spark, f"{root}/{part}/_published", {name: [folders[archived]] for name, folders in stored.items()})

    archive = graph_store.read_graph(spark, f"{root}/archive", graph.schema)
    placed, lines = archive.relation("PLACED_BY"), archive.edges["PART_OF"].groupBy(F.col("dst").alias("src")).agg(F.count("*").alias("n"))
    return neighbour_stats(placed, [
        F.count("*").alias("orders"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"), F.sum("total").alias("total"),
        F.max("ordered").alias("last_ordered")], [], links(placed, ["total", "ordered"]).join(lines, "src", "left"), ["id", "name"])


def archive_settled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the order graph and archive its settled customers."""
    root = scratch_dir(spark, "orders")
    load_orders(spark, tables_dir, f"{root}/loaded")
    return archive_settled(graph_store.read_graph(spark, f"{root}/loaded", ORDER_GRAPH), root)


_JUDGED_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM lineitem),
lacking AS (SELECT l_orderkey FROM l GROUP BY l_orderkey
            HAVING bool_or(l_quantity IS NULL OR isnan(l_quantity) OR l_extendedprice IS NULL OR isnan(l_extendedprice))),
c AS (SELECT *, c_name IS NOT NULL AS ok FROM customer),
o AS (SELECT *, o_totalprice IS NOT NULL AND NOT isnan(o_totalprice) AND COALESCE(o_custkey IN (SELECT c_custkey FROM c WHERE ok), false)
                AND o_orderkey NOT IN (SELECT l_orderkey FROM lacking) AS ok FROM orders),
li AS (SELECT *, l_orderkey IN (SELECT o_orderkey FROM o WHERE ok) AS ok FROM l)
"""

# Nodes and edges written and rejected per type.
ORDER_GRAPH_COUNTS_SQL = _JUDGED_ORDERS_SQL + """
SELECT 'Customer' AS type, count(*) FILTER (WHERE ok) AS written, count(*) FILTER (WHERE NOT ok) AS rejected FROM c
UNION ALL SELECT 'Order', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM o
UNION ALL SELECT 'OrderLine', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM li
UNION ALL SELECT 'PLACED_BY', count(*) FILTER (WHERE ok), 0 FROM o
UNION ALL SELECT 'PART_OF', count(*) FILTER (WHERE ok), 0 FROM li
"""

# Settled customers with their orders, lines, order total and last order.
SETTLED_CUSTOMERS_SQL = _JUDGED_ORDERS_SQL + """
, per AS (SELECT l_orderkey, count(*) AS n FROM li WHERE ok GROUP BY l_orderkey)
SELECT CAST(c_custkey AS VARCHAR) AS id, c_name AS name, count(*) AS orders, CAST(COALESCE(sum(n), 0) AS BIGINT) AS lines,
       sum(o_totalprice) AS total, CAST(max(o_orderdate) AS DATE) AS last_ordered
FROM c JOIN o ON o_custkey = c_custkey LEFT JOIN per ON l_orderkey = o_orderkey
WHERE c.ok AND o.ok GROUP BY c_custkey, c_name
HAVING bool_and(o_orderstatus IS NOT NULL AND o_orderstatus <> 'O')
"""
