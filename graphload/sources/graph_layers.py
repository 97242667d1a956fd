"""A loaded invoice graph kept as layers: a complete base, and later layers that hold only what changed.

A layer is a published graph with a list of the invoices it decides.  Of each invoice and its items, the
last layer that decides it counts: one that holds it replaces it, one that lists it without holding it
removes it.  So a change writes nothing of the unchanged invoices, and leaving a layer out again undoes it
without touching the others.

In a loaded graph an invoice's `_nid` is its id, and its items carry that id as `invoiceId`.  Layers are
read with one join per table to the ids that later layers decide, which is as small as the changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.model import INVOICE_GRAPH, Graph
from graphload.sources import graph_store

#: The column of each table that names the invoice a row belongs to.
OWNER = {"Invoice": "id", "InvoiceItem": "invoiceId", "BELONGS_TO": "dst"}


def write_layer(graph: Graph, ids: DataFrame, root: str, from_stored: dict | None = None) -> str:
    """Write `graph`, the new state of the invoices `ids` (column id), as a layer at `root`; `from_stored` as
    in `write_graph`."""
    spark = ids.sparkSession
    if graph_store.committed_attempt(spark, f"{root}/_decided") is None:
        graph_store.write_attempt(ids.select("id").distinct(), f"{root}/_decided")
    graph_store.write_graph(graph, root, from_stored=from_stored)
    return root


def decided(spark: SparkSession, layers: list[str], first: int = 0) -> DataFrame:
    """The ids that any of `layers` decides, with the number of the last one that does, from `first`."""
    each = [spark.read.schema("id string").parquet(graph_store.committed_attempt(spark, f"{layer}/_decided")).withColumn("layer", F.lit(n))
            for n, layer in enumerate(layers, first)]
    return reduce(DataFrame.unionByName, each).groupBy("id").agg(F.max("layer").alias("layer"))


def latest(tables: list[DataFrame], owner: str, last: DataFrame | None) -> DataFrame:
    """The rows of one table, given per layer, whose invoice no later layer decides."""
    if last is None:
        return tables[0]
    rows = reduce(DataFrame.unionByName, [df.withColumn("_layer", F.lit(n)) for n, df in enumerate(tables)])
    last = last.select(F.col("id").alias(owner), F.col("layer").alias("_last"))
    return rows.join(last, owner, "left").where(F.col("_layer") == F.coalesce("_last", F.lit(0))).select(*tables[0].columns)


def read_layers(spark: SparkSession, layers: list[str]) -> Graph:
    """The graph that `layers` make up, the base first."""
    graphs = [graph_store.read_graph(spark, layer) for layer in layers]
    last = decided(spark, layers[1:], 1) if len(layers) > 1 else None
    pick = lambda kind, name: latest([getattr(g, kind)[name] for g in graphs], OWNER[name], last)
    return Graph(INVOICE_GRAPH, {n: pick("nodes", n) for n in INVOICE_GRAPH.nodes}, {n: pick("edges", n) for n in INVOICE_GRAPH.edges})


def publish(spark: SparkSession, layers: list[str], path: str) -> None:
    """Write down at `path` which layers make up a graph."""
    graph_store.write_pointer(spark, path, {f"{n:06d}": [layer] for n, layer in enumerate(layers)})


def published(spark: SparkSession, path: str) -> list[str]:
    return [layer for _, (layer,) in sorted(graph_store.read_pointer(spark, path).items())]
