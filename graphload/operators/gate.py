"""Validation and load of nodes under any declared schema.

Nodes come as one DataFrame per type with `_nid`, the declared fields and, for each edge type that
starts there, a column of its name holding the `_nid` of the node it leads to.  A node is rejected if it

* lacks a required field (a NaN counts as lacking),
* has a part, as declared by the edge type, that is rejected for this reason, or
* needs an edge to a node that is missing or itself rejected.

So an order with one bad line is rejected with all its lines, and so are the orders of a rejected
customer.  Everything is judged before any node table is written.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.model import Graph, GraphSchema, NodeType, labels_literal
from graphload.sources import graph_store


def lacks_required(node_type: NodeType) -> Column:
    """True where a required field is null or NaN."""
    def lacks(name: str) -> Column:
        c = F.col(name)
        return c.isNull() | F.isnan(c) if isinstance(node_type.fields[name].dataType, T.DoubleType) else c.isNull()

    return functools.reduce(lambda a, b: a | b, map(lacks, node_type.required), F.lit(False))


def with_flaws(schema: GraphSchema, nodes: dict[str, DataFrame], name: str) -> DataFrame:
    """Nodes of one type with `_reason`: required, part or null, without looking at where their edges lead."""
    found = nodes[name].withColumn("_reason", F.when(lacks_required(schema.nodes[name]), "required"))
    for edge in schema.edges.values():
        if edge.parts and edge.dst == name:
            flawed = with_flaws(schema, nodes, edge.src).where("_reason IS NOT NULL").select(F.col(edge.name).alias("_nid")).distinct()
            found = found.join(flawed.withColumn("_part", F.lit(True)), "_nid", "left").withColumn(
                "_reason", F.coalesce("_reason", F.when(F.col("_part"), "part"))).drop("_part")
    return found


def judge(schema: GraphSchema, nodes: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Every type's nodes with `_reason`, null if accepted; written once, under `root`/_checked."""
    judged: dict[str, DataFrame] = {}
    while len(judged) < len(nodes):
        before = len(judged)
        for name in nodes:
            leaving = [e for e in schema.edges.values() if e.src == name and e.per_src[0]]
            if name in judged or any(e.dst not in judged for e in leaving):
                continue
            found = with_flaws(schema, nodes, name)
            for edge in leaving:
                ends = judged[edge.dst].where("_reason IS NULL").select(F.col("_nid").alias(edge.name), F.lit(True).alias("_end"))
                found = found.join(ends, edge.name, "left").withColumn(
                    "_reason", F.coalesce("_reason", F.when(F.col("_end").isNull(), edge.name))).drop("_end")
            spark, folder = found.sparkSession, f"{root}/_checked/{name}"
            done = graph_store.committed_attempt(spark, folder) or graph_store.write_attempt(found, folder)
            judged[name] = spark.read.parquet(done)
        if len(judged) == before:
            raise ValueError("node types need each other in a circle")
    return judged


def load_nodes(schema: GraphSchema, nodes: dict[str, DataFrame], root: str) -> DataFrame:
    """Judge `nodes`, set the rejected ones aside, write and publish the rest with their edges under `root`.

    Returns one row per node and edge type: type, written, rejected.  Restarting after a stop under the
    same `root` keeps what is complete.
    """
    judged = judge(schema, nodes, root)
    for name, df in judged.items():
        if graph_store.committed_attempt(df.sparkSession, f"{root}/_quarantine/{name}") is None:
            graph_store.write_attempt(df.where("_reason IS NOT NULL"), f"{root}/_quarantine/{name}")
    accepted = {name: df.where("_reason IS NULL") for name, df in judged.items()}
    graph = Graph(
        schema,
        {name: accepted[name].select("_nid", labels_literal(t).alias("_labels"), *t.fields.names) for name, t in schema.nodes.items()},
        {name: accepted[e.src].where(F.col(name).isNotNull()).select(F.col("_nid").alias("src"), F.col(name).alias("dst"), *[
            F.lit(None).cast(f.dataType).alias(f.name) for f in e.fields.fields]) for name, e in schema.edges.items()})
    graph_store.write_graph(graph, root)
    counts = [df.agg(F.lit(name).alias("type"), F.count_if(F.col("_reason").isNull()).alias("written"),
                     F.count_if(F.col("_reason").isNotNull()).alias("rejected")) for name, df in judged.items()]
    stored = graph_store.read_graph(df.sparkSession, root, schema)
    counts += [df.agg(F.lit(name).alias("type"), F.count("*").alias("written"), F.lit(0).cast("long").alias("rejected"))
               for name, df in stored.edges.items()]
    return functools.reduce(DataFrame.unionByName, counts)
