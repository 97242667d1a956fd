"""Bulk graph changes as pure functions from a graph (plus changes) to a new graph.

Changes are joins and unions over the node and edge tables: Parquet tables
have no UPDATE, DELETE or MERGE, and a set-based change scales with the
table, not with the number of requests.  Predicates use three-valued logic:
a node changes only where its predicate is true.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.functions.logic import is_true
from graphload.model import INVOICE, Graph, NodeType, Relation, labels_literal


def set_fields(nodes: DataFrame, updates: list[tuple[Column, dict[str, Column]]]) -> DataFrame:
    """Apply updates `(predicate, {field: new value})`, all judged on the original values.

    A field an update omits is kept; an explicit null clears it.  Adds
    `_changed`, true where any value differs from the original.
    """
    new_cols = {}
    for pred, assignments in updates:
        for field, value in assignments.items():
            base = new_cols.get(field, F.col(field))
            new_cols[field] = F.when(is_true(pred), value).otherwise(base)
    out = nodes.withColumns({f"_new_{k}": v for k, v in new_cols.items()})
    changed = F.lit(False)
    for k in new_cols:
        changed = changed | ~F.col(f"_new_{k}").eqNullSafe(F.col(k))
    out = out.withColumn("_changed", changed)
    for k in new_cols:
        out = out.withColumn(k, F.col(f"_new_{k}")).drop(f"_new_{k}")
    return out


ARITHMETIC = {
    "add": lambda p, v: p + v,
    "subtract": lambda p, v: p - v,
    "multiply": lambda p, v: p * v,
    "divide": lambda p, v: p / v,
}


def arithmetic_update(nodes: DataFrame, pred: Column, field: str, op: str, operand: Column) -> DataFrame:
    """Combine `field` with an operand on matching nodes.  A null or NaN field value, a null
    operand, or a zero divisor rejects that node's update and keeps the value.

    Returns the matching nodes only, with the new value and `_status`.
    """
    current = F.col(field)
    rejected = current.isNull() | F.isnan(current) | operand.isNull()
    if op == "divide":
        rejected = rejected | (operand == 0)
    matched = nodes.where(is_true(pred))
    return matched.withColumn("_status", F.when(rejected, "rejected").otherwise("updated")).withColumn(
        field, F.when(rejected, current).otherwise(ARITHMETIC[op](current, operand))
    )


def update_neighbours(rel: Relation, pred: Column, edge_set: dict[str, Column], far_set: dict[str, Column]) -> Graph:
    """Set properties on the edges of matching near nodes and on the nodes at their other end."""
    targets = rel.nodes_at(rel.near).where(is_true(pred)).select(F.col("_nid").alias(rel.near), F.lit(True).alias("_hit"))
    edges = rel.edges.join(targets, rel.near, "left")
    for k, v in edge_set.items():
        edges = edges.withColumn(k, F.when(F.col("_hit"), v).otherwise(F.col(k)))
    touched = (
        rel.edges.join(targets.select(rel.near), rel.near, "left_semi")
        .select(F.col(rel.far).alias("_nid")).distinct().withColumn("_hit", F.lit(True))
    )
    far = rel.nodes_at(rel.far)
    nodes = far.join(touched, "_nid", "left")
    for k, v in far_set.items():
        nodes = nodes.withColumn(k, F.when(F.col("_hit"), v).otherwise(F.col(k)))
    return rel.graph.with_edges(rel.edge, edges.select(*rel.edges.columns)).with_nodes(
        rel.type_at(rel.far).name, nodes.select(*far.columns))


def create_neighbours(rel: Relation, pred: Column, new: DataFrame, owner: str) -> Graph:
    """Create nodes linked to matching near nodes as part of an update.

    `new` holds the properties of the nodes and their edges; those it lacks are null.  Its column
    `owner` names the near node by key; a row that names no matching one is not created.
    """
    near, far = rel.type_at(rel.near), rel.type_at(rel.far)
    targets = rel.nodes_at(rel.near).where(is_true(pred)).select(F.col("_nid").alias("_owner"), F.col(near.key).alias(owner))
    created = new.join(targets, owner)
    held = lambda fields: [
        (F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields.fields]
    nodes = created.select(F.col(far.key).alias("_nid"), labels_literal(far).alias("_labels"), *held(far.fields))
    edges = created.select(
        F.col(far.key).alias(rel.far), F.col("_owner").alias(rel.near), *held(rel.graph.schema.edges[rel.edge].fields))
    return rel.graph.with_nodes(far.name, rel.nodes_at(rel.far).unionByName(nodes)).with_edges(
        rel.edge, rel.edges.unionByName(edges))


def connect(edges: DataFrame, links: DataFrame) -> DataFrame:
    """Link (src, dst, date) pairs: every existing edge of a pair is replaced by the new one."""
    kept = edges.join(links.select("src", "dst"), ["src", "dst"], "left_anti")
    return kept.unionByName(links.select(*edges.columns))


def disconnect(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Remove every edge between the given (src, dst) pairs."""
    return edges.join(pairs.select("src", "dst").distinct(), ["src", "dst"], "left_anti")


def latest_per(df: DataFrame, keys: list[str], seq: str, cols: list[str]) -> DataFrame:
    """Per key, the columns of the row with the highest `seq` (map-side combined)."""
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_last")
    ).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def new_nodes(node_type: NodeType, keys: DataFrame) -> DataFrame:
    """Nodes for the distinct keys given (text), with all other fields null."""
    key = node_type.key
    return keys.select(F.col(key).cast("string").alias(key)).distinct().select(
        F.col(key).alias("_nid"), labels_literal(node_type).alias("_labels"),
        *[F.col(key) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in node_type.fields.fields])


def delete_nodes(graph: Graph, doomed: dict[str, DataFrame]) -> tuple[Graph, dict[str, DataFrame]]:
    """Delete nodes (`_nid` frames by node type) and every edge touching them; neighbours stay.

    Edges are flagged against the deleted ids of both ends, then split into kept and removed.
    Returns the new graph and the removed rows of each table with a deleted end.
    """
    removed, g = {}, graph
    ids = {name: df.select("_nid").distinct() for name, df in doomed.items()}
    for name, gone in ids.items():
        removed[name] = graph.nodes[name].join(gone, "_nid", "left_semi")
        g = g.with_nodes(name, graph.nodes[name].join(gone, "_nid", "left_anti"))
    for name, edges in graph.edges.items():
        flagged, touched = edges, []
        for end in ("dst", "src"):
            if (node_type := getattr(graph.schema.edges[name], end)) in ids:
                hit = ids[node_type].select(F.col("_nid").alias(end), F.lit(True).alias(f"_{end}"))
                flagged, touched = flagged.join(hit, end, "left"), [*touched, F.col(f"_{end}").isNotNull()]
        if touched:
            gone = functools.reduce(lambda a, b: a | b, touched)
            removed[name] = flagged.where(gone).select(*edges.columns)
            g = g.with_edges(name, flagged.where(~gone).select(*edges.columns))
    return g, removed


def upsert_nodes(
    nodes: DataFrame, requests: DataFrame, key: str, seq: str, fields: list[str], node_type: NodeType = INVOICE,
) -> DataFrame:
    """Keyed upsert: per key the request with the highest `seq` overwrites `fields` (nulls
    included) on a matching node, or inserts a node.  Nodes keep their `_nid`.

    Returns nodes with `_created`.
    """
    winners = latest_per(requests, [key], seq, fields).withColumn("_req", F.lit(True))
    stored = nodes.withColumn("_stored", F.lit(True))
    merged = stored.alias("n").join(winners.alias("r"), F.col(f"n.{key}") == F.col(f"r.{key}"), "full_outer")
    req = F.col("r._req").isNotNull()
    out_cols = [
        F.coalesce(F.col("n._nid"), F.col(f"r.{key}")).alias("_nid"),
        F.coalesce(F.col("n._labels"), labels_literal(node_type)).alias("_labels"),
        F.coalesce(F.col(f"n.{key}"), F.col(f"r.{key}")).alias(key),
    ]
    for f in fields:
        out_cols.append(F.when(req, F.col(f"r.{f}")).otherwise(F.col(f"n.{f}")).alias(f))
    out_cols.append(F.col("n._stored").isNull().alias("_created"))
    return merged.select(*out_cols)


def graph_diff(before: Graph, after: Graph) -> DataFrame:
    """Per table, rows present only after (added) and only before (removed), comparing whole rows; a
    changed row counts once in each.  Each table's two versions are grouped once, counting rows on
    either side."""
    tables = lambda graph: {**graph.nodes, **graph.edges}
    old, parts = tables(before), []
    for name, df in tables(after).items():
        cols = [c for c in df.columns if c != "_labels"]
        both = df.select(*cols, F.lit(1).alias("_more")).unionByName(old[name].select(*cols, F.lit(-1).alias("_more")))
        more = both.groupBy(*cols).agg(F.sum("_more").alias("_more"))
        count = lambda sign: F.coalesce(F.sum(F.greatest(sign * F.col("_more"), F.lit(0))), F.lit(0))
        parts.append(more.agg(count(1).alias("added"), count(-1).alias("removed")).select(F.lit(name).alias("table"), "added", "removed"))
    return functools.reduce(DataFrame.unionByName, parts)
