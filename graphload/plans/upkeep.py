"""Upkeep of a stored invoice graph: merge duplicate invoices, turn a text property into nodes, and bring
together edits of the source and of the graph."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.functions.parse import id_text
from graphload.model import INVOICE, INVOICE_GRAPH, EdgeType, Graph, GraphSchema, NodeType, Relation, labels_literal
from graphload.operators.aggregate import neighbour_stats
from graphload.operators.infer import schema_breaches
from graphload.operators.mutate import upsert_nodes
from graphload.operators.traverse import links
from graphload.plans.deliveries import deliver_days
from graphload.plans.files import written
from graphload.plans.load import run_load
from graphload.plans.reads import stored_graph
from graphload.session import checkpoint_root, scratch_dir
from graphload.sources import graph_store
from graphload.sources.dropped_files import load_invoice_lines
from graphload.sources.tables import Tables

# ---------------------------------------------------------------------------
# Duplicates


def merge_duplicates(rel: Relation, version: str, tie: str) -> Graph:
    """One node per key at the near end, with the fields of the highest `version` and everything its
    duplicates were linked to.  Far nodes that then share a key under one node become one as well, with the
    values of the highest `version`, then `tie`.  Both node types carry the column `version`.

    What remains at each end is stored once, since several tables of the result come from it."""
    near, far = rel.type_at(rel.near), rel.type_at(rel.far)
    nodes, others = rel.nodes_at(rel.near), rel.nodes_at(rel.far)
    last = nodes.groupBy(near.key).agg(F.max_by(F.struct(*[c for c in nodes.columns if c != near.key]), F.struct(version, "_nid")).alias("_last"))
    merged = written(last.select(near.key, "_last.*"))
    target = nodes.select(F.col("_nid").alias(rel.near), near.key).join(merged.select(near.key, F.col("_nid").alias("_to")), near.key).drop(near.key)
    held = rel.edges.join(target, rel.near).drop(rel.near).join(others.withColumnRenamed("_nid", rel.far), rel.far)
    fields = [c for c in held.columns if c not in ("_to", far.key)]
    kept = written(held.groupBy("_to", far.key).agg(F.max_by(F.struct(*fields), F.struct(version, tie, rel.far)).alias("_last")).select("_to", far.key, "_last.*"))
    edges = kept.select(F.col(rel.far), F.col("_to").alias(rel.near), *rel.graph.schema.edges[rel.edge].fields.names)
    return rel.graph.with_nodes(near.name, merged.select(*nodes.columns)).with_nodes(
        far.name, kept.withColumnRenamed(rel.far, "_nid").select(*others.columns)).with_edges(rel.edge, edges.select(*rel.edges.columns))


def create_only_loads(spark: SparkSession, tables_dir: str, root: str) -> Graph:
    """The graph that repeated loads leave when none replaces anything: the source tables, then each day's
    delivery.  Nodes carry `load`, the number of theirs."""
    t = Tables(spark, tables_dir)
    run_load(spark, t.invoices, t.invoice_items, f"{root}/base")
    roots = [f"{root}/base", *deliver_days(t, root).values()]
    graphs = [graph_store.read_graph(spark, r) for r in roots]
    apart = lambda df, n, *ids: df.withColumns({c: F.concat_ws("/", F.lit(n), c) for c in ids})
    together = lambda frames: reduce(DataFrame.unionByName, frames)
    return Graph(
        INVOICE_GRAPH,
        {name: together([apart(g.nodes[name], n, "_nid").withColumn("load", F.lit(n)) for n, g in enumerate(graphs)]) for name in INVOICE_GRAPH.nodes},
        {name: together([apart(g.edges[name], n, "src", "dst") for n, g in enumerate(graphs)]) for name in INVOICE_GRAPH.edges})


def merge_duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the duplicates that create-only loads leave; one row per invoice id that stood on several nodes.

    Fails if invoice ids are not unique afterwards."""
    root = scratch_dir(spark, "duplicate-invoices")
    graph = create_only_loads(spark, tables_dir, root)
    merged = merge_duplicates(graph.relation("BELONGS_TO"), "load", "price")
    plain = Graph(INVOICE_GRAPH, {n: df.drop("load") for n, df in merged.nodes.items()}, merged.edges)
    graph_store.write_graph(plain, f"{root}/merged")
    stored = graph_store.read_graph(spark, f"{root}/merged")
    ids = GraphSchema({"Invoice": INVOICE}, {})
    if not schema_breaches(Graph(ids, {"Invoice": stored.invoices}), ids).where("rule = 'unique' AND broken > 0").isEmpty():
        raise ValueError("invoice ids still repeat after merging")
    several = graph.invoices.groupBy("id").agg(F.count("*").alias("nodes")).where("nodes > 1")
    # Only invoices that stood on several nodes are reported, so only their links are followed.
    invoices = written(stored.invoices.join(several, "id"))
    edges = stored.belongs_to.join(invoices.select(F.col("_nid").alias("dst")), "dst", "left_semi")
    rel = stored.with_nodes("Invoice", invoices).with_edges("BELONGS_TO", edges).relation("BELONGS_TO")
    return neighbour_stats(
        rel, [F.count("*").alias("items"), F.sum("price").alias("price_total")], ["items"], links(rel, ["price"]), ["id", "nodes", "issued", "pos"],
    ).select("id", "nodes", "issued", "pos", "items", "price_total")


# ---------------------------------------------------------------------------
# Points of sale as nodes

POINT_OF_SALE = NodeType(
    "PointOfSale", ("PointOfSale",), "code", T.StructType([T.StructField("code", T.StringType(), False)]), required=("code",), unique=("code",))
SALES_GRAPH = GraphSchema(
    {"Invoice": INVOICE, "PointOfSale": POINT_OF_SALE},
    {"SOLD_AT": EdgeType("SOLD_AT", "Invoice", "PointOfSale", T.StructType([]), per_src=(0, 1))})


def codes_of(texts: DataFrame) -> DataFrame:
    """(pos, code) for each of the distinct `texts` (pos) that names a point of sale: its compatibility form
    in upper case without outer white space, so letter case and character width do not matter."""
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(code=[unicodedata.normalize("NFKC", p).upper().strip() for p in batch["pos"]])

    return texts.where("pos IS NOT NULL").select("pos").distinct().mapInPandas(code, "pos string, code string").where("code <> ''")


def split_out_points_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make each point of sale a node with an edge from each of its invoices; one row per such node."""
    invoices = stored_graph(spark, tables_dir, with_edges=False).invoices
    sold = invoices.join(codes_of(invoices), "pos").select(F.col("_nid").alias("src"), F.col("code").alias("dst"))
    codes = codes_of(invoices).select("code").distinct().select(F.col("code").alias("_nid"), labels_literal(POINT_OF_SALE).alias("_labels"), "code")
    root = scratch_dir(spark, "points-of-sale")
    graph_store.write_graph(Graph(SALES_GRAPH, {"Invoice": invoices, "PointOfSale": codes}, {"SOLD_AT": sold}), root)
    rel = graph_store.read_graph(spark, root, SALES_GRAPH).relation("SOLD_AT")
    return neighbour_stats(rel, [
        F.count_distinct("pos").alias("spellings"), F.count("*").alias("invoices"), F.min("issued").alias("first_issued"),
        F.max("issued").alias("last_issued")], ["spellings", "invoices"], links(rel, ["pos", "issued"]))


# ---------------------------------------------------------------------------
# Edits on both sides


def merge_edits(base: DataFrame, graph: DataFrame, source: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Each row of `base` with the edits that `graph` and `source` made to it, field by field.

    Per field f: f, the changed value, that of the graph if both changed it differently; f_origin (none,
    graph, source, both or conflict); and f_graph and f_source.  A key missing on a side has no edit there.
    """
    side = lambda df, name: df.select(key, F.struct(*fields).alias(name))
    rows = side(base, "base").join(side(graph, "graph"), key, "left").join(side(source, "source"), key, "left")
    out = [F.col(key)]
    for f in fields:
        old = F.col("base")[f]
        mine, theirs = (F.when(F.col(name).isNull(), old).otherwise(F.col(name)[f]) for name in ("graph", "source"))
        mine_new, theirs_new = ~mine.eqNullSafe(old), ~theirs.eqNullSafe(old)
        origin = F.when(mine_new & theirs_new, F.when(mine.eqNullSafe(theirs), "both").otherwise("conflict")).when(
            mine_new, "graph").when(theirs_new, "source").otherwise("none")
        out += [F.when(mine_new, mine).otherwise(theirs).alias(f), origin.alias(f"{f}_origin"), mine.alias(f"{f}_graph"), theirs.alias(f"{f}_source")]
    return rows.select(*out)


def delivered_corrections(daily_lines: DataFrame) -> DataFrame:
    """(id, issued, pos) as of the latest day whose accepted lines name the invoice exactly once."""
    checkpoint_root(daily_lines.sparkSession)
    typed = load_invoice_lines(daily_lines.drop("day"))[0].join(daily_lines.select("file", "line", "day").distinct(), ["file", "line"])
    per_day = typed.groupBy("id", "day").agg(F.count("*").alias("n"), F.first(F.struct(F.col("issue_date").alias("issued"), "pos")).alias("row"))
    return per_day.where("n = 1").groupBy("id").agg(F.max_by("row", "day").alias("row")).select(id_text("id").alias("id"), "row.*")


def sync_source_and_graph_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the source's corrections into a graph that users edited; one row per invoice edited on a side.

    Writes the resulting Invoice nodes, and the conflicts with both values."""
    t = Tables(spark, tables_dir)
    base = stored_graph(spark, tables_dir, with_edges=False).invoices
    requests = t.invoice_upserts.where("id IS NOT NULL").dropDuplicates()
    edited = upsert_nodes(base, requests, "id", "seq", ["issued", "pos"]).where("NOT _created")
    root = scratch_dir(spark, "synced-edits")
    merge_edits(base, edited, delivered_corrections(t.daily_invoice_csv), "id", ["issued", "pos"]).write.parquet(f"{root}/_merged")
    merged = spark.read.parquet(f"{root}/_merged")
    merged.select(F.col("id").alias("_nid"), labels_literal(INVOICE).alias("_labels"), "id", "issued", "pos").write.parquet(f"{root}/Invoice")
    merged.where("issued_origin = 'conflict' OR pos_origin = 'conflict'").write.parquet(f"{root}/_conflicts")
    return merged.where("issued_origin <> 'none' OR pos_origin <> 'none'").select("id", "issued", "issued_origin", "pos", "pos_origin")
