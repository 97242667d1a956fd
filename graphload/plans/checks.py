"""Constraint checks over the stored tables and arriving payloads, and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.functions.json_shape import field_paths, is_complete_json, json_type
from graphload.functions.parse import id_text
from graphload.model import INVOICE, INVOICE_GRAPH, INVOICE_ITEM, GraphSchema, labels_literal
from graphload.operators import constraints as cs
from graphload.operators.infer import derive_schema, edge_profile, node_profile, schema_breaches
from graphload.plans.graph_sql import with_graph
from graphload.plans.load import run_load
from graphload.plans.reads import stored_graph
from graphload.session import scratch_dir
from graphload.sources import graph_store
from graphload.sources.tables import Tables

# Field paths of a create request: id, issued, pos and items.create[].node{...}.
DECLARED_PAYLOAD_PATHS = (
    "id", "issued", "pos", "items", "items.create", "items.create.node",
    "items.create.node.itemId", "items.create.node.invoiceId",
    "items.create.node.price", "items.create.node.quantity",
)


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose non-null invoice reference names no invoice."""
    t = Tables(spark, tables_dir)
    return cs.foreign_key(t.invoice_items, "id", "invoice_id", t.invoices, "id", "invoice_items")


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null required fields of item nodes: itemId, invoiceId, price, quantity."""
    items = Tables(spark, tables_dir).invoice_items
    fields = {"itemId": F.col("id"), "invoiceId": F.col("invoice_id"), "price": F.col("price"),
              "quantity": F.col("quantity")}
    return cs.required(items, "InvoiceItem", id_text("id"), fields)


def check_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items without exactly one edge to an existing invoice; stored edges missing an end."""
    t = Tables(spark, tables_dir)
    return cs.cardinality(t.invoice_items, t.invoices, t.belongs_to)


def payload_violations(payloads: DataFrame) -> DataFrame:
    """Malformed bodies, and undeclared field paths (the outermost undeclared key of each)."""
    malformed = payloads.where(~is_complete_json("body"))
    paths = field_paths(payloads, "body", ["payload_id"])
    declared = F.array(*[F.array(*map(F.lit, p.split("."))) for p in DECLARED_PAYLOAD_PATHS])
    parent = F.slice("keys", 1, F.size("keys") - 1)
    undeclared = paths.where(
        ~F.array_contains(declared, F.col("keys"))
        & ((F.size("keys") == 1) | F.array_contains(declared, parent))
    ).select("payload_id", "path").distinct()
    return cs.union_all([
        cs.violations(malformed, "payload", id_text("payload_id"), "malformed", F.lit(None)),
        cs.violations(undeclared, "payload", id_text("payload_id"), "undeclared", F.col("path")),
    ])


def check_payload_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create requests whose body is not one complete JSON value, and undeclared fields."""
    return payload_violations(Tables(spark, tables_dir).invoice_payloads)


def infer_payload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path in the complete JSON bodies: its types, bodies holding it, mandatory."""
    payloads = Tables(spark, tables_dir).invoice_payloads
    paths = field_paths(payloads, "body", ["payload_id"])
    counted = payloads.where(is_complete_json("body")).agg(F.count("*").alias("_all"))
    per = paths.groupBy("path").agg(
        F.array_sort(F.collect_set("type")).alias("types"),
        F.count_distinct("payload_id").alias("bodies"),
    )
    return per.crossJoin(counted).select(
        "path", "types", "bodies", (F.col("bodies") == F.col("_all")).alias("mandatory")
    )


def nodes_as_sent(payloads: DataFrame) -> DataFrame:
    """(labels, properties): a node per invoice and item of every complete JSON object, with whatever
    properties it carries.  Bodies that repeat a key within one object are left out."""
    properties = lambda v: v.try_cast("map<string,variant>")
    bodies = payloads.where(is_complete_json("body")).select(properties(F.parse_json("body")).alias("p")).where("p IS NOT NULL")
    nodes = F.transform(
        F.try_variant_get(F.col("p")["items"], "$.create", "array<variant>"), lambda e: properties(F.try_variant_get(e, "$.node", "variant")))
    items = bodies.select(F.explode(nodes).alias("p")).where("p IS NOT NULL")
    return bodies.select(labels_literal(INVOICE).alias("labels"), F.map_filter("p", lambda k, _: k != "items").alias("properties")).unionByName(
        items.select(F.array(F.lit(INVOICE_ITEM.name)).alias("labels"), F.col("p").alias("properties")))


def schema_departures(nodes: DataFrame, schema: GraphSchema = INVOICE_GRAPH) -> DataFrame:
    """Where stored nodes (labels, properties) depart from the declared node types: per label,
    property and rule (undeclared, type, required), how many nodes do.  A null value counts as absent.

    Numbers are declared as numbers, everything else as text."""
    declared = {
        name: {f.name: "number" if isinstance(f.dataType, T.DoubleType) else "string" for f in t.fields.fields}
        for name, t in schema.nodes.items()}
    table = F.create_map(*[x for name, types in declared.items() for x in (
        F.lit(name), F.create_map(*[F.lit(y) for pair in types.items() for y in pair]))])
    required = F.create_map(*[x for name, t in schema.nodes.items() for x in (F.lit(name), F.array(*map(F.lit, t.required)))])
    breach = lambda name, rule: F.struct(name.alias("property"), F.lit(rule).alias("rule"))
    held = nodes.select(F.explode("labels").alias("entity"), "properties").select(
        "entity", F.filter(F.transform(F.map_entries("properties"), lambda e: F.struct(e["key"].alias("k"), json_type(e["value"]).alias("t"))),
                           lambda e: e["t"] != "null").alias("held"))
    types, names = table[F.col("entity")], F.transform("held", lambda e: e["k"])
    breaches = F.concat(
        F.transform(F.filter("held", lambda e: types[e["k"]].isNull()), lambda e: breach(e["k"], "undeclared")),
        F.transform(F.filter("held", lambda e: types[e["k"]] != e["t"]), lambda e: breach(e["k"], "type")),
        F.transform(F.array_except(required[F.col("entity")], names), lambda k: breach(k, "required")))
    return held.select("entity", F.inline(breaches)).groupBy("entity", "property", "rule").agg(F.count("*").alias("nodes"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the nodes of all create requests unchecked, then report from the stored nodes alone
    where they depart from the declared schema."""
    path = scratch_dir(spark, "unchecked-nodes")
    nodes_as_sent(Tables(spark, tables_dir).invoice_payloads).write.parquet(path)
    return schema_departures(spark.read.parquet(path))


def infer_node_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label set of the stored graph, each property, its types and whether every node has it."""
    return node_profile(stored_graph(spark, tables_dir, with_edges=False))


def infer_edge_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge type of the stored graph, its end label sets and each property's types."""
    return edge_profile(stored_graph(spark, tables_dir))


def rebuild_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the stored graph: per label set and edge type, each property's types and
    whether every node or edge has it."""
    g = stored_graph(spark, tables_dir)
    return node_profile(g).unionByName(edge_profile(g))


def check_by_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive a schema from the loaded graph, which has passed every check, write it down, and hold the
    stored graph to it: per rule, how many members break it."""
    t = Tables(spark, tables_dir)
    root = scratch_dir(spark, "model-graph")
    run_load(spark, t.invoices, t.invoice_items, root)
    graph_store.write_schema(spark, derive_schema(graph_store.read_graph(spark, root)), f"{root}/_schema")
    breaches = schema_breaches(stored_graph(spark, tables_dir), graph_store.read_schema(spark, f"{root}/_schema"))
    return breaches.select("entity", "property", "rule", "broken")


# ---------------------------------------------------------------------------
# Reference SQL

# Items whose invoice reference names no invoice.
DANGLING_ITEM_REFERENCES_SQL = """
SELECT 'invoice_items' AS entity, CAST(id AS VARCHAR) AS key, 'foreign_key' AS rule, 'invoice_id' AS field,
       CAST(invoice_id AS VARCHAR) AS detail
FROM invoice_items WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices)
"""

# Null required fields of item nodes.
NULL_REQUIRED_ITEM_FIELDS_SQL = """
SELECT 'InvoiceItem' AS entity, CAST(id AS VARCHAR) AS key, 'required' AS rule, f AS field,
       CAST(NULL AS VARCHAR) AS detail
FROM (
    SELECT id, 'itemId' AS f FROM invoice_items WHERE id IS NULL
    UNION ALL SELECT id, 'invoiceId' FROM invoice_items WHERE invoice_id IS NULL
    UNION ALL SELECT id, 'price' FROM invoice_items WHERE price IS NULL
    UNION ALL SELECT id, 'quantity' FROM invoice_items WHERE quantity IS NULL
)
"""

# Items without exactly one live edge, and edges with a missing end.
EDGE_CARDINALITY_SQL = """
WITH pairs AS (SELECT DISTINCT item_id, invoice_id FROM belongs_to),
live AS (SELECT item_id, count(*) AS n FROM pairs WHERE invoice_id IN (SELECT id FROM invoices) GROUP BY item_id)
SELECT 'InvoiceItem' AS entity, CAST(i.id AS VARCHAR) AS key, 'cardinality' AS rule, 'invoice' AS field,
       CAST(COALESCE(live.n, 0) AS VARCHAR) AS detail
FROM invoice_items i LEFT JOIN live ON live.item_id = i.id WHERE COALESCE(live.n, 0) <> 1
UNION ALL
SELECT 'BELONGS_TO', CAST(item_id AS VARCHAR) || '->' || CAST(invoice_id AS VARCHAR), 'missing_end', 'src', NULL
FROM pairs WHERE item_id NOT IN (SELECT id FROM invoice_items)
UNION ALL
SELECT 'BELONGS_TO', CAST(item_id AS VARCHAR) || '->' || CAST(invoice_id AS VARCHAR), 'missing_end', 'dst', NULL
FROM pairs WHERE invoice_id NOT IN (SELECT id FROM invoices)
"""


def _profile_sql(entity: str, table: str, props: list[tuple[str, str, str]], src=None, dst=None) -> str:
    ends = f"'{src}' AS src, '{dst}' AS dst" if src else "CAST(NULL AS VARCHAR) AS src, CAST(NULL AS VARCHAR) AS dst"
    return "\nUNION ALL\n".join(
        f"SELECT '{entity}' AS entity, '{p}' AS property, ['{t}'] AS types, "
        f"count({expr}) = count(*) AS mandatory, {ends} FROM {table} HAVING count({expr}) > 0"
        for p, t, expr in props
    )


# Profile of the stored graph: properties, types, mandatory, edge ends.
GRAPH_PROFILE_SQL = (
    "WITH e AS (SELECT DISTINCT * FROM belongs_to WHERE item_id IN (SELECT id FROM invoice_items) "
    "AND invoice_id IN (SELECT id FROM invoices))\n"
    + _profile_sql("Invoice", "invoices", [("id", "String", "id"), ("issued", "Date", "issue_date"),
                                           ("pos", "String", "pos")])
    + "\nUNION ALL\n"
    + _profile_sql("InvoiceItem:PGInvoice", "invoice_items",
                   [("itemId", "String", "id"), ("invoiceId", "String", "invoice_id"),
                    ("price", "Float", "price"), ("quantity", "Float", "quantity"),
                    ("total", "Float", "CAST(NULL AS DOUBLE)")])
    + "\nUNION ALL\n"
    + _profile_sql("BELONGS_TO", "e", [("date", "Date", "date")], "InvoiceItem:PGInvoice", "Invoice")
)

# Node part and edge part of the profile.
NODE_PROFILE_SQL = "SELECT * FROM (" + GRAPH_PROFILE_SQL + ") WHERE entity <> 'BELONGS_TO'"
EDGE_PROFILE_SQL = "SELECT * FROM (" + GRAPH_PROFILE_SQL + ") WHERE entity = 'BELONGS_TO'"

# Members of the stored graph that break a rule which the loaded graph keeps.
_LOADED_PROPERTIES = {
    "Invoice": {"id": "id", "issued": "issued", "pos": "pos"},
    "InvoiceItem": {"itemId": "itemId", "invoiceId": "invoiceId", "price": "price", "quantity": "quantity", "total": "CAST(NULL AS DOUBLE)"},
}


def _derived_rules_sql() -> str:
    parts = []
    for entity, props in _LOADED_PROPERTIES.items():
        model, checked, end = ("mi", "inv", "dst") if entity == "Invoice" else ("mt", "it", "src")
        for p, c in props.items():
            row = f"SELECT '{entity}' AS entity, '{p}' AS property,"
            parts += [
                f"{row} 'required' AS rule, (SELECT count(*) - count({c}) FROM {checked}) AS broken FROM {model} HAVING count(*) > 0 AND count({c}) = count(*)",
                f"{row} 'unique', (SELECT COALESCE(CAST(sum(n) AS BIGINT), 0) FROM (SELECT count(*) AS n FROM {checked} WHERE {c} IS NOT NULL "
                f"GROUP BY {c} HAVING count(*) > 1)) FROM {model} HAVING count(*) > 0 AND count(DISTINCT {c}) = count(*)",
                f"{row} 'undeclared', (SELECT count({c}) FROM {checked}) FROM {model} HAVING count({c}) = 0 AND (SELECT count({c}) FROM {checked}) > 0"]
        key = "id" if entity == "Invoice" else "itemId"
        per = lambda nodes, edges: f"(SELECT {key}, count(e.{end}) AS n FROM {nodes} LEFT JOIN {edges} e ON e.{end} = {key} GROUP BY {key})"
        for rule, broken in (("some_edge", "n = 0"), ("single_edge", "n > 1")):
            parts.append(f"SELECT '{entity}', NULL, '{rule}', (SELECT count(*) FILTER (WHERE {broken}) FROM {per(checked, 'e')}) "
                         f"FROM {per(model, 'me')} HAVING count(*) > 0 AND count(*) FILTER (WHERE {broken}) = 0")
    parts.append("SELECT 'BELONGS_TO', 'date', 'undeclared', count(date) FROM e HAVING count(date) > 0")
    return "\nUNION ALL ".join(parts)


DERIVED_RULE_BREACHES_SQL = with_graph("""
, ok AS (SELECT invoiceId FROM it JOIN inv ON inv.id = it.invoiceId GROUP BY invoiceId
         HAVING count(*) = count(nprice) AND count(*) = count(quantity)),
mi AS (SELECT * FROM inv WHERE id IN (SELECT invoiceId FROM ok)),
mt AS (SELECT * FROM it WHERE invoiceId IN (SELECT invoiceId FROM ok)),
me AS (SELECT itemId AS src, invoiceId AS dst FROM mt)
""" + _derived_rules_sql())
