"""Schema inference from a stored graph.

Nodes are profiled per stored label set: every property present at least
once, whether the model declares it or not, the type names observed, and whether every node of that label set has
it (a null value means the property is absent).  Each edge type is profiled
with the label sets of its two ends.  Profiles are one aggregation pass per
table, so they cost the same as a count.

`derive_schema` turns a well-formed graph into a declared schema, which reads and checks accept like one
written by hand; `schema_breaches` counts what in another graph departs from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.model import EdgeType, Graph, GraphSchema, NodeType

# Graph type name reported for each Spark property type.
TYPE_NAMES = {
    T.StringType: "String",
    T.DateType: "Date",
    T.DoubleType: "Float",
    T.FloatType: "Float",
    T.LongType: "Int",
    T.IntegerType: "Int",
    T.BooleanType: "Boolean",
    T.TimestampType: "DateTime",
}


def _type_name(dt: T.DataType) -> str:
    for cls, name in TYPE_NAMES.items():
        if isinstance(dt, cls):
            return name
    return dt.simpleString()


def _properties(df: DataFrame, keys: tuple[str, ...]) -> list[T.StructField]:
    """The stored properties: every column but the keys, declared in the model or not."""
    return [f for f in df.schema.fields if f.name not in keys]


def _profile(df: DataFrame, entity: Column, props: list[T.StructField], src=None, dst=None) -> DataFrame:
    held = [F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(props)]
    wide = df.groupBy(entity.alias("entity")).agg(F.count("*").alias("_rows"), *held)
    rows = [
        F.struct(
            F.lit(f.name).alias("property"),
            F.array(F.lit(_type_name(f.dataType))).alias("types"),
            F.col(f"_n{i}").alias("_n"),
        )
        for i, f in enumerate(props)
    ]
    return wide.select("entity", "_rows", F.explode(F.array(*rows)).alias("r")).where(F.col("r._n") > 0).select(
        "entity",
        F.col("r.property").alias("property"),
        F.col("r.types").alias("types"),
        (F.col("r._n") == F.col("_rows")).alias("mandatory"),
        F.lit(src).cast("string").alias("src"),
        F.lit(dst).cast("string").alias("dst"),
    )


def _label_key(labels) -> str:
    return ":".join(sorted(labels))


def node_profile(graph: Graph) -> DataFrame:
    """One row per stored label set and property present at least once."""
    labels = F.array_join(F.array_sort("_labels"), ":")
    parts = [_profile(df, labels, _properties(df, ("_nid", "_labels"))) for df in graph.nodes.values()]
    return reduce(DataFrame.unionByName, parts)


def edge_profile(graph: Graph) -> DataFrame:
    """One row per edge type and property present at least once, with the end label sets."""
    parts = []
    for name, df in graph.edges.items():
        et = graph.schema.edges[name]
        src = _label_key(graph.schema.nodes[et.src].labels)
        dst = _label_key(graph.schema.nodes[et.dst].labels)
        parts.append(_profile(df, F.lit(name), _properties(df, ("src", "dst")), src, dst))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Deriving a declared schema from a well-formed graph


def _degrees(edges: DataFrame, end: str) -> DataFrame:
    return edges.groupBy(F.col(end).alias("_nid")).agg(F.count("*").alias("_edges"))


def _edges_of(graph: Graph, node_type: str) -> list[tuple[str, str]]:
    """(edge type, end) wherever nodes of the type can stand."""
    return [(name, end) for name, edge in graph.schema.edges.items() for end in ("src", "dst") if getattr(edge, end) == node_type]


def derive_schema(graph: Graph) -> GraphSchema:
    """The strictest schema that `graph` keeps to, from its data alone; of its own schema, only what
    connects what is used.

    A property that all members have is required; a required node property with no value twice is
    unique; each end of an edge type has the fewest and most edges seen, as none, one or any number.
    Properties no member has are left out, and a type without members gets no rules.
    """
    nodes, edges = {}, {}
    bounds = {name: {"per_src": (0, None), "per_dst": (0, None)} for name in graph.edges}
    for name, df in graph.nodes.items():
        props = _properties(df, ("_nid", "_labels"))
        held = [F.count(F.col(f"`{f.name}`")) for f in props]
        distinct = [F.count_distinct(F.col(f"`{f.name}`")) for f in props]
        rows, *counts = df.agg(F.count("*"), *held, *distinct).first()
        present = [f for f, n in zip(props, counts) if n]
        required = tuple(f.name for f, n in zip(props, counts) if rows and n == rows)
        unique = tuple(f.name for f, n in zip(props, counts[len(props):]) if rows and n == rows)
        labels = df.select("_labels").first()
        nodes[name] = NodeType(
            name, tuple(labels[0]) if labels else (name,), (unique or required or ("_nid",))[0],
            T.StructType([T.StructField(f.name, f.dataType, f.name not in required) for f in present]), required, unique)
        for edge, end in _edges_of(graph, name) if rows else ():
            linked, most = df.join(_degrees(graph.edges[edge], end), "_nid").agg(F.count("*"), F.max("_edges")).first()
            bounds[edge][f"per_{end}"] = int(linked == rows), None if (most or 0) > 1 else 1
    for name, df in graph.edges.items():
        props = _properties(df, ("src", "dst"))
        rows, *counts = df.agg(F.count("*"), *[F.count(F.col(f"`{f.name}`")) for f in props]).first()
        ends = graph.schema.edges[name]
        edges[name] = EdgeType(name, ends.src, ends.dst, T.StructType(
            [T.StructField(f.name, f.dataType, n < rows) for f, n in zip(props, counts) if n]), **bounds[name])
    return GraphSchema(nodes, edges)


def schema_breaches(graph: Graph, schema: GraphSchema) -> DataFrame:
    """How many members of `graph` break each rule of `schema`: entity, property, edge, rule, broken.

    Rules: required and unique properties; some_edge and single_edge for what each node has of an edge
    type.  A property the schema does not declare gives a row of rule undeclared if any member has it.
    """
    counted = []

    def count(df: DataFrame, entity: str, rules: list[tuple[str | None, str | None, str, Column]]) -> None:
        """One pass over `df`, one row for each (property, edge, rule, number of breaches)."""
        if rules:
            wide = df.agg(*[F.coalesce(n, F.lit(0)).cast("long").alias(f"_{i}") for i, (*_, n) in enumerate(rules)])
            text = lambda x: F.lit(x).cast("string")
            counted.append(wide.select(F.inline(F.array(*[F.struct(
                F.lit(entity).alias("entity"), text(p).alias("property"), text(e).alias("edge"), F.lit(rule).alias("rule"), F.col(f"_{i}").alias("broken"))
                for i, (p, e, rule, _) in enumerate(rules)]))))

    for name, df in {**graph.nodes, **graph.edges}.items():
        node = schema.nodes.get(name)
        declared = (node or schema.edges[name]).fields
        required = node.required if node else [f.name for f in declared if not f.nullable]
        present = [(f.name, F.col(f"`{f.name}`")) for f in _properties(df, ("_nid", "_labels") if node else ("src", "dst"))]
        # A required property that the table has no column for is missing everywhere.
        held = dict(present)
        count(df, name, [(p, None, "required", F.count_if(held.get(p, F.lit(None)).isNull())) for p in required]
              + [(p, None, "undeclared", F.count(c)) for p, c in present if p not in declared.names])
        for p in node.unique if node else ():
            shared = df.groupBy(F.col(f"`{p}`").alias("v")).agg(F.count("*").alias("n")).where("v IS NOT NULL AND n > 1")
            count(shared, name, [(p, None, "unique", F.sum("n"))])
        for edge, end in _edges_of(graph, name) if node else ():
            least, most = getattr(schema.edges[edge], f"per_{end}")
            per_node = df.join(_degrees(graph.edges[edge], end), "_nid", "left")
            count(per_node, name, [(None, edge, "some_edge", F.count_if(F.col("_edges").isNull()))] * (least == 1)
                  + [(None, edge, "single_edge", F.count_if(F.col("_edges") > 1))] * (most == 1))
    return reduce(DataFrame.unionByName, counted).where("rule <> 'undeclared' OR broken > 0")
