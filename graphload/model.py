"""Declared graph schema and the immutable `Graph` holder.

A node type is one DataFrame with a surrogate `_nid` (unique within the type),
its `_labels` and its declared properties.  An edge type is one DataFrame with
`src` and `dst` (the `_nid` of each end) and its properties.  Operators look
relationships up here instead of hard-coding table names.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class NodeType:
    name: str
    labels: tuple[str, ...]
    key: str
    fields: T.StructType
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    deprecated: tuple[str, ...] = ()

    @property
    def table_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("_nid", T.StringType(), False),
                T.StructField("_labels", T.ArrayType(T.StringType(), False), False),
                *self.fields.fields,
            ]
        )


@dataclass(frozen=True)
class EdgeType:
    name: str
    src: str
    dst: str
    fields: T.StructType
    # Edges that every node at an end has: at least, and at most (None: any number).
    per_src: tuple[int, int | None] = (1, 1)
    per_dst: tuple[int, int | None] = (0, None)
    # Whether sources are parts of their destination, which is then accepted only with all of them.
    parts: bool = False

    @property
    def table_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("src", T.StringType(), False),
                T.StructField("dst", T.StringType(), False),
                *self.fields.fields,
            ]
        )


@dataclass(frozen=True)
class GraphSchema:
    nodes: dict[str, NodeType]
    edges: dict[str, EdgeType]

    def to_json(self) -> str:
        return json.dumps({kind: [vars(t) | {"fields": t.fields.jsonValue()} for t in getattr(self, kind).values()] for kind in ("nodes", "edges")})

    @staticmethod
    def from_json(text: str) -> "GraphSchema":
        def declared(cls, entry: dict):
            values = {k: tuple(v) if isinstance(v, list) else v for k, v in entry.items()}
            return cls(**values | {"fields": T.StructType.fromJson(entry["fields"])})

        stored = json.loads(text)
        return GraphSchema(
            {n["name"]: declared(NodeType, n) for n in stored["nodes"]}, {e["name"]: declared(EdgeType, e) for e in stored["edges"]})


# The invoice model: Invoice <-BELONGS_TO- InvoiceItem (item to invoice), with a
# date on the edge.  Items carry a second label.  `total` is declared but deprecated.
INVOICE = NodeType(
    name="Invoice",
    labels=("Invoice",),
    key="id",
    fields=T.StructType(
        [
            T.StructField("id", T.StringType(), False),
            T.StructField("issued", T.DateType(), True),
            T.StructField("pos", T.StringType(), True),
        ]
    ),
    required=("id",),
    unique=("id",),
)

INVOICE_ITEM = NodeType(
    name="InvoiceItem",
    labels=("InvoiceItem", "PGInvoice"),
    key="itemId",
    fields=T.StructType(
        [
            T.StructField("itemId", T.StringType(), False),
            T.StructField("invoiceId", T.StringType(), False),
            T.StructField("price", T.DoubleType(), False),
            T.StructField("quantity", T.DoubleType(), False),
            T.StructField("total", T.DoubleType(), True),
        ]
    ),
    required=("itemId", "invoiceId", "price", "quantity"),
    deprecated=("total",),
)

BELONGS_TO = EdgeType(
    name="BELONGS_TO",
    src="InvoiceItem",
    dst="Invoice",
    fields=T.StructType([T.StructField("date", T.DateType(), True)]),
    parts=True,
)

INVOICE_GRAPH = GraphSchema(
    nodes={"Invoice": INVOICE, "InvoiceItem": INVOICE_ITEM},
    edges={"BELONGS_TO": BELONGS_TO},
)


def _fields(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, data_type, nullable) for name, data_type, nullable in cols])


# The order model: OrderLine -PART_OF-> Order -PLACED_BY-> Customer.  An order stands or falls with its lines.
ORDER_GRAPH = GraphSchema(
    nodes={
        "Customer": NodeType(
            "Customer", ("Customer",), "id", _fields(("id", T.StringType(), False), ("name", T.StringType(), False)),
            required=("id", "name"), unique=("id",)),
        "Order": NodeType(
            "Order", ("Order",), "id",
            _fields(("id", T.StringType(), False), ("status", T.StringType(), True), ("total", T.DoubleType(), False), ("ordered", T.DateType(), True)),
            required=("id", "total"), unique=("id",)),
        "OrderLine": NodeType(
            "OrderLine", ("OrderLine",), "orderId",
            _fields(("orderId", T.StringType(), False), ("quantity", T.DoubleType(), False), ("price", T.DoubleType(), False)),
            required=("orderId", "quantity", "price")),
    },
    edges={
        "PLACED_BY": EdgeType("PLACED_BY", "Order", "Customer", T.StructType([])),
        "PART_OF": EdgeType("PART_OF", "OrderLine", "Order", T.StructType([]), parts=True),
    },
)


@dataclass(frozen=True)
class Graph:
    """Node and edge DataFrames under a declared schema.  Changes return new graphs."""

    schema: GraphSchema
    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame] = field(default_factory=dict)

    def node(self, name: str) -> DataFrame:
        return self.nodes[name]

    def edge(self, name: str) -> DataFrame:
        return self.edges[name]

    def with_nodes(self, name: str, df: DataFrame) -> "Graph":
        return replace(self, nodes={**self.nodes, name: df})

    def with_edges(self, name: str, df: DataFrame) -> "Graph":
        return replace(self, edges={**self.edges, name: df})

    def relation(self, edge: str, near: str = "dst") -> "Relation":
        """An edge type read from one end; by default each destination with its sources."""
        return Relation(self, edge, near)

    # Convenience accessors for the invoice model.
    @property
    def invoices(self) -> DataFrame:
        return self.nodes["Invoice"]

    @property
    def items(self) -> DataFrame:
        return self.nodes["InvoiceItem"]

    @property
    def belongs_to(self) -> DataFrame:
        return self.edges["BELONGS_TO"]


@dataclass(frozen=True)
class Relation:
    """An edge type of a graph read from one end.  `near` and `far` name the edge columns, src or dst,
    of the nodes asked about and of those linked to them."""

    graph: Graph
    edge: str
    near: str

    @property
    def far(self) -> str:
        return "src" if self.near == "dst" else "dst"

    @property
    def edges(self) -> DataFrame:
        return self.graph.edges[self.edge]

    def type_at(self, end: str) -> NodeType:
        return self.graph.schema.nodes[getattr(self.graph.schema.edges[self.edge], end)]

    def nodes_at(self, end: str) -> DataFrame:
        return self.graph.nodes[self.type_at(end).name]


def labels_literal(node_type: NodeType):
    """The fixed label set of a node type as an ARRAY<STRING> column."""
    return F.array(*[F.lit(label) for label in node_type.labels])
