"""graphload: schema-enforced relational-to-graph loading on Apache Spark.

Relational invoice and item tables are joined, nested, validated against a
declared property-graph schema and split into node and edge tables.  Reads
(filters, traversals, quantifiers, aggregates, paging), bulk changes (create,
update, connect, delete, upsert, change-log replay), constraint checks and
schema inference are plain DataFrame transformations over those tables.
"""

from graphload.model import Graph, INVOICE_GRAPH, GraphSchema, NodeType, EdgeType

__all__ = ["Graph", "INVOICE_GRAPH", "GraphSchema", "NodeType", "EdgeType"]
