"""Aggregates over nodes and over the neighbours at either end of a relationship.

Numeric statistics ignore nulls and NaN; over no values a sum is 0 and the
other statistics are null.  String statistics give the shortest and longest
value by character count, ties to the lexically smallest.  All are
declarative aggregates with map-side combine, so the hot invoice is reduced
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.functions.logic import num
from graphload.functions.strings import longest, shortest
from graphload.model import Graph, Relation
from graphload.operators.traverse import links, with_neighbours


def total(v: Column) -> Column:
    """Sum of a numeric column as a double, whatever the size of its values (null over no values)."""
    return F.sum(v.cast("double"))


def numeric_stats(c, prefix: str | None = None, stats=("min", "max", "avg", "sum")) -> list[Column]:
    """min, max, average, sum of a numeric column; NaN and null ignored; empty sum is 0."""
    v = num(c)
    name = prefix or (c if isinstance(c, str) else "value")
    out = {
        "min": F.min(v).alias(f"{name}_min"),
        "max": F.max(v).alias(f"{name}_max"),
        "avg": (total(v) / F.count(v)).alias(f"{name}_avg"),
        "sum": F.coalesce(total(v), F.lit(0.0)).alias(f"{name}_sum"),
    }
    return [out[s] for s in stats]


def field_stats(df: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field: field, min, max, average, sum (one pass over the table)."""
    aggs = []
    for f in fields:
        aggs += numeric_stats(f, prefix=f)
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"{f}_min").alias("min"),
            F.col(f"{f}_max").alias("max"),
            F.col(f"{f}_avg").alias("average"),
            F.col(f"{f}_sum").alias("sum"),
        )
        for f in fields
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def string_stats(df: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field: shortest, longest, lex_min, lex_max over non-null values."""
    aggs = []
    for f in fields:
        aggs += [
            shortest(f).alias(f"{f}__s"), longest(f).alias(f"{f}__l"),
            F.min(f).alias(f"{f}__mn"), F.max(f).alias(f"{f}__mx"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"{f}__s").alias("shortest"),
            F.col(f"{f}__l").alias("longest"),
            F.col(f"{f}__mn").alias("lex_min"),
            F.col(f"{f}__mx").alias("lex_max"),
        )
        for f in fields
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def count_where(df: DataFrame, filters: dict[str, Column | None]) -> DataFrame:
    """One row per named filter: filter, count of rows where it is true (0 when none)."""
    wide = df.agg(*[
        (F.count("*") if p is None else F.count_if(F.coalesce(p, F.lit(False)))).alias(name)
        for name, p in filters.items()
    ])
    rows = [F.struct(F.lit(name).alias("filter"), F.col(name).cast("bigint").alias("count")) for name in filters]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def neighbour_stats(rel: Relation, stats: list[Column], zeros: list[str], rows: DataFrame, near_cols=()) -> DataFrame:
    """Every near node's key (or `near_cols`) with aggregates over its link rows.  Without links, the
    columns `zeros` are 0 and the others null."""
    near = rel.nodes_at(rel.near).select(F.col("_nid").alias(rel.near), *(near_cols or [rel.type_at(rel.near).key]))
    return near.join(rows.groupBy(rel.near).agg(*stats), rel.near, "left").fillna(0, zeros).drop(rel.near)


def invoice_item_stats(graph: Graph) -> DataFrame:
    """Per invoice node (childless ones included): id, count and statistics of its items."""
    rel = graph.relation("BELONGS_TO")
    return neighbour_stats(rel, [
        F.count("*").alias("count"),
        *numeric_stats("price"),
        numeric_stats("quantity", stats=("sum",))[0],
        shortest("itemId").alias("shortest_item"),
        longest("itemId").alias("longest_item"),
    ], ["count", "price_sum", "quantity_sum"], links(rel, ["itemId", "price", "quantity"]))


def item_invoice_stats(graph: Graph) -> DataFrame:
    """Per item node: number of distinct linked invoices, shortest and longest id and pos."""
    rel = graph.relation("BELONGS_TO", "src")
    return neighbour_stats(rel, [
        F.count("*").alias("invoices"),
        shortest("id").alias("id_shortest"), longest("id").alias("id_longest"),
        shortest("pos").alias("pos_shortest"), longest("pos").alias("pos_longest"),
    ], ["invoices"], links(rel, ["id", "pos"]))


def items_of_matching_invoices_stats(graph: Graph, invoice_pred: Column) -> DataFrame:
    """One row: count and price statistics of distinct items linked to a matching invoice."""
    return with_neighbours(graph.relation("BELONGS_TO", "src"), invoice_pred, "some").agg(
        F.count("*").alias("count"),
        *numeric_stats("price"),
        numeric_stats("quantity", stats=("sum",))[0],
    )
