"""Constraint checks that return violations as rows.

Every check returns `(entity, key, rule, field, detail)`, all text, so checks
can be unioned into one report.  Checks are queries, not assertions: Spark
prunes an unused assertion, while a violation row is only ever produced by
running the check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.functions.parse import (
    fails, id_text, parse_date, parse_decimal_10_2, parse_float, parse_int64,
)
from graphload.operators.build import spread


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def violations(df: DataFrame, entity, key: Column, rule, field, detail: Column | None = None) -> DataFrame:
    """Violation rows (entity, key, rule, field, detail), all text."""
    lit = _lit
    return df.select(
        lit(entity).cast("string").alias("entity"),
        key.cast("string").alias("key"),
        lit(rule).cast("string").alias("rule"),
        lit(field).cast("string").alias("field"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key(df: DataFrame, entity: str, field: str, key: Column) -> DataFrame:
    """Null keys (one row per entity with the number of such rows) and keys held by more than
    one row (one row per key with its row count).  Every row counts."""
    counted = spread(df.select(key.alias("_k")), "_k").groupBy("_k").agg(F.count("*").alias("_n"))
    nulls = counted.where(F.col("_k").isNull())
    repeated = counted.where(F.col("_k").isNotNull() & (F.col("_n") > 1))
    return union_all([
        violations(nulls, entity, F.lit(None), "null_key", field, F.col("_n")),
        violations(repeated, entity, F.col("_k"), "repeated_key", field, F.col("_n")),
    ])


def foreign_key(child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str,
                entity: str) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    refs = child.where(F.col(ref).isNotNull())
    missing = refs.join(parent.select(F.col(parent_key).alias(ref)), ref, "left_anti")
    return violations(missing, entity, id_text(child_key), "foreign_key", ref, id_text(ref))


def required(nodes: DataFrame, entity: str, key: Column, fields: dict[str, Column]) -> DataFrame:
    """One row per node and null required field (NaN is not null)."""
    missing = F.array_compact(F.array(*[F.when(c.isNull(), F.lit(name)) for name, c in fields.items()]))
    exploded = nodes.select(key.alias("_key"), F.explode(missing).alias("_field"))
    return violations(exploded, entity, F.col("_key"), "required", F.col("_field"))


# Declared graph type of each dropped-file header field, and its converter.
def _finite_float(c):
    return parse_float(c, allow_nan=False)


HEADER_TYPES = {
    "no": parse_int64,
    "id": parse_int64,
    "date": parse_date,
    "price": _finite_float,
    "quantity": parse_decimal_10_2,
}


def types(lines: DataFrame, entity: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per line and field whose non-null text does not convert to its declared type."""
    checks = [
        F.when(fails(F.col(f), HEADER_TYPES[f](F.col(f))), F.struct(F.lit(f).alias("f"), F.col(f).alias("raw")))
        for f in fields if f in HEADER_TYPES
    ]
    exploded = lines.select(
        F.concat_ws(":", F.col("file"), F.col("line").cast("string")).alias("_key"),
        F.explode(F.array_compact(F.array(*checks))).alias("_v"),
    )
    return violations(exploded, entity, F.col("_key"), "type", F.col("_v.f"), F.col("_v.raw"))


def unique(batch_ids: DataFrame, stored_ids: DataFrame, entity: str, field: str) -> DataFrame:
    """Ids repeated within the batch (with their row count) and batch ids already stored."""
    counted = spread(batch_ids, "_id").groupBy("_id").agg(F.count("*").alias("_n"))
    in_batch = counted.where(F.col("_n") > 1)
    in_graph = counted.select("_id").join(stored_ids.select(F.col("_sid").alias("_id")), "_id", "left_semi")
    return union_all([
        violations(in_batch, entity, id_text("_id"), "unique_batch", field, F.col("_n")),
        violations(in_graph, entity, id_text("_id"), "unique_graph", field),
    ])


def cardinality(items: DataFrame, invoices: DataFrame, belongs_to: DataFrame) -> DataFrame:
    """Items without exactly one edge to an existing invoice, and edges with a missing end."""
    pairs = spread(belongs_to.select("item_id", "invoice_id"), "item_id").distinct()
    inv_ids = invoices.select(F.col("id").alias("invoice_id"))
    live = pairs.join(inv_ids, "invoice_id", "left_semi").groupBy("item_id").agg(F.count("*").alias("_n"))
    per_item = items.select(F.col("id").alias("item_id")).join(live, "item_id", "left").select(
        "item_id", F.coalesce(F.col("_n"), F.lit(0)).alias("_n")
    )
    wrong = per_item.where(F.col("_n") != 1)
    item_ids = items.select(F.col("id").alias("item_id"), F.lit(True).alias("_item_ok")).distinct()
    ends = (
        pairs.join(item_ids, "item_id", "left")
        .join(inv_ids.withColumn("_inv_ok", F.lit(True)).distinct(), "invoice_id", "left")
    )
    edge_key = F.concat_ws("->", id_text("item_id"), id_text("invoice_id"))
    missing = ends.select(
        edge_key.alias("_key"),
        F.explode(F.array_compact(F.array(
            F.when(F.col("_item_ok").isNull(), F.lit("src")),
            F.when(F.col("_inv_ok").isNull(), F.lit("dst")),
        ))).alias("_field"),
    )
    return union_all([
        violations(wrong, "InvoiceItem", id_text("item_id"), "cardinality", "invoice", F.col("_n")),
        violations(missing, "BELONGS_TO", F.col("_key"), "missing_end", F.col("_field")),
    ])
