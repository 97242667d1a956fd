"""Validation and loading of JSON create requests (one invoice each).

A request body is parsed once into a VARIANT; field checks read it with
`try_variant_get` and check nested items with higher-order functions, so
validation stays inside the JVM.  A request is rejected when the body is not
one complete JSON value, has a field outside the declared shape, has no
`items.create` list, lacks an id, itemId or invoiceId, has an object or list
where one of these or pos should be, an issued value that is not a yyyy-MM-dd
date, a price or quantity that is not a JSON number, or an item whose
invoiceId differs from the invoice id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.functions.json_shape import is_complete_json
from graphload.functions.parse import parse_date

TOP_KEYS = ("id", "issued", "pos", "items")
ITEMS_KEYS = ("create",)
ENTRY_KEYS = ("node",)
NODE_KEYS = ("itemId", "invoiceId", "price", "quantity")

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _keys(v: Column) -> Column:
    return F.map_keys(v.try_cast("map<string,variant>"))


def _extra(v: Column, allowed: tuple[str, ...]) -> Column:
    """True when the object has a key outside `allowed` (false for non-objects)."""
    keys = _keys(v)
    return F.coalesce(F.size(F.array_except(keys, F.array(*[F.lit(k) for k in allowed]))) > 0, F.lit(False))


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return F.coalesce(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _nested(v: Column, path: str) -> Column:
    """True when the value at `path` is an object or a list."""
    t = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.coalesce(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(False))


def _node(entry: Column) -> Column:
    return F.try_variant_get(entry, "$.node", "variant")


def _bad_entry(entry: Column, invoice_id: Column) -> Column:
    """True when one `items.create` element breaks the declared item shape."""
    node = _node(entry)
    return (
        _extra(entry, ENTRY_KEYS)
        | _extra(node, NODE_KEYS)
        | _nested(node, "$.itemId")
        | _nested(node, "$.invoiceId")
        | _text(node, "$.itemId").isNull()
        | _text(node, "$.invoiceId").isNull()
        | ~_is_number(F.try_variant_get(node, "$.price", "variant"))
        | ~_is_number(F.try_variant_get(node, "$.quantity", "variant"))
        | F.coalesce(_text(node, "$.invoiceId") != invoice_id, F.lit(True))
    )


def _typed_entry(entry: Column) -> Column:
    node = _node(entry)
    return F.struct(
        _text(node, "$.itemId").alias("itemId"),
        _text(node, "$.invoiceId").alias("invoiceId"),
        F.try_variant_get(node, "$.price", "double").alias("price"),
        F.try_variant_get(node, "$.quantity", "double").alias("quantity"),
    )


def validate(payloads: DataFrame, update: bool = False) -> DataFrame:
    """Requests with `valid`, and for valid ones the invoice fields and typed items.

    With `update`, `items` may be missing or null, and `fields` lists the top-level keys given."""
    v = F.col("_v")
    parsed = payloads.withColumn(
        "_v", F.when(is_complete_json("body"), F.try_parse_json("body"))
    )
    create = F.try_variant_get(v, "$.items.create", "array<variant>")
    items = F.try_variant_get(v, "$.items", "variant")
    no_create = create.isNull() & ~(items.isNull() | F.is_variant_null(items)) if update else create.isNull()
    issued_text = _text(v, "$.issued")
    invalid = (
        v.isNull()
        | (F.schema_of_variant(v) == "VOID")
        | ~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
        | _extra(v, TOP_KEYS)
        | _extra(items, ITEMS_KEYS)
        | no_create
        | _nested(v, "$.id")
        | _nested(v, "$.pos")
        | _text(v, "$.id").isNull()
        | (issued_text.isNotNull() & parse_date(issued_text).isNull())
        | F.coalesce(F.exists(create, lambda e: _bad_entry(e, _text(v, "$.id"))), F.lit(False))
    )
    return parsed.withColumn("valid", ~invalid).select(
        *payloads.columns, "valid",
        _text(v, "$.id").alias("id"),
        parse_date(issued_text).alias("issued"),
        _text(v, "$.pos").alias("pos"),
        F.transform(create, _typed_entry).alias("items"),
        *([_keys(v).alias("fields")] if update else []),
    )


def judge(validated: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Status per request: rejected, duplicate (id already known or loaded by an earlier
    request in (sent_at, payload_id) order) or loaded.  `known_ids` holds `id` text."""
    ok = validated.where("valid")
    first = ok.groupBy("id").agg(F.min(F.struct("sent_at", "payload_id")).alias("_first"))
    first = first.join(known_ids.select("id"), "id", "left_anti").select(
        F.col("_first.payload_id").alias("payload_id"), F.lit(True).alias("_load")
    )
    return validated.join(first, "payload_id", "left").withColumn(
        "status",
        F.when(~F.col("valid"), "rejected").when(F.col("_load"), "loaded").otherwise("duplicate"),
    ).drop("_load")
