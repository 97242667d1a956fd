"""Walk JSON text as field paths, for shape checks and schema inference.

A body counts only if it is one complete JSON value: Spark's JSON parser
stops after the first value, so the body is also wrapped as `[body,0]` and as `[body]`, which must
form arrays of exactly two elements and one.  Paths name object keys from the top
joined by '.'; array elements add no step.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.session import checkpoint_root


def is_complete_json(body) -> Column:
    """True when the text is exactly one well-formed JSON value."""
    body = F.col(body) if isinstance(body, str) else body
    # The closing 0 is the second element only if nothing follows the first value, unless that closes
    # the array itself; then the array without it has more than one element.
    length = lambda end: F.json_array_length(F.concat(F.lit("["), body, F.lit(end)))
    single = (length(",0]") == 2) & (length("]") == 1)
    return F.coalesce(single & F.try_parse_json(body).isNotNull(), F.lit(False))


def json_type(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def field_paths(df: DataFrame, body: str, keep: list[str]) -> DataFrame:
    """One row per key occurrence in each complete JSON body: keep columns, keys, path, type.

    `keys` are the object keys from the top, `path` the same joined by '.'.  Each round opens the
    objects and arrays of one nesting level, until none is left.
    """
    checkpoint_root(df.sparkSession)
    entry = "array<struct<k:string,v:variant>>"
    value = F.col("v")
    inner = F.coalesce(
        F.map_entries(value.try_cast("map<string,variant>")).cast(entry),
        F.transform(value.try_cast("array<variant>"), lambda v: F.struct(F.lit(None).cast("string").alias("k"), v.alias("v"))).cast(entry),
    )
    level = df.where(is_complete_json(body)).select(
        *keep, F.array().cast("array<string>").alias("keys"), F.parse_json(F.col(body)).alias("v"))
    found = []
    while True:
        # A checkpointed level is read by the next one and by the result, instead of parsing every body again.
        level = level.select(*keep, "keys", F.explode(inner).alias("e")).select(
            *keep, F.when(F.col("e.k").isNull(), F.col("keys")).otherwise(F.array_append("keys", F.col("e.k"))).alias("keys"),
            F.col("e.v").alias("v"), F.col("e.k").isNotNull().alias("keyed")).checkpoint()
        found.append(level.where("keyed").select(*keep, "keys", F.array_join("keys", ".").alias("path"), json_type(value).alias("type")))
        if level.where(inner.isNotNull()).isEmpty():
            return functools.reduce(DataFrame.unionByName, found)
