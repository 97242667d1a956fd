"""Sorting, offset and limit, cursors, nested top-k and global numbering.

Sort orders are spelled out in full (null placement, unique tie-breaker):
text sorts by Unicode code points and NaN sorts above every number.  Pages
are top-k plans (`TakeOrderedAndProject`), per-parent top-k uses a
`row_number` filter that Spark turns into a partial `WindowGroupLimit` before
the shuffle, and numbering every row uses range partitions with per-partition
offsets, never a single-partition window over the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphload.session import checkpoint_root

CURSOR_PREFIX = "arrayconnection:"


def cursor_of(position: Column) -> Column:
    """Opaque cursor of a 1-based position: base64 of the 0-based offset."""
    return F.base64(F.concat(F.lit(CURSOR_PREFIX), (position - 1).cast("string")).cast("binary"))


def position_of_cursor(cursor: str) -> int:
    """The 1-based position a cursor stands for."""
    import base64

    text = base64.b64decode(cursor).decode("utf-8")
    if not text.startswith(CURSOR_PREFIX):
        raise ValueError("not a cursor")
    return int(text[len(CURSOR_PREFIX):]) + 1


def cursor_for_position(position: int) -> str:
    import base64

    return base64.b64encode(f"{CURSOR_PREFIX}{position - 1}".encode()).decode()


def page(
    df: DataFrame, order: list[Column], offset: int, limit: int, position: str = "position", within_page: bool = False
) -> DataFrame:
    """Rows offset+1 .. offset+limit of the sort, numbered over the whole sort from 1, or
    from 1 within the page."""
    top = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    # The page is at most `limit` rows, so numbering it in one partition is bounded.
    first = F.lit(0 if within_page else offset)
    return top.withColumn(position, (F.row_number().over(Window.orderBy(*order)) + first).cast("bigint"))


def cursor_page(df: DataFrame, order: list[Column], first: int, after: str | None) -> DataFrame:
    """A connection page: rows after the cursor, with cursor, total, has_next, has_previous."""
    start = position_of_cursor(after) if after else 0
    rows = page(df, order, start, first)
    total = df.agg(F.count("*").alias("total"))
    return rows.crossJoin(total).select(
        "*",
        cursor_of(F.col("position")).alias("cursor"),
        (F.col("total") > F.lit(start + first)).alias("has_next"),
        (F.lit(start) > 0).alias("has_previous"),
    )


def top_k_per_group(df: DataFrame, group: str, order: list[Column], skip: int, keep: int, rank: str = "rank") -> DataFrame:
    """Rows ranked skip+1 .. skip+keep within each group, with their rank."""
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= skip + keep).where(F.col(rank) > skip)


def global_row_number(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n in a total sort order, without a single-partition window.

    Rows are range-partitioned and sorted within partitions; each row takes
    its partition's offset (the rows in earlier partitions) plus its index
    inside the partition.  The ranged rows are checkpointed to the shared
    folder so the counting pass and the numbering pass see the same
    partitions.  `order` must be a total order (end with a unique key).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_m0"))
    # One row per partition: a proven bound, so the offsets are numbered in one task and broadcast.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_m0") + 1).cast("bigint")
    )
    return out.drop("_pid", "_mid", "_m0", "_before")
