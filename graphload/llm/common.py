"""Helpers shared by the corpus operators: table reads, staged tables, column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.session import scratch_dir

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new folder under the shared checkpoint folder and read back.

    Cuts lineage, so a lost executor costs no recomputation, and lets later steps read only the
    columns they need.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names built from `names` that `df` does not have yet, whatever their case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a key: the CRC-32 of its text modulo `folds`; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def pack(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` as its text and one struct of the other columns, so added names cannot clash."""
    # A struct must not be empty.
    filler, = fresh(docs, "filler")
    return docs.select(F.struct(F.lit(True).alias(filler), *[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("_row"), F.col(text))


def unpack(packed: DataFrame, docs: DataFrame, text: str = "text", added: tuple[str, ...] = ()) -> DataFrame:
    """The columns of `docs` again, in their order, for the rows left in a packed frame.

    With `added`, those columns of the packed frame take the place of the text, and of columns with
    their names.
    """
    if not added:
        return packed.select(*[F.col(text) if c == text else F.col("_row")[c].alias(c) for c in docs.columns])
    taken = {text.lower(), *map(str.lower, added)}
    return packed.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c.lower() not in taken], *added)
