"""Typed loads of dropped CSV files, given as their lines.

Each distinct `file` value is one CSV file (header not stored) and identical
repeated rows are one line.  Fields bind to the table's columns by position,
as the relational load does, or by header name.  A file is loaded whole or
not at all: one line with a value that does not convert rejects its file.

Invoice files have the header `no,date,pos`; item files `no,id,quantity,price`.
Bound by position, an item file's `quantity` column fills `price` and its
`price` column fills `quantity`; binding by header name undoes that swap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.functions.parse import fails, parse_date, parse_decimal_10_2, parse_float, parse_int64

# Header of each kind of dropped file, in file column order.
INVOICE_FILE_HEADER = ("no", "date", "pos")
ITEM_FILE_HEADER = ("no", "id", "quantity", "price")

# Target columns filled by position, in table column-list order of the load.
INVOICE_POSITIONAL_TARGETS = ("id", "issue_date", "pos")
ITEM_POSITIONAL_TARGETS = ("invoice_id", "id", "price", "quantity")

# Converter of each target column; pos is kept verbatim.
_CONVERTERS = {
    "id": parse_int64,
    "invoice_id": parse_int64,
    "issue_date": parse_date,
    "pos": None,
    "price": parse_float,
    "quantity": parse_decimal_10_2,
}


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line): re-delivered identical rows count once."""
    return lines.dropDuplicates(["file", "line"])


def bind(lines: DataFrame, mapping: dict[str, str], not_null: tuple[str, ...] = ()) -> DataFrame:
    """Convert text fields to typed target columns.

    `mapping` maps target column to source text column.  Adds one column per
    target and `_bad`, true when any non-null text failed to convert or a
    not-null target is null.
    """
    typed, bad = [], []
    for target, source in mapping.items():
        conv = _CONVERTERS[target]
        raw = F.col(source)
        value = raw if conv is None else conv(raw)
        typed.append(value.alias(target))
        if conv is not None:
            bad.append(fails(raw, value))
        if target in not_null:
            bad.append(raw.isNull())
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | b
    return lines.select("file", "line", *typed, any_bad.alias("_bad"))


def accept_whole_files(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed lines into (lines of accepted files, per-file verdicts).

    The verdict is a per-file aggregation (map-side combined), joined back to
    the lines; no file is collected into one task.
    """
    verdicts = typed.groupBy("file").agg(
        (~F.max("_bad")).alias("accepted"), F.count("*").alias("lines")
    )
    ok_files = verdicts.where("accepted").select("file")
    return typed.join(ok_files, "file", "left_semi").drop("_bad"), verdicts


def load_invoice_lines(invoice_csv: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed invoice lines of accepted files (file, line, id, issue_date, pos), and verdicts."""
    mapping = dict(zip(INVOICE_POSITIONAL_TARGETS, INVOICE_FILE_HEADER))
    typed = bind(distinct_lines(invoice_csv), mapping, not_null=("id",))
    return accept_whole_files(typed)


def load_item_lines(item_csv: DataFrame, by_header: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed item lines of accepted files (file, line, invoice_id, id, price, quantity), and verdicts.

    By position (the default) the file's columns fill invoice_id, id, price,
    quantity in that order; by header each column fills the field it names.
    """
    if by_header:
        mapping = {"invoice_id": "no", "id": "id", "price": "price", "quantity": "quantity"}
    else:
        mapping = dict(zip(ITEM_POSITIONAL_TARGETS, ITEM_FILE_HEADER))
    typed = bind(distinct_lines(item_csv), mapping, not_null=("id",))
    typed = typed.select("file", "line", "invoice_id", "id", "price", "quantity", "_bad")
    return accept_whole_files(typed)


# ---------------------------------------------------------------------------
# Reading real CSV files

# Null marker for CSV reads: a control character no CSV text field holds.
NULL_SENTINEL = "\u0000"

def read_csv_text(spark: SparkSession, path: str, header: tuple[str, ...]) -> DataFrame:
    """Read CSV files as text fields (file, line, header columns), keeping quoted empty
    text ('') apart from an unquoted empty field (null).

    The null marker is set to a character that never occurs in the files, so
    only a truly empty unquoted field reads as null.  The line number counts
    the header as line 1.  `multiLine` keeps each file in one task, read in
    order, so line numbers are exact.  Every file is opened once.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", NULL_SENTINEL)
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
        .withColumn("file", F.input_file_name())
    )
    in_order = Window.partitionBy("file").orderBy("_mid")
    return raw.withColumn("_mid", F.monotonically_increasing_id()).select(
        "file", (F.row_number().over(in_order) + 1).cast("long").alias("line"), *header
    )
