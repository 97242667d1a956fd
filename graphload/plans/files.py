"""Jobs over dropped invoice and item CSV files, given as their lines.

Typed loads accept or reject each file whole; checks report key, type and
uniqueness violations before rows reach the keyed tables; new item ids are
assigned to lines that lack one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.parse import parse_int64
from graphload.operators import constraints as cs
from graphload.operators.build import spread
from graphload.operators.paging import global_row_number
from graphload.session import scratch_dir
from graphload.sources.dropped_files import (
    INVOICE_FILE_HEADER, ITEM_FILE_HEADER, distinct_lines, load_invoice_lines, load_item_lines, read_csv_text,
)
from graphload.sources.tables import Tables


def written(rows: DataFrame) -> DataFrame:
    """`rows` written to a new folder and read back."""
    path = scratch_dir(rows.sparkSession, "typed-rows")
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def csv_load_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows (file, line, id, issue_date, pos) of invoice files whose every line converts."""
    rows, _ = load_invoice_lines(Tables(spark, tables_dir).invoice_csv)
    return written(rows)


def csv_load_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed item rows of files whose every line converts, fields bound by position."""
    rows, _ = load_item_lines(Tables(spark, tables_dir).item_csv)
    return written(rows)


def csv_load_items_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed item rows of files whose every line converts, fields bound by header name."""
    rows, _ = load_item_lines(Tables(spark, tables_dir).item_csv, by_header=True)
    return written(rows)


def load_source_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seed the typed invoices and invoice_items tables from the lines of dropped files.

    Writes the typed rows of accepted files and a report of every file; the
    report (file, target, accepted, lines) is returned, read back from disk.
    """
    t = Tables(spark, tables_dir)
    return seed_tables(t.invoice_csv, t.item_csv, out_dir)


def load_csv_files(spark: SparkSession, invoice_files: str, item_files: str, out_dir: str | None = None) -> DataFrame:
    """The same seeding from real CSV files with a header line: each argument is a file, a folder
    or a pattern."""
    return seed_tables(
        read_csv_text(spark, invoice_files, INVOICE_FILE_HEADER), read_csv_text(spark, item_files, ITEM_FILE_HEADER), out_dir)


def seed_tables(invoice_lines: DataFrame, item_lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    spark = invoice_lines.sparkSession
    out = out_dir or scratch_dir(spark, "seed")
    inv_rows, inv_files = load_invoice_lines(invoice_lines)
    item_rows, item_files = load_item_lines(item_lines)
    inv_rows.select("id", "issue_date", "pos").write.mode("errorifexists").parquet(f"{out}/invoices")
    item_rows.select("id", "invoice_id", "price", "quantity").write.mode("errorifexists").parquet(
        f"{out}/invoice_items"
    )
    report = inv_files.select("file", F.lit("invoices").alias("target"), "accepted", "lines").unionByName(
        item_files.select("file", F.lit("invoice_items").alias("target"), "accepted", "lines")
    )
    report.write.mode("errorifexists").parquet(f"{out}/_files")
    return spark.read.parquet(f"{out}/_files").select(
        "file", "target", "accepted", F.col("lines").cast("bigint").alias("lines")
    )


def primary_key_violations(t: Tables) -> DataFrame:
    return cs.union_all([
        cs.primary_key(t.invoice_csv, "invoice_csv", "no", parse_int64("no")),
        cs.primary_key(t.item_csv, "item_csv", "id", parse_int64("id")),
    ])


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and repeated integer keys of dropped invoice (no) and item (id) lines."""
    return primary_key_violations(Tables(spark, tables_dir))


def type_violations(t: Tables) -> DataFrame:
    lines = lambda table: distinct_lines(spread(table, "file", "line"))
    return cs.union_all([
        cs.types(lines(t.invoice_csv), "invoice_csv", ("no", "date", "pos")),
        cs.types(lines(t.item_csv), "item_csv", ("no", "id", "quantity", "price")),
    ])


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dropped-file value that does not convert to its field's declared type."""
    return type_violations(Tables(spark, tables_dir))


def unique_violations(t: Tables) -> DataFrame:
    batch = t.invoice_csv.select(parse_int64("no").alias("_id")).where(F.col("_id").isNotNull())
    stored = t.invoices.select(F.col("id").alias("_sid"))
    return cs.unique(batch, stored, "Invoice", "id")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice ids repeated within the dropped lines, or already stored as Invoice nodes."""
    return unique_violations(Tables(spark, tables_dir))


def drop_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts per entity, rule and field over key, type and uniqueness checks."""
    t = Tables(spark, tables_dir)
    union = cs.union_all([primary_key_violations(t), type_violations(t), unique_violations(t)])
    return union.groupBy("entity", "rule", "field").agg(F.count("*").alias("violations"))


def assign_serial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids for item lines with an empty id: the largest stored item id plus the line's
    rank in (file, line) order."""
    t = Tables(spark, tables_dir)
    lacking = distinct_lines(t.item_csv).where(F.col("id") == "").select("file", "line")
    numbered = global_row_number(lacking, [F.col("file").asc(), F.col("line").asc()], name="_n")
    top = t.invoice_items.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    return numbered.crossJoin(top).select("file", "line", (F.col("_m") + F.col("_n")).alias("id"))


# ---------------------------------------------------------------------------
# Reference SQL.  The fragments below restate the conversion rules in DuckDB:
# integers are a sign and digits with blanks around; dates exactly yyyy-MM-dd;
# floats in decimal or exponent notation (or NaN); quantities plain decimals
# rounded half away from zero to two places, below 10^8.

_BLANKS = "' ' || chr(9)"


def _sql_int(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[ \\t]*[+-]?[0-9]+[ \\t]*') "
            f"THEN TRY_CAST(trim({x}, {_BLANKS}) AS BIGINT) END)")


def _sql_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def _sql_float_raw(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, "
            f"'[ \\t]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn])[ \\t]*') "
            f"THEN TRY_CAST(trim({x}, {_BLANKS}) AS DOUBLE) END)")


def _sql_float(x: str) -> str:
    r = _sql_float_raw(x)
    return f"(CASE WHEN isnan({r}) OR NOT isinf({r}) THEN {r} END)"


def _sql_finite(x: str) -> str:
    r = _sql_float_raw(x)
    return f"(CASE WHEN NOT isnan({r}) AND NOT isinf({r}) THEN {r} END)"


def _sql_dec(x: str) -> str:
    r = f"round(TRY_CAST(trim({x}, {_BLANKS}) AS DECIMAL(38,28)), 2)"
    return (f"(CASE WHEN regexp_full_match({x}, '[ \\t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \\t]*') "
            f"AND abs({r}) < 100000000 THEN CAST({r} AS DECIMAL(10,2)) END)")



_INVOICE_LINES = f"""
il AS (SELECT DISTINCT ON (file, line) * FROM invoice_csv),
it AS (
    SELECT file, line, {_sql_int("no")} AS id, {_sql_date("date")} AS issue_date, pos,
           (no IS NULL OR {_sql_int("no")} IS NULL) OR (date IS NOT NULL AND {_sql_date("date")} IS NULL) AS bad
    FROM il
)
"""

# Typed invoice lines of files with no failing line.
TYPED_INVOICE_LINES_SQL = "WITH" + _INVOICE_LINES + """
SELECT file, line, id, issue_date, pos FROM it
WHERE file NOT IN (SELECT file FROM it WHERE bad)
"""


def _item_lines_sql(price_col: str, quantity_col: str) -> str:
    return f"""
ml AS (SELECT DISTINCT ON (file, line) * FROM item_csv),
mt AS (
    SELECT file, line, {_sql_int("no")} AS invoice_id, {_sql_int("id")} AS id,
           {_sql_float(price_col)} AS price, {_sql_dec(quantity_col)} AS quantity,
           (no IS NOT NULL AND {_sql_int("no")} IS NULL) OR id IS NULL OR {_sql_int("id")} IS NULL
           OR ({price_col} IS NOT NULL AND {_sql_float(price_col)} IS NULL)
           OR ({quantity_col} IS NOT NULL AND {_sql_dec(quantity_col)} IS NULL) AS bad
    FROM ml
)
"""


# Typed item lines by position: the column headed quantity fills price.
TYPED_ITEM_LINES_SQL = "WITH" + _item_lines_sql("quantity", "price") + """
SELECT file, line, invoice_id, id, price, quantity FROM mt
WHERE file NOT IN (SELECT file FROM mt WHERE bad)
"""

# Typed item lines by header name.
TYPED_ITEM_LINES_BY_HEADER_SQL = "WITH" + _item_lines_sql("price", "quantity") + """
SELECT file, line, invoice_id, id, price, quantity FROM mt
WHERE file NOT IN (SELECT file FROM mt WHERE bad)
"""

# One row per dropped file: its target table, whether it loads, its distinct lines.
SEED_FILE_REPORT_SQL = "WITH" + _INVOICE_LINES + "," + _item_lines_sql("quantity", "price") + """
SELECT file, 'invoices' AS target, NOT bool_or(bad) AS accepted, count(*) AS lines FROM it GROUP BY file
UNION ALL
SELECT file, 'invoice_items', NOT bool_or(bad), count(*) FROM mt GROUP BY file
"""

_KEY_VIOLATIONS = f"""
pk AS (
    SELECT 'invoice_csv' AS entity, CAST(NULL AS VARCHAR) AS key, 'null_key' AS rule, 'no' AS field,
           CAST(count(*) AS VARCHAR) AS detail
    FROM invoice_csv WHERE {_sql_int("no")} IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'invoice_csv', CAST({_sql_int("no")} AS VARCHAR), 'repeated_key', 'no', CAST(count(*) AS VARCHAR)
    FROM invoice_csv WHERE {_sql_int("no")} IS NOT NULL GROUP BY {_sql_int("no")} HAVING count(*) > 1
    UNION ALL
    SELECT 'item_csv', NULL, 'null_key', 'id', CAST(count(*) AS VARCHAR)
    FROM item_csv WHERE {_sql_int("id")} IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'item_csv', CAST({_sql_int("id")} AS VARCHAR), 'repeated_key', 'id', CAST(count(*) AS VARCHAR)
    FROM item_csv WHERE {_sql_int("id")} IS NOT NULL GROUP BY {_sql_int("id")} HAVING count(*) > 1
)
"""

_TYPE_VIOLATIONS = f"""
il AS (SELECT DISTINCT ON (file, line) * FROM invoice_csv),
ml AS (SELECT DISTINCT ON (file, line) * FROM item_csv),
ty AS (
    SELECT 'invoice_csv' AS entity, file || ':' || line AS key, 'type' AS rule, 'no' AS field, no AS detail
    FROM il WHERE no IS NOT NULL AND {_sql_int("no")} IS NULL
    UNION ALL SELECT 'invoice_csv', file || ':' || line, 'type', 'date', date
    FROM il WHERE date IS NOT NULL AND {_sql_date("date")} IS NULL
    UNION ALL SELECT 'item_csv', file || ':' || line, 'type', 'no', no
    FROM ml WHERE no IS NOT NULL AND {_sql_int("no")} IS NULL
    UNION ALL SELECT 'item_csv', file || ':' || line, 'type', 'id', id
    FROM ml WHERE id IS NOT NULL AND {_sql_int("id")} IS NULL
    UNION ALL SELECT 'item_csv', file || ':' || line, 'type', 'quantity', quantity
    FROM ml WHERE quantity IS NOT NULL AND {_sql_dec("quantity")} IS NULL
    UNION ALL SELECT 'item_csv', file || ':' || line, 'type', 'price', price
    FROM ml WHERE price IS NOT NULL AND {_sql_finite("price")} IS NULL
)
"""

_UNIQUE_VIOLATIONS = f"""
b AS (SELECT {_sql_int("no")} AS id FROM invoice_csv WHERE {_sql_int("no")} IS NOT NULL),
un AS (
    SELECT 'Invoice' AS entity, CAST(id AS VARCHAR) AS key, 'unique_batch' AS rule, 'id' AS field,
           CAST(count(*) AS VARCHAR) AS detail
    FROM b GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT DISTINCT 'Invoice', CAST(id AS VARCHAR), 'unique_graph', 'id', CAST(NULL AS VARCHAR)
    FROM b WHERE id IN (SELECT id FROM invoices)
)
"""

# Null and repeated integer keys of the dropped lines.
DROPPED_KEY_VIOLATIONS_SQL = "WITH" + _KEY_VIOLATIONS + "SELECT * FROM pk"
# Values of the dropped lines that do not convert to their declared type.
DROPPED_TYPE_VIOLATIONS_SQL = "WITH" + _TYPE_VIOLATIONS + "SELECT * FROM ty"
# Invoice ids repeated in the batch or already stored.
DROPPED_UNIQUE_VIOLATIONS_SQL = "WITH" + _UNIQUE_VIOLATIONS + "SELECT * FROM un"
# Violation counts per entity, rule and field over the three checks.
DROPPED_VIOLATION_COUNTS_SQL = "WITH" + _KEY_VIOLATIONS + "," + _TYPE_VIOLATIONS + "," + \
    _UNIQUE_VIOLATIONS + """
SELECT entity, rule, field, count(*) AS violations FROM (
    SELECT * FROM pk UNION ALL SELECT * FROM ty UNION ALL SELECT * FROM un
) GROUP BY entity, rule, field
"""

# New ids for item lines with empty id text, in (file, line) order after the largest item id.
SERIAL_IDS_SQL = """
SELECT file, line,
       (SELECT COALESCE(max(id), 0) FROM invoice_items) + row_number() OVER (ORDER BY file, line) AS id
FROM (SELECT DISTINCT file, line FROM item_csv WHERE id = '')
"""
