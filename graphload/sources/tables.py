"""Declared schemas of the source tables and a typed reader.

Every table is read with its declared schema, so a file whose column types
drift fails the read instead of flowing on with the wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _DT, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    # Invoice table snapshot, primary key id.
    "invoices": _schema(("id", _L), ("issue_date", _DT), ("pos", _S)),
    # Item table snapshot, primary key id; invoice_id is a nullable reference.
    "invoice_items": _schema(("id", _L), ("invoice_id", _L), ("price", _D), ("quantity", T.DecimalType(10, 2))),
    # Stored item-to-invoice edges of an existing graph.
    "belongs_to": _schema(("item_id", _L), ("invoice_id", _L), ("date", _DT)),
    # Lines of dropped invoice files (header no,date,pos), fields as text.
    "invoice_csv": _schema(("file", _S), ("line", _L), ("no", _S), ("date", _S), ("pos", _S)),
    # Lines of dropped item files (header no,id,quantity,price), fields as text.
    "item_csv": _schema(("file", _S), ("line", _L), ("no", _S), ("id", _S), ("quantity", _S), ("price", _S)),
    # JSON create requests, one invoice each.
    "invoice_payloads": _schema(("payload_id", _L), ("sent_at", _TS), ("body", _S)),
    # Upsert requests keyed on invoice id text.
    "invoice_upserts": _schema(("id", _S), ("issued", _DT), ("pos", _S), ("seq", _L), ("received_at", _TS)),
    # Change requests against items and their edges.
    "item_changes": _schema(
        ("change_id", _L), ("item_id", _L), ("op", _S), ("value", _D), ("invoice_id", _L),
        ("edge_date", _DT), ("seq", _L), ("received_at", _TS),
    ),
    # Lines of invoice and item files delivered day by day, fields as text.
    "daily_invoice_csv": _schema(("file", _S), ("line", _L), ("day", _DT), ("no", _S), ("date", _S), ("pos", _S)),
    "daily_item_csv": _schema(
        ("file", _S), ("line", _L), ("day", _DT), ("no", _S), ("id", _S), ("quantity", _S), ("price", _S)),
    # Customers, their orders and the orders' lines; lineitem has no key.
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", T.IntegerType()), ("c_acctbal", _D), ("c_mktsegment", _S)),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D), ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", T.IntegerType()), ("l_quantity", _D),
        ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D), ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table from `<tables_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
