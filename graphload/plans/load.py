"""The invoice load: extract, validate, write the graph, report counts.

`process_invoices` is the daily job: invoices are joined to their items,
every invoice is checked against the node types (an item with a null or NaN
price or a null quantity rejects its whole invoice), rejected invoices go to a
quarantine folder with their violations, and the accepted ones become
Invoice, InvoiceItem and BELONGS_TO tables that are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.functions.parse import date_text, id_text
from graphload.operators.build import LOADED_EDGES, item_violations, load_tables, validate_extract
from graphload.operators.extract import extract_invoices as nest_extract
from graphload.operators.extract import create_node, read_payload_json, write_payload_json
from graphload.session import scratch_dir
from graphload.sources import graph_store
from graphload.sources.tables import Tables


class SchemaViolation(ValueError):
    """Raised by the `fail` gate when any invoice would be rejected."""


def extract_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract task: one nested record per invoice with items, handed over as JSON.

    Records are written as JSON (null fields kept) and read back with the
    declared schema, which is how the next task receives them.
    """
    t = Tables(spark, tables_dir)
    records = nest_extract(t.invoices, t.invoice_items, ordered=False)
    path = scratch_dir(spark, "extract")
    write_payload_json(records, path)
    return read_payload_json(spark, path).orderBy("id")


def enforce(checked: DataFrame, mode: str) -> tuple[DataFrame, DataFrame]:
    """Split checked invoices into (accepted, rejected); `fail` raises on any rejection."""
    if mode not in ("fail", "quarantine"):
        raise ValueError(f"unknown mode {mode!r}")
    rejected = checked.where(~F.col("accepted"))
    if mode == "fail" and not rejected.isEmpty():
        raise SchemaViolation("invoices violate the graph schema; nothing was written")
    return checked.where(F.col("accepted")), rejected


def enforce_schema(spark: SparkSession, tables_dir: str, mode: str = "quarantine") -> DataFrame:
    """Gate before a graph write: per extracted invoice, accepted and its violation count.

    Accepted and rejected invoices are written apart; in `fail` mode any
    rejection raises before anything is written.
    """
    t = Tables(spark, tables_dir)
    checked = validate_extract(t.invoices, t.invoice_items)
    accepted, rejected = enforce(checked, mode)
    root = scratch_dir(spark, "enforce")
    accepted.write.parquet(f"{root}/accepted")
    rejected.write.parquet(f"{root}/rejected")
    cols = ["id", "accepted", F.col("violations").cast("bigint").alias("violations")]
    return (
        spark.read.parquet(f"{root}/accepted").select(*cols)
        .unionByName(spark.read.parquet(f"{root}/rejected").select(*cols))
    )


def quarantine_rows(rejected: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """Rejected invoices with one row per violating item field."""
    items = item_violations(invoice_items).where(F.col("_violations") > 0)
    items = items.join(rejected.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
    rule = F.explode(
        F.array_compact(
            F.array(
                F.when(F.col("price").isNull(), F.lit("price:required")),
                F.when(F.col("price").isNotNull() & F.isnan("price"), F.lit("price:nan")),
                F.when(F.col("quantity").isNull(), F.lit("quantity:required")),
            )
        )
    )
    return items.select(
        id_text("invoice_id").alias("invoice"), id_text("id").alias("item"), rule.alias("violation")
    )


def run_load(
    spark: SparkSession,
    invoices: DataFrame,
    invoice_items: DataFrame,
    root: str,
    mode: str = "quarantine",
    stop_after: str | None = None,
) -> DataFrame:
    """Validate, quarantine, write and publish one load under `root`; return the run counts.

    Restart-safe: tables committed by an earlier, stopped run under the same
    `root` are kept and only the missing ones are written.
    """
    checked_data = graph_store.committed_attempt(spark, f"{root}/_checked") or graph_store.write_attempt(
        validate_extract(invoices, invoice_items), f"{root}/_checked")
    checked = spark.read.parquet(checked_data)
    accepted, rejected = enforce(checked, mode)
    if graph_store.committed_attempt(spark, f"{root}/_quarantine") is None:
        graph_store.write_attempt(quarantine_rows(rejected, invoice_items), f"{root}/_quarantine")
    graph = load_tables(accepted, invoice_items)
    folders = graph_store.write_graph(graph, root, stop_after=stop_after, from_stored=LOADED_EDGES)
    return run_counts(spark, checked, folders)


def run_counts(spark: SparkSession, checked: DataFrame, folders: dict[str, list[str]]) -> DataFrame:
    counts = checked.agg(
        F.count("*").alias("extracted"),
        F.count_if(F.col("accepted")).alias("processed"),
        F.count_if(~F.col("accepted")).alias("failed"),
    )
    items = spark.read.parquet(*folders["InvoiceItem"]).agg(F.count("*").alias("items"))
    edges = spark.read.parquet(*folders["BELONGS_TO"]).agg(F.count("*").alias("edges"))
    return counts.crossJoin(items).crossJoin(edges)


def process_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load of invoices and their items into the graph; one row of run counts."""
    t = Tables(spark, tables_dir)
    return run_with_retries(
        lambda root: run_load(spark, t.invoices, t.invoice_items, root), scratch_dir(spark, "graph")
    )


def run_with_retries(job, root: str, retries: int = 2):
    """Run `job(root)`, retrying up to `retries` times; reruns resume under the same root.
    A schema-gate failure is final: retrying would reject the same invoices again."""
    for attempt in range(retries + 1):
        try:
            return job(root)
        except (graph_store.StopRequested, SchemaViolation):
            raise
        except Exception:
            if attempt == retries:
                raise
    raise AssertionError("unreachable")


def restart_failed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped after its first table, then restarted: rows per published table.

    The restart keeps the committed table, writes the rest and publishes once,
    so the graph equals one uninterrupted run.
    """
    t = Tables(spark, tables_dir)
    root = scratch_dir(spark, "restart")
    try:
        run_load(spark, t.invoices, t.invoice_items, root, stop_after="Invoice")
    except graph_store.StopRequested:
        pass
    run_load(spark, t.invoices, t.invoice_items, root)
    # A run after success changes nothing.
    run_load(spark, t.invoices, t.invoice_items, root)
    return published_table_rows(spark, root)


def published_table_rows(spark: SparkSession, root: str) -> DataFrame:
    graph = graph_store.read_graph(spark, root)
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in graph_store.graph_tables(graph).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL over the source tables

_CHECKED_SQL = """
WITH per AS (
    SELECT i.id, count(*) AS n,
           count(*) FILTER (WHERE ii.price IS NULL) + count(*) FILTER (WHERE isnan(ii.price))
             + count(*) FILTER (WHERE ii.quantity IS NULL) AS violations
    FROM invoices i JOIN invoice_items ii ON i.id = ii.invoice_id
    GROUP BY i.id
)
"""

# One row of run counts of the load.
LOAD_COUNTS_SQL = _CHECKED_SQL + """
SELECT count(*) AS extracted,
       count(*) FILTER (WHERE violations = 0) AS processed,
       count(*) FILTER (WHERE violations > 0) AS failed,
       CAST(COALESCE(sum(n) FILTER (WHERE violations = 0), 0) AS BIGINT) AS items,
       CAST(COALESCE(sum(n) FILTER (WHERE violations = 0), 0) AS BIGINT) AS edges
FROM per
"""

# Per extracted invoice: accepted, and the number of violations over its items.
INVOICE_GATE_SQL = _CHECKED_SQL + """
SELECT id, violations = 0 AS accepted, CAST(violations AS BIGINT) AS violations FROM per
"""

# Rows per published table of one complete load.
PUBLISHED_TABLE_ROWS_SQL = _CHECKED_SQL + """
SELECT 'Invoice' AS "table", count(*) FILTER (WHERE violations = 0) AS rows FROM per
UNION ALL SELECT 'InvoiceItem', CAST(COALESCE(sum(n) FILTER (WHERE violations = 0), 0) AS BIGINT) FROM per
UNION ALL SELECT 'BELONGS_TO', CAST(COALESCE(sum(n) FILTER (WHERE violations = 0), 0) AS BIGINT) FROM per
"""


def jdbc_extract(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """The extract read from a relational database in parallel key ranges.

    The invoice tables are first copied into an in-process database; both
    are then read back split into key ranges and nested as the extract task
    does.
    """
    from graphload.sources import jdbc
    from graphload.sources.tables import SOURCE_SCHEMAS

    t = Tables(spark, tables_dir)
    url = jdbc.embedded_url()
    jdbc.copy_to_embedded(t.invoices, url, "invoices")
    jdbc.copy_to_embedded(t.invoice_items, url, "invoice_items")
    invoices = jdbc.read_ranges(spark, url, "invoices", "id", partitions, SOURCE_SCHEMAS["invoices"])
    items = jdbc.read_ranges(spark, url, "invoice_items", "id", partitions, SOURCE_SCHEMAS["invoice_items"])
    return nest_extract(invoices, items)


# ---------------------------------------------------------------------------
# Building blocks of the extract, as flat results


def join_invoice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of invoices to their items: invoices without items and items whose invoice
    is null or missing drop out.  One row per joined item."""
    t = Tables(spark, tables_dir)
    inv, items = t.invoices, t.invoice_items
    return inv.join(items, inv["id"] == items["invoice_id"], "inner").select(
        inv["id"], inv["issue_date"], inv["pos"], items["id"].alias("item_id"), items["price"], items["quantity"]
    )


JOINED_ITEMS_SQL = """
SELECT i.id, i.issue_date, i.pos, ii.id AS item_id, ii.price, ii.quantity
FROM invoices i JOIN invoice_items ii ON i.id = ii.invoice_id
"""


def _flat_nested(records: DataFrame) -> DataFrame:
    """One row per nested item with its 1-based position in the invoice's list."""
    entry = F.col("_e.node")
    return records.select("id", F.posexplode("items.create").alias("_p", "_e")).select(
        "id", (F.col("_p") + 1).cast("bigint").alias("position"), entry.getField("itemId").alias("itemId"),
        entry.getField("invoiceId").alias("invoiceId"), entry.getField("price").alias("price"),
        entry.getField("quantity").alias("quantity"),
    )


def nest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items nested under their invoice in numeric item id order, reported flat with each
    item's position in its invoice's list."""
    t = Tables(spark, tables_dir)
    return _flat_nested(nest_extract(t.invoices, t.invoice_items, ordered=False))


def payload_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested records written as JSON (null fields kept) and read back typed, reported
    flat: the read-back rows must equal the written ones."""
    t = Tables(spark, tables_dir)
    path = scratch_dir(spark, "payload-json")
    write_payload_json(nest_extract(t.invoices, t.invoice_items, ordered=False), path)
    return _flat_nested(read_payload_json(spark, path))


NESTED_ITEM_POSITIONS_SQL = """
SELECT i.id, row_number() OVER (PARTITION BY i.id ORDER BY ii.id) AS position,
       CAST(ii.id AS VARCHAR) AS itemId, CAST(i.id AS VARCHAR) AS invoiceId, ii.price, ii.quantity
FROM invoices i JOIN invoice_items ii ON i.id = ii.invoice_id
"""


def order_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract's hand-over order: invoices with items numbered by ascending numeric id,
    next to the order of their ids as graph text ('10' before '2')."""
    from graphload.operators.paging import global_row_number

    t = Tables(spark, tables_dir)
    ids = t.invoices.join(t.invoice_items.select(F.col("invoice_id").alias("id")).distinct(), "id", "left_semi")
    by_number = global_row_number(ids.select("id"), [F.col("id").asc()], name="numeric_position")
    return global_row_number(
        by_number.withColumn("text", F.col("id").cast("string")), [F.col("text").asc()], name="text_position"
    ).select("id", "numeric_position", "text_position")


EXTRACT_ORDER_SQL = """
SELECT id, row_number() OVER (ORDER BY id) AS numeric_position,
       row_number() OVER (ORDER BY CAST(id AS VARCHAR)) AS text_position
FROM invoices WHERE id IN (SELECT invoice_id FROM invoice_items)
"""


def graph_write_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the graph, publish it, and read the item nodes back from storage with their
    invoice through the stored edges."""
    t = Tables(spark, tables_dir)
    root = scratch_dir(spark, "write-read")
    run_load(spark, t.invoices, t.invoice_items, root)
    g = graph_store.read_graph(spark, root)
    edges = g.belongs_to.join(g.invoices.select(F.col("_nid").alias("dst"), F.col("id").alias("invoice")), "dst")
    return g.items.join(edges.withColumnRenamed("src", "_nid"), "_nid").select(
        "itemId", "invoiceId", "price", "quantity", "total", "invoice", "date", F.array_join("_labels", ":").alias("labels")
    )


STORED_ITEMS_SQL = _CHECKED_SQL + """
SELECT CAST(ii.id AS VARCHAR) AS itemId, CAST(ii.invoice_id AS VARCHAR) AS invoiceId, ii.price,
       CAST(ii.quantity AS DOUBLE) AS quantity, CAST(NULL AS DOUBLE) AS total,
       CAST(ii.invoice_id AS VARCHAR) AS invoice, CAST(NULL AS DATE) AS date, 'InvoiceItem:PGInvoice' AS labels
FROM invoice_items ii JOIN per ON per.id = ii.invoice_id WHERE per.violations = 0
"""


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dry run of the load's gate: invoices extracted, those that would be processed and
    those that would fail, without writing anything.  Zeros for empty input."""
    t = Tables(spark, tables_dir)
    return validate_extract(t.invoices, t.invoice_items).agg(
        F.count("*").alias("extracted"),
        F.count_if(F.col("accepted")).alias("processed"),
        F.count_if(~F.col("accepted")).alias("failed"),
    )


GATE_COUNTS_SQL = _CHECKED_SQL + """
SELECT count(*) AS extracted, count(*) FILTER (WHERE violations = 0) AS processed,
       count(*) FILTER (WHERE violations > 0) AS failed
FROM per
"""


def create_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the nested create records of the extract into Invoice nodes, InvoiceItem nodes
    and BELONGS_TO edges, write them, and return the created invoices (id, pos, issued)."""
    from graphload.operators.build import split_nested

    t = Tables(spark, tables_dir)
    records = nest_extract(t.invoices, t.invoice_items, ordered=False).select(
        F.col("id").cast("string").alias("id"), F.col("issue_date").alias("issued"), "pos", "items"
    )
    graph = split_nested(records)
    root = scratch_dir(spark, "create-invoices")
    graph_store.write_graph(graph, root)
    return graph_store.read_graph(spark, root).invoices.select("id", "pos", "issued")


CREATED_FROM_EXTRACT_SQL = """
SELECT CAST(id AS VARCHAR) AS id, pos, issue_date AS issued
FROM invoices WHERE id IN (SELECT invoice_id FROM invoice_items)
"""


def cast_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and dates as the graph holds them: integer ids as plain decimal text, dates as
    yyyy-MM-dd; null stays null."""
    t = Tables(spark, tables_dir)
    return t.invoices.select("id", id_text("id").alias("id_text"), date_text("issue_date").alias("issued_text"))


IDS_AS_TEXT_SQL = """
SELECT id, CAST(id AS VARCHAR) AS id_text, CAST(issue_date AS VARCHAR) AS issued_text FROM invoices
"""


def map_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source columns mapped to graph fields for each extracted invoice: id to text,
    issue_date to issued, pos kept, and the number of nested items."""
    t = Tables(spark, tables_dir)
    counts = t.invoice_items.where("invoice_id IS NOT NULL").groupBy(F.col("invoice_id").alias("id")).agg(F.count("*").alias("items"))
    return t.invoices.join(counts, "id").select(id_text("id").alias("id"), date_text("issue_date").alias("issued"), "pos", "items")


MAPPED_FIELDS_SQL = """
SELECT CAST(i.id AS VARCHAR) AS id, CAST(i.issue_date AS VARCHAR) AS issued, i.pos, count(*) AS items
FROM invoices i JOIN invoice_items ii ON i.id = ii.invoice_id
GROUP BY i.id, i.issue_date, i.pos
"""


def build_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extracted item, its create object `{node: {itemId, invoiceId, price, quantity}}` as
    JSON text with null-valued keys kept."""
    t = Tables(spark, tables_dir)
    items = t.invoice_items.join(t.invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
    return items.select(
        id_text("id").alias("itemId"), F.to_json(F.struct(create_node().alias("node")), {"ignoreNullFields": "false"}).alias("object"))
