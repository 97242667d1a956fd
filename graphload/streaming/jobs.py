"""Streaming jobs: create requests, upserts and item changes arriving over time.

Each job reads a folder of Parquet files as a stream, processes whatever is
available, checkpoints its progress and commits every micro-batch exactly
once (see `BatchLog`), so a restart neither loses nor repeats input.  The
final tables equal one batch run over all input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphload.functions.parse import id_text
from graphload.model import INVOICE, INVOICE_GRAPH, INVOICE_ITEM, Graph, labels_literal
from graphload.operators import changelog, payloads
from graphload.operators.build import graph_from_tables
from graphload.session import checkpoint_root
from graphload.sources.tables import SOURCE_SCHEMAS
from graphload.streaming.batches import BatchLog, run_to_end
from graphload.streaming.item_states import LINK_SCHEMA, REJECTED_SCHEMA, STATE_SCHEMA, latest_states, links_of, resumed

# Input that one micro-batch takes.
BATCH_BYTES = 4 << 30

REQUEST_SCHEMA = "payload_id BIGINT, sent_at TIMESTAMP, id STRING, valid BOOLEAN"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table: `<table>*.parquet` under `folder`, each a file or a
    folder of part files.  A micro-batch takes up to `BATCH_BYTES`, or `files_per_batch` files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SOURCE_SCHEMAS[table]).option(*limit).parquet(f"{folder}/{table}*.parquet")


# ---------------------------------------------------------------------------
# Create requests


def payload_graph(requests: DataFrame) -> Graph:
    """Nodes and edges of valid requests: an Invoice, and per item an InvoiceItem and an edge,
    each with the payload_id it came with."""
    invoices = requests.select(
        F.col("id").alias("_nid"), labels_literal(INVOICE).alias("_labels"), "id", "issued", "pos", "payload_id"
    )
    items = requests.select("payload_id", F.col("id").alias("_inv"), F.posexplode("items").alias("_pos", "_it"))
    nid = F.concat_ws("/", F.col("_inv"), F.col("_pos").cast("string"))
    item_nodes = items.select(
        nid.alias("_nid"), labels_literal(INVOICE_ITEM).alias("_labels"),
        F.col("_it.itemId").alias("itemId"), F.col("_it.invoiceId").alias("invoiceId"),
        F.col("_it.price").alias("price"), F.col("_it.quantity").alias("quantity"),
        F.lit(None).cast("double").alias("total"), "payload_id",
    )
    edges = items.select(
        nid.alias("src"), F.col("_inv").alias("dst"), F.lit(None).cast("date").alias("date"), "payload_id")
    return Graph(INVOICE_GRAPH, {"Invoice": invoices, "InvoiceItem": item_nodes}, {"BELONGS_TO": edges})


def judged_requests(log: BatchLog, stored_ids: DataFrame) -> DataFrame:
    """Every request received so far with its status, as if all had come in send order."""
    return payloads.judge(log.read("requests", REQUEST_SCHEMA), stored_ids)


def loaded_graph(log: BatchLog, stored_ids: DataFrame) -> Graph:
    """The nodes and edges that the requests received so far add to the stored graph."""
    loaded = judged_requests(log, stored_ids).where(F.col("status") == "loaded").select("payload_id")

    def kept(name: str, schema: T.StructType) -> DataFrame:
        rows = log.read(name, T.StructType([*schema.fields, T.StructField("payload_id", T.LongType())]))
        return rows.join(loaded, "payload_id", "left_semi").drop("payload_id")

    return Graph(
        INVOICE_GRAPH,
        {name: kept(name, node.table_schema) for name, node in INVOICE_GRAPH.nodes.items()},
        {name: kept(name, edge.table_schema) for name, edge in INVOICE_GRAPH.edges.items()},
    )


def load_payloads_stream(spark: SparkSession, source: DataFrame, stored_ids: DataFrame, out: str) -> DataFrame:
    """Validate and load create requests as they arrive; return the status of every request.

    A valid request whose id is already a node, or was loaded by a request sent
    earlier, is a duplicate.  Requests may arrive out of send order, so each
    micro-batch appends the nodes and edges of all its valid requests, beside
    the rejected bodies, and readers take those of the earliest request of an
    id (see `loaded_graph`).  A batch reads nothing of the batches before it.
    """
    log = BatchLog(spark, f"{out}/batches")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        validated = payloads.validate(batch).persist()
        g = payload_graph(validated.where("valid"))
        log.commit(batch_id, {
            "requests": validated.select("payload_id", "sent_at", "id", "valid"),
            "rejected": validated.where(~F.col("valid")).select("payload_id", "sent_at", "body"),
            **g.nodes, **g.edges,
        })
        validated.unpersist()

    run_to_end(source, handle, f"{out}/_checkpoint")
    return judged_requests(log, stored_ids).select("payload_id", "status")


def stream_payload_load(spark: SparkSession, tables_dir: str, out: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    """Stream the create requests of a table folder into the graph; status per request."""
    from graphload.session import scratch_dir
    from graphload.sources.tables import Tables

    stored = Tables(spark, tables_dir).invoices.select(id_text("id").alias("id"))
    return load_payloads_stream(spark, read_stream(spark, tables_dir, "invoice_payloads", files_per_batch), stored,
                                out or scratch_dir(spark, "payload-stream"))


# ---------------------------------------------------------------------------
# Upserts


WINNER_SCHEMA = "id STRING, seq BIGINT, issued DATE, pos STRING"


def upsert_stream(spark: SparkSession, source: DataFrame, invoices: DataFrame, out: str) -> DataFrame:
    """Apply upsert requests as they arrive; return the resulting Invoice nodes.

    Each micro-batch commits, per key, its request with the highest seq, and
    the null-key requests apart as rejected.  The highest seq over all
    committed batches wins, so a late request never overwrites a newer one and
    no key has to be held in streaming state.
    """
    log = BatchLog(spark, f"{out}/batches")

    def latest(requests: DataFrame) -> DataFrame:
        return requests.groupBy("id").agg(F.max(F.struct("seq", "issued", "pos")).alias("w")).select(
            "id", "w.seq", "w.issued", "w.pos")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(batch_id):
            log.commit(batch_id, {
                "winners": latest(batch.where(F.col("id").isNotNull())), "rejected": batch.where(F.col("id").isNull())})

    run_to_end(source, handle, f"{out}/_checkpoint")
    winners = latest(log.read("winners", WINNER_SCHEMA)).withColumn("_req", F.lit(True))
    stored = invoices.select("id", "issued", "pos", F.lit(True).alias("_stored"))
    merged = stored.alias("n").join(winners.alias("r"), "id", "full_outer")
    req = F.col("r._req").isNotNull()
    return merged.select(
        "id",
        F.when(req, F.col("r.issued")).otherwise(F.col("n.issued")).alias("issued"),
        F.when(req, F.col("r.pos")).otherwise(F.col("n.pos")).alias("pos"),
        F.col("n._stored").isNull().alias("created"),
    )


def stream_upserts(spark: SparkSession, tables_dir: str, out: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    """Stream the upsert requests of a table folder onto the stored Invoice nodes."""
    from graphload.session import scratch_dir
    from graphload.sources.tables import Tables

    invoices = Tables(spark, tables_dir).invoices.select(
        id_text("id").alias("id"), F.col("issue_date").alias("issued"), "pos"
    )
    return upsert_stream(spark, read_stream(spark, tables_dir, "invoice_upserts", files_per_batch), invoices,
                         out or scratch_dir(spark, "upsert-stream"))


# ---------------------------------------------------------------------------
# Item changes

CHANGE_SCHEMA = SOURCE_SCHEMAS["item_changes"]
LOGGED_CHANGE_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("bucket", T.IntegerType(), True)])

# Buckets of the change log: late changes need the logged history of the buckets their items fall in.
LOG_BUCKETS = 64

# Item states are merged into one table when they lie in more folders than this.
STATE_FOLDERS = 32


def changes_stream(spark: SparkSession, source: DataFrame, graph: Graph, out: str,
        state_folders: int = STATE_FOLDERS) -> DataFrame:
    """Apply item changes arriving in any order; return per remaining item its itemId, price,
    quantity and edge count, equal to replaying all changes in seq order.

    Items are independent, so a batch works on the items it touches only.  Changes that follow all
    earlier ones of their item continue from its stored state.  An item with a late change is
    replayed over its whole logged history, since changes with a higher seq are judged again.
    """
    log = BatchLog(spark, f"{out}/batches")
    checkpoint_root(spark)

    def stored(folders: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
        return (latest_states(log.read_folders(folders.get("states"), STATE_SCHEMA)),
                log.read_folders(folders.get("links"), LINK_SCHEMA))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        # Clustered by item bucket, so that readers of the log skip other buckets by Parquet statistics.
        batch = (
            batch.withColumn("bucket", F.pmod(F.xxhash64("item_id"), F.lit(LOG_BUCKETS)).cast("int"))
            .repartitionByRange("bucket").sortWithinPartitions("bucket", "item_id", "seq")
            .checkpoint(eager=True)
        )
        before = log.last_folders()
        states, links = stored(before)
        touched = (
            batch.groupBy("item_id", "bucket").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
            .join(states, "item_id", "left")
            .withColumn("late", F.coalesce(F.col("first") <= F.col("last_seq"), F.lit(False)))
            .checkpoint(eager=True)
        )
        late = touched.where("late")
        goes_on = F.col("batch").isNotNull() & ~F.col("late")
        resuming = touched.where(goes_on)
        # A deleted item's deletion is replayed with what follows it, which it rejects.
        deletions = resuming.where(F.col("deleted_at").isNotNull()).select(
            "item_id", F.lit("delete").alias("op"), F.col("deleted_at").alias("seq"))
        history = batch.unionByName(deletions, allowMissingColumns=True)
        buckets = [r["bucket"] for r in late.select("bucket").distinct().collect()]
        if buckets:
            logged = log.read_where_in("changes", LOGGED_CHANGE_SCHEMA, "bucket", buckets)
            history = history.unionByName(logged.join(late.select("item_id"), "item_id", "left_semi"))

        ids = touched.select(id_text("item_id").alias("_nid"))
        part = graph.with_nodes("InvoiceItem", graph.items.join(ids, "_nid", "left_semi")).with_edges(
            "BELONGS_TO", graph.belongs_to.join(ids.withColumnRenamed("_nid", "src"), "src", "left_semi"))
        after, judged = changelog.replay(resumed(part, resuming, links), history.drop("bucket"))

        this = F.lit(batch_id).cast("bigint")
        deleted = judged.where("op = 'delete' AND status = 'applied'").groupBy("item_id").agg(F.min("seq").alias("deleted_at"))
        values = after.items.select(F.col("_nid").cast("bigint").alias("item_id"), "price", "quantity")
        new_states = touched.select(
            "item_id", this.alias("batch"), F.when(goes_on, F.col("since")).otherwise(this).alias("since"),
            F.greatest("last", "last_seq").alias("last_seq"),
        ).join(deleted, "item_id", "left").join(values, "item_id", "left")
        written = log.write(batch_id, {
            "changes": batch, "states": new_states, "links": after.belongs_to.withColumn("batch", this),
            "rejected": judged.where("status = 'rejected'").withColumn("batch", this),
        })
        kept = {name: [*before.get(name, []), *written[name]] for name in ("states", "links")}
        if len(kept["states"]) > state_folders:
            states, links = stored(kept)
            kept = log.write(batch_id, {"states": states, "links": links_of(states, links)})
        log.finish(batch_id, written | kept)

    run_to_end(source, handle, f"{out}/_checkpoint")
    states, links = stored(log.last_folders())
    now = resumed(graph, states, links)
    deleted = states.where(F.col("deleted_at").isNotNull()).select(id_text("item_id").alias("_nid"))
    counts = now.belongs_to.groupBy(F.col("src").alias("_nid")).agg(F.count("*").alias("edges"))
    return now.items.join(deleted, "_nid", "left_anti").join(counts, "_nid", "left").select(
        "itemId", "price", "quantity", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges")
    )


def rejected_by_stream(spark: SparkSession, out: str) -> DataFrame:
    """The changes rejected so far by the stream that writes to `out`, with reasons, each judged on
    what the changes with a lower seq left, whatever their arrival."""
    log = BatchLog(spark, f"{out}/batches")
    judged = latest_states(log.read_folders(log.last_folders().get("states"), STATE_SCHEMA)).select("item_id", "since")
    return log.read("rejected", REJECTED_SCHEMA).join(judged, "item_id").where("batch >= since").drop(
        "batch", "since", "status")


def stream_item_changes(spark: SparkSession, tables_dir: str, out: str | None = None,
        files_per_batch: int | None = None) -> DataFrame:
    """Stream the item change log of a table folder onto the stored graph."""
    from graphload.session import scratch_dir
    from graphload.sources.tables import Tables

    t = Tables(spark, tables_dir)
    graph = graph_from_tables(t.invoices, t.invoice_items, t.belongs_to)
    return changes_stream(spark, read_stream(spark, tables_dir, "item_changes", files_per_batch), graph,
                          out or scratch_dir(spark, "change-stream"))
