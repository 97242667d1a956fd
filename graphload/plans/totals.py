"""Invoice totals over time, as the item change log replays.

A link between an item and an invoice holds over stretches of the log, and an accepted change
touches the invoices that its item is linked to at that point.  Each touch says what it adds to and
takes from the invoice's items and prices; running totals per invoice then give the state after it,
without gathering an invoice's items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.operators import changelog
from graphload.operators.paging import global_row_number
from graphload.operators.scans import last_known, min_over_later, running_totals
from graphload.plans.reads import stored_graph
from graphload.session import checkpoint_root
from graphload.sources.tables import Tables

# Changes of one item that a link is compared with at a time.
PART_ROWS = 1000


def link_stretches(links: DataFrame, applied: DataFrame) -> DataFrame:
    """(item_id, invoice_id, since, until): the changes that make and end each link; `since` is 0
    for a link held before all changes, `until` null for one that lasts.

    `links` holds the starting (item_id, invoice_id), `applied` the accepted changes in `seq` order.  Links
    of items without an accepted change are left out: no change falls in them, and they are most of a graph.
    """
    links = links.join(applied.select("item_id"), "item_id", "left_semi")
    switches = applied.where(F.col("op").isin("connect", "disconnect")).select(
        "item_id", "invoice_id", "seq", (F.col("op") == "connect").alias("on"))
    states = links.select("item_id", "invoice_id", F.lit(0).cast("bigint").alias("seq"), F.lit(True).alias("on")).unionByName(switches)
    states = states.withColumn("link", F.concat_ws(":", "item_id", "invoice_id"))
    turns = last_known(states, "link", "seq", "on", "before", own=False).where(F.col("on") != F.coalesce("before", F.lit(False)))
    ends = turns.withColumn("end", F.when(~F.col("on"), F.col("seq")))
    made = min_over_later(ends, "link", "seq", "end", "ended").where("on")
    deleted = applied.where(F.col("op") == "delete").select("item_id", F.col("seq").alias("deleted"))
    return made.join(deleted, "item_id", "left").select(
        "item_id", "invoice_id", F.col("seq").alias("since"), F.least("ended", "deleted").alias("until"))


def prices_around(items: DataFrame, applied: DataFrame, folded: DataFrame) -> DataFrame:
    """Accepted changes (item_id, seq) with the item's price just before and just after each."""
    price = lambda c: F.struct(F.col(c).alias("x"))
    steps = applied.select("item_id", "seq").join(
        folded.where("applied").select("item_id", "seq", price("price").alias("new")), ["item_id", "seq"], "left")
    starts = items.join(applied.select("item_id"), "item_id", "left_semi").select(
        "item_id", F.lit(0).cast("bigint").alias("seq"), price("price").alias("new"))
    filled = last_known(steps.unionByName(starts), "item_id", "seq", "new", "old", own=False).where("seq > 0")
    return filled.select("item_id", "seq", F.col("old.x").alias("price_before"), F.coalesce("new", "old")["x"].alias("price_after"))


def changes_within(changes: DataFrame, stretches: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Each change with every stretch of its item that it falls in, both ends included.

    An item's changes are cut into parts, and a stretch meets only the parts that it overlaps, so an
    item with many changes and many links gives few pairs beyond the result, spread over tasks.
    """
    numbered = global_row_number(changes, [F.col("item_id").asc(), F.col("seq").asc()], name="_at")
    cut = numbered.withColumn("_part", F.floor(F.col("_at") / part_rows)).drop("_at")
    parts = cut.groupBy("item_id", "_part").agg(F.min("seq").alias("_first"), F.max("seq").alias("_last"))
    lasts_to = lambda seq: F.col("until").isNull() | (F.col("until") >= F.col(seq))
    met = stretches.join(parts, "item_id").where((F.col("since") <= F.col("_last")) & lasts_to("_first"))
    pairs = cut.join(met.drop("_first", "_last"), ["item_id", "_part"])
    return pairs.where((F.col("since") <= F.col("seq")) & lasts_to("seq")).drop("_part")


def invoice_totals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice and accepted change that touches one of its items: how many items the invoice has
    right after the change and what their prices add up to, rounded once from the exact sum."""
    graph = stored_graph(spark, tables_dir)
    items = graph.items.select(F.col("_nid").cast("bigint").alias("item_id"), "price")
    invoices = graph.invoices.select(F.col("_nid").cast("bigint").alias("invoice_id"))
    links = graph.belongs_to.select(F.col("src").cast("bigint").alias("item_id"), F.col("dst").cast("bigint").alias("invoice_id")).distinct()
    # Changes with equal sequence numbers apply in the order of their ids.
    log = global_row_number(Tables(spark, tables_dir).item_changes, [F.col("seq").asc(), F.col("change_id").asc()], name="_place")
    asked = log.select("change_id", F.col("seq").alias("asked_seq"))
    judged, folded = changelog.judge_changes(items, invoices, log.drop("seq").withColumnRenamed("_place", "seq"))
    checkpoint_root(spark)
    applied = judged.where(F.col("status") == "applied").select("change_id", "item_id", "invoice_id", "op", "seq").checkpoint()

    stretches = link_stretches(links, applied)
    changed = applied.select("change_id", "item_id", "seq").join(prices_around(items, applied, folded), ["item_id", "seq"])
    before, after = F.col("since") < F.col("seq"), F.coalesce(F.col("seq") < F.col("until"), F.lit(True))
    touches = changes_within(changed, stretches).select(
        "invoice_id", "seq", "item_id", "change_id", (after.cast("int") - before.cast("int")).alias("step"),
        F.when(after, F.col("price_after")).alias("added"), F.when(before, F.col("price_before")).alias("removed"),
    ).checkpoint()
    held = links.join(touches.select("invoice_id"), "invoice_id", "left_semi").join(items, "item_id").select(
        "invoice_id", F.lit(0).cast("bigint").alias("seq"), "item_id", F.lit(0).cast("bigint").alias("change_id"),
        F.lit(1).alias("step"), F.col("price").alias("added"), F.lit(None).cast("double").alias("removed"))
    totals = running_totals(touches.unionByName(held), "invoice_id", ["seq", "item_id"], "step", "added", "removed")
    return totals.where("seq > 0").join(asked, "change_id").select(
        F.col("invoice_id").cast("string").alias("id"), "change_id",
        F.col("asked_seq").alias("seq"), F.col("count").alias("items"), F.col("total").alias("price_total"))
