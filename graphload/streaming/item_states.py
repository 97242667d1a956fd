"""What the item changes received so far have made of each item they touch.

A state holds an item's price and quantity, the highest `seq` applied to it and, once it is deleted,
the `seq` of the deletion.  Each batch adds the states and links of the items it touches, under its
own number; the highest number holds.  `since` is the batch that last judged the item's whole
history: its rejections from then on count, earlier ones were judged anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphload.functions.parse import id_text
from graphload.model import Graph

STATE_SCHEMA = (
    "item_id BIGINT, batch BIGINT, since BIGINT, last_seq BIGINT, deleted_at BIGINT, price DOUBLE, quantity DOUBLE")
LINK_SCHEMA = "src STRING, dst STRING, date DATE, batch BIGINT"
REJECTED_SCHEMA = (
    "change_id BIGINT, item_id BIGINT, seq BIGINT, op STRING, value DOUBLE, invoice_id BIGINT, edge_date DATE, "
    "status STRING, reason STRING, batch BIGINT")


def latest_states(states: DataFrame) -> DataFrame:
    """One row per item: its state after the last batch that touched it."""
    rest = [c for c in states.columns if c != "item_id"]
    return states.groupBy("item_id").agg(F.max_by(F.struct(*rest), "batch").alias("s")).select("item_id", "s.*")


def links_of(states: DataFrame, links: DataFrame) -> DataFrame:
    """The links that belong to these states, one state per item."""
    return links.join(states.select(id_text("item_id").alias("src"), "batch"), ["src", "batch"], "left_semi")


def resumed(graph: Graph, states: DataFrame, links: DataFrame) -> Graph:
    """`graph` with these items as their states and links say.  Deleted items stay, without links."""
    now = states.select(id_text("item_id").alias("_nid"), F.struct("price", "quantity").alias("_now"))
    changed = F.col("_now").isNotNull()
    items = graph.items.join(now, "_nid", "left").withColumns(
        {c: F.when(changed, F.col("_now")[c]).otherwise(F.col(c)) for c in ("price", "quantity")})
    edges = graph.belongs_to.join(now.select(F.col("_nid").alias("src")), "src", "left_anti").unionByName(
        links_of(states, links).drop("batch"))
    return graph.with_nodes("InvoiceItem", items.drop("_now")).with_edges("BELONGS_TO", edges)
