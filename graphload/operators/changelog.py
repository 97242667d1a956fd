"""Replay an item change log onto the graph, in sequence order.

Each change targets one item, and no change creates an item or an invoice,
so an item's history depends only on its own changes.  That splits the
replay into set-based parts plus one sequential part:

* validity that needs no history (known op, operand present, non-zero
  divisor, invoice exists, item existed) is a projection and a join;
* an item is gone after its first delete, so every later change of it is
  rejected: one aggregation finds the delete sequence number per item;
* quantity is the last valid `set_quantity`; a link between an item and an
  invoice ends as its last valid `connect` (one edge with that date) or
  `disconnect` (no edge): "last per key" aggregations;
* price arithmetic is a fold: whether a change applies depends on the price
  the earlier ones left (null or NaN rejects it), and floating-point results
  depend on the order of application.  Each `set_price` restarts the price,
  so an item's history is cut there and its stretches are folded apart, in
  any task.  The fold runs in `mapInPandas`, streaming Arrow batches with the
  running price carried across batches, so no stretch is ever collected into
  memory at once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.functions.parse import id_text
from graphload.model import Graph
from graphload.operators.scans import last_known
from graphload.session import checkpoint_root

# Change operations, spelled exactly; anything else is rejected.
PRICE_OPS = ("set_price", "add_price", "subtract_price", "multiply_price", "divide_price")
KNOWN_OPS = (*PRICE_OPS, "set_quantity", "connect", "disconnect", "delete")
ARITHMETIC_OPS = PRICE_OPS[1:]

FOLD_SCHEMA = "item_id BIGINT, seq BIGINT, applied BOOLEAN, price DOUBLE"

# The fold below runs in Python workers; shipping it by value means workers need only
# numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold_prices(batches):
    """Apply price changes per item in sequence order.

    Input rows (item_id, seq, op, value, value_null, start, start_null)
    arrive sorted by item then seq, in stretches that begin with the item's
    first price change or with a `set_price`; `start` is the item's price
    before any change.  Emits, per row, whether it applied and the price after it (null
    stays null, NaN stays NaN).

    All stretches of a batch advance together, one change of each at a time, longest first, so
    those that still go on stand at the front.
    """
    item, price, absent = None, np.nan, False
    for pdf in batches:
        if not len(pdf):
            continue
        items, op = pdf["item_id"].to_numpy(), pdf["op"].to_numpy()
        value = pdf["value"].to_numpy(dtype="float64", na_value=np.nan)
        is_set = op == "set_price"
        begins = is_set | np.append(True, items[1:] != items[:-1])
        first = np.flatnonzero(begins)
        length = np.diff(np.append(first, len(pdf)))
        # No price stays no price until the next set_price, so whether it is null is settled at the start.
        null = np.where(is_set, pdf["value_null"].to_numpy(dtype=bool), pdf["start_null"].to_numpy(dtype=bool))[first]
        now = pdf["start"].to_numpy(dtype="float64", na_value=np.nan)[first]
        if items[0] == item and not is_set[0]:
            now[0], null[0] = price, absent
        after_null = np.repeat(null, length)
        order = np.argsort(-length, kind="stable")
        first, length, now = first[order], length[order], np.where(null, np.nan, now)[order]
        applied, after = np.zeros(len(pdf), dtype=bool), np.full(len(pdf), np.nan)
        with np.errstate(all="ignore"):
            for step in range(length[0]):
                going = np.searchsorted(-length, -step)
                rows, p = first[:going] + step, now[:going]
                v, kind = value[rows], op[rows]
                result = np.select([kind == name for name in PRICE_OPS], [v, p + v, p - v, p * v, p / v])
                ok = is_set[rows] | ~np.isnan(p)
                now[:going] = np.where(ok, result, p)
                applied[rows], after[rows] = ok, now[:going]
        item, price, absent = items[-1], after[-1], after_null[-1]
        yield pd.DataFrame({
            "item_id": items,
            "seq": pdf["seq"].to_numpy(),
            "applied": applied,
            "price": pd.arrays.FloatingArray(after, mask=after_null),
        })


def price_stretches(price_rows: DataFrame) -> DataFrame:
    """Price changes with `stretch`, the seq of the latest `set_price` of the item up to the row
    (null before the first), found without gathering an item's history in one task."""
    marked = price_rows.withColumn("_set", F.when(F.col("op") == "set_price", F.col("seq")))
    return last_known(marked, "item_id", "seq", "_set", "stretch").drop("_set")


def judge_changes(
    graph_items: DataFrame, invoices: DataFrame, changes: DataFrame, prices: bool = True,
) -> tuple[DataFrame, DataFrame | None]:
    """Every change with `status` ('applied' or 'rejected') and `reason`, and the price fold.

    Without `prices` the fold is left out: price arithmetic is then not checked against the
    price it meets, and the second result is None.

    `graph_items` holds (item_id BIGINT, price DOUBLE) of the starting items;
    `invoices` holds (invoice_id BIGINT) of existing invoices.
    """
    ch = changes.select("change_id", "item_id", "op", "value", "invoice_id", "edge_date", "seq")
    found = graph_items.select("item_id", F.lit(True).alias("_item"), *[F.col("price").alias("start")] * prices)
    ch = ch.join(found, "item_id", "left")
    ch = ch.join(invoices.select("invoice_id", F.lit(True).alias("_inv")).distinct(), "invoice_id", "left")
    if prices:
        # Read several times below; the items are looked up once.
        checkpoint_root(ch.sparkSession)
        ch = ch.checkpoint(eager=True)
    op = F.col("op")
    needs_value = op.isin(*PRICE_OPS, "set_quantity")
    needs_invoice = op.isin("connect", "disconnect")
    static_reason = (
        F.when(~op.isin(*KNOWN_OPS), "unknown_op")
        .when(F.col("_item").isNull(), "missing_item")
        .when(needs_value & F.col("value").isNull(), "null_value")
        .when((op == "divide_price") & (F.col("value") == 0), "zero_divisor")
        .when(needs_invoice & F.col("invoice_id").isNull(), "null_invoice")
        .when(needs_invoice & F.col("_inv").isNull(), "missing_invoice")
    )
    ch = ch.withColumn("_static", static_reason)
    # First delete of an existing item: everything after it is rejected.
    deletes = (
        ch.where((op == "delete") & F.col("_static").isNull())
        .groupBy("item_id").agg(F.min("seq").alias("_deleted_at"))
    )
    ch = ch.join(deletes, "item_id", "left").withColumn(
        "_reason",
        F.coalesce(
            F.col("_static"),
            F.when(F.col("seq") > F.col("_deleted_at"), F.lit("deleted_item")),
        ),
    )
    if not prices:
        return _with_status(ch, F.col("_reason")), None
    # The price fold over changes still valid so far.
    # Each price change carries its item's starting price, so the fold needs only the rows of
    # one stretch together and in order.
    price_rows = ch.where(op.isin(*PRICE_OPS) & F.col("_reason").isNull()).select(
        "item_id", "seq", "op", "value", F.col("value").isNull().alias("value_null"), "start", F.col("start").isNull().alias("start_null"))
    # Checkpointed: statuses and final prices both read the fold, which runs once.
    folded = (
        price_stretches(price_rows).repartition("item_id", "stretch")
        .sortWithinPartitions("item_id", "seq").drop("stretch")
        .mapInPandas(_fold_prices, FOLD_SCHEMA)
        .checkpoint(eager=True)
    )
    ch = ch.join(folded.select("item_id", "seq", "applied"), ["item_id", "seq"], "left")
    reason = F.coalesce(
        F.col("_reason"),
        F.when(op.isin(*ARITHMETIC_OPS) & ~F.col("applied"), F.lit("price_not_a_number")),
    )
    return _with_status(ch, reason), folded


def _with_status(ch: DataFrame, reason: Column) -> DataFrame:
    return ch.select(
        "change_id", "item_id", "seq", "op", "value", "invoice_id", "edge_date",
        F.when(reason.isNull(), "applied").otherwise("rejected").alias("status"), reason.alias("reason"),
        "_deleted_at",
    )


def replay(graph: Graph, changes: DataFrame, prices: bool = True) -> tuple[Graph, DataFrame]:
    """Apply the change log to a graph whose item and invoice `_nid` are their integer ids
    as text.  Returns the new graph and every change with its status.

    Without `prices` items keep their old price, for results that only need which items and
    edges exist (see `judge_changes`)."""
    items = graph.items.select(F.col("_nid").cast("bigint").alias("item_id"), "price")
    invoices = graph.invoices.select(F.col("_nid").cast("bigint").alias("invoice_id"))
    judged, folded = judge_changes(items, invoices, changes, prices)
    # Statuses feed every output table; checkpointing them to the shared folder cuts the
    # lineage the outputs would otherwise repeat.
    judged = judged.checkpoint(eager=True)
    ok = judged.where(F.col("status") == "applied")

    deleted = ok.where(F.col("op") == "delete").select(id_text("item_id").alias("_nid")).distinct()
    final_qty = (
        ok.where(F.col("op") == "set_quantity").groupBy("item_id").agg(F.max_by("value", "seq").alias("_qty"))
        .select(id_text("item_id").alias("_nid"), "_qty")
    )
    new_items = (
        graph.items.join(deleted, "_nid", "left_anti").join(final_qty, "_nid", "left")
        .withColumn("quantity", F.coalesce(F.col("_qty"), F.col("quantity")))
    )
    if folded is not None:
        final_price = (
            folded.groupBy("item_id").agg(F.max_by("price", "seq").alias("_price"))
            .select(id_text("item_id").alias("_nid"), "_price", F.lit(True).alias("_has_price"))
        )
        new_items = new_items.join(final_price, "_nid", "left").withColumn(
            "price", F.when(F.col("_has_price"), F.col("_price")).otherwise(F.col("price")))
    new_items = new_items.select(*graph.items.columns)
    links = (
        ok.where(F.col("op").isin("connect", "disconnect"))
        .groupBy("item_id", "invoice_id")
        .agg(F.max_by(F.struct("op", "edge_date"), "seq").alias("_last"))
        .select(id_text("item_id").alias("src"), id_text("invoice_id").alias("dst"),
                F.col("_last.op").alias("_op"), F.col("_last.edge_date").alias("date"))
    )
    edges = graph.belongs_to.join(links.select("src", "dst"), ["src", "dst"], "left_anti").unionByName(
        links.where(F.col("_op") == "connect").select("src", "dst", "date")
    )
    edges = edges.join(deleted.withColumnRenamed("_nid", "src"), "src", "left_anti")
    new_graph = graph.with_nodes("InvoiceItem", new_items).with_edges("BELONGS_TO", edges)
    return new_graph, judged.drop("_deleted_at")
