"""Traversals and relationship quantifiers over any declared edge type.

Each takes a `Relation`: an edge type read from one of its ends.  `graph.relation("BELONGS_TO")` gives
invoices with their items, `graph.relation("BELONGS_TO", "src")` items with their invoices.  Everything
goes through the edge table: a property that names another node is independent of the edges.  "A node's
neighbours" are the distinct nodes with an edge to it, so edges are reduced to distinct (src, dst) pairs
first.

Quantifiers are aggregations per node, never collections: SOME and NONE are semi and anti joins, ALL and
SINGLE count true and false predicate values with map-side combine, so a node with very many neighbours
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.functions.logic import count_false, count_true, is_true
from graphload.model import Relation
from graphload.session import checkpoint_root


def edge_pairs(rel: Relation) -> DataFrame:
    """Distinct (src, dst) pairs."""
    return rel.edges.select("src", "dst").distinct()


def links(rel: Relation, far_cols: list[str] | None = None) -> DataFrame:
    """One row per distinct link with the far node's properties: src, dst, far columns."""
    far = rel.nodes_at(rel.far)
    cols = [c for c in far_cols or far.columns if c not in ("_nid", "_labels")]
    return edge_pairs(rel).join(far.select(F.col("_nid").alias(rel.far), *cols), rel.far, "inner")


def edge_rows(rel: Relation, far_cols=(), near_cols=()) -> DataFrame:
    """One row per edge with its own properties and chosen ones of both ends, the far end joined first.

    Edges have existing ends, so an end without chosen properties is not joined; rows then stay spread
    by the far node, and a later grouping by the near one combines them before it shuffles.
    """
    rows = rel.edges
    for end, cols in ((rel.far, far_cols), (rel.near, near_cols)):
        if cols:
            rows = rows.join(rel.nodes_at(end).select(F.col("_nid").alias(end), *cols), end)
    return rows


def neighbour_lists(rel: Relation, pred: Column | None = None, names: tuple[str, str] = ("item_ids", "matching_ids")) -> DataFrame:
    """Per near node: the keys of all its neighbours and of those where the predicate is true, both in
    ascending numeric order; empty arrays, never null.

    Neighbours are collected and sorted once per node, each with its predicate flag; the matching list
    is filtered from the sorted one.
    """
    key = F.col(rel.type_at(rel.far).key)
    flag = is_true(pred) if pred is not None else F.lit(False)
    entry = F.struct(
        key.try_cast("bigint").alias("n"),
        F.when(key.try_cast("bigint").isNull(), key.try_cast("decimal(38,0)")).alias("w"),
        key.alias("v"),
        flag.alias("m"),
    )
    per = links(rel).groupBy(rel.near).agg(F.array_sort(F.collect_list(entry)).alias("_all"))
    empty = F.array().cast("array<string>")
    near = rel.nodes_at(rel.near).select(F.col("_nid").alias(rel.near), rel.type_at(rel.near).key)
    cols = [F.coalesce(F.transform("_all", lambda e: e.getField("v")), empty).alias(names[0])]
    if pred is not None:
        matching = F.transform(F.filter("_all", lambda e: e.getField("m")), lambda e: e.getField("v"))
        cols.append(F.coalesce(matching, empty).alias(names[1]))
    return near.join(per, rel.near, "left").select(rel.type_at(rel.near).key, *cols)


def neighbours(rel: Relation, far_cols) -> DataFrame:
    """Per near node and distinct neighbour: the near key and the neighbour's columns; a node without an
    edge gives one row of nulls."""
    far = rel.nodes_at(rel.far).select(F.col("_nid").alias(rel.far), *far_cols)
    near = rel.nodes_at(rel.near).select(F.col("_nid").alias(rel.near), rel.type_at(rel.near).key)
    return near.join(edge_pairs(rel).join(far, rel.far), rel.near, "left").select(rel.type_at(rel.near).key, *far_cols)


def quantifier_counts(rel: Relation, pred: Column, rows: DataFrame | None = None) -> DataFrame:
    """Every near node with `_t` and `_f`, its links where the predicate is true and false (0 without
    links): all four quantifiers read from one aggregation."""
    rows = rows if rows is not None else links(rel)
    per = rows.groupBy(rel.near).agg(count_true(pred).alias("_t"), count_false(pred).alias("_f"))
    return rel.nodes_at(rel.near).join(per.withColumnRenamed(rel.near, "_nid"), "_nid", "left").fillna(0, ["_t", "_f"])


def with_neighbours(rel: Relation, pred: Column, quantifier: str, rows: DataFrame | None = None) -> DataFrame:
    """Near nodes by a quantifier over their neighbours (or given link rows).

    some:   at least one link where pred is true
    none:   no link where pred is true (nodes without links pass)
    all:    at least one true and no false (unknown neither makes nor breaks)
    single: exactly one true
    """
    rows = rows if rows is not None else links(rel)
    near = rel.nodes_at(rel.near)
    if quantifier in ("some", "none"):
        hits = rows.where(is_true(pred)).select(F.col(rel.near).alias("_nid"))
        return near.join(hits, "_nid", "left_semi" if quantifier == "some" else "left_anti")
    per = rows.groupBy(rel.near).agg(count_true(pred).alias("_t"), count_false(pred).alias("_f"))
    if quantifier == "all":
        keep = per.where((F.col("_t") > 0) & (F.col("_f") == 0))
    elif quantifier == "single":
        keep = per.where(F.col("_t") == 1)
    else:
        raise ValueError(f"unknown quantifier {quantifier!r}")
    return near.join(keep.select(F.col(rel.near).alias("_nid")), "_nid", "left_semi")


def has_neighbour_flag(rel: Relation, far_pred: Column, name: str) -> DataFrame:
    """Near nodes with a boolean column `name`: whether an edge leads to a neighbour matching the
    predicate.  False (not unknown) without such an edge, for use under OR and NOT."""
    matching = rel.nodes_at(rel.far).where(is_true(far_pred)).select(F.col("_nid").alias(rel.far))
    hits = (
        edge_pairs(rel).join(matching, rel.far, "left_semi")
        .select(F.col(rel.near).alias("_nid")).distinct().withColumn(name, F.lit(True))
    )
    return rel.nodes_at(rel.near).join(hits, "_nid", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


#: An invoice in more distinct sets than this is crowded: its sets are no longer compared one by one.
CROWDED = 100


def reached(kinds: DataFrame) -> DataFrame:
    """Per set `S` of `kinds` (S, n), `reached`: how many members, n of each set, share an element with it.

    Adding up the members of S's elements counts a member with set T once for each element that S and T
    share, so (shared - 1) is taken off again for every member whose set shares two or more.  Those sets
    meet on pairs of elements.
    """
    members = kinds.select("S", "n", F.explode("S").alias("a"))
    linked = members.groupBy("a").agg(F.sum("n").alias("linked"))
    summed = members.join(linked, "a").groupBy("S").agg(F.sum("linked").alias("linked"))
    pairs = (
        kinds.where(F.size("S") > 1).select("S", "n", F.explode("S").alias("a"))
        .select("S", "n", "a", F.explode(F.filter("S", lambda x: x > F.col("a"))).alias("b"))
    )
    # Two sets that share k elements meet on k (k - 1) / 2 pairs.
    shared = (F.sqrt(8 * F.col("met") + 1) + 1) / 2
    repeated = (
        pairs.join(pairs.select(F.col("S").alias("T"), F.col("n").alias("m"), "a", "b"), ["a", "b"])
        .groupBy("S", "T", "m").agg(F.count("*").alias("met"))
        .groupBy("S").agg(F.sum(F.col("m") * (F.round(shared).cast("bigint") - 1)).alias("repeated"))
    )
    return summed.join(repeated, "S", "left").select("S", (F.col("linked") - F.coalesce("repeated", F.lit(0))).alias("reached"))


def sibling_counts(rel: Relation, names: tuple[str, str] = ("invoices", "siblings")) -> DataFrame:
    """Per near node: its neighbours, and the distinct other nodes of its type linked to any of them.

    Pairing an invoice's items would be quadratic in a hot invoice, so siblings are counted per distinct set
    of invoices.  Each set is split into its crowded invoices, which are in many sets, and the others.  The
    items that the crowded part reaches are counted once per distinct combination (`reached`).  To these come
    the items of the other invoices that it does not reach, found by comparing the few sets that hold each.
    """
    # Read several times below; the edges are scanned and grouped once.
    checkpoint_root(rel.edges.sparkSession)
    sets = rel.edges.groupBy(rel.near).agg(F.array_sort(F.collect_set(rel.far)).alias("S")).checkpoint(eager=True)
    kinds = sets.groupBy("S").agg(F.count("*").alias("n"))
    members = kinds.select("S", "n", F.explode("S").alias("a"))
    crowded = members.groupBy("a").agg((F.count("*") > CROWDED).alias("crowded")).where("crowded")
    part = lambda hot: F.array_sort(F.collect_list(F.when(F.col("crowded").isNotNull() == hot, F.col("a"))))
    split = members.join(crowded, "a", "left").groupBy("S", "n").agg(part(True).alias("H"), part(False).alias("O")).checkpoint(eager=True)

    by_crowd = reached(split.where(F.size("H") > 0).groupBy(F.col("H").alias("S")).agg(F.sum("n").alias("n"))).withColumnRenamed("S", "H")
    others = split.select("S", "n", "H", F.explode("O").alias("a"))
    beside = (
        others.select("S", "H", "a").join(others.select(F.col("S").alias("T"), F.col("H").alias("G"), F.col("n").alias("m"), "a"), "a")
        .where(~F.arrays_overlap("H", "G")).select("S", "T", "m").distinct().groupBy("S").agg(F.sum("m").alias("beside"))
    )
    count = lambda name: F.coalesce(name, F.lit(0))
    counted = split.select("S", "H").join(by_crowd, "H", "left").join(beside, "S", "left").select(
        "S", (count("reached") + count("beside") - 1).alias("siblings"))
    per_node = sets.join(counted, "S").select(rel.near, F.size("S").alias("invoices"), "siblings")
    near = rel.nodes_at(rel.near).select(F.col("_nid").alias(rel.near), rel.type_at(rel.near).key)
    return near.join(per_node, rel.near, "left").select(
        rel.type_at(rel.near).key,
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias(names[0]),
        F.coalesce("siblings", F.lit(0)).cast("bigint").alias(names[1]),
    )
