"""Relationship operators, aggregates and changes on the order graph, and schemas derived from stored graphs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from graphload.model import ORDER_GRAPH, Graph, GraphSchema
from graphload.operators import aggregate, gate, infer, mutate, traverse
from graphload.plans import orders
from graphload.sources import graph_store
from graphload.sources.tables import SOURCE_SCHEMAS

DAY = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """A made-up order book: bad lines, orders without customer, repeated lines, customers without orders."""
    customer = [(1, "Ann"), (2, "Ben"), (3, None), (4, "Dee"), (5, "Eve")]
    order = [(10, 1, "F", 5.0), (11, 1, "O", 7.0), (20, 2, "F", 1.0), (21, 2, "P", 2.0), (30, 3, "F", 1.0), (40, 4, "F", float("nan")),
             (41, 4, None, 3.0), (50, None, "F", 1.0), (60, 99, "F", 1.0), (22, 2, "F", 4.0)]
    line = [(10, 1, 2.0, 3.0), (10, 2, 2.0, 3.0), (10, 2, 2.0, 3.0), (11, 1, 1.0, 9.0), (20, 1, 1.0, 1.0), (21, 1, None, 1.0), (21, 2, 1.0, 1.0),
            (30, 1, 1.0, 1.0), (77, 1, 1.0, 1.0)]
    table = lambda name, rows: spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
    nodes = orders.order_nodes(
        table("customer", [(i, name, None, None, None) for i, name in customer]),
        table("orders", [(i, c, s, t, DAY, None) for i, c, s, t in order]),
        table("lineitem", [(o, None, None, n, q, p, *[None] * 5) for o, n, q, p in line]))
    root = str(tmp_path_factory.mktemp("orders") / "graph")
    report = {r["type"]: (r["written"], r["rejected"]) for r in gate.load_nodes(ORDER_GRAPH, nodes, root).collect()}
    return report, graph_store.read_graph(spark, root, ORDER_GRAPH), root


def test_rejections_spread_to_wholes_and_parts(spark, loaded):
    report, graph, root = loaded
    assert report == {"Customer": (4, 1), "Order": (5, 5), "OrderLine": (4, 4), "PLACED_BY": (5, 0), "PART_OF": (4, 0)}
    assert {r["id"] for r in graph.nodes["Order"].collect()} == {"10", "11", "20", "22", "41"}
    reasons = spark.read.parquet(graph_store.committed_attempt(spark, f"{root}/_quarantine/Order"))
    assert {r["id"]: r["_reason"] for r in reasons.collect()} == {
        "21": "part", "30": "PLACED_BY", "40": "required", "50": "PLACED_BY", "60": "PLACED_BY"}


def test_lines_have_short_ids_by_order(loaded):
    """Ids of lines stand in every table and lookup of the graph's largest type."""
    _, graph, _ = loaded
    assert sorted(r["_nid"] for r in graph.nodes["OrderLine"].collect()) == ["10-1", "10-2", "11-1", "20-1"]


def test_lines_that_differ_in_which_value_is_missing_stay_apart(spark):
    table = lambda name, rows: spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
    line = [(1, 7, None, 1, 2.0, 3.0, *[None] * 5), (1, None, 7, 1, 2.0, 3.0, *[None] * 5), (1, None, 7, 1, 2.0, 3.0, *[None] * 5)]
    nodes = orders.order_nodes(table("customer", []), table("orders", []), table("lineitem", line))
    assert sorted(r["_nid"] for r in nodes["OrderLine"].collect()) == ["1-1", "1-2"]


def test_quantifiers_traversals_and_aggregates(loaded):
    _, graph, _ = loaded
    placed, bought = graph.relation("PLACED_BY"), graph.relation("PLACED_BY", "src")
    ids = lambda df: {r["id"] for r in df.collect()}
    closed = F.col("status") == "F"
    expected = {"some": {"1", "2"}, "none": {"4", "5"}, "all": {"2"}, "single": {"1"}}
    assert {q: ids(traverse.with_neighbours(placed, closed, q)) for q in expected} == expected
    assert ids(traverse.with_neighbours(bought, F.col("name") == "Ben", "some")) == {"20", "22"}
    lists = {r["id"]: (r["all"], r["closed"]) for r in traverse.neighbour_lists(placed, closed, ("all", "closed")).collect()}
    assert lists["1"] == (["10", "11"], ["10"]) and lists["5"] == ([], [])
    siblings = {r["id"]: (r["customers"], r["others"]) for r in traverse.sibling_counts(bought, ("customers", "others")).collect()}
    assert siblings["10"] == (1, 1) and siblings["41"] == (1, 0)
    totals = aggregate.neighbour_stats(
        placed, [F.count("*").alias("n"), F.sum("total").alias("total")], ["n"], traverse.links(placed, ["total"]))
    assert {r["id"]: (r["n"], r["total"]) for r in totals.collect()} == {"1": (2, 12.0), "2": (2, 5.0), "4": (1, 3.0), "5": (0, None)}


def test_changes(loaded, spark):
    _, graph, _ = loaded
    placed = graph.relation("PLACED_BY")
    changed = mutate.update_neighbours(placed, F.col("name") == "Ann", {}, {"status": F.lit("X")})
    assert {r["id"] for r in changed.nodes["Order"].where("status = 'X'").collect()} == {"10", "11"}
    new = spark.createDataFrame([("90", "5", 1.0), ("91", "8", 1.0)], "id string, customer string, total double")
    grown = mutate.create_neighbours(placed, F.col("name") == "Eve", new, "customer")
    assert [(r["src"], r["dst"]) for r in grown.edges["PLACED_BY"].join(graph.edges["PLACED_BY"], ["src", "dst"], "left_anti").collect()] == [("90", "5")]
    assert [tuple(r)[2:] for r in grown.nodes["Order"].where("id >= '90'").collect()] == [("90", None, 1.0, None)]
    kept, removed = mutate.delete_nodes(graph, {"Order": graph.nodes["Order"].where("id = '10'").select("_nid")})
    assert removed["PLACED_BY"].count() == 1 and removed["PART_OF"].count() == 2
    assert kept.edges["PART_OF"].count() == 2 and kept.nodes["OrderLine"].count() == 4


def test_archive_and_rest_make_up_the_graph_before(spark, loaded, tmp_path):
    _, graph, _ = loaded
    report = orders.archive_settled(graph, str(tmp_path / "first"))
    assert [tuple(r) for r in report.collect()] == [("2", "Ben", 2, 1, 5.0, DAY.date())]
    rest, archive = (graph_store.read_graph(spark, str(tmp_path / "first" / part), ORDER_GRAPH) for part in ("graph", "archive"))
    rows = lambda df: sorted(map(str, df.collect()))
    for name, df in graph_store.graph_tables(graph).items():
        both = graph_store.graph_tables(rest)[name].unionByName(graph_store.graph_tables(archive)[name])
        assert rows(both.select(*df.columns)) == rows(df), name
    assert orders.archive_settled(rest, str(tmp_path / "second")).count() == 0


def test_derived_schema_reads_and_checks_like_a_declared_one(spark, loaded, tmp_path):
    _, graph, root = loaded
    derived = infer.derive_schema(graph)
    graph_store.write_schema(spark, derived, str(tmp_path / "schema"))
    schema = graph_store.read_schema(spark, str(tmp_path / "schema"))
    assert schema == derived == GraphSchema.from_json(derived.to_json())
    assert schema.nodes["Order"].unique == ("id", "total") and "status" not in schema.nodes["Order"].required
    assert (schema.edges["PLACED_BY"].per_src, schema.edges["PLACED_BY"].per_dst) == ((1, 1), (0, None))
    again = graph_store.read_graph(spark, root, schema)
    assert {r["id"] for r in traverse.with_neighbours(again.relation("PLACED_BY"), F.col("status") == "F", "all").collect()} == {"2"}
    assert infer.schema_breaches(again, schema).where("broken > 0").count() == 0
    order = graph.nodes["Order"]
    worse = Graph(ORDER_GRAPH, graph.nodes | {"Order": order.unionByName(order.where("id = '10'").withColumn("_nid", F.lit("x")).withColumn("total", F.lit(None).cast("double"))).withColumn("note", F.lit("n"))}, graph.edges)
    broken = {(r["entity"], r["property"], r["edge"], r["rule"]): r["broken"] for r in infer.schema_breaches(worse, schema).where("broken > 0").collect()}
    assert broken == {("Order", "id", None, "unique"): 2, ("Order", "total", None, "required"): 1, ("Order", "note", None, "undeclared"): 6,
                      ("Order", None, "PLACED_BY", "some_edge"): 1}


def test_a_type_without_members_gets_no_rules(loaded):
    _, graph, _ = loaded
    empty = Graph(ORDER_GRAPH, {n: df.limit(0) for n, df in graph.nodes.items()}, {n: df.limit(0) for n, df in graph.edges.items()})
    schema = infer.derive_schema(empty)
    assert all(not t.required and not t.unique and not t.fields.fields for t in schema.nodes.values())
    assert infer.schema_breaches(graph, schema).where("rule <> 'undeclared'").count() == 0
