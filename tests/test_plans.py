"""Properties of the physical plans: work stays in the JVM, no pair explosion, top-k and
filters run early."""

from __future__ import annotations

import re

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from graphload.operators import build, changelog
from graphload.operators.build import spread
from graphload.plans import aggregates, changes, checks, files, pages, reads
from graphload.sources.dropped_files import INVOICE_FILE_HEADER, read_csv_text
from graphload.sources.tables import SOURCE_SCHEMAS

JVM_ONLY = [
    reads.filter_items_some, reads.filter_items_none, reads.filter_items_all, reads.filter_items_single,
    reads.filter_by_invoice, reads.filter_by_edge, reads.traverse_items, reads.traverse_invoice,
    reads.traverse_edges, reads.filter_equality, reads.filter_range, reads.filter_string, reads.filter_boolean,
    reads.scan_by_label, reads.select_fields, aggregates.items_count, aggregates.items_numeric_agg,
    aggregates.items_id_agg, aggregates.invoice_items_agg, aggregates.item_invoice_agg,
    aggregates.filter_by_items_agg, aggregates.filter_by_invoice_agg, aggregates.items_agg_by_invoice_filter,
    pages.sort_limit_offset, pages.cursor_page, pages.nested_top_k, pages.nested_cursor_page,
    pages.invoice_listing_page, reads.traverse_multi_hop,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_and_no_cartesian_product(spark, query):
    plan = _plan(query(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan, node


def test_per_invoice_top_k_limits_before_the_shuffle(spark):
    plan = _plan(pages.nested_top_k(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_node_filters_reach_the_scan(spark):
    plan = _plan(reads.filter_range(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(issue_date" in plan or "Or(" in plan
    plan = _plan(reads.filter_equality(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [Or(" in plan or "EqualTo(pos" in plan


@pytest.mark.parametrize("query", [reads.filter_by_edge, pages.nested_cursor_page], ids=["filter_by_edge", "nested_cursor_page"])
def test_hot_invoice_is_reduced_before_its_edges_are_shuffled(spark, query):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(query(spark, tables_dir("sf0.001"))).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Below the shuffle by invoice (dst) that feeds the grouping stands its partial form.
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(dst" in line]
    assert shuffles
    assert any("partial_" in below or "Partial" in below for i in shuffles for below in plan[i + 1 : i + 3])


def test_graph_read_reuses_the_spread_by_item(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reads.filter_items_some(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") <= 7


def test_one_items_price_changes_are_folded_in_stretches(spark):
    ops = ["add_price", "set_price", "add_price", "set_price"] * 50
    rows = spark.createDataFrame([(1, i, op) for i, op in enumerate(ops)], "item_id long, seq long, op string")
    got = {r["seq"]: r["stretch"] for r in changelog.price_stretches(rows).collect()}
    assert got == {i: max((j for j in range(i + 1) if ops[j] == "set_price"), default=None) for i in range(len(ops))}


def test_dropped_files_are_opened_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("no,date,pos\n1,2025-01-01,P01\n")
    assert _plan(read_csv_text(spark, str(tmp_path), INVOICE_FILE_HEADER)).count("FileScan csv") == 1


#: Jobs whose edges are grouped by item.
GROUPED_BY_ITEM = {
    "filter_items_all": reads.filter_items_all,
    "check_cardinality": checks.check_cardinality,
    "filter_items_single": reads.filter_items_single,
    "filter_by_edge": reads.filter_by_edge,
    "filter_items_none": reads.filter_items_none,
    "filter_items_some": reads.filter_items_some,
    "pos_month_rollup": aggregates.pos_month_rollup,
    "filter_by_items_agg": aggregates.filter_by_items_agg,
    "invoice_items_agg": aggregates.invoice_items_agg,
    "traverse_edges": reads.traverse_edges,
}


@pytest.mark.parametrize("query", GROUPED_BY_ITEM.values(), ids=GROUPED_BY_ITEM)
def test_edges_stay_in_as_many_parts_as_set(spark, query):
    """Parts merged by their compressed size would make a task's memory grow with the tables."""
    plan = _plan(query(spark, tables_dir("sf0.001")))
    assert re.search(r"Exchange hashpartitioning\((src|item_id)#\d+L?, \d+\), REPARTITION_BY_NUM", plan)


def test_spread_rows_are_not_merged_again(spark):
    parts = spread(spark.range(1000), "id").select(F.spark_partition_id()).distinct().count()
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Jobs whose edges lie in more parts, not larger ones, when the tables grow.
PARTS_BY_ROWS = {
    "filter_items_none": reads.filter_items_none,
    "filter_items_single": reads.filter_items_single,
    "filter_by_edge": reads.filter_by_edge,
    "filter_items_some": reads.filter_items_some,
    "pos_month_rollup": aggregates.pos_month_rollup,
    "filter_by_items_agg": aggregates.filter_by_items_agg,
    "invoice_items_agg": aggregates.invoice_items_agg,
}


@pytest.mark.parametrize("query", PARTS_BY_ROWS.values(), ids=PARTS_BY_ROWS)
def test_number_of_parts_follows_the_rows(spark, query, monkeypatch):
    monkeypatch.setattr(build, "PART_ROWS", 100)
    plan = _plan(query(spark, tables_dir("sf0.001")))
    edges = spark.read.parquet(f"{tables_dir('sf0.001')}/belongs_to.parquet").count()
    assert f", {-(-edges // 100)}), REPARTITION_BY_NUM" in plan


def test_dropped_lines_are_checked_in_parts_by_rows(spark, tmp_path, monkeypatch):
    """Lines and keys are dealt into more parts, not larger ones, before they are grouped."""
    monkeypatch.setattr(build, "PART_ROWS", 10)
    for table, rows in (("invoice_csv", 200), ("item_csv", 300), ("invoices", 1)):
        schema = SOURCE_SCHEMAS[table]
        values = [F.col("id").cast(f.dataType).alias(f.name) if f.dataType.typeName() != "date" else F.lit(None).cast("date").alias(f.name) for f in schema]
        spark.range(rows).select(*values).write.parquet(f"{tmp_path}/{table}.parquet")
    report = files.drop_violation_report(spark, str(tmp_path))
    for key, parts in (("file", 20), ("_k", 20), ("_id", 20), ("file", 30), ("_k", 30)):
        assert re.search(rf"Exchange hashpartitioning\({key}#\d+L?.*, {parts}\), REPARTITION_BY_NUM", _plan(report)), (key, parts)
    assert {tuple(r) for r in report.collect()} == {("invoice_csv", "type", "date", 200), ("Invoice", "unique_graph", "id", 1)}


def test_matched_edges_stay_in_parts_by_rows(spark, monkeypatch):
    monkeypatch.setattr(build, "PART_ROWS", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        graph = reads.stored_graph(spark, tables_dir("sf0.001"))
        parts = graph.belongs_to.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert parts == -(-graph.items.count() // 100)


def test_nested_delete_matches_the_edges_once(spark):
    """Its result comes from the matched edges as stored, not from the source table again."""
    assert "FileScan parquet [item_id" not in _plan(changes.delete_nested(spark, tables_dir("sf0.001")))
