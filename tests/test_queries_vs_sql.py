"""Each query against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest table set and on the odd set (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest
from conftest import assert_rows_equal, duck, rows_of, sql_rows, tables_dir

from graphload.plans import aggregates, changes, checks, files, load, orders, pages, reads, reconcile, reload
from graphload.streaming import jobs as streams

CASES = [
    (load.process_invoices, load.LOAD_COUNTS_SQL),
    (load.enforce_schema, load.INVOICE_GATE_SQL),
    (load.restart_failed_load, load.PUBLISHED_TABLE_ROWS_SQL),
    (reads.filter_items_some, reads.INVOICES_WITH_SOME_BIG_QUANTITY_SQL),
    (reads.filter_items_none, reads.INVOICES_WITH_NO_BIG_QUANTITY_SQL),
    (reads.filter_items_all, reads.INVOICES_WITH_ONLY_BIG_QUANTITY_SQL),
    (reads.filter_items_single, reads.INVOICES_WITH_ONE_BIG_QUANTITY_SQL),
    (reads.filter_by_invoice, reads.ITEMS_BY_P01_INVOICE_SQL),
    (reads.filter_by_edge, reads.INVOICES_BY_EDGE_PREDICATE_SQL),
    (reads.traverse_items, reads.INVOICE_ITEM_LISTS_SQL),
    (reads.traverse_invoice, reads.ITEM_TO_INVOICE_SQL),
    (reads.traverse_edges, reads.EDGES_WITH_ENDS_SQL),
    (reads.traverse_multi_hop, reads.ITEM_SIBLING_COUNTS_SQL),
    (reads.filter_equality, reads.INVOICES_BY_POS_EQUALITY_SQL),
    (reads.filter_range, reads.NODES_BY_RANGE_SQL),
    (reads.filter_string, reads.INVOICES_BY_TEXT_MATCH_SQL),
    (reads.filter_boolean, reads.ITEMS_BY_BOOLEAN_SQL),
    (reads.scan_by_label, reads.NODES_BY_LABEL_SQL),
    (reads.select_fields, reads.ITEM_FIELDS_SQL),
    (aggregates.items_count, aggregates.ITEM_COUNTS_SQL),
    (aggregates.items_numeric_agg, aggregates.ITEM_FIELD_STATS_SQL),
    (aggregates.items_id_agg, aggregates.ITEM_ID_STATS_SQL),
    (aggregates.invoice_items_agg, aggregates.INVOICE_ITEM_STATS_SQL),
    (aggregates.item_invoice_agg, aggregates.ITEM_INVOICE_STATS_SQL),
    (aggregates.filter_by_items_agg, aggregates.INVOICES_BY_ITEM_AGGREGATE_SQL),
    (aggregates.filter_by_invoice_agg, aggregates.ITEMS_BY_INVOICE_POS_LENGTH_SQL),
    (aggregates.items_agg_by_invoice_filter, aggregates.ITEMS_OF_P01_INVOICES_STATS_SQL),
    (pages.sort_limit_offset, pages.INVOICE_SORTED_PAGE_SQL),
    (pages.cursor_page, pages.INVOICE_CURSOR_PAGE_SQL),
    (pages.cursor_scan_all, pages.INVOICE_FULL_WALK_SQL),
    (pages.nested_top_k, pages.NESTED_ITEM_TOP_K_SQL),
    (pages.nested_cursor_page, pages.NESTED_EDGE_PAGE_SQL),
    (pages.invoice_listing_page, pages.INVOICE_LISTING_PAGE_SQL),
    (files.csv_load_invoices, files.TYPED_INVOICE_LINES_SQL),
    (files.csv_load_items, files.TYPED_ITEM_LINES_SQL),
    (files.csv_load_items_by_header, files.TYPED_ITEM_LINES_BY_HEADER_SQL),
    (files.load_source_tables, files.SEED_FILE_REPORT_SQL),
    (files.check_primary_key, files.DROPPED_KEY_VIOLATIONS_SQL),
    (files.check_types, files.DROPPED_TYPE_VIOLATIONS_SQL),
    (files.check_unique, files.DROPPED_UNIQUE_VIOLATIONS_SQL),
    (files.drop_violation_report, files.DROPPED_VIOLATION_COUNTS_SQL),
    (files.assign_serial_ids, files.SERIAL_IDS_SQL),
    (checks.check_foreign_key, checks.DANGLING_ITEM_REFERENCES_SQL),
    (checks.check_required, checks.NULL_REQUIRED_ITEM_FIELDS_SQL),
    (checks.check_cardinality, checks.EDGE_CARDINALITY_SQL),
    (checks.rebuild_schema, checks.GRAPH_PROFILE_SQL),
    (changes.update_fields, changes.INVOICE_FIELD_UPDATES_SQL),
    (changes.update_math, changes.ITEM_PRICE_ARITHMETIC_SQL),
    (changes.update_nested, changes.NESTED_UPDATE_SQL),
    (changes.connect_nodes, changes.CONNECTED_EDGES_SQL),
    (changes.disconnect_nodes, changes.DISCONNECTED_EDGES_SQL),
    (changes.connect_or_create, changes.CREATED_INVOICES_SQL),
    (changes.move_items, changes.MOVED_ITEMS_SQL),
    (changes.delete_detach, changes.DETACH_DELETE_COUNTS_SQL),
    (changes.delete_nested, changes.NESTED_DELETE_COUNTS_SQL),
    (changes.create_items, changes.CREATED_ITEMS_SQL),
    (changes.upsert_invoices, changes.UPSERTED_INVOICES_SQL),
    (reload.reload_snapshot, reload.RELOAD_COUNTS_SQL),
    (streams.stream_upserts, changes.UPSERTED_INVOICES_SQL),
    (load.join_invoice_items, load.JOINED_ITEMS_SQL),
    (load.nest_items, load.NESTED_ITEM_POSITIONS_SQL),
    (load.payload_json_roundtrip, load.NESTED_ITEM_POSITIONS_SQL),
    (load.order_by_id, load.EXTRACT_ORDER_SQL),
    (load.graph_write_read, load.STORED_ITEMS_SQL),
    (load.load_summary, load.GATE_COUNTS_SQL),
    (load.create_invoices, load.CREATED_FROM_EXTRACT_SQL),
    (load.cast_to_text, load.IDS_AS_TEXT_SQL),
    (load.map_fields, load.MAPPED_FIELDS_SQL),
    (checks.infer_node_schema, checks.NODE_PROFILE_SQL),
    (checks.infer_edge_schema, checks.EDGE_PROFILE_SQL),
    (changes.superseded_upserts, changes.SUPERSEDED_UPSERTS_SQL),
    (changes.late_upsert_arrivals, changes.LATE_UPSERTS_SQL),
    (aggregates.pos_month_rollup, aggregates.POS_MONTH_ROLLUP_SQL),
    (reconcile.load_reconciliation, reconcile.SOURCE_OUTCOMES_SQL),
    (reconcile.repair_item_links, reconcile.REPAIRED_LINKS_SQL),
    (checks.check_by_inferred_schema, checks.DERIVED_RULE_BREACHES_SQL),
    (orders.load_order_graph, orders.ORDER_GRAPH_COUNTS_SQL),
    (orders.archive_settled_customers, orders.SETTLED_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    path = tables_dir(folder)
    df = query(spark, path)
    cols, expected = sql_rows(duck(path), sql)
    assert df.columns == cols
    assert_rows_equal(rows_of(df), expected)
