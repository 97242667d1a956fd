"""Reference SQL shared by the graph queries: the stored graph as DuckDB views.

`GRAPH_CTE` states the graph every read query starts from, over the source
tables registered under their own names: Invoice and InvoiceItem nodes with
ids as plain decimal text, BELONGS_TO edges from distinct stored rows whose
item and invoice exist, and `p`, the distinct (item, invoice) links.  `price`
keeps NaN; `nprice` reads NaN as null for three-valued comparisons.
"""

GRAPH_CTE = """
inv AS (
    SELECT CAST(id AS VARCHAR) AS id, issue_date AS issued, pos FROM invoices
),
it AS (
    SELECT CAST(id AS VARCHAR) AS itemId, CAST(invoice_id AS VARCHAR) AS invoiceId,
           price, CASE WHEN isnan(price) THEN NULL ELSE price END AS nprice,
           CAST(quantity AS DOUBLE) AS quantity
    FROM invoice_items
),
e AS (
    SELECT DISTINCT CAST(b.item_id AS VARCHAR) AS src, CAST(b.invoice_id AS VARCHAR) AS dst, b.date
    FROM belongs_to b
    WHERE b.item_id IN (SELECT id FROM invoice_items) AND b.invoice_id IN (SELECT id FROM invoices)
),
p AS (SELECT DISTINCT src, dst FROM e)
"""


def with_graph(body: str) -> str:
    """Prefix a query over inv, it, e and p with the graph definition."""
    return f"WITH {GRAPH_CTE.strip()}\n{body.strip()}\n"
