"""Sequential, row-at-a-time replay of an item change log, used to check the Spark replay."""

from __future__ import annotations

import math

KNOWN = {"set_price", "add_price", "subtract_price", "multiply_price", "divide_price",
         "set_quantity", "connect", "disconnect", "delete"}


def _isnan(x):
    return isinstance(x, float) and math.isnan(x)


def replay(items, invoices, edges, changes):
    """items: {id: (price, quantity)}; invoices: set of ids; edges: list of (item, invoice, date)
    distinct rows; changes: list of dicts.  Returns ({id: (price, quantity, edge count)},
    edges after, statuses {change_id: status})."""
    state = {i: [p, q] for i, (p, q) in items.items()}
    links = {}
    for it, inv, d in edges:
        links.setdefault((it, inv), []).append(d)
    status = {}
    for c in sorted(changes, key=lambda c: (c["seq"], c["change_id"])):
        op, it, v, inv = c["op"], c["item_id"], c["value"], c["invoice_id"]
        ok = True
        if op not in KNOWN or it not in state:
            ok = False
        elif op == "set_price":
            ok = v is not None
            if ok:
                state[it][0] = v
        elif op == "set_quantity":
            ok = v is not None
            if ok:
                state[it][1] = v
        elif op in ("add_price", "subtract_price", "multiply_price", "divide_price"):
            p = state[it][0]
            ok = v is not None and not (op == "divide_price" and v == 0) and p is not None and not _isnan(p)
            if ok:
                state[it][0] = {"add_price": p + v, "subtract_price": p - v,
                                "multiply_price": p * v, "divide_price": (p / v) if ok and v else p}[op]
        elif op in ("connect", "disconnect"):
            ok = inv is not None and inv in invoices
            if ok:
                links.pop((it, inv), None)
                if op == "connect":
                    links[(it, inv)] = [c["edge_date"]]
        elif op == "delete":
            del state[it]
            for k in [k for k in links if k[0] == it]:
                del links[k]
        status[c["change_id"]] = "applied" if ok else "rejected"
    counts = {}
    for (it, _), ds in links.items():
        counts[it] = counts.get(it, 0) + len(ds)
    out = {i: (p, q, counts.get(i, 0)) for i, (p, q) in state.items()}
    edges_after = [(it, inv, d) for (it, inv), ds in links.items() for d in ds]
    return out, edges_after, status
