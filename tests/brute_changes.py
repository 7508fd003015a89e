"""A direct, row-by-row replay of change requests, used to check the Spark job."""

from __future__ import annotations

import math

import pandas as pd

VALUES = ["survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]


def _isnull(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def breaks_rule(r) -> bool:
    def n(c):
        return _isnull(r[c])
    for c in ["survived", "pclass", "name", "sex", "sibsp", "parch", "ticket", "fare"]:
        if n(c):
            return True
    if r["survived"] not in (0, 1) or r["pclass"] not in (1, 2, 3) or r["sex"] not in ("male", "female"):
        return True
    if not n("age") and not (0 <= r["age"] <= 120):
        return True
    if r["sibsp"] < 0 or r["parch"] < 0 or r["fare"] < 0:
        return True
    if len(r["name"]) > 100 or len(r["ticket"]) > 30:
        return True
    if not n("cabin") and len(r["cabin"]) > 30:
        return True
    if not n("embarked") and r["embarked"] not in ("C", "Q", "S"):
        return True
    return False


def replay(passengers: pd.DataFrame, changes: pd.DataFrame):
    rows = [dict(r) for r in passengers.to_dict("records")]
    status = []
    ch = changes.drop_duplicates("change_id").sort_values("seq")
    for c in ch.to_dict("records"):
        op = (c["op"] or "").strip().lower()
        key = None if _isnull(c["passenger_id"]) else int(c["passenger_id"])
        if op not in ("insert", "update", "delete"):
            status.append((c["change_id"], c["seq"], "unknown_op", key))
            continue
        if op in ("insert", "update") and breaks_rule(c):
            status.append((c["change_id"], c["seq"], "invalid", None if op == "insert" else key))
            continue
        if op == "insert":
            new = max([r["passenger_id"] for r in rows], default=0) + 1
            row = {"passenger_id": new, **{v: c[v] for v in VALUES}}
            rows.append(row)
            status.append((c["change_id"], c["seq"], "applied", new))
            continue
        hit = [r for r in rows if r["passenger_id"] == key]
        if not hit:
            status.append((c["change_id"], c["seq"], "not_found", key))
            continue
        if op == "update":
            for r in hit:
                for v in VALUES:
                    r[v] = c[v]
        else:
            rows = [r for r in rows if r["passenger_id"] != key]
        status.append((c["change_id"], c["seq"], "applied", key))
    return rows, status
