"""A row-by-row model of the change-log replay, used as the brute-force check."""

from __future__ import annotations

import json
import re

NUMBER = re.compile(r"^[ \t\n\r]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\n\r]*$")


def param_number(text):
    if text is None:
        return None
    if NUMBER.match(text):
        return float(text)
    t = text.strip(" \t\n\r")
    return {"true": 1.0, "false": 0.0}.get(t)


def model_replay(products: list[dict], log: list[dict]):
    """Apply commands one at a time, as an UPDATE per command would.

    Returns (rows, trail): the surviving rows and, per applied command,
    (seq, name, method, price, quantity, isAvailable) right after it.
    """
    rows = [dict(r) for r in sorted(products, key=lambda r: r["id"])]
    trail = []
    for cmd in sorted(log, key=lambda c: c["seq"]):
        hit = [r for r in rows if r["name"] == cmd["name"] and cmd["name"] is not None]
        if not hit:
            continue
        method = cmd["method"]
        first = hit[0]
        p = param_number(cmd["param"])
        if method == "remove":
            rows = [r for r in rows if r["name"] != cmd["name"]]
            continue
        if method == "price_abs":
            new = {"price": max(1.0, p)}
        elif method == "price_percent":
            new = {"price": max(1.0, first["price"] * (1.0 + p))}
        elif method == "quantity_add":
            new = {"quantity": max(1, first["quantity"] + int(p))}
        elif method == "quantity_sub":
            new = {"quantity": max(1, first["quantity"] - int(p))}
        elif method == "available":
            new = {"isAvailable": None if p is None else int(p)}
        else:
            continue
        for r in hit:
            r.update(new)
            r["update_count"] += 1
        trail.append((cmd["seq"], cmd["name"], method, first["price"], first["quantity"], first["isAvailable"]))
    return rows, trail


def log_row(seq, name, method, param):
    return {"seq": seq, "name": name, "method": method,
            "param": None if param is None else (param if isinstance(param, str) else json.dumps(param))}
