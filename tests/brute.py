"""Plain-Python versions of the warehouse rules, used as test oracles.

They read the input tables with pyarrow and loop over rows; nothing here is
shared with the Spark code under test.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ROW_TYPES = {
    "customers": {
        "ID": int, "FirstName": str, "MiddleName": str, "LastName": str, "Email": str, "AddressLine1": str,
        "AddressLine2": str, "PhoneNumber": str, "Gender": str, "DateOfBirth": int,
    },
    "products": {"ID": int, "ProductName": str, "Description": str, "Price": str, "QuantityInStock": int, "SKUCode": str},
    "order_items": {
        "ID": int, "OrderID": int, "CustomerID": int, "ProductID": int, "Quantity": int, "UnitPrice": str,
        "Status": str, "OrderedAt": int,
    },
}


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _typed(value, kind) -> bool:
    if value is None:
        return True
    if kind is int:
        return isinstance(value, int) and not isinstance(value, bool)
    return isinstance(value, str)


def classify(value: str | None, table: str):
    """(reason, envelope): reason None for valid, 'tombstone', or the reject reason."""
    if value is None or value.strip() in ("", "null"):
        return "tombstone", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "corrupt_json", None
    if not isinstance(obj, dict):
        return "corrupt_json", None
    if "payload" in obj and obj["payload"] is None and all(obj.get(k) is None for k in ("before", "after", "op", "source")):
        return "tombstone", None
    env = obj["payload"] if obj.get("payload") is not None else obj
    if not isinstance(env, dict):
        return "bad_type", None
    types = ROW_TYPES[table]
    for img in ("before", "after"):
        im = env.get(img)
        if im is None:
            continue
        if not isinstance(im, dict):
            return "bad_type", None
        for k, kind in types.items():
            if not _typed(im.get(k), kind):
                return "bad_type", None
    src = env.get("source") or {}
    for k in ("pos", "row", "ts_ms"):
        if not _typed(src.get(k), int):
            return "bad_type", None
    if not _typed(env.get("ts_ms"), int):
        return "bad_type", None
    op = env.get("op")
    if op not in ("r", "c", "u", "d"):
        return "unknown_op", None
    if (op in ("r", "c", "u") and env.get("after") is None) or (op == "d" and env.get("before") is None):
        return "missing_image", None
    key = (env.get("after") or {}).get("ID")
    if key is None:
        key = (env.get("before") or {}).get("ID")
    if key is None:
        return "null_key", None
    return None, env


def changes(base: str, table: str) -> list[dict]:
    """Valid distinct changes of one table with the earliest landing day."""
    topic = f"sales.commerce_db.{table}"
    by_key: dict = {}
    for r in load(base, "cdc_messages"):
        if r["topic"] != topic:
            continue
        reason, env = classify(r["value"], table)
        if reason is not None:
            continue
        k = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        landed = r["landed_at"].astimezone(UTC)
        prior = by_key.get(k)
        if prior is None or landed < prior["landed_at"]:
            by_key[k] = {"env": env, "landed_at": landed}
    out = []
    for v in by_key.values():
        env = v["env"]
        key = (env.get("after") or {}).get("ID")
        if key is None:
            key = env["before"]["ID"]
        out.append(
            {
                "id": key, "op": env["op"], "seq": env["source"]["pos"], "seq_row": env["source"]["row"],
                "dt": v["landed_at"].date(), "after": env.get("after"), "before": env.get("before"), "env": env,
            }
        )
    return out


def decode_decimal(text, scale=2):
    if text is None:
        return None
    try:
        raw = base64.b64decode(text, validate=True)
    except (binascii.Error, ValueError):
        return None
    if not 1 <= len(raw) <= 8:
        return None
    return Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-scale)


def history(chs: list[dict], attrs) -> list[dict]:
    """One-pass type-2 history; ``attrs(after)`` gives the attribute dict of a version."""
    net: dict = {}
    for c in chs:
        k = (c["id"], c["dt"])
        if k not in net or (c["seq"], c["seq_row"]) > (net[k]["seq"], net[k]["seq_row"]):
            net[k] = c
    by_id: dict = {}
    for (i, d), c in net.items():
        by_id.setdefault(i, []).append(c)
    spans = []
    for i, cs in by_id.items():
        cs.sort(key=lambda c: c["dt"])
        applied = None
        kept = []
        for c in cs:
            o = (c["seq"], c["seq_row"])
            if applied is None or o > applied:
                kept.append(c)
            applied = o if applied is None else max(applied, o)
        for j, c in enumerate(kept):
            eff = c["dt"] + dt.timedelta(days=1)
            exp = kept[j + 1]["dt"] + dt.timedelta(days=1) if j + 1 < len(kept) else None
            if c["op"] != "d":
                spans.append({"id": i, "effective_date": eff, "expiration_date": exp, **attrs(c["after"])})
    spans.sort(key=lambda s: (s["effective_date"], s["id"]))
    for n, s in enumerate(spans, 1):
        s["key"] = n
        s["is_current"] = s["expiration_date"] is None
    return spans


def product_attrs(after) -> dict:
    return {
        "product_name": after.get("ProductName"),
        "description": after.get("Description"),
        "price": decode_decimal(after.get("Price")),
        "quantity_in_stock": after.get("QuantityInStock"),
    }


def customer_attrs(after) -> dict:
    days = after.get("DateOfBirth")
    return {
        "first_name": after.get("FirstName"),
        "middle_name": after.get("MiddleName"),
        "last_name": after.get("LastName"),
        "email": after.get("Email"),
        "address_line_1": after.get("AddressLine1"),
        "address_line_2": after.get("AddressLine2"),
        "phone_number": after.get("PhoneNumber"),
        "gender": after.get("Gender"),
        "dob": None if days is None else dt.date(1970, 1, 1) + dt.timedelta(days=days),
    }
