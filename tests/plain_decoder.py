"""A plain-Python decoder of one message body, written independently of the
Spark code, used as the brute-force check of the decoder's rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

WIRE = [
    "transactionId", "productId", "productName", "productCategory", "productPrice",
    "productQuantity", "productBrand", "currency", "customerId", "transactionDate",
    "paymentMethod", "paymentStatus", "totalAmount",
]
COLS = [
    "transaction_id", "product_id", "product_name", "product_category", "product_price",
    "product_quantity", "product_brand", "currency", "customer_id", "transaction_date",
    "payment_method", "payment_status", "total_amount",
]
ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|([+-])(\d{2})(?::?(\d{2}))?)$"
)
EPOCH = 0


def _text(v):
    """The text a JSON value has when read as a string field."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _number(v):
    if v is None:
        return 0.0, True
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, False
    if isinstance(v, (int, float)):
        x = float(v)
    else:
        try:
            x = float(v.strip())
        except ValueError:
            return None, False
    if math.isnan(x) or math.isinf(x):
        return None, False
    return x, True


def _time(v):
    if v is None:
        return None, True
    if isinstance(v, bool) or isinstance(v, (dict, list, float)):
        return None, False
    s = str(v)
    if re.fullmatch(r"-?\d{1,18}", s):
        ms = int(s)
        if not (-62135596800000 <= ms <= 253402300799999):
            return None, False
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms), True
    m = ISO.match(s)
    if not m:
        return None, False
    y, mo, d, h, mi, sec, frac, zone, sign, zh, zm = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0))
    except ValueError:
        return None, False
    millis = int((frac or "0").ljust(3, "0")[:3])
    base += dt.timedelta(milliseconds=millis)
    if zone != "Z":
        off = dt.timedelta(hours=int(zh), minutes=int(zm or 0))
        base = base - off if sign == "+" else base + off
    return base, True


def decode_body(value: bytes | None):
    """Return ("valid", row dict) | ("skip", None) | ("bad", reason)."""
    if value is None:
        return "bad", "tombstone"
    if len(value) == 0:
        return "bad", "empty"
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad", "not_utf8"
    try:
        obj = json.loads(s)
    except ValueError:
        return "bad", "not_json"
    if obj is None:
        return "skip", None
    if not isinstance(obj, dict):
        return "bad", "not_object"
    if any(k not in WIRE for k in obj):
        return "bad", "unknown_field"
    if obj.get("transactionId") is None:
        return "bad", "missing_id"
    if obj.get("productCategory") is None:
        return "bad", "missing_category"
    price, ok1 = _number(obj.get("productPrice"))
    qty, ok2 = _number(obj.get("productQuantity"))
    total, ok3 = _number(obj.get("totalAmount"))
    if ok2 and qty is not None and not (-2**31 <= math.trunc(qty) < 2**31):
        ok2 = False
    if not (ok1 and ok2 and ok3):
        return "bad", "bad_number"
    when, ok = _time(obj.get("transactionDate"))
    if not ok:
        return "bad", "bad_time"
    row = {c: _text(obj.get(w)) for w, c in zip(WIRE, COLS)}
    row["product_price"] = price
    row["product_quantity"] = int(math.trunc(qty))
    row["total_amount"] = total
    row["transaction_date"] = when
    return "valid", row
