"""Six hand-worked transactions (made up for the tests) and the message
table they form: record 2 arrives after its month ends, record 3 corrects
record 0, records 3 and 4 arrive in the same millisecond, and record 5 falls
in a second January."""

from __future__ import annotations

import datetime as dt
import json

from tillflow.schema import MESSAGE_SCHEMA

D = dt.datetime

# (seq, id, category, price, quantity, total, currency, status, transaction_date, arrival)
RECORDS = [
    (0, "t1", "home", 10.00, 2, 20.00, "USD", "success", D(2024, 1, 31, 10, 0, 0, 123000), D(2024, 1, 31, 10, 0, 1)),
    (1, "t2", "office", 15.50, 2, 31.00, "EUR", "failed", D(2024, 1, 31, 11, 0, 0), D(2024, 1, 31, 11, 0, 1)),
    (2, "t3", "home", 12.25, 4, 49.00, "USD", "pending", D(2024, 1, 31, 23, 59, 59, 999000), D(2024, 2, 1, 0, 0, 1)),
    (3, "t1", "home", 10.00, 3, 30.00, "USD", "success", D(2024, 1, 31, 10, 0, 0, 123000), D(2024, 2, 1, 9, 0, 0)),
    (4, "t4", "office", 105.00, 1, 105.00, "JPY", "success", D(2024, 2, 1, 8, 59, 59), D(2024, 2, 1, 9, 0, 0)),
    (5, "t5", "home", 20.00, 10, 200.00, "GBP", "failed", D(2025, 1, 15, 12, 0, 0), D(2025, 1, 15, 12, 0, 1)),
]


def body(rec) -> bytes:
    seq, tid, cat, price, qty, total, cur, status, when, _ = rec
    return json.dumps(
        {
            "transactionId": tid,
            "productId": "product_1",
            "productName": "router",
            "productCategory": cat,
            "productPrice": price,
            "productQuantity": qty,
            "productBrand": "sony",
            "currency": cur,
            "customerId": "user_1",
            "transactionDate": when.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+0000",
            "paymentMethod": "cash",
            "paymentStatus": status,
            "totalAmount": total,
        }
    ).encode()


def messages(spark):
    rows = [(r[1].encode(), body(r), "shop.transactions", 0, 100 + r[0], r[9], 0) for r in RECORDS]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
