"""Behaviour queries against brute-force versions on rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tillflow.operators.prefix import MICROS, running_sum
from tillflow.schema import DECODED_SCHEMA

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def decoded_rows(spark, rows):
    """Valid-message rows from (customer, id, status, minutes after T0, amount).
    Customers and ids are made up for the tests."""
    out = []
    for i, (cust, tid, status, minutes, amount) in enumerate(rows):
        when = T0 + dt.timedelta(minutes=minutes)
        out.append(
            (tid, "p1", "name", "home", amount, 1, "brand", "USD", cust, when, "cash", status, amount,
             i % 3, 1000 + i, when + dt.timedelta(seconds=1))
        )
    return spark.createDataFrame(out, DECODED_SCHEMA)


def brute_bursts(rows, window=60, threshold=3):
    failed = [(c, t, m, i) for i, (c, t, s, m, _) in enumerate(rows) if s == "failed" and c is not None]
    out = {}
    for c, t, m, i in failed:
        ids = {t2 for c2, t2, m2, _ in failed if c2 == c and m - window < m2 <= m}
        if len(ids) >= threshold:
            out[(i % 3, 1000 + i)] = len(ids)
    return out


def test_running_sum_matches_brute_force_with_hot_key(spark):
    rng = random.Random(3)
    data = []
    for i in range(500):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        data.append((key, T0 + dt.timedelta(seconds=rng.randrange(0, 20000)), i, rng.randrange(-50, 100)))
    df = spark.createDataFrame(data, "k string, t timestamp, seq int, v int")
    got = {r["seq"]: r["s"] for r in running_sum(df, ["k"], ["t", "seq"], {"s": df["v"].cast("bigint")}, MICROS["minute"]).collect()}
    for key, t, seq, _ in data:
        expected = sum(v for k2, t2, s2, v in data if k2 == key and (t2, s2) <= (t, seq))
        assert got[seq] == expected


def test_previous_value_matches_brute_force(spark):
    from tillflow.operators.prefix import previous_value

    rng = random.Random(11)
    data = [(rng.choice(["hot", "hot", "hot", "a", None]), T0 + dt.timedelta(minutes=rng.randrange(0, 5000)), i, rng.randrange(100)) for i in range(400)]
    df = spark.createDataFrame(data, "k string, t timestamp, seq int, v int")
    got = {r["seq"]: r["p"] for r in previous_value(df, ["k"], ["t", "seq"], "v", "p", MICROS["hour"]).collect()}
    for key, t, seq, _ in data:
        earlier = [(t2, s2, v2) for k2, t2, s2, v2 in data if k2 == key and (t2, s2) < (t, seq)]
        assert got[seq] == (max(earlier)[2] if earlier else None)


def test_status_transitions_across_small_blocks(spark):
    from tillflow.operators.quality import payment_status_transitions

    rng = random.Random(5)
    rows = []
    for i in range(300):
        tid = rng.choice(["hot", "hot", "hot", "t1", "t2"])
        rows.append(("c", tid, rng.choice(["pending", "success", "failed", None]), rng.randrange(0, 600), 1.0))
    df = decoded_rows(spark, rows)
    got = {(r["from_status"], r["to_status"]): r["transitions"] for r in payment_status_transitions(df, block="minute").collect()}
    want = {}
    arrivals = sorted(
        ((tid, T0 + dt.timedelta(minutes=m, seconds=1), i % 3, 1000 + i, status) for i, (_, tid, status, m, _) in enumerate(rows))
    )
    for a, b in zip(arrivals, arrivals[1:]):
        if a[0] == b[0] and a[4] != b[4]:
            want[(a[4], b[4])] = want.get((a[4], b[4]), 0) + 1
    assert got == want


def test_cleansing_repairs_and_logs_every_value(spark):
    from tillflow.operators.cleansing import cleansed_transactions, correction_log
    from tillflow.streaming.jobs import STORED_TRANSACTIONS_SCHEMA

    when = dt.datetime(2024, 5, 1, 10, 0, 0, 123456)
    row = {
        "transaction_id": " a ", "product_id": "　p ", "product_name": "n" * 254 + "  x", "product_category": " ToYs", "product_price": 2.5,
        "product_quantity": 3, "product_brand": None, "currency": "\t", "customer_id": "ÀNN", "payment_method": "card", "payment_status": "failed",
        "total_amount": 1.0, "message_time": when, "partition": 0, "offset": 1,
    }
    both = cleansed_transactions(spark.createDataFrame([row], STORED_TRANSACTIONS_SCHEMA))
    new = both.select("new.*").first().asDict()
    changed = {
        "product_id": "p", "product_name": "n" * 254, "product_category": "toys", "currency": "", "customer_id": "ànn",
        "transaction_date": when.replace(microsecond=123000), "total_amount": 7.5,
    }
    assert new == {k: row.get(k) for k in new} | changed
    assert set(both.first()["corrections"]) == set(changed)
    log = {r["column"]: (r["old_value"], r["new_value"]) for r in correction_log(both).collect()}
    assert log.keys() == changed.keys() and log["total_amount"] == ("1.0", "7.5") and log["transaction_date"][0] is None
    again = cleansed_transactions(both.select("new.*", F.lit(when).alias("message_time")))
    assert again.first()["corrections"] == []
