"""Sales sums on the hand-worked records, under both clocks, and their laws
over a data folder."""

from __future__ import annotations

import datetime as dt

import golden
import pytest

from tillflow.operators import decode as dec
from tillflow.operators import sales
from tillflow.operators.latest import upsert_transactions
from tillflow.plans import inputs

d = dt.date


@pytest.fixture(scope="module")
def valid(spark):
    return dec.valid_rows(dec.decode(golden.messages(spark)))


def as_map(df, *keys):
    return {tuple(r[k] for k in keys): r["total_sales"] for r in df.collect()}


def test_category_event_time(valid):
    got = as_map(sales.sales_per_category(valid), "transaction_date", "category")
    assert got == {
        (d(2024, 1, 31), "home"): 99.0,
        (d(2024, 1, 31), "office"): 31.0,
        (d(2024, 2, 1), "office"): 136.0,
        (d(2025, 1, 15), "home"): 299.0,
    }


def test_category_ingest_clock(valid):
    got = as_map(sales.sales_per_category(valid, clock="ingest"), "transaction_date", "category")
    assert got == {
        (d(2024, 1, 31), "home"): 20.0,
        (d(2024, 1, 31), "office"): 31.0,
        (d(2024, 2, 1), "home"): 99.0,
        (d(2024, 2, 1), "office"): 136.0,
        (d(2025, 1, 15), "home"): 299.0,
    }


def test_day_and_month_both_clocks(valid):
    assert as_map(sales.sales_per_day(valid), "transaction_date") == {
        (d(2024, 1, 31),): 130.0, (d(2024, 2, 1),): 105.0, (d(2025, 1, 15),): 200.0,
    }
    assert as_map(sales.sales_per_day(valid, "ingest"), "transaction_date") == {
        (d(2024, 1, 31),): 51.0, (d(2024, 2, 1),): 184.0, (d(2025, 1, 15),): 200.0,
    }
    assert as_map(sales.sales_per_month(valid), "month", "year") == {
        (1, 2024): 130.0, (2, 2024): 105.0, (1, 2025): 200.0,
    }
    assert as_map(sales.sales_per_month(valid, "ingest"), "month", "year") == {
        (1, 2024): 51.0, (2, 2024): 184.0, (1, 2025): 200.0,
    }


def test_category_totals_and_running_totals(valid):
    assert as_map(sales.category_totals(valid), "category") == {("home",): 299.0, ("office",): 136.0}
    rows = sales.running_totals(valid).orderBy("offset").collect()
    assert [r["total_sales"] for r in rows] == [20.0, 31.0, 69.0, 99.0, 136.0, 299.0]


def test_running_totals_cross_blocks(valid):
    rows = sales.running_totals(valid, block="second").orderBy("offset").collect()
    assert [r["total_sales"] for r in rows] == [20.0, 31.0, 69.0, 99.0, 136.0, 299.0]


def test_upsert_keeps_latest_arrival(valid):
    rows = {r["transaction_id"]: r for r in upsert_transactions(valid).collect()}
    assert len(rows) == 5 and rows["t1"]["product_quantity"] == 3
    assert sum(r["total_amount"] for r in rows.values()) == 415.0


def test_copies_counted_once(spark):
    twice = golden.messages(spark).unionByName(golden.messages(spark))
    valid = dec.valid_rows(dec.decode(twice))
    assert as_map(sales.category_totals(valid), "category") == {("home",): 299.0, ("office",): 136.0}


def test_laws_over_folder(spark, mid_folder):
    valid = inputs.valid(spark, mid_folder)
    grand = sum(as_map(sales.category_totals(valid), "category").values())
    days = sales.sales_per_day(valid)
    assert abs(sum(as_map(days, "transaction_date").values()) - grand) < 1e-3
    cumulative = sales.sales_per_category(valid).collect()
    totals = as_map(sales.category_totals(valid), "category")
    last = {}
    for r in sorted(cumulative, key=lambda r: r["transaction_date"]):
        last[r["category"]] = r["total_sales"]
    assert all(abs(last[c] - totals[(c,)]) < 1e-6 for c in last)
    running = sales.running_totals(valid).collect()
    assert len(running) == dec.once_per_message(valid.select("partition", "offset")).count()
    by_arrival = {}
    order = {(r["partition"], r["offset"]): r for r in valid.select("partition", "offset", "message_time").collect()}
    for r in sorted(running, key=lambda r: (order[(r["partition"], r["offset"])]["message_time"], r["partition"], r["offset"])):
        by_arrival[r["category"]] = r["total_sales"]
    assert all(abs(by_arrival[c] - totals[(c,)]) < 1e-6 for c in by_arrival)
