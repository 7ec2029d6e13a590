"""The decoder against a plain-Python decoder, case by case and over a
whole data folder."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from plain_decoder import COLS, decode_body

from tillflow.functions.money import money_sum
from tillflow.operators import decode as dec
from tillflow.operators.quality import expected_total
from tillflow.plans import batch, sales
from tillflow.schema import MESSAGE_SCHEMA

GOOD = (
    b'{"transactionId": "t1", "productId": "product_1", "productName": "router", '
    b'"productCategory": "home", "productPrice": 10.0, "productQuantity": 2, "productBrand": "sony", '
    b'"currency": "USD", "customerId": "user_1", "transactionDate": "2024-01-31T10:00:00.123456+0000", '
    b'"paymentMethod": "cash", "paymentStatus": "success", "totalAmount": 20.0}'
)


def variant(**changes) -> bytes:
    import json

    body = json.loads(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


# Made-up message bodies covering each decoder rule, including bad ones.
CASES = [
    GOOD,
    variant(transactionDate="2024-01-31T23:30:00.000000-0500"),
    variant(transactionDate="2024-01-31T10:00:00Z"),
    variant(transactionDate="2024-01-31T10:00:00.5+05:30"),
    variant(transactionDate=1706695200123),
    variant(transactionDate="1706695200123"),
    variant(transactionDate=KeyError),
    variant(transactionDate=None),
    variant(transactionDate="abc"),
    variant(transactionDate="2024-13-01T00:00:00Z"),
    variant(transactionDate="2024-01-31T10:00:00"),
    variant(productPrice="1.5", productQuantity=2.7),
    variant(productQuantity="-3.9"),
    variant(productPrice=KeyError, totalAmount=None, productQuantity=None),
    variant(productPrice="n/a"),
    variant(totalAmount="abc"),
    variant(productQuantity=1e12),
    variant(productName=KeyError, customerId=None),
    variant(customerId="  Zoë  "),
    variant(salesChannel="app"),
    variant(transactionId=KeyError),
    variant(transactionId=None),
    variant(productCategory=None),
    variant(productCategory=KeyError),
    GOOD[:80],
    b"[" + GOOD + b"]",
    b"",
    None,
    b"null",
    b"  null ",
    b"42",
    b'"text"',
    b"\xff" + GOOD,
    b"{}",
]


@pytest.fixture(scope="module")
def cases_df(spark):
    rows = [(None, body, "shop.transactions", 0, i, dt.datetime(2024, 2, 1, 12, 0, i % 60), 0) for i, body in enumerate(CASES)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_cases_match_plain_decoder(cases_df):
    decoded = dec.decode(cases_df)
    valid = {r["offset"]: r.asDict() for r in dec.valid_rows(decoded).collect()}
    bad = {r["offset"]: r["reason"] for r in dec.quarantine_rows(decoded).collect()}
    for i, body in enumerate(CASES):
        status, out = decode_body(body)
        if status == "valid":
            assert i in valid, (i, body)
            for c in COLS:
                assert valid[i][c] == out[c], (i, c, valid[i][c], out[c])
        elif status == "bad":
            assert bad.get(i) == out, (i, body, bad.get(i), out)
            assert i not in valid
        else:
            assert i not in valid and i not in bad


def test_time_rules(cases_df):
    rows = {r["offset"]: r for r in dec.valid_rows(dec.decode(cases_df)).collect()}
    assert rows[0]["transaction_date"] == dt.datetime(2024, 1, 31, 10, 0, 0, 123000)
    assert rows[1]["transaction_date"] == dt.datetime(2024, 2, 1, 4, 30)
    assert rows[4]["transaction_date"] == dt.datetime(2024, 1, 31, 10, 0, 0, 123000)
    assert rows[6]["transaction_date"] is None


def test_fail_mode_stops_at_bad_message(cases_df):
    with pytest.raises(Exception, match="bad message"):
        dec.valid_rows(dec.decode(cases_df), on_error="fail").collect()


def test_fail_mode_passes_clean_input(cases_df):
    clean = cases_df.where("offset in (0, 1, 2, 28)")
    assert dec.valid_rows(dec.decode(clean), on_error="fail").count() == 3


def test_folder_matches_plain_decoder(spark, mid_folder):
    table = pq.read_table(f"{mid_folder}/tx_messages.parquet").to_pylist()
    expected_valid, expected_bad = {}, {}
    for r in table:
        status, out = decode_body(r["value"])
        key = (r["partition"], r["offset"])
        if status == "valid":
            expected_valid[key] = out
        elif status == "bad":
            expected_bad[key] = out
    got = {(r["partition"], r["offset"]): r.asDict() for r in sales.decode_transactions(spark, mid_folder).collect()}
    assert set(got) == set(expected_valid)
    for key, row in expected_valid.items():
        assert {c: got[key][c] for c in COLS} == row
    got_bad = {(r["partition"], r["offset"]): r["reason"] for r in batch.decode_quarantine(spark, mid_folder).collect()}
    assert got_bad == expected_bad


def test_decode_parses_each_body_once(spark, small_folder):
    plan = sales.sales_per_day(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_bodies_that_only_look_like_json_are_rejected(spark):
    """Made-up bodies, each one step away from a valid one."""
    good = '{"transactionId":"a","productCategory":"c","productPrice":%s}'
    cases = {
        good % "1.5": None,
        good % '"1.5"': None,
        (good % "1.5").replace('"', "'"): "not_json",
        good % "1.5" + " x": "not_json",
        good % "1.5" + good % "1.5": "not_json",
        good % "NaN": "not_json",
        good % '"1.5d"': "bad_number",
        good % '"0x1p3"': "bad_number",
    }
    rows = [(None, bytearray(b.encode()), "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, b in enumerate(cases)]
    decoded = dec.decode(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r["reason"] for r in decoded] == list(cases.values())


def test_huge_amounts_are_summed_and_prices_rounded_once(spark):
    amounts = spark.createDataFrame([(1e30,), (1e20,), (0.1,), (0.2,)], "x double")
    assert amounts.agg(money_sum("x")).first()[0] == pytest.approx(1e30)
    assert amounts.filter("x < 1").agg(money_sum("x")).first()[0] == 0.3
    prices = spark.createDataFrame([(1.0049999, 1), (1e19, 2), (2.5, 3)], "p double, q int")
    assert [r[0] for r in prices.select(expected_total(prices.p, prices.q)).collect()] == [1.0, 2e19, 7.5]


def test_odd_bodies_never_stop_the_job(spark):
    good = '{"transactionId": "a", "productCategory": "b"}'
    bodies = {
        '"' + "x" * 1_000_000 + '"': "not_object", '"' + "\\n" * 100_000 + '"': "not_object", good + "]": "not_json", good + "] junk": "not_json",
        good + "," + good: "not_json", good + "," + good + "]": "not_json", good + "}": "not_json", good + " \n": None, "[" + good + "]": "not_object",
    }
    rows = [(None, bytearray(body.encode()), "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, body in enumerate(bodies)]
    got = dec.decode(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").select("reason").collect()
    assert [r["reason"] for r in got] == list(bodies.values())


def test_unknown_fields_can_be_ignored(spark):
    body = bytearray(b'{"transactionId": "a", "productCategory": "b", "salesChannel": "web", "totalAmount": 2.5}')
    rows = spark.createDataFrame([(None, body, "t", 0, 1, dt.datetime(2024, 1, 1), 0)], MESSAGE_SCHEMA)
    assert dec.decode(rows).first()["reason"] == "unknown_field"
    kept = dec.decode(rows, allow_unknown=True).first()
    assert (kept["reason"], kept["transaction_id"], kept["total_amount"]) == (None, "a", 2.5)


def test_huge_amounts_count_in_every_sum(spark):
    from tillflow.operators import reports, sales as ops

    valid = spark.createDataFrame(
        [(f"t{i}", "c", "x", "a", dt.datetime(2024, 1, 1), amount, 0, i, dt.datetime(2024, 1, 2)) for i, amount in enumerate([1e27, 1.0])],
        "transaction_id string, customer_id string, product_id string, product_category string, transaction_date timestamp, "
        "total_amount double, partition int, offset long, message_time timestamp",
    )
    assert ops.sales_per_category(valid).first()["total_sales"] == 1e27
    assert [r["total_sales"] for r in ops.running_totals(valid).orderBy("offset").collect()] == [1e27, 1e27]
    assert ops.late_data_totals(valid).first()["late_sales"] == 1e27
    assert reports.top_customers(valid).first()["total_sales"] == 1e27
    assert reports.top_products_per_category(valid).first()["total_sales"] == 1e27
