"""The payment-failure model on made-up messages."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillflow.operators.failure_model import FIELDS, outcomes_until, score_failures, share_reached, train_failure_model
from tillflow.operators.features import payment_failure_features
from tillflow.streaming.jobs import STORED_TRANSACTIONS_SCHEMA

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("pattern", ["method", "chance"])
def test_learns_a_method_that_fails_and_nothing_from_chance(spark, pattern):
    draw = random.Random(8)
    rows = []
    for i in range(6000):
        method = draw.choices(["card", "cash", "wire"], [50, 45, 5])[0]
        fails = method == "wire" if pattern == "method" else draw.random() < 0.1
        when = START + dt.timedelta(minutes=7 * i)
        rows.append({
            "transaction_id": f"t{i}", "customer_id": f"c{draw.randrange(400)}", "product_category": draw.choice("abc"), "currency": "EUR",
            "payment_method": method, "payment_status": "pending", "total_amount": draw.random() * 90, "message_time": when, "partition": 0, "offset": 2 * i,
        })
        rows.append(rows[-1] | {"payment_status": "failed" if fails else "success", "message_time": when + dt.timedelta(minutes=1), "offset": 2 * i + 1})
    valid = spark.createDataFrame(rows, STORED_TRANSACTIONS_SCHEMA)
    features = payment_failure_features(valid, keep=FIELDS)
    cut = share_reached(features, "arrived_at", 0.8)
    assert cut == START + dt.timedelta(minutes=7 * 4799)
    scored = score_failures(train_failure_model(valid, cut), features.where(F.col("arrived_at") > F.lit(cut))).collect()
    assert len(scored) == 1200
    if pattern == "method":
        assert sum((r["probability"] > 0.5) == r["failed"] for r in scored) >= 0.95 * 1200
    else:
        error = sum((r["probability"] - r["failed"]) ** 2 for r in scored) / 1200
        assert error <= sum((0.1 - r["failed"]) ** 2 for r in scored) / 1200 + 0.005


def test_training_reads_the_messages_few_times_and_knows_only_earlier_outcomes(spark):
    draw = random.Random(3)
    rows = [
        {"transaction_id": f"t{draw.randrange(200)}", "customer_id": f"c{draw.randrange(9)}", "payment_status": draw.choice(["failed", "success", None]),
         "total_amount": 5.0, "message_time": START + dt.timedelta(hours=i), "partition": 0, "offset": i}
        for i in range(400)
    ]
    read = spark.sparkContext.accumulator(0)

    def count(value: str) -> str:
        read.add(1)
        return value

    valid = spark.createDataFrame(rows, STORED_TRANSACTIONS_SCHEMA)
    cut = START + dt.timedelta(hours=250)
    early = payment_failure_features(valid.where(F.col("message_time") <= F.lit(cut)))
    known = outcomes_until(valid, payment_failure_features(valid), cut).select(early.columns)
    assert sorted(map(str, known.collect())) == sorted(map(str, early.collect()))

    # The passes of the training don't each read the messages again.
    counted = valid.withColumn("transaction_id", F.udf(count)("transaction_id"))
    payment_failure_features(counted.where(F.col("message_time") <= F.lit(cut)), keep=FIELDS).collect()
    once = read.value
    train_failure_model(counted, cut)
    assert read.value - once <= 3 * once
