"""Streaming jobs over a topic table stored as a folder of files."""

from __future__ import annotations

import datetime as dt

import golden
import pytest

from tillflow.plans import streams
from tillflow.schema import MESSAGE_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Four failed payments of one customer, ten minutes apart, made up for the test."""
    times = [dt.datetime(2024, 1, 31, 10, 10 * i) for i in range(4)]
    sales = [(i, f"t{i}", "home", 5.0, 1, 5.0, "USD", "failed", t, t) for i, t in enumerate(times)]
    rows = [(r[1].encode(), golden.body(r), "shop.transactions", 0, r[0], r[9], 0) for r in sales]
    out = str(tmp_path_factory.mktemp("topic"))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(2).write.parquet(f"{out}/tx_messages.parquet")
    return out


@pytest.mark.parametrize(
    "job, rows",
    [
        ("bulk_index_requests", 4),
        ("failed_payment_bursts", 2),
        ("customer_sessions", 1),
        ("live_monitoring_app", 4),
        ("failed_transactions", 4),
        ("sliding_volume", 6),
        ("transaction_history", 4),
    ],
)
def test_job_reads_all_files_of_the_topic(spark, folder, job, rows):
    assert getattr(streams, job)(spark, folder).count() == rows
