"""Encoders, console lines, search documents and publishing."""

from __future__ import annotations

import glob
import json

from tillflow.operators import decode as dec
from tillflow.plans import exports as export_jobs
from tillflow.plans import inputs
from tillflow.schema import COLUMNS, WIRE_NAMES


def test_documents_keep_nulls_and_use_epoch_millis(spark, mid_folder):
    valid = {(r["partition"], r["offset"]): r for r in dec.once_per_message(inputs.valid(spark, mid_folder)).collect()}
    for r in export_jobs.encode_documents(spark, mid_folder).collect():
        doc = json.loads(r["document"])
        src = valid[(r["partition"], r["offset"])]
        assert set(doc) == set(WIRE_NAMES)
        assert r["id"] == src["transaction_id"]
        when = src["transaction_date"]
        if when is None:
            assert doc["transactionDate"] is None
        else:
            import calendar

            assert doc["transactionDate"] == calendar.timegm(when.timetuple()) * 1000 + when.microsecond // 1000
        assert isinstance(doc["productQuantity"], int)
        assert doc["customerId"] == src["customer_id"]


def test_search_documents(spark, mid_folder):
    rows = export_jobs.search_documents(spark, mid_folder).collect()
    ids = sorted(r["transaction_id"] for r in dec.once_per_message(inputs.valid(spark, mid_folder).select("transaction_id")).distinct().collect())
    assert [r["id"] for r in rows] == ids[:10]
    assert {r["total_hits"] for r in rows} == {len(ids)}


def test_store_changelog_kinds(spark, mid_folder):
    rows = export_jobs.store_changelog(spark, mid_folder).collect()
    kinds = {r["change"] for r in rows}
    assert kinds <= {"insert", "update", "unchanged", "kept"}
    assert all((r["change"] == "update") == bool(r["changed_columns"]) for r in rows)
    assert all(set(r["changed_columns"]) <= set(COLUMNS[1:]) for r in rows)


def test_delivery_report_names_every_message_place(spark, scratch):
    from tillflow.sinks import topic

    first = [(f"id{i}", f"body {i}") for i in range(50)] + [("large", "x" * 200), ("empty", None)]
    report = topic.publish_files(spark.createDataFrame(first, "key string, value string"), f"{scratch}/topic", 3, max_message_bytes=100)
    assert topic.delivery_counts(report) == {"delivered": 51, "failed": 1}
    again = topic.publish_files(spark.createDataFrame([("id1", "newer")], "key string, value string"), f"{scratch}/topic", 3)
    held = {(r["partition"], r["offset"]): bytes(r["key"]).decode() for r in topic.stored_topic(spark, f"{scratch}/topic").collect()}
    assert len(held) == 52
    landed = [r for r in report.collect() + again.collect() if r["delivered"]]
    assert all(held[r["partition"], r["offset"]] == r["transaction_id"] and r["error"] is None for r in landed)
    refused = [r for r in report.collect() if not r["delivered"]]
    assert [(r["transaction_id"], r["partition"], r["offset"]) for r in refused] == [("large", None, None)]
    assert refused[0]["error"] == "message is larger than 100 bytes"
    partition = {r["transaction_id"]: r["partition"] for r in report.collect()}
    assert partition["id1"] == again.first()["partition"]
