"""Streams equal batch: for any split into micro-batches, after a restart,
and when a batch is applied twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillflow.operators import decode as dec
from tillflow.operators import sales
from tillflow.operators.latest import latest_versions
from tillflow.plans import inputs
from tillflow.schema import COLUMNS
from tillflow.sinks import batches, keyed_table
from tillflow.sources import read_topic, stream_topic_files
from tillflow.streaming import app, jobs


def split_topic(spark, folder: str, out: str, parts: int) -> list[str]:
    """Write the topic table as ``parts`` files in arrival order, one by one,
    so that a file stream reads them as separate micro-batches."""
    msgs = read_topic(spark, inputs.topic_path(folder))
    bounds = msgs.select(F.percentile_approx("offset", [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None] + list(bounds) + [None]
    chunks = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("offset") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("offset") <= edges[i + 1])
        chunk = f"{out}/chunk-{i}"
        msgs.where(cond).coalesce(1).write.parquet(chunk)
        chunks.append(chunk)
    return chunks


def stage(spark, chunks: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for chunk in chunks:
        for name in sorted(os.listdir(chunk)):
            if name.endswith(".parquet"):
                spark.read.parquet(f"{chunk}/{name}").coalesce(1).write.mode("append").parquet(source)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def drained(spark, small_folder, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream"))
    chunks = split_topic(spark, small_folder, f"{base}/chunks", 4)
    source = f"{base}/source"
    stage(spark, chunks[:2], source)
    root = f"{base}/job"
    store = inputs.store(spark, small_folder)
    app.drain(spark, stream_topic_files(spark, source, max_files_per_trigger=1), root, store, console=False)
    # Stop, let more messages arrive, restart from the checkpoints.
    stage(spark, chunks[2:], source)
    layout = app.drain(spark, stream_topic_files(spark, source, max_files_per_trigger=1), root, store, console=False)
    return layout


def test_landed_equals_batch(spark, small_folder, drained):
    landed = batches.read_all(spark, drained.landed, jobs.LANDED_SCHEMA)
    expected = dec.once_per_message(inputs.valid(spark, small_folder))
    cols = ["partition", "offset"] + COLUMNS
    assert rows(landed, cols) == rows(expected, cols)
    assert landed.count() == landed.select("partition", "offset").distinct().count()
    quarantine = batches.read_all(spark, drained.quarantine, jobs.QUARANTINE_SCHEMA)
    expected_bad = dec.once_per_message(dec.quarantine_rows(inputs.decoded(spark, small_folder)))
    assert rows(quarantine, ["partition", "offset", "reason"]) == rows(expected_bad, ["partition", "offset", "reason"])


def test_sales_tables_equal_batch(spark, small_folder, drained):
    valid = inputs.valid(spark, small_folder)
    t = drained.tables
    assert rows(keyed_table.read(spark, t["sales_per_day"]), ["transaction_date", "total_sales"]) == rows(
        sales.sales_per_day(valid), ["transaction_date", "total_sales"]
    )
    assert rows(keyed_table.read(spark, t["sales_per_month"]), ["year", "month", "total_sales"]) == rows(
        sales.sales_per_month(valid), ["year", "month", "total_sales"]
    )
    cols = ["transaction_date", "category", "total_sales"]
    got = rows(keyed_table.read(spark, t["sales_per_category"]), cols)
    want = rows(sales.sales_per_category(valid), cols)
    assert len(got) == len(want)
    assert all(g[:2] == w[:2] and abs(g[2] - w[2]) < 1e-6 for g, w in zip(got, want))


def test_transactions_table_equals_batch(spark, small_folder, drained):
    store = inputs.store(spark, small_folder)
    latest = latest_versions(inputs.valid(spark, small_folder)).select(*COLUMNS)
    expected = store.join(latest.select("transaction_id"), "transaction_id", "left_anti").unionByName(latest)
    got = keyed_table.read(spark, drained.tables["transactions"]).select(*COLUMNS)
    assert rows(got, COLUMNS) == rows(expected, COLUMNS)


def test_failed_alerts_equal_batch(spark, small_folder, drained):
    alerts = spark.read.parquet(drained.alerts)
    expected = dec.once_per_message(inputs.valid(spark, small_folder)).where(F.col("payment_status") == "failed")
    assert rows(alerts, ["partition", "offset"]) == rows(expected, ["partition", "offset"])


def test_batch_applied_twice_leaves_table(spark, scratch):
    path = f"{scratch}/sales_per_day"
    schema, key = jobs.TABLES["sales_per_day"]
    keyed_table.ensure_table(spark, path, schema, key)
    changed = spark.createDataFrame([("2024-01-01", 5.0)], "d string, total_sales double").select(
        F.to_date("d").alias("transaction_date"), "total_sales"
    )
    assert keyed_table.upsert(spark, path, changed, "w", 7) is not None
    before = rows(keyed_table.read(spark, path), ["transaction_date", "total_sales"])
    assert keyed_table.upsert(spark, path, changed, "w", 7) is None
    assert rows(keyed_table.read(spark, path), ["transaction_date", "total_sales"]) == before


def test_replayed_landing_batch_is_not_written_twice(spark, small_folder, scratch):
    msgs = read_topic(spark, inputs.topic_path(small_folder)).limit(50)
    valid = dec.valid_rows(dec.decode(msgs))
    assert batches.append_new(spark, f"{scratch}/landed", valid, 0)
    assert not batches.append_new(spark, f"{scratch}/landed", valid, 0)
    # The same positions in a later batch (a stretch landed twice) add nothing.
    assert batches.append_new(spark, f"{scratch}/landed", valid, 1)
    landed = batches.read_all(spark, f"{scratch}/landed", jobs.LANDED_SCHEMA.fromJson(jobs.DECODED_SCHEMA.jsonValue()))
    assert landed.count() == dec.once_per_message(valid.select("partition", "offset")).count()


def test_merge_on_read_and_compaction(spark, scratch):
    path = f"{scratch}/kv"
    schema = spark.createDataFrame([], "k string, t long, x int").schema
    keyed_table.ensure_table(spark, path, schema, ["k"], order=["t"])
    winner = {}  # key -> (t, batch, x): greatest t wins, then the later batch
    for batch in range(7):
        rows = {}
        for i in range(6):
            key, t, x = f"k{i % 5}", (batch * 7 + i) % 4, batch * 10 + i
            if key not in rows or (t, x) > rows[key]:
                rows[key] = (t, x)
        for key, (t, x) in rows.items():
            if key not in winner or (t, batch) >= winner[key][:2]:
                winner[key] = (t, batch, x)
        batch_rows = [(k, t, x) for k, (t, x) in rows.items()]
        keyed_table.merge(spark, path, spark.createDataFrame(batch_rows, schema), "w", batch, compact_every=3)
    got = {r["k"]: (r["t"], r["x"]) for r in keyed_table.read(spark, path).collect()}
    assert got == {k: (t, x) for k, (t, _, x) in winner.items()}
    kinds = [keyed_table._commit(spark, path, v)["kind"] for v in keyed_table._versions(spark, path)]
    assert kinds.count("snapshot") >= 2


def test_app_counts_equal_batch(spark, small_folder):
    from tillflow.plans import streams

    counts = {r["output"]: r["rows"] for r in streams.transaction_stream_app(spark, small_folder).collect()}
    valid = inputs.valid(spark, small_folder)
    latest = latest_versions(valid)
    store = inputs.store(spark, small_folder)
    assert counts == {
        "landed": dec.once_per_message(valid).count(),
        "quarantine": dec.once_per_message(dec.quarantine_rows(inputs.decoded(spark, small_folder))).count(),
        "transactions": store.select("transaction_id").unionByName(latest.select("transaction_id")).distinct().count(),
        "sales_per_category": sales.sales_per_category(valid).count(),
        "sales_per_day": sales.sales_per_day(valid).count(),
        "sales_per_month": sales.sales_per_month(valid).count(),
        "search_index": latest.count(),
    }


def test_running_totals_stream_continues_across_batches(spark, small_folder, drained, scratch):
    from tillflow.operators.sales import running_totals
    from tillflow.streaming.changelog import emit_running_totals

    out = f"{scratch}/changelog"
    stream = jobs.landed_stream(spark, drained.landed, max_files_per_trigger=1)
    emit_running_totals(stream, out, f"{scratch}/totals", f"{scratch}/_cp", {"availableNow": True}).awaitTermination()
    got = {(r["partition"], r["offset"]): r for r in spark.read.parquet(out).collect()}
    landed = batches.read_all(spark, drained.landed, jobs.LANDED_SCHEMA)
    assert len(got) == landed.count()
    # Each category's final total, emitted with its last message, equals its
    # all-time total whatever the split.
    expected_last = {r["category"]: r["total_sales"] for r in sales.category_totals(inputs.valid(spark, small_folder)).collect()}
    emitted = {}
    for r in got.values():
        emitted.setdefault(r["category"], []).append(r["total_sales"])
    assert emitted.keys() == expected_last.keys()
    assert all(any(abs(x - expected_last[c]) < 1e-6 for x in v) for c, v in emitted.items())
    # With the whole input in one batch it is the batch changelog.
    one = f"{scratch}/changelog_one"
    emit_running_totals(jobs.landed_stream(spark, drained.landed), one, f"{scratch}/totals_one", f"{scratch}/_cp1", {"availableNow": True}).awaitTermination()
    single = {(r["partition"], r["offset"]): r["total_sales"] for r in spark.read.parquet(one).collect()}
    batch = {(r["partition"], r["offset"]): r["total_sales"] for r in running_totals(landed).collect()}
    assert single.keys() == batch.keys()
    assert all(abs(single[k] - batch[k]) < 1e-6 for k in batch)


def test_new_checkpoint_lands_what_the_old_one_missed(spark, small_folder, scratch):
    chunks = split_topic(spark, small_folder, f"{scratch}/chunks", 2)
    source, landed, quarantine = f"{scratch}/source", f"{scratch}/landed", f"{scratch}/quarantine"
    for i, chunk in enumerate(chunks):
        stage(spark, [chunk], source)
        jobs.land(
            stream_topic_files(spark, source), landed, quarantine, f"{scratch}/checkpoint-{i}", {"availableNow": True}
        ).awaitTermination()
    expected = rows(inputs.valid(spark, small_folder).select("partition", "offset").distinct(), ["partition", "offset"])
    assert rows(batches.read_all(spark, landed, jobs.LANDED_SCHEMA), ["partition", "offset"]) == expected


def test_live_job_starts_on_an_empty_folder(spark, small_folder, scratch):
    source, root = f"{scratch}/source", f"{scratch}/job"
    os.makedirs(source)
    queries = app.start(spark, stream_topic_files(spark, source), root)
    try:
        stage(spark, split_topic(spark, small_folder, f"{scratch}/chunks", 2), source)
        for _ in range(2):
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    expected = rows(sales.sales_per_day(inputs.valid(spark, small_folder)), ["transaction_date", "total_sales"])
    assert rows(keyed_table.read(spark, f"{root}/sales_per_day"), ["transaction_date", "total_sales"]) == expected


def test_message_bodies_land_once_across_restarts(spark, small_folder, scratch):
    chunks = split_topic(spark, small_folder, f"{scratch}/chunks", 2)
    source, raw, checkpoint = f"{scratch}/source", f"{scratch}/raw", f"{scratch}/checkpoint"
    os.makedirs(source)
    # Nothing yet, then the first half, then the second with the first again.
    for arrived in ([], chunks[:1], chunks):
        stage(spark, arrived, source)
        jobs.land_raw(stream_topic_files(spark, source, max_files_per_trigger=1), raw, checkpoint, {"availableNow": True}).awaitTermination()
        cols = ["partition", "offset", "value"]
        expected = spark.read.parquet(*arrived).select(*cols).distinct().collect() if arrived else []
        bag = lambda found: sorted((r["partition"], r["offset"], bytes(r["value"] or b"")) for r in found)
        assert bag(jobs.read_raw(spark, raw).collect()) == bag(expected)
