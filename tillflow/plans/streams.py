"""Jobs that run the streaming queries over a data folder's topic table and
return what their outputs hold once the stream is drained.

Each call runs in a fresh folder below ``spark.checkpoint.dir``; a live
deployment calls :func:`tillflow.streaming.app.start` instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.positions import messages_from_positions
from tillflow.plans import inputs
from tillflow.schema import COLUMNS
from tillflow.session import run_folder
from tillflow.sinks import batches, keyed_table
from tillflow.sources import stream_topic_files
from tillflow.streaming import app, history, jobs, monitoring, repair

DRAIN = {"availableNow": True}


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's topic table, one file or a folder of files, read as a stream
    from the earliest message."""
    # The braces make the path a pattern, which unlike a plain one may name a file.
    return stream_topic_files(spark, f"{folder.rstrip('/')}/{{{inputs.TOPIC_TABLE}}}")


def _landed(spark: SparkSession, folder: str, name: str) -> app.Layout:
    layout = app.Layout(run_folder(spark, name))
    app.start_landing(topic_stream(spark, folder), layout, DRAIN).awaitTermination()
    return layout


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the topic read as a stream, once per position."""
    root = run_folder(spark, "stream_source")
    jobs.land_raw(topic_stream(spark, folder), f"{root}/raw", f"{root}/_checkpoints/raw", DRAIN).awaitTermination()
    return jobs.read_raw(spark, f"{root}/raw")


def land_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the landed table (valid rows) and the quarantine; the landed rows."""
    layout = _landed(spark, folder, "land_transactions")
    return batches.read_all(spark, layout.landed, jobs.LANDED_SCHEMA)


def transactions_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the keyed transactions table seeded with the stored rows; its content."""
    layout = _landed(spark, folder, "transactions_table_job")
    layout.tables = jobs.create_tables(spark, layout.root, inputs.store(spark, folder))
    jobs.maintain_transactions(
        jobs.landed_stream(spark, layout.landed), layout.tables["transactions"], layout.checkpoint("transactions"), DRAIN
    ).awaitTermination()
    return keyed_table.read(spark, layout.tables["transactions"]).select(*COLUMNS)


def upsert_sales_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the sales_per_day table; its content."""
    layout = _landed(spark, folder, "upsert_sales_per_day")
    layout.tables = jobs.create_tables(spark, layout.root)
    jobs.maintain_sales_per_day(
        jobs.landed_stream(spark, layout.landed), layout.tables["sales_per_day"], layout.checkpoint("sales_per_day"), DRAIN
    ).awaitTermination()
    return keyed_table.read(spark, layout.tables["sales_per_day"])


def upsert_sales_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the sales_per_month table; its content."""
    layout = _landed(spark, folder, "upsert_sales_per_month")
    layout.tables = jobs.create_tables(spark, layout.root)
    jobs.maintain_sales_per_month(
        jobs.landed_stream(spark, layout.landed), layout.tables["sales_per_month"], layout.checkpoint("sales_per_month"), DRAIN
    ).awaitTermination()
    return keyed_table.read(spark, layout.tables["sales_per_month"])


def upsert_sales_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the cumulative sales_per_category table; its content."""
    layout = _landed(spark, folder, "upsert_sales_per_category")
    layout.tables = jobs.create_tables(spark, layout.root)
    jobs.maintain_sales_per_category(
        jobs.landed_stream(spark, layout.landed),
        layout.tables["sales_per_category_daily"],
        layout.tables["sales_per_category"],
        layout.checkpoint("sales_per_category"),
        DRAIN,
    ).awaitTermination()
    return keyed_table.read(spark, layout.tables["sales_per_category"])


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the search index, latest version per id; its documents."""
    layout = _landed(spark, folder, "index_documents")
    layout.tables = jobs.create_tables(spark, layout.root)
    jobs.maintain_index(
        jobs.landed_stream(spark, layout.landed), layout.tables["search_index"], layout.checkpoint("search_index"), DRAIN
    ).awaitTermination()
    return keyed_table.read(spark, layout.tables["search_index"]).select("index", "id", "document")


def failed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream alerts for every valid message whose payment failed; the alerts."""
    layout = _landed(spark, folder, "failed_transactions")
    jobs.alert_failed(
        jobs.landed_stream(spark, layout.landed), layout.alerts, layout.checkpoint("failed_transactions"), DRAIN
    ).awaitTermination()
    return spark.read.schema(jobs.FAILED_SCHEMA).parquet(layout.alerts)


def transaction_stream_app(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job over the topic; one row per output with its size."""
    root = run_folder(spark, "transaction_stream_app")
    layout = app.drain(spark, topic_stream(spark, folder), root, inputs.store(spark, folder))
    t = layout.tables
    counts = [
        ("landed", batches.read_all(spark, layout.landed, jobs.LANDED_SCHEMA)),
        ("quarantine", batches.read_all(spark, layout.quarantine, jobs.QUARANTINE_SCHEMA)),
        ("transactions", keyed_table.read(spark, t["transactions"])),
        ("sales_per_category", keyed_table.read(spark, t["sales_per_category"])),
        ("sales_per_day", keyed_table.read(spark, t["sales_per_day"])),
        ("sales_per_month", keyed_table.read(spark, t["sales_per_month"])),
        ("search_index", keyed_table.read(spark, t["search_index"])),
    ]
    parts = [df.select(F.lit(name).alias("output"), F.count("*").alias("rows")) for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _monitored(spark: SparkSession, folder: str, *outputs: str) -> dict[str, DataFrame]:
    layout = _landed(spark, folder, "monitoring")
    monitor = monitoring.Monitor(f"{layout.root}/monitoring")
    for query in monitoring.start(spark, layout.landed, monitor, DRAIN, outputs):
        query.awaitTermination()
    return {output: monitor.read(spark, output) for output in outputs}


def live_monitoring_app(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live monitoring over the topic; one row per output with its size."""
    outputs = _monitored(spark, folder, *monitoring.OUTPUTS).items()
    sizes = [rows.select(F.lit(name).alias("output"), F.count("*").alias("rows")) for name, rows in outputs]
    return reduce(DataFrame.unionByName, sizes)


def customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream purchases into customer sessions split by 30 idle minutes; the sessions."""
    return _monitored(spark, folder, "customer_sessions")["customer_sessions"]


def failed_payment_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream failed payments into alerts on a customer's third failure within an hour; the alerts."""
    return _monitored(spark, folder, "failed_payment_bursts")["failed_payment_bursts"]


def sliding_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sales into one-hour windows sliding every 15 minutes; the windows."""
    return _monitored(spark, folder, "sliding_volume")["sliding_volume"]


def bulk_index_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into bulk request bodies for a search server; every request."""
    layout = _landed(spark, folder, "bulk_index_requests")
    jobs.send_requests(
        jobs.landed_stream(spark, layout.landed), layout.bulk, layout.checkpoint("bulk_index_requests"), DRAIN
    ).awaitTermination()
    return spark.read.schema("partition int, offset long, action string, document string").parquet(f"{layout.bulk}/requests").drop("batch")


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job, repair the messages rejected only for unknown fields, and
    bring all tables up to date; the transactions, and which ones the repair changed."""
    layout = _landed(spark, folder, "replay_quarantine")
    layout.tables = jobs.create_tables(spark, layout.root)

    def update_tables() -> None:
        t, rows = layout.tables, lambda: jobs.landed_stream(spark, layout.landed)
        for query in (
            jobs.maintain_transactions(rows(), t["transactions"], layout.checkpoint("transactions"), DRAIN),
            jobs.maintain_sales_tables(rows(), t["sales_per_category_daily"], t, layout.checkpoint("sales_tables"), DRAIN),
        ):
            query.awaitTermination()

    update_tables()
    repair.replay_quarantine(spark, layout)
    update_tables()
    recovered = batches.read_all(spark, layout.recovered, repair.PLACE).withColumn("recovered", F.lit(True))
    merged = keyed_table.read(spark, layout.tables["transactions"]).join(recovered, ["partition", "offset"], "left")
    return merged.select(*COLUMNS, F.coalesce("recovered", F.lit(False)).alias("recovered"))


def replay_after_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the transactions upsert at the rollup group's positions, over the stored table; its content."""
    root, group_id = run_folder(spark, "replay_after_restart"), "sales-rollup"
    jobs.create_transactions(spark, f"{root}/transactions", inputs.store(spark, folder))
    messages = messages_from_positions(topic_stream(spark, folder), inputs.commits(spark, folder), group_id)
    jobs.replay_transactions(
        messages, f"{root}/transactions", f"{root}/positions", group_id, f"{root}/_checkpoints/replay", DRAIN
    ).awaitTermination()
    return keyed_table.read(spark, f"{root}/transactions").select(*COLUMNS)


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the history of all transaction versions; its content."""
    layout = _landed(spark, folder, "transaction_history")
    table = f"{layout.root}/transaction_history"
    history.maintain_history(
        jobs.landed_stream(spark, layout.landed), table, layout.checkpoint("transaction_history"), DRAIN
    ).awaitTermination()
    return keyed_table.read(spark, table)
