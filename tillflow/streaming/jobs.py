"""The streaming queries of the transaction job.

Every query takes its input stream, the folder of its output and its own
checkpoint folder, and returns the started ``StreamingQuery``. ``trigger``
is passed to ``DataStreamWriter.trigger`` (for example
``{"processingTime": "200 milliseconds"}`` live, ``{"availableNow": True}``
to drain what is there and stop).
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import add_up, as_double, parts
from tillflow.operators import decode as dec
from tillflow.operators.decode import DECODED_MESSAGES_SQL, TRANSACTION_COLUMNS_SQL
from tillflow.operators import exports
from tillflow.operators.latest import ARRIVAL, latest_versions
from tillflow.operators.sales import cumulate_by_category, day_totals_from_daily, month_totals_from_daily, sale_time
from tillflow.schema import COLUMNS, DECODED_SCHEMA, SEARCH_INDEX, TABLES, TRANSACTION_SCHEMA
from tillflow.sinks import batches, files, keyed_table, search

LANDED_SCHEMA = T.StructType(DECODED_SCHEMA.fields + [T.StructField("ingest_time", T.TimestampType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
RAW_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)
ARRIVAL_FIELDS = [
    T.StructField("message_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]
STORED_TRANSACTIONS_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + ARRIVAL_FIELDS)
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("index", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("document", T.StringType()),
    ]
    + ARRIVAL_FIELDS
)
POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
    ]
)
FAILED_SCHEMA = T.StructType([*ARRIVAL_FIELDS[1:], *TRANSACTION_SCHEMA.fields])
DAILY_CATEGORY_SCHEMA = TABLES["sales_per_category"][0]


def _query_name(name: str, checkpoint: str) -> str:
    """A query name unique to its checkpoint, so that two deployments can run
    in one session."""
    return f"{name}_{zlib.crc32(checkpoint.encode()):08x}"


def start_query(df: DataFrame, name: str, checkpoint: str, trigger: dict, handler=None, mode: str = "append") -> StreamingQuery:
    writer = (
        df.writeStream.queryName(_query_name(name, checkpoint))
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(**trigger)
    )
    if handler is not None:

        def handle(batch: DataFrame, batch_id: int) -> None:
            # Spark's id of the query: a new checkpoint at the same path has
            # another, so its batches are never taken for earlier ones.
            metadata = files.read_text(batch.sparkSession, f"{checkpoint}/metadata")
            handler(batch, batch_id, json.loads(metadata)["id"])

        writer = writer.foreachBatch(handle)
    return writer.start()


def land(messages: DataFrame, landed: str, quarantine: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Decode each message once; append valid rows (stamped with the
    processing clock, the message time) to ``landed`` and rejected ones,
    with their reason, to ``quarantine``. Literal null bodies go to neither.
    Both folders exist from the start, so streams over them can too."""
    for folder in (landed, quarantine):
        files.make_folder(messages.sparkSession, folder)

    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        spark = batch.sparkSession
        # Cache only what the two outputs read, not the parsed field maps.
        decoded = dec.decode(batch).drop("_fields", "key").persist()
        try:
            valid = dec.valid_rows(decoded).withColumn("ingest_time", F.col("message_time"))
            batches.append_new(spark, landed, valid, batch_id, query_id)
            batches.append_new(spark, quarantine, dec.quarantine_rows(decoded), batch_id, query_id)
        finally:
            decoded.unpersist()

    return start_query(messages, "land_transactions", checkpoint, trigger, handle)


def land_raw(messages: DataFrame, raw: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append every message body, bad ones included. A stretch that the topic
    holds twice is landed twice; :func:`read_raw` gives each position once."""
    return (
        messages.select(*RAW_SCHEMA.fieldNames())
        .writeStream.queryName(_query_name("stream_source", checkpoint))
        .format("parquet")
        .option("path", raw)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def read_raw(spark: SparkSession, raw: str) -> DataFrame:
    """The landed message bodies, one row per topic position."""
    return dec.once_per_message(spark.read.schema(RAW_SCHEMA).parquet(raw))


def landed_stream(spark: SparkSession, landed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed table as a stream of newly landed rows."""
    # The folder of a batch is a column too, also while there is none yet.
    reader = spark.readStream.schema(T.StructType([*LANDED_SCHEMA.fields, T.StructField("batch", T.StringType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landed).select(*LANDED_SCHEMA.fieldNames())


def maintain_transactions(rows: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Upsert the latest version of every transaction into the keyed table.

    Each batch writes only its own latest rows, with their arrival (message
    time, partition, offset); the table keeps per id the greatest arrival,
    and rows left by an earlier run, which have none, lose to any message.
    So batch splits and replays agree.
    """
    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        keyed_table.merge(batch.sparkSession, table, latest_versions(batch), query_id, batch_id)

    return start_query(rows, "transactions_table", checkpoint, trigger, handle)


def maintain_index(
    rows: DataFrame,
    index_table: str,
    checkpoint: str,
    trigger: dict,
    index: str = SEARCH_INDEX,
) -> StreamingQuery:
    """Index each transaction's latest version as a search document by id;
    a document replaces the stored one only if it arrived later."""
    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        docs = exports.index_content(latest_versions(batch), index, keep=tuple(ARRIVAL))
        keyed_table.merge(batch.sparkSession, index_table, docs, query_id, batch_id)

    return start_query(rows, "index_documents", checkpoint, trigger, handle)


def send_requests(rows: DataFrame, folder: str, checkpoint: str, trigger: dict, index: str = SEARCH_INDEX) -> StreamingQuery:
    """Write one index request per message, resent copies and old versions
    included, as bulk request bodies for a search server.

    Each batch has a subfolder of ``bodies`` with the request bodies and one of
    ``requests`` with what they hold, both replaced if the batch runs again.
    Requests of one id and topic partition share a file, in offset order.
    """
    files.make_folder(rows.sparkSession, f"{folder}/requests")

    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        sent = exports.index_requests(batch, index).repartition("partition", "action").sortWithinPartitions("partition", "offset").persist()
        try:
            sent.write.mode("overwrite").parquet(f"{folder}/requests/batch={query_id}-{batch_id}")
            search.write_bodies(sent, f"{folder}/bodies/batch={query_id}-{batch_id}")
        finally:
            sent.unpersist()

    return start_query(rows, "bulk_index_requests", checkpoint, trigger, handle)


def replay_transactions(messages: DataFrame, table: str, positions: str, group_id: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Upsert the transactions of a topic stream that starts at a consumer
    group's positions, and commit the group's new positions to the table
    ``positions`` after each merge. If the job stops between the two, the
    merge is found done and only the commit is made up for."""
    keyed_table.ensure_table(messages.sparkSession, positions, POSITIONS_SCHEMA, ["group_id", "partition"], order=["committed_offset"])

    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        spark = batch.sparkSession
        keyed_table.merge(spark, table, latest_versions(dec.valid_rows(dec.decode(batch))), query_id, batch_id)
        read = batch.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
        keyed_table.upsert(spark, positions, read.withColumn("group_id", F.lit(group_id)), query_id, batch_id)

    return start_query(messages, "replay_transactions", checkpoint, trigger, handle)


def _upsert_totals(table: str, to_row):
    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        spark = batch.sparkSession
        keyed_table.upsert(spark, table, to_row(batch), query_id, batch_id)

    return handle


def maintain_sales_per_day(rows: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep total sales per sale day; late messages revise their day. The
    state holds one row per day; each batch upserts the changed absolute
    totals."""
    sums = rows.groupBy(F.to_date(sale_time()).alias("transaction_date")).agg(add_up(parts("total_amount")).alias("_sales"))
    handle = _upsert_totals(
        table,
        lambda b: b.select("transaction_date", as_double("_sales").alias("total_sales")),
    )
    return start_query(sums, "sales_per_day", checkpoint, trigger, handle, mode="update")


def maintain_sales_per_month(rows: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    t = sale_time()
    sums = rows.groupBy(F.month(t).alias("month"), F.year(t).alias("year")).agg(add_up(parts("total_amount")).alias("_sales"))
    handle = _upsert_totals(
        table,
        lambda b: b.select("month", "year", as_double("_sales").alias("total_sales")),
    )
    return start_query(sums, "sales_per_month", checkpoint, trigger, handle, mode="update")


def maintain_sales_per_category(rows: DataFrame, daily_table: str, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep the cumulative category table: the stream holds per (day,
    category) sums; each batch upserts the changed days into the daily table
    and rebuilds the cumulative table from it (days times categories rows),
    so a late message also corrects every later day of its category."""
    sums = rows.groupBy(F.to_date(sale_time()).alias("transaction_date"), F.col("product_category").alias("category")).agg(
        add_up(parts("total_amount")).alias("_sales")
    )
    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        spark = batch.sparkSession
        changed = batch.select("transaction_date", "category", as_double("_sales").alias("total_sales"))
        keyed_table.upsert(spark, daily_table, changed, query_id, batch_id)
        if not keyed_table.already_applied(spark, table, query_id, batch_id):
            cumulative = cumulate_by_category(keyed_table.read(spark, daily_table))
            keyed_table.replace(spark, table, cumulative, query_id, batch_id)

    return start_query(sums, "sales_per_category", checkpoint, trigger, handle, mode="update")


def maintain_sales_tables(
    rows: DataFrame, daily_table: str, tables: dict[str, str], checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Keep all three sales tables from one stateful query.

    The stream holds one sum per (sale day, category). Each batch upserts
    the changed (day, category) sums into the daily table, then recomputes
    from that small table the totals of the days and months the batch
    touched, and rebuilds the cumulative category table. One read of the
    landed rows and one state store serve all three tables; late messages
    revise their day, month and every later day of their category.
    """
    sums = rows.groupBy(F.to_date(sale_time()).alias("transaction_date"), F.col("product_category").alias("category")).agg(
        add_up(parts("total_amount")).alias("_sales")
    )
    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        spark = batch.sparkSession
        changed = batch.select("transaction_date", "category", as_double("_sales").alias("total_sales"))
        keyed_table.upsert(spark, daily_table, changed, query_id, batch_id)
        daily = keyed_table.read(spark, daily_table)
        days = changed.select("transaction_date").distinct()
        day_totals = day_totals_from_daily(daily.join(days, "transaction_date", "left_semi"))
        keyed_table.upsert(spark, tables["sales_per_day"], day_totals, query_id, batch_id)
        months = days.select(F.month("transaction_date").alias("month"), F.year("transaction_date").alias("year")).distinct()
        in_months = daily.join(
            months,
            (F.month(daily["transaction_date"]) == months["month"]) & (F.year(daily["transaction_date"]) == months["year"]),
            "left_semi",
        )
        keyed_table.upsert(spark, tables["sales_per_month"], month_totals_from_daily(in_months), query_id, batch_id)
        if not keyed_table.already_applied(spark, tables["sales_per_category"], query_id, batch_id):
            keyed_table.replace(spark, tables["sales_per_category"], cumulate_by_category(daily), query_id, batch_id)

    return start_query(sums, "sales_tables", checkpoint, trigger, handle, mode="update")


SLIDING_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("total_sales", T.DoubleType()),
    ]
)
DISTINCT_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("customers", T.LongType()),
        T.StructField("messages", T.LongType()),
    ]
)


def maintain_sliding_volume(
    rows: DataFrame, table: str, checkpoint: str, trigger: dict, size: str = "1 hour", slide: str = "15 minutes"
) -> StreamingQuery:
    """Keep transactions and sales per sliding window of the sale time. The
    state holds one row per window; a late sale revises its windows."""
    sums = rows.groupBy(F.window(sale_time(), size, slide).alias("w")).agg(
        F.count("*").alias("transactions"), add_up(parts("total_amount")).alias("_sales")
    )
    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        changed = batch.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "transactions",
            as_double("_sales").alias("total_sales"),
        )
        keyed_table.upsert(batch.sparkSession, table, changed, query_id, batch_id)

    return start_query(sums, "sliding_volume", checkpoint, trigger, handle, mode="update")


def maintain_distinct_customers(rows: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep approximate distinct customers per sale day. The state is one
    mergeable sketch per day, a few kilobytes however many customers."""
    sketches = rows.groupBy(F.to_date(sale_time()).alias("transaction_date")).agg(
        F.hll_sketch_agg(F.concat(F.lit("="), "customer_id"), 12).alias("_sketch"), F.count("*").alias("messages")
    )
    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        changed = batch.select(
            "transaction_date",
            F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).alias("customers"),
            "messages",
        )
        keyed_table.upsert(batch.sparkSession, table, changed, query_id, batch_id)

    return start_query(sketches, "distinct_customers", checkpoint, trigger, handle, mode="update")


def alert_failed(rows: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append one alert per message whose payment failed; never retracted."""
    alerts = rows.where(F.col("payment_status") == "failed").select("partition", "offset", *COLUMNS)
    return (
        alerts.writeStream.queryName(_query_name("failed_transactions", checkpoint))
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def print_console(rows: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Print every valid message as one line of the record's text form, on
    the standard output of the task that holds it."""

    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        exports.print_lines(batch)

    return start_query(exports.console_lines(rows).select("line"), "console_sink", checkpoint, trigger, handle)


def create_transactions(spark: SparkSession, path: str, store: DataFrame | None = None) -> None:
    """Create the keyed transactions table if absent, with the rows that an
    earlier run left in ``store``."""
    seed = None
    if store is not None:
        seed = store.select(*COLUMNS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in ARRIVAL_FIELDS])
    keyed_table.ensure_table(spark, path, STORED_TRANSACTIONS_SCHEMA, ["transaction_id"], seed, ARRIVAL)


def create_tables(spark: SparkSession, root: str, store: DataFrame | None = None) -> dict[str, str]:
    """Create every keyed table of the job if absent, before any data moves.
    ``store`` seeds the transactions table with the rows of an earlier run."""
    paths = {
        "transactions": f"{root}/transactions",
        "sales_per_category": f"{root}/sales_per_category",
        "sales_per_category_daily": f"{root}/sales_per_category_daily",
        "sales_per_day": f"{root}/sales_per_day",
        "sales_per_month": f"{root}/sales_per_month",
        "search_index": f"{root}/search_index",
    }
    for name in ("landed", "quarantine"):
        files.make_folder(spark, f"{root}/{name}")
    create_transactions(spark, paths["transactions"], store)
    keyed_table.ensure_table(spark, paths["sales_per_category"], TABLES["sales_per_category"][0], TABLES["sales_per_category"][1])
    keyed_table.ensure_table(spark, paths["sales_per_category_daily"], DAILY_CATEGORY_SCHEMA, ["transaction_date", "category"])
    keyed_table.ensure_table(spark, paths["sales_per_day"], TABLES["sales_per_day"][0], TABLES["sales_per_day"][1])
    keyed_table.ensure_table(spark, paths["sales_per_month"], TABLES["sales_per_month"][0], TABLES["sales_per_month"][1])
    keyed_table.ensure_table(spark, paths["search_index"], INDEX_SCHEMA, ["id"], order=ARRIVAL)
    return paths


# Reference SQL (DuckDB) of what the streaming outputs hold once drained.
STREAM_SOURCE_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", "value" FROM tx_messages
"""

LAND_TRANSACTIONS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {TRANSACTION_COLUMNS_SQL}, "partition", "offset", message_time, message_time AS ingest_time FROM valid
"""

TRANSACTIONS_TABLE_JOB_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {TRANSACTION_COLUMNS_SQL} FROM txn_store WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT {TRANSACTION_COLUMNS_SQL} FROM latest
"""

FAILED_TRANSACTIONS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT "partition", "offset", {TRANSACTION_COLUMNS_SQL} FROM valid WHERE payment_status = 'failed'
"""
