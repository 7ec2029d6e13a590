"""Batch jobs that write: the backfill of the sales tables and publishing
stored transactions to the topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import money_sum
from tillflow.operators import cleansing, exports
from tillflow.operators import sales as ops
from tillflow.operators import sales as sales_sql
from tillflow.operators.decode import decode, once_per_message, quarantine_rows, valid_rows
from tillflow.operators.latest import latest_versions
from tillflow.plans import inputs
from tillflow.schema import COLUMNS
from tillflow.session import run_folder
from tillflow.sinks import keyed_table, topic
from tillflow.streaming import jobs

SALES_TABLES = ("sales_per_category", "sales_per_day", "sales_per_month")


def backfill(spark: SparkSession, messages: DataFrame, root: str) -> dict[str, str]:
    """Rebuild the three sales tables under ``root`` from all ``messages``
    in one batch run, replacing each table's content atomically. Streaming
    checkpoints are left alone; running it twice gives the same tables."""
    paths = jobs.create_tables(spark, root)
    valid = valid_rows(decode(messages))
    # One pass over the topic: the per (day, category) sums, a table of days
    # times categories rows. The other three tables are built from it as
    # written, which also cuts the lineage back to the topic.
    keyed_table.replace(spark, paths["sales_per_category_daily"], ops.sales_per_category(valid, cumulative=False))
    daily = keyed_table.read(spark, paths["sales_per_category_daily"])
    keyed_table.replace(spark, paths["sales_per_category"], ops.cumulate_by_category(daily))
    keyed_table.replace(spark, paths["sales_per_day"], ops.day_totals_from_daily(daily))
    keyed_table.replace(spark, paths["sales_per_month"], ops.month_totals_from_daily(daily))
    return paths


def backfill_sales_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the sales tables; one row per table with its rows and total."""
    paths = backfill(spark, inputs.messages(spark, folder), run_folder(spark, "backfill"))
    parts = [
        keyed_table.read(spark, paths[name]).select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows"),
            F.coalesce(money_sum("total_sales"), F.lit(0.0)).alias("total_sales"),
        )
        for name in SALES_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored transactions as keyed JSON messages to a topic folder
    and return the messages written. The counts are logged; a message that
    could not be delivered fails the job."""
    out = run_folder(spark, "topic")
    counts = topic.delivery_counts(topic.publish_files(exports.encode_messages(inputs.store(spark, folder)), out))
    logging.getLogger(__name__).info("delivered %(delivered)d messages, %(failed)d failed", counts)
    if counts["failed"]:
        raise RuntimeError(f"{counts['failed']} messages were not delivered")
    return topic.stored_topic(spark, out).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored transactions and report for each where it landed or why it failed."""
    report = topic.publish_files(exports.encode_messages(inputs.store(spark, folder)), run_folder(spark, "topic"))
    logging.getLogger(__name__).info("delivered %(delivered)d messages, %(failed)d failed", topic.delivery_counts(report))
    return report


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest version of every transaction into a new keyed table; its content."""
    table = f"{run_folder(spark, 'upsert_transactions')}/transactions"
    jobs.create_transactions(spark, table)
    keyed_table.merge(spark, table, latest_versions(inputs.valid(spark, folder)))
    return keyed_table.read(spark, table).select(*COLUMNS)


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected messages with their reason to a quarantine table; its content."""
    table = run_folder(spark, "quarantine")
    bad = once_per_message(quarantine_rows(inputs.decoded(spark, folder)))
    bad.write.parquet(table)
    return spark.read.schema(bad.schema).parquet(table)


def cleansed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired transactions and a log of every changed value; the repaired rows."""
    root = run_folder(spark, "cleansed_transactions")
    cleansing.cleansed_transactions(inputs.latest(spark, folder)).write.parquet(f"{root}/both")
    both = spark.read.parquet(f"{root}/both")
    cleansing.correction_log(both).write.parquet(f"{root}/corrections")
    both.select("new.*", "corrections").write.parquet(f"{root}/transactions")
    return spark.read.parquet(f"{root}/transactions")


# Reference SQL (DuckDB) of the backfill's report: rows and total per table.
BACKFILL_SALES_TABLES_SQL = (
    "WITH "
    + "spc AS (" + sales_sql.SALES_PER_CATEGORY_SQL + "), "
    + "spd AS (" + sales_sql.SALES_PER_DAY_SQL + "), "
    + "spm AS (" + sales_sql.SALES_PER_MONTH_SQL + ") "
    + """
SELECT 'sales_per_category' AS table_name, count(*) AS rows,
  CAST(coalesce(sum(CAST(total_sales AS DECIMAL(20,2))), 0) AS DOUBLE) AS total_sales FROM spc
UNION ALL
SELECT 'sales_per_day', count(*), CAST(coalesce(sum(CAST(total_sales AS DECIMAL(20,2))), 0) AS DOUBLE) FROM spd
UNION ALL
SELECT 'sales_per_month', count(*), CAST(coalesce(sum(CAST(total_sales AS DECIMAL(20,2))), 0) AS DOUBLE) FROM spm
"""
)
