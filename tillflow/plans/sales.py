"""Jobs: decoding, projections and sales sums over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import decode as dec
from tillflow.operators import sales as ops
from tillflow.plans import inputs
from tillflow.schema import COLUMNS


def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid messages, one per (partition, offset)."""
    return dec.once_per_message(inputs.valid(spark, folder))


def transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 table columns in table order, one row per valid message."""
    return dec.once_per_message(inputs.valid(spark, folder)).select(*COLUMNS)


def stamp_processing_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message with the time and day it was received (the processing clock)."""
    return dec.once_per_message(ops.stamp_processing_date(inputs.valid(spark, folder)))


def project_category_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message reduced to its sale day, category and amount."""
    return dec.once_per_message(ops.project_category_sale(inputs.valid(spark, folder)))


def project_day_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message reduced to its sale day and amount."""
    return dec.once_per_message(ops.project_day_sale(inputs.valid(spark, folder)))


def project_month_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message reduced to its sale month, year and amount."""
    return dec.once_per_message(ops.project_month_sale(inputs.valid(spark, folder)))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time sales per category over every valid message."""
    return ops.category_totals(inputs.valid(spark, folder))


def sales_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day and category, the category's sales up to the end of that day."""
    return ops.sales_per_category(inputs.valid(spark, folder))


def sales_per_category_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day and category, that day's own sales."""
    return ops.sales_per_category(inputs.valid(spark, folder), cumulative=False)


def sales_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per calendar day of the sale."""
    return ops.sales_per_day(inputs.valid(spark, folder))


def sales_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per calendar month and year of the sale."""
    return ops.sales_per_month(inputs.valid(spark, folder))


def sales_per_day_ingest_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per day of receipt instead of day of sale."""
    return ops.sales_per_day_ingest_clock(inputs.valid(spark, folder))


def sales_per_category_ingest_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The cumulative category table dated by day of receipt."""
    return ops.sales_per_category_ingest_clock(inputs.valid(spark, folder))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """After each message in arrival order, its category's new running total."""
    return ops.running_totals(inputs.valid(spark, folder))


def late_data_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales with the part that arrived after the day had ended."""
    return ops.late_data_totals(inputs.valid(spark, folder))


def distinct_sales_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales counting each transaction once, by its latest version."""
    return ops.distinct_sales_per_day(inputs.latest(spark, folder))
