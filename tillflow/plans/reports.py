"""Jobs: reports over the distinct transactions of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import cube, currency
from tillflow.operators import reports as ops
from tillflow.operators import sales
from tillflow.plans import inputs
from tillflow.session import run_folder


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and sales per category over distinct transactions."""
    return ops.sales_by_category(inputs.latest(spark, folder))


def sales_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and unconverted sales per currency over distinct transactions."""
    return ops.sales_by_currency(inputs.latest(spark, folder))


def brand_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, units and sales per brand over distinct transactions."""
    return ops.brand_sales(inputs.latest(spark, folder))


def payment_method_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per payment method and their share of all."""
    return ops.payment_method_distribution(inputs.latest(spark, folder))


def payment_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and pending shares per payment method and currency."""
    return ops.payment_failure_rate(inputs.latest(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product and month, successful payments only."""
    return ops.product_performance(inputs.latest(spark, folder))


def daily_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions per day and final payment status."""
    return ops.daily_payment_status(inputs.latest(spark, folder))


def transaction_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions per day of the transaction time."""
    return ops.transaction_volume(inputs.latest(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products of each category."""
    return ops.top_products_per_category(inputs.latest(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the largest sales."""
    return ops.top_customers(inputs.latest(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per customer: count, failures, sales, first and last purchase, currencies."""
    return ops.customer_summary(inputs.latest(spark, folder))


def new_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, customers buying at all and customers buying for the first time."""
    return ops.new_customers_per_month(inputs.latest(spark, folder))


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales next to the previous calendar month and the relative change."""
    return ops.month_over_month(sales.sales_per_month(inputs.valid(spark, folder)))


def preview_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stored transactions with the smallest ids."""
    return ops.preview_transactions(inputs.latest(spark, folder))


def hourly_category_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions and sales per category and hour of day."""
    return ops.hourly_category_heatmap(inputs.latest(spark, folder))


def stale_pending_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions still pending a day or more after their sale, as of the newest message."""
    messages = inputs.messages(spark, folder)
    as_of = messages.select(F.max("timestamp")).scalar()
    return ops.stale_pending_payments(inputs.latest(spark, folder), as_of)


def category_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of every month's sales."""
    return ops.category_share_by_month(inputs.valid(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of each month's new customers, how many buy again in later months."""
    return ops.cohort_retention(inputs.latest(spark, folder))


def transactions_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's total in US dollars at the rate of its time."""
    in_usd = currency.transactions_in_usd(inputs.latest(spark, folder), inputs.rates(spark, folder))
    return in_usd.select("transaction_id", "sale_time", "currency", "total_amount", "usd_rate", "total_usd")


def customer_currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's sales per currency and their share in US dollars."""
    return currency.customer_currency_mix(currency.transactions_in_usd(inputs.latest(spark, folder), inputs.rates(spark, folder)))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, customers and sales for every combination of the dashboards' dimensions."""
    sold = cube.cube_columns(inputs.latest(spark, folder))
    root = run_folder(spark, "sales_cube")
    sold.write.parquet(f"{root}/sold")
    return cube.sales_cube(spark.read.schema(sold.schema).parquet(f"{root}/sold"))
