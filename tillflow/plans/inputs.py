"""The tables of a data folder, read and decoded the same way for every job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import decode as dec
from tillflow.operators.latest import latest_versions
from tillflow.sources import read_delivery_log, read_exchange_rates, read_offset_commits, read_table, read_topic

TOPIC_TABLE = "tx_messages.parquet"
STORE_TABLE = "txn_store.parquet"
COMMITS_TABLE = "offset_commits.parquet"
DELIVERY_TABLE = "delivery_log.parquet"
RATES_TABLE = "exchange_rates.parquet"


def topic_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{TOPIC_TABLE}"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic(spark, topic_path(folder))


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    return dec.decode(messages(spark, folder))


def valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages, bad ones diverted; copies not yet removed."""
    return dec.valid_rows(decoded(spark, folder))


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id, its latest version (with its position)."""
    return latest_versions(valid(spark, folder))


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, f"{folder.rstrip('/')}/{STORE_TABLE}")


def commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_offset_commits(spark, f"{folder.rstrip('/')}/{COMMITS_TABLE}")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery_log(spark, f"{folder.rstrip('/')}/{DELIVERY_TABLE}")


def rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_exchange_rates(spark, f"{folder.rstrip('/')}/{RATES_TABLE}")
