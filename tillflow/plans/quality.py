"""Jobs: input-quality, topic and delivery checks over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import decode as dec
from tillflow.operators import positions as pos
from tillflow.operators import quality as ops
from tillflow.plans import inputs


def decode_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per day of receipt and reason."""
    return ops.decode_error_summary(dec.quarantine_rows(inputs.decoded(spark, folder)))


def resent_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies delivered more than once at different offsets, with the sales they add twice."""
    return ops.resent_copies(dec.valid_rows(inputs.decoded(spark, folder), keep=("value", "timestamp")))


def transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions sent in more than one version, with first and last status."""
    return ops.transaction_versions(inputs.valid(spark, folder))


def payment_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often a payment status changes into another between messages of one id."""
    return ops.payment_status_transitions(inputs.valid(spark, folder))


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per band of delay between sale time and message time."""
    return ops.lateness_profile(inputs.valid(spark, folder))


def total_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose total is not price times quantity in cents."""
    return ops.total_amount_mismatch(inputs.valid(spark, folder))


def derive_total_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored transaction's total recomputed as price times quantity."""
    return ops.derive_total_amount(inputs.store(spark, folder))


def oversized_values(spark: SparkSession, folder: str) -> DataFrame:
    """String values longer than the 255 characters a table column holds."""
    return ops.oversized_values(inputs.valid(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Field names senders add beyond the 13 known ones, with counts and time range."""
    return ops.schema_drift(inputs.decoded(spark, folder))


def timestamp_format_census(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per form of the transaction time field."""
    return ops.timestamp_format_census(inputs.decoded(spark, folder))


def key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose key is missing or is not their transaction id."""
    return ops.key_mismatch(dec.valid_rows(inputs.decoded(spark, folder), keep=("key",)))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, offset range and gaps, time range, share."""
    return ops.partition_skew(inputs.messages(spark, folder))


def resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and partition: committed offset and messages still to read."""
    return pos.resume_positions(inputs.commits(spark, folder), inputs.messages(spark, folder))


def offset_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a consumer group back to an earlier offset."""
    return pos.offset_resets(inputs.commits(spark, folder))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per id in the delivery log: attempts, failures, reported positions found on the topic."""
    return pos.delivery_reconciliation(inputs.deliveries(spark, folder), inputs.messages(spark, folder))


def delivery_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery attempts, failures and failure share per day."""
    return pos.delivery_failure_rate(inputs.deliveries(spark, folder))
