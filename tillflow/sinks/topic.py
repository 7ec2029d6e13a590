"""Publishing keyed JSON messages to the topic, with a delivery report."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.prefix import place_in_order
from tillflow.schema import MESSAGE_SCHEMA, TOPIC
from tillflow.session import run_folder, use_utc
from tillflow.sinks import files


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC, options: dict[str, str] | None = None) -> dict:
    """Write (key, value) messages to a Kafka topic and report the counts.

    The producer waits for all replicas and retries failed sends; a message
    that still fails fails its task, which Spark retries, and then the job:
    nothing is dropped silently. Kafka's partitioner sends every message of
    a key to one partition.
    """
    report = Observation(f"delivery_{uuid.uuid4().hex[:8]}")
    observed = messages.observe(report, F.count("*").alias("delivered"))
    writer = (
        observed.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "5")
        .option("kafka.enable.idempotence", "true")
    )
    for name, value in (options or {}).items():
        writer = writer.option(name, value)
    writer.save()
    return {"delivered": report.get["delivered"], "failed": 0}


def publish_files(
    messages: DataFrame, folder: str, partitions: int = 8, topic: str = TOPIC, retries: int = 5, max_message_bytes: int = 1 << 20
) -> DataFrame:
    """Append (key, value) messages to a topic kept as Parquet files, and return
    the delivery report: transaction_id (the key), delivered, partition, offset
    and error, one row per message.

    All messages of a key go to one partition, and offsets go on from those the
    topic holds; one publisher may write at a time. A write that fails is tried
    again up to ``retries`` times. Messages above ``max_message_bytes`` are
    refused, as a broker does.
    """
    spark = messages.sparkSession
    use_utc(spark)
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    keyed = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.when(size <= max_message_bytes, F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")).alias("partition"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    placed = place_in_order(keyed, "partition", ["key"], run_folder(spark, "publish"))
    if files.exists(spark, folder):
        held = stored_topic(spark, folder).groupBy("partition").agg((F.max("offset") + 1).alias("next"))
        placed = placed.join(held, "partition", "left").withColumn("position", F.col("position") + F.coalesce("next", F.lit(0)))
    placed = placed.withColumn("offset", F.when(F.col("partition").isNotNull(), F.col("position")))
    accepted = placed.where(F.col("partition").isNotNull()).select(MESSAGE_SCHEMA.fieldNames())
    error = None
    for _ in range(retries + 1):
        attempt = uuid.uuid4().hex
        try:
            accepted.write.parquet(f"{folder}/_staging/{attempt}")
            files.rename(spark, f"{folder}/_staging/{attempt}", f"{folder}/publish={attempt}")
            error = None
            break
        except (PySparkException, Py4JError) as failure:
            error = str(failure).splitlines()[0]
    delivered = F.col("partition").isNotNull() & F.lit(error is None)
    refused = F.when(F.col("partition").isNull(), f"message is larger than {max_message_bytes} bytes").otherwise(F.lit(error))
    report = placed.select(
        F.col("key").cast("string").alias("transaction_id"),
        delivered.alias("delivered"),
        F.when(delivered, F.col("partition")).alias("partition"),
        F.when(delivered, F.col("offset")).alias("offset"),
        F.when(~delivered, refused).alias("error"),
    )
    # Offsets are counted from what the topic held before: keep the report as it is now.
    kept = run_folder(spark, "delivery-report")
    report.write.parquet(kept)
    return spark.read.schema(report.schema).parquet(kept)


def stored_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of a topic written by :func:`publish_files`."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder).select(MESSAGE_SCHEMA.fieldNames())


def delivery_counts(report: DataFrame) -> dict[str, int]:
    """How many messages were delivered and how many failed."""
    counts = report.agg(F.count_if("delivered").alias("delivered"), F.count_if(~F.col("delivered")).alias("failed")).first()
    return counts.asDict()
