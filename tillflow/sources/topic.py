"""The transaction topic, as a live Kafka stream or as landed Parquet files.

Every reader returns the columns of ``schema.MESSAGE_SCHEMA`` with the
timestamp as a UTC ``TIMESTAMP``, so the decoder does not care where the
messages came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schema import MESSAGE_SCHEMA, TOPIC
from tillflow.session import use_utc


def _normalise(df: DataFrame) -> DataFrame:
    if "timestampType" in df.columns:
        df = df.withColumnRenamed("timestampType", "timestamp_type")
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("timestamp_type").cast("int").alias("timestamp_type"),
    )


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic messages as a batch DataFrame.

    ``path`` is a Parquet file or folder with the Kafka record columns. A
    landed log may hold a stretch twice; callers that count messages remove
    copies by (partition, offset), after narrowing the rows to what they need.
    """
    use_utc(spark)
    return _normalise(spark.read.parquet(path))


def stream_topic_files(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Landed topic files as an endless stream, oldest file first.

    New files dropped into ``folder`` are picked up as they arrive; the stream
    runs until it is stopped. A micro-batch takes up to ``max_files_per_trigger``
    files, so a backlog is worked off in steps. ``file_glob`` narrows the files read, for a
    folder that also holds other tables.
    """
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return _normalise(reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "earliest",
    group_id_prefix: str = "tillflow",
    max_offsets_per_trigger: int = 10_000_000,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the topic from its earliest offset, without end.

    ``starting_offsets`` also takes Kafka's per-partition JSON form, which is
    how a replay resumes at committed positions
    (:func:`tillflow.operators.positions.starting_offsets`). Needs the Spark Kafka
    connector on the classpath.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("groupIdPrefix", group_id_prefix)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .option("failOnDataLoss", "true")
    )
    for name, value in (options or {}).items():
        reader = reader.option(name, value)
    return _normalise(reader.load())
