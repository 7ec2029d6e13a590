"""Jobs: encoders, console lines, search and the store change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import decode as dec
from tillflow.operators import exports as ops
from tillflow.plans import inputs
from tillflow.session import run_folder


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions as keyed JSON messages in the wire format."""
    return ops.encode_messages(inputs.store(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid message as the JSON search document the index stores."""
    return dec.once_per_message(ops.encode_documents(inputs.valid(spark, folder)))


def console_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Print every valid message as one line, and return the lines."""
    lines = dec.once_per_message(ops.console_lines(inputs.valid(spark, folder)))
    ops.print_lines(lines)
    return lines


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A match-all search of the index: the first ten documents by id and the hit count."""
    content = ops.index_content(inputs.latest(spark, folder))
    # Written once, since the search reads it twice: for the count and for the documents.
    index = run_folder(spark, "search-index")
    content.write.parquet(index)
    return ops.search_documents(spark.read.schema(content.schema).parquet(index))


def store_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, whether merging the messages inserts, updates or leaves the stored row."""
    return ops.store_changelog(inputs.store(spark, folder), inputs.latest(spark, folder))
