"""Latest version per transaction id: what the keyed upserts leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.decode import DECODED_MESSAGES_SQL, TRANSACTION_COLUMNS_SQL
from tillflow.schema import COLUMNS

# Arrival order of two messages: message time, then partition, then offset.
ARRIVAL = ["message_time", "partition", "offset"]


def latest_versions(valid: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per transaction_id holding its latest version.

    The latest version is the valid message with the greatest (message_time,
    partition, offset), whatever its transaction_date; exact copies of a
    message tie and are equal. Written as a first-row-per-id window, so that
    Spark keeps only the columns the caller uses and trims each task to one
    row per id before the shuffle (a partial window group limit).
    """
    carried = COLUMNS + ARRIVAL + [c for c in (extra or []) if c not in COLUMNS + ARRIVAL]
    w = Window.partitionBy("transaction_id").orderBy(*[F.desc(c) for c in ARRIVAL])
    return valid.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*carried)


def upsert_transactions(valid: DataFrame) -> DataFrame:
    """The transactions table the upserts leave: 13 columns, one row per id."""
    return latest_versions(valid).select(*COLUMNS)


# Reference SQL (DuckDB): the latest version of each id, from the decoder's SQL.
UPSERT_TRANSACTIONS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {TRANSACTION_COLUMNS_SQL} FROM latest
"""
