"""The per-message changelog of the category sums on a live stream: after
each message, its category's new running total.

A keyed table holds one exact total per category. Each micro-batch is summed up
in arrival order like a batch job, split by time so that a dominant category is
spread over many tasks, and starts from the stored totals. The changelog
follows processing order; over a whole topic it equals the batch one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.money import add_up, as_double, parts
from tillflow.operators.sales import running_money
from tillflow.sinks import keyed_table
from tillflow.streaming.jobs import start_query

TOTALS = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("cents", T.DecimalType(38, 2)),
        T.StructField("huge", T.DoubleType()),
    ]
)


def emit_running_totals(rows: DataFrame, out: str, totals: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write the changelog of decoded messages (landed rows) to the Parquet
    folder ``out``, one subfolder a batch, and keep the table ``totals``.

    A batch's changelog is written before its totals are committed. If the job
    stops in between, the batch runs again from the old totals and replaces
    what it wrote, so every message appears once.
    """
    keyed_table.ensure_table(rows.sparkSession, totals, TOTALS, ["category"])

    def handle(batch: DataFrame, batch_id: int, query_id: str) -> None:
        spark = batch.sparkSession
        if keyed_table.already_applied(spark, totals, query_id, batch_id):
            return
        stored = keyed_table.read(spark, totals)
        before = stored.select(F.col("category").alias("_category"), F.struct("cents", "huge").alias("_before"))
        running = running_money(batch).join(before, F.col("category") == F.col("_category"), "left")
        both = F.struct(*[
            F.coalesce(F.col(p) + F.col(f"_before.{p}"), F.col(p), F.col(f"_before.{p}")).alias(p) for p in ("cents", "huge")
        ])
        changes = running.select("partition", "offset", "category", as_double(both).alias("total_sales"))
        changes.write.mode("overwrite").parquet(f"{out}/batch={query_id}-{batch_id}")
        sold = batch.select(F.col("product_category").alias("category"), parts("total_amount").cast("struct<cents:decimal(38,2),huge:double>").alias("money"))
        new = sold.unionByName(stored.select("category", F.struct("cents", "huge").alias("money")))
        new = new.groupBy("category").agg(add_up("money").alias("money"))
        keyed_table.upsert(spark, totals, new.select("category", "money.cents", "money.huge"), query_id, batch_id)

    return start_query(rows, "running_totals", checkpoint, trigger, handle)
