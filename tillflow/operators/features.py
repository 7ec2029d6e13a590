"""Features for a payment-failure model: what was known of a customer when a
transaction arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import add_up, as_double, parts
from tillflow.operators.decode import DECODED_MESSAGES_SQL
from tillflow.operators.prefix import MICROS, previous_value, running_sum

SUMS = ("orders", "failures", "cents", "huge")


def payment_failure_features(valid: DataFrame, days: int = 30, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per transaction of a known customer: the customer's other transactions
    that arrived before it in the last ``days`` days (count, failed, sales),
    the time since the newest of all earlier ones, and whether the payment
    failed in the end.

    A transaction arrives with its first message, and its history is made of
    first messages; later ones only change the outcome. The sums are
    differences of two running totals per customer, so no task holds a busy
    customer's window. ``keep`` adds columns of the first message. Transactions that arrive at the same moment don't see
    each other.
    """
    message = F.struct("message_time", "partition", "offset", "customer_id", "total_amount", "payment_status", *keep)
    ids = valid.groupBy("transaction_id").agg(F.min(message).alias("first"), F.max(message).alias("last"))
    arrived = ids.where(F.col("first.customer_id").isNotNull()).select(
        "transaction_id", "first.customer_id", F.col("first.message_time").alias("arrived_at"), "first.total_amount",
        F.coalesce(F.col("first.payment_status") == "failed", F.lit(False)).alias("_failed"),
        F.coalesce(F.col("last.payment_status") == "failed", F.lit(False)).alias("failed"),
        *[F.col(f"first.{c}") for c in keep],
    )
    moments = arrived.groupBy("customer_id", "arrived_at").agg(
        F.count("*").alias("orders"), F.count(F.when(F.col("_failed"), 1)).alias("failures"), add_up(parts("total_amount")).alias("_sales")
    ).select("customer_id", "arrived_at", "orders", "failures", "_sales.*")

    # Each moment adds its sums at its own time, and reads the totals before
    # that time and before the start of its window.
    at = F.unix_micros("arrived_at")
    visit = lambda time, kind: F.struct(time.alias("_us"), F.lit(kind).alias("_kind"))
    visits = F.array(visit(at - days * MICROS["day"], 0), visit(at, 1), visit(at, 2))
    timeline = moments.select("*", F.inline(visits)).withColumn("_at", F.timestamp_micros("_us"))
    added = {f"_{name}": F.when(F.col("_kind") == 2, F.col(name)) for name in SUMS}
    totals = running_sum(timeline, ["customer_id"], ["_at", "_kind"], added)
    read = lambda name, kind: F.max(F.when(F.col("_kind") == kind, F.col(f"_{name}")))
    before = totals.where("_kind < 2").groupBy("customer_id", "arrived_at").agg(
        *[(F.coalesce(read(name, 1), F.lit(0)) - F.coalesce(read(name, 0), F.lit(0))).alias(name) for name in SUMS]
    )
    history = previous_value(before, ["customer_id"], ["arrived_at"], "arrived_at", "_previous")
    seconds = (at - F.unix_micros("_previous")) / MICROS["second"]
    return arrived.join(history, ["customer_id", "arrived_at"]).select(
        "transaction_id", "customer_id", "arrived_at", "total_amount",
        F.col("orders").alias(f"orders_{days}d"),
        F.col("failures").alias(f"failed_{days}d"),
        as_double(F.struct("cents", "huge")).alias(f"sales_{days}d"),
        seconds.alias("seconds_since_previous"),
        "failed",
        *keep,
    )


# Reference SQL (DuckDB), over the decoder's SQL.
PAYMENT_FAILURE_FEATURES_SQL = DECODED_MESSAGES_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY message_time, "partition", "offset") AS n FROM valid
),
arrived AS (
  SELECT r.transaction_id, r.customer_id, r.message_time AS arrived_at, r.total_amount,
    coalesce(r.payment_status = 'failed', false) AS first_failed, coalesce(l.payment_status = 'failed', false) AS failed
  FROM ranked r JOIN latest l USING (transaction_id) WHERE n = 1 AND r.customer_id IS NOT NULL
)
SELECT transaction_id, customer_id, arrived_at, total_amount,
  count(*) OVER history AS orders_30d,
  count(*) FILTER (WHERE first_failed) OVER history AS failed_30d,
  CAST(coalesce(sum(CAST(total_amount AS DECIMAL(20,2))) OVER history, 0) AS DOUBLE) AS sales_30d,
  (epoch_us(arrived_at) - epoch_us(max(arrived_at) OVER (PARTITION BY customer_id ORDER BY arrived_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP))) / 1000000 AS seconds_since_previous,
  failed
FROM arrived
WINDOW history AS (PARTITION BY customer_id ORDER BY arrived_at
  RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW EXCLUDE GROUP)
"""
