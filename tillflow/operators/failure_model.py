"""A model of payment failure, from what is known when a transaction arrives."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.features import payment_failure_features

#: Fields of a transaction's first message that the model reads, apart from its amount.
FIELDS = ("payment_method", "currency", "product_category")
NUMBERS = ("amount", "orders", "failures", "idle", "known")


def share_reached(times: DataFrame, column: str, share: float) -> datetime | None:
    """The least value of ``column`` that at least ``share`` of the rows don't
    exceed; null without rows. Whole hours are counted first, then the moments
    of the one hour that decides, so no task sorts all rows."""
    total = times.count()

    def deciding(rows: DataFrame, value: F.Column, before: int) -> tuple | None:
        counts = rows.groupBy(value.alias("at")).agg(F.count("*").alias("n"))
        upto = counts.withColumn("upto", F.sum("n").over(Window.orderBy("at")) + before)
        return upto.where(F.col("upto") >= share * total).orderBy("at").select("at", F.col("upto") - F.col("n")).first()

    hour = deciding(times, F.date_trunc("hour", column), 0)
    return hour and deciding(times.where(F.date_trunc("hour", column) == F.lit(hour[0])), F.col(column), hour[1])[0]


def model_inputs(features: DataFrame) -> DataFrame:
    """The columns the model reads, beside those of ``features``. The payment
    status of a transaction's own messages is not among them."""
    seconds = F.col("seconds_since_previous")
    return features.withColumns(
        {
            "amount": F.log1p(F.greatest("total_amount", F.lit(0.0))),
            "orders": F.log1p("orders_30d"),
            "failures": F.col("failed_30d") / (F.col("orders_30d") + 1),
            "idle": F.log1p(F.coalesce(seconds, F.lit(0.0))),
            "known": seconds.isNotNull().cast("double"),
            "label": F.col("failed").cast("double"),
        }
        | {c: F.coalesce(c, F.lit("")) for c in FIELDS}
    )


def outcomes_until(valid: DataFrame, features: DataFrame, until: datetime) -> DataFrame:
    """The ``features`` of transactions that arrived up to ``until``, with the
    outcome known then. Later messages change nothing else."""
    message = F.struct("message_time", "partition", "offset", "payment_status")
    seen = valid.where(F.col("message_time") <= F.lit(until)).groupBy("transaction_id").agg(F.max(message)["payment_status"].alias("_status"))
    arrived = features.where(F.col("arrived_at") <= F.lit(until)).drop("failed")
    return arrived.join(seen, "transaction_id").withColumn("failed", F.coalesce(F.col("_status") == "failed", F.lit(False))).drop("_status")


def train_failure_model(valid: DataFrame, until: datetime, features: DataFrame | None = None) -> PipelineModel:
    """Learn from the messages up to ``until``, for features and outcomes alike.
    ``features`` are those of ``valid``, with the model's fields, if at hand."""
    if features is None:
        features = payment_failure_features(valid.where(F.col("message_time") <= F.lit(until)), keep=FIELDS)
    hashed = FeatureHasher(inputCols=[*FIELDS, *NUMBERS], outputCol="features", numFeatures=1 << 12)
    # Training reads its rows many times.
    known = model_inputs(outcomes_until(valid, features, until)).select(*FIELDS, *NUMBERS, "label").persist()
    try:
        return Pipeline(stages=[hashed, LogisticRegression(regParam=1e-4, maxIter=50)]).fit(known)
    finally:
        known.unpersist()


def score_failures(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The predicted chance that each transaction's payment fails."""
    scored = model.transform(model_inputs(features))
    return scored.select("transaction_id", "arrived_at", vector_to_array("probability")[1].alias("probability"), "failed")
