"""Consumer positions, replays and the producer's delivery reports."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.decode import TRANSACTION_COLUMNS_SQL, decoded_messages_sql
from tillflow.operators.prefix import previous_value

def message_positions(messages: DataFrame) -> DataFrame:
    """Distinct (partition, offset) pairs of the topic."""
    return messages.select("partition", "offset").distinct()


def committed_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Per group and partition, the offset of the latest commit: the greatest
    commit_time, and among commits at that time the smallest offset. A reset
    to an earlier offset counts like any other commit."""
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    order = F.struct(F.col("commit_time"), -F.col("committed_offset"))
    return commits.groupBy("group_id", "partition").agg(
        F.max_by("committed_offset", order).alias("committed_offset")
    )


def resume_positions(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Where each consumer group resumes: per group and partition present in
    the topic, the committed offset (null without a commit), the number of
    messages at or beyond it and the first of them.

    The groups' positions cut a partition into stretches. Each message is
    counted once, in its stretch; a group then adds up those from its own
    position on.
    """
    committed = committed_positions(commits)
    cuts = committed.groupBy("partition").agg(F.sort_array(F.collect_set("committed_offset")).alias("cuts"))
    placed = message_positions(messages).join(F.broadcast(cuts), "partition", "left")
    passed = F.coalesce(F.size(F.filter("cuts", lambda cut: cut <= F.col("offset"))), F.lit(0))
    stretches = placed.groupBy("partition", passed.alias("stretch"), F.element_at("cuts", F.nullif(passed, F.lit(0))).alias("cut")).agg(
        F.count("*").alias("n"), F.min("offset").alias("first")
    )
    groups = stretches.select("partition").distinct().withColumn("group_id", F.explode(commits.select(F.collect_set("group_id")).scalar()))
    starts = groups.join(committed, ["group_id", "partition"], "left")
    ahead = F.col("committed_offset").isNull() | (F.col("cut") >= F.col("committed_offset"))
    return starts.join(stretches, "partition").groupBy("group_id", "partition", "committed_offset").agg(
        F.coalesce(F.sum(F.when(ahead, F.col("n"))), F.lit(0)).alias("pending"), F.min(F.when(ahead, F.col("first"))).alias("next_offset")
    )


def messages_from_positions(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Messages at or beyond the group's committed position in their
    partition; partitions without a commit replay from the start."""
    committed = committed_positions(commits, group_id).select("partition", F.col("committed_offset").alias("_from"))
    joined = messages.join(committed, "partition", "left")
    return joined.where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))).drop("_from")


def starting_offsets(commits: DataFrame, group_id: str, topic: str) -> str:
    """The group's positions in the form in which a Kafka source takes its
    starting offsets, one number per partition."""
    return json.dumps({topic: {str(r["partition"]): r["committed_offset"] for r in committed_positions(commits, group_id).collect()}})


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a group back to an earlier offset.

    Each commit is compared with the one before it in (commit_time,
    committed_offset) order within its group and partition, per day of
    commits, so one busy partition's commit log is split by time.
    """
    distinct = commits.select("group_id", "partition", "commit_time", "committed_offset", "topic", "metadata").distinct()
    prev = previous_value(
        distinct, ["group_id", "partition"], ["commit_time", "committed_offset"], "committed_offset", "previous_offset"
    )
    return prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        "group_id",
        "partition",
        "commit_time",
        "committed_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewind"),
    )


def delivery_reconciliation(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per transaction id in the delivery log: attempts, failures, reported
    positions and how many of those the topic holds.

    Reported and failed attempts are handled apart: failed attempts have no
    position, and joining them on a null key would put them all in one task.
    """
    attempts = log.distinct()
    reported = attempts.where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
    found = reported.join(
        message_positions(messages).withColumn("_found", F.lit(1)), ["partition", "offset"], "left"
    )
    per_id_reported = found.groupBy("transaction_id").agg(
        F.count("*").alias("_attempts"),
        F.count("error").alias("_failures"),
        F.count("*").alias("_reported"),
        F.count("_found").alias("_hit"),
    )
    unreported = attempts.where(F.col("partition").isNull() | F.col("offset").isNull())
    per_id_unreported = unreported.groupBy("transaction_id").agg(
        F.count("*").alias("_attempts"),
        F.count("error").alias("_failures"),
        F.lit(0).cast("bigint").alias("_reported"),
        F.lit(0).cast("bigint").alias("_hit"),
    )
    per_id = per_id_reported.unionByName(per_id_unreported).groupBy("transaction_id").agg(
        F.sum("_attempts").cast("bigint").alias("attempts"),
        F.sum("_failures").cast("bigint").alias("failures"),
        F.sum("_reported").cast("bigint").alias("reported"),
        F.sum("_hit").cast("bigint").alias("found"),
    )
    status = (
        F.when(F.col("reported") == 0, "never_delivered")
        .when(F.col("found") < F.col("reported"), "missing")
        .otherwise("delivered")
    )
    return per_id.withColumn("status", status)


def delivery_failure_rate(log: DataFrame) -> DataFrame:
    """Producer health per day: attempts, failures and failure share."""
    per_day = log.distinct().groupBy(F.to_date("attempt_time").alias("attempt_date")).agg(
        F.count("*").alias("attempts"), F.count("error").alias("failures")
    )
    return per_day.withColumn("failure_share", F.col("failures") / F.col("attempts"))


# Reference SQL (DuckDB) of the position and delivery checks.
_POSITIONS_SQL = """
positions AS (SELECT DISTINCT "partition", "offset" FROM tx_messages),
committed AS (
  SELECT group_id, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, "partition" ORDER BY commit_time DESC, committed_offset) AS rn
    FROM offset_commits)
  WHERE rn = 1
)"""

RESUME_POSITIONS_SQL = "WITH" + _POSITIONS_SQL + """,
pairs AS (
  SELECT g.group_id, p."partition"
  FROM (SELECT DISTINCT group_id FROM offset_commits) g, (SELECT DISTINCT "partition" FROM positions) p
)
SELECT pr.group_id, pr."partition", c.committed_offset,
  (SELECT count(*) FROM positions m WHERE m."partition" = pr."partition"
     AND (c.committed_offset IS NULL OR m."offset" >= c.committed_offset)) AS pending,
  (SELECT min(m."offset") FROM positions m WHERE m."partition" = pr."partition"
     AND (c.committed_offset IS NULL OR m."offset" >= c.committed_offset)) AS next_offset
FROM pairs pr LEFT JOIN committed c ON c.group_id = pr.group_id AND c."partition" = pr."partition"
"""

OFFSET_RESETS_SQL = """
SELECT group_id, "partition", commit_time, committed_offset, previous_offset,
  previous_offset - committed_offset AS rewind
FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, "partition" ORDER BY commit_time, committed_offset)
    AS previous_offset
  FROM (SELECT DISTINCT * FROM offset_commits))
WHERE committed_offset < previous_offset
"""

DELIVERY_RECONCILIATION_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM delivery_log),
positions AS (SELECT DISTINCT "partition", "offset" FROM tx_messages),
per_id AS (
  SELECT a.transaction_id, count(*) AS attempts, count(a.error) AS failures,
    count(*) FILTER (WHERE a."partition" IS NOT NULL AND a."offset" IS NOT NULL) AS reported,
    count(p."offset") AS found
  FROM attempts a LEFT JOIN positions p ON p."partition" = a."partition" AND p."offset" = a."offset"
  GROUP BY 1
)
SELECT *, CASE WHEN reported = 0 THEN 'never_delivered' WHEN found < reported THEN 'missing' ELSE 'delivered' END AS status
FROM per_id
"""

DELIVERY_FAILURE_RATE_SQL = """
SELECT CAST(attempt_time AS DATE) AS attempt_date, count(*) AS attempts, count(error) AS failures,
  count(error) / count(*) AS failure_share
FROM (SELECT DISTINCT * FROM delivery_log) GROUP BY 1
"""

REPLAY_AFTER_RESTART_SQL = decoded_messages_sql(
    """(SELECT m.* FROM tx_messages m LEFT JOIN (
          SELECT "partition", committed_offset FROM (
            SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY commit_time DESC, committed_offset) AS rn
            FROM offset_commits WHERE group_id = 'sales-rollup')
          WHERE rn = 1) c ON c."partition" = m."partition"
        WHERE c.committed_offset IS NULL OR m."offset" >= c.committed_offset)"""
) + f"""
SELECT {TRANSACTION_COLUMNS_SQL} FROM txn_store WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT {TRANSACTION_COLUMNS_SQL} FROM latest
"""
