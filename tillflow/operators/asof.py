"""As-of joins: each row takes the newest fact known at its time.

Rows and facts of one key are merged into a timeline. A key that holds much of
all rows would be one long timeline, so it is cut into time blocks: within a
block a row finds the fact before it, and a small table of one row per key and
block hands the newest fact on to later blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.prefix import MICROS, block_of


def as_of(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    at: str,
    since: str,
    values: list[str],
    ties: list[str],
    block_micros: int = MICROS["hour"],
) -> DataFrame:
    """``rows`` with the columns ``values`` of the fact of the same ``key`` with
    the latest ``since`` at or before the row's ``at``; null where there is
    none. Among facts of equal ``since`` the greatest ``ties`` wins.

    Every row is kept once. Keys compare exactly; a null key or time finds
    nothing.
    """
    known = facts.filter(F.col(key).isNotNull() & F.col(since).isNotNull())
    fact = F.struct(F.col(since).alias("_since"), *ties, *values)
    timeline = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row")).unionByName(
        known.select(F.col(key).alias("_key"), F.col(since).alias("_at"), fact.alias("_fact")), allowMissingColumns=True
    )
    timeline = timeline.withColumn("_blk", block_of("_at", block_micros))
    # At equal times facts come first, since a null row sorts before any other.
    order = [F.col("_at"), F.col("_row").isNotNull(), F.col("_fact")]
    within = Window.partitionBy("_key", "_blk").orderBy(*order)
    found = timeline.withColumn("_own", F.last("_fact", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy("_key").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = timeline.groupBy("_key", "_blk").agg(F.max("_fact").alias("_newest")).select(
        F.col("_key").alias("_of"), F.col("_blk").alias("_in"), F.last("_newest", ignorenulls=True).over(earlier).alias("_before")
    )
    same = F.col("_key").eqNullSafe(F.col("_of")) & F.col("_blk").eqNullSafe(F.col("_in"))
    joined = found.filter(F.col("_row").isNotNull()).join(blocks, same)
    best = F.when(F.col("_at").isNotNull(), F.coalesce("_own", "_before"))
    return joined.select("_row.*", best.alias("_best")).select(*rows.columns, *[F.col(f"_best.{v}").alias(v) for v in values])
