"""Running sums over long, skewed timelines.

A running total per key in time order is a window over the whole key. When
one key holds a large share of the rows, that window is a single task. Here
the timeline is cut into fixed time blocks: each (key, block) is summed
on its own, the block totals (one row per key and block, a small table) get an
exclusive prefix sum, and the two are added. No task sees more than one
key's block, however hot the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def block_of(time_col: str, block_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(block_micros)).cast("bigint")


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, Column],
    block_micros: int = MICROS["hour"],
) -> DataFrame:
    """Add a column for each of ``sums``: the sum of its value over the key's
    rows up to and including this one, in ``order``, nulls aside; null if all
    are. ``order[0]`` must be a timestamp column.
    Rows that tie on the whole order are summed in no fixed order.
    """
    blk = "_blk"
    x = df.withColumn(blk, block_of(order[0], block_micros))
    in_block = Window.partitionBy(*keys, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumns({f"_val_{out}": value for out, value in sums.items()})
    x = x.withColumns({f"_local_{out}": F.sum(f"_val_{out}").over(in_block) for out in sums})
    # Block totals come from the windowed rows themselves, so both sides of
    # the join below share one plan and Spark reuses its shuffle.
    totals = x.groupBy(*keys, blk).agg(*[F.sum(f"_val_{out}").alias(f"_blk_{out}") for out in sums])
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    offsets = totals.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.col(blk).alias("_oblk"),
        *[F.sum(f"_blk_{out}").over(before).alias(f"_before_{out}") for out in sums],
    )
    # Null-safe equality throughout: no filter is inferred on one side only,
    # so both sides keep one plan and Spark reuses its shuffle output.
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col(blk).eqNullSafe(F.col("_oblk"))]
    joined = x.join(offsets, cond, "inner").drop(*renamed.values(), "_oblk")
    total = lambda local, earlier: F.coalesce(F.col(local) + F.col(earlier), F.col(local), F.col(earlier))
    joined = joined.withColumns({out: total(f"_local_{out}", f"_before_{out}") for out in sums})
    return joined.drop(blk, *[f"_{part}_{out}" for part in ("val", "local", "before") for out in sums])


def previous_value(
    df: DataFrame, keys: list[str], order: list[str], value: str, out: str, block_micros: int = MICROS["day"]
) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order`` (null
    for its first row). ``order[0]`` must be a timestamp column.

    Rows are compared within (key, time block); each block's first row
    takes the last value of the key's previous non-empty block from a table
    of one row per (key, block). No task holds more than one key's block.
    """
    x = df.withColumn("_blk", block_of(order[0], block_micros))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order)
    x = x.withColumn("_prev_in", F.lag(value).over(in_block)).withColumn("_first", F.row_number().over(in_block) == 1)
    position = F.struct(*[F.col(c) for c in order])
    blocks = x.groupBy(*keys, "_blk").agg(F.max_by(value, position).alias("_last"))
    by_block = Window.partitionBy(*keys).orderBy("_blk")
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    blocks = blocks.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.col("_blk").alias("_oblk"),
        F.lag("_last").over(by_block).alias("_prev_block"),
    )
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col("_blk").eqNullSafe(F.col("_oblk"))]
    joined = x.join(blocks, cond, "inner").drop(*renamed.values(), "_oblk")
    prev = F.when(F.col("_first"), F.col("_prev_block")).otherwise(F.col("_prev_in"))
    return joined.withColumn(out, prev).drop("_blk", "_prev_in", "_first", "_prev_block")


def sessionize(
    df: DataFrame, keys: list[str], order: list[str], gap_micros: int, out: str, block_micros: int = MICROS["day"]
) -> DataFrame:
    """Add ``out``: the start (epoch microseconds) of the row's session, a
    maximal run of the key's rows in ``order`` with gaps below
    ``gap_micros``. ``order[0]`` must be a timestamp column.

    Each (key, time block) marks the session starts it can see; a table of
    one row per (key, block) settles whether a block's first row opens a
    session and which start carries into it, since a session may span many
    blocks. No task holds more than one key's block.
    """
    x = df.withColumn("_b", block_of(order[0], block_micros)).withColumn("_us", F.unix_micros(F.col(order[0])))
    in_block = Window.partitionBy(*keys, "_b").orderBy(*order)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_inner", F.when(F.col("_us") - F.lag("_us").over(in_block) >= gap_micros, F.col("_us")))
    x = x.withColumn("_inner_upto", F.max("_inner").over(upto))
    blocks = x.groupBy(*keys, "_b").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max("_inner").alias("_last_inner")
    )
    by_block = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(by_block)
    blocks = blocks.withColumn("_opens", prev_last.isNull() | (F.col("_first") - prev_last >= gap_micros))
    blocks = blocks.withColumn("_start_in_block", F.coalesce("_last_inner", F.when(F.col("_opens"), F.col("_first"))))
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    blocks = blocks.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.col("_b").alias("_ob"),
        F.when(F.col("_opens"), F.col("_first")).alias("_open_start"),
        F.last("_start_in_block", ignorenulls=True)
        .over(by_block.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col("_b").eqNullSafe(F.col("_ob"))]
    joined = x.join(blocks, cond, "inner").drop(*renamed.values(), "_ob")
    start = F.coalesce("_inner_upto", "_open_start", "_carried")
    return joined.withColumn(out, start).drop("_b", "_us", "_inner", "_inner_upto", "_open_start", "_carried")


def place_in_order(rows: DataFrame, key: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``position``, their place from 0 on among the rows of equal
    ``key`` by ``order``, and ``size``, how many these are. Nulls come first.

    The rows are sorted across the cluster and written to the new ``folder``,
    so a key that holds most of them is spread over many tasks; only the row
    counts of the sorted parts are added up.
    """
    ranged = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).withColumn("_at", F.monotonically_increasing_id())
    ranged.write.parquet(folder)
    placed = rows.sparkSession.read.schema(ranged.schema).parquet(folder).withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy(key, "_part").agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(key)
    before = F.coalesce(F.sum("n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        F.col(key).alias("_key"), F.col("_part").alias("_of"), (before - F.col("first")).alias("_shift"), F.sum("n").over(whole).alias("size")
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of"))
    return placed.join(parts, same).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_key", "_of", "_shift")
