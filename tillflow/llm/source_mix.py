"""Mixing sources to target shares by entropy balancing.

Each source should contribute a stated number of words. Of all document
rates that reach it, entropy balancing takes those that differ least from
one copy each: a document of size x gets the rate exp(lambda x), up to a
limit. Newton steps on the dual find each source's lambda; a step needs one
pair of sums per source. The rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import saved, words
from tillflow.operators.prefix import place_in_order
from tillflow.session import run_folder


def share_out(sources: DataFrame, weights: tuple[float, ...], max_rate: float) -> DataFrame:
    """``sources`` (source, source_size) with source_no, their place in
    code-point order, null last, and target. Targets share the whole by
    ``weights`` in turn; a target stops at ``max_rate`` times its source's
    size, and the others share the excess by weight."""
    listed = sources.select("*", F.lit(0).alias("mix"), F.col("source").isNull().alias("unnamed"))
    placed = place_in_order(listed, "mix", ["unnamed", "source"], run_folder(sources.sparkSession, "source-order"))
    turn = F.array(*[F.lit(float(w)) for w in weights])[F.pmod("position", F.lit(len(weights))).cast("int")]
    weighted = saved(placed.select(*sources.columns, F.col("position").alias("source_no"), turn.alias("weight")), "source-weights")
    limit = F.col("source_size") * max_rate
    unit = 0.0
    # The words a unit of weight gets only grow while sources reach their limit.
    while True:
        full = F.col("weight") * unit > limit
        total, taken, open_ = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight").cast("decimal(20,9)")))
        ).first()
        more = (total - taken) / float(open_) if open_ else unit
        if more <= unit:
            break
        unit = more
    return weighted.withColumn("target", F.least(limit.cast("double"), F.col("weight") * unit)).drop("weight")


def _solve(groups: DataFrame, sources: DataFrame, max_rate: float, tolerance: float) -> DataFrame:
    """source_no, target and tilt (the lambda) of each source. ``groups`` has
    source_no, x (the size in mean sizes), size and n."""
    reachable = F.col("target") < F.col("source_size") * max_rate * (1 - tolerance)
    unknown = F.lit(None).cast("double")
    state = sources.where("source_size > 0").select(
        "source_no", "target", reachable.alias("open"), F.when(reachable, 0.0).otherwise(math.inf).alias("tilt"), unknown.alias("low"), unknown.alias("high")
    )
    state = saved(state, "tilts")
    # Decimals add up to the same sum in any order of rows.
    exact = lambda x: F.sum(x.cast("decimal(38,9)")).cast("double")
    power = F.col("tilt") * F.col("x")
    given = F.col("n") * F.col("size") * F.exp(F.least(power, F.lit(math.log(max_rate))))
    gap, tilt = F.col("target") - F.col("value"), F.col("tilt")
    while not state.where("open").isEmpty():
        sums = groups.join(state.where("open").select("source_no", "tilt"), "source_no").groupBy("source_no").agg(
            exact(given).alias("value"), exact(F.when(power < math.log(max_rate), given * F.col("x")).otherwise(0.0)).alias("slope")
        )
        tried = state.join(sums, "source_no", "left").withColumns(
            {"low": F.when(gap > 0, tilt).otherwise(F.col("low")), "high": F.when(gap <= 0, tilt).otherwise(F.col("high"))}
        )
        step = tilt + F.try_divide(gap, F.col("slope"))
        inside = (step > F.coalesce("low", F.lit(-math.inf))) & (step < F.coalesce("high", F.lit(math.inf)))
        halfway = F.coalesce((F.col("low") + F.col("high")) / 2, tilt * 2 + F.signum(gap))
        found = (F.abs(gap) <= F.col("target") * tolerance) | F.coalesce(F.col("high") - F.col("low") < 1e-12, F.lit(False))
        go_on = F.col("open") & ~found
        state = saved(
            tried.select("source_no", "target", go_on.alias("open"), F.when(go_on, F.when(inside, step).otherwise(halfway)).otherwise(tilt).alias("tilt"), "low", "high"),
            "tilts",
        )
    return state.select("source_no", "target", F.round("tilt", 9).alias("tilt"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_rate: int = 3, tolerance: float = 1e-6) -> DataFrame:
    """How often each document goes into the mix: doc_id, size (its words),
    source_size, target (both of its source, in words), copies and taken
    (copies times size).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the words of all documents; none takes more than ``max_rate`` times
    its size, and no document more copies than that. Documents without words
    take nothing. Equal inputs give equal mixes, in any order of rows.
    """
    sized = saved(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean"))
    sources = saved(share_out(per_source, weights, max_rate), "sources")
    numbered = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    # A hot size of a hot source is counted and ranked in 256 parts.
    numbered = numbered.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(256)))
    parts = saved(numbered.filter("size > 0").groupBy("source_no", "size", "part").agg(F.count("*").alias("n"), F.first("mean").alias("mean")), "size-parts")
    groups = saved(parts.groupBy("source_no", "size").agg(F.sum("n").alias("n"), (F.col("size") / F.first("mean")).alias("x")), "size-groups")
    tilts = _solve(groups, sources, max_rate, tolerance)

    by_size = Window.partitionBy("source_no").orderBy("size")
    so_far = by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.when(F.col("tilt") == math.inf, F.lit(float(max_rate))).otherwise(F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(math.log(max_rate)))))
    due = F.round(F.sum(F.col("n") * rate).over(so_far))
    x = groups.join(tilts, "source_no").withColumn("due", due.cast("bigint"))
    # Rounding the running count of copies keeps the words within one long document of the goal ...
    x = x.withColumn("copies", F.least(F.col("due") - F.coalesce(F.lag("due").over(by_size), F.lit(0)), F.col("n") * max_rate))
    gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("source_no"))
    # ... and one copy more or less of short documents makes up for the rest.
    x = x.withColumn("gap", gap).withColumn("room", F.when(F.col("gap") > 0, F.col("n") * max_rate - F.col("copies")).otherwise(F.col("copies")))
    before = F.sum(F.col("room") * F.col("size")).over(so_far) - F.col("room") * F.col("size")
    more = F.greatest(F.lit(0), F.least(F.col("room"), F.floor((F.abs("gap") - before) / F.col("size") + 0.5)))
    x = x.select("source_no", "size", "n", (F.col("copies") + F.signum("gap").cast("bigint") * more).cast("bigint").alias("copies"))

    earlier = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select("source_no", "size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = placed.join(x, ["source_no", "size"])
    rank = F.col("before") + F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy("doc_id"))
    ranked = numbered.join(placed, ["source_no", "size", "part"], "left")
    each = F.floor(F.col("copies") / F.col("n")) + (rank <= F.col("copies") % F.col("n")).cast("bigint")
    return ranked.select(
        "doc_id", "size", "source_size", "target", F.coalesce(each, F.lit(0)).cast("bigint").alias("copies")
    ).withColumn("taken", F.col("copies") * F.col("size"))
