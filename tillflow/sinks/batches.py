"""Append-only tables written one micro-batch at a time.

Each batch lands in a folder of its own below the table, written to a staging
folder (hidden from readers by its leading underscore) and moved into place.
Last comes a commit file, which names the streaming query and its batch, the
offsets the batch covers, and the highest offset landed so far. A batch
replayed after a restart finds its commit and is skipped; batches of another
query, such as one with a new checkpoint, never are. Rows above the highest
landed offset are new by themselves. Only rows at or below it are compared
with earlier batches, and only with those whose offsets overlap.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sinks import files

COMMITS = "_commits"


def _overlapping(spark: SparkSession, path: str, commits: list[str], ranges: dict[str, list[int]]) -> list[str]:
    """Folders of committed batches that hold offsets within ``ranges``."""
    found = []
    for name in commits:
        record = json.loads(files.read_text(spark, f"{path}/{COMMITS}/{name}"))
        if any(p in ranges and lo <= ranges[p][1] and ranges[p][0] <= hi for p, (lo, hi) in record["ranges"].items()):
            found.append(record["folder"])
    return found


def append_new(spark: SparkSession, path: str, rows: DataFrame, batch_id: int, writer: str = "batch") -> bool:
    """Land ``rows`` (with partition and offset) as batch ``batch_id`` of the
    streaming query ``writer``.

    Returns False when the batch had already landed.
    """
    own = f"{writer}-{batch_id}"
    commits = sorted(files.list_names(spark, f"{path}/{COMMITS}"))
    if any(n.endswith(f"_{own}.json") for n in commits):
        return False
    covered = rows.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    ranges = {str(r["partition"]): [r["lo"], r["hi"]] for r in covered}
    # Landed copies of a position are exact, so a distinct over the rows
    # keeps one per (partition, offset) as a hash aggregate.
    rows = rows.distinct()
    high = json.loads(files.read_text(spark, f"{path}/{COMMITS}/{commits[-1]}"))["high"] if commits else {}
    # An attempt that broke off between its move and its commit left rows too.
    earlier = [n for n in files.list_names(spark, path) if n.startswith(f"batch={own}-")]
    if any(lo <= high.get(p, lo - 1) for p, (lo, _) in ranges.items()):
        earlier += _overlapping(spark, path, commits, ranges)
    if earlier:
        seen = spark.read.option("basePath", path).parquet(*[f"{path}/{n}" for n in earlier]).select("partition", "offset")
        rows = rows.join(seen, ["partition", "offset"], "left_anti")
    attempt = uuid.uuid4().hex[:12]
    folder = f"batch={own}-{attempt}"
    staging = f"{path}/_staging/{own}-{attempt}"
    rows.write.parquet(staging)
    if not files.rename(spark, staging, f"{path}/{folder}"):
        raise RuntimeError(f"cannot move {staging} into place")
    record = {"folder": folder, "ranges": ranges, "high": high | {p: max(hi, high.get(p, hi)) for p, (_, hi) in ranges.items()}}
    if not files.write_new(spark, f"{path}/{COMMITS}/{len(commits):012d}_{own}.json", json.dumps(record)):
        raise RuntimeError(f"another writer committed to {path} at the same time")
    return True


def read_all(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every landed batch of the table (without the batch column)."""
    if not any(n.startswith("batch=") for n in files.list_names(spark, path)):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.drop("batch") if "batch" in df.columns else df
