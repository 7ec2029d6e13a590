"""A keyed table stored as Parquet versions with atomic commits.

Layout under the table folder:

- ``_table.json``: schema, primary key and the order that picks the winning
  row of a key, written when the table is created;
- ``v=<n>/``: the rows of version n, written before it is committed;
- ``_commits/<n>.json``: the commit of version n, created only if absent.
  A commit is a ``snapshot`` (the whole table) or a ``delta`` (rows to
  merge into the table).

A reader takes the latest snapshot and every committed delta after it, and
keeps per key the row that is greatest in the table's order, then in
version: absolute values win by recency, and a transactions table keeps the
latest arrival whatever the split into batches. Uncommitted folders are
never read, so readers see the old or the new content, never a mix.

A streaming writer passes its writer id and batch id: a batch already
committed is skipped, so replaying a micro-batch after a restart leaves the
table unchanged. Deltas cost a write of the batch only; every
``compact_every`` deltas the merged table is written as a new snapshot.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.sinks import files

COMMITS = "_commits"
META = "_table.json"
VERSION = "v"


def _version_dir(path: str, version: int) -> str:
    return f"{path}/{VERSION}={version}"


def _commit_file(path: str, version: int) -> str:
    return f"{path}/{COMMITS}/{version:012d}.json"


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.split(".")[0]) for n in files.list_names(spark, f"{path}/{COMMITS}") if n.endswith(".json"))


def _commit(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(files.read_text(spark, _commit_file(path, version)))


def current_version(spark: SparkSession, path: str) -> int | None:
    versions = _versions(spark, path)
    return versions[-1] if versions else None


def meta(spark: SparkSession, path: str) -> dict:
    return json.loads(files.read_text(spark, f"{path}/{META}"))


def table_schema(spark: SparkSession, path: str) -> tuple[T.StructType, list[str]]:
    m = meta(spark, path)
    return T.StructType.fromJson(m["schema"]), m["key"]


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    key: list[str],
    seed: DataFrame | None = None,
    order: list[str] | None = None,
) -> bool:
    """Create the table if absent, empty or holding ``seed``; True if created.
    ``order`` names the columns that pick a key's winning row before recency."""
    if files.exists(spark, f"{path}/{META}"):
        return False
    rows = seed if seed is not None else spark.createDataFrame([], schema)
    rows.select([f.name for f in schema.fields]).write.mode("overwrite").parquet(_version_dir(path, 0))
    files.write_new(spark, _commit_file(path, 0), json.dumps({"version": 0, "kind": "snapshot", "writer": "create"}))
    files.write_new(spark, f"{path}/{META}", json.dumps({"schema": schema.jsonValue(), "key": key, "order": order or []}))
    return True


def _live_versions(spark: SparkSession, path: str) -> tuple[list[int], bool]:
    """Versions a reader merges: the latest snapshot and the deltas after it;
    and whether there is more than the snapshot."""
    versions = _versions(spark, path)
    live = []
    for version in reversed(versions):
        live.append(version)
        if _commit(spark, path, version).get("kind", "snapshot") == "snapshot":
            break
    return sorted(live), len(live) > 1


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table's current content, one row per key."""
    m = meta(spark, path)
    schema, key, order = T.StructType.fromJson(m["schema"]), m["key"], m.get("order", [])
    live, merged = _live_versions(spark, path)
    cols = [f.name for f in schema.fields]
    if not merged:
        return spark.read.schema(schema).parquet(_version_dir(path, live[0])).select(*cols)
    # The version folder name becomes the column ``v`` by partition discovery.
    rows = spark.read.schema(schema).option("basePath", path).parquet(*[_version_dir(path, v) for v in live])
    rest = [c for c in cols if c not in key]
    best = rows.groupBy(*key).agg(
        F.max(F.struct(*[F.col(c).alias(f"_o_{c}") for c in order], F.col(VERSION), *[F.col(c) for c in rest])).alias("_w")
    )
    return best.select(*[F.col(k) for k in key], *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*cols)


def already_applied(spark: SparkSession, path: str, writer: str, batch_id: int) -> bool:
    for version in reversed(_versions(spark, path)):
        record = _commit(spark, path, version)
        if record.get("writer") == writer:
            return record.get("batch", -1) >= batch_id
    return False


def _write_version(spark, path, rows, kind, writer, batch_id) -> int | None:
    if batch_id is not None and already_applied(spark, path, writer, batch_id):
        return None
    schema, _ = table_schema(spark, path)
    version = (current_version(spark, path) or 0) + 1
    rows.select([f.name for f in schema.fields]).write.mode("overwrite").parquet(_version_dir(path, version))
    record = {"version": version, "kind": kind, "writer": writer}
    if batch_id is not None:
        record["batch"] = batch_id
    if not files.write_new(spark, _commit_file(path, version), json.dumps(record)):
        raise RuntimeError(f"concurrent commit of version {version} in {path}")
    return version


def replace(spark: SparkSession, path: str, rows: DataFrame, writer: str = "batch", batch_id: int | None = None) -> int | None:
    """Replace the whole content atomically (one row per key expected)."""
    return _write_version(spark, path, rows, "snapshot", writer, batch_id)


def merge(
    spark: SparkSession,
    path: str,
    changed: DataFrame,
    writer: str = "batch",
    batch_id: int | None = None,
    compact_every: int = 16,
) -> int | None:
    """Merge ``changed`` rows into the table by key: a delta of the batch's
    rows only. Every ``compact_every`` deltas, the merged content is written
    as a new snapshot so that reads stay cheap."""
    version = _write_version(spark, path, changed, "delta", writer, batch_id)
    if version is not None:
        live, _ = _live_versions(spark, path)
        if len(live) > compact_every:
            _write_version(spark, path, read(spark, path), "snapshot", f"compact:{writer}", None)
    return version


def upsert(spark: SparkSession, path: str, changed: DataFrame, writer: str = "batch", batch_id: int | None = None) -> int | None:
    """Insert or overwrite the rows of ``changed`` by key (absolute values:
    applying the same rows twice gives the same table)."""
    return merge(spark, path, changed, writer, batch_id)


def merge_into_catalog(spark: SparkSession, table: str, changed: DataFrame, key: list[str]) -> None:
    """Upsert into a catalog table that supports ``MERGE INTO`` (Delta Lake,
    Apache Iceberg), the production backend for very large keyed tables."""
    view = f"_changed_{abs(hash((table, tuple(key)))) % 10**8}"
    changed.createOrReplaceTempView(view)
    on = " AND ".join(f"t.`{k}` <=> s.`{k}`" for k in key)
    spark.sql(f"MERGE INTO {table} t USING {view} s ON {on} WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")
