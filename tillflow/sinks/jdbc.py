"""Writing a keyed table to a relational database.

Rows are reduced to one per key, written in parallel to a staging table in
batches of ``batch_size`` rows, then merged into the target with one
upsert statement, so writing the same input again leaves the same rows. A
failed attempt is retried up to ``retries`` times before the job fails. On
a stream, run it from ``foreachBatch`` with a ``processingTime`` trigger of
the flush interval (200 ms by default).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SQL_TYPES = {
    T.StringType: "VARCHAR(255)",
    T.DoubleType: "DOUBLE PRECISION",
    T.IntegerType: "INTEGER",
    T.LongType: "BIGINT",
    T.TimestampType: "TIMESTAMP",
    T.DateType: "DATE",
}


def create_table_sql(table: str, schema: T.StructType, key: list[str]) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with the primary key, from a schema."""
    cols = ", ".join(f"{f.name} {SQL_TYPES[type(f.dataType)]}" for f in schema.fields)
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}, PRIMARY KEY ({', '.join(key)}))"


def upsert_sql(table: str, staging: str, columns: list[str], key: list[str]) -> str:
    """PostgreSQL upsert of the staging rows into the table."""
    names = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in key)
    return (
        f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} "
        f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates}"
    )


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    props = spark._jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    finally:
        conn.close()


def write_upsert(
    df: DataFrame,
    url: str,
    table: str,
    key: list[str],
    properties: dict[str, str],
    batch_size: int = 1000,
    retries: int = 5,
    staging: str | None = None,
) -> None:
    """Create the table if absent, then upsert ``df`` into it by ``key``."""
    spark = df.sparkSession
    staging = staging or f"{table}_staging"
    rows = df.dropDuplicates(key)
    _execute(spark, url, properties, [create_table_sql(table, df.schema, key)])
    for attempt in range(retries + 1):
        try:
            (
                rows.write.format("jdbc")
                .option("url", url)
                .option("dbtable", staging)
                .option("batchsize", str(batch_size))
                .option("truncate", "true")
                .options(**properties)
                .mode("overwrite")
                .save()
            )
            _execute(spark, url, properties, [upsert_sql(table, staging, df.columns, key)])
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(min(2**attempt * 0.2, 5.0))
