"""Input-quality and topic-health checks.

They explain what the sums trust or miss: resent copies, versions of one
transaction, late arrival, totals that are not price times quantity, values
too long for the table, fields senders add, time formats, keys that break
per-id ordering, and how messages spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import codec
from tillflow.functions.money import as_double, parts
from tillflow.operators.decode import DECODED_MESSAGES_SQL, WIRE_LIST_SQL, once_per_message
from tillflow.operators.latest import ARRIVAL
from tillflow.operators.prefix import MICROS, block_of
from tillflow.operators.reports import share_of_all
from tillflow.schema import COLUMNS, STRING_COLUMNS, WIRE_NAMES

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def decode_error_summary(quarantine: DataFrame) -> DataFrame:
    """Bad messages per day of receipt and reason."""
    rows = once_per_message(quarantine.select("partition", "offset", "timestamp", "reason"))
    return rows.groupBy(F.to_date("timestamp").alias("receive_date"), "reason").agg(F.count("*").alias("messages"))


def resent_copies(decoded_valid: DataFrame) -> DataFrame:
    """Bodies delivered more than once at different offsets.

    ``decoded_valid`` holds the valid messages with their ``value``. Exact
    landed copies are removed first (a distinct keyed by the whole row, so
    it spreads over all tasks); the copies of one body are then counted by
    a grouped aggregation that combines map-side, so even one body sent a
    billion times is summed in every task before the shuffle.
    """
    positions = decoded_valid.select(
        "transaction_id", "value", "partition", "offset", "timestamp", "total_amount"
    ).distinct()
    groups = positions.groupBy("transaction_id", "value").agg(
        F.count("*").alias("copies"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.max("total_amount").alias("_total"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "transaction_id",
        "value",
        "copies",
        "first_time",
        "last_time",
        as_double(F.struct(*[(parts("_total")[p] * (F.col("copies") - 1)).alias(p) for p in ("cents", "huge")])).alias("extra_sales"),
    )


def transaction_versions(valid: DataFrame) -> DataFrame:
    """Transactions sent in more than one version, with the first and last
    payment status in arrival order.

    Three aggregation steps, each combining map-side: distinct messages,
    then per (id, version), then per id; an id resent many times never sits
    in one task.
    """
    version = F.struct(*[F.col(c) for c in COLUMNS])
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    rows = valid.select("transaction_id", "partition", "offset", version.alias("_v"), order.alias("_o")).distinct()
    per_version = rows.groupBy("transaction_id", "_v").agg(
        F.count("*").alias("_n"), F.min("_o").alias("_first"), F.max("_o").alias("_last")
    )
    per_id = per_version.groupBy("transaction_id").agg(
        F.count("*").alias("versions"),
        F.sum("_n").cast("bigint").alias("messages"),
        F.min_by(F.col("_v.payment_status"), F.col("_first")).alias("first_status"),
        F.max_by(F.col("_v.payment_status"), F.col("_last")).alias("last_status"),
    )
    return per_id.where(F.col("versions") >= 2)


def payment_status_transitions(valid: DataFrame, block: str = "day") -> DataFrame:
    """How payment status changes between successive messages of one id.

    Successive pairs are found within (id, time block); a small table of
    one row per (id, block) with its first and last status adds the pairs
    that cross from one block into the next, so an id with a huge number of
    messages is still split by time.
    """
    rows = valid.select(
        "transaction_id", "partition", "offset", "message_time", "payment_status",
        block_of("message_time", MICROS[block]).alias("_b"),
    ).distinct()
    in_block = Window.partitionBy("transaction_id", "_b").orderBy(*ARRIVAL)
    inner = rows.select(
        F.lag("payment_status").over(in_block).alias("from_status"),
        F.col("payment_status").alias("to_status"),
        (F.row_number().over(in_block) > 1).alias("_pair"),
    ).where("_pair")
    order = F.struct(*[F.col(c) for c in ARRIVAL])
    blocks = rows.groupBy("transaction_id", "_b").agg(
        F.min_by("payment_status", order).alias("_first"), F.max_by("payment_status", order).alias("_last")
    )
    by_block = Window.partitionBy("transaction_id").orderBy("_b")
    crossing = blocks.select(
        F.lag("_last").over(by_block).alias("from_status"),
        F.col("_first").alias("to_status"),
        (F.row_number().over(by_block) > 1).alias("_pair"),
    ).where("_pair")
    pairs = inner.unionByName(crossing)
    changed = pairs.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))


def lateness_profile(valid: DataFrame) -> DataFrame:
    """Messages per band of delay between sale time and message time."""
    delay = F.unix_micros("message_time") - F.unix_micros("transaction_date")
    rows = once_per_message(
        valid.where(F.col("transaction_date").isNotNull()).select("partition", "offset", delay.alias("_us"))
    )
    us = F.col("_us")
    band = (
        F.when(us < 0, "early")
        .when(us < MINUTE_US, "under_1m")
        .when(us < HOUR_US, "1m_1h")
        .when(us < DAY_US, "1h_1d")
        .when(us < 7 * DAY_US, "1d_7d")
        .otherwise("over_7d")
    )
    counts = rows.groupBy(band.alias("band")).agg(F.count("*").alias("messages"), F.max("_us").alias("_max"))
    return counts.select(
        "band",
        "messages",
        share_of_all(counts, "messages").alias("share"),
        F.expr("_max div 1000000").alias("max_delay_seconds"),
    )


def rounded(amount: F.Column) -> F.Column:
    """A double's decimal text rounded half away from zero to cents."""
    return F.coalesce(F.round(amount.try_cast("decimal(30,15)"), 2).cast("double"), amount)


def expected_total(price: F.Column, quantity: F.Column) -> F.Column:
    """Price times quantity, multiplied exactly in decimal and then rounded
    once, half away from zero, to cents. Prices from 1e11 on, whose cents a
    double barely holds, are multiplied as doubles."""
    exact = price.try_cast("decimal(27,16)") * quantity.cast("decimal(10,0)")
    return F.coalesce(F.round(exact, 2).cast("double"), price * quantity)


def total_amount_mismatch(valid: DataFrame) -> DataFrame:
    """Messages whose total is not price times quantity rounded to cents."""
    expected = expected_total(F.col("product_price"), F.col("product_quantity"))
    rows = valid.where(rounded(F.col("total_amount")) != expected).select(
        "partition", "offset", "transaction_id", "total_amount", expected.alias("expected_total")
    )
    return once_per_message(rows)


def derive_total_amount(table: DataFrame) -> DataFrame:
    """Each stored transaction's total recomputed as price times quantity."""
    return table.select(
        "transaction_id", expected_total(F.col("product_price"), F.col("product_quantity")).cast("double").alias("total_amount")
    )


def oversized_values(valid: DataFrame, limit: int = 255) -> DataFrame:
    """String values longer than the table's column size, in code points."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")) for c in STRING_COLUMNS]
    )
    too_long = F.filter(cells, lambda cell: cell["length"] > limit)
    rows = valid.select("partition", "offset", F.inline(too_long))
    return once_per_message(rows)


def schema_drift(decoded: DataFrame) -> DataFrame:
    """Top-level field names senders add beyond the 13 wire fields.
    ``decoded`` is the output of the decoder, bad messages included."""
    wire = F.array(*[F.lit(n) for n in WIRE_NAMES])
    extra = F.array_except(F.map_keys("_fields"), wire)
    objects = decoded.where(F.col("_fields").isNotNull() & F.is_valid_utf8(F.col("value").cast("string")))
    rows = objects.select("partition", "offset", "timestamp", extra.alias("_extra")).where(F.size("_extra") > 0)
    rows = once_per_message(rows.select("partition", "offset", "timestamp", F.explode("_extra").alias("field_name")))
    return rows.groupBy("field_name").agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def timestamp_format_census(decoded: DataFrame) -> DataFrame:
    """The forms in which senders write transactionDate."""
    objects = decoded.where(F.col("_fields").isNotNull() & F.is_valid_utf8(F.col("value").cast("string")))
    rows = once_per_message(objects.select("partition", "offset", codec.time_form(F.col("_fields"), F.col("value").cast("string")).alias("form")))
    return rows.groupBy("form").agg(F.count("*").alias("messages"))


def key_mismatch(decoded_valid: DataFrame) -> DataFrame:
    """Valid messages whose key is null or is not their transaction id."""
    key = F.col("key").cast("string")
    issue = F.when(F.col("key").isNull(), "null_key").when(key != F.col("transaction_id"), "mismatch")
    rows = decoded_valid.select("partition", "offset", key.alias("key"), "transaction_id", issue.alias("issue"))
    return once_per_message(rows.where(F.col("issue").isNotNull()))


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range and gaps, time range, share.

    Copies are removed by a hash aggregate on (partition, offset), which
    spreads even one oversized partition over all tasks; the per-partition
    sums that follow are combined map-side.
    """
    positions = messages.groupBy("partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    per_part = positions.groupBy("partition").agg(
        F.count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return per_part.select(
        "partition",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("gaps"),
        "first_time",
        "last_time",
        share_of_all(per_part, "messages").alias("share"),
    )


# Reference SQL (DuckDB) of the quality checks, over the decoder's SQL.
DECODE_ERROR_SUMMARY_SQL = DECODED_MESSAGES_SQL + """
SELECT CAST("timestamp" AS DATE) AS receive_date, reason, count(*) AS messages FROM quarantine GROUP BY 1, 2
"""

RESENT_COPIES_SQL = DECODED_MESSAGES_SQL + """
SELECT transaction_id, "value", count(*) AS copies, min(message_time) AS first_time, max(message_time) AS last_time,
  CAST(max(CAST(total_amount AS DECIMAL(20,2))) * (count(*) - 1) AS DOUBLE) AS extra_sales
FROM valid GROUP BY 1, 2 HAVING count(*) >= 2
"""

TRANSACTION_VERSIONS_SQL = DECODED_MESSAGES_SQL + """
SELECT transaction_id,
  count(DISTINCT {'a': product_id, 'b': product_name, 'c': product_category, 'd': product_price,
    'e': product_quantity, 'f': product_brand, 'g': currency, 'h': customer_id, 'i': transaction_date,
    'j': payment_method, 'k': payment_status, 'l': total_amount}) AS versions,
  count(*) AS messages,
  first(payment_status ORDER BY message_time, "partition", "offset") AS first_status,
  last(payment_status ORDER BY message_time, "partition", "offset") AS last_status
FROM valid GROUP BY 1
HAVING versions >= 2
"""

PAYMENT_STATUS_TRANSITIONS_SQL = DECODED_MESSAGES_SQL + """
SELECT from_status, to_status, count(*) AS transitions
FROM (
  SELECT lag(payment_status) OVER w AS from_status, payment_status AS to_status,
    row_number() OVER w AS n
  FROM valid
  WINDOW w AS (PARTITION BY transaction_id ORDER BY message_time, "partition", "offset"))
WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""

LATENESS_PROFILE_SQL = DECODED_MESSAGES_SQL + """
, delays AS (
  SELECT epoch_us(message_time) - epoch_us(transaction_date) AS us FROM valid WHERE transaction_date IS NOT NULL
)
SELECT band, count(*) AS messages, count(*) / (SELECT count(*) FROM delays) AS share,
  CAST(trunc(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (
  SELECT us, CASE
    WHEN us < 0 THEN 'early'
    WHEN us < 60000000 THEN 'under_1m'
    WHEN us < 3600000000 THEN '1m_1h'
    WHEN us < 86400000000 THEN '1h_1d'
    WHEN us < 604800000000 THEN '1d_7d'
    ELSE 'over_7d' END AS band
  FROM delays)
GROUP BY 1
"""

TOTAL_AMOUNT_MISMATCH_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", transaction_id, total_amount, CAST(e AS DOUBLE) AS expected_total
FROM (SELECT *, round(CAST(product_price AS DECIMAL(24,6)) * CAST(product_quantity AS DECIMAL(10,0)), 2) AS e
      FROM valid)
WHERE round(CAST(total_amount AS DECIMAL(24,6)), 2) <> e
"""

DERIVE_TOTAL_AMOUNT_SQL = """
SELECT transaction_id,
  CAST(round(CAST(product_price AS DECIMAL(24,6)) * CAST(product_quantity AS DECIMAL(10,0)), 2) AS DOUBLE) AS total_amount
FROM txn_store
"""

OVERSIZED_VALUES_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", column_name, CAST(length AS INTEGER) AS length
FROM (
  SELECT "partition", "offset", unnest([
    {'column_name': 'transaction_id', 'length': length(transaction_id)},
    {'column_name': 'product_id', 'length': length(product_id)},
    {'column_name': 'product_name', 'length': length(product_name)},
    {'column_name': 'product_category', 'length': length(product_category)},
    {'column_name': 'product_brand', 'length': length(product_brand)},
    {'column_name': 'currency', 'length': length(currency)},
    {'column_name': 'customer_id', 'length': length(customer_id)},
    {'column_name': 'payment_method', 'length': length(payment_method)},
    {'column_name': 'payment_status', 'length': length(payment_status)}], recursive := true)
  FROM valid)
WHERE length > 255
"""

SCHEMA_DRIFT_SQL = DECODED_MESSAGES_SQL + """
SELECT field_name, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT "timestamp", unnest(list_distinct(list_filter(f_keys, lambda k: NOT list_contains(""" + WIRE_LIST_SQL + """, k)))) AS field_name
      FROM decoded WHERE j IS NOT NULL)
GROUP BY 1
"""

TIMESTAMP_FORMAT_CENSUS_SQL = DECODED_MESSAGES_SQL + """
SELECT form, count(*) AS messages
FROM (
  SELECT CASE
    WHEN NOT f_has_time THEN 'missing'
    WHEN f_transaction_date IS NULL THEN 'null'
    WHEN json_type(j, '$.transactionDate') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
      OR regexp_full_match(f_transaction_date, '[0-9]+') THEN 'epoch_millis'
    WHEN n_time IS NULL THEN 'unparseable'
    WHEN regexp_matches(f_transaction_date, '(\\+0000|\\+00:00)$') THEN 'iso_utc'
    WHEN f_transaction_date LIKE '%Z' THEN 'iso_z'
    ELSE 'iso_offset' END AS form
  FROM decoded WHERE j IS NOT NULL)
GROUP BY 1
"""

KEY_MISMATCH_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", k AS "key", transaction_id, issue
FROM (SELECT *, try(decode("key")) AS k,
        CASE WHEN "key" IS NULL THEN 'null_key' WHEN try(decode("key")) IS DISTINCT FROM transaction_id THEN 'mismatch' END AS issue
      FROM valid)
WHERE issue IS NOT NULL
"""

PARTITION_SKEW_SQL = """
WITH positions AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM tx_messages)
SELECT "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") - min("offset") + 1 - count(*) AS gaps, min("timestamp") AS first_time, max("timestamp") AS last_time,
  count(*) / (SELECT count(*) FROM positions) AS share
FROM positions GROUP BY 1
"""
