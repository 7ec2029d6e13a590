"""Decoding topic messages into transaction rows, and diverting bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import codec
from tillflow.schema import COLUMNS, WIRE_NAMES

DECODED_COLUMNS = COLUMNS + ["partition", "offset", "message_time"]
QUARANTINE_COLUMNS = ["partition", "offset", "timestamp", "value", "reason"]


def decode(messages: DataFrame, allow_unknown: bool = False) -> DataFrame:
    """Parse every message body once and attach the outcome. With
    ``allow_unknown``, fields outside the 13 are ignored instead of rejected.

    Adds ``_fields`` (the parsed body), ``reason`` (why it is rejected, null
    otherwise), ``skipped`` (the body is the JSON literal null), the 13 typed
    columns and ``message_time``. Bad and skipped rows are kept, so that one
    parse feeds both the valid rows and the quarantine.
    """
    text = codec.body_text(F.col("value"))
    # Each step sits in a generator of one row per message: the body is
    # parsed, then every field parse is done, then the outcome is derived,
    # each exactly once. Filters on a generator's output cannot be pushed
    # below it, so nothing is evaluated twice.
    parsed = messages.select("*", F.explode(F.array(codec.parse_objects(text))).alias("_objects"))
    parsed = parsed.withColumn("_fields", codec.only_object(F.col("_objects"))).drop("_objects")
    value, fields = F.col("value"), F.col("_fields")
    if allow_unknown:
        parsed = parsed.withColumn("_fields", F.map_filter(fields, lambda name, _: name.isin(WIRE_NAMES)))
    with_raw = parsed.select("*", F.explode(F.array(F.struct(*codec.raw_parses(value, fields)))).alias("_raw"))
    checked = with_raw.select(
        "key", "value", "partition", "offset", "timestamp", "_fields",
        F.explode(F.array(codec.outcome(value, fields, F.col("_raw")))).alias("_out"),
    )
    return checked.select(
        "key",
        "value",
        "partition",
        "offset",
        "timestamp",
        "_fields",
        "_out.*",
        F.col("timestamp").alias("message_time"),
    )


def valid_rows(decoded: DataFrame, on_error: str = "divert", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of valid messages: the 13 columns plus partition, offset, message_time
    (and the message columns named in ``keep``, such as key or value).

    ``on_error="fail"`` stops the job at the first bad message, as a strict
    consumer does; ``"divert"`` leaves bad messages to :func:`quarantine_rows`.
    """
    if on_error == "fail":
        bad = F.col("reason").isNotNull()
        message = F.concat(
            F.lit("bad message at partition "),
            F.col("partition").cast("string"),
            F.lit(" offset "),
            F.col("offset").cast("string"),
            F.lit(": "),
            F.col("reason"),
        )
        keep_row = F.when(bad, F.raise_error(message).cast("boolean")).otherwise(~F.col("skipped"))
    elif on_error == "divert":
        keep_row = F.col("reason").isNull() & ~F.col("skipped")
    else:
        raise ValueError(f"on_error must be 'fail' or 'divert', not {on_error!r}")
    return decoded.where(keep_row).select(*DECODED_COLUMNS, *keep)


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Rejected messages with the first reason that applies."""
    return decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_transactions(messages: DataFrame, on_error: str = "divert") -> DataFrame:
    """Typed transaction rows of the valid messages (not yet de-duplicated)."""
    return valid_rows(decode(messages), on_error)


def decode_quarantine(messages: DataFrame) -> DataFrame:
    return quarantine_rows(decode(messages))


def once_per_message(rows: DataFrame) -> DataFrame:
    """Keep one row per (partition, offset).

    Landed copies of a message are exact, so their rows are equal in every
    column derived from the message: a distinct over the narrowed rows is the
    same as keeping one per position. Run it after narrowing to the columns a
    query needs, so that the shuffle carries a few fields instead of the
    body; it stays a hash aggregate with map-side combining.
    """
    return rows.distinct()


# Reference SQL (DuckDB) of the decoder, written independently of the Spark
# expressions: the common prefix of every query's reference SQL. It defines
# ``valid`` (one row per valid message: 13 columns, partition, offset,
# message_time, key, value) and ``quarantine`` over the view tx_messages.
WIRE_LIST_SQL = "['transactionId', 'productId', 'productName', 'productCategory', 'productPrice', 'productQuantity', 'productBrand', 'currency', 'customerId', 'transactionDate', 'paymentMethod', 'paymentStatus', 'totalAmount']"

def decoded_messages_sql(messages: str = "tx_messages") -> str:
    """The decoder's SQL over a relation with the topic's columns."""
    return f"""
WITH msgs AS (
  SELECT DISTINCT "key", "value", "partition", "offset", "timestamp" FROM {messages}
),
bodies AS (
  SELECT *, try(decode("value")) AS body FROM msgs
),
objects AS (
  SELECT *,
    body IS NOT NULL AND json_valid(body) AS is_json,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM bodies
),
fields AS (
  SELECT *,
    json_extract_string(j, '$.transactionId') AS f_transaction_id,
    json_extract_string(j, '$.productId') AS f_product_id,
    json_extract_string(j, '$.productName') AS f_product_name,
    json_extract_string(j, '$.productCategory') AS f_product_category,
    json_extract_string(j, '$.productPrice') AS f_product_price,
    json_extract_string(j, '$.productQuantity') AS f_product_quantity,
    json_extract_string(j, '$.productBrand') AS f_product_brand,
    json_extract_string(j, '$.currency') AS f_currency,
    json_extract_string(j, '$.customerId') AS f_customer_id,
    json_extract_string(j, '$.transactionDate') AS f_transaction_date,
    json_extract_string(j, '$.paymentMethod') AS f_payment_method,
    json_extract_string(j, '$.paymentStatus') AS f_payment_status,
    json_extract_string(j, '$.totalAmount') AS f_total_amount,
    json_exists(j, '$.transactionDate') AS f_has_time,
    json_keys(j) AS f_keys
  FROM objects
),
numbers AS (
  SELECT *,
    CASE WHEN isfinite(try_cast(f_product_price AS DOUBLE)) THEN try_cast(f_product_price AS DOUBLE) END AS n_price,
    CASE WHEN isfinite(try_cast(f_product_quantity AS DOUBLE))
      THEN try_cast(trunc(try_cast(f_product_quantity AS DOUBLE)) AS INTEGER) END AS n_quantity,
    CASE WHEN isfinite(try_cast(f_total_amount AS DOUBLE)) THEN try_cast(f_total_amount AS DOUBLE) END AS n_total,
    CASE
      WHEN regexp_full_match(f_transaction_date, '-?[0-9]{{1,18}}') THEN
        CASE WHEN try_cast(f_transaction_date AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
          THEN epoch_ms(try_cast(f_transaction_date AS BIGINT)) END
      WHEN regexp_full_match(f_transaction_date,
          '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)')
        THEN timezone('UTC', try_cast(f_transaction_date AS TIMESTAMPTZ))
    END AS n_time
  FROM fields
),
decoded AS (
  SELECT *,
    CASE
      WHEN "value" IS NULL THEN 'tombstone'
      WHEN octet_length("value") = 0 THEN 'empty'
      WHEN body IS NULL THEN 'not_utf8'
      WHEN j IS NULL THEN
        CASE WHEN NOT is_json THEN 'not_json' WHEN json_type(body) = 'NULL' THEN NULL ELSE 'not_object' END
      WHEN len(list_filter(f_keys, lambda k: NOT list_contains({WIRE_LIST_SQL}, k))) > 0 THEN 'unknown_field'
      WHEN f_transaction_id IS NULL THEN 'missing_id'
      WHEN f_product_category IS NULL THEN 'missing_category'
      WHEN (f_product_price IS NOT NULL AND n_price IS NULL)
        OR (f_product_quantity IS NOT NULL AND n_quantity IS NULL)
        OR (f_total_amount IS NOT NULL AND n_total IS NULL) THEN 'bad_number'
      WHEN f_transaction_date IS NOT NULL AND n_time IS NULL THEN 'bad_time'
    END AS reason,
    coalesce(body IS NOT NULL AND j IS NULL AND is_json AND json_type(body) = 'NULL', false) AS skipped
  FROM numbers
),
valid AS (
  SELECT f_transaction_id AS transaction_id, f_product_id AS product_id, f_product_name AS product_name,
    f_product_category AS product_category, coalesce(n_price, 0.0) AS product_price,
    coalesce(n_quantity, 0) AS product_quantity, f_product_brand AS product_brand, f_currency AS currency,
    f_customer_id AS customer_id, date_trunc('millisecond', n_time) AS transaction_date,
    f_payment_method AS payment_method, f_payment_status AS payment_status,
    coalesce(n_total, 0.0) AS total_amount,
    "partition", "offset", "timestamp" AS message_time, "key", "value"
  FROM decoded WHERE reason IS NULL AND NOT skipped
),
quarantine AS (
  SELECT "partition", "offset", "timestamp", "value", reason FROM decoded WHERE reason IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id ORDER BY message_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM valid)
  WHERE rn = 1
)
"""


DECODED_MESSAGES_SQL = decoded_messages_sql()

TRANSACTION_COLUMNS_SQL = (
    "transaction_id, product_id, product_name, product_category, product_price, product_quantity, "
    "product_brand, currency, customer_id, transaction_date, payment_method, payment_status, total_amount"
)

DECODE_TRANSACTIONS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {TRANSACTION_COLUMNS_SQL}, "partition", "offset", message_time FROM valid
"""

DECODE_QUARANTINE_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", "timestamp", "value", reason FROM quarantine
"""

TRANSACTION_ROWS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {TRANSACTION_COLUMNS_SQL} FROM valid
"""
