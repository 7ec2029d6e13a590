"""JSON codec of a transaction message, as Spark column expressions.

The body is parsed once, into a map of field name to raw JSON text; every
check and typed field below reads that map. Nothing leaves the JVM.

Decoder rules (they follow the record class the producer and consumer share):
- a body must be UTF-8 text holding one JSON object whose names are all among
  the 13 wire fields; the literal ``null`` is skipped, not rejected;
- transactionId and productCategory must be present and non-null;
- productPrice, totalAmount: a JSON number or numeric text, missing or null
  gives 0; productQuantity likewise, fractions truncated toward zero;
- transactionDate: ISO-8601 text with an offset or Z, or epoch milliseconds as
  a number or digits; converted to UTC and cut to the millisecond; missing or
  null gives null;
- other fields are kept as sent, null when missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schema import WIRE_NAMES

FIELD_MAP = "map<string,string>"
END_MARK = "end of body"

# Rejection reasons, in the order they are tested.
REASONS = [
    "tombstone",
    "empty",
    "not_utf8",
    "not_json",
    "not_object",
    "unknown_field",
    "missing_id",
    "missing_category",
    "bad_number",
    "bad_time",
]

ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
ISO_UTC = r"(\+0000|\+00:00)$"
EPOCH_DIGITS = r"^-?[0-9]{1,18}$"
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A JSON scalar other than null: number, true, false or a quoted string.
JSON_SCALAR = r'^\s*(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|"(?:[^"\\]++|\\.)*+")\s*$'
# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def body_text(value: Column) -> Column:
    return value.cast("string")


def parse_objects(text: Column) -> Column:
    """The body parsed inside an array that ends with a mark. Text after the
    body's object makes the array invalid, longer, or end before the mark."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":0}}]')), f"array<{FIELD_MAP}>", strict)


def only_object(objects: Column) -> Column:
    """Top-level fields of the body's object as name -> raw JSON text; null when
    the text is anything but one JSON object."""
    whole = (F.size(objects) == 2) & F.map_contains_key(F.get(objects, F.lit(1)), F.lit(END_MARK))
    return F.when(whole, F.get(objects, F.lit(0)))


def field(fields: Column, wire_name: str) -> Column:
    """The text of one field; null when missing or JSON null."""
    return F.element_at(fields, F.lit(wire_name))


def has_field(fields: Column, wire_name: str) -> Column:
    return F.map_contains_key(fields, F.lit(wire_name))


def number(text: Column) -> Column:
    """The value of a decimal number's text; null for any other text."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def epoch_form(text: Column) -> Column:
    return text.rlike(EPOCH_DIGITS)


def iso_form(text: Column) -> Column:
    return text.rlike(ISO_TIME)


def raw_parses(value: Column, fields: Column) -> list[Column]:
    """Every parse a body needs, each computed once: field texts, number and
    time parses, UTF-8 validity and whether unknown fields are present.
    The checks and typed columns are then cheap functions of these."""
    wire = F.array(*[F.lit(n) for n in WIRE_NAMES])
    text = body_text(value)
    t = field(fields, "transactionDate")
    return [
        F.is_valid_utf8(text).alias("utf8"),
        (F.trim(text) == "null").alias("null_text"),
        (F.size(F.array_except(F.map_keys(fields), wire)) > 0).alias("unknown"),
        field(fields, "productPrice").alias("price_text"),
        number(field(fields, "productPrice")).alias("price_num"),
        field(fields, "productQuantity").alias("quantity_text"),
        number(field(fields, "productQuantity")).alias("quantity_num"),
        field(fields, "totalAmount").alias("total_text"),
        number(field(fields, "totalAmount")).alias("total_num"),
        t.alias("time_text"),
        F.when(epoch_form(t), t.try_cast("bigint")).alias("time_millis"),
        F.when(iso_form(t), t.try_cast("timestamp")).alias("time_iso"),
    ]


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def outcome(value: Column, fields: Column, raw: Column) -> Column:
    """The decode outcome from the parses of :func:`raw_parses` (``raw`` is
    their struct): reason, skipped flag and the 13 typed columns."""
    price, total = _finite(raw["price_num"]), _finite(raw["total_num"])
    quantity = _finite(raw["quantity_num"]).try_cast("int")
    millis = raw["time_millis"]
    when = F.when(millis.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(millis)).otherwise(raw["time_iso"])
    when = F.date_trunc("millisecond", when).cast("timestamp")
    bad_number = (
        (raw["price_text"].isNotNull() & price.isNull())
        | (raw["quantity_text"].isNotNull() & quantity.isNull())
        | (raw["total_text"].isNotNull() & total.isNull())
    )
    text = body_text(value)
    non_object = (
        F.when(raw["null_text"], F.lit(None).cast("string"))
        .when(F.json_array_length(text).isNotNull() | text.rlike(JSON_SCALAR), "not_object")
        .otherwise("not_json")
    )
    reason = (
        F.when(value.isNull(), "tombstone")
        .when(F.length(value) == 0, "empty")
        .when(~raw["utf8"], "not_utf8")
        .when(fields.isNull(), non_object)
        .when(raw["unknown"], "unknown_field")
        .when(field(fields, "transactionId").isNull(), "missing_id")
        .when(field(fields, "productCategory").isNull(), "missing_category")
        .when(bad_number, "bad_number")
        .when(raw["time_text"].isNotNull() & when.isNull(), "bad_time")
    )
    skipped = value.isNotNull() & fields.isNull() & raw["null_text"] & raw["utf8"]

    def f(name: str) -> Column:
        return field(fields, name)

    return F.struct(
        reason.alias("reason"),
        F.coalesce(skipped, F.lit(False)).alias("skipped"),
        f("transactionId").alias("transaction_id"),
        f("productId").alias("product_id"),
        f("productName").alias("product_name"),
        f("productCategory").alias("product_category"),
        F.coalesce(price, F.lit(0.0)).alias("product_price"),
        F.coalesce(quantity, F.lit(0)).alias("product_quantity"),
        f("productBrand").alias("product_brand"),
        f("currency").alias("currency"),
        f("customerId").alias("customer_id"),
        when.alias("transaction_date"),
        f("paymentMethod").alias("payment_method"),
        f("paymentStatus").alias("payment_status"),
        F.coalesce(total, F.lit(0.0)).alias("total_amount"),
    )


def time_form(fields: Column, text: Column) -> Column:
    """How a body writes transactionDate: missing, null, epoch_millis, iso_utc,
    iso_z, iso_offset or unparseable. ``text`` tells numbers from quoted text."""
    t = field(fields, "transactionDate")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.transactionDate", "variant"))
    is_number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return (
        F.when(~has_field(fields, "transactionDate"), "missing")
        .when(t.isNull(), "null")
        .when(is_number | t.rlike("^[0-9]+$"), "epoch_millis")
        .when(~iso_form(t) | t.try_cast("timestamp").isNull(), "unparseable")
        .when(t.rlike(ISO_UTC), "iso_utc")
        .when(t.endswith("Z"), "iso_z")
        .otherwise("iso_offset")
    )


def message_value(cols: dict[str, Column]) -> Column:
    """The producer's wire JSON: 13 camelCase fields in order, nulls kept, the
    time as ``yyyy-MM-ddTHH:mm:ss.ffffff+0000`` in UTC."""
    from tillflow.schema import WIRE_FIELDS

    parts = []
    for wire, col in WIRE_FIELDS:
        c = cols[col]
        if col == "transaction_date":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ")
        parts.append(c.alias(wire))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def search_document(cols: dict[str, Column]) -> Column:
    """The search document of a transaction: camelCase fields, nulls kept, the
    time as epoch milliseconds."""
    from tillflow.schema import WIRE_FIELDS

    parts = []
    for wire, col in WIRE_FIELDS:
        c = cols[col]
        if col == "transaction_date":
            c = F.unix_millis(c)
        parts.append(c.alias(wire))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def java_double_text(x: Column) -> Column:
    """A double as Java prints it (20.0, 84.05, 1.0E7)."""
    return x.cast("string")


def java_timestamp_text(ts: Column) -> Column:
    """A timestamp as java.sql.Timestamp prints it in UTC: seconds, a dot and
    the milliseconds without trailing zeros, at least one digit."""
    frac = F.regexp_replace(F.date_format(ts, "SSS"), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


def record_line(cols: dict[str, Column]) -> Column:
    """The record's text form: ``Transaction(transactionId=..., ...)``."""
    from tillflow.schema import WIRE_FIELDS

    parts = []
    for wire, col in WIRE_FIELDS:
        c = cols[col]
        if col in ("product_price", "total_amount"):
            c = java_double_text(c)
        elif col == "transaction_date":
            c = java_timestamp_text(c)
        else:
            c = c.cast("string")
        parts.append(F.concat(F.lit(wire + "="), F.coalesce(c, F.lit("null"))))
    return F.concat(F.lit("Transaction("), F.concat_ws(", ", *parts), F.lit(")"))
