"""Record layout shared by the decoder, the encoders and the tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Wire names of the 13 JSON fields, in the producer's order, paired with the
# snake_case column names of the transactions table, in table order.
WIRE_FIELDS = [
    ("transactionId", "transaction_id"),
    ("productId", "product_id"),
    ("productName", "product_name"),
    ("productCategory", "product_category"),
    ("productPrice", "product_price"),
    ("productQuantity", "product_quantity"),
    ("productBrand", "product_brand"),
    ("currency", "currency"),
    ("customerId", "customer_id"),
    ("transactionDate", "transaction_date"),
    ("paymentMethod", "payment_method"),
    ("paymentStatus", "payment_status"),
    ("totalAmount", "total_amount"),
]

WIRE_NAMES = [wire for wire, _ in WIRE_FIELDS]
COLUMNS = [col for _, col in WIRE_FIELDS]
WIRE_OF = dict((col, wire) for wire, col in WIRE_FIELDS)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("product_quantity", T.IntegerType()),
        T.StructField("product_brand", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

STRING_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

# Columns a message position adds to a decoded row.
POSITION_COLUMNS = ["partition", "offset", "message_time"]

DECODED_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("message_time", T.TimestampType()),
    ]
)

# A topic record as the Kafka source delivers it, with the timestamp type
# column in snake_case.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# Keyed tables the job maintains: name -> (schema, primary key).
SALES_PER_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
    ]
)
SALES_PER_DAY_SCHEMA = T.StructType(
    [T.StructField("transaction_date", T.DateType()), T.StructField("total_sales", T.DoubleType())]
)
SALES_PER_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total_sales", T.DoubleType()),
    ]
)

TABLES = {
    "transactions": (TRANSACTION_SCHEMA, ["transaction_id"]),
    "sales_per_category": (SALES_PER_CATEGORY_SCHEMA, ["transaction_date", "category"]),
    "sales_per_day": (SALES_PER_DAY_SCHEMA, ["transaction_date"]),
    "sales_per_month": (SALES_PER_MONTH_SCHEMA, ["year", "month"]),
}

TOPIC = "shop.transactions"
SEARCH_INDEX = "transactions"
