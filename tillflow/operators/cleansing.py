"""Cleansing of stored transactions, with a log of every change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.decode import DECODED_MESSAGES_SQL
from tillflow.operators.quality import expected_total
from tillflow.schema import COLUMNS, TRANSACTION_SCHEMA

#: The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
#: The most characters that the transactions table holds in a text column.
TEXT_SIZE = 255
TEXTS = [f.name for f in TRANSACTION_SCHEMA if f.dataType.typeName() == "string" and f.name != "transaction_id"]
LOWER_CASE = ("product_category", "customer_id")


def tidy(text: Column) -> Column:
    """``text`` without white space at its ends, cut to the table's text size."""
    return F.rtrim(F.substring(F.btrim(text, F.lit(WHITE_SPACE)), 1, TEXT_SIZE), F.lit(WHITE_SPACE))


def cleansed_transactions(latest: DataFrame) -> DataFrame:
    """One repaired row per transaction and, in ``corrections``, the columns
    whose value changed, in table order.

    Texts are tidied, categories and customers also lower-cased. A missing date
    becomes the time of the transaction's latest message. Where price and
    quantity are above 0 the total becomes their product. Cleansing a result
    again changes nothing.
    """
    new = {c: tidy(F.lower(c) if c in LOWER_CASE else F.col(c)) for c in TEXTS}
    new["transaction_date"] = F.coalesce("transaction_date", F.date_trunc("millisecond", "message_time"))
    priced = (F.col("product_price") > 0) & (F.col("product_quantity") > 0)
    new["total_amount"] = F.when(priced, expected_total(F.col("product_price"), F.col("product_quantity"))).otherwise(F.col("total_amount"))
    repaired = latest.select(*COLUMNS, F.struct(*[new.get(c, F.col(c)).alias(c) for c in COLUMNS]).alias("new"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COLUMNS if c in new]))
    return repaired.select("new", F.struct(*COLUMNS).alias("old"), changed.alias("corrections"))


def correction_log(cleansed: DataFrame) -> DataFrame:
    """One row per changed value: transaction_id, column, old and new value as text."""
    as_text = lambda side: F.create_map(*[x for c in COLUMNS for x in (F.lit(c), F.col(f"{side}.{c}").cast("string"))])
    changed = cleansed.select("old.transaction_id", F.explode("corrections").alias("column"), as_text("old").alias("_old"), as_text("new").alias("_new"))
    return changed.select("transaction_id", "column", F.col("_old")[F.col("column")].alias("old_value"), F.col("_new")[F.col("column")].alias("new_value"))


def _tidy_sql(column: str) -> str:
    spaces = f"'{WHITE_SPACE}'"
    value = f"lower({column})" if column in LOWER_CASE else column
    return f"rtrim(substring(trim({value}, {spaces}), 1, {TEXT_SIZE}), {spaces})"


_NEW_SQL = {c: _tidy_sql(c) for c in TEXTS} | {
    "transaction_date": "coalesce(transaction_date, date_trunc('millisecond', message_time))",
    "total_amount": "CASE WHEN product_price > 0 AND product_quantity > 0 THEN "
    "CAST(round(CAST(product_price AS DECIMAL(24,6)) * CAST(product_quantity AS DECIMAL(10,0)), 2) AS DOUBLE) ELSE total_amount END",
}
# Reference SQL (DuckDB), over the decoder's SQL.
CLEANSED_TRANSACTIONS_SQL = DECODED_MESSAGES_SQL + (
    "SELECT " + ", ".join(f"{_NEW_SQL.get(c, c)} AS {c}" for c in COLUMNS)
    + ", list_filter([" + ", ".join(f"CASE WHEN latest.{c} IS DISTINCT FROM {_NEW_SQL[c]} THEN '{c}' END" for c in COLUMNS if c in _NEW_SQL)
    + "], lambda c: c IS NOT NULL) AS corrections FROM latest"
)
