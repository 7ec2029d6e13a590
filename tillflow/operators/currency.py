"""Sales in US dollars, at the rate in force when each sale was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import money_sum
from tillflow.operators.asof import as_of
from tillflow.operators.decode import DECODED_MESSAGES_SQL
from tillflow.operators.sales import sale_time


def transactions_in_usd(latest: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each transaction's total in US dollars.

    The rate is the currency's newest quote at the time of the sale; quotes
    that aren't finite numbers above 0 are ignored. Where no quote applies,
    rate and dollars are null. A later quote never changes an earlier sale.
    """
    sales = latest.select("transaction_id", sale_time().alias("sale_time"), "currency", "total_amount", "customer_id")
    usable = quotes.filter((F.col("usd_rate") > 0) & (F.col("usd_rate") < float("inf")))
    quoted = as_of(sales, usable, "currency", "sale_time", "valid_from", ["usd_rate"], ["quote_id"])
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("usd_rate"))
    return quoted.withColumn("usd_rate", rate).withColumn("total_usd", F.col("total_amount") * F.col("usd_rate"))


def customer_currency_mix(in_usd: DataFrame) -> DataFrame:
    """Per customer and currency: transactions, sales in that currency and in
    dollars, and the currency's share of the customer's dollars."""
    known = in_usd.filter(F.col("customer_id").isNotNull())
    mix = known.groupBy("customer_id", "currency").agg(
        F.count("*").alias("transactions"), money_sum("total_amount").alias("total_sales"), F.sum("total_usd").alias("total_usd")
    )
    whole = mix.groupBy(F.col("customer_id").alias("_customer")).agg(F.sum("total_usd").alias("_whole"))
    share = F.when(F.col("_whole") > 0, F.col("total_usd") / F.col("_whole"))
    return mix.join(whole, F.col("customer_id") == F.col("_customer")).select(*mix.columns, share.alias("share"))


# Reference SQL (DuckDB), over the decoder's SQL.
_IN_USD_SQL = DECODED_MESSAGES_SQL + """
, quotes AS (
  SELECT currency, valid_from, arg_max(usd_rate, quote_id) AS usd_rate
  FROM exchange_rates WHERE isfinite(usd_rate) AND usd_rate > 0 GROUP BY 1, 2
),
sold AS (
  SELECT transaction_id, coalesce(transaction_date, message_time) AS sale_time, currency, total_amount, customer_id FROM latest
),
in_usd AS (
  SELECT s.*, CASE WHEN s.currency = 'USD' THEN 1.0 ELSE q.usd_rate END AS usd_rate,
    s.total_amount * CASE WHEN s.currency = 'USD' THEN 1.0 ELSE q.usd_rate END AS total_usd
  FROM sold s ASOF LEFT JOIN quotes q ON s.currency = q.currency AND s.sale_time >= q.valid_from
)
"""

TRANSACTIONS_IN_USD_SQL = _IN_USD_SQL + """
SELECT transaction_id, sale_time, currency, total_amount, usd_rate, total_usd FROM in_usd
"""

CUSTOMER_CURRENCY_MIX_SQL = _IN_USD_SQL + """
, mix AS (
  SELECT customer_id, currency, count(*) AS transactions,
    CAST(sum(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_sales, sum(total_usd) AS total_usd
  FROM in_usd WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(total_usd) OVER (PARTITION BY customer_id) > 0
  THEN total_usd / sum(total_usd) OVER (PARTITION BY customer_id) END AS share
FROM mix
"""
