"""One table behind all sales dashboards: totals for every combination of
month, category, currency, payment method and status, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import add_up, as_double, parts
from tillflow.operators.decode import DECODED_MESSAGES_SQL

DIMENSIONS = ["month", "category", "currency", "payment_method", "payment_status"]
#: Transactions whose customers one task counts for all subsets.
TASK_ROWS = 50_000


def cube_columns(latest: DataFrame) -> DataFrame:
    """What the cube needs of each transaction."""
    return latest.select(
        F.trunc("transaction_date", "month").alias("month"), F.col("product_category").alias("category"),
        "currency", "payment_method", "payment_status", "customer_id", "total_amount",
    )


def _subsets(df: DataFrame) -> DataFrame:
    """Each row once per subset of the ``DIMENSIONS``, numbered by ``_set``;
    dimensions outside the subset are null."""
    each = df.withColumn("_set", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(DIMENSIONS) - 1))))
    return each.withColumns({d: F.when(F.col("_set").bitwiseAND(1 << i) != 0, F.col(d)) for i, d in enumerate(DIMENSIONS)})


def sales_cube(sold: DataFrame) -> DataFrame:
    """Transactions, distinct customers and sales for each subset of the
    ``DIMENSIONS``, named in ``grouped_by``, from the :func:`cube_columns`,
    which are read three times.

    Transactions and sales are first summed per full combination, so the 32
    subsets multiply only those sums. Customers can't be added up: each one's
    combinations are brought together once, and counted there for all subsets.
    """
    sums = sold.groupBy(*DIMENSIONS).agg(F.count("*").alias("n"), add_up(parts("total_amount")).alias("sales"))
    customers = sold.where("customer_id IS NOT NULL").select(*DIMENSIONS, "customer_id").distinct()
    customers = customers.repartition(sold.count() // TASK_ROWS + 1, "customer_id")
    counted = _subsets(customers).groupBy("_set", *DIMENSIONS, "customer_id").agg(F.lit(1).alias("customers"))
    both = _subsets(sums).unionByName(counted.drop("customer_id"), allowMissingColumns=True)
    named = F.concat_ws(",", *[F.when(F.col("_set").bitwiseAND(1 << i) != 0, F.lit(d)) for i, d in enumerate(DIMENSIONS)])
    cells = both.groupBy("_set", *DIMENSIONS).agg(
        F.sum("n").alias("transactions"), F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"), as_double(add_up("sales")).alias("total_sales")
    )
    return cells.select(named.alias("grouped_by"), *DIMENSIONS, "transactions", "customers", "total_sales")


# Reference SQL (DuckDB), over the decoder's SQL.
SALES_CUBE_SQL = DECODED_MESSAGES_SQL + """
, sold AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, product_category AS category, currency, payment_method,
    payment_status, customer_id, CAST(total_amount AS DECIMAL(20,2)) AS cents
  FROM latest
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(currency) = 0 THEN 'currency' END, CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END,
    CASE WHEN grouping(payment_status) = 0 THEN 'payment_status' END) AS grouped_by,
  month, category, currency, payment_method, payment_status, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
  CAST(sum(cents) AS DOUBLE) AS total_sales
FROM sold GROUP BY CUBE (month, category, currency, payment_method, payment_status)
"""
