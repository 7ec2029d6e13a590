"""Reports over distinct transactions (one row per id, its latest version).

These are the dashboard and profile views of the sales data: by category,
brand, currency, payment method and customer, over time. Each counts a
transaction once, by its latest version; amounts are exact in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import add_up, as_double, money_sum, parts
from tillflow.operators.decode import DECODED_MESSAGES_SQL, TRANSACTION_COLUMNS_SQL, once_per_message
from tillflow.operators.sales import sale_time
from tillflow.schema import COLUMNS


def share_of_all(counts: DataFrame, count_col: str) -> F.Column:
    """A group's share of the whole: its count over the total of the
    aggregated table, taken as a scalar subquery (no single-task window)."""
    return F.col(count_col) / counts.select(F.sum(count_col)).scalar()


def sales_by_category(latest: DataFrame) -> DataFrame:
    return latest.groupBy(F.col("product_category").alias("category")).agg(
        F.count("*").alias("transactions"), money_sum("total_amount").alias("total_sales")
    )


def sales_by_currency(latest: DataFrame) -> DataFrame:
    """Sales per currency code, unconverted: the nearest the data comes to a
    geographic view, since no field holds a location."""
    return latest.groupBy("currency").agg(
        F.count("*").alias("transactions"), money_sum("total_amount").alias("total_sales")
    )


def brand_sales(latest: DataFrame) -> DataFrame:
    return latest.groupBy("product_brand").agg(
        F.count("*").alias("transactions"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        money_sum("total_amount").alias("total_sales"),
    )


def payment_method_distribution(latest: DataFrame) -> DataFrame:
    counts = latest.groupBy("payment_method").agg(F.count("*").alias("transactions"))
    return counts.select("payment_method", "transactions", share_of_all(counts, "transactions").alias("share"))


def payment_failure_rate(latest: DataFrame) -> DataFrame:
    status = F.col("payment_status")
    counts = latest.groupBy("payment_method", "currency").agg(
        F.count("*").alias("transactions"),
        F.count(F.when(status == "failed", 1)).alias("failed"),
        F.count(F.when(status == "pending", 1)).alias("pending"),
    )
    return counts.withColumn("failure_rate", F.col("failed") / F.col("transactions"))


def product_performance(latest: DataFrame) -> DataFrame:
    """Units and revenue per product and month, successful payments only."""
    ok = latest.where((F.col("payment_status") == "success") & F.col("transaction_date").isNotNull())
    return ok.groupBy(
        "product_id",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
    ).agg(
        F.count("*").alias("transactions"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        money_sum("total_amount").alias("revenue"),
    )


def daily_payment_status(latest: DataFrame) -> DataFrame:
    dated = latest.where(F.col("transaction_date").isNotNull())
    return dated.groupBy(F.to_date("transaction_date").alias("transaction_date"), "payment_status").agg(
        F.count("*").alias("transactions"), money_sum("total_amount").alias("total_sales")
    )


def transaction_volume(latest: DataFrame, interval: str = "1 day") -> DataFrame:
    """Transactions per fixed interval of the transaction time, aligned to the
    epoch; ids without a date are left out."""
    dated = latest.where(F.col("transaction_date").isNotNull())
    return dated.groupBy(F.window("transaction_date", interval).start.alias("window_start")).agg(
        F.count("*").alias("transactions")
    )


def top_products_per_category(latest: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of each category by total sales; ties go
    to the smaller product id. The per-category window runs over products,
    and Spark trims each task to its own top k before the shuffle."""
    per_product = (
        latest.where(F.col("product_id").isNotNull())
        .groupBy(F.col("product_category").alias("category"), "product_id")
        .agg(add_up(parts("total_amount")).alias("_sales"), F.count("*").alias("transactions"))
    )
    w = Window.partitionBy("category").orderBy(F.desc("_sales.huge"), F.desc("_sales.cents"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "category", "rank", "product_id", as_double("_sales").alias("total_sales"), "transactions"
    )


def top_customers(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total sales; ties go to the smaller id."""
    per_customer = (
        latest.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("transactions"), add_up(parts("total_amount")).alias("_sales"))
    )
    best = [F.desc("_sales.huge"), F.desc("_sales.cents"), F.asc("customer_id")]
    top = per_customer.orderBy(*best).limit(k)
    w = Window.orderBy(*best)
    return top.select(
        F.row_number().over(w).alias("rank"),
        "customer_id",
        "transactions",
        as_double("_sales").alias("total_sales"),
    )


def customer_summary(latest: DataFrame) -> DataFrame:
    """One profile row per customer.

    Aggregated in two steps, first per (customer, currency) and then per
    customer, so the distinct currency count needs no per-customer set.
    """
    known = latest.where(F.col("customer_id").isNotNull())
    per_currency = known.groupBy("customer_id", "currency").agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("payment_status") == "failed", 1)).alias("failed"),
        add_up(parts("total_amount")).alias("sales"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )
    return per_currency.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.sum("failed").cast("bigint").alias("failed"),
        as_double(add_up("sales")).alias("total_sales"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.count("currency").alias("currencies"),
    )


def new_customers_per_month(latest: DataFrame) -> DataFrame:
    """Per month: customers active at all, and those whose first purchase it is."""
    known = latest.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    months = known.select(
        "customer_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")
    ).distinct()
    active = months.groupBy("year", "month").agg(F.count("*").alias("active_customers"))
    first = (
        months.groupBy("customer_id")
        .agg(F.min(F.struct("year", "month")).alias("m"))
        .groupBy(F.col("m.year").alias("year"), F.col("m.month").alias("month"))
        .agg(F.count("*").alias("new_customers"))
    )
    return active.join(first, ["year", "month"], "left").select(
        "year", "month", "active_customers", F.coalesce("new_customers", F.lit(0)).alias("new_customers")
    )


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Each month's sales with the previous calendar month's and the change.

    ``monthly`` is the sales_per_month table (one row per year and month).
    """
    index = F.col("year") * 12 + F.col("month") - 1
    cur = monthly.select("year", "month", "total_sales", index.alias("_i"))
    prev = monthly.select((index + 1).alias("_i"), F.col("total_sales").alias("previous_sales"))
    out = cur.join(prev, "_i", "left")
    change = F.when(
        F.col("previous_sales").isNotNull() & (F.col("previous_sales") != 0),
        (F.col("total_sales") - F.col("previous_sales")) / F.col("previous_sales"),
    )
    return out.select("year", "month", "total_sales", "previous_sales", change.alias("change"))


def category_share_by_month(valid: DataFrame) -> DataFrame:
    """Each category's sales per calendar month and their share of the month's;
    null for a month that sums to 0. Every message counts, as in the monthly totals."""
    sold = once_per_message(
        valid.select(
            "partition", "offset", F.year(sale_time()).alias("year"), F.month(sale_time()).alias("month"),
            F.col("product_category").alias("category"), "total_amount",
        )
    )
    per_category = sold.groupBy("year", "month", "category").agg(add_up(parts("total_amount")).alias("_sales"))
    month = as_double(add_up("_sales", over=Window.partitionBy("year", "month")))
    own = as_double("_sales")
    return per_category.select("year", "month", "category", own.alias("total_sales"), F.when(month != 0, own / month).alias("share"))


def cohort_retention(latest: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each
    later month: absolute and as a share of the cohort."""
    known = latest.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    active = known.select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    # One row per customer and month: small even for the busiest customer.
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = joined.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    # Every customer of a cohort buys in its first month.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def hourly_category_heatmap(latest: DataFrame) -> DataFrame:
    """When each category sells: distinct transactions and sales per
    category and UTC hour of day of the transaction time."""
    dated = latest.where(F.col("transaction_date").isNotNull())
    return dated.groupBy(
        F.col("product_category").alias("category"), F.hour("transaction_date").alias("hour")
    ).agg(F.count("*").alias("transactions"), money_sum("total_amount").alias("total_sales"))


def stale_pending_payments(latest: DataFrame, as_of: F.Column, hours: int = 24) -> DataFrame:
    """Transactions whose latest version is still pending ``hours`` or more
    after the sale, as of ``as_of`` (for example the newest message time):
    the payments to follow up."""
    sold = F.coalesce(F.col("transaction_date"), F.col("message_time"))
    age = (F.unix_micros(as_of) - F.unix_micros(sold)) / F.lit(3_600_000_000)
    pending = latest.where(F.col("payment_status") == "pending").select(
        "transaction_id", "customer_id", "total_amount", sold.alias("sale_time"), age.alias("pending_hours")
    )
    return pending.where(F.col("pending_hours") >= hours)


def preview_transactions(latest: DataFrame, n: int = 10) -> DataFrame:
    """The n stored transactions with the smallest ids."""
    return latest.select(*COLUMNS).orderBy("transaction_id").limit(n)


# Reference SQL (DuckDB) of the reports, over the latest versions.
_CENTS = "CAST(total_amount AS DECIMAL(20,2))"

SALES_BY_CATEGORY_SQL = DECODED_MESSAGES_SQL + f"""
SELECT product_category AS category, count(*) AS transactions, CAST(sum({_CENTS}) AS DOUBLE) AS total_sales
FROM latest GROUP BY 1
"""

SALES_BY_CURRENCY_SQL = DECODED_MESSAGES_SQL + f"""
SELECT currency, count(*) AS transactions, CAST(sum({_CENTS}) AS DOUBLE) AS total_sales FROM latest GROUP BY 1
"""

BRAND_SALES_SQL = DECODED_MESSAGES_SQL + f"""
SELECT product_brand, count(*) AS transactions, CAST(sum(product_quantity) AS BIGINT) AS units,
  CAST(sum({_CENTS}) AS DOUBLE) AS total_sales
FROM latest GROUP BY 1
"""

PAYMENT_METHOD_DISTRIBUTION_SQL = DECODED_MESSAGES_SQL + """
SELECT payment_method, count(*) AS transactions,
  count(*) / (SELECT count(*) FROM latest) AS share
FROM latest GROUP BY 1
"""

PAYMENT_FAILURE_RATE_SQL = DECODED_MESSAGES_SQL + """
SELECT payment_method, currency, count(*) AS transactions,
  count(*) FILTER (WHERE payment_status = 'failed') AS failed,
  count(*) FILTER (WHERE payment_status = 'pending') AS pending,
  count(*) FILTER (WHERE payment_status = 'failed') / count(*) AS failure_rate
FROM latest GROUP BY 1, 2
"""

PRODUCT_PERFORMANCE_SQL = DECODED_MESSAGES_SQL + f"""
SELECT product_id, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
  count(*) AS transactions, CAST(sum(product_quantity) AS BIGINT) AS units,
  CAST(sum({_CENTS}) AS DOUBLE) AS revenue
FROM latest WHERE payment_status = 'success' AND transaction_date IS NOT NULL
GROUP BY 1, 2, 3
"""

DAILY_PAYMENT_STATUS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date, payment_status, count(*) AS transactions,
  CAST(sum({_CENTS}) AS DOUBLE) AS total_sales
FROM latest WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

TRANSACTION_VOLUME_SQL = DECODED_MESSAGES_SQL + """
SELECT date_trunc('day', transaction_date) AS window_start, count(*) AS transactions
FROM latest WHERE transaction_date IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = DECODED_MESSAGES_SQL + f"""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(s AS DOUBLE) AS total_sales, transactions
FROM (
  SELECT product_category AS category, product_id, sum({_CENTS}) AS s, count(*) AS transactions,
    row_number() OVER (PARTITION BY product_category ORDER BY sum({_CENTS}) DESC, product_id) AS rank
  FROM latest WHERE product_id IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 5
"""

TOP_CUSTOMERS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT CAST(rank AS INTEGER) AS rank, customer_id, transactions, CAST(s AS DOUBLE) AS total_sales
FROM (
  SELECT customer_id, count(*) AS transactions, sum({_CENTS}) AS s,
    row_number() OVER (ORDER BY sum({_CENTS}) DESC, customer_id) AS rank
  FROM latest WHERE customer_id IS NOT NULL GROUP BY 1)
WHERE rank <= 10
"""

CUSTOMER_SUMMARY_SQL = DECODED_MESSAGES_SQL + f"""
SELECT customer_id, count(*) AS transactions, count(*) FILTER (WHERE payment_status = 'failed') AS failed,
  CAST(sum({_CENTS}) AS DOUBLE) AS total_sales, min(transaction_date) AS first_purchase,
  max(transaction_date) AS last_purchase, count(DISTINCT currency) AS currencies
FROM latest WHERE customer_id IS NOT NULL GROUP BY 1
"""

NEW_CUSTOMERS_PER_MONTH_SQL = DECODED_MESSAGES_SQL + """
, months AS (
  SELECT DISTINCT customer_id, CAST(year(transaction_date) AS INTEGER) AS year,
    CAST(month(transaction_date) AS INTEGER) AS month
  FROM latest WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
firsts AS (
  SELECT customer_id, arg_min(year, year * 12 + month) AS year, arg_min(month, year * 12 + month) AS month
  FROM months GROUP BY 1
)
SELECT m.year, m.month, count(*) AS active_customers,
  (SELECT count(*) FROM firsts f WHERE f.year = m.year AND f.month = m.month) AS new_customers
FROM months m GROUP BY 1, 2
"""

MONTH_OVER_MONTH_SQL = DECODED_MESSAGES_SQL + """
, monthly AS (
  SELECT CAST(year(coalesce(transaction_date, message_time)) AS INTEGER) AS year,
    CAST(month(coalesce(transaction_date, message_time)) AS INTEGER) AS month,
    CAST(sum(CAST(total_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_sales
  FROM valid GROUP BY 1, 2
)
SELECT c.year, c.month, c.total_sales, p.total_sales AS previous_sales,
  CASE WHEN p.total_sales IS NOT NULL AND p.total_sales <> 0
    THEN (c.total_sales - p.total_sales) / p.total_sales END AS change
FROM monthly c LEFT JOIN monthly p ON p.year * 12 + p.month + 1 = c.year * 12 + c.month
"""

PREVIEW_TRANSACTIONS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {TRANSACTION_COLUMNS_SQL} FROM latest ORDER BY transaction_id LIMIT 10
"""

HOURLY_CATEGORY_HEATMAP_SQL = DECODED_MESSAGES_SQL + f"""
SELECT product_category AS category, CAST(hour(transaction_date) AS INTEGER) AS hour, count(*) AS transactions,
  CAST(sum({_CENTS}) AS DOUBLE) AS total_sales
FROM latest WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

STALE_PENDING_PAYMENTS_SQL = DECODED_MESSAGES_SQL + """
, aged AS (
  SELECT transaction_id, customer_id, total_amount, coalesce(transaction_date, message_time) AS sale_time,
    (epoch_us((SELECT max("timestamp") FROM tx_messages)) - epoch_us(coalesce(transaction_date, message_time)))
      / 3600000000 AS pending_hours
  FROM latest WHERE payment_status = 'pending'
)
SELECT * FROM aged WHERE pending_hours >= 24
"""

CATEGORY_SHARE_BY_MONTH_SQL = DECODED_MESSAGES_SQL + f"""
, monthly AS (
  SELECT CAST(year(coalesce(transaction_date, message_time)) AS INTEGER) AS year,
    CAST(month(coalesce(transaction_date, message_time)) AS INTEGER) AS month,
    product_category AS category, sum({_CENTS}) AS s
  FROM valid GROUP BY 1, 2, 3
)
SELECT year, month, category, CAST(s AS DOUBLE) AS total_sales,
  CASE WHEN sum(s) OVER (PARTITION BY year, month) <> 0
    THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY year, month) AS DOUBLE) END AS share
FROM monthly
"""

COHORT_RETENTION_SQL = DECODED_MESSAGES_SQL + """
, active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM latest WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers,
  any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""
