"""Sales projections and sums: per category, day and month, and per record.

Every message counts, including resent copies and later versions of one id;
failed and pending payments count; currencies are added unconverted. Callers
that want other rules filter first, or pass the latest versions instead.
Amounts are summed exactly in cents and returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import add_up, as_double, money_sum, parts
from tillflow.operators.decode import DECODED_MESSAGES_SQL, once_per_message
from tillflow.operators.prefix import MICROS, running_sum

EVENT = "event"
INGEST = "ingest"


def sale_time(clock: str = EVENT) -> Column:
    """The time a sale is booked at.

    ``event``: the transaction's own date, or the message time when it has
    none, so no sale is dropped. ``ingest``: the time the message was
    received, the processing clock.
    """
    if clock == EVENT:
        return F.coalesce(F.col("transaction_date"), F.col("message_time"))
    if clock == INGEST:
        return F.col("message_time")
    raise ValueError(f"clock must be 'event' or 'ingest', not {clock!r}")


def project_category_sale(valid: DataFrame, clock: str = EVENT) -> DataFrame:
    return valid.select(
        "partition",
        "offset",
        F.to_date(sale_time(clock)).alias("transaction_date"),
        F.col("product_category").alias("category"),
        F.col("total_amount").alias("total_sales"),
    )


def project_day_sale(valid: DataFrame, clock: str = EVENT) -> DataFrame:
    return valid.select(
        "partition",
        "offset",
        F.to_date(sale_time(clock)).alias("transaction_date"),
        F.col("total_amount").alias("total_sales"),
    )


def project_month_sale(valid: DataFrame, clock: str = EVENT) -> DataFrame:
    t = sale_time(clock)
    return valid.select(
        "partition",
        "offset",
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        F.col("total_amount").alias("total_sales"),
    )


def stamp_processing_date(valid: DataFrame) -> DataFrame:
    """Attach the processing clock: the message time, stamped once, so a
    re-read message keeps its stamp."""
    return valid.select(
        "partition",
        "offset",
        F.col("message_time").alias("ingest_time"),
        F.to_date("message_time").alias("ingest_date"),
    )


def category_totals(valid: DataFrame) -> DataFrame:
    sales = once_per_message(project_category_sale(valid))
    return sales.groupBy("category").agg(money_sum("total_sales").alias("total_sales"))


def sales_per_category_daily(valid: DataFrame, clock: str = EVENT) -> DataFrame:
    sales = once_per_message(project_category_sale(valid, clock))
    return sales.groupBy("transaction_date", "category").agg(money_sum("total_sales").alias("total_sales"))


def cumulate_by_category(daily: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Turn per-day category sums into the total up to the end of each day.

    ``daily`` holds one row per (day, category); it grows with days times
    categories, not with messages, so the per-category window stays small.
    """
    w = Window.partitionBy("category").orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(date_col, "category", money_sum("total_sales", over=w).alias("total_sales"))


def sales_per_category(valid: DataFrame, clock: str = EVENT, cumulative: bool = True) -> DataFrame:
    """Per sale day and category, the category's sales up to the end of that
    day (``cumulative=True``, the stored form) or that day's own sales."""
    sales = once_per_message(project_category_sale(valid, clock))
    daily = sales.groupBy("transaction_date", "category").agg(add_up(parts("total_sales")).alias("_day"))
    if not cumulative:
        return daily.select("transaction_date", "category", as_double("_day").alias("total_sales"))
    w = Window.partitionBy("category").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select("transaction_date", "category", as_double(add_up("_day", over=w)).alias("total_sales"))


def day_totals_from_daily(daily: DataFrame) -> DataFrame:
    """sales_per_day from the per (day, category) table: a sale's day fixes
    its row, so summing the categories of a day is exact."""
    return daily.groupBy("transaction_date").agg(money_sum("total_sales").alias("total_sales"))


def month_totals_from_daily(daily: DataFrame) -> DataFrame:
    """sales_per_month from the per (day, category) table."""
    return daily.groupBy(
        F.month("transaction_date").alias("month"), F.year("transaction_date").alias("year")
    ).agg(money_sum("total_sales").alias("total_sales"))


def sales_per_day(valid: DataFrame, clock: str = EVENT) -> DataFrame:
    sales = once_per_message(project_day_sale(valid, clock))
    return sales.groupBy("transaction_date").agg(money_sum("total_sales").alias("total_sales"))


def sales_per_month(valid: DataFrame, clock: str = EVENT) -> DataFrame:
    sales = once_per_message(project_month_sale(valid, clock))
    return sales.groupBy("month", "year").agg(money_sum("total_sales").alias("total_sales"))


def sales_per_day_ingest_clock(valid: DataFrame) -> DataFrame:
    return sales_per_day(valid, INGEST).withColumnRenamed("transaction_date", "ingest_date")


def sales_per_category_ingest_clock(valid: DataFrame) -> DataFrame:
    return sales_per_category(valid, INGEST).withColumnRenamed("transaction_date", "ingest_date")


def late_data_totals(valid: DataFrame) -> DataFrame:
    """Daily sales with the share that arrived after the sale day had ended.
    Nothing is dropped for lateness."""
    rows = once_per_message(
        valid.select(
            "partition",
            "offset",
            F.to_date(sale_time()).alias("transaction_date"),
            (F.to_date("message_time") > F.to_date(sale_time())).alias("late"),
            "total_amount",
        )
    )
    late = F.col("late")
    return rows.groupBy("transaction_date").agg(
        money_sum("total_amount").alias("total_sales"),
        F.coalesce(money_sum(F.when(late, F.col("total_amount"))), F.lit(0.0)).alias("late_sales"),
        F.count(F.when(late, 1)).alias("late_messages"),
    )


def running_money(valid: DataFrame, block: str = "hour") -> DataFrame:
    """After each message in arrival order (message time, partition, offset),
    its category's new total as ``cents`` and ``huge``.

    Computed per time block and stitched with block prefix sums, so a
    dominant category does not end up in one task.
    """
    rows = once_per_message(
        valid.select("partition", "offset", "message_time", F.col("product_category").alias("category"), "total_amount")
    )
    return running_sum(
        rows,
        keys=["category"],
        order=["message_time", "partition", "offset"],
        sums={"cents": parts("total_amount")["cents"], "huge": parts("total_amount")["huge"]},
        block_micros=MICROS[block],
    )


def running_totals(valid: DataFrame, block: str = "hour") -> DataFrame:
    """The changelog of the category sums: after each message, its category's new total."""
    total = as_double(F.struct("cents", "huge")).alias("total_sales")
    return running_money(valid, block).select("partition", "offset", "category", total)


def distinct_sales_per_day(latest: DataFrame) -> DataFrame:
    """Daily sales counting each transaction once, by its latest version.
    ``latest`` carries message_time for ids without a transaction date."""
    return (
        latest.select(F.to_date(sale_time()).alias("transaction_date"), "total_amount")
        .groupBy("transaction_date")
        .agg(F.count("*").alias("transactions"), money_sum("total_amount").alias("total_sales"))
    )


# Reference SQL (DuckDB) of the sales queries, over the decoder's SQL.
_SALE_DAY = "CAST(coalesce(transaction_date, message_time) AS DATE)"
_CENTS = "CAST(total_amount AS DECIMAL(20,2))"

STAMP_PROCESSING_DATE_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", message_time AS ingest_time, CAST(message_time AS DATE) AS ingest_date FROM valid
"""

PROJECT_CATEGORY_SALE_SQL = DECODED_MESSAGES_SQL + f"""
SELECT "partition", "offset", {_SALE_DAY} AS transaction_date, product_category AS category,
  total_amount AS total_sales
FROM valid
"""

PROJECT_DAY_SALE_SQL = DECODED_MESSAGES_SQL + f"""
SELECT "partition", "offset", {_SALE_DAY} AS transaction_date, total_amount AS total_sales FROM valid
"""

PROJECT_MONTH_SALE_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset",
  CAST(month(coalesce(transaction_date, message_time)) AS INTEGER) AS month,
  CAST(year(coalesce(transaction_date, message_time)) AS INTEGER) AS year,
  total_amount AS total_sales
FROM valid
"""

CATEGORY_TOTALS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT product_category AS category, CAST(sum({_CENTS}) AS DOUBLE) AS total_sales FROM valid GROUP BY 1
"""

SALES_PER_CATEGORY_DAILY_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {_SALE_DAY} AS transaction_date, product_category AS category,
  CAST(sum({_CENTS}) AS DOUBLE) AS total_sales
FROM valid GROUP BY 1, 2
"""

SALES_PER_CATEGORY_SQL = DECODED_MESSAGES_SQL + f"""
SELECT transaction_date, category,
  CAST(sum(s) OVER (PARTITION BY category ORDER BY transaction_date) AS DOUBLE) AS total_sales
FROM (SELECT {_SALE_DAY} AS transaction_date, product_category AS category, sum({_CENTS}) AS s
      FROM valid GROUP BY 1, 2) daily
"""

SALES_PER_CATEGORY_INGEST_CLOCK_SQL = DECODED_MESSAGES_SQL + f"""
SELECT ingest_date, category,
  CAST(sum(s) OVER (PARTITION BY category ORDER BY ingest_date) AS DOUBLE) AS total_sales
FROM (SELECT CAST(message_time AS DATE) AS ingest_date, product_category AS category, sum({_CENTS}) AS s
      FROM valid GROUP BY 1, 2) daily
"""

SALES_PER_DAY_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {_SALE_DAY} AS transaction_date, CAST(sum({_CENTS}) AS DOUBLE) AS total_sales FROM valid GROUP BY 1
"""

SALES_PER_DAY_INGEST_CLOCK_SQL = DECODED_MESSAGES_SQL + f"""
SELECT CAST(message_time AS DATE) AS ingest_date, CAST(sum({_CENTS}) AS DOUBLE) AS total_sales
FROM valid GROUP BY 1
"""

SALES_PER_MONTH_SQL = DECODED_MESSAGES_SQL + f"""
SELECT CAST(month(coalesce(transaction_date, message_time)) AS INTEGER) AS month,
  CAST(year(coalesce(transaction_date, message_time)) AS INTEGER) AS year,
  CAST(sum({_CENTS}) AS DOUBLE) AS total_sales
FROM valid GROUP BY 1, 2
"""

RUNNING_TOTALS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT "partition", "offset", product_category AS category,
  CAST(sum({_CENTS}) OVER (PARTITION BY product_category ORDER BY message_time, "partition", "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS total_sales
FROM valid
"""

LATE_DATA_TOTALS_SQL = DECODED_MESSAGES_SQL + f"""
SELECT transaction_date,
  CAST(sum(c) AS DOUBLE) AS total_sales,
  CAST(coalesce(sum(c) FILTER (WHERE late), 0) AS DOUBLE) AS late_sales,
  count(*) FILTER (WHERE late) AS late_messages
FROM (SELECT {_SALE_DAY} AS transaction_date, {_CENTS} AS c,
        CAST(message_time AS DATE) > {_SALE_DAY} AS late FROM valid) v
GROUP BY 1
"""

DISTINCT_SALES_PER_DAY_SQL = DECODED_MESSAGES_SQL + f"""
SELECT {_SALE_DAY} AS transaction_date, count(*) AS transactions, CAST(sum({_CENTS}) AS DOUBLE) AS total_sales
FROM latest GROUP BY 1
"""
