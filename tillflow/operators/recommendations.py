"""Products often bought by the same customers.

Products are numbered in blocks, and the common buyers of two blocks are
counted together, as a product of two matrices. A customer who buys a large
part of the catalogue, such as a shared till account, then gives one row for
each two blocks, not for each two products. Of each two blocks only the
closest products are passed on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.decode import DECODED_MESSAGES_SQL

PARTS = 32
SHARES = 16
BLOCK = 500


def products_bought(latest: DataFrame) -> DataFrame:
    """Each customer's successfully paid products, once."""
    paid = latest.where("payment_status = 'success' AND customer_id IS NOT NULL AND product_id IS NOT NULL")
    return paid.select("customer_id", "product_id").distinct()


def _numbered(bought: DataFrame) -> DataFrame:
    """Each product with its count of buyers and a number. Those with numbers
    from one multiple of ``BLOCK`` to the next are a block, in order of their ids."""
    share = F.pmod(F.xxhash64("product_id"), F.lit(SHARES))
    place = F.row_number().over(Window.partitionBy("share").orderBy("product_id")) - 1
    products = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).withColumn("share", share).withColumn("place", place)
    number = (F.floor(F.col("place") / BLOCK) * SHARES + F.col("share")) * BLOCK + F.col("place") % BLOCK
    return products.select("product_id", "buyers", number.alias("number"))


def _block_pairs(bought: DataFrame, products: DataFrame, wide_basket: int) -> DataFrame:
    """Per customer and two blocks it bought from, what it bought of each: the
    products' places in the block, with their counts of buyers."""
    block, place = F.floor(F.col("number") / BLOCK), F.col("number") % BLOCK
    placed = bought.join(products, "product_id").select("customer_id", block.alias("block"), (F.col("buyers") * BLOCK + place).alias("item"))
    lists = placed.groupBy("customer_id", "block").agg(F.collect_list("item").alias("items"))
    basket = F.sum(F.size("items")).over(Window.partitionBy("customer_id"))
    lists = lists.withColumn("basket", basket).where("basket > 1")
    # The blocks of a wide basket are met in parts.
    parts = F.when(F.col("basket") > wide_basket, PARTS).otherwise(1)
    left = lists.withColumn("part", (F.col("block") % parts).cast("int")).drop("basket")
    right = lists.select(
        "customer_id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("block").alias("other_block"), F.col("items").alias("other_items")
    )
    return left.join(right, ["customer_id", "part"]).where("block <= other_block").drop("customer_id", "part")


def _best(common: np.ndarray, buyers: np.ndarray, other_buyers: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` columns closest to each row, and their common buyers."""
    row, column = np.nonzero(common)
    n = common[row, column]
    similarity = n / (buyers[row] + other_buyers[column] - n)
    order = np.lexsort((column, -similarity, row))
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    order = order[rank < k]
    return row[order], column[order], n[order]


def _compare_blocks(k: int, size: int) -> Callable:
    def bought(lists: pa.ListArray, buyers: np.ndarray) -> np.ndarray:
        """Customers by products, 1 where bought; notes the products' buyers."""
        count, place = np.divmod(lists.flatten().to_numpy(), size)
        buyers[place] = count
        out = np.zeros((len(lists), size), "float32")
        out[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), place] = 1
        return out

    def compare(blocks: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, other = (b.as_py() for b in blocks)
        common, buyers = np.zeros((size, size)), np.zeros((2, size))
        for batch in batches:
            common += bought(batch["items"], buyers[0]).T @ bought(batch["other_items"], buyers[1])
        if block == other:
            np.fill_diagonal(common, 0)
        found = [(block, other, *_best(common, *buyers, k))]
        if block != other:
            found.append((other, block, *_best(common.T, *buyers[::-1], k)))
        for a, b, row, column, n in found:
            yield pa.RecordBatch.from_arrays([pa.array(a * size + row), pa.array(b * size + column), pa.array(n.astype("int64"))], ["number", "other", "common"])

    return compare


def recommend_products(bought: DataFrame, k: int = 10, wide_basket: int = 1_000) -> DataFrame:
    """For each product, the ``k`` others whose buyers overlap most with its own.

    ``bought`` holds each customer_id and product_id once. Every customer
    counts; those with over ``wide_basket`` products are spread over several
    tasks, which changes the work and not the result. Ties go to the smaller
    product id.
    """
    products = _numbered(bought)
    pairs = _block_pairs(bought, products, wide_basket)
    found = pairs.groupBy("block", "other_block").applyInArrow(_compare_blocks(k, BLOCK), "number long, other long, common long")
    other = products.select(F.col("product_id").alias("other_id"), F.col("buyers").alias("other_buyers"), F.col("number").alias("other"))
    similarity = F.col("common") / (F.col("buyers") + F.col("other_buyers") - F.col("common"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_id"))
    closest = found.join(products, "number").join(other, "other").withColumn("similarity", similarity).withColumn("rank", rank)
    return closest.where(F.col("rank") <= k).select(
        "product_id", "rank", F.col("other_id").alias("recommended_id"), F.col("common").alias("common_buyers"), "similarity"
    )


# Reference SQL (DuckDB), over the decoder's SQL.
PRODUCT_RECOMMENDATIONS_SQL = DECODED_MESSAGES_SQL + """
, bought AS (
  SELECT DISTINCT customer_id, product_id FROM latest
  WHERE payment_status = 'success' AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
common AS (
  SELECT a.product_id, b.product_id AS recommended_id, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
scored AS (
  SELECT c.*, common_buyers / (p.n + r.n - common_buyers) AS similarity
  FROM common c JOIN buyers p ON c.product_id = p.product_id JOIN buyers r ON c.recommended_id = r.product_id
)
SELECT product_id, CAST(row_number() OVER best AS INTEGER) AS rank, recommended_id, common_buyers, similarity
FROM scored WINDOW best AS (PARTITION BY product_id ORDER BY similarity DESC, recommended_id)
QUALIFY row_number() OVER best <= 10
"""
