"""Recommended products against a plain count over made-up baskets."""

from __future__ import annotations

import random
import re

import pytest

from tillflow.operators import recommendations
from tillflow.operators.recommendations import products_bought, recommend_products


def plain(bought: set[tuple[str, str]], k: int) -> list[tuple]:
    buyers: dict[str, set[str]] = {}
    for customer, product in bought:
        buyers.setdefault(product, set()).add(customer)
    rows = []
    for p, mine in buyers.items():
        common = {q: len(mine & theirs) for q, theirs in buyers.items() if q != p and mine & theirs}
        share = {q: n / len(mine | buyers[q]) for q, n in common.items()}
        best = sorted(common, key=lambda q: (-share[q], q))[:k]
        rows += [(p, i + 1, q, common[q], share[q]) for i, q in enumerate(best)]
    return sorted(rows)


@pytest.mark.parametrize("wide_basket", [0, 4, 15, 1_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_every_customer_counts_however_wide_its_basket(spark, seed, wide_basket):
    draw = random.Random(seed)
    products = [f"p{i}" for i in range(60)] + ["", " p1", "P1", "é"]
    bought = {(f"c{i}", draw.choice(products)) for i in range(50) for _ in range(draw.randrange(1, 9))}
    bought |= {("till", p) for p in products} | {("shop", p) for p in products[::3]}
    rows = spark.createDataFrame(sorted(bought), "customer_id string, product_id string")
    got = recommend_products(rows, k=5, wide_basket=wide_basket).collect()
    assert sorted(map(tuple, got)) == plain(bought, 5)


def test_wide_baskets_are_compared_by_blocks_of_products(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "SHARES", 2)
    monkeypatch.setattr(recommendations, "BLOCK", 7)
    draw = random.Random(3)
    bought = {(f"c{i}", f"p{p}") for i in range(30) for p in draw.sample(range(70), draw.choice([1, 2, 5, 40]))}
    got = recommend_products(spark.createDataFrame(sorted(bought), "customer_id string, product_id string"), k=3)
    assert sorted(map(tuple, got.collect())) == plain(bought, 3)

    # No step gathers a row for each two products of a customer.
    exchanges = re.findall(r"Exchange hashpartitioning.*", got._jdf.queryExecution().toString())
    assert exchanges and not [x for x in exchanges if re.search(r"product_id#\d+, other_id#", x)]


def test_no_purchases(spark):
    latest = spark.createDataFrame(
        [("c", "p", "failed"), (None, "p", "success"), ("c", None, "success"), ("c", "p", None)],
        "customer_id string, product_id string, payment_status string",
    )
    assert recommend_products(products_bought(latest)).collect() == []
