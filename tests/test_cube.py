"""The sales cube against a plain count over made-up transactions."""

from __future__ import annotations

import random
import re
from itertools import product

from tillflow.operators import cube


def test_counts_each_customer_once_in_every_cell(spark, monkeypatch):
    monkeypatch.setattr(cube, "TASK_ROWS", 50)
    draw = random.Random(5)
    pick = lambda *values: draw.choice([None, "", *values])
    rows = [(None, pick("a", "A"), pick("EUR"), pick("cash"), pick("failed"), pick("c1", "c2", "c3"), draw.randrange(900) / 2) for _ in range(300)]
    sold = spark.createDataFrame(
        rows, "month date, category string, currency string, payment_method string, payment_status string, customer_id string, total_amount double"
    )
    cells: dict[tuple, list] = {}
    for *dimensions, customer, amount in rows:
        for kept in product([False, True], repeat=5):
            name = ",".join(d for d, k in zip(cube.DIMENSIONS, kept) if k)
            cells.setdefault((name, *[v if k else None for v, k in zip(dimensions, kept)]), []).append((customer, amount))
    expected = {(*cell, len(found), len({c for c, _ in found} - {None}), sum(a for _, a in found)) for cell, found in cells.items()}
    got = cube.sales_cube(sold)
    assert {tuple(r) for r in got.collect()} == {(*r[:-1], round(r[-1], 2)) for r in expected}

    # Rows per customer are not sent over the network once for each subset.
    exchanges = re.findall(r"Exchange hashpartitioning.*", got._jdf.queryExecution().toString())
    assert exchanges and not [x for x in exchanges if "customer_id" in x and re.search("_set|grouping_id", x)]
