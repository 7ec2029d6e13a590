"""As-of join and rows placed in order, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from tillflow.operators.asof import as_of
from tillflow.operators.prefix import place_in_order

START = dt.datetime(2024, 1, 1)


def test_as_of_takes_the_newest_fact_at_each_time(spark):
    draw = random.Random(3)
    at = lambda: START + dt.timedelta(minutes=draw.randrange(0, 3000, 15))
    rows = [(i, draw.choice(["a", "b", None]), draw.choice([at(), at(), None])) for i in range(300)]
    facts = [(draw.choice(["a", "b", "c", None]), at(), i, float(i)) for i in range(60)]
    got = as_of(
        spark.createDataFrame(rows, "id int, k string, t timestamp"), spark.createDataFrame(facts, "k string, since timestamp, no int, x double"),
        "k", "t", "since", ["x"], ["no"],
    )
    assert got.columns == ["id", "k", "t", "x"]
    want = []
    for i, k, t in rows:
        known = [f for f in facts if k and t and f[0] == k and f[1] <= t]
        want.append((i, k, t, max(known, key=lambda f: f[1:3])[3] if known else None))
    assert sorted(tuple(r) for r in got.collect()) == want


def test_place_in_order_numbers_each_key(spark, scratch):
    rows = [(None if i % 7 == 0 else "hot" if i % 3 else f"k{i % 5}", (i * 37) % 101) for i in range(101)]
    got = place_in_order(spark.createDataFrame(rows, "k string, x int"), "k", ["x"], f"{scratch}/placed").collect()
    for key in {k for k, _ in rows}:
        of_key = sorted((r["position"], r["x"], r["size"]) for r in got if r["k"] == key)
        values = sorted(x for k, x in rows if k == key)
        assert of_key == [(i, x, len(values)) for i, x in enumerate(values)]
    empty = place_in_order(spark.createDataFrame([], "k string, x int"), "k", ["x"], f"{scratch}/none")
    assert empty.collect() == []
