"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tillflow.llm.hard_negatives import mine_hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, score int"


def plain(rows: list[tuple], positives: int, negatives: int) -> set[tuple]:
    usable = {i: (label, [math.floor(x * 256) for x in v]) for i, label, v, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    found = set()
    for a in (i for i in usable if i % 10 == 0):
        ranked = sorted((-score(a, b), b) for b in usable)
        for s, p in [(-s, b) for s, b in ranked if b != a and usable[b][0] == usable[a][0]][:positives]:
            fits = [(-n, b) for n, b in ranked if usable[b][0] != usable[a][0] and 30 * s <= -100 * n <= 90 * s]
            found.update((a, p, rank, b, s, n) for rank, (n, b) in enumerate(fits[:negatives], 1))
    return found


def test_equals_scoring_every_pair(spark):
    draw = random.Random(1)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, draw.randrange(4), [x / 3 + draw.gauss(0, 0.3) for x in centres[draw.randrange(4)]], 0) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2], 0) for i in range(60)]  # one vector very often, with ties
    rows += [(500, None, rows[1][2], 0), (510, 1, None, 0), (520, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (530, 1, [math.nan] * 6, 0)]
    rows += [(540, 2, [math.inf] * 6, 0), (550, 2, [0.0] * 6, 0), (560, 3, [0.5, 0.5], 0), (570, 9, rows[2][2], 0)]
    got = mine_hard_negatives(
        spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 10 == 0, positives=3, negatives=4,
        directions=5, sample_rows=50, anchors_at_once=17, window_rows=8,
    )
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 3, 4)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []
