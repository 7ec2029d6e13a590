"""Hard negatives for contrastive training: rows of other labels that score
nearly as high for an anchor as its own label's best rows.

Every row's angles to a few reference directions are stored. By the triangle
inequality they bound the angle between an anchor and a row, so with both
norms they bound the score. Rows of one label that lie close together are
stored as one window with the bounds of all its rows, and only windows whose
bounds reach into the scores asked for are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import saved

#: Angles in radians by which bounds are widened: far above the rounding of arccos.
ROUNDING = 1e-6
WINDOW_SCHEMA = "label long, ids array<long>, vectors array<long>, near array<double>, far array<double>, shortest double, longest double"
FOUND_SCHEMA = "anchor_id long, positive_id long, found_id long, score long"


def whole_numbers(embeddings: pa.Array, dims: int, scale: int) -> np.ndarray:
    """The rows' components times ``scale``, rounded down; missing ones are 0."""
    sizes = np.diff(embeddings.offsets.to_numpy())
    out = np.zeros((len(embeddings), dims))
    out[np.arange(dims) < sizes[:, None]] = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each row to each of the unit ``directions``; 0 for a zero row."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(norms > 0, np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1e-300), -1, 1)), 0)


def reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of ``sample`` that point as far apart as possible."""
    units = sample[np.any(sample, axis=1)]
    units = units / np.linalg.norm(units, axis=1, keepdims=True)
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    closest = units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def score_windows(rows: DataFrame, directions: np.ndarray, scale: int, window_rows: int) -> DataFrame:
    """``rows`` (vec_id, label, embedding) in windows of at most ``window_rows``
    rows of one label that lie near the same direction at a similar angle."""
    dims = directions.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = angles(whole_numbers(batch.column(2), dims, scale), directions)
            nearest = pa.array(np.argmin(apart, axis=1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, nearest, pa.array(apart.min(axis=1))], ["vec_id", "label", "embedding", "nearest", "angle"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, nearest = (batch.column(i).to_numpy() for i in (0, 1, 3))
            vectors = whole_numbers(batch.column(2), dims, scale)
            apart, norms = angles(vectors, directions), np.linalg.norm(vectors, axis=1)
            cuts = np.flatnonzero((np.diff(labels) != 0) | (np.diff(nearest) != 0)) + 1
            edges = [i for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(ids)]) for i in range(lo, hi, window_rows)]
            found = [
                {
                    "label": labels[lo], "ids": ids[lo:hi], "vectors": vectors[lo:hi].astype(np.int64).ravel(),
                    "near": apart[lo:hi].min(axis=0), "far": apart[lo:hi].max(axis=0),
                    "shortest": norms[lo:hi].min(), "longest": norms[lo:hi].max(),
                }
                for lo, hi in zip(edges, [*edges[1:], len(ids)])
            ]
            if found:
                yield pa.RecordBatch.from_pylist(found)

    order = ["label", "nearest", "angle", "vec_id"]
    placed = rows.mapInArrow(place, "vec_id long, label long, embedding array<double>, nearest int, angle double")
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, WINDOW_SCHEMA)


def score_bounds(apart: np.ndarray, norms: np.ndarray, window: dict) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that any row of ``window`` can have for
    each anchor, given the anchors' angles to the directions and their norms."""
    near, far = window["near"], window["far"]
    least = np.maximum(near - apart, apart - far).max(axis=1)
    most = np.minimum(apart + far, 2 * np.pi - apart - near).min(axis=1)
    high, low = np.cos(np.maximum(least - ROUNDING, 0)), np.cos(np.minimum(most + ROUNDING, np.pi))
    short, long = window["shortest"], window["longest"]
    slack = 1 + 1e-9 * norms * long
    return norms * low * np.where(low > 0, short, long) - slack, norms * high * np.where(high > 0, long, short) + slack


def best(group: np.ndarray, score: np.ndarray, found: np.ndarray, keep: int) -> np.ndarray:
    """Places of the first ``keep`` rows of each group: higher scores first, then smaller ids."""
    order = np.lexsort((found, -score, group))
    group = group[order]
    starts = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], np.arange(len(group)), 0))
    return order[np.arange(len(group)) - starts < keep]


def _search(asked: dict[str, np.ndarray], own_label: bool, keep: int) -> Callable:
    """Finds, in the windows it reads, the ``keep`` best rows of each question:
    an anchor (its place in ``anchor``) and the scores from ``low`` to ``high``
    that count. ``own_label`` tells whether rows of the anchor's label or of
    all others count."""
    anchor, low, high = asked["anchor"], asked["low"], asked["high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = low.copy()
        held = [np.empty((3, 0), dtype=np.int64)]

        def settle() -> np.ndarray:
            rows = np.concatenate(held, axis=1)
            rows = rows[:, best(rows[0], rows[1], rows[2], keep)] if rows.size else rows
            full, count = np.unique(rows[0], return_counts=True)
            last = np.cumsum(count) - 1
            full, last = full[count == keep], last[count == keep]
            bar[full] = np.maximum(bar[full], rows[1, last])
            held[:] = [rows]
            return rows

        for batch in batches:
            for window in batch.to_pylist():
                ids = np.array(window["ids"])
                least, most = score_bounds(asked["angles"], asked["norms"], window)
                open_ = (most[anchor] >= bar) & (least[anchor] <= high) & ((asked["labels"] == window["label"]) == own_label)[anchor]
                questions = np.flatnonzero(open_)
                if not len(questions):
                    continue
                vectors = np.array(window["vectors"], dtype=np.float64).reshape(len(ids), -1)
                chosen, back = np.unique(anchor[questions], return_inverse=True)
                scores = (asked["vectors"][chosen] @ vectors.T).astype(np.int64)[back]
                fits = (scores >= bar[questions, None]) & (scores <= high[questions, None]) & (ids != asked["ids"][anchor[questions], None])
                q, row = np.nonzero(fits)
                held.append(np.stack([questions[q], scores[q, row], ids[row]]))
                if sum(part.shape[1] for part in held) > 4 * keep * len(anchor):
                    settle()
        question, score, found = settle()
        columns = [asked["ids"][anchor[question]], asked["positive"][question], found, score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "found_id", "score"])

    return search


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` rows of each anchor and positive over all tasks."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    directions: int = 16,
    sample_rows: int = 2_000,
    anchors_at_once: int = 4_096,
    window_rows: int = 128,
) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (vec_id, label, embedding).

    A score is the inner product of two rows' components times ``scale``,
    rounded down. An anchor's ``positives`` best other rows of its label are
    its positives; for each, the ``negatives`` best rows of other labels that
    score between the percentages in ``band`` of the positive's score are
    returned: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Equal scores go by the smaller vec_id.

    Rows with a null label, vec_id or vector or with a component that is null
    or not finite take no part; a shorter vector counts as ending in zeros.
    Scores are exact below 2**53. Rows that share a vec_id are never each
    other's positives. An empty table gives an empty result.

    All anchors meet all rows, ``anchors_at_once`` of them in one pass. The
    reference directions come from ``sample_rows`` rows; they decide how much
    is skipped, not what is found.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("_anchor"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    plain = rows.select("vec_id", "label", "embedding")
    dims = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    as_array = lambda found: whole_numbers(pa.array([r["embedding"] for r in found], pa.list_(pa.float64())), dims, scale)
    references = reference_directions(as_array(plain.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()), directions)
    windows = saved(score_windows(plain, references, scale, window_rows), "score-windows")

    parts = [spark.createDataFrame([], FOUND_SCHEMA + ", rank int, positive_score long")]
    for some in batched(rows.filter("_anchor").select("vec_id", "label", "embedding").toLocalIterator(), anchors_at_once):
        vectors = as_array(some)
        ids = np.array([r["vec_id"] for r in some])
        anchors = {
            "ids": ids, "labels": np.array([r["label"] for r in some]), "vectors": vectors,
            "norms": np.linalg.norm(vectors, axis=1), "angles": angles(vectors, references),
        }
        every = np.arange(len(ids))
        wide = np.full(len(ids), 2**62)
        asked = anchors | {"anchor": every, "positive": ids, "low": -wide, "high": wide}
        top = _ranked(windows.mapInArrow(_search(asked, True, positives), FOUND_SCHEMA), positives)
        found = top.select("anchor_id", "found_id", "score").collect()
        if not found:
            continue
        place = dict(zip(ids.tolist(), every.tolist()))
        score = np.array([r["score"] for r in found])
        asked = anchors | {
            "anchor": np.array([place[r["anchor_id"]] for r in found]), "positive": np.array([r["found_id"] for r in found]),
            "low": -(-band[0] * score // 100), "high": band[1] * score // 100,
        }
        top = _ranked(windows.mapInArrow(_search(asked, False, negatives), FOUND_SCHEMA), negatives)
        scores = spark.createDataFrame([tuple(r) for r in found], "anchor_id long, positive_id long, positive_score long")
        parts.append(saved(top.join(scores, ["anchor_id", "positive_id"]), "hard-negatives"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
