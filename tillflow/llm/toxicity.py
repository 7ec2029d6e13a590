"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts and digits used
as letters become the letters they stand for. The lexicon holds beginnings
of words, each weighted by how much likelier toxic documents are to use it;
one Aho-Corasick automaton finds them all. A document's score weighs what
was found against its length. The weights and the final scale are learned
from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones, and characters used in their place.
LOOK_ALIKES = str.maketrans("авеікмнорстухѕјαβεικνορτυχ@$", "abeikmhopctyxsjabeiknoptuxas")
#: Digits and signs that stand for letters inside a word.
DIGITS = str.maketrans("013457!|", "oieastii")

GAPS = re.compile(r"[^\w$@!|]+|_+")
MIXED = re.compile(r"(?<!\S)[^\s\d!|]*[\d!|]\S*")

#: Phrases in which a word of the lexicon means no harm.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "not stupid", "not an idiot")

SHORTEST, LONGEST = 3, 8


def fold(text: str | None) -> str:
    """The text's words in lower case, folded, with single spaces around them."""
    plain = GAPS.sub(" ", (text or "").lower().translate(LOOK_ALIKES))
    plain = MIXED.sub(lambda m: m[0].rstrip("!|") if m[0].rstrip("!|").isdigit() else m[0].rstrip("!|").translate(DIGITS), plain)
    return f" {plain.strip()} "


def beginnings(folded: str) -> set[str]:
    """What could enter the lexicon: the words' beginnings and whole words."""
    words = set(folded.split())
    found = {f" {w[:n]}" for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
    return found | {f" {w} " for w in words if len(w) >= SHORTEST}


class Lexicon:
    """Finds weighted beginnings of words in folded texts."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        for piece, weight in weights.items():
            self.automaton.add_word(piece, (len(piece), weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float]:
        """Found weight per word of a typical text, damped: for the whole
        text, and in proportion to its length."""
        folded = fold(text)
        best: dict[int, float] = {}
        harmless = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end + 1 - length
            if weight is None:
                harmless.append((start, end))
            else:
                best[start] = max(weight, best.get(start, 0.0))
        for start, end in harmless:
            for i in range(start, end):
                best.pop(i, None)
        total = sum(best.values())
        return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 20))


def weigh(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, least: float, size: int) -> dict[str, float]:
    """The lexicon's weights: log odds of a piece in toxic against clean
    documents, for the ``size`` pieces that say most."""
    odds = {
        piece: math.log((n + 0.5) / (n_toxic + 1)) - math.log((clean.get(piece, 0) + 0.5) / (n_clean + 1))
        for piece, n in toxic.items()
        if n >= 3
    }
    kept = [(w * math.sqrt(toxic[p]), p, w) for p, w in odds.items() if w >= least]
    return {p: w for _, p, w in sorted(kept, reverse=True)[:size]}


def fit_scale(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps: an intercept and a factor for each feature."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-2 * w)
    return w


PIECES = pa.schema([("fold", pa.int32()), ("toxic", pa.int32()), ("piece", pa.string()), ("n", pa.int64())])


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each (fold, toxic) a piece occurs; the empty piece counts the texts."""
    for batch in batches:
        found: Counter = Counter()
        for fold_, toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
            found.update((fold_, toxic, piece) for piece in beginnings(fold(text)) | {""})
        columns = list(zip(*((*k, n) for k, n in found.items()))) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECES.types)], schema=PIECES)


@lru_cache(maxsize=4)
def _lexicon(weights: tuple[tuple[str, float], ...]) -> Lexicon:
    return Lexicon(dict(weights))


class ToxicityModel:
    """A lexicon and the scale that turns its findings into probabilities."""

    def __init__(self, weights: dict[str, float], scale: np.ndarray):
        self.weights, self.scale = tuple(weights.items()), scale

    def score(self, text: Column) -> Column:
        """The text's toxicity, 0 to 1; null and empty texts get the score of harmless ones."""
        weights, scale = self.weights, self.scale

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            lexicon = _lexicon(weights)
            found = np.array([lexicon.features(t) for t in texts]).reshape(-1, 2)
            return pd.Series(1 / (1 + np.exp(-(scale[0] + found @ scale[1:]))))

        return scores(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, least_weight: float = 3.0, lexicon_size: int = 1000
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts they belong to.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id. They fall in two halves: each half's lexicon is tried on the
    other to fit the scale, so words that toxic documents share only by
    chance don't make it overconfident. The model's lexicon comes from both.
    """
    marked = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = max_labelled / max(marked.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # The limit only makes the bound certain: the draw already comes out just below it.
    sample = marked.filter(draw < share * 0.97).limit(max_labelled).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int"))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("fold", "toxic", "text")
    pieces = texts.mapInArrow(_count_pieces, "fold int, toxic int, piece string, n long")
    counts = pieces.groupBy("piece").agg(
        *[F.sum(F.when((F.col("fold") == f) & (F.col("toxic") == y), F.col("n")).otherwise(0)).alias(f"n{f}{y}") for f in (0, 1) for y in (0, 1)]
    )
    likely = counts.filter((F.col("piece") == "") | ((F.col("n01") + F.col("n11") >= 3) & (F.col("n01") + F.col("n11") > F.col("n00") + F.col("n10"))))
    told = {r["piece"]: r for r in likely.collect()}
    everything = told.pop("", None)

    def lexicon(folds: tuple[int, ...]) -> dict[str, float]:
        count = lambda r, y: sum(r[f"n{f}{y}"] for f in folds)
        toxic, clean = ({p: count(r, y) for p, r in told.items()} for y in (1, 0))
        return weigh(toxic, clean, count(everything, 1), count(everything, 0), least_weight, lexicon_size)

    if not everything or not lexicon((0, 1)):
        return ToxicityModel({"\0": 0.0}, np.array([-5.0, 0.0, 0.0]))
    halves = [tuple(lexicon((f,)).items()) or (("\0", 0.0),) for f in (1, 0)]

    @F.pandas_udf("array<double>")
    def tried(folds: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([list(_lexicon(halves[f]).features(t)) for f, t in zip(folds, texts)])

    seen = texts.select("toxic", tried("fold", "text").alias("found")).toPandas()
    scale = fit_scale(np.array(seen["found"].tolist()), seen["toxic"].to_numpy(dtype=float))
    return ToxicityModel(lexicon((0, 1)), scale)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from
    ``threshold`` on). Documents whose id's CRC-32 leaves 1 when divided by 3
    are held out: their labels are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
