"""Benchmark passages inside documents, also slightly altered ones.

An item that occurs with at most k edits, cut in k + 1 pieces, has at least
one piece left whole. So exact pieces are searched first, all at once, and
the text around each one found is compared with the item by Myers'
bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAPS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words with single spaces between them and at both ends."""
    return f" {GAPS.sub(' ', (text or '').lower()).strip()} "


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and
    the end of the first part that has it."""
    m = len(pattern)
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, best = full, 0, m, (m, 0)
    for j, c in enumerate(text, 1):
        eq = at.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if score < best[0]:
            best = (score, j)
    return best


class PassageFinder:
    """Finds the items of one block of the benchmark in texts."""

    def __init__(self, items: list[tuple[int, str]], max_error_rate: float):
        self.items = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            body = plain(text)
            if len(body) < 3:
                continue
            errors = int(len(body) * max_error_rate)
            cuts = [round(i * len(body) / (errors + 1)) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(body[a:b], []).append((len(self.items), a))
            self.items.append((item_id, body, errors))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item_id, least distance) of each item in the text."""
        if not self.items:
            return []
        body, best, seen = plain(text), {}, set()
        for end, (length, places) in self.automaton.iter(body):
            for k, offset in places:
                item_id, item, errors = self.items[k]
                start = end + 1 - length - offset
                if best.get(k) == 0 or (k, start) in seen:
                    continue
                seen.add((k, start))
                if body.startswith(item, max(0, start)):
                    best[k] = 0
                    continue
                distance, _ = best_match(item, body[max(0, start - errors) : start + len(item) + errors])
                if distance <= min(errors, best.get(k, errors)):
                    best[k] = distance
        return [(self.items[k][0], d) for k, d in best.items()]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of about ``block_chars`` characters."""
    items = benchmark.select("item_id", "text").filter("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // block_chars + 1
    for i in range(n):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, max_error_rate: float = 0.06, block_chars: int = 4_000_000
) -> DataFrame:
    """(doc_id, item_id, distance) for each benchmark item that a document
    holds with at most ``max_error_rate`` edits a character, letter case,
    punctuation and spacing aside.

    The benchmark is the query set: it is sent to the tasks in blocks of
    ``block_chars``, and each block is searched in all documents. Items
    without a word, null texts and empty tables match nothing.
    """
    found = None
    for items in _blocks(benchmark, block_chars):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(items, max_error_rate)
            for batch in batches:
                rows = [(d, i, e) for d, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for i, e in finder.find(t)]
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "distance"), r)) for r in rows], SCHEMA)

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, distance long")
        found = part if found is None else found.union(part)
    return found


SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64())])


def _free_of(items: list[tuple[int, str]], max_error_rate: float):
    """A column function: whether a text holds none of ``items``. Each task
    builds its finder once."""

    @F.pandas_udf("boolean")
    def free(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PassageFinder(items, max_error_rate)
        for texts in batches:
            yield pd.Series([not finder.find(t) for t in texts], dtype=bool)

    return free


def without_passages(
    docs: DataFrame, benchmark: DataFrame, max_error_rate: float = 0.06, block_chars: int = 4_000_000
) -> DataFrame:
    """``docs`` less those that hold a benchmark item, as ``find_passages``
    finds them; the others keep all their columns. No row is moved."""
    for items in _blocks(benchmark, block_chars):

        docs = docs.filter(_free_of(items, max_error_rate)(F.col("text")))
    return docs
