"""Grammar compression of id sequences by recursive pairing (Re-Pair).

Pairs of neighbouring ids that occur often become new symbols, again and again
on the shortened sequence. Each new symbol is a rule of two older ones. With
the length every symbol expands to, any part of a document can be decoded
without the rest. No rule crosses the end of a document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Cells in which pairs are counted, as a power of two.
CELL_BITS = 18


@dataclass
class Grammar:
    """``first``: the smallest rule's symbol, smaller ones are ids; ``rules``:
    the two symbols of each rule; ``lengths``: how many ids each rule expands
    to; ``symbols``: the compressed sequence; ``ends``: where in ``symbols``
    each document ends."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    ends: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each of ``symbols`` expands to."""
        deep = symbols >= self.first
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[deep] = self.lengths[symbols[deep] - self.first]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        while True:
            deep = symbols >= self.first
            if not deep.any():
                return symbols
            width = 1 + deep
            at = (np.cumsum(width) - width)[deep]
            pairs = self.rules[symbols[deep] - self.first]
            symbols = np.repeat(symbols, width)
            symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]

    def document(self, number: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids ``start`` to ``stop`` of one document, expanding only the
        symbols that hold them."""
        symbols = self.symbols[self.ends[number - 1] if number else 0 : self.ends[number]]
        after = np.cumsum(self.sizes(symbols))
        total = int(after[-1]) if len(after) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return symbols[:0]
        lo, hi = np.searchsorted(after, start, "right"), np.searchsorted(after, stop, "left") + 1
        skipped = int(after[lo - 1]) if lo else 0
        return self.expand(symbols[lo:hi])[start - skipped : stop - skipped]


def _frequent(symbols: np.ndarray, inside: np.ndarray, least: int, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of pairs that occur at least ``least`` times, the number of each
    place's pair, and how often each pair occurs. Pairs are counted in hashed
    cells. Of pairs that share a cell one is taken; ``turn`` changes the hash,
    so the others get their turn."""
    left, right = symbols[:-1], symbols[1:]
    cells = (left * np.uint32(2654435761 + 2 * turn) ^ right * np.uint32(2246822519)) >> np.uint32(32 - CELL_BITS)
    cells = cells.astype(np.intp)
    busy = np.bincount(cells, minlength=1 << CELL_BITS) >= least
    places = np.flatnonzero(busy.take(cells) & inside)
    cells, pairs = cells.take(places), left.take(places) | right.take(places).astype(np.uint64) << np.uint64(32)
    owner = np.zeros(1 << CELL_BITS, dtype=np.uint64)
    owner[cells] = pairs
    same = owner.take(cells) == pairs
    places, cells = places[same], cells[same]
    often = np.bincount(cells, minlength=1 << CELL_BITS)
    enough = often >= least
    kept = enough.take(cells)
    return places[kept], (np.cumsum(enough) - 1).take(cells[kept]), often[enough]


def _apart(places: np.ndarray, pair: np.ndarray, often: np.ndarray) -> np.ndarray:
    """Which places to replace so that no two overlap: of neighbouring pairs
    the more frequent, and every second one in a run of one repeated id."""
    rank = often[pair] * (len(often) + 1) + pair
    touching = np.diff(places) == 1
    same = touching & (np.diff(pair) == 0)
    starts = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(places)), 0))
    taken = (np.arange(len(places)) - starts) % 2 == 0
    taken[1:] &= ~(touching & (rank[1:] < rank[:-1]))
    taken[:-1] &= ~(touching & (rank[:-1] < rank[1:]))
    return taken


def pair_up(ids: np.ndarray, ends: np.ndarray, first: int, least: int = 16) -> Grammar:
    """The grammar of ``ids`` (all below ``first``), documents of which end at
    ``ends``. Pairs become rules as long as they occur ``least`` times; the
    most frequent come first."""
    symbols, ends = ids.astype(np.uint32), ends.astype(np.int64)
    rules, made, turn = [], 0, 0
    bar = max(least, len(symbols) // 1024)
    while True:
        inside = np.ones(max(len(symbols) - 1, 0), dtype=bool)
        inside[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
        places, pair, often = _frequent(symbols, inside, bar, turn) if inside.any() else (ends[:0],) * 3
        taken = _apart(places, pair, often)
        kept = np.bincount(pair[taken], minlength=len(often)) >= min(bar, least)
        taken &= kept[pair]
        if taken.any():
            at, number = places[taken], np.cumsum(kept) - 1
            rules.append(np.column_stack([symbols[_one_each(at, pair[taken], kept) + i] for i in (0, 1)]))
            symbols[at] = first + made + number[pair[taken]]
            made += int(kept.sum())
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            ends = np.r_[0, np.cumsum(stays)][ends]
            symbols = symbols[stays]
        if bar == least and taken.sum() * 30 < len(symbols):
            break
        bar, turn = max(least, bar // 16), turn + 1
    table = np.concatenate(rules) if rules else np.empty((0, 2), dtype=np.uint32)
    lengths = np.ones(first + made, dtype=np.int64)
    done = first
    for some in rules:
        lengths[done : done + len(some)] = lengths[some].sum(axis=1)
        done += len(some)
    return Grammar(first, table, lengths[first:], symbols, ends)


def _one_each(at: np.ndarray, pair: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """One place of each kept pair, in the order of the pairs."""
    where = np.zeros(len(kept), dtype=np.int64)
    where[pair] = at
    return where[kept]
