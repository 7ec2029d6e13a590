"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each set by the majority of its
shingles' hashes, so similar texts differ in few bits. Fingerprints are cut
into blocks: two that differ in at most ``max_distance`` bits agree on all
blocks but that many, so they meet under the value of some choice of equal
blocks. Each such meeting is verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.tables import saved

SEED = 42
#: Shingles hashed at a time, which bounds the memory a very long text takes.
CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, CHUNK):
        shingles = (b" ".join(words[i : i + shingle_words]) for i in range(start, min(n, start + CHUNK)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every document. A null text counts as empty."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_texts(F.col(text).cast("binary")).alias("fingerprint"))


def _forest(values: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all of ``values`` that lie within reach of each
    other, one fewer than there are values in each connected set."""
    left = values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count((left ^ x).view(np.uint64)) <= max_distance
            if near.any():
                yield x, left[near]
                reached.extend(left[near])
                left = left[~near]


def _link_blocks(max_distance: int):
    """Reads rows sorted by (key, part) and links the fingerprints of each group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), dtype=np.int64)

        def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(rows)]
            several = ends - starts > 1
            a, b = [], []
            for s, e in zip(starts[several], ends[several]):
                for x, found in _forest(rows[s:e, 2], max_distance):
                    a.append(np.full(len(found), x))
                    b.append(found)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
            if not len(rows):
                continue
            last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))
            rest = rows[last:]
            if last:
                yield from linked(rows[:last])
        if len(rest):
            yield from linked(rest)

    return link


def fingerprint_links(distinct: DataFrame, max_distance: int, blocks: int = 7, group_limit: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all ``distinct`` fingerprints at most
    ``max_distance`` bits apart, directly or through others such.

    A group that agrees on the same blocks holds few fingerprints as a rule.
    A larger one than ``group_limit`` is cut in parts, and every two parts
    meet in a task of their own, so no task holds more than two parts.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(sum(equal)))))
        for i, equal in enumerate(combinations(masks, blocks - max_distance))
    ]
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").count().filter(F.col("count") > group_limit)
    crowded = sizes.select(F.col("key").alias("_key"), F.ceil(F.col("count") / group_limit).alias("parts"))
    n = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), n)
    meetings = F.transform(F.sequence(F.lit(0).cast("bigint"), n - 1), lambda j: F.least(own, j) * n + F.greatest(own, j))
    dealt = keyed.join(crowded, F.col("key") == F.col("_key"), "left").select("key", F.explode(meetings).alias("part"), "fingerprint")
    grouped = dealt.repartition("key", "part").sortWithinPartitions("key", "part")
    return grouped.mapInArrow(_link_blocks(max_distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id among all documents that links of at
    most ``max_distance`` differing bits lead to, itself included.

    Documents without words, null ones too, share the fingerprint zero and
    are linked like any others. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprint-classes")
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    # Written first, so that Spark can split the root of a very large component.
    least = saved(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "fingerprint-roots")
    named = saved(rooted.join(least, "root").select("of", "component_id"), "fingerprint-components")
    return prints.join(named, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
