"""Passages that repeat across documents, removed byte by byte.

Equal strings of ``length`` bytes are brought together without comparing all
pairs: each string belongs to the smallest hash of the shorter strings inside
it, so equal strings belong to equal hashes, and neighbouring strings mostly
share theirs. A document is cut in such runs of strings. Runs that are copied
as a whole are settled by their digest. Where different runs share a hash,
their strings are sorted together, one symbol per string and round, as the
Burrows-Wheeler transform of a collection is built. Where very many different
runs share one, each of their strings becomes a run of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import saved

#: Bytes of the shorter strings whose hashes decide where a string belongs.
SEED_BYTES = 32
#: Strings in one run at most, so that periodic texts make no endless run.
LONGEST_RUN = 128
#: Bytes of a text looked at in one piece.
PIECE = 1 << 22


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED_BYTES`` bytes from each place on."""
    n = len(data) - SEED_BYTES + 1
    eights = np.empty(len(data) - 7, dtype=np.uint64)
    for shift in range(8):
        part = data[shift : shift + (len(data) - shift) // 8 * 8].view(np.uint64)
        eights[shift::8] = part[: len(eights[shift::8])]
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(0, SEED_BYTES, 8):
        mixed = (mixed ^ eights[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, from block-wise running minima."""
    n = len(values) - width + 1
    padded = np.pad(values, (0, -len(values) % width), constant_values=np.uint64(2**64 - 1)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def runs_of(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first strings, numbers of strings, hashes they belong to, whether a
    run may hold a string twice) of a text's runs."""
    for begin in range(0, max(0, len(text) - length + 1), PIECE):
        data = np.frombuffer(text[begin : begin + PIECE + length - 1], dtype=np.uint8)
        seeds, width = _seed_hashes(data), length - SEED_BYTES + 1
        least = _window_least(seeds, width)
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        sizes = np.diff(np.r_[starts, len(least)])
        if sizes.max() > LONGEST_RUN:
            more = -(-sizes // LONGEST_RUN)
            nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
            starts = np.repeat(starts, more) + nth * LONGEST_RUN
            sizes = np.diff(np.r_[starts, len(least)])
        # A string that comes twice brings the run's smallest hash along twice.
        windows = np.lib.stride_tricks.sliding_window_view(seeds, width)
        ends = starts + sizes - 1
        first, last = starts + windows[starts].argmin(axis=1), ends + width - 1 - windows[ends, ::-1].argmin(axis=1)
        yield starts + begin, sizes, least[starts], first != last


RUNS = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n", pa.int32()), ("twice", pa.bool_())])


def _runs(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py() or b""
                for starts, sizes, keys, twice in runs_of(data, length):
                    ends = (starts + sizes + length - 1).tolist()
                    content = np.fromiter((xxhash.xxh3_64_intdigest(data[s:e]) for s, e in zip(starts.tolist(), ends)), np.uint64, len(starts))
                    columns = [keys.view(np.int64), content.view(np.int64), np.full(len(starts), doc_id), starts, sizes.astype(np.int32), twice]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=RUNS)

    return cut


def _merged(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def sorted_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """``starts`` in the order of the ``length`` bytes from each one on.

    Built from the last column to the first, as the Burrows-Wheeler transform
    of many texts is: each round puts one more symbol in front of every
    string. Its new place follows from that symbol and from the order of the
    round before, so a stable sort by one symbol does the step.
    """
    at = starts + length
    for _ in range(length):
        at = at - 1
        at = at[np.argsort(data[at], kind="stable")]
    return at


def later_copies(texts: list[bytes], firsts: list[tuple[int, int]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc_id, start) of each string of ``length`` bytes that occurs earlier
    in the collection; ``firsts`` says where in which document a text begins."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    at = sorted_strings(data, starts.astype(np.int32), length)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (strings[at[1:]] != strings[at[:-1]]).any(axis=1)
    row = np.searchsorted(starts, at)
    docs, begins = np.array(firsts, dtype=np.int64).reshape(-1, 2).T
    doc, start = docs[owner[row]], begins[owner[row]] + within[row]
    group = np.cumsum(fresh)
    order = np.lexsort((start, doc, group))
    later = order[1:][group[order[1:]] == group[order[:-1]]]
    return doc[later], start[later]


def _compare(length: int, batch_bytes: int = 128_000):
    """Reads runs with their bytes, sorted by key, and yields what to remove."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        found = np.column_stack(later_copies([r[3] for r in rows], [(r[1], r[2]) for r in rows], length))
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        fresh = np.r_[True, (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) > 1)][: len(found)]
        first = np.flatnonzero(fresh)
        last = np.r_[first[1:], len(found)] - 1 if len(first) else first
        return pa.RecordBatch.from_arrays(
            [pa.array(found[first, 0]), pa.array(found[first, 1]), pa.array(found[last, 1] + length)], ["doc_id", "start", "end"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, key = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held > batch_bytes and row[0] != key:
                    yield settle(rows)
                    rows, held = [], 0
                key = row[0]
                rows.append(row)
                held += len(row[3])
        if rows:
            yield settle(rows)

    return compare


STRINGS = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())])


def _single_strings(length: int):
    """Reads runs with their bytes and yields a digest of each of their strings."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (key, xxhash.xxh3_64_intdigest(data[i : i + length]), doc_id, start + i)
                for key, doc_id, start, data in zip(*(c.to_pylist() for c in batch.columns))
                for i in range(len(data) - length + 1)
            ]
            if rows:
                key, content, doc_id, start = zip(*rows)
                columns = [key, np.array(content, dtype=np.uint64).view(np.int64), doc_id, start]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=STRINGS)

    return split


def _keep(text: bytes | None, starts: list[int], ends: list[int]) -> tuple[int, int, int, str]:
    """Length, removed bytes, maximal removed runs and the digest of the rest."""
    data, kept, at, removed, n = text or b"", hashlib.sha256(), 0, 0, 0
    last = -1
    for s, e in sorted(zip(starts, ends)):
        if s > last:
            n += 1
            kept.update(data[max(at, 0) : s])
        removed += max(0, e - max(s, last))
        last = max(last, e)
        at = last
    kept.update(data[at:])
    return len(data), removed, n, kept.hexdigest()


def repeated_spans(docs: DataFrame, length: int, group_limit: int = 10_000) -> DataFrame:
    """(doc_id, start, end): byte ranges of each text that strings of
    ``length`` bytes cover which also start earlier, in a document with a
    smaller id or further ahead in the same one. Ranges may overlap.

    One task sorts the strings of at most ``group_limit`` different runs that
    share a hash. Strings of larger groups are told apart by their digests,
    which spreads them over all tasks."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    cut = _runs(length)
    runs = texts.mapInArrow(lambda b: _merged(cut(b)), "key long, content long, doc_id long, start long, n int, twice boolean")
    place = F.struct("doc_id", "start")
    # Most hashes belong to one run only, which repeats nothing. Cutting the
    # texts twice is cheaper than keeping the runs of the first time.
    counted = runs.groupBy("key").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("uses"))
    repeated = counted.filter("uses > 1").select(F.col("key").alias("_key"))
    shared = saved(runs.join(repeated, F.col("key") == F.col("_key"), "left_semi"), "shared-runs")
    contents = shared.groupBy("key", "content").agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"), F.max("twice").alias("twice"))
    contents = saved(contents, "run-contents")
    # Whole runs seen before: every copy but the first goes.
    told = contents.filter("copies > 1").select(F.col("key").alias("_key"), F.col("content").alias("_content"), "first")
    copied = shared.join(told, (F.col("key") == F.col("_key")) & (F.col("content") == F.col("_content")))
    whole = copied.filter(place != F.col("first")).select("doc_id", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    # Different runs under one hash may share strings: their bytes are compared.
    mixed = contents.groupBy("key").agg(F.count("*").alias("contents"), F.max("twice").alias("twice"))
    mixed = mixed.filter("contents > 1 or twice").select(F.col("key").alias("_key"), (F.col("contents") > group_limit).alias("crowded"))
    firsts = contents.join(mixed, F.col("key") == F.col("_key"))
    wanted = firsts.select("key", "crowded", F.col("first.doc_id").alias("_doc"), F.col("first.start").alias("start"), "n")
    by_doc = wanted.groupBy("_doc").agg(F.collect_list(F.struct("key", "crowded", "start", "n")).alias("runs"))
    bytes_ = texts.join(by_doc, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", F.explode("runs").alias("run"))
    cutout = F.substring(F.col("text"), (F.col("run.start") + 1).cast("int"), F.col("run.n") + length - 1)
    pieces = bytes_.select("run.crowded", F.col("run.key").alias("key"), "doc_id", F.col("run.start").alias("start"), cutout.alias("bytes"))
    pieces = saved(pieces, "compared-runs")
    dealt = pieces.filter("not crowded").drop("crowded").repartition("key").sortWithinPartitions("key", "doc_id", "start")
    compared = dealt.mapInArrow(_compare(length), "doc_id long, start long, end long")
    strings = pieces.filter("crowded").drop("crowded").mapInArrow(_single_strings(length), "key long, content long, doc_id long, start long")
    earliest = strings.groupBy("key", "content").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    earliest = earliest.select(F.col("key").alias("_key"), F.col("content").alias("_content"), "first")
    again = strings.join(earliest, (F.col("key") == F.col("_key")) & (F.col("content") == F.col("_content"))).filter(place != F.col("first"))
    return whole.union(compared).union(again.select("doc_id", "start", (F.col("start") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = 100, group_limit: int = 10_000) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal
    removed ranges) and kept_sha256, the digest of what is left of its UTF-8
    bytes. Null texts count as empty; texts shorter than ``length`` stay."""
    spans = repeated_spans(docs, length, group_limit).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    spans = spans.withColumnRenamed("doc_id", "_doc")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def keep(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        none: list[int] = []
        rows = [_keep(t, none if s is None else list(s), none if e is None else list(e)) for t, s, e in zip(texts, starts, ends)]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(spans, F.col("doc_id") == F.col("_doc"), "left")
    return joined.select("doc_id", keep("text", "starts", "ends").alias("left")).select("doc_id", "left.*")
