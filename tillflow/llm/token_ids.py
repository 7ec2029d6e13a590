"""Token ids of documents in binary files that can be read from any document on.

Documents are written in ascending order of their ids. A file holds shards of
a few million token ids, each compressed by a grammar of its own (see
``grammar``), and ``index.json`` lists the files in order. The reader is a
Spark data source with one task per file. It expands only the documents asked
for.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from tokenizers import Tokenizer

from tillflow.llm.grammar import Grammar, pair_up

INDEX = "index.json"
#: Distinct words whose ids a worker remembers; words tokenized in one text and in one call.
WORDS, WORDS_PER_TEXT, WORDS_PER_CALL = 500_000, 100, 10_000
#: Bytes of text tokenized at a time, unless one text is longer.
BYTES = 1 << 22
#: A letter and the ASCII punctuation that follows it at a word's end.
PUNCTUATED = r"([a-z])([!-/:-@\[-`{-~]+)$"


def runs(flat: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that start at ``begin`` and are ``size`` long, joined."""
    after = np.cumsum(size, dtype=np.int64)
    return flat.take(np.repeat(begin - after + size, size) + np.arange(after[-1] if len(after) else 0))


class WordIds(dict):
    """Token ids of whole texts, word by word, for tokenizers that take white
    space only as the end of a word, ignore letter case and never join a
    letter with punctuation. Words seen before are looked up, without the
    punctuation at their end."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.new: list[str] = []
        self.flat, self.size = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.begin, self.again = np.empty(0, np.int64), np.empty(0, bool)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def learn(self) -> None:
        """Tokenize the new words, many in one text, and cut the ids at their places."""
        flat, size = [self.flat], [self.size]
        for words in batched(self.new, WORDS_PER_CALL):
            groups = list(batched(words, WORDS_PER_TEXT))
            for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
                ends = np.fromiter(accumulate(len(word) + 1 for word in group), np.int64, len(group))
                places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
                size.append(np.diff(np.searchsorted(places, ends), prepend=0))
                flat.append(np.array(found.ids, dtype=np.uint32))
        self.again = np.r_[self.again, np.zeros(len(self.new), dtype=bool)]
        self.flat, self.size, self.new = np.concatenate(flat), np.concatenate(size), []
        self.begin = np.cumsum(self.size) - self.size

    def forget(self) -> None:
        """Keep the words that came again since they were learned or last kept."""
        words = list(compress(self, self.again))
        self.flat, self.size = self.flat[np.repeat(self.again, self.size)], self.size[self.again]
        self.begin, self.again = np.cumsum(self.size) - self.size, np.zeros(len(words), dtype=bool)
        self.clear()
        self.update(zip(words, range(len(words))))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, ``end_id`` after each, and where each text ends."""
        if len(self) > WORDS:
            self.forget()
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = pc.if_else(pc.string_is_ascii(coded.dictionary), pc.ascii_lower(coded.dictionary), coded.dictionary)
        pieces = pc.split_pattern(pc.replace_substring_regex(distinct, PUNCTUATED, r"\1 \2"), " ")
        parts = pieces.flatten().dictionary_encode()
        before = len(self)
        known = np.fromiter(map(self.__getitem__, parts.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(parts.dictionary))
        if self.new:
            self.learn()
        self.again[known[known < before]] = True

        number = known.take(parts.indices)
        flat = runs(self.flat, self.begin.take(number), self.size.take(number))
        borders = np.r_[0, np.cumsum(self.size.take(number))].take(pieces.offsets)
        places = coded.indices.to_numpy().astype(np.intp)
        size = np.diff(borders).take(places)
        ids = runs(flat, borders.take(places), size)
        ends = np.r_[0, np.cumsum(size)].take(words.offsets)[1:]
        return np.insert(ids, ends, np.uint32(end_id)), ends + np.arange(1, len(texts) + 1)


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One per Python worker, which keeps its words from task to task."""
    return WordIds(Tokenizer.from_str(tokenizer))


def tokenised(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The ids of some documents (columns doc_id and text) at a time: their
    doc_ids, all their token ids with ``end_id`` after each document, and
    where each ends. A null text counts as empty."""
    known = word_ids(tokenizer)
    for batch in batches:
        docs, texts = batch.column(0).cast(pa.int64()), batch.column(1).fill_null("")
        held = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            room = held[start - 1] + BYTES if start else BYTES
            stop = max(start + 1, int(np.searchsorted(held, room, "right")))
            yield docs[start:stop], *known.encode(texts[start:stop], end_id)
            start = stop


def pack(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, first_rule: int) -> bytes:
    """One shard: the grammar, and each document's id and end in it. A symbol
    takes as few bytes as the largest one needs."""
    grammar = pair_up(ids, ends, first_rule)
    width = (int(first_rule + len(grammar.rules)).bit_length() + 7) // 8
    thin = lambda symbols: np.ascontiguousarray(symbols.astype("<u4")).view(np.uint8).reshape(-1, 4)[:, :width]
    out = io.BytesIO()
    np.savez(
        out,
        doc_ids=doc_ids.fill_null(0).to_numpy(),
        known=doc_ids.is_valid().to_numpy(zero_copy_only=False),
        ends=grammar.ends,
        first=grammar.first,
        rules=thin(grammar.rules),
        lengths=grammar.lengths.astype("<u4"),
        symbols=thin(grammar.symbols),
    )
    return out.getvalue()


def unpack(shard) -> Grammar:
    """The grammar in a shard that numpy has opened."""
    wide = lambda thin: np.pad(thin, ((0, 0), (0, 4 - thin.shape[1]))).view("<u4").ravel()
    return Grammar(int(shard["first"]), wide(shard["rules"]).reshape(-1, 2), shard["lengths"], wide(shard["symbols"]), shard["ends"])


@dataclass
class WrittenFile(WriterCommitMessage):
    partition: int
    name: str
    ids: int


class TokenWriter(DataSourceArrowWriter):
    """Tokenizes each task's documents and writes them to a file of its own.
    Only files that the index names count, so a task that runs again does no harm."""

    def __init__(self, folder: str, tokenizer: str, end_id: int, shard_ids: int):
        self.folder, self.tokenizer, self.end_id, self.shard_ids = folder, tokenizer, end_id, shard_ids

    def shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        """Each shard's number of ids and bytes."""
        first_rule = max(word_ids(self.tokenizer).tokenizer.get_vocab_size(), self.end_id + 1)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = 0

        def shard() -> tuple[int, bytes]:
            shifts = accumulate((len(ids) for _, ids, _ in held), initial=0)
            ends = np.concatenate([ends + shift for (_, _, ends), shift in zip(held, shifts)])
            return size, pack(pa.concat_arrays([docs for docs, _, _ in held]), np.concatenate([ids for _, ids, _ in held]), ends, first_rule)

        for some in tokenised(batches, self.tokenizer, self.end_id):
            held.append(some)
            size += len(some[1])
            if size >= self.shard_ids:
                yield shard()
                held, size = [], 0
        if held:
            yield shard()

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFile:
        partition = TaskContext.get().partitionId()
        name, total = f"part-{partition:06d}-{uuid.uuid4().hex[:12]}.ids", 0
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{name}") as file:
            for size, shard in self.shards(batches):
                file.write(struct.pack("<Q", len(shard)) + shard)
                total += size
        return WrittenFile(partition, name, total)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root)
        files = sorted((m for m in messages if m), key=lambda m: m.partition)
        with store.open_output_stream(f"{root}/{INDEX}") as file:
            file.write(json.dumps([{"name": m.name, "ids": m.ids} for m in files]).encode())

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Without an index, nothing of the folder is read."""


@dataclass
class TokenFile(InputPartition):
    path: str
    start: int


class TokenReader(DataSourceReader):
    def __init__(self, folder: str, wanted: list[int] | None):
        self.folder, self.wanted = folder, wanted

    def partitions(self) -> list[TokenFile]:
        store, root = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(f"{root}/{INDEX}") as file:
            files = json.loads(file.read())
        starts = accumulate((f["ids"] for f in files), initial=0)
        return [TokenFile(f"{root}/{f['name']}", start) for f, start in zip(files, starts)]

    def read(self, partition: TokenFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty folder
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        start = partition.start
        with store.open_input_file(partition.path) as file:
            while head := file.read(8):
                shard = np.load(io.BytesIO(file.read(*struct.unpack("<Q", head))))
                grammar, docs, known = unpack(shard), shard["doc_ids"], shard["known"]
                after = np.cumsum(grammar.sizes(grammar.symbols))[grammar.ends - 1]
                starts = start + np.r_[0, after[:-1]]
                start += int(after[-1])
                chosen = np.arange(len(docs))
                if self.wanted is not None:
                    chosen = np.flatnonzero(known & np.isin(docs, self.wanted))
                    texts = [grammar.document(i).astype("<u4").tobytes() for i in chosen]
                else:
                    ids = grammar.expand(grammar.symbols).astype("<u4")
                    texts = [part.tobytes() for part in np.split(ids, after[:-1])]
                columns = [pa.array(docs[chosen], mask=~known[chosen]), pa.array(starts[chosen]), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])


class TokenSource(DataSource):
    """``spark.read.format("token_ids").load(folder)``: doc_id, start (ids of
    all documents before it) and ids (little-endian unsigned 32-bit integers).
    The option ``doc_ids``, a JSON list, picks documents. What is written has
    the columns doc_id and text. The folder may be in any store that pyarrow
    opens."""

    @classmethod
    def name(cls) -> str:
        return "token_ids"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema) -> TokenReader:
        return TokenReader(self.options["path"], json.loads(self.options.get("doc_ids", "null")))

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        with open(self.options["tokenizer"], encoding="utf-8") as file:
            tokenizer = file.read()
        return TokenWriter(self.options["path"], tokenizer, int(self.options["end_id"]), int(self.options["shard_ids"]))


def write_token_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, shard_ids: int = 1 << 20) -> None:
    """Write the token ids of ``docs`` (doc_id, text), ``end_id`` after each, to
    the new ``folder`` in ascending order of doc_id, ones without an id first.
    A shard closes after about ``shard_ids`` ids; documents are never split."""
    docs.sparkSession.dataSource.register(TokenSource)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = ordered.write.format("token_ids").mode("append").option("tokenizer", tokenizer_file)
    writer.option("end_id", end_id).option("shard_ids", shard_ids).save(folder)


def read_token_ids(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a folder, or only those in ``doc_ids``; the others are
    not expanded."""
    spark.dataSource.register(TokenSource)
    reader = spark.read.format("token_ids")
    return (reader if doc_ids is None else reader.option("doc_ids", json.dumps(doc_ids))).load(folder)
