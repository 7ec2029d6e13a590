"""Turns raw documents into a training corpus.

Five stages in order: drop documents that fail the quality rules, keep one of
each group of near duplicates, drop documents with benchmark passages, replace
personal data by pseudonyms, and repeat or leave out documents so that the
sources reach their target shares. Each stage's result is written before the
next one reads it, so a lost executor never sends the work back to the start.
Documents without an id are treated one by one like all others, as if their ids
came after every given one, and leave the pipeline without an id.

Run it with ``run(spark, folder)``; the folder holds documents.parquet and
benchmark.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import without_passages
from tillflow.llm.jobs import pseudonym_key, table
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.pseudonyms import pseudonymise
from tillflow.llm.quality_rules import judge_quality
from tillflow.llm.source_mix import mix_sources
from tillflow.llm.tables import free_name, saved


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, read from Parquet files, with a new column, and its name: the
    document's id, or for one without an id a number above 2**62 made from its
    place in the files."""
    row = free_name(docs, "row")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").bitwiseAND(F.lit(2**62 - 1))
    return docs.select("*", F.coalesce("doc_id", place + F.lit(2**62)).alias(row)), row


def by_row(docs: DataFrame, row: str) -> DataFrame:
    """The same documents with ``row`` as their id."""
    return docs.withColumn("doc_id", F.col(row)).drop(row)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    rows, row = with_row_ids(docs)
    good = judge_quality(by_row(rows, row)).filter("kept").select(F.col("doc_id").alias(row))
    return rows.join(good, row, "left_semi").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; of
    rows that repeat its id, one."""
    rows, row = with_row_ids(docs)
    groups = near_duplicates(by_row(rows, row), shingle_words=4, max_distance=4)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(row))
    return rows.join(first, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without a benchmark passage."""
    return without_passages(docs, table(spark, folder, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms."""
    return pseudonymise(docs, pseudonym_key(spark))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus: each document as often as the mix takes it, numbered in
    ``copy`` (``_copy`` where the documents have such a column). Rows that
    repeat an id are taken equally often."""
    rows, row = with_row_ids(docs)
    mix = mix_sources(by_row(rows, row)).filter("copies > 0")
    copies, copy = free_name(rows, "copies"), free_name(rows, "copy")
    taken = mix.groupBy(F.col("doc_id").alias(row)).agg(F.max("copies").alias(copies))
    repeated = rows.join(taken, row).withColumn(copy, F.explode(F.sequence(F.lit(1).cast("bigint"), copies)))
    return repeated.select(*docs.columns, copy)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
