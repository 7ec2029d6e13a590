"""Runnable jobs ``(spark, folder) -> DataFrame`` over the text tables of a
data folder: documents, labels, benchmark, conversations and pages."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.credentials import scan_credentials
from tillflow.llm.decontamination import find_passages
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.pseudonyms import pseudonymise
from tillflow.llm.quality_rules import judge_quality
from tillflow.llm.repeated_text import remove_repeats
from tillflow.llm.source_mix import mix_sources
from tillflow.llm.token_ids import read_token_ids, write_token_ids
from tillflow.llm.toxicity import score_toxicity
from tillflow.llm.warc import archive_round_trip
from tillflow.session import run_folder, state_root
from tillflow.sinks import files

#: Names the session setting that holds the secret of the pseudonyms.
PSEUDONYM_KEY = "spark.tillflow.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret from the session's settings, or else one drawn at random and
    kept in the shared state folder, so that later runs link the same values."""
    if key := spark.conf.get(PSEUDONYM_KEY, None):
        return key
    kept = f"{state_root(spark)}/pseudonym-key"
    files.write_new(spark, kept, secrets.token_hex(32))
    return files.read_text(spark, kept)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edits."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced."""
    return pseudonymise(table(spark, folder, "documents"), pseudonym_key(spark))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of sources weighing 1, 2, 3 in turn."""
    return mix_sources(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen earlier."""
    return remove_repeats(table(spark, folder, "documents"), length=100)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and listed as read back."""
    return archive_round_trip(table(spark, folder, "pages"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return scan_credentials(table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and listed as read back: where each
    one starts, how many ids it has and their checksum."""
    files = run_folder(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_ids(table(spark, folder, "documents"), files, tokenizer, end_id=1)
    length = (F.octet_length("ids") / 4).cast("long")
    return read_token_ids(spark, files).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
