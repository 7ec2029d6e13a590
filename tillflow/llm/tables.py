"""Small helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import run_folder

#: ASCII white space: a word is any run of other characters.
SPACES = r"[\x20\x09-\x0D]"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared state folder and read back:
    computed once, with no lineage behind it that a lost executor could
    force to run again."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def words(text: Column) -> Column:
    """The text's words, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACES}+"), "")
