"""tillflow: retail transaction analytics on Spark.

Decodes JSON sales messages from a topic (live or landed as Parquet), keeps the
sales tables current, maintains a keyed transactions table and a search index,
and answers reporting and data-quality queries. Every operator is a plain
DataFrame-to-DataFrame function, so the same code serves batch backfills and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
