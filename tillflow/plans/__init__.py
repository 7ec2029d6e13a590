"""Runnable jobs over a data folder.

A data folder holds one Parquet table per source: ``tx_messages.parquet``
(the landed topic), ``txn_store.parquet`` (the keyed transactions table a
previous run left), ``offset_commits.parquet`` and ``delivery_log.parquet``.
Every job takes ``(spark, folder)`` and returns a DataFrame.
"""
