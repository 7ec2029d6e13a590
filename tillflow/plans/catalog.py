"""Every job of :mod:`tillflow.plans` by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import batch, behaviour, exports, quality, reports, sales, streams

MODULES = [sales, reports, quality, behaviour, exports, batch, streams]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the job modules that take (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))
