"""The whole streaming job as one entry point.

``start`` creates every table, starts the landing query over the topic and
one query per output over the landed table, and returns the running
queries; ``spark.streams.awaitAnyTermination()`` then keeps the job alive.
Each query checkpoints in its own folder under ``root``, so a restart
resumes every output where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.streaming import jobs


@dataclass
class Layout:
    """Folders of one deployment of the job."""

    root: str
    tables: dict[str, str] = field(default_factory=dict)

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def alerts(self) -> str:
        return f"{self.root}/failed_transactions"

    @property
    def bulk(self) -> str:
        return f"{self.root}/bulk"

    @property
    def recovered(self) -> str:
        return f"{self.root}/recovered"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_landing(messages: DataFrame, layout: Layout, trigger: dict) -> StreamingQuery:
    return jobs.land(messages, layout.landed, layout.quarantine, layout.checkpoint("land"), trigger)


def start_outputs(spark: SparkSession, layout: Layout, trigger: dict, console: bool = True) -> list[StreamingQuery]:
    """One query per output, each reading the landed table as a stream."""
    t = layout.tables

    def rows() -> DataFrame:
        return jobs.landed_stream(spark, layout.landed)

    queries = [
        jobs.maintain_transactions(rows(), t["transactions"], layout.checkpoint("transactions"), trigger),
        jobs.maintain_sales_tables(rows(), t["sales_per_category_daily"], t, layout.checkpoint("sales_tables"), trigger),
        jobs.maintain_index(rows(), t["search_index"], layout.checkpoint("search_index"), trigger),
        jobs.send_requests(rows(), layout.bulk, layout.checkpoint("bulk_index_requests"), trigger),
        jobs.alert_failed(rows(), layout.alerts, layout.checkpoint("failed_transactions"), trigger),
    ]
    if console:
        queries.append(jobs.print_console(rows(), layout.checkpoint("console"), trigger))
    return queries


def start(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    store: DataFrame | None = None,
    trigger: dict | None = None,
    console: bool = True,
) -> list[StreamingQuery]:
    """Create all tables, then start landing and every output, live."""
    trigger = trigger or {"processingTime": "200 milliseconds"}
    layout = Layout(root, jobs.create_tables(spark, root, store))
    return [start_landing(messages, layout, trigger)] + start_outputs(spark, layout, trigger, console)


def drain(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    store: DataFrame | None = None,
    console: bool = True,
) -> Layout:
    """Run the job over what the source holds now, then stop: land it all,
    then bring every output up to date. Running it again over a grown
    source continues from the checkpoints."""
    layout = Layout(root, jobs.create_tables(spark, root, store))
    start_landing(messages, layout, {"availableNow": True}).awaitTermination()
    for query in start_outputs(spark, layout, {"availableNow": True}, console):
        query.awaitTermination()
    return layout
