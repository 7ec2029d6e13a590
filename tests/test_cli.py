"""The command line lists every job with its description and runs one."""

from __future__ import annotations

from tillflow.__main__ import main
from tillflow.plans.catalog import jobs


def test_every_job_is_listed_with_a_description(capsys):
    catalog = jobs()
    assert {"sales_per_day", "transaction_stream_app", "customer_sessions", "stale_pending_payments"} <= set(catalog)
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(catalog)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_the_whole_result(spark, small_folder, scratch):
    main(["run", "sales_per_month", small_folder, "--write", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == jobs()["sales_per_month"](spark, small_folder).count()
