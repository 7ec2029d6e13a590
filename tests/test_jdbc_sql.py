"""The statements the relational writer sends (the write itself needs a
database server and is not run here)."""

from __future__ import annotations

from tillflow.schema import COLUMNS, TABLES, TRANSACTION_SCHEMA
from tillflow.sinks.jdbc import create_table_sql, upsert_sql


def test_create_table_has_every_column_and_the_key():
    sql = create_table_sql("transactions", TRANSACTION_SCHEMA, ["transaction_id"])
    assert sql.startswith("CREATE TABLE IF NOT EXISTS transactions (")
    for name in COLUMNS:
        assert f"{name} " in sql
    assert "transaction_date TIMESTAMP" in sql and "product_quantity INTEGER" in sql
    assert sql.endswith("PRIMARY KEY (transaction_id))")


def test_upsert_overwrites_every_other_column():
    sql = upsert_sql("transactions", "transactions_staging", COLUMNS, ["transaction_id"])
    assert "ON CONFLICT (transaction_id) DO UPDATE SET" in sql
    for name in COLUMNS[1:]:
        assert f"{name} = EXCLUDED.{name}" in sql
    assert "transaction_id = EXCLUDED" not in sql


def test_sales_tables_keys():
    schema, key = TABLES["sales_per_month"]
    sql = create_table_sql("sales_per_month", schema, key)
    assert sql.endswith("PRIMARY KEY (year, month))")
    assert "total_sales DOUBLE PRECISION" in sql
