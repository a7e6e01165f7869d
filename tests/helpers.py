"""Helpers shared by the tests: the data folder and a DuckDB over the tables."""

from __future__ import annotations

import os

import duckdb

TABLE_NAMES = [
    "client", "job_order", "employee", "contractor", "staff", "buyer",
    "work_assignment", "payslip", "equipment", "material", "material_intake", "payslip_entry",
    "order_price", "invoice", "client_payment", "equipment_use",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    return con
