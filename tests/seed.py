"""A small firm for the tests.

All rows are invented here. Each report about workers has a different answer, and one machine costs exactly
the threshold above which buyers are listed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.spec import TABLES


def make(spark, name, rows):
    spec = TABLES[name]
    full = [tuple(r.get(c) for c in spec.column_names) for r in rows]
    return spark.createDataFrame(full, spec.schema)


def seed_tables(spark):
    machines = [(71, "10000.00", 13), (72, "10000.01", 14), (73, "840.50", 14)]
    lines = [(501, 31, 13, "gravel", "7.5"), (502, 31, 14, "pipes", "310.25"), (503, 33, 14, "paint", "64"), (504, 33, 14, "paint", "36")]
    return {
        "client": make(spark, "client", [{"client_id": 5, "city": "Olomouc"}, {"client_id": 6, "city": "Zlín"}]),
        "job_order": make(spark, "job_order", [
            {"order_id": 31, "city": "Zlín", "client_id": 5, "end_date": dt.date(2021, 3, 9)},
            {"order_id": 32, "city": "Olomouc", "client_id": 5},
            {"order_id": 33, "city": "Opava", "client_id": 5},
        ]),
        "employee": make(spark, "employee", [
            {"employee_id": i, "first_name": f"First{i}", "last_name": f"Last{i}"} for i in range(11, 17)
        ]),
        "contractor": make(spark, "contractor", [{"employee_id": 11}, {"employee_id": 12}, {"employee_id": 99}]),
        "staff": make(spark, "staff", [
            {"employee_id": 13, "city": "Opava"},
            {"employee_id": 14, "city": "Tábor", "supervisor_id": 13},
            {"employee_id": 15, "city": "Zlín", "supervisor_id": 16},
            {"employee_id": 16, "city": "Tábor"},
        ]),
        "buyer": make(spark, "buyer", [{"employee_id": 13}, {"employee_id": 14}]),
        "work_assignment": make(spark, "work_assignment", [
            {"order_id": o, "employee_id": e} for o, e in ((31, 11), (32, 11), (31, 14), (33, 16))
        ]),
        "payslip": make(spark, "payslip", [{"period": dt.date(2021, 2, 1), "employee_id": 16}]),
        "equipment": make(spark, "equipment", [
            {"equipment_id": m, "price": Decimal(p), "employee_id": e} for m, p, e in machines
        ]),
        "material": make(spark, "material", [
            {"material_id": m, "order_id": o, "employee_id": e, "kind": k, "quantity": Decimal(1), "unit": "lot", "price": Decimal(p)}
            for m, o, e, k, p in lines
        ]),
    }
