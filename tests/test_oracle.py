"""Every job that has reference SQL beside it must return the same rows as DuckDB."""

from __future__ import annotations

import importlib

import pytest

from compare import diff, rows_of_duck, rows_of_spark
from helpers import duck_for

MODULES = [
    "ledgerline.plans.reports",
    "ledgerline.plans.purchasing",
    "ledgerline.plans.staffing",
    "ledgerline.plans.payroll",
    "ledgerline.plans.audit",
    "ledgerline.plans.intake",
    "ledgerline.plans.deletes",
    "ledgerline.plans.billing",
    "ledgerline.plans.usage",
    "ledgerline.streaming.intake_stream",
    "ledgerline.streaming.payslip_stream",
]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod_name, job, attr, id=job)


@pytest.mark.parametrize("mod_name,job,sql_name", list(_cases()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, mod_name, job, sql_name, scale):
    from helpers import data_root

    root = f"{data_root()}/{scale}"
    mod = importlib.import_module(mod_name)
    got = rows_of_spark(getattr(mod, job)(spark, root))
    want = rows_of_duck(duck_for(root), getattr(mod, sql_name))
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
