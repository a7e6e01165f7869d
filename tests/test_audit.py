"""The audit as a whole is the union of its parts; the summary counts it."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from helpers import data_root
from ledgerline.plans import audit
from ledgerline.plans.common import load
from ledgerline.spec import TABLES


def test_audit_is_union_of_checks(spark):
    root = f"{data_root()}/odd"
    t = load(spark, root, *audit.ALL_TABLES)
    whole = audit.all_violations(t)
    parts = [
        audit.rule_violations(t, {"format", "range", "not_null", "width", "check"}),
        audit.reference_violations(t),
    ]
    keys = audit.primary_key_violations(t)
    n_parts = sum(p.count() for p in parts) + keys.count()
    assert whole.count() == n_parts
    summary = audit.violation_summary(t).collect()
    assert sum(r.violations for r in summary) == n_parts
    assert {r["table"]: r.rows_checked for r in summary} == {n: df.count() for n, df in t.items() if any(r["table"] == n for r in summary)}
    assert {(r["table"], r.rule): r.violations for r in summary} == {(r["table"], r.rule): r["count"] for r in whole.groupBy("table", "rule").count().collect()}
    assert keys.filter((F.col("key_columns") == "period") & (F.col("table") == "payslip")).count() > 0


def test_keys_equal_a_plain_count(spark):
    root = f"{data_root()}/odd"
    want = set()
    for name, key in [(n, s.key) for n, s in TABLES.items()] + [("payslip", ("period",))]:
        counts = Counter(tuple(r) for r in load(spark, root, name)[name].select(*key).collect())
        want |= {(name, ",".join(key), "|".join("" if v is None else str(v) for v in k), n) for k, n in counts.items() if n > 1 or None in k}
    assert {tuple(r) for r in audit.check_primary_keys(spark, root).collect()} == want and want


def test_not_null_counts_empty_text(spark):
    from seed import make

    client = make(spark, "client", [
        {"client_id": 1, "last_name": "", "first_name": " ", "phone": "777777777", "email": "a@b.cz",
         "street": "s", "city": "c", "postal_code": "60200"},
    ])
    got = {(r.rule, r.value) for r in audit.rule_violations({"client": client}, {"not_null"}, ["client"]).collect()}
    assert got == {("not_null:last_name", "")}


def test_lengths_count_bytes(spark):
    from seed import make

    emp = make(spark, "employee", [
        {"employee_id": 1, "last_name": "á" * 16, "first_name": "á" * 17, "payment_ref": 123456789},
    ])
    got = {r.rule for r in audit.rule_violations({"employee": emp}, {"width"}, ["employee"]).collect()}
    assert got == {"width:first_name", "width:payment_ref"}
