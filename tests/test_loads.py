"""Loads, merges and streams: restarts, idempotence and whole-run equality."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from helpers import data_root
from ledgerline.operators.rules import table_rules
from ledgerline.plans import intake, loading, payroll
from ledgerline.plans.common import load
from ledgerline.session import fresh_dir
from ledgerline.spec import TABLES
from ledgerline.streaming import intake_stream, payslip_stream


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.001"


def test_assign_ids_are_consecutive(spark, root):
    got = intake.assign_intake_ids(spark, root).orderBy("intake_id").collect()
    m = load(spark, root, "material")["material"].agg(F.max("material_id")).first()[0]
    assert [r.material_id for r in got] == list(range(m + 1, m + 1 + len(got)))


def test_resume_equals_one_run(spark, root):
    """Stops between increments, inside one, and inside the write of its progress change nothing."""
    once, state = fresh_dir(spark, "load-test"), fresh_dir(spark, "resume-test")
    whole = rows_of_spark(intake.load_material_intake(spark, root, out=once))
    for _ in range(3):
        with pytest.raises(loading.StopRequested):
            loading.resume_material_intake_load(spark, root, state=state, stop_after=1)
    half = spark.read.parquet(f"{state}/validated/increment=0").limit(20)
    half.write.parquet(f"{state}/validated/increment=3")
    half.select("intake_id").limit(0).write.parquet(f"{state}/progress/increment=3")
    assert rows_of_spark(loading.resume_material_intake_load(spark, root, state=state)) == whole
    for table in ("material", "quarantine"):
        written = spark.read.parquet(f"{once}/{table}")
        resumed = spark.read.parquet(f"{state}/{table}")
        assert resumed.columns == written.columns
        assert rows_of_spark(resumed) == rows_of_spark(written)
    stored = load(spark, root, "material")["material"]
    appended = intake.material_with_loads(spark, root, state).exceptAll(stored)
    assert appended.count() == appended.select("material_id").distinct().count() == sum(1 for r in whole if r[2])


def test_resume_stopped_in_the_first_progress_write(spark, root):
    state = fresh_dir(spark, "resume-test")
    with pytest.raises(loading.StopRequested):
        loading.resume_material_intake_load(spark, root, state=state, increments=2, stop_after=0)
    spark.createDataFrame([], "last_intake_id long").write.parquet(f"{state}/progress/increment=0")
    assert loading.resume_material_intake_load(spark, root, state=state).count() == load(spark, root, "material_intake")["material_intake"].count()


def test_load_rules_sorted_and_accept_iff_empty(spark, root):
    rows = intake.load_material_intake(spark, root).collect()
    assert all(list(r.rules) == sorted(r.rules) and r.accepted == (len(r.rules) == 0) for r in rows)


def test_merge_is_idempotent(spark, root, tmp_path):
    t = load(spark, root, "payslip", "payslip_entry", "employee")
    once, _ = payroll.merged_payslips(t)
    once.write.parquet(str(tmp_path / "once"))
    t["payslip"] = spark.read.parquet(str(tmp_path / "once"))
    twice, _ = payroll.merged_payslips(t)
    assert rows_of_spark(twice) == rows_of_spark(spark.read.parquet(str(tmp_path / "once")))


def test_streams_resume_without_double_counting(spark, root):
    out = fresh_dir(spark, "stream-test")
    first = rows_of_spark(intake_stream.material_cost_stream(spark, root, out=out))
    again = rows_of_spark(intake_stream.material_cost_stream(spark, root, out=out))
    assert first == again
    out = fresh_dir(spark, "stream-test")
    a = rows_of_spark(payslip_stream.payslip_entry_stream(spark, root, out=out))
    assert a == rows_of_spark(payslip_stream.payslip_entry_stream(spark, root, out=out))


def test_reload_leaves_no_orphans(spark, root):
    out = fresh_dir(spark, "reload-test")
    results = loading.reload_constrained_tables(spark, root, out=out)
    assert results.filter(F.col("accepted") != (F.size("rules") == 0)).count() == 0
    acc = {n: spark.read.parquet(f"{out}/accepted/{n}") for n in ("employee", "staff", "buyer", "material", "job_order")}
    assert acc["staff"].join(acc["employee"], "employee_id", "left_anti").count() == 0
    sup = acc["staff"].filter(F.col("supervisor_id").isNotNull())
    assert sup.join(acc["staff"].select(F.col("employee_id").alias("supervisor_id")), "supervisor_id", "left_anti").count() == 0
    assert acc["material"].join(acc["buyer"], "employee_id", "left_anti").count() == 0
    assert acc["material"].join(acc["job_order"], "order_id", "left_anti").count() == 0
    assert acc["employee"].filter(F.col("account_valid") != 1).count() == 0


def plain_verdicts(rows, stored, base):
    """Key and reference rules by plain iteration: ``rows`` and ``stored`` by table, ``base`` the other broken rules by row."""
    key = lambda name, r: tuple(r[k] for k in TABLES[name].key)
    rules = {}
    for name in TABLES:
        taken = {key(name, r) for r in stored[name]}
        times = Counter(key(name, r) for r in rows[name])
        for i, r in enumerate(rows[name]):
            wrong = None in key(name, r) or times[key(name, r)] > 1 or key(name, r) in taken
            rules[name, i] = base(name, r) | ({"key"} if wrong else set())
    while True:
        parents = {n: {r[TABLES[n].key[0]] for r in stored[n]} | {r[TABLES[n].key[0]] for i, r in enumerate(rows[n]) if not rules[n, i]} for n in TABLES}
        found = {
            (name, i): {f"ref:{fk.column}" for fk in TABLES[name].foreign_keys if r[fk.column] is not None and r[fk.column] not in parents[fk.parent]}
            for name in TABLES for i, r in enumerate(rows[name])
        }
        if all(found[k] <= rules[k] for k in rules):
            return sorted((name, "|".join("" if v is None else str(v) for v in key(name, r)), tuple(sorted(rules[name, i]))) for name in TABLES for i, r in enumerate(rows[name]))
        rules = {k: rules[k] | found[k] for k in rules}


def test_batches_match_plain_iteration(spark, root):
    """A store and two batches: rows arrive again, parents come late, and the same batch twice adds nothing."""
    tables = load(spark, root, *TABLES)
    part = lambda *digits: {n: t.filter((F.col(TABLES[n].key[0]) % 10).isin(*digits)) for n, t in tables.items()}
    store, batches = fresh_dir(spark, "store-test"), [part(*range(3, 10)), part(0, 1, 2, 3)]
    stored = {n: [] for n in TABLES}
    for batch in batches:
        got = loading.load_tables(spark, batch, store).collect()
        assert all(r.accepted == (not r.rules) for r in got)
        kept = {}
        for n, t in batch.items():
            broken = t.distinct().select("*", loading._rule_names(table_rules(TABLES[n])).alias("own_rules")).collect()
            kept[n] = [r.asDict() for r in broken]
        want = plain_verdicts(kept, stored, lambda name, r: set(r["own_rules"]))
        assert sorted((r.table, r.row_key, tuple(r.rules)) for r in got) == want
        stored = {n: [r.asDict() for r in loading.stored_table(spark, store, n).collect()] for n in TABLES}
    assert sum(map(len, stored.values())) > 100
    assert loading.load_tables(spark, batches[1], store).filter("accepted").isEmpty()
    assert {n: loading.stored_table(spark, store, n).count() for n in TABLES} == {n: len(r) for n, r in stored.items()}


def test_one_table_can_grow_alone(spark):
    """Supervisors in one batch: a chain below a stored person, one below a rejected one, and a circle. All people are made up."""
    store = fresh_dir(spark, "store-test")
    person = {"last_name": "A", "first_name": "B", "specialty": "c", "phone": "123456789", "email": "a@b.cz", "bank_account": "19-2000145399/0800"}
    work = dict(birth_date=date(1980, 1, 1), hourly_rate=1, workload="full", paid_leave_days=Decimal(1), unpaid_leave_days=Decimal(0), street="s", city="c", postal_code="12345", id_card="AB123456", hire_date=date(2010, 1, 1))
    rows = lambda name, own: {name: spark.createDataFrame([tuple(r.get(c) for c in TABLES[name].column_names) for r in own], TABLES[name].schema)}
    assert loading.load_tables(spark, rows("employee", [{**person, "employee_id": i} for i in range(1, 10)]), store).filter("accepted").count() == 9
    staff = lambda i, boss, **more: {**work, "employee_id": i, "supervisor_id": boss, **more}
    assert loading.load_tables(spark, rows("staff", [staff(1, None)]), store).filter("accepted").count() == 1
    batch = [staff(2, 1), staff(3, 2), staff(4, None, hourly_rate=0), staff(5, 4), staff(6, 5), staff(7, 8), staff(8, 7), staff(1, 99), staff(9, 1)]
    got = {r.row_key: list(r.rules) for r in loading.load_tables(spark, rows("staff", batch), store).collect()}
    absent = ["ref:supervisor_id"]
    assert got == {"2": [], "3": [], "4": ["range:hourly_rate"], "5": absent, "6": absent, "7": [], "8": [], "1": ["key", *absent], "9": []}
    assert loading.stored_table(spark, store, "staff").count() == 6
