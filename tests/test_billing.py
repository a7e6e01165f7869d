"""Settlement, running totals, merged clients, periods and margins on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from ledgerline.operators.groups import linked_groups
from ledgerline.operators.periods import covered_days, merged_periods
from ledgerline.operators.totals import total_before
from ledgerline.plans import billing, clients, payroll, usage
from ledgerline.plans.common import load
from ledgerline.session import fresh_dir
from ledgerline.spec import FEEDS, RECORDS
from seed import make


@pytest.fixture
def many_partitions(spark):
    """Keep small partitions apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_totals_of_a_large_group(spark, many_partitions):
    rng = random.Random(1)
    rows = [(rng.choice([7, 7, 7, 8, None]), i, Decimal(rng.randrange(-500, 900)) / 100 if i % 9 else None) for i in range(3000)]
    got = total_before(spark.createDataFrame(rows, "g long, i int, v decimal(18,2)").repartition(5), "g", ["i"], "v")
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    sums, want = {}, {}
    for g, i, v in rows:
        want[i] = sums.get(g, Decimal(0))
        sums[g] = want[i] + (v or 0)
    assert {r.i: r.before for r in got.collect()} == want


def test_one_client_holds_most_invoices(spark, many_partitions):
    day = date(2020, 1, 1)
    record = lambda name, rows: spark.createDataFrame(rows, RECORDS[name].schema)
    invoices = [(i, 1 if i % 10 else 2, day, day + timedelta(i % 50), Decimal(3)) for i in range(2000)]
    invoices += [(5000, 1, day, day, Decimal(-100)), (5001, 9, day, day, Decimal(5)), (5002, 1, date(2027, 1, 1), day, Decimal(5))]
    payments = [(1, 10, day, Decimal(1000)), (1, 10, day, Decimal(1000)), (2, 10, day, Decimal("0.50")), (3, 20, day, Decimal(-4)), (4, None, day, Decimal(9))]
    t = {
        "invoice": record("invoice", invoices).repartition(6),
        "client_payment": record("client_payment", payments),
        "job_order": make(spark, "job_order", [{"order_id": 1, "client_id": 10}, {"order_id": 2, "client_id": 20}]),
    }
    got = {r.invoice_id: r for r in billing.settled_invoices(t).collect()}
    left, want = Decimal("1100.50"), {}
    for i, _, _, _, amount in sorted((v for v in invoices if v[1] == 1 and v[4] > 0 and v[0] != 5002), key=lambda v: (v[3], v[0])):
        want[i] = min(left, amount)
        left -= want[i]
    assert {i: r.paid for i, r in got.items() if r.client_id == 10} == want
    assert all(r.paid == 0 and r.open_amount == r.amount and r.overdue_days > 0 for r in got.values() if r.client_id != 10)
    assert len(got) == 2001 and got[5001].client_id is None


def test_groups_over_chains_and_hubs(spark):
    """One key that many share, chains of 300 links in random order, and ids without a partner."""
    rng = random.Random(2)
    ids = rng.sample(range(10_000), 1500)
    keys = [(i, "hub") for i in ids[:400]] + [(i, None) for i in ids[1400:]]
    for chain in (ids[399:700], ids[700:1000]):
        keys += [(i, f"{a}-{b}") for a, b in zip(chain, chain[1:]) for i in (a, b)]
    want = {i: min(group) for group in (ids[:700], ids[700:1000]) for i in group if i != min(group)}
    got = linked_groups(spark.createDataFrame(keys, "id long, key string").repartition(4)).collect()
    assert {r.id: r.lowest for r in got} == want and len(got) == len(want)
    assert linked_groups(spark.createDataFrame([], "id long, key string")).count() == 0


def test_merging_clients(spark):
    rows = [
        (9, "Nový", " A@b.cz", "+420 777 123 456"), (4, " nový ", "a@B.cz", "602 111 222"), (7, "NOVÝ", "c@d.cz", "602111222"), (2, "Nový", "x@y.cz", "12345"),
        (1, "Jiný", "a@b.cz", "602111222"), (3, None, "a@b.cz", "777123456"), (5, "", "e@f.cz", None), (6, "", "e@f.cz", None), (9, "Nový", " A@b.cz", "+420 777 123 456"),
    ]
    client = make(spark, "client", [dict(zip(("client_id", "last_name", "email", "phone"), r)) for r in rows])
    order = make(spark, "job_order", [{"order_id": i, "client_id": c} for i, c in enumerate((9, 9, 7, 1, 404))])
    out = fresh_dir(spark, "merge-test")
    got = {tuple(r) for r in clients.merge_clients(spark, {"client": client, "job_order": order}, out).collect()}
    assert got == {(9, 4, 2), (4, 4, 0), (7, 4, 1), (2, 2, 0), (1, 1, 1), (3, 3, 0), (5, 5, 0), (6, 6, 0)}
    merged = {n: spark.read.parquet(f"{out}/{n}") for n in ("client", "job_order")}
    assert sorted(r.client_id for r in merged["client"].collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted((r.order_id, r.client_id) for r in merged["job_order"].collect()) == [(0, 4), (1, 4), (2, 4), (3, 1), (4, 404)]
    again = clients.merge_clients(spark, merged, fresh_dir(spark, "merge-test")).collect()
    assert all(r.client_id == r.survivor_id for r in again) and sum(r.orders for r in again) == 4


def test_periods_equal_a_count_of_days(spark):
    rng, day = random.Random(3), date(2021, 1, 1)
    rows = [(rng.randrange(3), rng.randrange(4), *(day + timedelta(rng.randrange(60)) for _ in range(2))) for _ in range(60)] + [(0, 0, None, day), (0, 0, day, None)]
    merged = merged_periods(spark.createDataFrame(rows, "k int, o int, date_from date, date_to date"), ["k", "o"]).checkpoint()
    days = {}
    for k, o, a, b in rows:
        for n in range((b - a).days + 1 if a and b else 0):
            days.setdefault((k, a + timedelta(n)), set()).add(o)
    assert merged.select(F.sum(F.datediff("date_to", "date_from") + 1)).first()[0] == sum(map(len, days.values()))
    want = {k: (sum(d[0] == k for d in days), sum(d[0] == k and len(o) > 1 for d, o in days.items())) for k in range(3)}
    assert {r.k: (r.once, r.twice) for r in covered_days(merged, "k").collect()} == want


def test_pay_and_margins_add_up(spark):
    root = f"{data_root()}/sf0.01"
    pay = load(spark, root, "payslip")["payslip"].groupBy(F.trunc("period", "month").alias("month")).agg(F.sum(F.coalesce("wage", F.lit(0)) + F.coalesce("bonus", F.lit(0))).alias("pay"))
    costs = usage.labour_cost_by_order(spark, root).checkpoint()
    months = costs.groupBy("month").agg(F.sum("labour_cost").alias("cost")).join(pay, "month", "full")
    assert months.filter(F.abs(F.col("cost") - F.col("pay")) > 0.01).isEmpty() and months.filter("cost IS NULL OR pay IS NULL").isEmpty()
    labour = {r.order_id: r.cost for r in costs.groupBy("order_id").agg(F.sum("labour_cost").alias("cost")).collect()}
    orders = billing.order_profitability(spark, root).collect()
    assert len(orders) == load(spark, root, "job_order")["job_order"].count()
    for r in orders:
        assert r.labour_cost == pytest.approx(labour.get(r.order_id, 0.0))
        assert r.margin is None if r.price is None else r.margin == pytest.approx(float(r.price - r.material_cost - r.contractor_cost) - r.labour_cost)


def write_work(spark, root):
    """Pay and assignments made up for the test: worker 1 is on order 7 twice in May, and worker 2 has no order in June."""
    day = lambda month, n: date(2021, month, n)
    work = [(7, 1, day(5, 1), day(5, 4)), (7, 1, day(5, 11), None), (8, 1, day(5, 1), day(5, 6)), (7, 2, day(4, 1), day(5, 31)), (9, 2, None, None), (9, 3, day(5, 1), None)]
    pay = [(1, day(5, 1), 300), (1, day(5, 1), 10), (1, day(6, 1), 60), (2, day(5, 1), 31), (2, day(6, 1), 5)]
    make(spark, "work_assignment", [dict(zip(("order_id", "employee_id", "date_from", "date_to"), r, strict=True)) for r in work]).write.parquet(f"{root}/work_assignment.parquet")
    make(spark, "payslip", [{"employee_id": e, "period": p, "wage": Decimal(w)} for e, p, w in pay]).write.parquet(f"{root}/payslip.parquet")


SHARED_PAY = {(7, 5): (2, 281.0), (8, 5): (1, 60.0), (7, 6): (1, 60.0), (None, 6): (1, 5.0)}


def test_pay_is_shared_out_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(usage, "ROWS_PER_TASK", 1)
    write_work(spark, tmp_path)
    costs = usage.labour_cost_by_order(spark, str(tmp_path))
    assert {(r.order_id, r.month.month): (r.workers, round(r.labour_cost, 6)) for r in costs.collect()} == SHARED_PAY
    assert costs.select(F.spark_partition_id()).distinct().count() > 1


def test_margins_with_pay_shared_out_in_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(usage, "ROWS_PER_TASK", 1)
    write_work(spark, tmp_path)
    t = load(spark, str(tmp_path), "work_assignment", "payslip") | {
        "job_order": make(spark, "job_order", [{"order_id": i, "city": "Zlín", "client_id": 5} for i in (7, 8, 9)]),
        "order_price": spark.createDataFrame([(7, None, Decimal(1000)), (8, 3, Decimal(20))], RECORDS["order_price"].schema),
        "material": make(spark, "material", [{"material_id": 1, "order_id": 7, "price": Decimal(100)}]),
    }
    assert usage.labour_shares(t, usage.labour_tasks(t)).select(F.spark_partition_id()).distinct().count() > 1
    got = {r.order_id: (round(r.labour_cost, 6), r.margin and round(r.margin, 6)) for r in billing.order_margins(t).collect()}
    assert got == {7: (341.0, 559.0), 8: (60.0, None), 9: (0.0, None)}


def test_final_invoices_settle_the_price(spark):
    t = load(spark, f"{data_root()}/sf0.01", "job_order", "order_price", "invoice")
    new = billing.final_invoices(t).checkpoint()
    rows = sorted(new.collect(), key=lambda r: r.order_id)
    top = max(r.invoice_id for r in t["invoice"].collect())
    assert [r.invoice_id for r in rows] == list(range(top + 1, top + 1 + len(rows))) and rows
    prices, invoiced = {}, {}
    for r in t["order_price"].collect():
        if r.employee_id is None and r.price is not None:
            prices[r.order_id] = prices.get(r.order_id, 0) + r.price
    for r in t["invoice"].collect():
        invoiced[r.order_id] = invoiced.get(r.order_id, 0) + r.amount
    finished = {r.order_id for r in t["job_order"].collect() if r.end_date and r.end_date <= billing.LAST_DAY and (r.status or "").strip().lower() == "dokončená"}
    want = {i: prices[i] - invoiced.get(i, 0) for i in finished & set(prices)}
    assert {r.order_id: r.amount for r in rows} == {i: a for i, a in want.items() if a}
    assert billing.final_invoices({**t, "invoice": t["invoice"].union(new)}).isEmpty()


def test_presence_equals_a_count_of_days(spark):
    rng, first, last = random.Random(5), date(2021, 1, 1), date(2021, 2, 20)
    day = lambda: first + timedelta(rng.randrange(70))
    rows = [(rng.randrange(3), rng.randrange(5), day(), day() if rng.random() < 0.9 else None) for _ in range(40)]
    work, use = rows[:20], rows[20:]
    t = {
        "work_assignment": spark.createDataFrame(work, "order_id long, employee_id long, date_from date, date_to date"),
        "equipment_use": spark.createDataFrame(use, "order_id long, equipment_id long, date_from date, date_to date"),
    }
    got, seen = usage.site_presence(t, last).collect(), {}
    for r in got:
        for n in range((r.to_date - r.from_date).days + 1):
            assert seen.setdefault((r.order_id, r.from_date + timedelta(n)), (r.workers, r.machines)) == (r.workers, r.machines)
    there = lambda rows, o, d: len({who for order, who, a, b in rows if order == o and a <= d <= (b or last)})
    days = {(o, first + timedelta(n)) for o in range(3) for n in range((last - first).days + 1)}
    want = {k: (there(work, *k), there(use, *k)) for k in days}
    assert seen == {k: v for k, v in want.items() if v != (0, 0)}
    ends = {(r.order_id, r.to_date + timedelta(1)): (r.workers, r.machines) for r in got}
    assert all(ends.get((r.order_id, r.from_date)) != (r.workers, r.machines) for r in got)


def test_versions_of_a_payslip(spark):
    at = lambda h: datetime(2024, 1, 1, h)
    month = date(2024, 1, 1)
    entries = [(1, at(1), None), (2, at(2), None), (3, at(3), 5), (4, at(3), 6), (5, at(4), 6), (6, at(5), None), (7, at(6), 6)]
    rows = [(i, when, 1, month, hours, None, None, None, None) for i, when, hours in entries]
    got = payroll.payslip_versions(spark.createDataFrame(rows, FEEDS["payslip_entry"].schema)).orderBy("version").collect()
    assert [(r.version, r.entry_id, r.hours_worked) for r in got] == [(1, 1, None), (2, 4, 6), (3, 6, None), (4, 7, 6)]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]
