"""The seven reports on workers, orders and purchases, and deletes, on hand-worked rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import data_root
from ledgerline.plans import deletes, intake, reports
from ledgerline.plans.common import load
from seed import make, seed_tables


def ids(df, col="employee_id"):
    return sorted(r[col] for r in df.collect())


def test_reports(spark):
    t = seed_tables(spark)
    assert ids(reports.materials_of_order(t, 31), "material_id") == [501, 502]
    assert ids(reports.expensive_equipment_buyers(t)) == [14]
    assert ids(reports.employees_in_city(t, "Zlín")) == [11, 14]
    costs = {r.order_id: (r.city, r.material_cost) for r in reports.material_cost(t).collect()}
    assert costs[31] == ("Zlín", Decimal("317.75")) and costs[33] == ("Opava", Decimal("100.00"))
    assert {r.employee_id: r.order_count for r in reports.order_counts(t).collect()} == {11: 2, 12: 0, 13: 0, 14: 1, 15: 0, 16: 1}
    assert ids(reports.assigned_employees(t)) == [11, 14, 16]
    assert ids(reports.staff_in_site_cities(t)) == [13, 15]


def outcomes(df):
    return sorted((r.table, r.row_key, r.outcome) for r in df.collect())


def test_delete_client_blocked(spark, tmp_path):
    t = seed_tables(spark)
    run = lambda client: outcomes(deletes.delete_rows(spark, t, "client", deletes._ids([client], "client_id", spark), str(tmp_path / str(client))))
    assert run(5) == [("job_order", "31", "blocking"), ("job_order", "32", "blocking"), ("job_order", "33", "blocking")]
    assert not (tmp_path / "5").exists()
    assert run(6) == [("client", "6", "deleted")]


def test_delete_order(spark, tmp_path):
    t = seed_tables(spark)
    got = outcomes(deletes.delete_rows(spark, t, "job_order", deletes._ids([33], "order_id", spark), str(tmp_path / "o")))
    assert got == [("job_order", "33", "deleted"), ("material", "503", "deleted"), ("material", "504", "deleted"),
                   ("work_assignment", "33|16", "deleted")]
    assert spark.read.parquet(str(tmp_path / "o" / "material")).count() == 2


def test_delete_employees(spark, tmp_path):
    t = seed_tables(spark)
    run = lambda ids_, d: outcomes(deletes.delete_rows(spark, t, "employee", deletes._ids(ids_, "employee_id", spark), str(tmp_path / d)))
    assert run([12], "a") == [("contractor", "12", "deleted"), ("employee", "12", "deleted")]
    assert run([13], "b") == [("equipment", "71", "blocking")]
    assert not (tmp_path / "b").exists()
    # A contractor row without an employee row is no one's child.
    assert run([99], "c") == []
    assert spark.read.parquet(str(tmp_path / "c" / "contractor")).count() == 3
    t["equipment"] = t["equipment"].filter("employee_id <> 13")
    assert run([13], "d") == [("buyer", "13", "deleted"), ("employee", "13", "deleted"), ("material", "501", "deleted"),
                              ("staff", "13", "deleted"), ("staff", "14", "supervisor_cleared")]
    staff = {r.employee_id: r.supervisor_id for r in spark.read.parquet(str(tmp_path / "d" / "staff")).collect()}
    assert staff == {14: None, 15: 16, 16: None}


def test_delete_impact(spark):
    impact = {r.employee_id: r for r in deletes.single_delete_impact(seed_tables(spark)).collect()}
    assert impact[14].blocked and impact[14].blocking_equipment == 2
    assert impact[13].blocked and impact[13].cleared_supervisors == 1
    assert not impact[16].blocked and impact[16].removed_rows == 4 and impact[16].cleared_supervisors == 1


def test_payment_refs_go_on_from_the_largest_one(spark):
    stored = [(1, 10000009), (1, 10000005), (2, None), (3, None)]
    rows = make(spark, "employee", [{"employee_id": i, "payment_ref": r} for i, r in stored])
    got = {(r.employee_id, r.payment_ref, r.assigned) for r in intake.payment_refs(rows).collect()}
    assert got == {(1, 10000005, False), (2, 10000010, True), (3, 10000011, True)}
    full = make(spark, "employee", [{"employee_id": 1, "payment_ref": 99999998}, {"employee_id": 2}, {"employee_id": 3}])
    with pytest.raises(ValueError):
        intake.payment_refs(full)


def test_deletes_start_from_any_table(spark, tmp_path):
    t = seed_tables(spark)
    run = lambda table, column, value: outcomes(deletes.delete_rows(spark, t, table, deletes._ids([value], column, spark), str(tmp_path / f"{table}{value}")))
    assert run("buyer", "employee_id", 13) == [("equipment", "71", "blocking")]
    assert run("equipment", "equipment_id", 71) == [("equipment", "71", "deleted")]
    assert run("staff", "employee_id", 16) == [("staff", "15", "supervisor_cleared"), ("staff", "16", "deleted")]
    left = {r.employee_id: r.supervisor_id for r in spark.read.parquet(str(tmp_path / "staff16" / "staff")).collect()}
    assert left == {13: None, 14: 13, 15: None}


def test_rows_of_several_tables_go_together(spark, tmp_path):
    """A row that would forbid the delete of another may go along with it."""
    t = seed_tables(spark)
    keys = lambda *values: spark.createDataFrame([(v,) for v in values], "row_key string")
    run = lambda d, **named: outcomes(deletes.delete_keys(spark, t, {n: keys(*v) for n, v in named.items()}, str(tmp_path / d)))
    assert run("a", staff=["13"]) == [("equipment", "71", "blocking")]
    assert run("b", staff=["13", "404"], equipment=["71"]) == [
        ("buyer", "13", "deleted"), ("equipment", "71", "deleted"), ("material", "501", "deleted"), ("staff", "13", "deleted"),
        ("staff", "14", "supervisor_cleared"),
    ]
    assert run("c", client=["5"], job_order=["31", "32"]) == [("job_order", "33", "blocking")]
    assert not (tmp_path / "c").exists()
    got = run("d", client=["5"], job_order=["31", "32", "33"], work_assignment=["31|11"])
    assert ("client", "5", "deleted") in got and ("material", "503", "deleted") in got and all(o == "deleted" for *_, o in got)
    assert run("e", payslip=["1|2020-01-01"]) == []


def test_rows_to_delete_are_given_as_text(spark):
    root = f"{data_root()}/sf0.001"
    got = outcomes(deletes.delete_table_rows(spark, root))
    assert {o for *_, o in got} == {"deleted", "supervisor_cleared"} and {"staff", "equipment"} <= {n for n, *_ in got}
    with pytest.raises(ValueError):
        deletes.delete_table_rows(spark, root, spark.createDataFrame([("stuff", "1")], "`table` string, row_key string"))


def test_staff_in_site_cities_by_a_plain_loop(spark):
    root = f"{data_root()}/sf0.01"
    t = load(spark, root, "employee", "staff", "job_order")
    sites = {r.city for r in t["job_order"].collect() if r.city is not None}
    living = {r.employee_id for r in t["staff"].collect() if r.city in sites}
    want = {(r.employee_id, r.first_name, r.last_name) for r in t["employee"].collect() if r.employee_id in living}
    got = [(r.employee_id, r.first_name, r.last_name) for r in reports.employees_living_in_order_city(spark, root).collect()]
    assert set(got) == want and len(got) == len(want) > 0
