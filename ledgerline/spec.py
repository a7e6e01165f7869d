"""Table specifications: columns, declared types, widths, keys and references.

The ten tables of the construction firm are described here as plain Python
values.  Every constraint job (audits, constrained loads, deletes) reads its
rules from these specs, so a new table only needs a new ``TableSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(18, 3)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None  # maximum UTF-8 bytes of a text column
    digits: int | None = None  # maximum decimal digits of a number column


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "set_null" or "restrict"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _s(name, width=None, required=False):
    return Column(name, T.StringType(), required=required, width=width)


def _l(name, digits=None, required=False):
    return Column(name, T.LongType(), required=required, digits=digits)


def _i(name, digits=None, required=False):
    return Column(name, T.IntegerType(), required=required, digits=digits)


def _d(name, required=False):
    return Column(name, T.DateType(), required=required)


CLIENT = TableSpec(
    "client",
    (
        _l("client_id", 10, True),
        _s("last_name", 64, True),
        _s("first_name", 64, True),
        _s("title", 32),
        _s("phone", 16, True),
        _s("email", 64, True),
        _s("street", 64, True),
        _s("city", 64, True),
        _s("postal_code", 5, True),
    ),
    ("client_id",),
)

JOB_ORDER = TableSpec(
    "job_order",
    (
        _l("order_id", 8, True),
        _s("street", 64, True),
        _s("city", 64, True),
        _s("postal_code", 5, True),
        _d("start_date"),
        _d("end_date"),
        _s("description", 500),
        _s("status", 32),
        _d("last_modified"),
        _s("spec_path", 255),
        _l("client_id", 10, True),
    ),
    ("order_id",),
    (ForeignKey("client_id", "client", "client_id", "restrict"),),
)

EMPLOYEE = TableSpec(
    "employee",
    (
        _l("employee_id", 8, True),
        _s("last_name", 32, True),
        _s("first_name", 32, True),
        _s("title", 32),
        _s("specialty", 64, True),
        _s("phone", 16, True),
        _s("email", 32, True),
        _s("bank_account", 22, True),
        _i("payment_ref", 8),
    ),
    ("employee_id",),
)

CONTRACTOR = TableSpec(
    "contractor",
    (
        _l("employee_id", 8, True),
        _s("company_id", 8, True),
        _s("tax_id", 12, True),
        _s("company_name", 64, True),
    ),
    ("employee_id",),
    (ForeignKey("employee_id", "employee", "employee_id", "cascade"),),
)

STAFF = TableSpec(
    "staff",
    (
        _l("employee_id", 8, True),
        _s("health_card", 32),
        _d("birth_date", True),
        _i("hourly_rate", 8, True),
        _s("workload", 16, True),
        Column("paid_leave_days", MONEY, required=True),
        Column("unpaid_leave_days", MONEY, required=True),
        _s("street", 32, True),
        _s("city", 32, True),
        _s("postal_code", 5, True),
        _s("id_card", 8, True),
        _d("hire_date", True),
        _d("termination_date"),
        _l("supervisor_id"),
    ),
    ("employee_id",),
    (
        ForeignKey("employee_id", "employee", "employee_id", "cascade"),
        ForeignKey("supervisor_id", "staff", "employee_id", "set_null"),
    ),
)

BUYER = TableSpec(
    "buyer",
    (_l("employee_id", 8, True),),
    ("employee_id",),
    (ForeignKey("employee_id", "staff", "employee_id", "cascade"),),
)

WORK_ASSIGNMENT = TableSpec(
    "work_assignment",
    (
        _l("order_id", 8, True),
        _l("employee_id", 8, True),
        _d("date_from", True),
        _d("date_to"),
        _s("work_kind", 500, True),
    ),
    ("order_id", "employee_id"),
    (
        ForeignKey("order_id", "job_order", "order_id", "cascade"),
        ForeignKey("employee_id", "employee", "employee_id", "cascade"),
    ),
)

PAYSLIP = TableSpec(
    "payslip",
    (
        _d("period", True),
        _i("hours_worked", 5),
        Column("wage", MONEY),
        _i("paid_leave", 2),
        _i("unpaid_leave", 2),
        _i("bonus", 8),
        _l("employee_id", 8, True),
    ),
    ("employee_id", "period"),
    (ForeignKey("employee_id", "employee", "employee_id", "cascade"),),
)

EQUIPMENT = TableSpec(
    "equipment",
    (
        _l("equipment_id", None, True),
        _s("kind", 32, True),
        Column("price", MONEY, required=True),
        _s("condition", 500, True),
        _d("purchase_date", True),
        _s("contract_path", 255),
        _l("employee_id", 8, True),
    ),
    ("equipment_id",),
    (ForeignKey("employee_id", "buyer", "employee_id", "restrict"),),
)

MATERIAL = TableSpec(
    "material",
    (
        _l("material_id", 8, True),
        _l("order_id", 8, True),
        _l("employee_id", 8, True),
        _s("kind", 32, True),
        Column("quantity", QUANTITY, required=True),
        _s("unit", 16, True),
        Column("price", MONEY, required=True),
        _s("vendor", 32),
        _d("order_date", True),
        _s("contract_path", 255),
    ),
    ("material_id",),
    (
        ForeignKey("order_id", "job_order", "order_id", "cascade"),
        ForeignKey("employee_id", "buyer", "employee_id", "cascade"),
    ),
)

# Parents come before children: loading in this order lets every reference
# be resolved against tables that are already settled.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        CLIENT,
        JOB_ORDER,
        EMPLOYEE,
        CONTRACTOR,
        STAFF,
        BUYER,
        WORK_ASSIGNMENT,
        PAYSLIP,
        EQUIPMENT,
        MATERIAL,
    )
}

# The payslip key as literally declared in the source schema: the date alone.
PAYSLIP_LITERAL_KEY = ("period",)

MATERIAL_INTAKE = TableSpec(
    "material_intake",
    (
        Column("intake_id", T.LongType(), required=True),
        Column("received_at", T.TimestampType(), required=True),
        _s("order_id"),
        _s("employee_id"),
        _s("kind"),
        _s("quantity"),
        _s("unit"),
        _s("price"),
        _s("vendor"),
        _s("order_date"),
        _s("contract_path"),
    ),
    ("intake_id",),
)

PAYSLIP_ENTRY = TableSpec(
    "payslip_entry",
    (
        Column("entry_id", T.LongType(), required=True),
        Column("entered_at", T.TimestampType(), required=True),
        _l("employee_id"),
        _d("period"),
        _i("hours_worked"),
        Column("wage", MONEY),
        _i("paid_leave"),
        _i("unpaid_leave"),
        _i("bonus"),
    ),
    ("entry_id",),
)

FEEDS: dict[str, TableSpec] = {t.name: t for t in (MATERIAL_INTAKE, PAYSLIP_ENTRY)}

# Prices, invoices, payments and the use of machines. No constraints are declared for them.
RECORDS: dict[str, TableSpec] = {
    t.name: t
    for t in (
        TableSpec("order_price", (_l("order_id"), _l("employee_id"), Column("price", MONEY)), ("order_id", "employee_id")),
        TableSpec(
            "invoice",
            (_l("invoice_id"), _l("order_id"), _d("issued_on"), _d("due_on"), Column("amount", MONEY)),
            ("invoice_id",),
        ),
        TableSpec("client_payment", (_l("payment_id"), _l("client_id"), _d("paid_on"), Column("amount", MONEY)), ("payment_id",)),
        TableSpec(
            "equipment_use",
            (_l("use_id"), _l("equipment_id"), _l("order_id"), _d("date_from"), _d("date_to")),
            ("use_id",),
        ),
    )
}


def spec_for(name: str) -> TableSpec:
    return (TABLES | FEEDS | RECORDS)[name]
