"""Loads into the constrained tables, and the resumable intake load.

A store keeps the accepted rows of the ten tables, and what was rejected, by load:
``accepted/<table>/load=<n>`` and ``quarantine/<table>/load=<n>``.  A load only ever
adds files.  It counts once it is noted in ``loads``, so one that stopped half-way is
replaced by the next.

Tables settle parents first, and children read the accepted parent keys back from the
store, so every step starts from stored data rather than a growing plan.  Self
references (supervisors) are settled with pointer doubling: a row is accepted exactly
when no row on its supervisor chain is rejected for another reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ledgerline.functions.checksums import bank_account_valid, company_id_valid
from ledgerline.operators.chains import resolve_chains
from ledgerline.operators.joins import flag_missing_refs
from ledgerline.operators.rules import key_of, table_rules
from ledgerline.plans.common import load
from ledgerline.plans.intake import numbered_intake, stored_max_id, validated_intake, write_load
from ledgerline.session import fresh_dir, path_exists
from ledgerline.spec import TABLES, ForeignKey, TableSpec

def _rule_names(rules) -> Column:
    slots = [F.when(F.coalesce(r.violated(), F.lit(False)), F.lit(r.name)) for r in rules]
    return F.filter(F.array(*slots), lambda s: s.isNotNull()) if slots else F.array().cast("array<string>")


def _with_keys(df: DataFrame, keys: DataFrame | None, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's values in the columns of ``keys``, which holds no row twice, occur there."""
    if keys is None:
        return df.withColumn(flag, F.lit(False))
    return df.join(keys.withColumn(flag, F.lit(True)), keys.columns, "left").fillna(False, [flag])


def base_verdicts(df: DataFrame, spec: TableSpec, stored: DataFrame | None) -> DataFrame:
    """Distinct rows with the names of the row rules and the key rule that they break (``_rules``).

    A key breaks its rule when a part is null, when it stands on two different rows, or when it is ``stored``.
    """
    # Hashes skip nulls, so the places of nulls are hashed too.
    content = F.xxhash64(*spec.column_names, *(F.col(c).isNull() for c in spec.column_names))
    contents = df.groupBy(*spec.key).agg(F.min(content).alias("_least"), F.max(content).alias("_most"))
    repeated = contents.filter("_least < _most").select(*spec.key)
    flagged = _with_keys(_with_keys(df.distinct(), repeated, "_repeated"), stored, "_stored")
    wrong = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.key], F.col("_repeated") | F.col("_stored"))
    key_rule = F.when(wrong, F.array(F.lit("key"))).otherwise(F.array().cast("array<string>"))
    return flagged.select(*spec.column_names, F.concat(_rule_names(table_rules(spec)), key_rule).alias("_rules"))


def _missing_supervisors(staff: DataFrame, fk: ForeignKey, flag: str) -> DataFrame:
    """Add ``flag``: the row's supervisor is neither stored nor accepted along with it.

    On entry ``flag`` tells that the supervisor is not stored; such links are followed within the batch.
    """
    unknown = F.when(F.col(flag), F.col(fk.column))
    nodes = staff.groupBy(F.col(fk.parent_column).alias("id")).agg(
        F.max(F.size("_rules") > 0).alias("_bad"), F.first(unknown, ignorenulls=True).alias("next")
    )
    label = F.when(F.col("_bad"), "bad").when(F.col("next").isNull(), "good").alias("label")
    ends = resolve_chains(nodes.filter(F.col("id").isNotNull()).select("id", "next", label))
    # A chain without an end is a circle in which nobody is rejected.
    good = ends.filter(F.coalesce("end_label", F.lit("good")) == "good").select("id")
    return flag_missing_refs(staff.withColumnRenamed(flag, "_open"), fk.column, good, "_absent", unique=True).withColumn(
        flag, F.col("_open") & F.col("_absent")
    ).drop("_open", "_absent")


def settle_table(df: DataFrame, spec: TableSpec, stored: DataFrame | None, parents: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of one table with the sorted names of the rules they break (``rules``).

    ``stored`` has the keys of the table's own stored rows (None for a new store), ``parents`` those of every table it
    refers to.
    """
    rows = base_verdicts(df, spec, stored)
    flags = {}
    for fk in spec.foreign_keys:
        flags[fk.column] = f"_ref_{fk.column}"
        rows = flag_missing_refs(rows, fk.column, parents[fk.parent].select(fk.parent_column), flags[fk.column], unique=True)
    own = [fk for fk in spec.foreign_keys if fk.parent == spec.name]
    others = F.array(*(F.when(F.col(flags[fk.column]), F.lit(f"ref:{fk.column}")) for fk in spec.foreign_keys if fk not in own))
    if len(own) < len(flags):
        rows = rows.withColumn("_rules", F.concat("_rules", F.array_compact(others)))
    for fk in own:
        rows = _missing_supervisors(rows.checkpoint(), fk, flags[fk.column])
        rows = rows.withColumn("_rules", F.when(F.col(flags[fk.column]), F.array_append("_rules", F.lit(f"ref:{fk.column}"))).otherwise(F.col("_rules")))
    return rows.select(*spec.column_names, F.array_sort("_rules").alias("rules"))


#: Columns that are worked out when a row is stored.
DERIVED = {
    "employee": {"account_valid": lambda: bank_account_valid(F.col("bank_account"))},
    "contractor": {"company_id_valid": lambda: company_id_valid(F.col("company_id"))},
}


def finished_loads(spark: SparkSession, store: str) -> list[int]:
    """The numbers of the loads that a store is made of."""
    if not path_exists(spark, f"{store}/loads"):
        return []
    return sorted(r[0] for r in spark.read.schema("rows long, load int").parquet(f"{store}/loads").select("load").distinct().collect())


def stored_table(spark: SparkSession, store: str, name: str, loads: list[int] | None = None, part: str = "accepted") -> DataFrame:
    """The accepted rows of a table from all finished loads, or from the given ones.

    With ``part`` = 'quarantine' the rejected rows, with the rules they break.
    """
    spec = TABLES[name]
    schema = StructType(spec.schema.fields)
    if part == "quarantine":
        schema = schema.add("rules", ArrayType(StringType()))
    for column in DERIVED.get(name, {}) if part == "accepted" else ():
        schema = schema.add(column, IntegerType())
    loads = finished_loads(spark, store) if loads is None else loads
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{store}/{part}/{name}/load={n}" for n in loads))


def load_tables(spark: SparkSession, batch: dict[str, DataFrame], store: str) -> DataFrame:
    """Add a batch of new rows for any of the ten tables to a store; the first batch starts it.

    A row is accepted if it keeps every rule: those of its own values, a key that is neither repeated in the batch nor
    stored, and references to rows that are stored or accepted from the same batch, in whatever order they come. Stored
    rows never change. Identical rows count once. Returns one verdict per distinct row of the batch.
    """
    earlier = finished_loads(spark, store)
    load_id = max(earlier, default=-1) + 1
    keys = {name: stored_table(spark, store, name, earlier).select(*spec.key) for name, spec in TABLES.items()}
    verdicts = []
    for name, spec in TABLES.items():
        if name not in batch:
            continue
        settled = settle_table(batch[name].select(*spec.column_names), spec, keys[name] if earlier else None, keys).checkpoint()
        good = settled.filter(F.size("rules") == 0).drop("rules").withColumns({c: make() for c, make in DERIVED.get(name, {}).items()})
        good.write.mode("overwrite").parquet(f"{store}/accepted/{name}/load={load_id}")
        settled.filter(F.size("rules") > 0).write.mode("overwrite").parquet(f"{store}/quarantine/{name}/load={load_id}")
        keys[name] = stored_table(spark, store, name, [*earlier, load_id]).select(*spec.key)
        for part, rules in (("accepted", F.array().cast("array<string>")), ("quarantine", F.col("rules"))):
            rows = stored_table(spark, store, name, [load_id], part)
            verdicts.append(rows.select(F.lit(name).alias("table"), key_of(spec).alias("row_key"), F.lit(part == "accepted").alias("accepted"), rules.alias("rules")))
    for name in set(TABLES) - set(batch):  # every load has a folder for every table
        stored_table(spark, store, name, []).write.mode("overwrite").parquet(f"{store}/accepted/{name}/load={load_id}")
    result = reduce(DataFrame.union, verdicts)
    result.agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{store}/loads/load={load_id}")
    return result


def reload_constrained_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reload all ten tables into a new store ``out``: accepted rows, quarantine and one verdict per distinct row."""
    return load_tables(spark, load(spark, root, *TABLES), out or fresh_dir(spark, "constrained-reload"))


# -- resumable intake load ----------------------------------------------------------------------


class StopRequested(RuntimeError):
    """Raised to stop a resumable load on purpose (used to exercise restarts)."""


def resume_material_intake_load(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    increments: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the intake in ``increments`` parts of equal size, in order of intake ids; restartable.

    ``state`` is the job's durable folder: pass the same folder to restart.
    The plan (the largest stored id, the number of increments and every row's
    material id) is written once, before the first increment.  Each increment
    replaces whatever an interrupted attempt left of it and then records its
    progress; a restart skips recorded increments.  After the last one, the same
    tables are written below ``state`` as by ``load_material_intake``.
    ``stop_after`` stops the run after that many increments of this call.
    """
    state = state or fresh_dir(spark, "material-intake-resume")
    t = load(spark, root, "material_intake", "material", "job_order", "buyer")
    if not path_exists(spark, f"{state}/plan/_SUCCESS"):
        top, rows = stored_max_id(t["material"]), t["material_intake"].count()
        place = (F.col("material_id") - F.lit(top + 1)) * F.lit(increments)
        numbered = numbered_intake(t["material_intake"], top).withColumn("increment", F.floor(place / max(rows, 1)).cast("int"))
        numbered.write.mode("overwrite").partitionBy("increment").parquet(f"{state}/numbered")
        plan = spark.createDataFrame([(top, increments)], "max_material_id long, increments int")
        plan.write.mode("overwrite").parquet(f"{state}/plan")
    increments = spark.read.parquet(f"{state}/plan").first()["increments"]
    fields = numbered_intake(t["material_intake"].limit(0), 0).withColumn("increment", F.lit(0)).schema
    numbered = spark.read.schema(fields).parquet(f"{state}/numbered")
    done = set()
    if path_exists(spark, f"{state}/progress"):
        progress = spark.read.schema("last_intake_id long, increment int").parquet(f"{state}/progress")
        done = {r["increment"] for r in progress.collect()}
    parents = {
        "job_order": t["job_order"].select("order_id").distinct().checkpoint(),
        "buyer": t["buyer"].select("employee_id").distinct().checkpoint(),
    }
    todo = [i for i in range(increments) if i not in done]
    for i in todo[:stop_after]:
        step = f"{state}/validated/increment={i}"
        validated_intake(parents, numbered.filter(F.col("increment") == i)).write.mode("overwrite").parquet(step)
        last = spark.read.parquet(step).agg(F.max("intake_id").alias("last_intake_id"))
        last.write.mode("overwrite").parquet(f"{state}/progress/increment={i}")
    if stop_after is not None and stop_after < len(todo):
        raise StopRequested(f"stopped before increment {todo[stop_after]}")
    validated = spark.read.schema(validated_intake(parents, numbered).schema).parquet(f"{state}/validated")
    return write_load(spark, validated, state)
