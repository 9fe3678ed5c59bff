"""Employee and division tables: checked loads, lookups and N-th-highest queries.

Ids are text and are matched exactly: case, white space and leading zeros
count.  Joins are plain equi-joins; Spark broadcasts the division list when
its measured size allows and shuffles otherwise, and adaptive execution
splits a manager or division that holds a large share of all employees.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from runstats.session import cut_lineage


@dataclass(frozen=True)
class ColumnRule:
    column: str
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableContract:
    """Declared column rules of a table (``NOT NULL`` and ``VARCHAR(n)``)."""

    name: str
    key: str
    rules: tuple[ColumnRule, ...]


# Declared rules of the employee and division tables: NOT NULL and VARCHAR(n) lengths.
EMPLOYEE_CONTRACT = TableContract("employees", "employee_id", (
    ColumnRule("employee_id", not_null=True, max_length=9),
    ColumnRule("employee_name", max_length=9),
    ColumnRule("division_id", not_null=True, max_length=7),
    ColumnRule("manager_id", max_length=9),
))
DIVISION_CONTRACT = TableContract("divisions", "division_id", (
    ColumnRule("division_id", not_null=True, max_length=7),
    ColumnRule("division_name", not_null=True, max_length=10),
    ColumnRule("division_region", not_null=True, max_length=7),
))

EMPLOYEE_COLUMNS = ("employee_id", "employee_name", "division_id", "manager_id", "salary")


def _breaks(rule: ColumnRule):
    """Boolean columns: does the value break NOT NULL, does it break the length rule."""
    c = F.col(rule.column)
    nn = c.isNull() if rule.not_null else F.lit(False)
    ln = (F.char_length(c) > rule.max_length) if rule.max_length is not None else F.lit(False)
    return nn, F.coalesce(ln, F.lit(False))


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """The rows unchanged, plus ``valid`` = the row breaks no declared rule.

    Values are never cut or trimmed; lengths count Unicode characters.
    """
    broken = [x for r in contract.rules for x in _breaks(r)]
    return df.withColumn("valid", ~reduce(lambda a, b: a | b, broken))


def violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Every ``(table, row_key, column, rule, value)`` that breaks a declared rule, once."""
    parts = []
    for r in contract.rules:
        nn, ln = _breaks(r)
        parts.append(F.when(nn, F.struct(F.lit(r.column).alias("column"), F.lit("not_null").alias("rule"),
                                         F.lit(None).cast("string").alias("value"))))
        parts.append(F.when(ln, F.struct(F.lit(r.column).alias("column"), F.lit("max_length").alias("rule"),
                                         F.col(r.column).cast("string").alias("value"))))
    found = df.select(F.col(contract.key).cast("string").alias("row_key"),
                      F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("_v"))
    return found.select(F.lit(contract.name).alias("table"), "row_key", "_v.column", "_v.rule", "_v.value").distinct()


def with_division(employees: DataFrame, divisions: DataFrame) -> DataFrame:
    """Inner join on exactly equal ``division_id``; every matching pair is a row."""
    d = divisions.select("division_id", "division_name", "division_region")
    return employees.select(*EMPLOYEE_COLUMNS).join(d, "division_id").select(
        *EMPLOYEE_COLUMNS, "division_name", "division_region")


def manager_names(employees: DataFrame) -> DataFrame:
    """One name per employee id: the smallest non-NULL name among its rows."""
    return employees.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.min("employee_name").alias("manager_name"))


def with_manager(df: DataFrame, employees: DataFrame, id_col: str = "manager_id", few: bool = False) -> DataFrame:
    """Attach ``manager_name`` for ``id_col``, keeping rows without a manager.

    ``few`` says that ``df`` has a handful of rows (such as a single pick);
    the employee table is then first cut to those managers with a broadcast
    semi-join, so only their rows are aggregated.
    """
    emp = employees
    if few:
        wanted = F.broadcast(df.select(F.col(id_col).alias("_want")).where(F.col("_want").isNotNull()).distinct())
        emp = employees.join(wanted, F.col("employee_id") == F.col("_want"), "left_semi")
    m = manager_names(emp).withColumnRenamed("employee_id", "_mid")
    return df.join(m, F.col(id_col) == F.col("_mid"), "left").drop("_mid")


def salary_pairs(employees: DataFrame, divisions: DataFrame) -> DataFrame:
    """Employees with a salary joined to their division."""
    return with_division(employees.where(F.col("salary").isNotNull()), divisions)


def nth_highest(df: DataFrame, n: int, order) -> DataFrame:
    """The n-th row in ``order`` (rows are counted, not distinct values); empty if fewer.

    Planned as a bounded top-``n`` per task followed by one final pick, so no
    full sort of the table is needed.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.orderBy(*order).offset(n - 1).limit(1)


def salary_order():
    """Highest salary first; ties by employee id, then division name."""
    return [F.col("salary").desc(), F.col("employee_id").asc(), F.col("division_name").asc()]


def nth_highest_salary(employees: DataFrame, divisions: DataFrame, n: int = 3) -> DataFrame:
    """The employee with the n-th highest salary, with division, region and manager."""
    pick = nth_highest(salary_pairs(employees, divisions), n, salary_order())
    # The pick is at most one row, so broadcasting it is bounded.
    out = with_manager(pick, employees, few=True)
    return out.select(F.col("employee_name").alias("name"), "salary", F.col("division_name").alias("division"),
                      F.col("division_region").alias("region"), "manager_id", "manager_name")


def nth_highest_salary_per_division(employees: DataFrame, divisions: DataFrame, n: int = 3) -> DataFrame:
    """The n-th highest paid employee of each division; divisions with fewer pairs give no row.

    ``row_number() <= n`` lets Spark keep only each partition's local top-n
    of every division before the shuffle.
    """
    w = Window.partitionBy("division_id").orderBy(*salary_order())
    ranked = salary_pairs(employees, divisions).withColumn("_rn", F.row_number().over(w))
    pick = ranked.where(F.col("_rn") <= n).where(F.col("_rn") == n)
    out = with_manager(pick, employees)
    return out.select("division_id", "employee_id", F.col("employee_name").alias("name"), "salary",
                      F.col("division_name").alias("division"), F.col("division_region").alias("region"),
                      "manager_id", "manager_name")


def unresolved_references(employees: DataFrame, divisions: DataFrame) -> DataFrame:
    """Employee rows whose division or manager id matches no row, once per ``(employee_id, column, value)``."""
    div_ids = divisions.select(F.col("division_id").alias("_k")).distinct()
    emp_ids = employees.select(F.col("employee_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    bad_div = employees.where(F.col("division_id").isNotNull()).join(
        div_ids, F.col("division_id") == F.col("_k"), "left_anti").select(
        "employee_id", F.lit("division_id").alias("column"), F.col("division_id").alias("value"))
    bad_mgr = employees.where(F.col("manager_id").isNotNull()).join(
        emp_ids, F.col("manager_id") == F.col("_k"), "left_anti").select(
        "employee_id", F.lit("manager_id").alias("column"), F.col("manager_id").alias("value"))
    return bad_div.unionByName(bad_mgr).distinct()


def reporting_chain(employees: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow manager links to the top by pointer jumping.

    Nodes are the distinct employee ids; a node's manager is the smallest
    manager id among its rows.  Each round joins every unfinished node with
    the node it points at and doubles the distance covered, so a chain of
    length L finishes in about log2(L) rounds of distributed joins.  Nodes
    that still point somewhere when a round finishes nobody are on, or lead
    into, a cycle.  Lineage is cut after each round.
    """
    nodes = employees.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.min("manager_id").alias("_mgr"))
    ids = nodes.select(F.col("employee_id").alias("_mid"))
    start = nodes.join(ids, F.col("_mgr") == F.col("_mid"), "left")
    # ptr: the node reached so far is not a terminal; top/dangling: set once a terminal is reached.
    state = start.select(
        "employee_id",
        F.when(F.col("_mid").isNotNull(), F.col("_mgr")).alias("ptr"),
        F.when(F.col("_mid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
        F.when(F.col("_mid").isNull(), F.col("employee_id")).alias("top_id"),
        F.when(F.col("_mid").isNull(), F.col("_mgr").isNotNull()).alias("dangling"))
    state = cut_lineage(state)
    active = state.where(F.col("ptr").isNotNull()).count()
    for _ in range(max_rounds):
        if active == 0:
            break
        t = state.select(F.col("employee_id").alias("_t"), F.col("ptr").alias("_tptr"), F.col("dist").alias("_tdist"),
                         F.col("top_id").alias("_ttop"), F.col("dangling").alias("_tdang"))
        moving = state.where(F.col("ptr").isNotNull()).join(t, F.col("ptr") == F.col("_t"))
        moved = moving.select(
            "employee_id", F.col("_tptr").alias("ptr"), (F.col("dist") + F.col("_tdist")).alias("dist"),
            F.when(F.col("_tptr").isNull(), F.col("_ttop")).alias("top_id"),
            F.when(F.col("_tptr").isNull(), F.col("_tdang")).alias("dangling"))
        state = cut_lineage(state.where(F.col("ptr").isNull()).unionByName(moved))
        now = state.where(F.col("ptr").isNotNull()).count()
        if now == active:
            break
        active = now
    cyc = F.col("ptr").isNotNull()
    return state.select(
        "employee_id", F.when(~cyc, F.col("dist")).cast("int").alias("depth"),
        F.when(~cyc, F.col("top_id")).alias("top_id"), F.when(~cyc, F.col("dangling")).alias("dangling"),
        cyc.alias("in_cycle"))
