"""Queries over the ``employees`` and ``divisions`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runstats.operators import tables as t
from runstats.plans.tables import load
from runstats.session import scratch_path


def _emp(spark, tables_dir) -> DataFrame:
    return load(spark, tables_dir, "employees")


def _div(spark, tables_dir) -> DataFrame:
    return load(spark, tables_dir, "divisions")


def employee_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with their division's name and region; unknown divisions drop."""
    return t.with_division(_emp(spark, tables_dir), _div(spark, tables_dir))


def employee_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with their manager's name."""
    emp = _emp(spark, tables_dir)
    return t.with_manager(emp.select(*t.EMPLOYEE_COLUMNS), emp)


def table_contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that breaks the declared rules of either table."""
    return t.violations(_emp(spark, tables_dir), t.EMPLOYEE_CONTRACT).unionByName(
        t.violations(_div(spark, tables_dir), t.DIVISION_CONTRACT))


def employee_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee rows checked against the declared rules, values unchanged."""
    return t.conform(_emp(spark, tables_dir).select(*t.EMPLOYEE_COLUMNS), t.EMPLOYEE_CONTRACT)


def third_highest_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee with the third highest salary."""
    return t.nth_highest_salary(_emp(spark, tables_dir), _div(spark, tables_dir), 3)


def third_highest_per_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The third highest paid employee of each division."""
    return t.nth_highest_salary_per_division(_emp(spark, tables_dir), _div(spark, tables_dir), 3)


def unresolved_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Division and manager ids that point at nothing."""
    return t.unresolved_references(_emp(spark, tables_dir), _div(spark, tables_dir))


def reporting_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth, top manager, broken chains and loops of the manager links."""
    return t.reporting_chain(_emp(spark, tables_dir))


def write_employee_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write the checked employee table and its rule violations under ``out_dir``."""
    out_dir = out_dir or scratch_path(spark, "employee-load")
    loaded = employee_table_load(spark, tables_dir)
    viol = t.violations(_emp(spark, tables_dir), t.EMPLOYEE_CONTRACT)
    paths = {"employees": f"{out_dir}/employees", "violations": f"{out_dir}/violations"}
    loaded.write.mode("overwrite").parquet(paths["employees"])
    viol.write.mode("overwrite").parquet(paths["violations"])
    return paths


def loaded_employee_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the checked load and read the written employee table back."""
    paths = write_employee_load(spark, tables_dir, out_dir)
    return spark.read.parquet(paths["employees"]).select(*t.EMPLOYEE_COLUMNS, F.col("valid"))
