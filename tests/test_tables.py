"""Employee and division operators on a small directory with ties, gaps and odd rows."""

import pytest

from runstats.operators import tables as t

EMP = "employee_id string, employee_name string, division_id string, manager_id string, salary int"
DIV = "division_id string, division_name string, division_region string"
# Made up for the tests: a chain of three, a team of its own, a tie in salary, and a division without staff.
DIVISIONS = [("d_scan", "Scanning", "Porto"), ("d_ocr", "OCR", "Tartu"), ("d_qa", "Checks", "Tartu"), ("d_idle", "Spare", None)]
EMPLOYEES = [("000000310", "Wim_Aalders", "d_ocr", "000000320", 40000),
             ("000000320", "Noor_Sayed", "d_ocr", "000000330", 55000),
             ("000000330", "Li_Chen", "d_qa", None, 55000),
             ("000000340", "Joao_Reis", "d_scan", "000000350", 47500),
             ("000000350", "Ada_Obi", "d_scan", None, 47500),
             ("000000360", "Sven_Holm", "d_scan", "000000350", 30000),
             ("000000370", "Mia_Kok", "d_qa", "000000330", None)]


def frames(spark, emp=EMPLOYEES, div=DIVISIONS):
    return spark.createDataFrame(emp, EMP), spark.createDataFrame(div, DIV)


@pytest.mark.parametrize("n,expected", [
    (1, ("Noor_Sayed", 55000, "OCR", "Tartu", "000000330", "Li_Chen")),  # a tie goes to the smaller id
    (2, ("Li_Chen", 55000, "Checks", "Tartu", None, None)),
    (3, ("Joao_Reis", 47500, "Scanning", "Porto", "000000350", "Ada_Obi")),
    (6, ("Sven_Holm", 30000, "Scanning", "Porto", "000000350", "Ada_Obi")),
    (7, None)])  # a missing salary has no rank
def test_nth_highest_salary(spark, n, expected):
    found = t.nth_highest_salary(*frames(spark), n).collect()
    assert [tuple(r) for r in found] == ([expected] if expected else [])


def test_nth_highest_salary_per_division(spark):
    found = t.nth_highest_salary_per_division(*frames(spark), 2).collect()
    assert {r.division_id: r.name for r in found} == {"d_ocr": "Wim_Aalders", "d_scan": "Ada_Obi"}


def test_declared_rules(spark):
    emp = [("000000310", "Short", "d_ocr", None, 1), ("0000000311", "Name_of_ten", None, None, 1), ("000000312", None, "division", None, 1)]
    e, d = frames(spark, emp)
    broken = {(r.row_key, r.column, r.rule) for r in t.violations(e, t.EMPLOYEE_CONTRACT).collect()}
    assert broken == {("0000000311", "employee_id", "max_length"), ("0000000311", "employee_name", "max_length"),
                      ("0000000311", "division_id", "not_null"), ("000000312", "division_id", "max_length")}
    assert {(r.column, r.rule) for r in t.violations(d, t.DIVISION_CONTRACT).collect()} == {("division_region", "not_null")}
    assert [r.valid for r in t.conform(e, t.EMPLOYEE_CONTRACT).orderBy("employee_id").collect()] == [False, True, False]


def test_repeated_and_dangling_keys(spark):
    emp = EMPLOYEES + [("000000310", "Wim_Aalders", "d_ocr", "000000320", 41000),  # loaded again with a raise
                       ("9", "Lone", "D_OCR", "404", 5)]  # neither division nor manager exists
    e, d = frames(spark, emp, DIVISIONS + [("d_qa", "Checks ", "Tartu")])
    joined = t.with_division(e, d)
    assert joined.where("division_id = 'd_qa'").count() == 4 and joined.where("division_id = 'd_ocr'").count() == 3
    assert {(r.employee_id, r.column, r.value) for r in t.unresolved_references(e, d).collect()} == {
        ("9", "division_id", "D_OCR"), ("9", "manager_id", "404")}


def test_reporting_chain(spark):
    loop = [("a1", "A", "d_qa", "a2", 1), ("a2", "B", "d_qa", "a3", 1), ("a3", "C", "d_qa", "a1", 1), ("a4", "D", "d_qa", "gone", 1)]
    e, _ = frames(spark, EMPLOYEES + loop)
    chain = {r.employee_id: r for r in t.reporting_chain(e).collect()}
    assert {k: (r.depth, r.top_id) for k, r in chain.items() if k.startswith("0") and r.depth} == {
        "000000310": (2, "000000330"), "000000320": (1, "000000330"), "000000340": (1, "000000350"),
        "000000360": (1, "000000350"), "000000370": (1, "000000330")}
    assert all(chain[k].in_cycle and chain[k].depth is None for k in ("a1", "a2", "a3"))
    assert chain["a4"].dangling and not chain["000000330"].dangling
