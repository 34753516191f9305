"""Employee list queries: filter, sort, department statistics and salary ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import join_small


def employees_in_department(employees: DataFrame, department: str | None) -> DataFrame:
    """Employees whose department equals ``department`` exactly; NULL matches nothing."""
    if department is None:
        return employees.where(F.lit(False))
    return employees.where(F.col("department") == F.lit(department))


def employees_by_salary(employees: DataFrame) -> DataFrame:
    """All employees, highest salary first, NULL salaries last, ties by employee id."""
    return employees.orderBy(F.col("salary").desc_nulls_last(), F.col("employee_id").asc())


def department_salary_stats(employees: DataFrame) -> DataFrame:
    """Headcount and salary statistics per department (NULL department is its own group)."""
    return employees.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("salary").alias("salaried"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.min("salary").cast("double").alias("min_salary"),
        F.max("salary").cast("double").alias("max_salary"),
    )


def salary_rank_in_department(employees: DataFrame) -> DataFrame:
    """Rank by salary within the department, highest first; ties share a rank and leave a gap.

    The rank is computed on the distinct (department, salary) pairs with their
    head counts, not on employee rows, so a department holding a large share
    of all employees is never sorted in a single task; the ranks are joined
    back on the pair.  NULL salaries get a NULL rank.
    """
    pairs = (
        employees.where(F.col("salary").isNotNull())
        .groupBy("department", "salary")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    higher_first = Window.partitionBy("department").orderBy(F.col("salary").desc())
    earlier = higher_first.rowsBetween(Window.unboundedPreceding, -1)
    ranks = pairs.select(
        F.col("department").alias("rank_department"),
        F.col("salary").alias("rank_salary"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.lit(1)).cast("int").alias("salary_rank"),
    )
    people = employees.select("employee_id", "department", "salary")
    joined = join_small(
        people,
        ranks,
        on=[F.col("department").eqNullSafe(F.col("rank_department")),
            F.col("salary") == F.col("rank_salary")],
        how="left",
    )
    return joined.select("employee_id", "department", "salary", "salary_rank")
