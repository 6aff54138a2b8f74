"""The dashboard figures for every slice of plans and courses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ratio
from .reports import is_verified, workload_ok

APPROVED = "AC"
_SLICE = ["slice", "value"]
_COUNTS = ["plans", "verified", "wrong", "courses", "approved", "described"]


def _pairs(name: str, df: DataFrame, value: str, *ids: str) -> DataFrame:
    return df.select(F.lit(name).alias("slice"), F.col(value).cast("string").alias("value"), *ids).where(F.col("value").isNotNull())


def _all(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def kpis_by_slice(
    plans: DataFrame, bridge: DataFrame, states: DataFrame, editors: DataFrame, units: DataFrame,
    descriptions: DataFrame, study_years: DataFrame,
) -> DataFrame:
    """The four figures by programme and year, level, programme unit, course unit, editor and study year.

    ``bridge`` pairs courses with plans (``wp_id``, ``up_id``), ``states`` holds the
    latest state per course, ``editors`` and ``units`` list courses by
    ``editor_id`` and ``fak_id``, ``study_years`` by ``year`` (``course_id``, ``ap_isu_id``).

    Everything that leads from a slice to a plan or a course is reduced to
    distinct pairs of ids; the figures, summed per id before, are joined last.
    A plan or course counts once per slice value, however many links lead to it.
    """
    one = F.lit(1)
    plan = plans.groupBy("app_isu_id", "year", "qualification").agg(
        F.count(one).alias("plans"),
        F.count(F.when(is_verified(F.col("on_check")), one)).alias("verified"),
        F.count(F.when(~workload_ok(F.col("qualification"), F.col("laboriousness")), one)).alias("wrong"),
    ).withColumn("programme_year", F.concat(F.col("app_isu_id").cast("string"), F.lit("/"), F.col("year").cast("string")))
    course = states.select(
        F.col("id").alias("wp_id"),
        one.cast("bigint").alias("courses"),
        F.coalesce((F.col("status") == APPROVED).cast("bigint"), F.lit(0)).alias("approved"),
        F.coalesce((F.col("description") != "").cast("bigint"), F.lit(0)).alias("described"),
    )
    bridge = bridge.select("wp_id", F.col("up_id").alias("app_isu_id")).dropna().distinct()
    units_of_plans = descriptions.select(F.col("id").alias("app_isu_id"), "faculty_name").distinct()

    # rows of a programme's own year or level; every other slice takes all rows of a programme
    by_row = _all(*[_pairs(n, plan, c, "app_isu_id", "plans", "verified", "wrong") for n, c in (("programme_year", "programme_year"), ("level", "qualification"))])
    by_unit = _pairs("programme_unit", units_of_plans.join(plan.select("app_isu_id").distinct(), "app_isu_id"), "faculty_name", "app_isu_id")
    from_plans = _all(by_row.select(*_SLICE, "app_isu_id"), by_unit).distinct()
    from_courses = _all(_pairs("course_unit", units, "fak_id", "wp_id"), _pairs("editor", editors, "editor_id", "wp_id")).distinct()
    year_plans = _pairs("study_year", study_years, "year", F.col("ap_isu_id").alias("app_isu_id"))
    year_courses = _pairs("study_year", study_years, "year", F.col("course_id").alias("wp_id"))

    plan_ids = _all(by_unit, from_courses.join(bridge, "wp_id").select(*_SLICE, "app_isu_id"), year_plans).distinct()
    course_ids = _all(from_plans.join(bridge, "app_isu_id").select(*_SLICE, "wp_id"), from_courses, year_courses).distinct()
    whole_plan = plan.groupBy("app_isu_id").agg(*[F.sum(c).alias(c) for c in _COUNTS[:3]])
    facts = by_row.drop("app_isu_id").unionByName(plan_ids.join(whole_plan, "app_isu_id").drop("app_isu_id"))
    facts = facts.unionByName(course_ids.join(course, "wp_id").drop("wp_id"), allowMissingColumns=True)
    n = facts.groupBy(*_SLICE).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS])
    return n.select(
        *_SLICE,
        "plans", ratio(F.col("verified"), F.col("plans")).alias("verified_share"), ratio(F.col("wrong"), F.col("plans")).alias("wrong_workload_share"),
        "courses", ratio(F.col("approved"), F.col("courses")).alias("approved_share"), ratio(F.col("described"), F.col("courses")).alias("described_share"),
    )
