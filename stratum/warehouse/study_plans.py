"""Study plans: their disciplines, revisions, assessments, people and yearly figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import ratio
from .detail import build_plans
from .reports import is_verified, workload_ok
from .slices import APPROVED
from .staging import WP, course_elements

_NUMBERS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _sorted_list(column: str) -> Column:
    """All values of a group in code-point order, joined; NULL for none."""
    values = F.sort_array(F.collect_list(column))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def build_plan_disciplines(blocks: DataFrame) -> DataFrame:
    """One row per discipline and semester of the staged ``disciplines_blocks``.

    Positions count from 1. Credits that are no number are NULL; a discipline
    without credits keeps one row, without a semester.
    """

    def inside(df: DataFrame, array: Column, number: str, *keep: str) -> DataFrame:
        members = df.select(*keep, F.posexplode(J.elements(array)).alias("_at", "_in"))
        return members.where(J.is_object(F.col("_in"))).select(*keep, (F.col("_at") + 1).alias(number), "_in")

    def named(df: DataFrame, name: str, path: str) -> DataFrame:
        return df.withColumn(name, J.text_field(F.col("_in"), path))

    block = named(inside(blocks, J.parse("disciplines_blocks"), "block_no", "id"), "block_name", "$.name")
    keep = ["id", "block_no", "block_name"]
    module = named(inside(block, J.field(F.col("_in"), "$.modules_in_discipline_block"), "module_no", *keep), "module_name", "$.name")
    keep += ["module_no", "module_name"]
    disciplines = J.field(F.col("_in"), "$.change_blocks_of_work_programs_in_modules")
    found = named(inside(module, disciplines, "discipline_no", *keep), "discipline_code", "$.code")
    keep += ["discipline_no", "discipline_code"]
    credits = found.select(*keep, F.posexplode_outer(J.elements(F.col("_in"), "$.credit_units")).alias("_at", "_credits"))
    kind = F.regexp_substr(F.schema_of_variant("_credits"), F.lit("^[A-Z]+"))
    number = F.when(kind.isin(*_NUMBERS), F.try_variant_get("_credits", "$", "double"))
    return credits.select(*keep, (F.col("_at") + 1).alias("semester"), number.alias("credits"))


def plan_course_revisions(documents: DataFrame) -> DataFrame:
    """Courses added, removed or edited between neighbouring versions of a plan document.

    A course's contents are its distinct elements, so order and repeats don't
    count. Every version takes part twice, as itself and as the one before the
    next; both meet in one aggregation.
    """
    chain = Window.partitionBy("id").orderBy("valid_from")
    versions = documents.select(
        "id", WP, "valid_from", F.lag("valid_from").over(chain).alias("_before"), F.lead("valid_from").over(chain).alias("_after")
    )
    key = ["id", "valid_from", "_before", "_after", "wp_id"]
    # a struct of only NULLs is a value too, and still part of the set
    element = F.struct("discipline_code", "title", "description", "status")
    contents = course_elements(versions, key[:4]).where("wp_id is not null").groupBy(*key).agg(F.sort_array(F.collect_set(element)).alias("_set"))
    nothing = F.lit(None).cast(contents.schema["_set"].dataType)
    later = contents.where("_before is not null").select("id", "valid_from", "wp_id", F.col("_set").alias("_now"), nothing.alias("_then"))
    earlier = contents.where("_after is not null").select("id", F.col("_after").alias("valid_from"), "wp_id", nothing.alias("_now"), F.col("_set").alias("_then"))
    both = later.unionByName(earlier).groupBy("id", "valid_from", "wp_id").agg(F.max("_now").alias("_now"), F.max("_then").alias("_then"))
    change = F.when(F.col("_then").isNull(), "added").when(F.col("_now").isNull(), "removed").otherwise("edited")
    return both.where(~F.col("_now").eqNullSafe(F.col("_then"))).select("id", "valid_from", F.col("wp_id").alias("course_id"), change.alias("change"))


def _pairs(bridge: DataFrame) -> DataFrame:
    return bridge.select("wp_id", "up_id").dropna().distinct()


def plan_assessment_calendar(tools: DataFrame, bridge: DataFrame) -> DataFrame:
    """Assessments and check points due per plan, semester and week.

    Assessments are summed per course before they meet the plans, so a course
    of many plans sends one row per week to each. Those without a semester or
    a deadline form groups of their own.
    """
    due = tools.groupBy("wp_id", "semester", F.col("deadline").alias("week")).agg(
        F.count("*").alias("assessments"), F.count_if(F.col("check_point")).alias("check_points")
    )
    return due.join(_pairs(bridge), "wp_id").groupBy("up_id", "semester", "week").agg(
        F.sum("assessments").alias("assessments"), F.sum("check_points").alias("check_points"), F.count("*").alias("courses")
    )


def plan_responsibility_report(
    plans: DataFrame, bridge: DataFrame, courses: DataFrame, editors: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Who answers for each plan: its own unit, and the units and editors of its courses.

    Units and editors are listed per plan before they are joined, so neither
    list multiplies the other. Namesakes are listed once each.
    """
    pairs = _pairs(bridge)
    units = pairs.join(courses.select("wp_id", "unit_title"), "wp_id").select("up_id", "unit_title").distinct()
    units = units.groupBy("up_id").agg(_sorted_list("unit_title").alias("discipline_units"))
    people = pairs.join(editors.where("editor_id is not null"), "wp_id").groupBy("up_id", "editor_id").agg(F.max("editor_name").alias("editor_name"))
    people = people.groupBy("up_id").agg(_sorted_list("editor_name").alias("editor_names"))
    counts = pairs.groupBy("up_id").agg(F.count("*").alias("courses"))
    own = descriptions.where("id is not null").select(F.col("id").alias("up_id"), F.col("faculty_name").alias("edu_program_unit"))
    rows = plans.where("app_isu_id is not null").select(
        "year", F.col("qualification").alias("education_level"), F.col("app_isu_id").alias("up_id"), "laboriousness",
        is_verified(F.col("on_check")).cast("int").alias("approved"),
        (~workload_ok(F.col("qualification"), F.col("laboriousness"))).cast("int").alias("incorrect_laboriousness"),
    ).distinct()
    for part in (own, counts, units, people):
        rows = rows.join(part, "up_id", "left")
    return rows.select(
        "year", "education_level", F.col("up_id").alias("edu_program_id"), "laboriousness", "approved", "incorrect_laboriousness",
        "edu_program_unit", F.coalesce("courses", F.lit(0)).alias("courses"), "discipline_units", "editor_names",
    )


def _wrong(df: DataFrame) -> Column:
    return ~workload_ok(df["qualification"], df["laboriousness"])


def _course_flags() -> list[Column]:
    return [
        F.coalesce((F.col("status") == APPROVED).cast("bigint"), F.lit(0)).alias("approved"),
        F.coalesce((F.col("description") != "").cast("bigint"), F.lit(0)).alias("described"),
    ]


def intake_year_scorecard(plans: DataFrame, bridge: DataFrame, states: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """The four dashboard figures of each intake year in ``years``, one row each.

    A course counts once in every year that a plan of it belongs to, whether
    or not a state of it was ever logged.
    """
    wanted = plans.sparkSession.createDataFrame([(y,) for y in sorted(set(years))], "year int")
    plans = plans.where(F.col("year").isin(*years))
    of_plans = plans.groupBy("year").agg(
        F.count("*").alias("plans"), F.count_if(is_verified(F.col("on_check"))).alias("_verified"), F.count_if(_wrong(plans)).alias("_wrong")
    )
    taught = plans.select("year", F.col("app_isu_id").alias("up_id")).distinct().join(_pairs(bridge), "up_id").select("year", "wp_id").distinct()
    of_courses = taught.join(states.select(F.col("id").alias("wp_id"), *_course_flags()), "wp_id", "left").groupBy("year").agg(
        F.count("*").alias("courses"), F.coalesce(F.sum("approved"), F.lit(0)).alias("_approved"), F.coalesce(F.sum("described"), F.lit(0)).alias("_described")
    )
    rows = wanted.join(of_plans, "year", "left").join(of_courses, "year", "left").fillna(0)
    return rows.select(
        "year", "plans", ratio(F.col("_verified"), F.col("plans")).alias("verified_share"),
        F.col("_wrong").alias("wrong_workloads"), ratio(F.col("_wrong"), F.col("plans")).alias("wrong_workload_share"),
        "courses", ratio(F.col("_approved"), F.col("courses")).alias("approved_share"), ratio(F.col("_described"), F.col("courses")).alias("described_share"),
    )


def dashboard_history(details: DataFrame, changes: DataFrame, days: DataFrame, years: tuple[int, ...]) -> DataFrame:
    """The four dashboard figures as they stood at the end of every load day.

    Each version adds its figures on its first day and takes them back on the
    day of the next one. Only the sums per day are accumulated, so the cost
    doesn't grow with the number of days.
    """
    newer = F.to_date(F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")))
    versions = details.withColumn("_from", F.to_date("valid_from")).withColumn("_to", newer)
    plans = build_plans(versions, ["_from", "_to"]).where(F.col("year").isin(*years))
    plans = plans.groupBy("_from", "_to").agg(
        F.count("*").alias("plans"), F.count_if(is_verified(F.col("on_check"))).alias("verified"), F.count_if(_wrong(plans)).alias("wrong")
    )
    newer = F.to_date(F.lead("update_ts").over(Window.partitionBy("id").orderBy("update_ts")))
    courses = changes.select(F.to_date("update_ts").alias("_from"), newer.alias("_to"), *_course_flags())
    courses = courses.groupBy("_from", "_to").agg(
        F.count("*").alias("courses"), F.sum("approved").alias("approved"), F.sum("described").alias("described")
    )
    spans = plans.unionByName(courses, allowMissingColumns=True).fillna(0)
    counts = ["plans", "verified", "wrong", "courses", "approved", "described"]
    steps = spans.select(F.col("_from").alias("day"), *counts).unionByName(
        spans.where("_to is not null").select(F.col("_to").alias("day"), *[(-F.col(c)).alias(c) for c in counts])
    )
    steps = steps.unionByName(days.select("day").dropna().distinct(), allowMissingColumns=True).groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])
    so_far = Window.orderBy("day")  # one row per load day
    known = steps.select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in counts])
    return known.select(
        "day", "plans", ratio(F.col("verified"), F.col("plans")).alias("verified_share"), ratio(F.col("wrong"), F.col("plans")).alias("wrong_workload_share"),
        "courses", ratio(F.col("approved"), F.col("courses")).alias("approved_share"), ratio(F.col("described"), F.col("courses")).alias("described_share"),
    )
